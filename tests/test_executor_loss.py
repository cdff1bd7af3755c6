"""Test query correctness when simulated executor loss drops shuffle outputs and cached blocks mid-query."""

import pytest

from tests.support.compare import assert_matches_sql, get_reference_sql
from tests.support.failures import losing_executors
from tonewatch.plans import corpus, jobs, quality, streams


@pytest.mark.parametrize(
    "query",
    [
        corpus.stratified_split,
        corpus.sample_with_replacement,
        quality.threshold_curve,
        jobs.stream_to_warehouse,
        streams.stream_producer_runs,
    ],
)
def test_query_matches_reference_sql_after_executor_loss(spark, sample_dir, query):
    with losing_executors(spark):
        assert_matches_sql(spark, query, get_reference_sql(query), sample_dir)

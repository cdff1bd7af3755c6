"""Test named queries against their reference SQL on sample, edge-case and empty tables."""

import math
from functools import partial
from pathlib import Path

import pytest

from tests.support.compare import assert_matches_sql, physical_plan, get_reference_sql
from tonewatch.plans.catalogue import named_queries
from tonewatch.session import run_in_parallel

# These queries have no exact expected output; test_training, test_estimates, test_jobs and test_streaming cover them.
WITHOUT_SQL = {
    *(
        "train_classifier",
        "publish_sample",
        "run_all_jobs",
        "stream_rate_limit",
        "stream_online_training",
    ),
    *(
        "logistic_fit",
        "logistic_fit_ridge",
        "train_mllib_model",
        "cross_validate_classifier",
        "tune_classifier",
    ),
    *(
        "train_class_weighted",
        "train_three_class",
        "class_cap_learning_curve",
        "retrain_and_promote",
    ),
    *(
        "train_score_documents",
        "calibrate_scores",
        "metric_confidence_intervals",
        "roc_auc_approx",
    ),
    *("approx_distinct_texts", "approx_frequent_toxic_terms", "approx_message_lag"),
    *("stream_slow_intake", "standard_model_handover"),
}
UNSCALABLE_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "ArrowEvalPython",
)
QUERIES = named_queries()


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in WITHOUT_SQL])
def test_query_matches_reference_sql(spark, sample_dir, odd_dir, empty_dir, name):
    query = QUERIES[name]
    result_df, *_ = assert_matches_sql(
        spark, query, get_reference_sql(query), sample_dir, odd_dir, empty_dir
    )
    plan = physical_plan(result_df)
    assert not [node for node in UNSCALABLE_NODES if node in plan]


@pytest.mark.parametrize("name", sorted(WITHOUT_SQL))
def test_query_without_sql_handles_edge_case_and_empty_tables(
    spark, odd_dir, empty_dir, name
):
    def run_query(data_dir):
        return QUERIES[name](spark.newSession(), data_dir).collect()

    edge_case_rows, empty_rows = run_in_parallel(
        spark, [partial(run_query, odd_dir), partial(run_query, empty_dir)]
    )
    assert edge_case_rows
    assert all(
        math.isfinite(value)
        for row in edge_case_rows + empty_rows
        for value in row
        if isinstance(value, float)
    )


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert not [
        name
        for name, query in QUERIES.items()
        if not query.__doc__ or f"| `{name}` |" not in query_docs
    ]

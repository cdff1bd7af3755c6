"""Incrementally ingest CSV files from a landing folder into a corpus table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql.streaming import StreamingQuery

from tonewatch.operators.corpus import CORPUS_SCHEMA, valid_rows
from tonewatch.paths import SharedPath
from tonewatch.session import cached, run_in_parallel
from tonewatch.sources.layouts import UPLOAD_LAYOUTS, Layout
from tonewatch.sources.topics import DirectBatchSource
from tonewatch.sources.uploads import (
    QUARANTINE_SCHEMA,
    select_malformed_records,
    select_valid_records,
    read_labelled_uploads,
)
from tonewatch.streaming.runner import Batch, RunOptions, start_micro_batch_query
from tonewatch.warehouse.catalog import Table, TableSpec

INGESTED_SCHEMA = f"source_file string, file_id bigint, {CORPUS_SCHEMA}"


def start_ingest(
    landing_dir: str,
    corpus: Table,
    quarantine: Table,
    options: RunOptions,
    layouts: Sequence[Layout] = UPLOAD_LAYOUTS,
) -> StreamingQuery:
    """Ingest each landing file once, appending usable records to ``corpus`` and malformed ones to ``quarantine``.

    Each file is read and written by a single task, so after a crash a table contains either all of its rows or none.
    For large numbers of files, run the stream within ``small_files_conf``.
    """
    if options.max_records or options.max_batches:
        raise ValueError(
            "files are ingested whole, so neither records nor batches can be limited"
        )
    spark = corpus.spark
    corpus.create(TableSpec(INGESTED_SCHEMA))
    quarantine.create(TableSpec(QUARANTINE_SCHEMA))
    for layout in layouts:
        (SharedPath(spark, landing_dir) / layout.name).make_folder()

    def write_batch(batch: Batch) -> None:
        with cached(batch.rows) as records:
            run_in_parallel(
                spark,
                [
                    lambda: batch.append(
                        valid_rows(select_valid_records(records), INGESTED_SCHEMA),
                        corpus,
                        ["source_file"],
                    ),
                    lambda: batch.append(
                        select_malformed_records(records), quarantine, ["source_file"]
                    ),
                ],
            )

    return start_micro_batch_query(
        DirectBatchSource(
            read_labelled_uploads(spark, landing_dir, layouts, stream=True)
        ),
        write_batch,
        options,
    )

"""Tests for splitting a folder topic's backlog into batches. All offsets, including invalid ones, are synthetic."""

import pytest

from tests.support.tables import make_topic_log
from tonewatch.operators import ranking
from tonewatch.sources import backlog
from tonewatch.sources.topics import OFFSET_BITS
from tonewatch.streaming.runner import consume_topic, run_until_caught_up
from tonewatch.streaming.scoring import decode_batch

SECOND_FILE_OFFSET = 1 << OFFSET_BITS


def get_batch_offsets(work, offsets_by_file, limit):
    """Write one topic file per list of offsets, consume the topic and return the offsets in each non-empty batch."""
    batches = []

    def record_offsets(batch):
        batches.append(
            sorted(
                row.msg_offset
                for row in decode_batch(batch).select("msg_offset").collect()
            )
        )

    for offsets in offsets_by_file:
        work.topic().append_records(
            make_topic_log(
                work.spark, *((offset, 0, None) for offset in offsets)
            ).coalesce(1)
        )
    run_until_caught_up(
        consume_topic(
            work.spark,
            work.topic(),
            record_offsets,
            work.run_options(max_records=limit),
        )
    )
    return [offsets for offsets in batches if offsets]


@pytest.fixture
def small_heap(monkeypatch):
    for module in (ranking, backlog):
        monkeypatch.setattr(module, "MAX_HEAP_ROWS", 1, raising=False)


@pytest.mark.parametrize(
    ("files", "expected"),
    [
        ([[]], []),
        ([[9, 0], [1, 2], [], [8, 3, 4]], [[0, 1, 2], [3, 4, 8], [9]]),
        ([[0], [5, 5, 5, 6], [7, 8, 9]], [[0, 5, 5, 5], [6, 7, 8], [9]]),
        ([[1, 1, 1, 1, 1, 2, 3]], [[1, 1, 1, 1, 1], [2, 3]]),
        ([[0, None], [1, 2, 3]], [[0, 1, 2], [3]]),
    ],
    ids=["empty", "overlapping", "repeated", "fewer left than counted", "null"],
)
def test_batching_handles_edge_case_files(work, small_heap, files, expected):
    assert get_batch_offsets(work, files, limit=3) == expected


def test_large_batch_boundary_is_found_without_numbering_backlog_rows(
    work, small_heap, monkeypatch
):
    monkeypatch.delattr(ranking, "number_rows")
    files = [
        [SECOND_FILE_OFFSET + 1, 5_000, -3],
        [5_001, SECOND_FILE_OFFSET, 0, SECOND_FILE_OFFSET + 2],
    ]
    assert get_batch_offsets(work, files, limit=3) == [
        [-3, 0, 5_000],
        [5_001, SECOND_FILE_OFFSET, SECOND_FILE_OFFSET + 1],
        [SECOND_FILE_OFFSET + 2],
    ]


def test_end_offset_search_skips_files_fully_contained_in_batch(work, monkeypatch):
    scanned_offsets = []

    def first_rows_spy(df, order, count):
        scanned_offsets.extend(row.msg_offset for row in df.collect())
        return ranking.first_rows(df, order, count)

    monkeypatch.setattr(backlog, "first_rows", first_rows_spy)
    assert get_batch_offsets(work, [[0, 1], [2, 3], [4, 5], [6]], limit=5) == [
        [0, 1, 2, 3, 4],
        [5, 6],
    ]
    assert sorted(scanned_offsets) == [4, 5]


def test_batch_is_not_recounted_for_repartitioning(spark, work, monkeypatch):
    monkeypatch.setattr(type(spark.range(0)), "count", None)
    assert get_batch_offsets(work, [[0, 1]], limit=1) == [[0], [1]]

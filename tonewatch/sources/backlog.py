"""Read a file-based log in offset order, with batch sizes independent of how the files were written.

Spark's file source only processes whole files, ordered by modification time, so it is used here just for file
discovery. New files are added to a backlog stored with the stream's checkpoint, and each batch consumes the lowest
pending offsets. While records remain, a batch writes a marker file to a second watched folder to trigger the next one.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tonewatch.operators.frames import create_small_df, union_all
from tonewatch.operators.ranking import MAX_HEAP_ROWS, first_rows
from tonewatch.paths import SharedPath, literal_glob

# An offset histogram has about a thousand buckets, regardless of the record count.
HISTOGRAM_BITS = 10


def watch_files(spark: SparkSession) -> DataStreamReader:
    """Return a file stream reader. Raises ``maxFileAge``, as Spark skips files over a week older than the newest."""
    return spark.readStream.options(maxFileAge="36500d", recursiveFileLookup=True)


class _PendingFile(NamedTuple):
    """A file with at least ``records`` pending records in the offset range ``first`` to ``last``.

    ``nulls`` counts the records with a null offset, which are never included in a batch.
    """

    path: str
    first: int
    last: int
    records: int
    nulls: int = 0


@dataclass(frozen=True)
class _BatchPlan:
    """The backlog at the start of batch ``number``, which consumes ``taken`` records up to offset ``cut``."""

    number: int = -1
    files: Sequence[_PendingFile] = ()
    waiting: int = 0
    taken: int = 0
    cut: int = 0

    def followed_by(self, new_files: Sequence[_PendingFile]) -> _BatchPlan:
        remaining_files = [
            (
                file
                if file.first > self.cut
                else file._replace(first=self.cut + 1, records=0)
            )
            for file in self.files
            if file.last > self.cut
        ]
        pending_count = (
            self.waiting - self.taken + sum(file.records for file in new_files)
        )
        return _BatchPlan(
            self.number + 1, [*remaining_files, *new_files], pending_count
        )

    def files_before(self, rank: int) -> set[_PendingFile]:
        """Return unread files guaranteed to end before the pending record at ``rank``, even if their ranges overlap."""
        files = sorted(self.files, key=lambda file: file.first)
        carryover_count = self.waiting - sum(file.records for file in files)
        totals = itertools.accumulate(file.records for file in files)
        lower_bound = next(
            file.first
            for file, total in zip(files, totals)
            if carryover_count + total >= rank
        )
        return {file for file in files if file.records and file.last < lower_bound}


class FolderConsumer:
    """A single run of a folder topic consumer. Any backlog remaining after ``max_batches`` is left for a later run."""

    # Each batch triggers the next, so the total amount of input is unknown when the stream starts.
    knows_its_end = False

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        checkpoint: str,
        max_records: int,
        max_batches: int | None,
    ) -> None:
        if max_records < 1:
            raise ValueError("a batch must be allowed at least one record")
        self._schema = schema
        self._max_records = max_records
        self._batches_left = max_batches
        self._state = SharedPath(spark, checkpoint) / "backlog"
        self._notes = self._state / "notes"
        self._notes.make_folder()
        self._plan = self._load_plan()
        self._ask_for_more()
        self.stream = union_all(
            watch_files(spark)
            .schema(schema)
            .parquet(path)
            .select("_metadata.file_path", "msg_offset")
            for path in (folder, str(self._notes))
        )

    @property
    def taken(self) -> int:
        return self._plan.taken

    def take(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the batch's records. The plan is persisted first, so a replay is identical under any limit."""
        spark = batch_df.sparkSession
        if batch_id == self._plan.number + 1:
            file_stats = batch_df.groupBy("file_path").agg(
                *_offset_stats(), F.count_if(F.isnull("msg_offset"))
            )
            self._plan = self._with_cut(
                spark,
                self._plan.followed_by(
                    [_PendingFile(*row) for row in file_stats.collect()]
                ),
            )
            (self._state / "plan.json").write_text(json.dumps(vars(self._plan)))
        elif batch_id != self._plan.number:
            raise RuntimeError(
                f"the backlog in {self._state} does not belong to batch {batch_id}"
            )
        if self._batches_left is not None:
            self._batches_left -= 1
        self._ask_for_more()
        return self._read(spark, self._plan.files, self._plan.cut)

    def _with_cut(self, spark: SparkSession, plan: _BatchPlan) -> _BatchPlan:
        """Return the plan with its batch size and cutoff offset, scanning only files that may contain the cutoff."""
        files = sorted(plan.files, key=lambda file: file.last)
        if plan.waiting <= self._max_records:
            return replace(plan, taken=plan.waiting, cut=files[-1].last if files else 0)
        totals = itertools.accumulate(file.records for file in files)
        upper_bound = next(
            (file for file, total in zip(files, totals) if total >= self._max_records),
            files[-1],
        ).last
        included_files = plan.files_before(self._max_records)
        candidate_files = [file for file in files if file not in included_files]
        rank = self._max_records - sum(
            file.records - file.nulls for file in included_files
        )
        offsets = self._read(spark, candidate_files, upper_bound).select("msg_offset")
        cutoff = _offset_at(
            offsets, rank, min(file.first for file in candidate_files), upper_bound
        )
        return replace(plan, taken=self._max_records, cut=cutoff)

    def _read(
        self, spark: SparkSession, files: Sequence[_PendingFile], last: int
    ) -> DataFrame:
        """Read pending records up to offset ``last``. Files that resume from the same offset share one scan."""
        paths_by_start: dict[int | None, list[str]] = {}
        for file in files:
            if file.first <= last:
                start = None if file.records else file.first
                paths_by_start.setdefault(start, []).append(
                    literal_glob(unquote(file.path))
                )
        offset = F.col("msg_offset")
        reader = spark.read.schema(self._schema)
        dfs = [
            reader.parquet(*paths).filter(
                offset <= last if first is None else offset.between(first, last)
            )
            for first, paths in paths_by_start.items()
        ]
        return union_all(dfs or [create_small_df(spark, (), self._schema)])

    def _ask_for_more(self) -> None:
        under_batch_limit = self._batches_left is None or self._batches_left > 0
        if under_batch_limit and self._plan.waiting > self._plan.taken:
            marker_file = self._notes / f"after-{self._plan.number}.parquet"
            if not marker_file.exists():
                marker_file.write_text("")

    def _load_plan(self) -> _BatchPlan:
        plan_path = self._state / "plan.json"
        plan = (
            _BatchPlan(**json.loads(plan_path.read_text()))
            if plan_path.exists()
            else _BatchPlan()
        )
        return replace(plan, files=[_PendingFile(*file) for file in plan.files])


def _offset_at(offsets: DataFrame, rank: int, first: int, last: int) -> int:
    """Return the offset at 1-based ``rank`` between ``first`` and ``last``, or the maximum if there are too few.

    Histograms narrow the range until a heap-based top-k can finish the search, which avoids sorting a large batch.
    """
    while rank > MAX_HEAP_ROWS:
        shift = max(0, (last - first).bit_length() - HISTOGRAM_BITS)
        histogram = offsets.groupBy(F.shiftright("msg_offset", shift)).agg(
            *_offset_stats()
        )
        for _, first, last, record_count in sorted(histogram.collect()):
            if rank <= record_count:
                break
            rank -= record_count
        else:
            return last
        if first == last:
            return last
        offsets = offsets.filter(F.col("msg_offset").between(first, last))
    return first_rows(offsets, ["msg_offset"], rank).agg(F.max("msg_offset")).first()[0]


def _offset_stats() -> tuple[Column, Column, Column]:
    return F.min("msg_offset"), F.max("msg_offset"), F.count("*")

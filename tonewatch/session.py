"""Spark sessions, shared scratch space and helpers for running actions."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tonewatch.paths import SharedPath

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column slows query planning, which streams repeat for each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_PARALLEL_ACTIONS = 8

T = TypeVar("T")

# Per session and config key: the original value, followed by the overrides from active ``session_settings`` blocks.
_active_overrides: WeakKeyDictionary[SparkSession, dict[str, list[str | None]]] = (
    WeakKeyDictionary()
)
_settings_lock = threading.Lock()


def build_session(
    app_name: str = "tonewatch", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Master, catalog and resource settings are left to the deployment."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_DEFAULTS, **(settings or {})})
        .getOrCreate()
    )


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a temporary directory accessible to all executors. It is deleted when the application exits."""
    scratch_dir = shared_root(spark) / f"{prefix}-{uuid.uuid4().hex}"
    scratch_dir.make_temporary_folder()
    return str(scratch_dir)


def shared_root(spark: SparkSession) -> SharedPath:
    """The folder in ``spark.checkpoint.dir``. Only a local session may leave it unset, and then gets its own."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return SharedPath(spark, checkpoint_dir)
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = SharedPath(
        spark, f"file://{tempfile.gettempdir()}/tonewatch-{uuid.uuid4().hex}"
    )
    temp_dir.make_temporary_folder()
    sc.setCheckpointDir(str(temp_dir))
    return SharedPath(spark, sc.getCheckpointDir())


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared scratch space and read it back, so results stay consistent after executor loss."""
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark, 'rows')}/data"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override Spark SQL settings for the duration of a ``with`` block. Blocks in different threads may overlap."""
    with _settings_lock:
        overrides = _active_overrides.setdefault(spark, {})
        for key, value in settings.items():
            overrides.setdefault(key, [spark.conf.get(key, None)]).append(value)
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _settings_lock:
            for key, value in settings.items():
                values = overrides[key]
                del values[-1 - values[::-1].index(value)]
                if values[-1] is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, values[-1])
                if len(values) == 1:
                    del overrides[key]


def run_in_parallel(spark: SparkSession, actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]

"""Registry of named queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tonewatch.plans import (
    corpus,
    features,
    files,
    jobs,
    messages,
    quality,
    scoring,
    steps,
    streams,
    training,
    warehouse,
)

MODULES = (
    jobs,
    corpus,
    steps,
    files,
    features,
    training,
    scoring,
    quality,
    messages,
    streams,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return all public functions defined in ``MODULES``, keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }

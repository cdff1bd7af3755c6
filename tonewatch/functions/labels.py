"""Binary class labels and expressions that map other label schemes to them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

CLEAN = 0
TOXIC = 1
CLASSES = (CLEAN, TOXIC)


def map_lookup(key: Column, mapping: Mapping[object, int]) -> Column:
    """Look up ``key`` in a small, non-empty mapping, returning null if it is missing."""
    return F.coalesce(
        *(F.when(key == map_key, value) for map_key, value in mapping.items())
    )


def to_integer(label: Column) -> Column:
    """Cast a label to int, or null if invalid. The regex avoids a ``try_cast`` exception per non-numeric value."""
    return F.when(
        label.cast("string").rlike(r"\A\s*[+-]?\d+\s*\z"), label.try_cast("int")
    )


def recode(label: Column, label_map: Mapping[object, int]) -> Column:
    """Map labels to integer codes. Unmapped labels pass through if they are integers and become null otherwise."""
    return F.coalesce(map_lookup(label, label_map), to_integer(label))

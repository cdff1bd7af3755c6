"""MD5-based pseudorandom values that are deterministic across clusters and task retries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def digest_to_int(digest: Column, num_digits: int) -> Column:
    """Convert the leading hex digits of a digest (at most 15) to a non-negative integer."""
    return F.conv(F.substring(digest, 1, num_digits), 16, 10).cast("bigint")


def text_hash_bucket(text: Column | str, num_buckets: int) -> Column:
    """Hash text uniformly into one of ``num_buckets`` buckets, based only on the full text."""
    return F.pmod(digest_to_int(F.md5(text), 8), F.lit(num_buckets)).cast("int")


def seeded_digest(seed: int, *columns: str) -> Column:
    """Return the MD5 of the colon-joined seed and column values, treating nulls as empty strings."""
    values = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in columns)
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *values))

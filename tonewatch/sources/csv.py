"""Lossless reading and writing of CSV folders.

Spark's default options trim whitespace, split records at quoted line breaks and conflate empty strings with null.
Here quotes are escaped by doubling, null is an empty field and the empty string is ``""``, so no sentinel is reserved.
Each file's own header determines its column names and line ending (LF, CRLF or CR).
"""

from __future__ import annotations

import csv
import uuid
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tonewatch.operators.frames import parse_schema, union_all
from tonewatch.sources.layouts import Field, Layout

# Multiline CSV files are not splittable across tasks, so keep them small.
MAX_ROWS_PER_FILE = 1_000_000
MAX_FIELDS = 1 << 20
MAX_DISTINCT_HEADERS = 1_000
RECORD_COLUMN = "_record"
# Reader options for doubled quotes and quoted line breaks. Without the last, NUL is treated as an escape and dropped.
QUOTING = {"multiLine": "true", "escape": '"', "charToEscapeQuoteEscaping": '"'}


@dataclass(frozen=True)
class _FileGroup:
    """Files that share a header line. ``files`` is None if the group covers the entire folder."""

    headers: Sequence[str]
    line_end: str = "\n"
    files: Sequence[str] | None = None

    def reader(self, spark: SparkSession, sep: str) -> DataFrameReader:
        # Spark converts nullValue to null even when quoted, so use a string that never occurs in the data.
        options = {
            "sep": sep,
            "lineSep": self.line_end,
            "nullValue": uuid.uuid4().hex,
            **QUOTING,
        }
        malformed_options = {
            "columnNameOfCorruptRecord": RECORD_COLUMN,
            "maxColumns": MAX_FIELDS,
            "columnPruning": False,
        }
        return spark.read.options(header=True, **options, **malformed_options)

    def read(
        self, spark: SparkSession, path: str, schema: StructType, sep: str = ","
    ) -> DataFrame:
        rows = self.reader(spark, sep).csv(path, schema)
        return (
            rows
            if self.files is None
            else rows.filter(F.col("_metadata.file_path").isin(*self.files))
        )

    def position_of(self, header: str) -> int | None:
        """Return the header's index, or None if missing or ambiguous. Ignores case and padding; blank means ``_c0``."""
        target, *names = (
            (name.strip().lower() or "_c0") for name in (header, *self.headers)
        )
        return names.index(target) if names.count(target) == 1 else None


def write_csv(rows: DataFrame, path: str, sep: str = ",") -> None:
    """Write a folder of CSV files, each with a header, overwriting any existing output."""
    rows.write.option("maxRecordsPerFile", MAX_ROWS_PER_FILE).csv(
        path,
        mode="overwrite",
        sep=sep,
        header=True,
        escape='"',
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_layout(rows: DataFrame, path: str, layout: Layout) -> None:
    """Write the layout's columns as CSV using its header names."""
    write_csv(rows.select(*layout.columns).toDF(*layout.headers), path)


def read_csv(
    spark: SparkSession, path: str, schema: str | None = None, sep: str = ","
) -> DataFrame:
    """Read a trusted CSV file or folder. Fields map to the schema by position, and unparsable values become null.

    Without a schema, column names come from the header (blank names become ``_c<position>``) and types are inferred
    in an extra pass. In that case all files must have the same header.
    """
    groups = _group_files_by_header(spark, path, sep)
    if schema is not None:
        return union_all(
            group.read(spark, path, parse_schema(schema), sep) for group in groups
        )
    if len(groups) > 1:
        raise ValueError(f"the files in {path} differ in their headers")
    return groups[0].reader(spark, sep).csv(path, inferSchema=True)


def scan_layout(
    spark: SparkSession,
    path: str,
    layout: Layout,
    column_types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read all records of a file or folder with their ``source_file``, resolving columns by each file's header.

    ``column_types`` selects a subset of the layout's columns and overrides their types; other columns are ignored.
    A malformed record has null in every selected column and its text in ``record``. Its ``fault`` is the first
    failed check among 'missing_column', 'field_count' and 'bad_number:<column>'.
    """
    fields = layout.fields
    if column_types is not None:
        fields = [
            field._replace(type=column_types[field.column])
            for field in fields
            if field.column in column_types
        ]
    return union_all(
        _read_file_group(spark, path, group, fields)
        for group in _group_files_by_header(spark, path)
    )


def read_layout(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Read CSV files with the layout's column names and types, failing on any malformed record."""
    error_message = F.concat_ws(" ", "fault", F.lit("in"), "source_file")
    validated_df = scan_layout(spark, path, layout).filter(
        F.assert_true(F.col("fault").isNull(), error_message).isNull()
    )
    return validated_df.select(*layout.columns)


def _read_file_group(
    spark: SparkSession, path: str, group: _FileGroup, fields: Sequence[Field]
) -> DataFrame:
    positional_names = [f"_c{position}" for position in range(len(group.headers))]
    # Use the file's own header names when they don't collide, to avoid Spark's header/schema mismatch warning.
    names_are_unique = (
        len({name.lower() for name in (*group.headers, RECORD_COLUMN, "_metadata")})
        == len(positional_names) + 2
    )
    names = [*(group.headers if names_are_unique else positional_names), RECORD_COLUMN]
    schema = StructType([StructField(name, StringType()) for name in names])
    raw_df = (
        group.read(spark, path, schema)
        .select("_metadata.file_path", "*")
        .toDF("source_file", *positional_names, "record")
    )

    positions = {field: group.position_of(field.header) for field in fields}
    raw_values = {
        field: F.lit(None) if index is None else F.col(positional_names[index])
        for field, index in positions.items()
    }
    fault = F.when(F.lit(None in positions.values()), "missing_column").when(
        F.col("record").isNotNull(), "field_count"
    )
    for field, value in raw_values.items():
        if field.type != "string":
            fault = fault.when(
                value.isNotNull() & value.try_cast(field.type).isNull(),
                f"bad_number:{field.column}",
            )
    is_valid = F.col("fault").isNull()
    csv_options = {
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    return raw_df.withColumn("fault", fault).select(
        *(
            F.when(is_valid, value.try_cast(field.type)).alias(field.column)
            for field, value in raw_values.items()
        ),
        "source_file",
        "fault",
        F.when(
            ~is_valid,
            F.coalesce("record", F.to_csv(F.struct(*positional_names), csv_options)),
        ).alias("record"),
    )


def _group_files_by_header(
    spark: SparkSession, path: str, sep: str = ","
) -> list[_FileGroup]:
    """Group files by header. Headers are hashed on the executors, so only one line per group is collected."""
    lines = spark.read.text(path, lineSep="\n").filter(
        "_metadata.file_block_start = 0 AND value NOT IN ('', '\r')"
    )
    file_path = F.col("_metadata.file_path")
    indexed_lines = lines.select(
        file_path.alias("file"), "value", F.monotonically_increasing_id().alias("place")
    )
    files_by_hash = defaultdict(list)
    for name, header_hash in (
        indexed_lines.groupBy("file")
        .agg(F.min_by(F.xxhash64("value"), "place"))
        .collect()
    ):
        files_by_hash[header_hash].append(name)
    if len(files_by_hash) > MAX_DISTINCT_HEADERS:
        raise ValueError(
            f"the files in {path} have more than {MAX_DISTINCT_HEADERS:,} different headers"
        )

    def build_group(files: list[str]) -> _FileGroup:
        header, carriage_return, rest = (
            lines.filter(file_path == files[0]).first().value.partition("\r")
        )
        line_end = "\r" if rest else f"{carriage_return}\n"
        headers = next(
            csv.reader([header.removeprefix("\N{BYTE ORDER MARK}")], delimiter=sep)
        ) or [""]
        return _FileGroup(headers, line_end, files if len(files_by_hash) > 1 else None)

    return [build_group(files) for files in files_by_hash.values()] or [
        _FileGroup([""])
    ]

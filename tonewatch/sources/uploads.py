"""Parse, validate and profile untrusted CSV uploads.

Files are stored in a landing folder as ``<file_id>.csv``, at any depth under ``<layout>``. Records end in LF or CRLF,
quoted fields may contain commas, line breaks and doubled quotes, and any empty field is null.

Spark's CSV reader cannot handle mixed line endings without altering quoted ones, and fails on records with too many
fields. Each file is therefore read as one string and split with two regexes, so it must fit in a task's memory.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewatch.functions.clock import instant_to_ntz
from tonewatch.operators.corpus import label_rows
from tonewatch.operators.frames import (
    align_schema,
    evaluate_once,
    create_small_df,
    spread,
    union_all,
)
from tonewatch.paths import SharedPath
from tonewatch.session import materialize, session_settings
from tonewatch.sources.backlog import watch_files
from tonewatch.sources.layouts import UPLOAD_LAYOUTS, Layout
from tonewatch.sources.topics import default_batch_bytes

FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
NEXT_FIELD_PATTERN = rf"\G({FIELD_PATTERN}),"
NEXT_RECORD_PATTERN = (
    rf"\G(?:\A\x{{FEFF}})?({FIELD_PATTERN}(?:,{FIELD_PATTERN})*+)(?:\r?\n|\z)"
)
INTEGER_PATTERN = r"\A[+-]?\d+\z"
DECIMAL_PATTERN = r"\A[+-]?(\d++\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
NUMBER_PATTERNS = {
    "int": INTEGER_PATTERN,
    "bigint": INTEGER_PATTERN,
    "double": DECIMAL_PATTERN,
}
QUARANTINE_SCHEMA = "source_file string, file_id bigint, fault string, record string"
COLUMN_REPORT_SCHEMA = (
    "position int, column_name string, inferred_type string, n_filled bigint"
)


def small_files_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that tunes Spark for landing folders, where most files are a few kilobytes.

    By default Spark packs at most 32 files into a task, and a stream launches a task per new file just to get its size.
    """
    settings = {
        "spark.sql.files.openCostInBytes": "64k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
    }
    return session_settings(spark, settings)


def unpack_uploads(
    uploads: DataFrame, landing_dir: str, layouts: Sequence[Layout] = UPLOAD_LAYOUTS
) -> None:
    """Extract the files in an archive table (``file_id``, ``layout``, ``csv_text``) to a landing folder.

    Files are written on the executors and committed by atomic rename, so task retries are idempotent. Paths are
    sharded by ID to bound folder size: file 1234567 goes to ``1/234/1234567.csv``.
    """
    folder = SharedPath(uploads.sparkSession, landing_dir)
    for layout in layouts:
        (folder / layout.name).make_folder()
    uri = str(folder).replace("s3a://", "s3://", 1)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            for upload in batch.to_pylist():
                *shard_parts, _ = f"{upload['file_id']:,}".split(",")
                shard_dir = "/".join([root, upload["layout"], *shard_parts])
                fs.create_dir(shard_dir)
                staging_path = f"{shard_dir}/_draft-{uuid.uuid4().hex}"
                with fs.open_output_stream(staging_path) as stream:
                    stream.write(upload["csv_text"].encode())
                fs.move(staging_path, f"{shard_dir}/{upload['file_id']}.csv")
            yield batch.select(["file_id"])

    filtered_df = uploads.filter(
        F.col("layout").isin([layout.name for layout in layouts])
    )
    written_ids = spread(
        filtered_df.select("file_id", "layout", "csv_text")
    ).mapInArrow(write_files, "file_id bigint")
    written_ids.write.format("noop").mode("append").save()


def read_uploads(
    spark: SparkSession, landing_dir: str, layout: Layout, stream: bool = False
) -> DataFrame:
    """Read all of a layout's records with its column names and types, plus ``source_file`` and ``file_id``.

    ``fault`` is null for valid records. Otherwise it holds the error code, and ``record`` holds the raw text.
    """
    raw_df = _parse_records(
        _read_files(spark, f"{landing_dir}/{layout.name}", stream), layout.columns
    )
    numeric_fields = [field for field in layout.fields if field.type in NUMBER_PATTERNS]
    type_checks = " ".join(
        f"WHEN {_type_mismatch_sql(field.column, field.type)} THEN 'bad_number:{field.column}'"
        for field in numeric_fields
    )
    fault = F.expr(
        f"CASE WHEN n_fields != {len(layout.fields)} THEN 'field_count' {type_checks} END"
    )
    casts = {
        field.column: F.col(field.column).try_cast(field.type)
        for field in numeric_fields
    }
    record = F.when(F.col("fault").isNotNull(), F.col("record"))
    return (
        raw_df.withColumn("fault", fault)
        .withColumns({"record": record, **casts})
        .drop("n_fields")
    )


def select_valid_records(records: DataFrame) -> DataFrame:
    return records.filter("fault IS NULL").drop("fault", "record")


def select_malformed_records(records: DataFrame) -> DataFrame:
    return align_schema(records.filter("fault IS NOT NULL"), QUARANTINE_SCHEMA)


def load_and_quarantine_uploads(
    spark: SparkSession,
    landing_dir: str,
    layout: Layout,
    quarantine_dir: str,
    drop: Collection[str] = (),
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse a layout's files once, append malformed records to the quarantine folder and return the valid ones.

    ``drop`` and ``rename`` refer to header names; names not in the layout are ignored.
    """
    selected_columns = [
        F.col(field.column).alias((rename or {}).get(field.header, field.column))
        for field in layout.fields
        if field.header not in drop
    ]
    with small_files_conf(spark):
        parsed_df = read_uploads(spark, landing_dir, layout)
        records = materialize(
            parsed_df.select(
                "source_file", "file_id", *selected_columns, "fault", "record"
            )
        )
    select_malformed_records(records).write.parquet(quarantine_dir, mode="append")
    return select_valid_records(records).drop("source_file")


def read_upload_times(
    spark: SparkSession, landing_dir: str, layout: Layout
) -> DataFrame:
    """Return the latest file modification time as ``uploaded_at`` for each ``file_id`` of a layout."""
    files = spark.read.format("binaryFile").load(
        f"{landing_dir}/{layout.name}", recursiveFileLookup=True
    )
    return files.groupBy(_extract_file_id().alias("file_id")).agg(
        instant_to_ntz(F.max("modificationTime")).alias("uploaded_at")
    )


def read_labelled_uploads(
    spark: SparkSession,
    landing_dir: str,
    layouts: Sequence[Layout] = UPLOAD_LAYOUTS,
    stream: bool = False,
) -> DataFrame:
    """Read all layouts into the corpus columns. Valid records with a non-null sentiment qualify for the corpus."""
    columns = ("source_file", "file_id", "fault", "record", "sentiment", "tweet")
    return union_all(
        label_rows(
            read_uploads(spark, landing_dir, layout, stream), layout.source
        ).select(
            *columns,
            (
                "tweet_id"
                if "tweet_id" in layout.columns
                else F.lit(None).cast("bigint").alias("tweet_id")
            ),
        )
        for layout in layouts
    )


def audit_uploads(files: DataFrame, landing_dir: str) -> DataFrame:
    """Add total, valid, malformed and corpus-eligible record counts for each ``file_id``."""
    spark = files.sparkSession
    count_exprs = (
        "count(*) AS n_records",
        "count_if(fault IS NULL) AS n_good",
        "count(fault) AS n_bad",
        "count_if(fault IS NULL AND sentiment IS NOT NULL) AS n_usable",
    )
    with small_files_conf(spark):
        counts = materialize(
            read_labelled_uploads(spark, landing_dir)
            .groupBy("file_id")
            .agg(*map(F.expr, count_exprs))
        )
    return files.join(counts, "file_id", "left").fillna(0, counts.columns[1:])


def infer_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return each column's name, narrowest compatible type and non-null count, based on a full scan.

    Names come from the header of the file with the lowest ID; blank names become ``_c<position>``.
    """
    with small_files_conf(spark):
        files = _read_files(spark, folder)
        headers = _read_first_header(files)
    if not headers:
        return create_small_df(spark, (), COLUMN_REPORT_SCHEMA)
    columns = [f"_c{position}" for position in range(len(headers))]

    def profile_column(column: str) -> Column:
        type_cases = " ".join(
            f"WHEN NOT any({_type_mismatch_sql(column, data_type)}) THEN '{data_type}'"
            for data_type in NUMBER_PATTERNS
        )
        non_null_count = f"count({column})"
        return F.expr(
            f"struct(CASE WHEN {non_null_count} = 0 THEN 'string' {type_cases} ELSE 'string' END, {non_null_count})"
        )

    with small_files_conf(spark):
        profiles = (
            _parse_records(files, columns).agg(*map(profile_column, columns)).first()
        )
    report = (
        (position, headers[position] or name, *profiles[position])
        for position, name in enumerate(columns)
    )
    return create_small_df(spark, report, COLUMN_REPORT_SCHEMA)


def _read_first_header(files: DataFrame) -> list[str | None]:
    headers_df = files.filter("size(lines) > 0").select(
        "file_id", "source_file", F.col("lines")[0].alias("header")
    )
    first_row = (
        headers_df.orderBy("file_id", "source_file")
        .limit(1)
        .select(_split_fields(F.col("header")))
        .first()
    )
    return first_row[0] if first_row else []


def _read_files(spark: SparkSession, folder: str, stream: bool = False) -> DataFrame:
    """Return one row per file, with its header and records in ``lines``. The folder is listed only once."""
    reader = (
        watch_files(spark).option("maxBytesPerTrigger", default_batch_bytes(spark))
        if stream
        else spark.read
    )
    raw_df = reader.text(folder, wholetext=True, recursiveFileLookup=True)
    files = raw_df.select(
        F.col("_metadata.file_path").alias("source_file"),
        _extract_file_id().alias("file_id"),
        "value",
    )
    lines = F.array_remove(
        F.regexp_extract_all("value", F.lit(NEXT_RECORD_PATTERN)), ""
    )
    return evaluate_once(files, "lines", lines).drop("value")


def _parse_records(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per ``record``, with ``n_fields`` and its leading fields mapped to string columns by position."""
    records = files.select(
        "source_file",
        "file_id",
        F.explode(F.slice("lines", 2, F.size("lines"))).alias("record"),
    )
    field_columns = (
        F.get("fields", position).alias(name) for position, name in enumerate(columns)
    )
    return evaluate_once(records, "fields", _split_fields(F.col("record"))).select(
        "source_file",
        "file_id",
        *field_columns,
        "record",
        F.size("fields").alias("n_fields"),
    )


def _split_fields(record: Column) -> Column:
    def unquote_field(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
        return (
            F.when(field.isin("", '""'), None)
            .when(is_quoted, unescaped)
            .otherwise(field)
        )

    return F.transform(
        F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(NEXT_FIELD_PATTERN)),
        unquote_field,
    )


def _extract_file_id() -> Column:
    return F.regexp_substr("_metadata.file_name", F.lit(r"\A-?\d+")).try_cast("bigint")


def _type_mismatch_sql(column: str, data_type: str) -> str:
    """Build a SQL predicate for non-null values that aren't plain numbers of this type. Casts alone allow padding."""
    is_valid = f"{column} RLIKE r'{NUMBER_PATTERNS[data_type]}' AND try_cast({column} AS {data_type}) IS NOT NULL"
    return f"({column} IS NOT NULL AND NOT ({is_valid}))"

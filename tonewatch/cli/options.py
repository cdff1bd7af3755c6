"""Command-line option definitions and parsers. Each option has the same meaning in every command."""

from __future__ import annotations

from datetime import date
from fractions import Fraction

from tonewatch.jobs.load import MODES
from tonewatch.plans.catalogue import named_queries
from tonewatch.streaming.live_tables import LIVE_TABLES
from tonewatch.warehouse.predictions import DateRange


def setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def count(text: str) -> int:
    if int(text) < 1:
        raise ValueError(text)
    return int(text)


def count_or_share(text: str) -> int | Fraction:
    """Parse a row count such as ``3000``, or a fraction such as ``0.3`` or ``3/10``."""
    size = Fraction(text)
    return size if 0 <= size < 1 else count(text)


def period(text: str) -> DateRange:
    start, end = text.split("..")
    return DateRange(
        *(date.fromisoformat(day) if day else None for day in (start, end))
    )


OPTIONS = {
    # Files and tables
    "labeled": {"help": "CSV file or folder of three-class tweets"},
    "sentiment": {"help": "CSV file or folder of tweets with a sentiment"},
    "output": {"help": "folder to write to"},
    "dataset": {"help": "CSV folder of corpus rows, as 'prepare' writes them"},
    "train": {"help": "CSV folder of training rows"},
    "test": {"help": "CSV folder of test rows"},
    "texts": {"help": "Parquet file or folder to score"},
    "column": {"help": "the column that holds the text"},
    "rejects": {"help": "Parquet folder to which unusable rows are added"},
    "landing": {
        "help": "folder in which delivered files land, as FILE_ID.csv at any depth under LAYOUT"
    },
    "model": {
        "help": "model folder, registry of model versions, or saved MLlib pipeline"
    },
    "registry": {"help": "folder with one model per version"},
    "database": {"help": "warehouse database"},
    "table": {"help": "warehouse table, as DATABASE.TABLE"},
    "mode": {"choices": MODES, "help": "whether the table's earlier rows stay"},
    "period": {
        "type": period,
        "help": "only these days, as 2025-03-24..2025-03-31; either end may be left out",
    },
    "data": {"help": "folder of Parquet tables"},
    "name": {
        "choices": list(named_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    # Data preparation and training
    "cap": {"type": count, "help": "rows to keep of each class"},
    "holdout": {
        "type": count_or_share,
        "help": "test rows per class, as a number or a share",
    },
    "seed": {"type": int, "help": "seed of the random order or draws"},
    "hate_is_toxic": {
        "action": "store_true",
        "help": "take classes 0 and 1 as toxic, instead of 1 and 2",
    },
    "stop_words": {
        "help": "text file with one stop word per line, instead of Spark's English list"
    },
    "num_features": {"type": count, "help": "number of hash buckets"},
    "penalty": {"type": float, "help": "weight of the squared penalty on coefficients"},
    "weigh_classes": {
        "action": "store_true",
        "help": "give both classes the same total weight",
    },
    "mllib": {
        "action": "store_true",
        "help": "save a standard MLlib pipeline that reads the column 'tweet'",
    },
    "first_version": {
        "type": int,
        "help": "the version that scores the stream's very first batch",
    },
    # Topics and streams
    "topic": {"help": "kafka://HOST:PORT/NAME, or a folder as PATH[?file_records=N]"},
    "target": {"help": "topic that receives the flagged messages"},
    "draws": {
        "type": count,
        "help": "messages to send, instead of as many as there are rows",
    },
    "checkpoint": {"help": "durable folder for the stream's position"},
    "interval": {
        "help": "keep running with a batch every interval, such as '10 seconds'; else stop when caught up"
    },
    "max_records": {"type": count, "help": "most records in one batch"},
    "max_batches": {
        "type": count,
        "help": "leave the rest of a folder topic's backlog after so many batches",
    },
    "refresh": {
        "action": "store_true",
        "help": "pick up newly saved models without a restart",
    },
    "report": {"choices": list(LIVE_TABLES), "help": "the summary to keep"},
    "length": {"help": "length of a window"},
    "step": {"help": "time between the starts of windows"},
    "min_messages": {
        "type": count,
        "help": "fewest messages in a window that raises an alert",
    },
    "min_share": {"type": float, "help": "lowest toxic share that raises an alert"},
    "gap": {"help": "a longer pause ends a run"},
}

"""Helpers for simulating streaming job crashes and counting scored records."""

from pathlib import Path

from pyspark import Accumulator
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tonewatch.model.classifier import Classifier
from tonewatch.streaming.runner import RunOptions
from tonewatch.streaming.scoring import Scorer, make_static_scorer


def remove_last_commit(options: RunOptions) -> None:
    """Delete the checkpoint's last commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(options.checkpoint.removeprefix("file:")) / "commits"
    last_batch_id = max(
        int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def make_counting_scorer(
    spark: SparkSession, model: Classifier
) -> tuple[Scorer, Accumulator]:
    """Return a scorer and an accumulator that counts the non-null texts it scores."""
    scored_count = spark.sparkContext.accumulator(0)

    def count_text(text: str | None) -> str | None:
        scored_count.add(int(text is not None))
        return text

    count_udf = F.udf(count_text, "string", useArrow=False).asNondeterministic()
    return (
        lambda messages: make_static_scorer(model)(
            messages.withColumn("text", count_udf("text"))
        ),
        scored_count,
    )

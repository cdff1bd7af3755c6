"""The CSV layouts that the jobs read and write: header names, column names and types."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple

from tonewatch.functions.labels import CLEAN, TOXIC
from tonewatch.operators.corpus import LABELED_TWEETS, SENTIMENT_TWEETS, SourceSpec


class Field(NamedTuple):
    header: str
    column: str
    type: str


@dataclass(frozen=True)
class Layout:
    """The ordered fields of a CSV format and their mapping to the corpus schema."""

    name: str
    fields: tuple[Field, ...]
    source: SourceSpec

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.column} {field.type}" for field in self.fields)

    @property
    def headers(self) -> list[str]:
        return [field.header for field in self.fields]

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]

    def with_label_map(self, label_map: Mapping[int | str, int]) -> Layout:
        """Return a copy of this layout with a different label mapping."""
        return replace(self, source=replace(self.source, label_map=label_map))


# Annotated tweets: an unnamed row ID, the total vote count, the votes per class and the majority class.
LABELED = Layout(
    "labeled",
    (
        Field("", "tweet_id", "bigint"),
        Field("count", "vote_count", "int"),
        Field("hate_speech", "hate_speech", "int"),
        Field("offensive_language", "offensive_language", "int"),
        Field("neither", "neither", "int"),
        Field("class", "tweet_class", "int"),
        Field("tweet", "tweet", "string"),
    ),
    LABELED_TWEETS,
)

# Tweets with sentiment labels, followed by author demographics and country statistics.
SENTIMENT = Layout(
    "sentiment",
    (
        Field("textID", "text_id", "string"),
        Field("text", "text", "string"),
        Field("selected_text", "selected_text", "string"),
        Field("sentiment", "sentiment", "string"),
        Field("Time of Tweet", "time_of_tweet", "string"),
        Field("Age of User", "age_of_user", "string"),
        Field("Country", "country", "string"),
        Field("Population -2020", "population_2020", "bigint"),
        Field("Land Area (Km)", "land_area_km", "double"),
        Field("Density (P/Km)", "density_p_km", "int"),
    ),
    SENTIMENT_TWEETS,
)

# The corpus, train and test datasets that the preparation job writes.
DATASET = Layout(
    "dataset",
    (
        Field("_c0", "tweet_id", "bigint"),
        Field("sentiment", "sentiment", "int"),
        Field("tweet", "tweet", "string"),
    ),
    SourceSpec(
        "dataset", "tweet_id", "tweet", "sentiment", {CLEAN: CLEAN, TOXIC: TOXIC}
    ),
)

UPLOAD_LAYOUTS = (LABELED, SENTIMENT)

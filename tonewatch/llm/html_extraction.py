"""Main-text extraction from shallow features of flat text blocks (after Kohlschütter et al., 2010).

A decision tree classifies each block using the word counts and link densities of the block and its neighbours, plus
hints from the surrounding markup. It is trained on a small table of labelled blocks. The bundled training set,
``labelled_blocks.csv``, describes synthetic pages with common layouts and can be extended with rows for other sites.
"""

from __future__ import annotations

import itertools
from importlib import resources

import numpy as np
import pyarrow as pa
import pyarrow.csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewatch.llm.kernels.arrays import chunk_slices
from tonewatch.llm.kernels.blocks import Block, Zone, block_features, split_blocks
from tonewatch.llm.kernels.decision_tree import Leaf, Split, grow_tree
from tonewatch.operators.frames import collect_bounded

LABELLED_COLUMNS = (
    "page",
    "position",
    "words",
    "link_density",
    "heading",
    "zone",
    "is_main",
)
MAX_LABELLED_BLOCKS = 20_000


def labelled_blocks(spark: SparkSession) -> DataFrame:
    """Load the labelled blocks bundled with the package."""
    with resources.files(__package__).joinpath("labelled_blocks.csv").open(
        "rb"
    ) as csv_file:
        return spark.createDataFrame(pyarrow.csv.read_csv(csv_file))


def train_block_tree(labelled: DataFrame, max_depth: int = 10) -> Leaf | Split:
    """Train the decision tree on at most ``MAX_LABELLED_BLOCKS`` rows.

    Rows with nulls are ignored. An empty training set produces a tree that rejects every block.
    """
    table = collect_bounded(
        labelled.select(*LABELLED_COLUMNS).dropna(),
        MAX_LABELLED_BLOCKS,
        "labelled blocks",
    )
    rows = table.sort_by([(name, "ascending") for name in LABELLED_COLUMNS]).to_pylist()
    pages = [
        [
            Block(
                row["words"],
                row["link_density"],
                row["heading"],
                Zone[row["zone"].upper()],
            )
            for row in page
        ]
        for _, page in itertools.groupby(rows, key=lambda row: row["page"])
    ]
    return grow_tree(
        _build_feature_matrix(pages),
        np.array([row["is_main"] for row in rows], bool),
        max_depth,
    )


def extract_main_text(
    pages: DataFrame, tree: Leaf | Split, html: str = "html"
) -> DataFrame:
    """Add ``text`` with all of the page's main-content blocks in order, one per line. Requires no shuffle.

    A single line break element becomes a space, and two in a row end a block. Null or empty HTML and pages without
    main content produce an empty string. Malformed markup is parsed on a best-effort basis. Every row is kept, and
    an existing ``text`` column is replaced.
    """

    @F.arrow_udf("string")
    def main_text(html_docs: pa.Array) -> pa.Array:
        texts = (
            _extract_main_texts(html_docs[row_slice].to_pylist(), tree)
            for row_slice in chunk_slices(html_docs)
        )
        return pa.array(itertools.chain.from_iterable(texts), pa.string())

    return pages.withColumn("text", main_text(F.make_valid_utf8(html)))


def _extract_main_texts(html_docs: list[str | None], tree: Leaf | Split) -> list[str]:
    pages = [split_blocks(html or "") for html in html_docs]
    predictions = iter(tree.predict(_build_feature_matrix(pages)).tolist())
    return [
        "\n".join([block.text for block in blocks if next(predictions)])
        for blocks in pages
    ]


def _build_feature_matrix(pages: list[list[Block]]) -> np.ndarray:
    return np.concatenate([block_features(blocks) for blocks in pages or [[]]])

"""Tests for tokenization and packing round trips and sequence counts, using synthetic texts."""

import itertools
import math
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, prose
from tests.support import brute_force
from tests.support.compare import assert_same_rows
from tonewatch.llm.kernels.genetic import Island
from tonewatch.llm.kernels.tokens import BulkEncoder
from tonewatch.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    pack_pieces,
    split_into_pieces,
)
from tonewatch.llm.queries import packed_pieces
from tonewatch.llm.tables import get_tokenizer_path
from tonewatch.operators.frames import create_small_df

FRAGMENTS = [
    *"aZéßİΣ世😀1.,'<- \n\t\v\x1c\x85\xa0\u0301\0",
    "'s",
    "'LL",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "The",
    "ǅ",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path())


@pytest.fixture(
    scope="module", params=[("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def encoders(request):
    filename, works_by_word = request.param
    encoder = BulkEncoder(Path(get_tokenizer_path(filename)).read_text())
    assert encoder.works_by_word == works_by_word
    return encoder, Tokenizer.from_file(get_tokenizer_path(filename))


def expected_pieces(tokenizer, rows, capacity):
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, piece in enumerate(itertools.batched(token_ids, capacity)):
            yield doc_id, piece_index, piece_index * capacity, len(piece), np.array(
                piece, "<u4"
            ).tobytes()


def validate_and_count_sequences(rows, capacity):
    """Assert that every sequence is contiguous and within ``capacity``, and return the sequence count."""
    sequence_lengths = {}
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths.get(row.sequence_id, 0)
        sequence_lengths[row.sequence_id] = row.offset + row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1
        ),
        min_size=1,
    )
)
def test_bulk_encoding_matches_reference_tokenizer(encoders, chunks):
    encoder, reference = encoders
    actual = [
        ids.to_pylist()
        for ids in encoder.encode([pa.array(texts, pa.string()) for texts in chunks])
    ]
    assert actual == [
        [reference.encode(text or "", add_special_tokens=False).ids for text in texts]
        for texts in chunks
    ]


def test_sequences_contain_every_piece_at_its_offset(spark, tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 5_000),
        "a " * 63,
        "a " * 64,
        *(prose(n, n) for n in range(30)),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    docs_df = create_small_df(
        spark, [(*row, "mine") for row in rows], f"{DOCUMENT_SCHEMA}, length string"
    ).repartition(3)
    packed_df = pack_pieces(
        split_into_pieces(docs_df, get_tokenizer_path(), 64),
        64,
        EvolutionConfig(pool_pieces=100),
    )
    assert_same_rows(
        packed_df.drop("sequence_id", "offset"), expected_pieces(tokenizer, rows, 64)
    )

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    pieces = packed_df.collect()
    assert validate_and_count_sequences(pieces, 64) == len(sequences)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in pieces
    )


def test_genetic_packing_beats_best_fit_on_exact_fit_triplets(spark):
    rng, lengths = random.Random(1), []
    for _ in range(40):
        first = rng.randint(380, 490)
        second = rng.randint(250, 255)
        lengths += [first, second, 1000 - first - second]
    island = Island(np.array(lengths), 1000, seed=[0])
    best_fit_count, _ = island.cost(island.founders()[0])
    pieces_df = create_small_df(
        spark,
        [(length, "mine", 0) for length in lengths],
        "length int, row string, offset int",
    )
    assert (
        validate_and_count_sequences(pack_pieces(pieces_df, 1000).collect(), 1000)
        < best_fit_count
    )


def test_piece_exceeding_capacity_raises(spark):
    with pytest.raises(Exception, match="lengths must be 1 to 8"):
        pack_pieces(create_small_df(spark, [(9,)], "length int"), 8)


def test_query_packs_sample_documents_near_optimally(spark, sample_dir, tokenizer):
    rows = [
        (row["doc_id"], row["text"])
        for row in brute_force.table(sample_dir, "documents")
    ]
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in expected_pieces(tokenizer, rows, 2048)
    ]
    packed_df = packed_pieces(spark, sample_dir)
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    assert (
        validate_and_count_sequences(packed_df.collect(), 2048)
        <= math.ceil(sum(piece[3] for piece in expected) / 2048) + 1
    )

"""Hyperdimensional text profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random bipolar vector. An n-gram's vector is the product of its letters' vectors, each rotated
by its position, and a text's profile is the sum over its n-grams. Signs are stored as bits, so a product is an XOR.
"""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tonewatch.llm.kernels.arrays import parent_indices, run_start_mask
from tonewatch.llm.kernels.words import GOLDEN_RATIO, splitmix64_mix

NGRAM_LETTERS = 3
NGRAMS_PER_BLOCK = 256
SPACE = ord(" ")


def bundle_profiles(
    texts: pa.Array, target_rows: np.ndarray, dimensions: int
) -> np.ndarray:
    """Add each text's profile to the output row given by ``target_rows``. Texts without letters contribute nothing.

    Each n-gram is weighted by the square root of its count in the text, so that one repeated word cannot dominate.
    """
    code_points, ngram_ids, text_ids, counts = _count_ngrams(texts)
    profiles = np.zeros((target_rows.max() + 1, dimensions), np.float32)
    for start in range(0, len(code_points), NGRAMS_PER_BLOCK):
        vectors = ngram_vectors(
            code_points[start : start + NGRAMS_PER_BLOCK], dimensions
        )
        block = slice(*np.searchsorted(ngram_ids, [start, start + len(vectors)]))
        flat_indices = (
            target_rows[text_ids[block]] * len(vectors) + ngram_ids[block] - start
        )
        weights = np.bincount(
            flat_indices, np.sqrt(counts[block]), len(profiles) * len(vectors)
        )
        profiles += weights.astype(np.float32).reshape(len(profiles), -1) @ vectors
    return profiles


def ngram_vectors(code_points: np.ndarray, dimensions: int) -> np.ndarray:
    """Return a bipolar vector per row of code points. Letter vectors are hash-derived, so any script is supported."""
    words = np.arange(dimensions // 64, dtype=np.uint64)
    bits = np.zeros((len(code_points), len(words)), np.uint64)
    for shift, letter in enumerate(code_points.T.astype(np.uint64)):
        bits ^= np.roll(
            splitmix64_mix(
                (letter[:, None] * np.uint64(len(words)) + words) * GOLDEN_RATIO
            ),
            shift,
            axis=1,
        )
    return (1 - 2 * np.unpackbits(bits.view(np.uint8), axis=1).view(np.int8)).astype(
        np.float32
    )


def _count_ngrams(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-grams' code points, then arrays of n-gram IDs, text IDs and counts sorted by n-gram."""
    alphabet, symbols, text_ids = _encode_letters(texts)
    span = NGRAM_LETTERS - 1
    codes = np.zeros(max(len(symbols) - span, 0), np.int64)
    for offset in range(NGRAM_LETTERS):
        codes = codes * len(alphabet) + symbols[offset : offset + len(codes)]
    keys = np.sort(
        (codes * len(texts) + text_ids[span:])[text_ids[span:] == text_ids[:-span]]
    )
    run_starts = np.flatnonzero(run_start_mask(keys))
    codes, text_ids = np.divmod(keys[run_starts], len(texts))
    is_new_ngram = run_start_mask(codes)
    code_points = alphabet[
        np.stack(
            np.unravel_index(codes[is_new_ngram], (len(alphabet),) * NGRAM_LETTERS),
            axis=1,
        )
    ]
    return (
        code_points,
        np.cumsum(is_new_ngram) - 1,
        text_ids,
        np.diff(run_starts, append=len(keys)),
    )


def _encode_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode texts as lower-case words delimited by single spaces, skipping texts without letters.

    Returns the alphabet, the symbols as indices into it, and the text ID of each symbol.
    """
    padded = [f" {text} " for text in pc.utf8_lower(texts).fill_null("").to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.int32)
    text_ids = parent_indices(np.array([len(value) for value in padded]))
    distinct_points = np.flatnonzero(np.bincount(code_points))
    category = np.array(
        [unicodedata.category(chr(point))[0] for point in distinct_points]
    )
    alphabet = np.append(SPACE, distinct_points[np.isin(category, ("L", "M"))])
    symbol_lookup = np.zeros(distinct_points[-1] + 1, np.int32)
    is_letter = np.zeros(distinct_points[-1] + 1, bool)
    symbol_lookup[alphabet], is_letter[distinct_points] = (
        np.arange(len(alphabet)),
        category == "L",
    )

    has_letter = np.zeros(len(texts), bool)
    has_letter[text_ids[is_letter[code_points]]] = True
    symbols = symbol_lookup[code_points]
    keep_mask = ((symbols != 0) | run_start_mask(symbols, text_ids)) & has_letter[
        text_ids
    ]
    return alphabet, symbols[keep_mask], text_ids[keep_mask]

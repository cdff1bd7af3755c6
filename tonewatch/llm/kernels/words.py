"""Vectorized 64-bit hashing of words and word n-grams."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tonewatch.llm.kernels.arrays import (
    flatten_bytes,
    parent_indices,
    concat_ranges,
    run_start_mask,
    start_offsets,
)

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def byte_classes(separators: str = string.whitespace, symbols: str = "") -> bytes:
    """Build the byte-to-class lookup table used to split words.

    A word is a run of bytes of the same class. Separators are dropped, and runs of symbols form separate words.
    """
    return bytes(
        0 if chr(byte) in separators else 2 if chr(byte) in symbols else 1
        for byte in range(256)
    )


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass(frozen=True)
class HashedWords:
    """A flat array of word hashes in text order, with the word count of each text."""

    hashes: np.ndarray
    counts: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, class_table: bytes) -> HashedWords:
        data, lengths = flatten_bytes(texts)
        class_ids = np.frombuffer(data.tobytes().translate(class_table), np.uint8)
        is_run_start = run_start_mask(class_ids)
        is_run_start[start_offsets(lengths)[lengths > 0]] = True
        starts = np.flatnonzero(is_run_start)
        sizes = np.diff(starts, append=len(data))
        is_word = class_ids[starts] != 0
        starts, sizes = starts[is_word], sizes[is_word]
        return cls(
            _hash_runs(data, starts, sizes),
            np.diff(np.searchsorted(starts, np.cumsum(lengths)), prepend=0),
        )

    @property
    def owners(self) -> np.ndarray:
        return parent_indices(self.counts)

    def per_text(self) -> list[np.ndarray]:
        return np.split(self.hashes, np.cumsum(self.counts)[:-1])

    def ngrams(self, n: int, keep_short: bool = False) -> HashedWords:
        """Hash each text's word n-grams. With ``keep_short``, a text of 1 to ``n - 1`` words yields one n-gram."""
        counts = np.maximum(self.counts - n + 1, keep_short & (self.counts > 0))
        starts = concat_ranges(start_offsets(self.counts), counts)
        word_counts = np.repeat(self.counts, counts)
        hashes = np.full(len(starts), n, np.uint64)
        for offset in range(n):
            hashes *= GOLDEN_RATIO
            hashes += self.hashes.take(starts + offset, mode="clip") * (
                offset < word_counts
            )
        return HashedWords(splitmix64_mix(hashes), counts)


def _hash_runs(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash variable-length byte runs in 8-byte blocks."""
    padded = np.append(data, np.zeros(8, np.uint8))
    uint64_windows = np.ndarray(len(data), "<u8", padded, strides=(1,))
    block_counts = (sizes + 7) >> 3
    block_offsets = concat_ranges(0, block_counts) << 3
    excess_bits = np.maximum(block_offsets + 8 - np.repeat(sizes, block_counts), 0) << 3
    blocks = uint64_windows[
        np.repeat(starts, block_counts) + block_offsets
    ] << excess_bits.view(np.uint64)
    block_hashes = splitmix64_mix(
        blocks + (block_offsets * 8 + excess_bits + 1).view(np.uint64) * GOLDEN_RATIO
    )
    return np.add.reduceat(block_hashes, start_offsets(block_counts))

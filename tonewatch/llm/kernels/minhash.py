"""Shingling, MinHash signatures and candidate pair verification for near-duplicate detection."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tonewatch.llm.kernels.arrays import flatten_bytes, run_start_mask, start_offsets
from tonewatch.llm.kernels.words import HashedWords, byte_classes

WHITESPACE_BYTE_CLASSES = byte_classes()
# Allowed shortfall in signature matches, in standard deviations. Misses under one in a million pairs at the threshold.
SIGNATURE_MARGIN = 5.5


@dataclass(frozen=True)
class MinHash:
    """Jaccard similarity threshold and MinHash LSH settings for near-duplicate detection.

    With the defaults, the probability that a pair shares no band is 5e-6 at similarity 0.75 and 5e-8 at 0.8.
    When lowering ``percent``, also lower ``band_rows``.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 4
    seed: int = 0

    @property
    def hashes(self) -> int:
        return self.bands * self.band_rows

    def is_similar(self, intersection_size, size, other_size):
        """Return whether the Jaccard similarity meets the threshold. Accepts scalars, arrays or columns."""
        return 100 * intersection_size >= self.percent * (
            size + other_size - intersection_size
        )

    def shingle_sets(self, texts: pa.Array) -> HashedWords:
        """Return each text's distinct shingle hashes in ascending order."""
        shingles = HashedWords.split(
            pc.ascii_lower(texts), WHITESPACE_BYTE_CLASSES
        ).ngrams(self.shingle_words, keep_short=True)
        sets = [
            sorted_hashes[run_start_mask(sorted_hashes)]
            for sorted_hashes in map(np.sort, shingles.per_text())
        ]
        return HashedWords(
            np.concatenate(sets), np.array([len(shingle_set) for shingle_set in sets])
        )

    def signatures(self, sets: HashedWords) -> np.ndarray:
        """Compute each set's MinHash signature using universal multiply-shift hashing. Empty sets get all zeros."""
        multipliers = np.random.default_rng(self.seed).integers(
            1 << 64, size=self.hashes, dtype=np.uint64
        )
        non_empty = sets.counts > 0
        starts = start_offsets(sets.counts)[non_empty]
        minima = [
            np.minimum.reduceat(sets.hashes * multiplier, starts)
            for multiplier in multipliers | np.uint64(1)
        ]
        signatures = np.zeros((len(non_empty), self.hashes), np.uint32)
        signatures[non_empty] = np.stack(minima, axis=1) >> np.uint64(32)
        return signatures

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Return enough verified edges to connect each probe in a tile to all of its near-duplicate targets.

        Skips pairs that are already in the same connected component, through their ``root`` or edges found here.
        """
        node, size, shared, is_probe = (
            np.asarray(tile[name]) for name in ("node", "size", "shared", "is_probe")
        )
        component = np.asarray(tile["root"]).copy()
        targets = np.flatnonzero(~is_probe)
        signatures = (
            flatten_bytes(tile["signature"].combine_chunks())[0]
            .view(np.uint32)
            .reshape(len(tile), -1)
        )
        sets = HashedWords(
            np.asarray(pc.list_flatten(tile["shingles"])).view(np.uint64), size
        ).per_text()
        edges = []
        for probe in np.flatnonzero(is_probe):
            can_match = self.is_similar(
                np.minimum(shared[probe], shared[targets]), size[probe], size[targets]
            )
            candidates = targets[can_match & (component[targets] != component[probe])]
            matches = np.count_nonzero(
                signatures[candidates] == signatures[probe], axis=1
            )
            candidates = candidates[
                np.argsort(-matches)[
                    : np.count_nonzero(matches >= self._least_agreement())
                ]
            ]
            while len(candidates):
                candidate = candidates[0]
                candidates = candidates[1:]
                if self.is_similar(
                    _intersection_size(sets[probe], sets[candidate]),
                    size[probe],
                    size[candidate],
                ):
                    edges.append((node[probe], node[candidate]))
                    component[component == component[candidate]] = component[probe]
                    candidates = candidates[component[candidates] != component[probe]]
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "root"]
        )

    def _least_agreement(self) -> float:
        threshold = self.percent / 100
        return self.hashes * threshold - SIGNATURE_MARGIN * math.sqrt(
            self.hashes * threshold * (1 - threshold)
        )


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    return np.count_nonzero(
        right.take(np.searchsorted(right, left), mode="clip") == left
    )

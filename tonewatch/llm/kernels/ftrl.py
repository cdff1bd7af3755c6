"""Hashed n-gram features and the FTRL-Proximal update (McMahan et al., 2013)."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tonewatch.llm.kernels.arrays import chunk_slices
from tonewatch.llm.kernels.words import HashedWords, byte_classes

WORD_AND_SYMBOL_CLASSES = byte_classes(symbols=string.punctuation)


@dataclass(frozen=True)
class Ftrl:
    """Feature hashing and optimiser settings. A state has two rows, z and n, with the bias in the last column."""

    buckets: int = 1 << 18
    longest_ngram: int = 2
    alpha: float = 30.0
    beta: float = 0.1
    l1: float = 0.003
    l2: float = 0.0001
    # The bias input is close to a common word's relative frequency, so that both weights learn at the same rate.
    bias_input: float = 0.05

    def empty_state(self) -> np.ndarray:
        return np.zeros((2, self.buckets + 1))

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative linearised loss plus the L1 and L2 penalties."""
        z, n = state
        return (
            -np.sign(z)
            * np.maximum(np.abs(z) - self.l1, 0)
            / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        )

    def learn(
        self, state: np.ndarray, texts: pa.Array, labels: np.ndarray
    ) -> np.ndarray:
        """Apply one update per example, in input order, and return the new state."""
        state = state.copy()
        for (buckets, values), label in zip(self._examples(texts), labels):
            z, n = active_state = state[:, buckets]
            weights = self.weights(active_state)
            gradient = (_sigmoid(weights @ values) - label) * values
            new_n = n + gradient**2
            state[:, buckets] = (
                z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights,
                new_n,
            )
        return state

    def probabilities(self, weights: np.ndarray, texts: pa.Array) -> np.ndarray:
        """Return the sigmoid of each text's sparse dot product with ``weights``."""
        margins = np.full(len(texts), weights[-1] * self.bias_input)
        for chunk in chunk_slices(texts):
            ngrams_by_order = self._ngrams(texts[chunk])
            sums = sum(
                np.bincount(grams.owners, weights[grams.hashes], len(grams.counts))
                for grams in ngrams_by_order
            )
            margins[chunk] += sums / np.maximum(
                sum(grams.counts for grams in ngrams_by_order), 1
            )
        return _sigmoid(margins)

    def _examples(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's bucket indices and relative n-gram frequencies, with the bias term appended."""
        for chunk in chunk_slices(texts):
            for ngrams_by_order in zip(
                *(grams.per_text() for grams in self._ngrams(texts[chunk]))
            ):
                buckets, counts = np.unique(
                    np.concatenate(ngrams_by_order), return_counts=True
                )
                yield np.append(buckets, self.buckets), np.append(
                    counts / counts.sum(), self.bias_input
                )

    def _ngrams(self, texts: pa.Array) -> list[HashedWords]:
        words = _mask_repeated_words(HashedWords.split(texts, WORD_AND_SYMBOL_CLASSES))
        ngrams = (words.ngrams(n) for n in range(1, self.longest_ngram + 1))
        return [
            HashedWords(
                (grams.hashes % np.uint64(self.buckets)).view(np.int64), grams.counts
            )
            for grams in ngrams
        ]


def _mask_repeated_words(words: HashedWords) -> HashedWords:
    """Replace each word that repeats one of the previous two with a placeholder token that encodes only the lag."""
    masked = words.hashes.copy()
    text_ids = words.owners
    for lag in (2, 1):
        masked[lag:][
            (words.hashes[lag:] == words.hashes[:-lag])
            & (text_ids[lag:] == text_ids[:-lag])
        ] = lag
    return HashedWords(masked, words.counts)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)

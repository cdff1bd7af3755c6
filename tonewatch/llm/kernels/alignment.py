"""Local alignment of word sequences (Smith and Waterman, 1981)."""

from __future__ import annotations

import numpy as np

MATCH = 2
MISMATCH = -1
GAP = -1


def align(query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its start and exclusive end word offsets in ``passage``."""
    score, query_end, end = _best_cell(query, passage)
    _, _, length = _best_cell(query[:query_end][::-1], passage[:end][::-1])
    return score, end - length, end


def _best_cell(query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the maximum score and the first cell that reaches it, in row-major order.

    Gap penalties within a row are applied with a cumulative maximum.
    """
    gap_penalties = GAP * np.arange(len(passage) + 1)
    row = np.zeros_like(gap_penalties)
    best = (0, 0, 0)
    for row_index, word in enumerate(query, start=1):
        row[1:] = np.maximum(
            row[:-1] + np.where(passage == word, MATCH, MISMATCH), row[1:] + GAP
        )
        row = np.maximum.accumulate(np.maximum(row, 0) - gap_penalties) + gap_penalties
        col_index = int(row.argmax())
        if row[col_index] > best[0]:
            best = (int(row[col_index]), row_index, col_index)
    return best

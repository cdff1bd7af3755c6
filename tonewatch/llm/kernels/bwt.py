"""Build Burrows-Wheeler transforms (BWTs) of string collections and merge them by interleave refinement.

A shard's BWT has one row per suffix, in sorted order, holding the byte before that suffix. An interleave lists the
rows of several shards in merged order. Stably sorting an interleave by each row's preceding symbol extends the
prefix by which it is sorted (Holt and McMillan, 2014). Rows that share that prefix form an interval. Singleton
intervals are resolved and skipped in later passes (Egidi and Manzini, 2017).

This implementation reuses interval IDs as symbols, and each pass sorts by as many symbols as fit in a sort key.
That triples the depth, so 400 bytes take 5 passes. The merge reads only the BWTs, never compares suffixes, and
preserves the row order within each shard.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tonewatch.llm.kernels.arrays import parent_indices, run_start_mask, start_offsets

# Symbols are bytes plus one, reserving 0 for the string terminator. UTF-8 has no byte 255, so this cannot overflow.
END = 0
# Two ranks and a position must fit in a 64-bit sort key.
MAX_SORTED_SYMBOLS = 1 << 21
# Number of backward traversal steps per batch. Finished strings are dropped after each batch.
WALK_STEPS = 64


@dataclass(frozen=True)
class UnresolvedIntervals:
    """The unresolved rows of an interleave in merged order, with the 1-based interval ID of each."""

    rows: np.ndarray
    numbers: np.ndarray


def transform(
    data: np.ndarray, lengths: np.ndarray, shard_ids: np.ndarray
) -> np.ndarray:
    """Return the concatenated BWTs of several shards. ``shard_ids`` gives each string's shard, ascending from 0."""
    symbols = np.insert(data + 1, np.cumsum(lengths), END)
    if len(symbols) >= MAX_SORTED_SYMBOLS:
        raise ValueError(
            f"at most {MAX_SORTED_SYMBOLS:,} symbols can be transformed at once"
        )
    return symbols[_suffix_array(symbols, np.repeat(shard_ids, lengths + 1)) - 1]


class MergedTransforms:
    """The BWTs of several shards. Rows and strings are numbered across all shards in input order.

    A ``copied`` shard holds strings that have duplicates, so each of its rows represents several equal suffixes.

    Refinement passes identify a row by its position in a backward traversal of all strings. Stepping back any number
    of symbols then takes one addition instead of a chain of random memory accesses.
    """

    def __init__(
        self, symbols: np.ndarray, shard_sizes: np.ndarray, copied: np.ndarray
    ) -> None:
        keys, next_row = _stable_sort(parent_indices(shard_sizes) << 8 | symbols)
        first_symbol = keys.astype(np.uint8)
        end_rows = np.flatnonzero(first_symbol == END)
        self._place_of, row_counts = _walk_back(next_row, end_rows)
        self.string_sizes = row_counts - 1
        self._string_starts = start_offsets(row_counts)
        self._copied = np.repeat(copied[keys[end_rows] >> 8], row_counts)
        self._first_symbol = _scatter(first_symbol, self._place_of, len(symbols))

    def repeated_intervals(self, depth: int) -> UnresolvedIntervals:
        """Return the intervals of two or more suffixes that share a prefix of at least ``depth`` bytes."""
        num_rows = len(self._place_of)
        positions = self._place_of
        interval_ids = np.ones(num_rows, np.uint32)
        symbol_at = np.pad(self._first_symbol, (0, depth))
        symbol_bytes = 1
        sorted_depth = 0
        while sorted_depth < depth and len(positions):
            symbols_per_key = (64 - len(positions).bit_length()) // int(
                symbol_at.max(initial=1)
            ).bit_length()
            step = min(symbols_per_key * symbol_bytes, depth - sorted_depth)
            positions, interval_ids = self._refine(
                positions, interval_ids, symbol_at, range(step, 0, -symbol_bytes)
            )
            symbol_at = _scatter(interval_ids, positions, num_rows + depth)
            symbol_bytes = sorted_depth = sorted_depth + step
        row_at = _scatter(np.arange(num_rows, dtype=np.int32), self._place_of, num_rows)
        return UnresolvedIntervals(row_at.take(positions), interval_ids)

    def locate(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the string ID and suffix length of each row, sorted by string and then by length."""
        positions = np.sort(self._place_of.take(rows))
        string_ids = parent_indices(
            np.diff(
                np.searchsorted(positions, self._string_starts), append=len(positions)
            )
        )
        return string_ids, positions - self._string_starts.take(string_ids)

    def _refine(
        self,
        positions: np.ndarray,
        interval_ids: np.ndarray,
        symbol_at: np.ndarray,
        steps: range,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run one pass: stably sort rows by the symbols ``steps`` back, then shift positions by the largest step.

        The symbols may overlap but leave no gaps. Symbol 0 marks a step past the start of a string or onto a resolved
        row, where no repeat can be extended.
        """
        symbol_bits = int(symbol_at.max()).bit_length()
        keys = np.zeros(len(positions), np.uint64)
        can_extend = np.ones(len(positions), bool)
        for step in steps:
            symbols = symbol_at[step:].take(positions)
            can_extend &= symbols != 0
            keys <<= symbol_bits
            keys |= symbols
        keys, order = _stable_sort(keys, np.flatnonzero(can_extend))
        positions = positions.take(order)
        positions += steps[0]
        is_start = run_start_mask(keys, interval_ids.take(order))
        is_unresolved = _non_singleton_mask(is_start) | self._copied.take(positions)
        return positions[is_unresolved], np.cumsum(
            is_start[is_unresolved], dtype=np.uint32
        )


def _walk_back(
    next_row: np.ndarray, end_rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Traverse the strings backwards from ``end_rows``. Return each row's position and each string's row count."""
    # The sentinel row represents "before the start of the string" and points to itself.
    sentinel = len(next_row)
    prev_row = _scatter(np.arange(sentinel, dtype=np.int32), next_row, sentinel + 1)
    prev_row[next_row[end_rows]] = prev_row[sentinel] = sentinel
    cursors = end_rows
    string_ids = np.arange(len(end_rows))
    row_counts = np.zeros(len(end_rows), np.int64)
    batches = []
    while len(cursors):
        visited_rows = np.empty((WALK_STEPS, len(cursors)), np.int64)
        for rows in visited_rows:
            rows[:] = cursors
            cursors = prev_row.take(rows)
        batches.append((string_ids, visited_rows))
        row_counts[string_ids] += np.count_nonzero(visited_rows != sentinel, axis=0)
        cursors, string_ids = (
            cursors[cursors != sentinel],
            string_ids[cursors != sentinel],
        )

    positions = np.empty(sentinel + 1, np.int32)
    starts = start_offsets(row_counts)
    for batch_index, (string_ids, visited_rows) in enumerate(batches):
        positions[visited_rows] = (
            starts[string_ids]
            + batch_index * WALK_STEPS
            + np.arange(WALK_STEPS)[:, None]
        )
    return positions[:sentinel].astype(np.int64), row_counts


def _suffix_array(symbols: np.ndarray, shard_ids: np.ndarray) -> np.ndarray:
    """Sort suffixes within each shard by prefix doubling, breaking ties by string order."""
    num_symbols = len(symbols)
    depth = (64 - num_symbols.bit_length() - int(shard_ids[-1]).bit_length()) // 8
    keys = shard_ids.astype(np.uint64)
    lookahead = symbols
    for _ in range(depth):
        keys = keys << np.uint64(8) | lookahead
        lookahead = np.roll(lookahead, -1) * (symbols != END)
    keys, suffixes = _stable_sort(keys)
    is_start = run_start_mask(keys) | (keys.astype(np.uint8) == END)

    suffix_array = suffixes.copy()
    rank = np.empty(num_symbols, np.int32)
    slots = np.arange(num_symbols)
    while True:
        sorted_ranks = np.maximum.accumulate(slots * is_start)
        rank[suffixes] = sorted_ranks
        unresolved = np.flatnonzero(_non_singleton_mask(is_start))
        if not len(unresolved):
            return suffix_array
        suffixes = suffixes.take(unresolved)
        slots = slots.take(unresolved)
        keys, order = _stable_sort(
            sorted_ranks.take(unresolved) * num_symbols + rank.take(suffixes + depth)
        )
        suffix_array[slots] = suffixes = suffixes.take(order)
        is_start = run_start_mask(keys)
        depth *= 2


def _non_singleton_mask(is_start: np.ndarray) -> np.ndarray:
    return ~(is_start & np.append(is_start[1:], True))


def _scatter(values: np.ndarray, indices: np.ndarray, size: int) -> np.ndarray:
    result = np.zeros(size, values.dtype)
    result[indices] = values
    return result


def _stable_sort(
    keys: np.ndarray, indices: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices, optionally restricted to the keys at ``indices``.

    Packing each key and index into one integer and sorting those is much faster than ``argsort``.
    """
    index_bits = len(keys).bit_length()
    packed = (
        keys.astype(np.uint64)
        if indices is None
        else keys.take(indices).astype(np.uint64, copy=False)
    )
    packed <<= index_bits
    packed |= (np.arange(len(keys)) if indices is None else indices).view(np.uint64)
    packed.sort()
    order = packed & (1 << index_bits) - 1
    packed >>= index_bits
    return packed, order.view(np.int64)

"""Split strings into overlapping passages so that identical windows always fall in passages with the same anchor.

A window's anchor is its minimiser: the smallest hash among its substrings of length ``anchor_bytes``. It depends only
on the window's content, and adjacent windows usually share it. A passage is a run of windows with the same anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from tonewatch.llm.kernels.arrays import flatten_bytes, run_start_mask, start_offsets
from tonewatch.llm.kernels.words import GOLDEN_RATIO, splitmix64_mix

PERIODIC_WINDOWS = 512
STEP_MULTIPLIERS = splitmix64_mix(np.arange(1, 33, dtype=np.uint64)) | np.uint64(1)


@dataclass(frozen=True)
class Passages:
    """Per-passage arrays: source string ID, byte offset, size, anchor, anchor occurrence count and content hash."""

    string: np.ndarray
    start: np.ndarray
    size: np.ndarray
    anchor: np.ndarray
    anchor_count: np.ndarray
    fingerprint: list[bytes]


def split_passages(strings: pa.Array, window: int, anchor_bytes: int) -> Passages:
    """Split strings into passages, with each window in exactly one. All strings must be at least ``window`` bytes."""
    data, lengths = flatten_bytes(strings)
    hashes = _substring_hashes(data, anchor_bytes)
    num_hashes = window - anchor_bytes + 1
    anchors = hashes
    for step in _doubling_steps(num_hashes):
        anchors = np.minimum(anchors[:-step], anchors[step:])

    offsets = start_offsets(lengths)
    is_start = run_start_mask(anchors)
    is_start[offsets] = True
    boundaries = np.append(np.flatnonzero(is_start), len(anchors))
    for run in np.flatnonzero(np.diff(boundaries) > 2 * num_hashes):
        lo, hi = boundaries[run : run + 2]
        is_start[lo:hi][
            _periodic_split_points(
                hashes[lo : hi + num_hashes - 1] == anchors[lo], num_hashes
            )
        ] = True
    starts = np.flatnonzero(is_start)
    string_ids = np.searchsorted(offsets, starts, "right") - 1
    num_windows = (
        np.minimum(
            np.append(starts[1:], len(anchors)),
            (offsets + lengths - window + 1)[string_ids],
        )
        - starts
    )
    starts, string_ids, num_windows = (
        values[num_windows > 0] for values in (starts, string_ids, num_windows)
    )

    spans = list(zip(starts.tolist(), num_windows.tolist()))
    content = memoryview(data)
    return Passages(
        string=string_ids,
        start=starts - offsets[string_ids],
        size=num_windows + window - 1,
        anchor=splitmix64_mix(anchors[starts]).view(np.int64),
        anchor_count=np.array(
            [
                np.count_nonzero(hashes[i : i + n + num_hashes - 1] == anchors[i])
                for i, n in spans
            ]
        ),
        fingerprint=[
            xxhash.xxh3_128_digest(content[i : i + n + window - 1]) for i, n in spans
        ],
    )


def merge_overlapping_passages(
    passages: list[bytes], groups: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each passage with the previous one in its group if they overlap by ``window - 1`` bytes.

    Merging neither adds nor drops windows. Returns the concatenated merged strings, and the size and group of each.
    """
    overlaps = [
        previous.endswith(passage[: window - 1])
        for previous, passage in zip([b"", *passages], passages)
    ]
    is_start = run_start_mask(groups) | ~np.array(overlaps)
    parts = [
        passage if is_first else passage[window - 1 :]
        for passage, is_first in zip(passages, is_start)
    ]
    sizes = np.add.reduceat([len(part) for part in parts], np.flatnonzero(is_start))
    return np.frombuffer(b"".join(parts), np.uint8), sizes, groups[is_start]


def _periodic_split_points(is_anchor: np.ndarray, hashes_per_window: int) -> list[int]:
    """Return the split points for a long run with a recurring anchor, as found in periodic text.

    Split points are aligned to anchor occurrences. The interior passages are then identical in every text with that
    period, and only the two short ones at the ends differ.
    """
    occurrences = np.flatnonzero(is_anchor)
    split_points = [occurrences[-1] - hashes_per_window + 2]
    next_index = 0
    while next_index < len(occurrences):
        split_points.append(occurrences[next_index])
        next_index = np.searchsorted(occurrences, split_points[-1] + PERIODIC_WINDOWS)
    return [
        point for point in split_points if point <= len(is_anchor) - hashes_per_window
    ]


def _substring_hashes(data: np.ndarray, size: int) -> np.ndarray:
    hashes = data * GOLDEN_RATIO
    for step, multiplier in zip(_doubling_steps(size), STEP_MULTIPLIERS):
        combined = hashes[:-step] * multiplier
        combined += hashes[step:]
        hashes = combined
    return hashes


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that extend a sliding-window aggregate from one element to ``width`` elements."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        yield step
        covered += step

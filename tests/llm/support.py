"""Synthetic text generators and brute-force reference implementations of the operators."""

import itertools
import random
import re
import string
from collections import Counter

DOCUMENT_SCHEMA = "doc_id bigint, text string"
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "a",
    "Éclair ÉCLAIR",
    "привет 世界 😀",
    "nul\0byte",
    "no\xa0break",
    "1234 !!",
]


def prose(
    seed,
    words,
    syllables=(
        "ka",
        "lo",
        "mi",
        "ster",
        "un",
        "pré",
        "do",
        "ñu",
        "ve",
        "th",
        "ing",
        "os",
    ),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def replace_random_words(text, seed, n_edits):
    """Replace ``n_edits`` randomly chosen words with unique placeholders."""
    words = text.split(" ")
    for i in random.Random(seed).sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def reference_components(n_nodes, edges):
    """Return each node's connected component as a set of node indices."""
    components = [{node} for node in range(n_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return components


def min_reachable_ids(ids, edges):
    components = reference_components(len(ids), edges)
    return [
        min((ids[node] for node in nodes if ids[node] is not None), default=None)
        for nodes in components
    ]


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0d]+", (text or "").translate(ASCII_LOWER))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def reference_near_duplicate_groups(rows):
    """Return (doc_id, n_shingles, component_id, kept) per (doc_id, text) row. Each component keeps its lowest ID."""
    ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [shingles(text) for _, text in rows]
    edges = [
        (i, j)
        for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2)
        if left and 4 * min(len(left), len(right)) >= 3 * max(len(left), len(right))
        if 7 * len(left & right) >= 3 * (len(left) + len(right))
    ]
    return [
        (doc_id, len(doc_shingles), root, doc_id == root)
        for doc_id, doc_shingles, root in zip(
            ids, shingle_sets, min_reachable_ids(ids, edges)
        )
    ]


def reference_repeated_spans(texts, window_size):
    """Return the maximal byte ranges covered by repeated windows in each text."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[i : i + window_size]
        for data in encoded
        for i in range(len(data) - window_size + 1)
    )
    result = []
    for data in encoded:
        spans = []
        for i in range(len(data) - window_size + 1):
            if window_counts[data[i : i + window_size]] > 1:
                start = spans.pop()[0] if spans and spans[-1][1] >= i else i
                spans.append((start, i + window_size))
        result.append(spans)
    return result


def bytes_outside_spans(text, spans):
    """Return the byte segments of ``text`` not covered by ``spans``."""
    data = (text or "").encode()
    boundaries = [0, *itertools.chain.from_iterable(spans), None]
    return [data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])]

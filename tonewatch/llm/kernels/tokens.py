"""Token ids of many texts, with each distinct word passed to the tokenizer only once."""

from __future__ import annotations

import itertools
import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tonewatch.llm.kernels.arrays import chunk_slices, list_array

TOKEN_IDS_TYPE = pa.list_(pa.uint32())
STEM_SUFFIX_PATTERN = r"^(?P<stem>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<rest>[[:punct:]].*|)$"
STEMS_PER_CALL = 256
# A tokenizer that keeps case or spacing, or merges across words, gives other ids for this text word by word.
TOKENIZER_PROBE_TEXT = (
    "  Don't STOP,the Éclair's 1,234.5\n\nsecond\tline...  (über-grand) x2 "
)


class BulkEncoder:
    """Gives the tokenizer's own ids, without special tokens around them.

    A tokenizer that ignores case and spacing and marks the ends of words is applied to the vocabulary of a batch
    instead of its texts, which is about eight times faster. Any other tokenizer gets the texts as they are.
    """

    def __init__(self, definition: str) -> None:
        # A task has one core, and every further thread would hold on to memory of its own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._ends_word = np.zeros(self._tokenizer.get_vocab_size(), bool)
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            # Distinct words never hit the model's cache, which would outlive it in the worker.
            self._tokenizer.model._resize_cache(0)
            self._ends_word[
                [
                    n
                    for token, n in self._tokenizer.get_vocab().items()
                    if token.endswith(suffix)
                ]
            ] = True
        trial = pa.array([TOKENIZER_PROBE_TEXT])
        self.works_by_word = next(self._by_word([trial])).equals(self._directly(trial))

    def encode(self, chunks: Sequence[pa.Array]) -> Iterator[pa.ListArray]:
        """For each chunk of texts, the list of ids of each text. A null text has none."""
        chunks = [texts.fill_null("") for texts in chunks]
        return (
            self._by_word(chunks) if self.works_by_word else map(self._directly, chunks)
        )

    def _by_word(self, chunks: Sequence[pa.Array]) -> Iterator[pa.ListArray]:
        split = [pc.ascii_split_whitespace(texts) for texts in chunks]
        text_edges = [words.offsets for words in split]
        coded = pa.chunked_array([words.values for words in split]).dictionary_encode()
        del split
        pa.default_memory_pool().release_unused()
        word_ids = self._vocabulary(coded.chunk(0).dictionary)
        for words, edges in zip(coded.chunks, text_edges, strict=True):
            yield _concat_lists(word_ids.take(words.indices), edges)

    def _vocabulary(self, words: pa.Array) -> pa.ListArray:
        """A word is encoded as its leading letters and the rest, since far fewer of either are distinct."""
        parts = pc.extract_regex(words, STEM_SUFFIX_PATTERN)
        stems = pc.utf8_lower(pc.struct_field(parts, "stem")).dictionary_encode()
        rests = pc.coalesce(pc.struct_field(parts, "rest"), words).dictionary_encode()
        part_ids = pa.concat_arrays(
            [self._stems(stems.dictionary), self._directly(rests.dictionary)]
        )
        halves = pa.concat_arrays(
            [
                stems.indices,
                pc.add(rests.indices, pa.scalar(len(stems.dictionary), pa.int32())),
            ]
        )
        alternating = halves.take(np.arange(len(halves)).reshape(2, -1).T.ravel())
        return _concat_lists(
            part_ids.take(alternating), np.arange(0, len(halves) + 1, 2)
        )

    def _stems(self, stems: pa.Array) -> pa.ListArray:
        """Plain words are encoded many to a call and told apart by their end marks."""
        lines = (
            " ".join(stems[at : at + STEMS_PER_CALL].to_pylist())
            for at in range(0, len(stems), STEMS_PER_CALL)
        )
        ids = self._directly(pa.array(lines, pa.string())).values.to_numpy()
        ends = np.flatnonzero(self._ends_word[ids])
        return (
            list_array(ids, np.diff(ends, prepend=-1))
            if len(ends) == len(stems)
            else self._directly(stems)
        )

    def _directly(self, texts: pa.Array) -> pa.ListArray:
        def encoded(rows: slice) -> pa.ListArray:
            encodings = self._tokenizer.encode_batch_fast(
                texts[rows].to_pylist(), add_special_tokens=False
            )
            return pa.array([encoding.ids for encoding in encodings], TOKEN_IDS_TYPE)

        return pa.concat_arrays(
            itertools.chain(
                [pa.array([], TOKEN_IDS_TYPE)], map(encoded, chunk_slices(texts))
            )
        )


def _concat_lists(lists: pa.ListArray, edges: pa.Array | np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of neighbouring edges."""
    return pa.ListArray.from_arrays(lists.offsets.take(edges), lists.values)

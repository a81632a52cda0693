"""Cache expensive computations per distinct word instead of repeating them for every occurrence.

Subword tokens do not cross word boundaries, so a text's token ids and likelihood can be derived from those
of its words, and most words in a corpus are repeats.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path
from typing import Any, Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from tallyhouse.llm.arrays import pack_bytes, iter_byte_chunks, unpack_bytes

VOCABULARY_DIR_ENV_VAR = "TOKENIZER_DIR"
TEXT_BYTES_PER_BATCH = 5 * 2**20
MEMO_BYTES = 32 * 2**20

Tool = TypeVar("Tool")


def read_vocabulary_file(path: str) -> bytes:
    """Read a vocabulary file, resolving relative paths against ``TOKENIZER_DIR``."""
    return (Path(os.environ.get(VOCABULARY_DIR_ENV_VAR, ".")) / path).read_bytes()


def split_words(
    texts: pa.Array, max_bytes: int | None = None
) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Split texts losslessly into words. Return each text's offset into the word array, and the array itself.

    A word starts at its leading space or newline, or at a comma or period that follows a letter.
    Words longer than ``max_bytes`` are split further.
    """
    offsets, data = unpack_bytes(texts)
    # In UTF-8, all non-ASCII whitespace has a lead byte of C2 or E1 to E3.
    is_non_space = (data > 0x20) & (data != 0xC2) & (data - np.uint8(0xE1) > 2)
    # A text's first byte must not affect how the previous text's trailing space is split.
    is_non_space[offsets[offsets < len(data)]] = False
    is_letter = (data | np.uint8(0x20)) - np.uint8(ord("a")) < 26
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[:-2] = (
        (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
    ) & is_non_space[1:]
    is_word_start[1:-1] |= is_letter[:-1] & (
        (data[1:] == ord(",")) | (data[1:] == ord("."))
    )
    is_word_start[offsets] = True
    word_offsets = np.flatnonzero(is_word_start)
    if max_bytes and len(
        oversized_indices := np.flatnonzero(np.diff(word_offsets) > max_bytes)
    ):
        for index in oversized_indices:
            is_word_start[word_offsets[index] : word_offsets[index + 1] : max_bytes] = (
                True
            )
        word_offsets = np.flatnonzero(is_word_start)
    return (
        np.searchsorted(word_offsets, offsets),
        pack_bytes(word_offsets, data).dictionary_encode(),
    )


class WordCache:
    """Caches a function's result for each word, using up to about :data:`MEMO_BYTES`.

    When full, it evicts the most recently added words, since frequent words tend to be seen early.
    """

    def __init__(self, result_type: pa.DataType, bytes_per_batch: int):
        self._bytes_at_once = bytes_per_batch
        self._words = pa.array([], pa.binary())
        self._results = pa.array([], result_type)

    def get(
        self, distinct_words: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        while self._words.nbytes + self._results.nbytes > MEMO_BYTES:
            n_retained = len(self._words) * 3 // 4
            self._words, self._results = (
                self._words[:n_retained],
                self._results[:n_retained],
            )
        # Look up cached words in the batch so that the hash table is built on the smaller side.
        batch_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        hit_indices = np.flatnonzero(batch_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[batch_indices[hit_indices]] = hit_indices
        uncached_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        results = [
            compute(words)
            for words in iter_byte_chunks(uncached_words, self._bytes_at_once)
        ]
        self._words, self._results = pa.concat_arrays(
            [self._words, uncached_words]
        ), pa.concat_arrays([self._results, *results])
        # Arrow's memory pool would otherwise retain the allocations from every previous cache size.
        pa.default_memory_pool().release_unused()
        return self._results.take(cache_indices)


class WorkerSingleton(Generic[Tool]):
    """Lazily builds one instance per Python worker from broadcast arguments and reuses it across tasks.

    The arguments are vocabularies and models, whose size does not depend on the corpus.
    """

    def __init__(self, factory: Callable[..., Tool], *arguments: Any):
        self._build = factory
        self._shared = SparkSession.active().sparkContext.broadcast(
            {"arguments": arguments}
        )

    def get(self) -> Tool:
        state = self._shared.value
        if "tool" not in state:
            state["tool"] = self._build(*state["arguments"])
        return state["tool"]

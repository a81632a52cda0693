"""Tokenize text using a tokenizer file from the ``tokenizers`` library.

Token ids are packed into binary values as little-endian unsigned 32-bit integers. Spark transfers these without
per-token processing, and data loaders can read them with ``numpy.frombuffer``.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import (
    byte_lengths,
    lengths_to_offsets,
    pack_bytes,
    iter_byte_chunks,
    unpack_bytes,
)
from tallyhouse.llm.columns import to_python_safe_text
from tallyhouse.llm.wordwise import (
    TEXT_BYTES_PER_BATCH,
    WorkerSingleton,
    WordCache,
    split_words,
    read_vocabulary_file,
)

TOKEN_ID_DTYPE = np.dtype("<u4")
_WORD_BYTES_PER_BATCH = 2**13
# Covers every type of word boundary and the characters that can appear on either side.
_PROBE_TEXT = "It's  a test, isn't it...\n\n  We'll see:\tin the 3.5% case (e.g.,  x_1.y).\r\nÜber \xa0ca.́ 中文 \n "


def token_ids(
    text: Column | str, tokenizer_file: str, end_id: int | None = None
) -> Column:
    """Return the untruncated token ids of each text, followed by ``end_id`` if provided.

    Null text is treated as empty. No special tokens are added, and special token strings are encoded as plain text.
    """
    encoder = WorkerSingleton(CachingEncoder, read_vocabulary_file(tokenizer_file))

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(
                encoder.get().encode, iter_byte_chunks(batch, TEXT_BYTES_PER_BATCH)
            )

    ids = F.arrow_udf(encode, "binary")(to_python_safe_text(text))
    return (
        ids
        if end_id is None
        else F.concat(ids, F.lit(np.array(end_id, TOKEN_ID_DTYPE).tobytes()))
    )


def token_count(text: Column | str, tokenizer_file: str) -> Column:
    """Count the tokens that :func:`token_ids` would return, without sending the ids back to the JVM."""
    encoder = WorkerSingleton(CachingEncoder, read_vocabulary_file(tokenizer_file))

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_byte_chunks(batch, TEXT_BYTES_PER_BATCH):
                yield pa.array(
                    byte_lengths(encoder.get().encode(texts))
                    // TOKEN_ID_DTYPE.itemsize,
                    pa.int64(),
                )

    return F.arrow_udf(count, "long")(to_python_safe_text(text))


def max_token_id(tokenizer_file: str) -> int:
    return max(
        Tokenizer.from_buffer(read_vocabulary_file(tokenizer_file)).get_vocab().values()
    )


class CachingEncoder:
    """Produces the same ids as the tokenizer, but caches them per word and only tokenizes cache misses.

    Caching requires that tokens never cross word boundaries. Other tokenizers fall back to encoding full texts.
    """

    def __init__(self, tokenizer_json: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = WordCache(pa.binary(), _WORD_BYTES_PER_BATCH)
        probe = pa.array([_PROBE_TEXT])
        self.wordwise = self._encode_wordwise(probe) == self._encode_each(probe)

    def encode(self, texts: pa.Array) -> pa.Array:
        if self.wordwise:
            return self._encode_wordwise(texts)
        return pa.concat_arrays(
            [
                self._encode_each(chunk)
                for chunk in iter_byte_chunks(texts, _WORD_BYTES_PER_BATCH)
            ]
        )

    def _encode_wordwise(self, texts: pa.Array) -> pa.Array:
        first_word_indices, words = split_words(texts)
        offsets, data = unpack_bytes(
            self._memo.get(words.dictionary, self._encode_each).take(words.indices)
        )
        return pack_bytes(offsets[first_word_indices], data)

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        strings = [
            text.decode()
            for text in texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
        ]
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ids = np.array(
            [token for encoding in encodings for token in encoding.ids], TOKEN_ID_DTYPE
        )
        return pack_bytes(
            lengths_to_offsets(np.fromiter(map(len, encodings), np.int64)), ids
        )

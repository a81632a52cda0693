"""Read and write a corpus as flat binary files of token ids, with Elias-Fano encoded document boundaries.

A corpus folder contains shards and a Parquet ``manifest`` table that lists them in order. Each shard has two files:

- ``NAME.ids``: the concatenated token ids of its documents, with no metadata, so the file can be memory-mapped.
  Ids are little-endian and 16 bits wide, or 32 bits if the vocabulary requires it.
- ``NAME.index``: a short header, then the document boundaries and document ids. Both are Elias-Fano encoded, so
  a boundary takes about 12 bits at 1,000 tokens per document, compared with 64 in a plain offset table.

Each task attempt writes to unique file names, and Spark commits the manifest rows of only one attempt.
A lost executor can therefore leave orphaned files, but cannot corrupt the corpus.
"""

from __future__ import annotations

import struct
from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from itertools import chain, count
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    pack_bytes,
    iter_byte_chunks,
    iter_chunk_slices,
)
from tallyhouse.llm.columns import to_python_safe_text
from tallyhouse.llm.elias_fano import EliasFano, encode
from tallyhouse.llm.tokens import TOKEN_ID_DTYPE, CachingEncoder, max_token_id
from tallyhouse.llm.wordwise import (
    TEXT_BYTES_PER_BATCH,
    WorkerSingleton,
    read_vocabulary_file,
)
from tallyhouse.operators.ranking import with_global_rank
from tallyhouse.storage.files import Folder, escape_glob

_MAGIC = b"THTOKEN1"
# Magic bytes, token id width in bytes, and minimum document id.
_HEADER = "<8sBq"
_TOKENS_PER_BATCH = 2**21
_MAX_SHARD_DOCUMENTS = 2**19
# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3"}
_MANIFEST_SCHEMA = pa.schema(
    [("name", pa.string())]
    + [
        (name, pa.int64())
        for name in (
            "task",
            "part",
            "least_id",
            "greatest_id",
            "n_docs",
            "n_tokens",
            "index_bytes",
        )
    ]
)
_DOCUMENTS_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("n_tokens", pa.int64()),
        ("ids", pa.binary()),
    ]
)


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = 2**27,
) -> DataFrame:
    """Tokenize ``text``, append ``end_id``, and write the token ids in ``doc_id`` order. Return the manifest.

    A shard is closed once it reaches ``shard_tokens``; documents are never split or truncated. Null or empty text
    encodes to just ``end_id``. Null document ids sort first. Rows with duplicate ids are all written, ordered by the
    CRC-32 of their text so that skewed ids are spread across tasks. Other columns are ignored, and empty input
    produces an empty manifest. The write fails if the folder already contains a manifest.

    Text is shuffled once to range-partition it by id, and each task streams its partition to its own files.
    Tokenizing and writing share one Python process, since a second would double memory use outside the JVM.
    """
    spark = documents.sparkSession
    uri = Folder(spark, folder).uri
    byte_width = 2 if max(max_token_id(tokenizer_file), end_id) < 2**16 else 4
    ordered = documents.select(
        F.col("doc_id").cast("long"), to_python_safe_text("text").alias("text")
    )
    ordered = ordered.withColumn("hash", F.crc32("text"))
    ordered = ordered.repartitionByRange("doc_id", "hash").sortWithinPartitions(
        "doc_id", "hash", "text"
    )
    encoder = WorkerSingleton(CachingEncoder, read_vocabulary_file(tokenizer_file))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _write_shards(
            _encode_documents(batches, encoder, end_id), uri, byte_width, shard_tokens
        )

    ordered.mapInArrow(
        write_partition, from_arrow_schema(_MANIFEST_SCHEMA)
    ).write.parquet(f"{uri}/manifest")
    return _read_manifest(spark, uri)


def read_token_files(
    spark: SparkSession, folder: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Read stored documents as ``doc_id``, ``start`` (token offset in the corpus), ``n_tokens`` and ``ids``.

    If ``between`` is set, seek to that inclusive range of document ids and read only those documents.
    """
    uri = Folder(spark, folder).uri
    manifest = _read_manifest(spark, uri)
    shards = with_global_rank(manifest, [F.col("task"), F.col("part")], "n_tokens")
    if between:
        shards = shards.where(
            (F.col("greatest_id") >= between[0]) & (F.col("least_id") <= between[1])
        )
    shards = shards.repartitionById(
        max(manifest.count(), 1), F.col("place").cast("int")
    )
    shards = shards.selectExpr("name", "running_n_tokens - n_tokens AS start")
    return shards.mapInArrow(
        partial(_read_shards, uri=uri, between=between),
        from_arrow_schema(_DOCUMENTS_SCHEMA),
    )


class ShardReader:
    """Provides random access to a shard's documents by position."""

    def __init__(self, uri: str, name: str):
        self._system, folder = _resolve_filesystem(uri)
        self._path = f"{folder}/{name}"
        with self._system.open_input_file(f"{self._path}.index") as file:
            index = file.read()
        magic, self._width, self._least_id = struct.unpack_from(_HEADER, index)
        if magic != _MAGIC:
            raise ValueError(f"{self._path}.index is not the index of a token file")
        self.boundaries = EliasFano(index, struct.calcsize(_HEADER))
        self._id_steps = EliasFano(index, self.boundaries.end)
        self._without_id = len(self) - len(self._id_steps)

    def __len__(self) -> int:
        return len(self.boundaries) - 1

    def position_of(self, doc_id: int) -> int:
        """Return the position of the first document whose id is at least ``doc_id``."""
        return self._without_id + bisect_left(self._id_steps, doc_id - self._least_id)

    def documents(
        self, start: int, stop: int, shard_start: int = 0
    ) -> Iterator[pa.RecordBatch]:
        """Yield batches of documents from position ``start`` (inclusive) to ``stop`` (exclusive)."""
        bounds = self.boundaries.take(np.arange(start, max(start, stop) + 1)).astype(
            np.int64
        )
        with self._system.open_input_file(f"{self._path}.ids") as file:
            if file.size() != self.boundaries[len(self)] * self._width:
                raise ValueError(
                    f"{self._path}.ids does not have the size that its index states"
                )
            for chunk in iter_chunk_slices(np.diff(bounds), _TOKENS_PER_BATCH):
                offsets = bounds[chunk.start : chunk.stop + 1]
                raw_bytes = file.read_at(
                    (offsets[-1] - offsets[0]) * self._width, offsets[0] * self._width
                )
                ids = pack_bytes(
                    offsets - offsets[0],
                    np.frombuffer(raw_bytes, f"<u{self._width}").astype(TOKEN_ID_DTYPE),
                )
                doc_ids = self._doc_ids(start + chunk.start, start + chunk.stop)
                yield pa.record_batch(
                    [doc_ids, shard_start + offsets[:-1], np.diff(offsets), ids],
                    schema=_DOCUMENTS_SCHEMA,
                )

    def _doc_ids(self, start: int, stop: int) -> pa.Array:
        id_offsets = self._id_steps.take(
            np.arange(max(start, self._without_id), stop) - self._without_id
        )
        non_null_ids = pa.array(id_offsets.view(np.int64) + self._least_id)
        return pa.concat_arrays(
            [pa.nulls(stop - start - len(non_null_ids), pa.int64()), non_null_ids]
        )


def _read_manifest(spark: SparkSession, uri: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).parquet(
        escape_glob(f"{uri}/manifest")
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )


def _encode_documents(
    batches: Iterator[pa.RecordBatch],
    encoder: WorkerSingleton[CachingEncoder],
    end_id: int,
) -> Iterator[tuple[int | None, np.ndarray]]:
    for batch in batches:
        encodings = chain.from_iterable(
            map(
                encoder.get().encode,
                iter_byte_chunks(batch["text"], TEXT_BYTES_PER_BATCH),
            )
        )
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), encodings):
            yield doc_id, np.append(
                np.frombuffer(ids.as_buffer(), TOKEN_ID_DTYPE),
                TOKEN_ID_DTYPE.type(end_id),
            )


def _write_shards(
    rows: Iterator[tuple[int | None, np.ndarray]],
    uri: str,
    byte_width: int,
    shard_tokens: int,
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = _resolve_filesystem(uri)
    partition_id = TaskContext.get().partitionId()
    part_counter = count()
    row = next(rows, None)
    while row:
        part = next(part_counter)
        doc_ids = []
        lengths = []
        n_tokens = 0
        name = f"shard-{partition_id:06d}-{part:04d}-{uuid4().hex}"
        filesystem.create_dir(folder)
        with filesystem.open_output_stream(
            f"{folder}/{name}.ids", buffer_size=2**22
        ) as file:
            while (
                row
                and n_tokens < max(shard_tokens, 1)
                and len(lengths) < _MAX_SHARD_DOCUMENTS
            ):
                doc_id, ids = row
                file.write(ids.astype(f"<u{byte_width}").tobytes())
                doc_ids += [] if doc_id is None else [doc_id]
                lengths.append(len(ids))
                n_tokens += len(ids)
                row = next(rows, None)
        index = _serialize_index(byte_width, doc_ids, lengths)
        with filesystem.open_output_stream(f"{folder}/{name}.index") as file:
            file.write(index)
        id_range = min(doc_ids, default=None), max(doc_ids, default=None)
        entry = (
            name,
            partition_id,
            part,
            *id_range,
            len(lengths),
            n_tokens,
            len(index),
        )
        yield pa.record_batch([[value] for value in entry], schema=_MANIFEST_SCHEMA)


def _serialize_index(byte_width: int, doc_ids: list[int], lengths: list[int]) -> bytes:
    min_id = min(doc_ids, default=0)
    id_offsets = np.array([doc_id - min_id for doc_id in doc_ids], np.uint64)
    return (
        struct.pack(_HEADER, _MAGIC, byte_width, min_id)
        + encode(lengths_to_offsets(lengths))
        + encode(id_offsets)
    )


def _read_shards(
    batches: Iterator[pa.RecordBatch], uri: str, between: tuple[int, int] | None
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for entry in batch.to_pylist():
            shard = ShardReader(uri, entry["name"])
            span = (
                (shard.position_of(between[0]), shard.position_of(between[1] + 1))
                if between
                else (0, len(shard))
            )
            yield from shard.documents(*span, entry["start"])

"""Tests for Elias-Fano encoding and token file round trips."""

import math
import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from tallyhouse.llm.elias_fano import EliasFano, encode
from tallyhouse.llm.settings import EXPORT_TOKENIZER
from tallyhouse.llm.token_files import ShardReader, read_token_files, write_token_files
from tests.comparing import rows
from tests.comparing import settings as session_settings
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    reference_token_ids,
    generate_text,
    add_conflicting_columns,
)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(0, 40) | st.integers(0, 2**64 - 1), max_size=700).map(sorted)
)
@example([0] * 2000 + [10**6] * 2000)
@example([2**64 - 1])
def test_elias_fano_round_trips_all_values(values):
    encoded = EliasFano(b"before" + encode(np.array(values, np.uint64)) + b"after", 6)
    assert encoded.take(np.arange(len(values))[::-1]).tolist() == values[::-1]
    with pytest.raises(IndexError):
        encoded[len(values)]


def test_encoded_size_is_near_theoretical_minimum():
    boundaries = np.cumsum(np.random.default_rng(0).integers(1, 2000, 100_000))
    min_bits_per_value = math.log2(boundaries[-1] / len(boundaries) * math.e)
    assert 8 * len(encode(boundaries)) / len(boundaries) < min_bits_per_value + 0.8


def test_encode_rejects_decreasing_values():
    with pytest.raises(ValueError):
        encode(np.array([2, 1]))


def expected_documents(records, end_id):
    sorted_records = sorted(
        records,
        key=lambda row: (
            row[0] is not None,
            row[0],
            zlib.crc32((row[1] or "").encode()),
        ),
    )
    encoded_docs = [
        [*reference_token_ids(row[1], EXPORT_TOKENIZER), end_id]
        for row in sorted_records
    ]
    starts = accumulate(map(len, encoded_docs), initial=0)
    return [
        (row[0], start, len(ids), np.array(ids, "<u4").tobytes())
        for row, start, ids in zip(sorted_records, starts, encoded_docs)
    ]


@pytest.mark.parametrize("end_id, stored_type", [(1, "<u2"), (70_000, "<u4")])
def test_edge_case_documents_round_trip_in_order(spark, tmp_path, end_id, stored_type):
    output_dir = tmp_path / "token files [100%]"
    expected = expected_documents(make_edge_case_documents(), end_id)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        docs_df = add_conflicting_columns(documents(spark, make_edge_case_documents()))
        manifest_df = write_token_files(
            docs_df, str(output_dir), EXPORT_TOKENIZER, end_id, shard_tokens=300
        )
    assert rows(read_token_files(spark, str(output_dir))) == rows(expected)

    shards = manifest_df.orderBy("task", "part").collect()
    assert (
        len({shard.task for shard in shards}) > 1
        and max(shard.part for shard in shards) > 0
    )
    stored_ids = np.concatenate(
        [
            np.memmap(output_dir / f"{shard.name}.ids", stored_type, "r")
            for shard in shards
        ]
    )
    assert stored_ids.astype("<u4").tobytes() == b"".join(row[3] for row in expected)

    expected_in_range = [
        row for row in expected if row[0] is not None and 7 <= row[0] <= 101
    ]
    assert rows(read_token_files(spark, str(output_dir), between=(7, 101))) == rows(
        expected_in_range
    )


def test_empty_input_writes_no_shards_and_overwrite_is_rejected(spark, tmp_path):
    assert write_token_files(
        documents(spark, []), str(tmp_path), EXPORT_TOKENIZER, 1
    ).isEmpty()
    assert rows(read_token_files(spark, str(tmp_path))) == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(
            documents(spark, [(1, "text")]), str(tmp_path), EXPORT_TOKENIZER, 1
        )


def test_ignores_failed_attempt_files_and_detects_truncated_shard(spark, tmp_path):
    records = [(doc_id, generate_text(doc_id)) for doc_id in range(5)]
    shard = write_token_files(
        documents(spark, records), str(tmp_path), EXPORT_TOKENIZER, 1
    ).first()
    (tmp_path / "shard-000000-0000-lost.ids").write_bytes(b"half")
    assert rows(read_token_files(spark, str(tmp_path))) == rows(
        expected_documents(records, 1)
    )

    (tmp_path / f"{shard.name}.ids").write_bytes(b"half")
    with pytest.raises(ValueError, match="size"):
        next(ShardReader(f"file:{tmp_path}", shard.name).documents(0, 1))

"""Tests the queries on the sample corpus against reference SQL, the reference tokenizer and held-out labels."""

import zlib
from collections import defaultdict
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.__main__ import main
from tallyhouse.llm.settings import CHAT_LIMITS, EXPORT_TOKENIZER, TRAINING_TOKENIZER
from tests.comparing import assert_same_rows, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    reference_token_ids,
    generate_text,
    write_documents,
)
from tests.llm.native import assert_native_execution


@pytest.fixture(scope="module")
def corpus(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory):
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"Home | News | Contact\n{generate_text(n // 2)}\n© {n}" for n in range(14)),
    ]
    records = [
        (n, text, None, None if n % 2 else "src0") for n, text in enumerate(texts)
    ]
    return write_documents(tmp_path_factory.mktemp("odd corpus"), records)


def read_document_column(data_dir, column):
    return dict(
        rows(pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", column]))
    )


def checksum(token_ids) -> int:
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


@pytest.mark.parametrize("dataset", ["corpus", "odd_corpus"])
@pytest.mark.parametrize(
    "name", ["line_quality", "documents_without_boilerplate", "near_duplicate_classes"]
)
def test_query_matches_reference_sql(spark, request, name, dataset):
    data_dir = request.getfixturevalue(dataset)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        assert_same_rows(
            getattr(queries, name)(spark, data_dir),
            connection.sql(queries.get_reference_sql(name)).to_arrow_table(),
        )


@pytest.mark.parametrize(
    "name", ["line_quality", "documents_without_boilerplate", "mixed_documents"]
)
def test_query_uses_only_built_in_functions(spark, corpus, name):
    assert_native_execution(lambda: getattr(queries, name)(spark, corpus))


def test_stored_token_ids_match_reference_tokenizer(spark, corpus):
    ids_by_doc = {
        doc_id: [*reference_token_ids(text, EXPORT_TOKENIZER), 1]
        for doc_id, text in read_document_column(corpus, "text").items()
    }
    starts = accumulate(map(len, ids_by_doc.values()), initial=0)
    expected = [
        (doc_id, start, len(ids), checksum(ids))
        for (doc_id, ids), start in zip(ids_by_doc.items(), starts)
    ]
    assert rows(queries.stored_token_ids(spark, corpus)) == expected


def test_packed_pieces_cover_all_documents_and_fill_sequences(spark, corpus):
    ids_by_doc = {
        doc_id: [*reference_token_ids(text, TRAINING_TOKENIZER), 0]
        for doc_id, text in read_document_column(corpus, "text").items()
    }
    pieces = queries.packed_pieces(spark, corpus).collect()
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(ids_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == checksum(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
        doc_offsets[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert max(sequence_lengths.values()) == 1024 and sum(
        sequence_lengths.values()
    ) > 0.99 * 1024 * len(sequence_lengths)
    totals = queries.tokens_by_context_limit(spark, corpus).first()
    assert totals.total_tokens + totals.total_docs == sum(doc_offsets.values())


def test_cli_writes_packed_chats(spark, corpus, tmp_path):
    main(["packed_chats", "--data", corpus, "--output", str(tmp_path / "packed")])
    sequences = pq.read_table(tmp_path / "packed").to_pydict()
    turns = pq.read_table(f"{corpus}/conversations.parquet").to_pylist()
    turn_lengths = [
        (turn["role"], len(reference_token_ids(turn["text"], TRAINING_TOKENIZER)) + 1)
        for turn in turns
    ]
    assert sum(sequences["n_tokens"]) == sum(length for _, length in turn_lengths)
    assert sum(sequences["n_loss_tokens"]) == sum(
        length for role, length in turn_lengths if role == "assistant"
    )
    assert max(sequences["n_loss_tokens"]) <= CHAT_LIMITS.loss_tokens
    assert np.mean(sequences["n_tokens"]) > 0.9 * CHAT_LIMITS.tokens


def test_predicts_language_of_held_out_documents(spark, corpus):
    labels = read_document_column(corpus, "lang")
    predictions = queries.predicted_languages(spark, corpus).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        n: zlib.crc32(str(n).encode()) % 4 == 2 for n in labels
    }
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.99
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    records = [
        (
            n,
            generate_text(n),
            "held" if zlib.crc32(str(n).encode()) % 4 == 2 else "seen",
        )
        for n in range(20)
    ]
    predictions_df = queries.predicted_languages(
        spark, write_documents(tmp_path, records)
    )
    assert set(rows(predictions_df.select("held_out", "lang_pred"))) == {
        (False, "seen"),
        (True, "seen"),
    }


def test_quality_filter_matches_quality_labels(spark, corpus):
    labeled_df = queries.line_quality(spark, corpus).join(
        queries.read_table(spark, corpus, "labels"), "doc_id"
    )
    pass_rates = dict(
        rows(
            labeled_df.filter("NOT base_failed")
            .selectExpr("quality", "int(kept)")
            .groupBy("quality")
            .avg("kept")
        )
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.01


def test_mixture_matches_target_weights(spark, corpus):
    words_by_domain = dict(
        rows(queries.mixed_documents(spark, corpus).groupBy("domain").sum("n_tokens"))
    )
    total_words = sum(
        len(text.split()) for text in read_document_column(corpus, "text").values()
    )
    shares = {domain: count / total_words for domain, count in words_by_domain.items()}
    assert shares == pytest.approx(
        {"web": 0.5, "edited": 0.3, "community": 0.2}, abs=0.02
    )

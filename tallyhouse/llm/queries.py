"""Corpus operators configured with production settings, each exposed as ``query(spark, folder)``.

The folder contains ``documents.parquet`` (doc_id, text, lang, source, n_chars) and, for chats,
``conversations.parquet`` (conv_id, turn, role, text).
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import settings
from tallyhouse.llm.boilerplate import drop_boilerplate
from tallyhouse.llm.language import train_language_model
from tallyhouse.llm.mixing import mix_documents
from tallyhouse.llm.near_duplicates import find_duplicate_clusters
from tallyhouse.llm.packing import build_chat_examples, pack_examples
from tallyhouse.llm.quality import LINE_RULE_NAMES, clean_lines
from tallyhouse.llm.token_counts import context_limit_totals, length_histogram
from tallyhouse.llm.token_files import read_token_files, write_token_files
from tallyhouse.llm.tokens import TOKEN_ID_DTYPE, token_ids
from tallyhouse.storage.files import escape_glob
from tallyhouse.storage.scratch import materialize, scratch_folder


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{escape_glob(str(folder))}/{name}.parquet")


def get_reference_sql(name: str) -> str:
    """Return the reference DuckDB SQL that defines the expected output of the named query."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files and read back each document's start offset, length and checksum."""
    output_uri = scratch_folder(spark).uri
    write_token_files(
        read_table(spark, folder),
        output_uri,
        settings.EXPORT_TOKENIZER,
        settings.EXPORT_END_ID,
    )
    return read_token_files(spark, output_uri).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def tokens_by_context_limit(spark: SparkSession, folder: str) -> DataFrame:
    """For each context limit, count the documents that fit and the tokens retained and dropped by truncation."""
    return context_limit_totals(
        length_histogram(read_table(spark, folder), settings.TRAINING_TOKENIZER)
    )


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, ``kept`` flag and text with failing lines removed."""
    base_metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    removed_count_cols = [f"n_{rule_name}_lines" for rule_name in LINE_RULE_NAMES]
    return clean_lines(read_table(spark, folder)).select(
        "doc_id",
        *base_metric_cols,
        "kept",
        *removed_count_cols,
        "lost_share",
        "clean_text",
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. The 25% of documents marked ``held_out`` are excluded from training."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    documents = read_table(spark, folder)
    model = train_language_model(
        documents.filter(~held_out), settings.LANGUAGE_VOCABULARY
    )
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), model.predict("text").alias("best")
    )
    return scored.select("doc_id", "held_out", "best.*").withColumnRenamed(
        "lang", "lang_pred"
    )


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines repeated across many documents from the same source, using the source as a proxy for the host."""
    return drop_boilerplate(
        read_table(spark, folder).select("doc_id", "source", "text"), "source"
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences and return each segment's position and a checksum of its packed token ids."""
    return explode_segments(pack_documents(read_table(spark, folder))).drop("ids")


def packed_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all conversations into training sequences where only assistant turns contribute to the loss."""
    turns = read_table(spark, folder, "conversations")
    examples = build_chat_examples(
        turns, settings.TRAINING_TOKENIZER, settings.TRAINING_END_ID
    )
    return pack_examples(
        materialize(examples), "conv_id", "ids", "loss_mask", settings.CHAT_LIMITS
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, and flag the canonical document as ``kept``."""
    clusters = find_duplicate_clusters(read_table(spark, folder))
    return clusters.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Resample the corpus to the target domain, language and source weights, using its word count as the budget."""
    levels = settings.mixture_level_columns()
    documents = read_table(spark, folder).select(
        "doc_id", levels[0].alias("domain"), "lang", "source", "text"
    )
    return mix_documents(documents, levels, settings.MIXTURE)


def pack_documents(documents: DataFrame) -> DataFrame:
    """Tokenize documents, append the end token to each, and pack them into training sequences."""
    ids = token_ids("text", settings.TRAINING_TOKENIZER, settings.TRAINING_END_ID)
    return pack_examples(documents, "doc_id", ids, limits=settings.DOCUMENT_LIMITS)


def explode_segments(sequences: DataFrame) -> DataFrame:
    """Return one row per document segment, with its ``ids`` sliced from the packed sequence."""

    def with_ids(segment: Column) -> Column:
        byte_offset, byte_length = (
            (segment[name] * TOKEN_ID_DTYPE.itemsize).cast("int")
            for name in ("offset", "length")
        )
        return segment.withField(
            "ids", F.substring("ids", byte_offset + 1, byte_length)
        )

    return sequences.select(
        "sequence_id", F.inline(F.transform("segments", with_ids))
    ).selectExpr(
        "example_id AS doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "example_tokens AS doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )

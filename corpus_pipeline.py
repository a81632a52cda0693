"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Every stage except
the last preserves the input schema: doc_id, text, lang, source, n_chars, plus any extra columns, which pass through
unchanged regardless of name. Empty input produces empty output, and no stage truncates long texts for performance.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import settings
from tallyhouse.llm.boilerplate import drop_boilerplate
from tallyhouse.llm.columns import WORD_PATTERN, get_unused_column_names
from tallyhouse.llm.language import filter_by_language, train_language_model
from tallyhouse.llm.mixing import mix_documents
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.queries import pack_documents, explode_segments, read_table
from tallyhouse.storage.scratch import materialize

# Sample the deduplicated corpus for at most one epoch. Without upsampling, reweighting requires a smaller mixture.
SINGLE_EPOCH_MIXTURE = replace(settings.MIXTURE, max_epochs=1, corpus_share=0.7)


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled rows and keep confidently classified rows, updating ``lang``.

    A null ``lang`` is filled with the prediction. Texts that are null, contain no letters or match no trained
    language are dropped. If no row is labelled, all rows are dropped.
    """
    return filter_by_language(
        docs, train_language_model(docs, settings.LANGUAGE_VOCABULARY)
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated across many documents from the same source, and update ``n_chars``.

    Texts that are null or have no words left are dropped.
    """
    column_aliases = _alias_conflicting_columns(docs, "n_lines_dropped")
    cleaned = drop_boilerplate(docs.withColumnsRenamed(column_aliases), "source").drop(
        *column_aliases
    )
    docs_with_words = cleaned.filter(F.col("text").rlike(WORD_PATTERN))
    return docs_with_words.withColumn("n_chars", F.length("text").cast("long")).toDF(
        *docs.columns
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate repeated rows, exact duplicates and near duplicates, keeping one row (the lowest id) per cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 70% of the corpus by word count using the target weights. A null language or source is its own stratum."""
    column_aliases = _alias_conflicting_columns(docs, "epoch", "n_tokens")
    mixed = mix_documents(
        docs.withColumnsRenamed(column_aliases),
        settings.mixture_level_columns(),
        SINGLE_EPOCH_MIXTURE,
    )
    return mixed.drop(*column_aliases).toDF(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences and return each segment with its position and ids. Null text counts as empty."""
    return explode_segments(pack_documents(docs))


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output as Parquet to the shared scratch directory."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _alias_conflicting_columns(docs: DataFrame, *output_columns: str) -> dict[str, str]:
    """Return temporary aliases for input columns that an operator's output columns would overwrite."""
    return dict(zip(output_columns, get_unused_column_names(docs, *output_columns)))

"""Language identification using one subword unigram model per language.

All languages share a fixed public vocabulary and differ only in their piece probabilities. The likelihood of a text
is summed over all segmentations of its words, so no single tokenization is imposed on every language.
The probabilities are fitted by expectation maximisation (EM), as in Kudo, "Subword Regularization" (2018).
"""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tallyhouse.llm.arrays import (
    byte_lengths,
    offsets_to_row_indices,
    iter_byte_chunks,
    iter_chunk_slices,
)
from tallyhouse.llm.columns import to_python_safe_text, get_unused_column_names
from tallyhouse.llm.lattice import Lattice, PieceTrie
from tallyhouse.llm.wordwise import (
    TEXT_BYTES_PER_BATCH,
    WorkerSingleton,
    WordCache,
    split_words,
    read_vocabulary_file,
)
from tallyhouse.storage.scratch import materialized

UNDETERMINED = "und"
MAX_LANGUAGES = 500
# Probability mass spread uniformly over the vocabulary so that no text has zero likelihood.
SMOOTHING = 1e-3
# Longer runs without whitespace are scored as several words, which bounds the lattice size for any text length.
MAX_WORD_BYTES = 1024
_LATTICE_CELLS = 2**18
_PREDICTION_TYPE = pa.struct(
    {"lang": pa.string()}
    | dict.fromkeys(("score", "nats_per_byte", "familiarity"), pa.float64())
)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A fitted language identification model. ``log_probabilities`` has shape (pieces, languages)."""

    languages: Sequence[str]
    pieces: Sequence[bytes]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, text: Column | str) -> Column:
        """Return a struct with the most likely ``lang`` of each full text, its posterior ``score``, and fit metrics.

        ``nats_per_byte`` is the negative log-likelihood per byte under that language. ``familiarity`` is the per-byte
        log-likelihood ratio against a uniform distribution over pieces. It is negative for out-of-distribution text,
        which ``score`` cannot detect because it only compares the trained languages with one another.

        Scoring is case-insensitive, and ties go to the first language by name. If the text is null or has no letters,
        or the model has no languages, the result is ``und`` with a score of 0 and null fit metrics.
        """
        scorer = WorkerSingleton(
            _Scorer,
            self.languages,
            self.pieces,
            self.log_priors,
            self.log_probabilities,
        )

        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                yield from map(
                    scorer.get().predict, iter_byte_chunks(batch, TEXT_BYTES_PER_BATCH)
                )

        # Mark the UDF non-deterministic so the optimizer does not re-evaluate it for a filter on its result.
        return F.arrow_udf(
            predict, from_arrow_type(_PREDICTION_TYPE)
        ).asNondeterministic()(to_python_safe_text(text))


def train_language_model(
    labelled_df: DataFrame,
    vocabulary_file: str,
    texts_per_language: int = 2000,
    iterations: int = 3,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model on rows with non-null ``text`` and ``lang``. ``vocabulary_file`` is a tiktoken rank file.

    Priors are estimated from all such rows. Piece probabilities are fitted on a seeded sample of at most
    ``texts_per_language`` distinct, untruncated texts per language. Word counts and expected piece counts are computed
    in Spark; only the model (one value per piece and language) is collected to the driver. Other columns are ignored.
    """
    pieces = read_pieces(vocabulary_file)
    labelled_df = labelled_df.where("text IS NOT NULL AND lang IS NOT NULL").select(
        "text", F.col("lang").cast("string")
    )
    counts = labelled_df.groupBy("lang").agg(
        F.count("*").alias("rows"), F.approx_count_distinct("text").alias("texts")
    )
    counts = counts.orderBy("lang").take(MAX_LANGUAGES + 1)
    distinct_counts = {row.lang: row.texts for row in counts}
    if len(distinct_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    log_probabilities = _to_smoothed_log_probs(
        np.ones((len(pieces), len(distinct_counts)))
    )
    if distinct_counts:
        trie = WorkerSingleton(PieceTrie, pieces)
        with materialized(
            _count_words(
                _sample_per_language(
                    labelled_df, distinct_counts, texts_per_language, seed
                )
            )
        ) as word_counts_df:
            for _ in range(iterations):
                log_probabilities = _to_smoothed_log_probs(
                    _compute_expected_counts(word_counts_df, trie, log_probabilities)
                )
    row_counts = np.array([row.rows for row in counts], float)
    return LanguageModel(
        list(distinct_counts),
        pieces,
        np.log(row_counts / row_counts.sum()),
        log_probabilities,
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    languages: Sequence[str] | None = None,
    min_familiarity: float = -0.5,
) -> DataFrame:
    """Keep rows whose ``text`` is classified as one of ``languages`` (default: all) with at least ``min_score``.

    Gibberish and unseen languages can receive any score, so they are filtered by ``min_familiarity`` instead. Its
    default is slightly below 0 to retain out-of-domain text in a trained language.

    ``lang`` is set to the prediction. Texts that are null or have no letters are dropped, duplicate rows are scored
    independently, and empty input produces empty output. Other columns pass through regardless of their names.
    """
    (prediction_col,) = get_unused_column_names(documents, "prediction")
    prediction = F.col(prediction_col)
    is_target_language = prediction["lang"].isin(
        list(model.languages if languages is None else languages)
    )
    meets_thresholds = (prediction["score"] >= min_score) & (
        prediction["familiarity"] >= min_familiarity
    )
    is_accepted = (
        is_target_language & (prediction["lang"] != UNDETERMINED) & meets_thresholds
    )
    scored_df = documents.withColumn(prediction_col, model.predict("text"))
    return (
        scored_df.where(is_accepted)
        .withColumn("lang", prediction["lang"])
        .drop(prediction_col)
    )


def read_pieces(vocabulary_file: str) -> list[bytes]:
    """Return the sorted, distinct pieces of a tiktoken rank file together with all 256 single bytes."""
    file_pieces = (
        b64decode(line.split()[0])
        for line in read_vocabulary_file(vocabulary_file).splitlines()
        if line
    )
    return sorted({*filter(None, file_pieces), *(bytes([byte]) for byte in range(256))})


def _sample_per_language(
    labelled_df: DataFrame, distinct_counts: dict[str, int], max_texts: int, seed: int
) -> DataFrame:
    """Downsample each language to roughly ``max_texts`` during the scan, then enforce that limit exactly.

    Sampling is by text hash, so duplicates are kept or dropped together and the rate is based on ``distinct_counts``.
    A rate based on row counts could produce an empty sample for a language that consists mostly of duplicates.
    """
    language_index = (
        F.array_position(F.lit(list(distinct_counts)), F.col("lang")).cast("int") - 1
    )
    hashed_df = labelled_df.select(
        language_index.alias("language"),
        "text",
        F.xxhash64(F.lit(seed), "text").alias("draw"),
    )
    sample_rate = F.get(
        F.lit([max_texts / max(count, 1) for count in distinct_counts.values()]),
        F.col("language"),
    )
    sampled_df = hashed_df.where(
        F.col("draw") / 2.0**64 + 0.5 <= sample_rate
    ).distinct()
    ranked_df = sampled_df.withColumn(
        "number",
        F.row_number().over(Window.partitionBy("language").orderBy("draw", "text")),
    )
    return ranked_df.where(F.col("number") <= max_texts).select(
        "language", to_python_safe_text("text").alias("text")
    )


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            yield language, batch.filter(pc.equal(batch["language"], language))


def _count_words(sample_df: DataFrame) -> DataFrame:
    def count_partition_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for language, batch in _split_by_language(batches):
            for texts in iter_byte_chunks(batch["text"], TEXT_BYTES_PER_BATCH):
                _, words = split_words(pc.utf8_lower(texts), MAX_WORD_BYTES)
                counts = np.bincount(
                    words.indices.to_numpy(), minlength=len(words.dictionary)
                )
                yield pa.record_batch(
                    {
                        "language": np.full(len(counts), language),
                        "word": words.dictionary,
                        "uses": counts,
                    }
                )

    partial_counts_df = sample_df.mapInArrow(
        count_partition_words, "language long, word binary, uses long"
    )
    return partial_counts_df.groupBy("language", "word").agg(
        F.sum("uses").alias("uses")
    )


def _compute_expected_counts(
    word_counts_df: DataFrame,
    trie: WorkerSingleton[PieceTrie],
    log_probabilities: np.ndarray,
) -> np.ndarray:
    broadcast_log_probs = word_counts_df.sparkSession.sparkContext.broadcast(
        np.ascontiguousarray(log_probabilities.T)
    )
    partial_counts_df = word_counts_df.mapInArrow(
        partial(_run_e_step, trie=trie, current=broadcast_log_probs),
        "language long, piece long, uses double",
    )
    # Sum as decimals so the model does not depend on aggregation order.
    total = F.sum(F.col("uses").cast("decimal(28,6)")).cast("double")
    counts_table = (
        partial_counts_df.groupBy("language", "piece")
        .agg(total.alias("uses"))
        .toArrow()
    )
    expected_counts = np.zeros_like(log_probabilities)
    expected_counts[
        counts_table["piece"].to_numpy(), counts_table["language"].to_numpy()
    ] = counts_table["uses"].to_numpy()
    return expected_counts


def _run_e_step(
    batches: Iterator[pa.RecordBatch],
    trie: WorkerSingleton[PieceTrie],
    current: Broadcast,
) -> Iterator[pa.RecordBatch]:
    expected_counts = np.zeros_like(current.value)
    for language, batch in _split_by_language(batches):
        for chunk in iter_chunk_slices(
            byte_lengths(batch["word"]), _LATTICE_CELLS // 4
        ):
            lattice = Lattice(trie.get(), batch["word"][chunk])
            expected_counts[language] += lattice.expected_counts(
                current.value[language], batch["uses"][chunk].to_numpy()
            )
    languages, pieces = np.nonzero(expected_counts)
    yield pa.record_batch(
        {
            "language": languages,
            "piece": pieces,
            "uses": expected_counts[languages, pieces],
        }
    )


def _to_smoothed_log_probs(counts: np.ndarray) -> np.ndarray:
    return np.log(
        (1 - SMOOTHING) * counts / np.maximum(counts.sum(axis=0), 1)
        + SMOOTHING / len(counts)
    )


class _Scorer:
    def __init__(
        self,
        languages: Sequence[str],
        pieces: Sequence[bytes],
        log_priors: np.ndarray,
        log_probabilities: np.ndarray,
    ):
        self._names = pa.array([*languages, UNDETERMINED], pa.string())
        self._trie = PieceTrie(pieces)
        self._log_priors = log_priors
        # The last column is a uniform baseline, used to compute familiarity.
        self._log_probabilities = np.column_stack(
            [log_probabilities, np.full(len(pieces), -np.log(len(pieces)))]
        )
        self._width = len(languages) + 1
        self._memo = WordCache(
            pa.list_(pa.float32(), self._width), _LATTICE_CELLS // self._width
        )

    def predict(self, texts: pa.Array) -> pa.Array:
        best_languages = np.full(len(texts), len(self._log_priors))
        scores, (nats_per_byte, familiarity) = np.zeros(len(texts)), np.full(
            (2, len(texts)), np.nan
        )
        valid_rows = np.flatnonzero(
            pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
        )
        if len(valid_rows) and len(self._log_priors):
            lowercased = pc.utf8_lower(texts.take(valid_rows))
            log_likelihoods = self._log_likelihoods(lowercased)
            log_joint = log_likelihoods[:, :-1] + self._log_priors
            best_languages[valid_rows] = log_joint.argmax(axis=1)
            scores[valid_rows] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
            nats_per_byte[valid_rows] = -log_likelihoods[
                np.arange(len(valid_rows)), best_languages[valid_rows]
            ] / byte_lengths(lowercased)
            familiarity[valid_rows] = (
                -log_likelihoods[:, -1] / byte_lengths(lowercased)
                - nats_per_byte[valid_rows]
            )
        metrics = [
            pa.array(values, mask=np.isnan(values))
            for values in (scores, nats_per_byte, familiarity)
        ]
        return pa.StructArray.from_arrays(
            [self._names.take(best_languages), *metrics], fields=list(_PREDICTION_TYPE)
        )

    def _log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        offsets, words = split_words(texts, MAX_WORD_BYTES)
        word_scores = (
            self._memo.get(words.dictionary, self._score_words)
            .flatten()
            .to_numpy()
            .reshape(-1, self._width)
        )
        text_indices = offsets_to_row_indices(offsets)
        word_indices = words.indices.to_numpy()
        return np.column_stack(
            [
                np.bincount(text_indices, column.take(word_indices), len(texts))
                for column in word_scores.T
            ]
        )

    def _score_words(self, words: pa.Array) -> pa.Array:
        word_scores = Lattice(self._trie, words).log_likelihoods(
            self._log_probabilities
        )
        return pa.FixedSizeListArray.from_arrays(
            word_scores.astype(np.float32).ravel(), self._width
        )

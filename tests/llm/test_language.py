"""Tests for the forward algorithm against brute-force segmentation, and for language identification on unseen text."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.language import filter_by_language, train_language_model
from tallyhouse.llm.lattice import Lattice, PieceTrie
from tallyhouse.llm.settings import LANGUAGE_VOCABULARY
from tests.comparing import rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    SCHEMA,
    documents,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)

VOCABULARY = [b"a", b"b", b"c", b"ab", b"ba", b"aa", b"abab", b"bcab", b"aaaaa"]
LOG_PROBABILITIES = np.log(
    np.random.default_rng(0).dirichlet(np.ones(len(VOCABULARY)), 3).T
)
NO_PREDICTION = ("und", 0.0, None, None)


def iter_segmentations(word: bytes):
    if not word:
        yield []
    for piece_id, piece in enumerate(VOCABULARY):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest] for rest in iter_segmentations(word[len(piece) :])
            )


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text("aabc", min_size=1, max_size=10).map(str.encode), min_size=1, max_size=5
    )
)
def test_lattice_sums_over_all_segmentations(words):
    lattice = Lattice(PieceTrie(VOCABULARY), pa.array(words))
    weights = np.arange(1, len(words) + 1)
    likelihoods, reference_counts = [], Counter()
    for word, weight in zip(words, weights):
        segmentations = [
            (piece_ids, np.exp(LOG_PROBABILITIES[piece_ids].sum(axis=0)))
            for piece_ids in iter_segmentations(word)
        ]
        likelihoods.append(sum(probability for _, probability in segmentations))
        for piece_ids, probability in segmentations:
            for piece_id in piece_ids:
                reference_counts[piece_id] += (
                    weight * probability[0] / likelihoods[-1][0]
                )
    assert np.allclose(lattice.log_likelihoods(LOG_PROBABILITIES), np.log(likelihoods))
    actual_counts = lattice.expected_counts(LOG_PROBABILITIES[:, 0], weights)
    assert np.allclose(
        actual_counts,
        [reference_counts[piece_id] for piece_id in range(len(VOCABULARY))],
    )


def test_long_word_does_not_underflow():
    (log_likelihood,) = Lattice(
        PieceTrie([b"a", b"aa"]), pa.array([b"a" * 5000])
    ).log_likelihoods(np.log([0.5, 0.5]))
    assert math.isclose(log_likelihood, math.log(2 / 3))
    (log_likelihood,) = Lattice(
        PieceTrie([b"a", b"aa"]), pa.array([b"a" * 5000])
    ).log_likelihoods(np.log([0.1, 1e-300]))
    assert math.isclose(log_likelihood, 5000 * math.log(0.1))


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        add_conflicting_columns(documents(spark, make_edge_case_documents())),
        LANGUAGE_VOCABULARY,
    )


def collect_predictions(spark, model, texts):
    scored_df = documents(spark, enumerate(texts)).select(
        "doc_id", model.predict("text").alias("best")
    )
    return [row[1:] for row in rows(scored_df.select("doc_id", "best.*"))]


def test_classifies_unseen_texts_without_truncation(spark, model):
    mixed_text = (
        generate_text("start", 3000, "aa") + "\n" + generate_text("rest", 9000, "bb")
    )
    texts = [
        generate_text("new", 8, "aa"),
        generate_text("new", 8, "bb").upper(),
        mixed_text,
        "qqq xxx 中文",
    ]
    aa_prediction, bb_prediction, mixed_prediction, unknown_prediction = (
        collect_predictions(spark, model, texts)
    )
    assert [aa_prediction[0], bb_prediction[0], mixed_prediction[0]] == [
        "aa",
        "bb",
        "bb",
    ]
    assert 0.99 < min(aa_prediction[1], bb_prediction[1], mixed_prediction[1]) <= 1
    assert unknown_prediction[2] > 3 * aa_prediction[2]
    assert np.allclose(np.exp(model.log_probabilities).sum(axis=0), 1)


def test_long_text_without_whitespace_is_not_truncated(spark, model):
    (prediction,) = collect_predictions(
        spark, model, ["tako" * 100_000 + "wolfbrück" * 1_000_000]
    )
    assert prediction[:2] == ("bb", 1.0)


def test_texts_without_letters_are_undetermined(spark, model):
    assert (
        collect_predictions(spark, model, [None, "", " \n", "12 + 3 \U0001f600"])
        == [NO_PREDICTION] * 4
    )


def test_filter_preserves_identified_rows_and_extra_columns(spark, model):
    records = [
        (1, generate_text("one", lang="bb"), None),
        (None, generate_text("two"), "bb"),
        (3, None, "aa"),
        (4, "42", "aa"),
    ] * 2
    corpus_df = add_conflicting_columns(documents(spark, records))
    filtered_df = filter_by_language(corpus_df, model)
    assert filtered_df.columns == [*SCHEMA.names, *CONFLICTING_COLUMN_NAMES]
    assert rows(filtered_df.select("doc_id", "lang", "score")) == rows(
        [(1, "bb", "score"), (None, "aa", "score")] * 2
    )
    assert rows(
        filter_by_language(corpus_df, model, languages=["bb"]).select("doc_id")
    ) == [(1,), (1,)]


def test_filter_drops_unknown_languages_and_gibberish_despite_high_confidence(
    spark, model
):
    # These texts are synthetic.
    unknown_texts = [
        "Wczoraj wieczorem szczególnie długo chodziliśmy",
        "xkq7zj9vbw qzx81kfj wvq0zzk",
        "Сегодня тепло",
    ]
    valid_texts = [
        generate_text("new", 5),
        generate_text("new", 5, "bb"),
        f"{generate_text('quoting')}\n{unknown_texts[0]}",
    ]
    assert collect_predictions(spark, model, unknown_texts)[0][1] > 0.99
    corpus_df = documents(spark, enumerate([*unknown_texts, *valid_texts]))
    assert {row.text for row in filter_by_language(corpus_df, model).collect()} == set(
        valid_texts
    )
    assert (
        filter_by_language(
            corpus_df, model, min_score=0, min_familiarity=-math.inf
        ).count()
        == 6
    )


def test_tie_resolves_to_first_language_and_is_filtered_out(spark):
    corpus_df = documents(spark, [(1, "same words", "zz"), (2, "same words", "yy")])
    tied_model = train_language_model(corpus_df, LANGUAGE_VOCABULARY, iterations=1)
    assert collect_predictions(spark, tied_model, ["words"])[0][:2] == ("yy", 0.5)
    assert filter_by_language(corpus_df, tied_model).isEmpty()


def test_training_sample_respects_per_language_limit(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    corpus_df = documents(
        spark, [(doc_id, letter, "aa") for doc_id, letter in enumerate(letters)]
    )
    fitted_model = train_language_model(
        corpus_df, LANGUAGE_VOCABULARY, texts_per_language=6, iterations=1
    )
    assert 0 < (fitted_model.log_probabilities > math.log(0.01)).sum() <= 6


def test_learns_language_from_mostly_duplicate_texts(spark):
    labeled_texts = [
        *((generate_text(n), "aa") for n in range(5)),
        *[(generate_text(n, lang="bb"), "bb") for n in range(2)] * 2000,
    ]
    corpus_df = documents(
        spark,
        [(doc_id, *labeled_text) for doc_id, labeled_text in enumerate(labeled_texts)],
    )
    fitted_model = train_language_model(
        corpus_df, LANGUAGE_VOCABULARY, texts_per_language=5, iterations=1
    )
    assert collect_predictions(spark, fitted_model, [generate_text("new", lang="bb")])[
        0
    ][:2] == ("bb", 1.0)


@pytest.mark.parametrize("records", [[], [(1, "no label", None), (2, None, "aa")]])
def test_identifies_no_language_without_labeled_training_texts(spark, records):
    empty_model = train_language_model(documents(spark, records), LANGUAGE_VOCABULARY)
    assert collect_predictions(spark, empty_model, ["some words"]) == [NO_PREDICTION]
    assert filter_by_language(documents(spark, records), empty_model).isEmpty()

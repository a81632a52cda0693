"""Line-level quality filtering: remove non-prose lines, then reject documents that lose too much text.

All logic uses per-row column expressions, so there is no shuffle and no Python on the executors.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import evaluate_once
from tallyhouse.llm.columns import (
    WORD_PATTERN,
    lines,
    null_to_empty,
    get_unused_column_names,
    split_words,
)

MIN_WORDS = 10
WINDOW_WORDS = 5
MAX_REPEAT_PERCENT = 20
LINE_RULE_NAMES = ("navigation", "boilerplate", "punctuation")

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_NOISE_PATTERN = r"[#*$%&|<>{}~^]|[!?]{2,}+"
_SENTENCE_END_PATTERN = r"""[.!?:;…。！？؟।]["'”’»)\]]*+\s*+\z"""
_MENU_SEPARATOR_PATTERN = r"[|•·›]|\s[»>/]\s"
# Link and button labels that appear on a line of their own.
MENU_LABELS = (
    "about us",
    "back to top",
    "contact us",
    "home",
    "log in",
    "main menu",
    "next page",
    "previous page",
    "read more",
    "sign in",
    "sign up",
    "skip to content",
)
# Phrases from legal notices, consent banners and other page boilerplate.
BOILERPLATE_PHRASES = (
    "©",
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)


@dataclass(frozen=True)
class LineRules:
    """Line filter settings and the maximum fraction of text a document may lose. The first matching rule applies.

    - navigation: the line is one of ``menu_labels``, or has three or more items between separators such as ``|``
      that average at most ``max_menu_item_chars`` characters.
    - boilerplate: the line contains one of ``notices`` and has at most ``max_notice_chars`` characters. A longer
      line that mentions cookies, for example, is treated as prose.
    - punctuation: the line lacks terminal punctuation, or has two or more noise matches (symbols or runs such as
      ``!!``) and more than ``max_noise_share`` matches per character.
    """

    menu_labels: Sequence[str] = MENU_LABELS
    max_menu_item_chars: int = 25
    notices: Sequence[str] = BOILERPLATE_PHRASES
    max_notice_chars: int = 200
    max_noise_share: float = 0.05
    max_lost_share: float = 0.5


def clean_lines(documents: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Add the cleaned ``text`` as ``clean_text``, a ``kept`` flag and quality metrics to each row.

    - ``n_navigation_lines``, ``n_boilerplate_lines``, ``n_punctuation_lines``: number of lines removed by each rule.
    - ``lost_share``: fraction of characters in non-blank lines that were removed. Blank lines are preserved.
    - The fields of :func:`compute_base_metrics`, computed on the original text.

    A document is kept unless ``base_failed`` is true or ``lost_share`` exceeds ``rules.max_lost_share``. Null or empty
    text gets zero counts and an empty ``clean_text``, and is rejected. Texts are evaluated without truncation,
    duplicate rows are evaluated independently, and empty input returns an empty DataFrame. Other columns pass
    through, but any with the same name as an output column are overwritten.
    """
    metrics_col, cleaning_col = get_unused_column_names(documents, "base", "cleaning")
    scored = documents.select(
        "*",
        compute_base_metrics("text").alias(metrics_col),
        _clean_text("text", rules).alias(cleaning_col),
    )
    results = {
        name: F.col(struct_col)[name]
        for struct_col in (metrics_col, cleaning_col)
        for name in scored.schema[struct_col].dataType.names
    }
    results["kept"] = ~results["base_failed"] & (
        results["lost_share"] <= rules.max_lost_share
    )
    scored = scored.drop(*results).select(
        "*", *(column.alias(name) for name, column in results.items())
    )
    return scored.drop(metrics_col, cleaning_col)


def compute_base_metrics(text: Column | str) -> Column:
    """Return a struct of quality metrics that apply regardless of cleaning. Words are split on ASCII whitespace.

    - ``n_words`` and ``word_chars``: number of words and their total length in characters.
    - ``n_symbols``: number of characters from ``#*$%&|<>``.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by 5-grams that occur more than once.
    - ``base_failed``: true if there are fewer than 10 words, or more than 20% of them are in repeated 5-grams.
    """
    text = null_to_empty(text)
    nonblank_lines = F.filter(lines(text), lambda line: line.rlike(WORD_PATTERN))

    def build_metrics(words: Column, n_repeated: Column) -> Column:
        n_words = F.size(words).cast("long")
        counts = {
            "n_words": n_words,
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_dup_lines": evaluate_once(
                nonblank_lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
            ),
            "n_repeat_words": n_repeated,
        }
        failed = (n_words < MIN_WORDS) | (
            100 * n_repeated > MAX_REPEAT_PERCENT * n_words
        )
        return F.struct(
            *(n.cast("long").alias(name) for name, n in counts.items()),
            failed.alias("base_failed"),
        )

    return evaluate_once(
        split_words(text),
        lambda words: evaluate_once(
            _count_repeated_words(words),
            lambda n_repeated: build_metrics(words, n_repeated),
        ),
    )


def first_failed_rule(line: Column, rules: LineRules = LineRules()) -> Column:
    """Return the name of the first rule the line fails, or null if it passes all rules."""
    length = F.length(line)
    is_short = length <= rules.max_notice_chars
    is_menu = evaluate_once(
        F.regexp_count(line, F.lit(_MENU_SEPARATOR_PATTERN)).cast("long") + 1,
        lambda n_items: (n_items >= 3)
        & (length <= n_items * rules.max_menu_item_chars),
    )
    is_label = is_short & line.rlike(
        rf"(?iU)\A\W*+{_build_alternation_pattern(rules.menu_labels)}\W*+\z"
    )
    is_noisy = evaluate_once(
        F.regexp_count(line, F.lit(_NOISE_PATTERN)),
        lambda n_matches: (n_matches >= 2)
        & (n_matches > length * rules.max_noise_share),
    )
    return (
        F.when(~line.rlike(WORD_PATTERN), F.lit(None))
        .when(is_label | is_menu, "navigation")
        .when(
            is_short & line.rlike(f"(?iu){_build_alternation_pattern(rules.notices)}"),
            "boilerplate",
        )
        .when(~line.rlike(_SENTENCE_END_PATTERN) | is_noisy, "punctuation")
    )


def _clean_text(text: Column | str, rules: LineRules) -> Column:
    def summarize(labeled_lines: Column) -> Column:
        def count_failures(rule_name: str) -> Column:
            return F.size(
                F.filter(labeled_lines, lambda line: line["fault"] == rule_name)
            ).cast("long")

        passed_lines = F.filter(labeled_lines, lambda line: line["fault"].isNull())[
            "line"
        ]
        failed_lines = F.filter(labeled_lines, lambda line: line["fault"].isNotNull())[
            "line"
        ]
        nonblank_lines = F.filter(
            labeled_lines["line"], lambda line: line.rlike(WORD_PATTERN)
        )
        removed_fraction = F.try_divide(
            F.length(F.concat_ws("", failed_lines)),
            F.length(F.concat_ws("", nonblank_lines)),
        )
        return F.struct(
            F.concat_ws("\n", passed_lines).alias("clean_text"),
            *(
                count_failures(rule_name).alias(f"n_{rule_name}_lines")
                for rule_name in LINE_RULE_NAMES
            ),
            F.coalesce(removed_fraction, F.lit(0.0)).alias("lost_share"),
        )

    labeled_lines = F.transform(
        lines(text),
        lambda line: F.struct(
            line.alias("line"), first_failed_rule(line, rules).alias("fault")
        ),
    )
    return evaluate_once(labeled_lines, summarize)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Most texts take a fast path: if all hashes are distinct, no n-gram repeats. Otherwise the n-grams
    themselves are sorted and compared, so hash collisions cannot affect the count.
    """
    n_ngrams = F.size(words) - (WINDOW_WORDS - 1)
    starts = F.sequence(F.lit(0), n_ngrams - 1)

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(WINDOW_WORDS)]

    def build_ngram_struct(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("window"), start.alias("start")
        )

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["window"].isin(
                F.get(sorted_ngrams, index - 1)["window"],
                F.get(sorted_ngrams, index + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(repeated_starts: Column) -> Column:
        increments = F.transform(
            repeated_starts,
            lambda start, index: F.least(
                start - F.get(repeated_starts, index - 1), F.lit(WINDOW_WORDS)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    hashes = F.transform(starts, lambda start: F.xxhash64(*get_ngram(start)))
    exact_count = evaluate_once(
        evaluate_once(
            F.sort_array(F.transform(starts, build_ngram_struct)), find_repeated_starts
        ),
        count_covered_words,
    )
    return (
        F.when(n_ngrams < 2, 0)
        .when(F.size(F.array_distinct(hashes)) == n_ngrams, 0)
        .otherwise(exact_count)
        .cast("long")
    )


def _build_alternation_pattern(phrases: Sequence[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, phrases))})" if phrases else "(?!)"

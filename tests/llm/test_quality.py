"""Tests for line-level quality rules and base metrics. The low-quality lines are synthetic."""

import random
import re
from collections import Counter

from tallyhouse.llm.quality import LineRules, clean_lines, first_failed_rule
from tests.comparing import rows
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
EXPECTED_LINE_FAILURES = {
    "A whole sentence.": None,
    'She asked: "Really?" \r': None,
    "Sales rose 5%.": None,
    "这是一句话。": None,
    " \t": None,
    "Bakers who use cookies as a base "
    + "for a cake with a long story " * 8
    + "know this.": None,
    "Home | News | Contact": "navigation",
    "Shop » Garden » Pots.": "navigation",
    "[Sign In]": "navigation",
    "We use cookies to improve this site.": "boilerplate",
    "© Example": "boilerplate",
    "A heading without an end": "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
    "word### word$$$ word.": "punctuation",
}


def reference_quality_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_base_metrics_match_reference_implementation(spark):
    rng = random.Random(0)
    noisy_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "é\t", "#", "\r\n"], k=size))
        for size in range(200)
    ]
    records = [*make_edge_case_documents(), *enumerate(noisy_texts, 1000)]
    quality_df = clean_lines(add_conflicting_columns(documents(spark, records)))
    assert rows(quality_df.select("doc_id", *BASE_METRIC_COLUMNS)) == rows(
        [(row[0], *reference_quality_metrics(row[1])) for row in records]
    )
    assert quality_df.filter("kept AND base_failed").isEmpty()
    assert rows(quality_df.select("base_", "`a.b`").distinct()) == [("base_", "a.b")]


def test_reports_first_failed_rule_per_line(spark):
    lines_df = documents(spark, enumerate(EXPECTED_LINE_FAILURES))
    assert (
        dict(rows(lines_df.select("text", first_failed_rule(lines_df.text))))
        == EXPECTED_LINE_FAILURES
    )


def test_rejects_document_only_above_max_lost_share(spark):
    body = generate_text(1, 30)
    body_chars = len(body.replace("\n", ""))
    with_boilerplate = f"Home | News | Contact\n{body}\n\nAll rights reserved."
    texts = [
        with_boilerplate,
        f"{body}\n{'x' * body_chars}",
        f"{body}\nx{'x' * body_chars}",
    ]
    docs_df = documents(spark, [*enumerate(texts), (3, None)])
    removed_count_columns = [
        "n_navigation_lines",
        "n_boilerplate_lines",
        "n_punctuation_lines",
    ]
    assert rows(
        clean_lines(docs_df).select(
            "doc_id", "kept", "clean_text", *removed_count_columns
        )
    ) == [
        (0, True, body + "\n", 1, 1, 0),
        (1, True, body, 0, 0, 1),
        (2, False, body, 0, 0, 1),
        (3, False, "", 0, 0, 0),
    ]
    strict_df = clean_lines(docs_df, LineRules(notices=(), max_lost_share=0.2)).filter(
        "kept"
    )
    assert rows(strict_df.select("doc_id", "n_boilerplate_lines")) == [(0, 0)]


def test_empty_input_returns_no_rows(spark):
    assert rows(clean_lines(documents(spark, []))) == []

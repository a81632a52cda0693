"""Tests for boilerplate line removal based on per-host document frequency. All hosts and pages are synthetic."""

from pyspark.sql import functions as F

from tallyhouse.llm.boilerplate import drop_boilerplate, host_of
from tests.comparing import rows, settings
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    add_conflicting_columns,
)


def run_boilerplate_removal(spark, pages, **options):
    records = [(doc_id, text, None, host) for doc_id, (host, text) in enumerate(pages)]
    result_df = drop_boilerplate(
        add_conflicting_columns(documents(spark, records)), "source", **options
    )
    return [
        row[1:] for row in rows(result_df.select("doc_id", "text", "n_lines_dropped"))
    ]


def test_line_frequency_is_computed_per_host(spark):
    small_host_pages = [("small", f"Footer\nStory {n}\n\n Footer \r") for n in range(3)]
    large_host_pages = [
        ("large", f"Story {n}" + "\nFooter" * (n < 3)) for n in range(12)
    ]
    result = run_boilerplate_removal(
        spark, small_host_pages + large_host_pages, max_ratio=0.25, min_pages=2
    )
    assert result == [(f"Story {n}\n", 2) for n in range(3)] + [
        (text, 0) for _, text in large_host_pages
    ]


def test_counts_duplicate_pages_once_and_skips_hosts_below_min_pages(spark):
    pages = [("copies", "Same\nText")] * 9 + [
        ("tiny", "Hello\nOne"),
        ("tiny", "Hello\nTwo"),
    ]
    assert run_boilerplate_removal(spark, pages, min_pages=3) == [
        (text, 0) for _, text in pages
    ]


def test_handles_null_hosts_null_texts_and_boilerplate_only_pages(spark):
    pages = [
        (None, "Menu"),
        (None, "Menu\nOne"),
        (None, "Two\nMenu"),
        (None, None),
        (None, ""),
        ("", "Menu"),
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert run_boilerplate_removal(spark, pages, min_pages=3) == [
            ("", 1),
            ("One", 1),
            ("Two", 1),
            (None, 0),
            ("", 0),
            ("Menu", 0),
        ]


def test_handles_page_with_many_lines(spark):
    content_lines = [f"Line {number}" for number in range(50_000)]
    pages = [("host", "\nMenu\n".join(content_lines)), ("host", "Menu\nOther")]
    assert run_boilerplate_removal(spark, pages, min_pages=2) == [
        ("\n".join(content_lines), len(content_lines) - 1),
        ("Other", 1),
    ]


def test_preserves_edge_case_rows_and_extra_columns(spark):
    corpus_df = add_conflicting_columns(documents(spark, make_edge_case_documents()))
    assert rows(drop_boilerplate(corpus_df, "source").drop("n_lines_dropped")) == rows(
        corpus_df.drop("n_lines_dropped")
    )
    assert run_boilerplate_removal(spark, []) == []


def test_extracts_host_from_url(spark):
    urls = F.lit(
        [
            "https://WWW.Shop.example:8080/a?b=c",
            "http://blog.shop.example",
            "no url",
            None,
        ]
    )
    (hosts,) = spark.range(1).select(F.transform(urls, host_of)).first()
    assert hosts == ["shop.example", "blog.shop.example", None, None]

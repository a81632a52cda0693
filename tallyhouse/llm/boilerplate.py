"""Remove boilerplate lines that repeat across a site's pages, such as headers, menus and footers.

Line frequency is computed per site, so a small site's footer is detected even if it is rare in the corpus, and a
common phrase is kept wherever it is not part of the template. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import as_column, evaluate_once
from tallyhouse.llm.columns import lines, get_unused_column_names, stripped, text_digest
from tallyhouse.operators.lookup import lookup
from tallyhouse.storage.scratch import materialize, materialized


def host_of(url: Column | str) -> Column:
    """Return the lowercase host of a URL without the ``www.`` prefix, or null if it has no host."""
    return F.regexp_replace(
        F.lower(F.try_parse_url(as_column(url), F.lit("HOST"))), r"^www\.", ""
    )


def drop_boilerplate(
    pages_df: DataFrame, host: Column | str, max_ratio: float = 0.01, min_pages: int = 5
) -> DataFrame:
    """Remove ``text`` lines that appear on more than ``max_ratio`` of their host's pages, and add ``n_lines_dropped``.

    A line must also appear on at least ``min_pages`` pages; otherwise a small host would lose all its lines. Lines
    are trimmed before comparison and counted once per page. Blank lines are kept.

    Texts are deduplicated per host for counting, so duplicate rows and mass copies are not mistaken for a template.
    Every input row is returned: null text stays null, and text with all lines removed becomes empty. Rows with a null
    host are treated as one host. Long texts are not truncated, a line exactly at ``max_ratio`` is kept, and empty input
    gives empty output. Other columns pass through, but an existing ``n_lines_dropped`` is replaced.

    Lines are counted by hash, with partial aggregation before the shuffle. Texts are shuffled at most once, to join
    with the line numbers to drop. The join key includes the text digest, so a large host does not cause skew.
    """
    host = as_column(host).cast("string")
    page_key_col, dropped_col = get_unused_column_names(pages_df, "page", "dropped")
    page_key = F.concat(
        text_digest("text"),
        F.coalesce(F.concat(F.lit("@"), host), F.lit("")).cast("binary"),
    )
    hashed_df = pages_df.select(
        page_key.alias(page_key_col),
        F.xxhash64(host).alias("host"),
        _hash_lines("text").alias("lines"),
    )

    with materialized(hashed_df.distinct()) as distinct_pages_df:
        exploded_df = distinct_pages_df.select(
            page_key_col, "host", F.posexplode("lines").alias("number", "line")
        )
        matched_df = lookup(
            exploded_df,
            _find_boilerplate_lines(distinct_pages_df, max_ratio, min_pages),
            ["host", "line"],
            "left_semi",
        )
        dropped_lines_df = materialize(
            matched_df.groupBy(page_key_col).agg(
                F.collect_list("number").alias(dropped_col)
            )
        )

    def concat_remaining_lines(all_lines: Column) -> Column:
        line_indices = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), dropped_col
        )
        return F.concat_ws(
            "\n", F.transform(line_indices, lambda index: all_lines[index])
        )

    joined_df = lookup(
        pages_df.withColumn(page_key_col, page_key).drop("n_lines_dropped"),
        dropped_lines_df,
        page_key_col,
    )
    output_cols = {
        "text": F.when(F.col(dropped_col).isNull(), F.col("text")).otherwise(
            evaluate_once(lines("text"), concat_remaining_lines)
        ),
        "n_lines_dropped": F.coalesce(F.array_size(dropped_col), F.lit(0)).cast("long"),
    }
    return joined_df.withColumns(output_cols).drop(page_key_col, dropped_col)


def _hash_lines(text_col: str) -> Column:
    """Return the hash of each trimmed line, or null for blank lines."""
    return F.transform(
        F.transform(lines(text_col), stripped),
        lambda line: F.when(line != "", F.xxhash64(line)),
    )


def _find_boilerplate_lines(
    distinct_pages_df: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return the boilerplate ``host`` and ``line`` hashes, materialized so that Spark can broadcast a small result."""
    host_counts_df = distinct_pages_df.groupBy("host").agg(
        F.count("*").alias("host_pages")
    )
    lines_df = distinct_pages_df.select(
        "host", F.explode(F.array_distinct("lines")).alias("line")
    ).filter("line IS NOT NULL")
    line_counts_df = (
        lines_df.groupBy("host", "line")
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= min_pages)
    )
    boilerplate_df = lookup(line_counts_df, host_counts_df, "host", "inner").filter(
        F.col("pages") / F.col("host_pages") > max_ratio
    )
    return materialize(boilerplate_df.select("host", "line"))

"""Text column expressions shared by several operators. All of them run in the JVM."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import as_column

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\x0b\x0c\r"
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(as_column(text).cast("string"), F.lit(""))


def to_python_safe_text(text: Column | str) -> Column:
    """Make text safe to decode in Python: nulls become empty and invalid UTF-8 becomes the replacement character.

    By default, Spark sends Arrow batches of up to 64 MB and holds several off-heap copies of each. This function
    therefore also sets the session's batch size limit to :data:`BATCH_BYTES`, unless one is already configured.
    """
    conf = SparkSession.active().conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    return F.make_valid_utf8(null_to_empty(text))


def split_words(text: Column | str) -> Column:
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    return F.size(split_words(text)).cast("long")


def lines(text: Column | str) -> Column:
    return F.split(null_to_empty(text), "\n")


def stripped(text: Column) -> Column:
    """Trim leading and trailing whitespace. Trimming by a character set is slow, so it runs only when needed."""
    needs_trim = F.substring(text, 1, 1).isin(*WHITE_SPACE)
    for character in WHITE_SPACE:
        needs_trim |= text.endswith(character)
    return F.when(needs_trim, F.btrim(text, F.lit(WHITE_SPACE))).otherwise(text)


def text_digest(text: Column | str) -> Column:
    """Return a 128-bit digest, wide enough to make collisions negligible in any corpus. Null is treated as empty."""
    return F.unhex(F.substring(F.sha2(null_to_empty(text), 256), 1, 32))


def get_unused_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Return temporary column names that no existing column name equals or ends with."""
    suffix = "_"
    while any(
        column.lower().endswith(name + suffix)
        for column in df.columns
        for name in base_names
    ):
        suffix += "_"
    return [name + suffix for name in base_names]

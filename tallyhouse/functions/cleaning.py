"""Cleaning rules for customer names, phone numbers, product names and missing labels."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName, quoted

# Placeholder for a missing name or category.
NOT_AVAILABLE = "NA"

# Customer names: invalid characters, and gaps that split a word.
NAME_INVALID_CHARS_PATTERN = r"[^a-zA-Z\s']"
NAME_GAPS_PATTERN = r"[\s']{2,}|([a-z])[\s']([a-z])"

# Phone numbers: the extension, the dialling prefix, and the length of a complete number.
PHONE_EXTENSION_PATTERN = r"x\d+"
PHONE_PREFIX_PATTERN = r"001[-.]"
PHONE_LENGTH = 10
# Captures the first three, the next three and the last four digits, which may overlap or be missing.
PHONE_GROUPS_PATTERN = r"^(?=(\d{3})?(\d{3})?)\d*?(\d{4})?$"

# Product names: the quotes enclosing a CSV field.
OUTER_QUOTES_PATTERN = r'^"|"$'


def fill_null_label(label: ColumnOrName) -> Column:
    """Replace a null label with 'NA'."""
    return F.coalesce(label, F.lit(NOT_AVAILABLE))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters only, so that ids and addresses in other scripts stay distinct."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def clean_customer_name(name: ColumnOrName) -> Column:
    """Remove invalid characters and the gaps they leave: 'Mi. .ra Vol#t' becomes 'Mira Volt'.

    A gap is two or more consecutive whitespace characters or apostrophes, or a single one between lowercase
    letters. A null name becomes 'NA', whereas a name without letters may end up empty.
    """
    sanitized = F.regexp_replace(F.trim(name), NAME_INVALID_CHARS_PATTERN, "")
    return fill_null_label(F.regexp_replace(sanitized, NAME_GAPS_PATTERN, "$1$2"))


def extract_phone_digits(phone: ColumnOrName) -> Column:
    """Extract the digits of a phone number, excluding its extension and dialling prefix.

    Strings too short to be a complete number return null, which also covers the spreadsheet value '#ERROR!'.
    """
    digits = F.regexp_replace(
        F.regexp_replace(phone, PHONE_EXTENSION_PATTERN, ""),
        rf"{PHONE_PREFIX_PATTERN}|\D",
        "",
    )
    return F.when(F.length(phone) >= PHONE_LENGTH, digits)


def clean_phone(phone: ColumnOrName) -> Column:
    """Lay a phone number out as its first three, next three and last four digits: '150-234-6789'.

    A group for which there are too few digits stays empty.
    """
    return F.regexp_replace(
        extract_phone_digits(phone), PHONE_GROUPS_PATTERN, "$1-$2-$3"
    )


def clean_product_name(name: ColumnOrName) -> Column:
    """Remove the CSV quoting that the raw table retains for names containing inch marks."""
    return F.replace(
        F.regexp_replace(name, OUTER_QUOTES_PATTERN, ""), F.lit('""'), F.lit('"')
    )


def with_clean_customer_names(table: DataFrame, column: str) -> DataFrame:
    """Apply :func:`clean_customer_name` to the given column, leaving the other columns unchanged."""
    return _transform_column(table, column, clean_customer_name)


def with_clean_phones(table: DataFrame, column: str) -> DataFrame:
    """Apply :func:`clean_phone` to the given column."""
    return _transform_column(table, column, clean_phone)


def with_clean_product_names(table: DataFrame, column: str) -> DataFrame:
    """Apply :func:`clean_product_name` to the given column."""
    return _transform_column(table, column, clean_product_name)


def escape_product_name(name: Column) -> Column:
    """Apply the raw table's CSV quoting to a name. :func:`clean_product_name` reverses it."""
    quote = F.lit('"')
    return F.when(
        name.contains('"'), F.concat(quote, F.replace(name, quote, F.lit('""')), quote)
    ).otherwise(name)


def _transform_column(
    table: DataFrame, column: str, func: Callable[[Column], Column]
) -> DataFrame:
    return table.withColumn(column, func(F.col(quoted(column))))

"""Audit where the master data rules discard or hide customer and product information."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.feeds import CUSTOMERS
from tallyhouse.functions.cleaning import (
    PHONE_LENGTH,
    clean_customer_name,
    clean_phone,
    extract_phone_digits,
)
from tallyhouse.plans.masters import get_current_records, state_sort_key

LETTER_PATTERN = "[A-Za-z]"
NON_ASCII_PATTERN = r"[^\x00-\x7F]"
SPACE_BETWEEN_LETTERS_PATTERN = r"\A[^A-Za-z]*+[A-Za-z][^ ]*+ [^A-Za-z]*+[A-Za-z]"


def find_cleaning_losses(raw_customers: DataFrame) -> DataFrame:
    """Return current customers whose name or phone is emptied, truncated or corrupted by cleaning, one row per finding."""
    customers = get_current_records(raw_customers, CUSTOMERS).withColumns(
        {
            "cleaned_name": clean_customer_name("customer_name"),
            "cleaned_phone": clean_phone("phone"),
        }
    )
    name = F.col("customer_name")
    cleaned_name = F.col("cleaned_name")
    phone = F.col("phone")
    cleaned_phone = F.col("cleaned_phone")
    has_merged_words = name.rlike(SPACE_BETWEEN_LETTERS_PATTERN) & ~cleaned_name.rlike(
        SPACE_BETWEEN_LETTERS_PATTERN
    )
    findings = F.array(
        _build_finding(
            "name_emptied", name, cleaned_name, ~cleaned_name.rlike(LETTER_PATTERN)
        ),
        _build_finding(
            "name_non_ascii", name, cleaned_name, name.rlike(NON_ASCII_PATTERN)
        ),
        _build_finding("name_one_word", name, cleaned_name, has_merged_words),
        _build_finding(
            "phone_dropped",
            phone,
            cleaned_phone,
            phone.isNotNull() & cleaned_phone.isNull(),
        ),
        _build_finding(
            "phone_digit_count",
            phone,
            cleaned_phone,
            F.length(extract_phone_digits(phone)) != PHONE_LENGTH,
        ),
    )
    return customers.select("customer_id", F.inline(findings)).filter(
        F.isnotnull("finding")
    )


def find_category_conflicts(product_master: DataFrame) -> DataFrame:
    """Return products whose category labels differ across states, with the state and labels used by the catalog."""
    label_counts = product_master.groupBy("product_id", "category", "sub_category").agg(
        F.count("*").alias("states"), F.min(state_sort_key()).alias("least")
    )
    products = label_counts.groupBy("product_id").agg(
        F.sum("states").alias("state_count"),
        F.count("*").alias("label_count"),
        F.min(F.struct("least", "category", "sub_category")).alias("chosen"),
    )
    return products.filter("label_count > 1").select(
        "product_id",
        "state_count",
        "label_count",
        F.col("chosen.least.state").alias("chosen_state"),
        "chosen.category",
        "chosen.sub_category",
    )


def _build_finding(
    label: str, raw: Column, cleaned: Column, condition: Column
) -> Column:
    return F.struct(
        F.when(condition, label).alias("finding"),
        raw.alias("raw_value"),
        cleaned.alias("cleaned_value"),
    )

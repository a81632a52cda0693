"""Repair raw product rows whose quoted name was split at a comma.

The name has an unclosed quote and its remainder is shifted into the following fields. One split moves
the state to ``unit_price`` and drops the price; two splits drop the state as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.feeds import LOAD_TIMESTAMP_COLUMN
from tallyhouse.functions.cleaning import clean_product_name

REPAIRED = "repaired"
NAME_ONLY = "name_only"
LOST = "lost"


def find_shifted_rows(raw_products: DataFrame) -> DataFrame:
    """Return rows with shifted fields, with the repair ``outcome`` and, where recovered, the state and cleaned name."""
    return (
        _with_repair(raw_products)
        .filter(_is_shifted())
        .select(
            "product_id",
            LOAD_TIMESTAMP_COLUMN,
            F.col("product_name").alias("raw_name"),
            clean_product_name("repair.product_name").alias("product_name"),
            "repair.state",
            "repair.outcome",
        )
    )


def repair_shifted_rows(raw_products: DataFrame) -> DataFrame:
    """Return all raw rows with shifted fields realigned and unrecoverable values set to null."""
    repaired_columns = {
        "product_name": F.col("repair.product_name"),
        "state": F.col("repair.state"),
        "unit_price": F.lit(None),
    }
    values = {
        name: F.when(_is_shifted(), value).otherwise(F.col(name))
        for name, value in repaired_columns.items()
    }
    return _with_repair(raw_products).withColumns(values).drop("repair")


def _with_repair(raw_products: DataFrame) -> DataFrame:
    two_field_name = F.concat("product_name", F.lit(","), "state")
    three_field_name = F.concat(two_field_name, F.lit(","), "unit_price")
    null_string = F.lit(None).cast("string")

    def build_repair(outcome: str, name: Column, state: Column) -> Column:
        return F.struct(
            F.lit(outcome).alias("outcome"),
            name.alias("product_name"),
            state.alias("state"),
        )

    repair = (
        F.when(
            _has_balanced_quotes(two_field_name),
            build_repair(REPAIRED, two_field_name, F.col("unit_price")),
        )
        .when(
            _has_balanced_quotes(three_field_name),
            build_repair(NAME_ONLY, three_field_name, null_string),
        )
        .otherwise(build_repair(LOST, null_string, null_string))
    )
    return raw_products.withColumn("repair", repair)


def _is_shifted() -> Column:
    name = F.col("product_name")
    return name.startswith('"') & ~_has_balanced_quotes(name)


def _has_balanced_quotes(text: Column) -> Column:
    return F.regexp_count(text, F.lit('"')) % 2 == 0

"""Identity resolution: find customer ids that belong, or may belong, to the same person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.feeds import CUSTOMERS, LOAD_TIMESTAMP_COLUMN
from tallyhouse.functions.cleaning import NOT_AVAILABLE, ascii_lower, clean_phone
from tallyhouse.functions.money import from_cents, sum_cents
from tallyhouse.operators.components import find_connected_components
from tallyhouse.operators.lookup import lookup
from tallyhouse.operators.near_matches import find_fuzzy_matches
from tallyhouse.plans.masters import get_current_records, drop_null_keys

# Matches a cleaned ten-digit phone number, excluding placeholders that repeat a single digit.
VALID_PHONE_PATTERN = r"^(?!(\d)(?:\1|-)*$)\d{3}-\d{3}-\d{4}$"


def find_duplicate_ids(raw_customers: DataFrame) -> DataFrame:
    """Return ids transitively linked to a lower id by shared emails or phones, with the lowest as ``master_id``.

    Ids that share a contact are each linked to the minimum id rather than pairwise, so a
    widely shared contact adds only one edge per id.
    """
    contacts = _extract_contacts(drop_null_keys(raw_customers, CUSTOMERS))
    contact_stats = contacts.groupBy("contact").agg(
        F.min("customer_id").alias("first_id"), F.count("*").alias("ids")
    )
    edges = lookup(
        contacts, contact_stats.filter("ids > 1"), "contact", "inner"
    ).select("customer_id", "first_id")
    return find_connected_components(edges).toDF("customer_id", "master_id")


def resolve_customers(raw_customers: DataFrame) -> DataFrame:
    """Map every customer id to its ``master_id`` (possibly itself) and the number of ids in its group."""
    duplicate_ids = find_duplicate_ids(raw_customers)
    resolved = _with_master_id(
        drop_null_keys(raw_customers, CUSTOMERS).select("customer_id").distinct(),
        duplicate_ids,
    )
    group_sizes = duplicate_ids.groupBy("master_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    return lookup(resolved, group_sizes, "master_id").fillna(1, "group_size")


def aggregate_profit_by_person(lines: DataFrame, identities: DataFrame) -> DataFrame:
    """Count purchasing ids and lines and sum profit per master id. An id not in the customer feed is its own master."""
    customer_totals = lines.groupBy("customer_id").agg(
        F.count("*").alias("lines"), sum_cents("profit").alias("cents")
    )
    grouped = _with_master_id(
        customer_totals.filter(F.isnotnull("customer_id")), identities
    ).groupBy("master_id")
    return grouped.agg(
        F.count("*").alias("buying_ids"),
        F.sum("lines").alias("line_count"),
        from_cents(F.sum("cents")).alias("profit"),
    )


def build_golden_records(customers: DataFrame, identities: DataFrame) -> DataFrame:
    """Merge each person's customer master rows into one golden record per master id.

    Each attribute takes the most recently loaded valid value, with ties going to the greatest value. This stops
    an id created with only a phone number from overwriting the address stored under another id.
    """
    validity_checks = {name: F.trim(name) != "" for name in CUSTOMERS.attributes} | {
        "customer_name": ~F.trim("customer_name").isin("", NOT_AVAILABLE),
        "email": F.col("email").contains("@"),
        "phone": F.col("phone").rlike(VALID_PHONE_PATTERN),
    }

    def get_latest_valid_value(name: str) -> Column:
        return F.max(
            F.when(validity_checks[name], F.struct(LOAD_TIMESTAMP_COLUMN, name))
        )[name].alias(name)

    grouped = _with_master_id(customers, identities).groupBy("master_id")
    return grouped.agg(
        F.count("*").alias("id_count"),
        *map(get_latest_valid_value, CUSTOMERS.attributes),
    )


def find_similar_names(raw_customers: DataFrame) -> DataFrame:
    """Return pairs of customers in the same city whose normalized names are within an edit distance of one."""
    normalized_name = ascii_lower(F.regexp_replace("customer_name", "[^A-Za-z]", ""))
    names = (
        get_current_records(raw_customers, CUSTOMERS)
        .select("customer_id", "city", normalized_name)
        .toDF("id", "block", "text")
    )
    pairs = find_fuzzy_matches(names.filter("block IS NOT NULL AND text <> ''"))
    return pairs.toDF("customer_id_a", "customer_id_b", "city", "distance")


def _extract_contacts(customers: DataFrame) -> DataFrame:
    """Return the distinct valid emails and phones per id. Only emails contain '@', so both can share one column."""
    email = F.when(F.col("email").contains("@"), ascii_lower(F.trim("email")))
    phone = F.regexp_extract(clean_phone("phone"), VALID_PHONE_PATTERN, 0)
    contacts = customers.select(
        "customer_id", F.explode(F.array(email, phone)).alias("contact")
    )
    return contacts.filter("contact <> ''").distinct()


def _with_master_id(df: DataFrame, identities: DataFrame) -> DataFrame:
    joined = df.join(
        identities.select("customer_id", "master_id"), "customer_id", "left"
    )
    return joined.withColumn("master_id", F.coalesce("master_id", "customer_id"))

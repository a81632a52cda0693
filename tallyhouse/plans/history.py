"""SCD Type 2 history of the master tables, point-in-time enrichment and late-arriving dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.feeds import CUSTOMERS, PRODUCTS, LOAD_TIMESTAMP_COLUMN, Feed
from tallyhouse.functions.cleaning import fill_null_label
from tallyhouse.functions.days import batch_day
from tallyhouse.operators.lanes import JoinFn
from tallyhouse.operators.latest import latest_per_key
from tallyhouse.operators.lookup import lookup
from tallyhouse.operators.temporal import (
    lookup_as_of,
    build_scd2_versions,
    join_scd2_on_batch_day,
)
from tallyhouse.plans.lines import CUSTOMER_ATTRIBUTES, PRODUCT_ATTRIBUTES
from tallyhouse.plans.masters import (
    clean_customers,
    clean_products,
    get_daily_records,
    drop_null_keys,
    deduplicate_products,
    state_sort_key,
)

CLEANERS = {CUSTOMERS.name: clean_customers, PRODUCTS.name: clean_products}


def build_master_history(
    raw: DataFrame, feed: Feed, prior_versions: DataFrame | None = None
) -> DataFrame:
    """Build SCD Type 2 versions from the cleaned daily records of each customer or (product, state) pair.

    ``prior_versions`` holds the versions that began before the first day of ``raw``; the result extends them.
    """
    daily_records = CLEANERS[feed.name](get_daily_records(raw, feed)).select(
        *feed.columns, "batch_day"
    )
    if prior_versions is not None:
        daily_records = daily_records.union(
            prior_versions.select(*feed.columns, "valid_from")
        )
    return build_scd2_versions(daily_records, feed.key, feed.attributes)


def enrich_as_of_load_time(
    lines: DataFrame, raw_customers: DataFrame, raw_products: DataFrame
) -> DataFrame:
    """Add the country and category as of each line's load timestamp, with the matched records' timestamps.

    Later loads cannot change the result, so reruns are reproducible. ``lines`` is scanned several times.
    """
    customers = latest_per_key(
        drop_null_keys(raw_customers, CUSTOMERS), ["customer_id", LOAD_TIMESTAMP_COLUMN]
    ).select("customer_id", LOAD_TIMESTAMP_COLUMN, "country")
    products = latest_per_key(
        drop_null_keys(raw_products, PRODUCTS), ["product_id", LOAD_TIMESTAMP_COLUMN]
    ).select(
        "product_id",
        LOAD_TIMESTAMP_COLUMN,
        fill_null_label("category").alias("category"),
    )
    with_customer = lookup(
        lines,
        lookup_as_of(lines, customers, "customer_id", "customer_stamp"),
        ["customer_id", LOAD_TIMESTAMP_COLUMN],
    )
    enriched = lookup(
        with_customer,
        lookup_as_of(lines, products, "product_id", "product_stamp"),
        ["product_id", LOAD_TIMESTAMP_COLUMN],
    )
    return enriched.select(
        *lines.columns, "country", "customer_stamp", "category", "product_stamp"
    )


def enrich_as_of_batch_day(
    lines: DataFrame,
    raw_customers: DataFrame,
    raw_products: DataFrame,
    join_fn: JoinFn = lookup,
) -> DataFrame:
    """Add each line's ``batch_day`` and its customer and product attributes as of the end of that day."""
    customers = build_scd2_versions(
        clean_customers(get_daily_records(raw_customers, CUSTOMERS)),
        ["customer_id"],
        CUSTOMER_ATTRIBUTES,
    )
    products = build_scd2_versions(
        clean_products(_daily_catalog(raw_products)), ["product_id"], PRODUCT_ATTRIBUTES
    )
    with_batch_day = lines.withColumn("batch_day", batch_day())
    return join_scd2_on_batch_day(
        join_scd2_on_batch_day(with_batch_day, customers, "customer_id", join_fn),
        products,
        "product_id",
        join_fn,
    )


def find_late_arrivals(
    lines: DataFrame, customers: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return enriched lines whose previously unmatched customer or product is now in the master tables.

    The matched attributes are added as the structs ``late_customer`` and ``late_product``. A matched line
    always has a name and a category (possibly 'NA'), so a null in either column indicates a failed lookup.
    """
    missing_customer = F.isnull("customer_name") & F.isnotnull("customer_id")
    missing_product = F.isnull("category") & F.isnotnull("product_id")
    customer_lookup = customers.select(
        "customer_id", F.struct(*CUSTOMER_ATTRIBUTES).alias("late_customer")
    )
    product_lookup = catalog.select(
        "product_id", F.struct(*PRODUCT_ATTRIBUTES).alias("late_product")
    )
    candidates = lookup(
        lines.filter(missing_customer | missing_product),
        customer_lookup,
        "customer_id",
        where=missing_customer,
    )
    candidates = lookup(candidates, product_lookup, "product_id", where=missing_product)
    return candidates.filter(F.isnotnull("late_customer") | F.isnotnull("late_product"))


def backfill_late_attributes(late_arrivals: DataFrame) -> DataFrame:
    """Fill null attributes from the structs added by :func:`find_late_arrivals`, then drop the structs."""
    struct_fields = {
        "late_customer": CUSTOMER_ATTRIBUTES,
        "late_product": PRODUCT_ATTRIBUTES,
    }
    values = {
        name: F.coalesce(name, f"{struct_name}.{name}")
        for struct_name, names in struct_fields.items()
        for name in names
    }
    return late_arrivals.withColumns(values).drop(*struct_fields)


def _daily_catalog(raw_products: DataFrame) -> DataFrame:
    """Return the daily product records whose state sorts first among those loaded so far for that product."""
    daily_products = deduplicate_products(
        get_daily_records(raw_products, PRODUCTS), "batch_day"
    )
    running_min_state = F.min(state_sort_key()).over(
        Window.partitionBy("product_id").orderBy("batch_day")
    )
    return daily_products.withColumn(
        "leads", state_sort_key() == running_min_state
    ).filter("leads")

"""Definitions of the three source feeds and their raw tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from tallyhouse.functions import quoted

# Metadata columns added at ingestion: the load timestamp and, for streamed rows, source lineage.
LOAD_TIMESTAMP_COLUMN = "_processing_date"
LINEAGE_COLUMNS = ("file_path", "record_number")


@dataclass(frozen=True, eq=False)
class Feed:
    """A source feed's landing folder, file format, key and schema.

    ``key`` identifies a record across loads. Its first column is the id, and rows with a null id are
    rejected; the other key columns are nullable. Digits in headers are replaced with underscores,
    like punctuation, unless ``keep_digits`` is set. ``adopted`` lists the columns added to the
    feed's base schema.
    """

    name: str
    folder: str
    extension: str
    key: tuple[str, ...]
    types: Mapping[str, str]
    keep_digits: bool = False
    adopted: tuple[str, ...] = ()

    @property
    def id_column(self) -> str:
        return self.key[0]

    @property
    def raw_table(self) -> str:
        return f"bronze.{self.name}"

    @property
    def streamed_table(self) -> str:
        """The raw table for streaming ingestion. It is separate because its rows also record their source file."""
        return f"bronze.streamed_{self.name}"

    @property
    def archive_tables(self) -> dict[str, str]:
        """A mapping from each of the two raw tables to its archive table."""
        return {
            name: name.replace("bronze.", "archive.")
            for name in (self.raw_table, self.streamed_table)
        }

    @property
    def columns(self) -> list[str]:
        """The source columns in table order, excluding the load timestamp."""
        return list(self.types)

    @property
    def attributes(self) -> list[str]:
        """The non-key source columns."""
        return [name for name in self.types if name not in self.key]

    @property
    def schema(self) -> str:
        """The raw table's schema as DDL."""
        return ", ".join(
            f"{quoted(name)} {data_type}"
            for name, data_type in {
                **self.types,
                LOAD_TIMESTAMP_COLUMN: "timestamp",
            }.items()
        )

    def with_columns(self, types: Mapping[str, str]) -> Feed:
        """Return a copy of the feed with additional columns appended to its schema."""
        new_columns = (name for name in types if name not in self.types)
        return replace(
            self, types={**self.types, **types}, adopted=(*self.adopted, *new_columns)
        )


ORDERS = Feed(
    name="orders",
    folder="order",
    extension="json",
    key=("row_id",),
    types={
        "row_id": "bigint",
        "order_id": "string",
        "order_date": "string",
        "ship_date": "string",
        "ship_mode": "string",
        "customer_id": "string",
        "product_id": "string",
        "quantity": "bigint",
        "price": "double",
        "discount": "double",
        "profit": "string",
    },
)

CUSTOMERS = Feed(
    name="customers",
    folder="customer",
    extension="xlsx",
    key=("customer_id",),
    types=dict.fromkeys(
        [
            "customer_id",
            "customer_name",
            "email",
            "phone",
            "address",
            "segment",
            "country",
            "city",
        ],
        "string",
    ),
)

PRODUCTS = Feed(
    name="products",
    folder="product",
    extension="csv",
    key=("product_id", "state"),
    types=dict.fromkeys(
        [
            "product_id",
            "category",
            "sub_category",
            "product_name",
            "state",
            "unit_price",
        ],
        "string",
    ),
)

FEEDS = (ORDERS, CUSTOMERS, PRODUCTS)

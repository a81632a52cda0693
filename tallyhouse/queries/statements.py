"""Reference DuckDB SQL that defines each query's expected result, reading the raw tables by name.

The statements favour clarity over speed and share no code with the Spark plans, which are tested
against them. Each one is a SELECT over the CTEs in ``sql/shared``.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"
# Listed in dependency order.
_SHARED_CTES = (
    "order_rows",
    "customer_rows",
    "product_rows",
    "deliveries",
    "lines",
    "daily_lines",
    "daily_customers",
    "daily_products",
    "customers",
    "products",
    "product_catalog",
    "enriched_lines",
    "labelled_lines",
    "facts",
    "daily_facts",
    "identities",
)


def names() -> list[str]:
    """Return the sorted names of the queries that have a reference SQL statement."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_FOLDER.iterdir()
        if entry.name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """Build the full SQL statement for a query, including the shared CTEs it depends on."""
    body = f"SELECT * FROM (\n{_read(name)})"
    ctes: list[str] = []
    for cte_name in reversed(_SHARED_CTES):
        if re.search(rf"\b(FROM|JOIN) {cte_name}\b", "\n".join([*ctes, body])):
            ctes.insert(0, f"{cte_name} AS (\n{_read(f'shared/{cte_name}')})")
    return ("WITH " + ",\n".join(ctes) + "\n" if ctes else "") + body


def _read(name: str) -> str:
    return (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")

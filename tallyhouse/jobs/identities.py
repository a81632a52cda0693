"""Persist the results of customer identity resolution."""

from __future__ import annotations

from tallyhouse.analytics.identities import resolve_customers
from tallyhouse.feeds import CUSTOMERS
from tallyhouse.sources.dataset import HistorySource
from tallyhouse.storage.warehouse import CUSTOMER_IDENTITIES, Warehouse


def store_identities(history: HistorySource, warehouse: Warehouse) -> None:
    """Rebuild the table that maps customer ids to master ids."""
    warehouse.table(CUSTOMER_IDENTITIES).replace(
        resolve_customers(history.raw(CUSTOMERS))
    )

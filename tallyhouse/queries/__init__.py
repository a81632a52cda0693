"""Entry points for every job and analysis, each with the signature ``query(spark, folder)``.

The folder holds Parquet tables in the layout defined by :class:`tallyhouse.sources.dataset.Dataset`. Queries
on raw rows also accept a warehouse, and queries on landed files a landing folder. Queries that write tables
run the real jobs in a temporary warehouse and return the written data, so they can be run on any input
without affecting production tables.
"""

"""Tallyhouse builds profit tables from a shop's raw order, customer and product files using Spark."""

__version__ = "0.1.0"

"""Dimensional warehouses on Spark: raw landing, slowly changing dimensions and fact loads."""

__version__ = "0.1.0"

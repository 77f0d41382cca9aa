"""Weighted flight counts for tables whose rows may be pre-aggregated."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def count_where(condition: str = "true", flights_per_row: str = "1") -> Column:
    """Return an aggregate that counts the flights matching an SQL condition; never null."""
    return expr(f"coalesce(sum({flights_per_row}) FILTER (WHERE {condition}), 0)")

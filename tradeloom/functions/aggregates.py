"""Aggregate functions that return zero instead of null when there are no values to sum."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum the non-null amounts of the rows matching ``where``, returning 0 if there are none."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return coalesce_zero(F.sum(amount if where is None else F.when(where, amount)))


def coalesce_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))

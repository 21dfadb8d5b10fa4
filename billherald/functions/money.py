"""Exact decimal arithmetic on monetary amounts. Credits are negative."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, get, lit

MONEY = "decimal(18,2)"


def as_money(amount: Column | str) -> Column:
    """Cast an amount to ``MONEY``, treating null as 0."""
    return coalesce(amount, lit(0)).cast(MONEY)


def total(amount: Column | str) -> Column:
    """Aggregate function: return the sum of the amounts, or 0 if there are none."""
    return as_money(F.sum(amount))


def median_of(ascending: Column | str) -> Column:
    """Return the median of a sorted array of amounts, or null if it is empty."""
    size = F.size(ascending)
    lower, upper = (
        get(ascending, floor(index / 2).cast("int")) for index in (size - 1, size)
    )
    return (lower + upper) / 2

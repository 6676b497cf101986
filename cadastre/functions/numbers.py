"""Numeric helpers for money, storage sizes and sums. Casts return null instead of failing on overflow."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from cadastre.functions.text import ColumnOrName, as_column

# A database page holds 8 KB.
MB_PER_PAGE = Decimal(8) / 1024


def two_places(number: ColumnOrName) -> Column:
    """Round half up to ``decimal(18,2)``, the type used for money and reported sizes."""
    return as_column(number).try_cast("decimal(18,2)")


def pages_to_mb(page_count: Column) -> Column:
    """Convert a database page count to megabytes without rounding."""
    return page_count.try_cast("decimal(28,0)") * F.lit(MB_PER_PAGE)


def array_sum(numbers: Column) -> Column:
    """Sum an integer array, ignoring nulls. Return null if it has no non-null elements."""
    return F.aggregate(
        numbers,
        F.lit(None).cast("bigint"),
        lambda total, number: F.coalesce(total + number, total, number),
    )


def finite_double(digits: Column) -> Column:
    """Cast an unsigned numeric string to double, returning null on overflow."""
    number = digits.try_cast("double")
    return F.when(number < float("inf"), number)


def floor_to(number: ColumnOrName, step: int) -> Column:
    """Round an integer down to a multiple of ``step``, toward negative infinity."""
    number = as_column(number)
    return number - F.pmod(number, F.lit(step))

"""Helpers for evaluating an expensive expression once and reusing the result."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column | str) -> Column:
    """Wrap an expression in a generator, for use as a top-level ``select`` column.

    Catalyst inlines a projected expression into every filter that references it. It cannot push a
    filter below the generator that produces the column, so a parse wrapped here runs once per row.
    """
    return F.explode(F.array(expr))


def let(expr: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(expr)``, evaluating ``expr`` only once, even inside higher-order functions."""
    return F.transform(F.array(expr), lambda bound: body(bound))[0]

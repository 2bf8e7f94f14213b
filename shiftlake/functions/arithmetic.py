"""Arithmetic helpers for consistent null handling across KPIs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def or_zero(value: Column | str) -> Column:
    """Replace null with 0, preserving the column type."""
    return F.coalesce(value, F.lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` if the denominator is positive, otherwise null."""
    return F.when(denominator > 0, numerator / denominator)

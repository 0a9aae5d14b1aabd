"""Small helpers shared by the column-expression modules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as a double, 0.0 when the denominator is 0."""
    num = as_col(numerator).cast("double")
    den = as_col(denominator).cast("double")
    return F.coalesce(F.try_divide(num, den), F.lit(0.0))

"""Numeric cleaning: missing, NaN and infinite values, safe division."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType

from shelfsight.schema import COVER_EPSILON, SENTINEL


def _is_fractional(dtype: DataType) -> bool:
    return isinstance(dtype, (DoubleType, FloatType))


def finite_or_null(col: Column | str, dtype: DataType | None = None) -> Column:
    """The value when it is finite, else NULL (NaN and +-infinity become NULL).

    Integer columns cannot hold NaN or infinity and pass through unchanged.
    """
    c = F.col(col) if isinstance(col, str) else col
    if dtype is not None and not _is_fractional(dtype):
        return c
    d = c.cast("double")
    return F.when(F.isnan(d) | (F.abs(d) == float("inf")), F.lit(None)).otherwise(c)


def sentinel_fill(col: Column | str, dtype: DataType, sentinel: int = SENTINEL) -> Column:
    """Replace NULL, NaN, +inf and -inf by ``sentinel``, keeping the column type."""
    c = F.col(col) if isinstance(col, str) else col
    fill = F.lit(sentinel).cast(dtype)
    if _is_fractional(dtype):
        bad = c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))
        return F.when(bad, fill).otherwise(c)
    return F.coalesce(c, fill)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when the divisor is 0 or either side is NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def days_of_cover(stock: Column | str, mean_sales: Column | str, sentinel: int = SENTINEL) -> Column:
    """Closing stock over the recent mean sales plus 1e-6.

    Missing inputs and non-finite results give the sentinel.  There is no cap:
    a zero mean gives ``stock * 1e6`` and negative stock gives negative cover.
    """
    s = F.col(stock) if isinstance(stock, str) else stock
    m = F.col(mean_sales) if isinstance(mean_sales, str) else mean_sales
    ratio = safe_ratio(s, m + F.lit(COVER_EPSILON))
    return sentinel_fill(ratio, DoubleType(), sentinel)


def is_numeric(dtype: DataType) -> bool:
    return isinstance(dtype, NumericType)

"""Exact decimal sums, means and ratios of fixed-precision measures.

Feed measures are doubles that carry a fixed number of decimals (amounts
and AUM 2, NAV 4). Summing them as doubles makes results depend on the order
of addition, so partitioning would change the answer. Casting to a decimal
of the known scale makes sums exact and order-free; ratios are then rounded
from the exact quotient with integer division, so no intermediate rounding
can move a value across a half."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def exact(col: Column | str, scale: int) -> Column:
    """A fixed-precision double as an exact decimal of ``scale`` places."""
    return _col(col).cast(DecimalType(28, scale))


def exact_units(col: Column | str, scale: int) -> Column:
    """A fixed-precision double as an exact integer count of 10**-scale units."""
    return (exact(col, scale) * F.lit(10 ** scale)).cast(DecimalType(38, 0))


def to_double(col: Column | str) -> Column:
    """An exact decimal as the nearest double."""
    return _col(col).cast("double")


def round_ratio(num: Column, den: Column, digits: int = 2) -> Column:
    """``num / den`` rounded to ``digits`` places, halves away from zero.

    ``num`` and ``den`` must be exact integers (decimal(38,0) or bigint).
    The quotient is taken with integer division on the exact values, so the
    result is the correctly rounded decimal, returned as the nearest double.
    A zero or null denominator gives null."""
    n = num.cast(DecimalType(38, 0)) * F.lit(10 ** digits)
    d = F.when(den != 0, den).cast(DecimalType(38, 0))
    a, b = F.abs(n), F.abs(d)
    q = F.call_function("div", a * F.lit(2) + b, b * F.lit(2))
    signed = F.when(F.signum(n) * F.signum(d) < 0, -q).otherwise(q)
    return signed.cast("double") / F.lit(float(10 ** digits))


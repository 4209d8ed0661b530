"""Numeric coercion and rounding of feed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundmart.functions.text import strip_space
from fundmart.schemas import MISSING_TOKENS

# Plain decimal text: optional sign, ASCII digits with an optional fraction
# (or a bare fraction), optional exponent. Rejects inf, nan, 1d, 12,5 and
# digits of other scripts, which a plain cast would accept or misread.
NUMERIC_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_missing_token(col: Column | str) -> Column:
    """True when the text is null or exactly one of the missing-value tokens."""
    c = _col(col)
    return c.isNull() | c.isin(*MISSING_TOKENS)


def is_numeric_text(col: Column | str) -> Column:
    """True when the stripped text is a plain decimal number."""
    return F.coalesce(strip_space(_col(col)).rlike(NUMERIC_TEXT), F.lit(False))


def to_number(col: Column | str) -> Column:
    """Text to double: missing tokens and non-numeric text give null."""
    c = _col(col)
    value = strip_space(c).try_cast("double")
    return F.when(~is_missing_token(c) & is_numeric_text(c), value)


def nan_to_null(col: Column | str) -> Column:
    """Replace NaN by null, so that NaN never passes a comparison."""
    c = _col(col)
    return F.when(~F.isnan(c), c)


def round_half_even(col: Column | str, digits: int) -> Column:
    """Round a double to ``digits`` places with halves to even, on the
    double's binary value (``rint(x * 10**d) / 10**d``)."""
    scale = float(10 ** digits)
    return F.rint(_col(col) * F.lit(scale)) / F.lit(scale)

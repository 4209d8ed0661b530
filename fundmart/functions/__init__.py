"""Column expressions: text, dates, numbers and exact decimal arithmetic.

Every function returns a ``pyspark.sql.Column`` built from Spark's built-in
expressions, so it stays inside whole-stage code generation."""

from fundmart.functions.dates import (
    calendar_attributes,
    date_key,
    parse_mixed_date,
    utc_date,
)
from fundmart.functions.exact import exact, exact_units, round_ratio, to_double
from fundmart.functions.numbers import (
    is_missing_token,
    is_numeric_text,
    nan_to_null,
    round_half_even,
    to_number,
)
from fundmart.functions.text import standardize, strip_space

__all__ = [
    "calendar_attributes", "date_key", "parse_mixed_date", "utc_date",
    "exact", "exact_units", "round_ratio", "to_double",
    "is_missing_token", "is_numeric_text", "nan_to_null", "round_half_even",
    "to_number", "standardize", "strip_space",
]

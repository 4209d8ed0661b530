"""Free-text normalisation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundmart.schemas import WHITESPACE


def strip_space(col: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode spaces included.

    ``F.trim`` only removes ASCII spaces, so tabs and no-break spaces would
    survive it; ``btrim`` with the full white-space set removes them all."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITESPACE))


def standardize(col: Column | str, mapping: Mapping[str, str]) -> Column:
    """Map free text to a canonical value: strip, lower-case, exact lookup.

    Unknown spellings (and null) give null. The lookup is a chain of string
    comparisons evaluated inside the generated code, with no join."""
    key = F.lower(strip_space(col))
    out = None
    for raw, canonical in sorted(mapping.items()):
        out = F.when(key == raw, canonical) if out is None else out.when(key == raw, canonical)
    return out

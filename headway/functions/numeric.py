"""Numeric rules: lenient parsing, confidence and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal or scientific text, optionally signed and padded with blanks.
_NUMBER = r"^\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*$"


def lenient_double(c: Column) -> Column:
    """Numeric text (or a JSON number read as text) to double; '-', '' and junk are NULL."""
    return F.when(c.rlike(_NUMBER), F.trim(c).try_cast("double"))


def confidence(n: Column) -> Column:
    """0 for n <= 0, else min(1, 1 - exp(-n/30))."""
    return F.when(n.isNull() | (n <= 0), F.lit(0.0)).otherwise(
        F.least(F.lit(1.0), 1.0 - F.exp(-n.cast("double") / 30.0))
    )


def round_even(x: Column) -> Column:
    """Half-to-even rounding to a whole number, after rounding to 6 decimals.

    The 6-decimal step absorbs last-bit differences between percentile
    implementations so that exact halves stay halves.
    """
    return F.bround(F.round(x, 6), 0).cast("int")

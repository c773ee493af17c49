"""String rules of the landed inputs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def blank_to_null(c: Column | str) -> Column:
    """``""`` becomes NULL; other values (blanks included) stay as given."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nullif(c, F.lit(""))


def or_default(c: Column | str, default: str) -> Column:
    """NULL or ``""`` becomes ``default``."""
    return F.coalesce(blank_to_null(c), F.lit(default))


def flag_is_one(c: Column | str) -> Column:
    """A calendar flag: true exactly when the text, stripped of blanks and tabs, is "1"."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.rlike(r"^\s*1\s*$"), F.lit(False))


def contains_like(text: Column, pattern: Column) -> Column:
    """Case-insensitive containment where ``%`` and ``_`` in the pattern are wildcards.

    Both sides are lower-cased, then ``text LIKE '%' || pattern || '%'``; a
    backslash in the pattern is taken literally.
    """
    escaped = F.replace(pattern, F.lit("\\"), F.lit("\\\\"))
    return F.like(F.lower(text), F.concat(F.lit("%"), F.lower(escaped), F.lit("%")))

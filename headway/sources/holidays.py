"""Public holiday payloads: JSON arrays of holiday entries to holiday rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.functions.documents import json_elements, json_text

SOURCE = "nager.at"
DEFAULT_REGION = "AU-QLD"
NATIONAL = "AU"
FALLBACK_NAME = "Public holiday"


def iso_date(text) -> F.Column:
    """A valid ``yyyy-MM-dd`` calendar date, else NULL ('2026' and '2026-13-40' are NULL)."""
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def holiday_scan(payloads: DataFrame, region: str = DEFAULT_REGION) -> DataFrame:
    """Entries that apply nationally or to ``region`` and carry a valid date."""
    entries = payloads.select(
        "fetched_at",
        F.posexplode(json_elements(F.col("payload"))).alias("entry_idx", "e"),
    )
    e = F.col("e")
    # A list reads as its JSON text here; a bare text is no list of regions, but not national either.
    listed = json_text(e, "counties")
    national = listed.isNull() | listed.isin("", "[]")
    applies = national | F.array_contains(F.try_variant_get(e, "$.counties", "array<string>"), F.lit(region))
    name = F.coalesce(
        F.nullif(json_text(e, "localName"), F.lit("")),
        F.nullif(json_text(e, "name"), F.lit("")),
        F.lit(FALLBACK_NAME),
    )
    return entries.filter(e.isNotNull() & F.coalesce(applies, F.lit(False))).select(
        "fetched_at",
        F.col("entry_idx").cast("int").alias("entry_idx"),
        iso_date(json_text(e, "date")).alias("date"),
        name.alias("name"),
        F.when(national, F.lit(NATIONAL)).otherwise(F.lit(region)).alias("subdivision"),
        F.lit(SOURCE).alias("source"),
    ).filter(F.col("date").isNotNull())


def latest_holidays(scanned: DataFrame) -> DataFrame:
    """One row per date: the entry applied last (fetch time, then entry order)."""
    pos = F.struct("fetched_at", "entry_idx")
    return (
        scanned.groupBy("date")
        .agg(F.max_by(F.struct("name", "subdivision", "source"), pos).alias("h"))
        .select("date", "h.*")
    )

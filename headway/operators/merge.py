"""Merge rules for stored tables, as DataFrame transformations.

Plain Parquet has no MERGE, so each rule computes the table's new content;
the caller writes it (only the touched partitions where the table is
partitioned).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert_rows(target: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """New keys are inserted, existing keys take every incoming column, absent keys stay."""
    return target.join(incoming.select(*keys), keys, "left_anti").unionByName(
        incoming.select(*target.columns)
    )


def upsert_columns(
    target: DataFrame, incoming: DataFrame, keys: list[str], columns: list[str]
) -> DataFrame:
    """As ``upsert_rows``, but a matched row takes only ``columns`` (NULLs included).

    Presence markers decide, not ``coalesce``: an incoming NULL overwrites a
    stored value, and unlisted columns keep the stored (possibly stale) value.
    """
    t = target.withColumn("_stored", F.lit(True)).alias("t")
    i = incoming.select(*target.columns).withColumn("_incoming", F.lit(True)).alias("i")
    joined = t.join(i, keys, "full_outer")
    stored = F.col("t._stored").isNotNull()
    arrived = F.col("i._incoming").isNotNull()
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in columns:
            out.append(F.when(arrived, F.col(f"i.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.when(stored, F.col(f"t.{c}")).otherwise(F.col(f"i.{c}")).alias(c))
    return joined.select(*out)

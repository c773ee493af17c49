"""Timetable loading: validate each archive completely, then apply it.

The landed members carry an ``archive_date``; each date is one archive.
Archives are applied oldest first.  An archive is rejected as a whole when a
required member is missing, a value does not parse, a key repeats within a
member, or a reference would break once it is applied; the tables then stay
as they were.  Six tables are upserted by key; stop times are replaced.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.operators import timetable as tt
from headway.operators.merge import upsert_rows
from headway.plans.store import TableStore
from headway.session import read_table

TABLES = list(tt.KEYS)


def read_members(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {member: read_table(spark, data_dir, member) for member in tt.MEMBERS}


def _kept(df: DataFrame) -> DataFrame:
    """Persist a table that validation and loading read several times."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def member_dates(members: dict[str, DataFrame]) -> dict[str, set[dt.date]]:
    """For each member, the archive dates it has rows for (a handful of values)."""
    return {
        member: {r["archive_date"] for r in df.select("archive_date").distinct().collect()}
        for member, df in members.items()
    }


def archive_members(
    members: dict[str, DataFrame], dates: dict[str, set[dt.date]], date: dt.date
) -> dict[str, DataFrame]:
    """The members present in one archive (a member without rows is absent)."""
    return {
        member: df.filter(F.col("archive_date") == F.lit(date))
        for member, df in members.items()
        if date in dates[member]
    }


def apply_archive(
    current: dict[str, DataFrame] | None, normalized: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    """Tables after applying one normalized archive (lazy)."""
    if current is None:
        return dict(normalized)
    after = {}
    for table in TABLES:
        if table == "stop_times" and table in normalized:
            after[table] = normalized[table]
        elif table in normalized:
            after[table] = upsert_rows(current[table], normalized[table], tt.KEYS[table])
        else:
            after[table] = current[table]
    return after


def archive_problems(
    spark: SparkSession,
    present: dict[str, DataFrame],
    normalized: dict[str, DataFrame],
    after: dict[str, DataFrame],
) -> DataFrame:
    """Everything that rejects an archive, as rows of (rule, table, column, value, n)."""
    missing = [m for m in tt.REQUIRED_MEMBERS if m not in present]
    parts = [
        spark.createDataFrame(
            [("missing_member", m, "", "", 1) for m in sorted(missing)],
            "rule string, table_name string, column_name string, value string, n bigint",
        )
    ]
    parts.append(tt.parse_failures({tt.MEMBERS[m]: raw for m, raw in present.items()}))
    if not missing:
        archive_keys = tt.integrity_violations(normalized).filter(F.col("rule") == "duplicate_key")
        parts.append(archive_keys)
        parts.append(tt.integrity_violations(after).filter(F.col("rule") == "missing_parent"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _empty_tables(spark: SparkSession, members: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        tt.MEMBERS[m]: tt.NORMALIZERS[tt.MEMBERS[m]](df.limit(0)) for m, df in members.items()
    }


def applied_archives(spark: SparkSession, members: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every archive applied in date order without validation, as lazy tables."""
    current = _empty_tables(spark, members)
    dates = member_dates(members)
    for date in sorted(set().union(*dates.values())):
        present = archive_members(members, dates, date)
        current = apply_archive(current, {tt.MEMBERS[m]: tt.NORMALIZERS[tt.MEMBERS[m]](df) for m, df in present.items()})
    return current


def load_archives(
    spark: SparkSession, members: dict[str, DataFrame], store: TableStore | None = None
) -> tuple[dict[str, DataFrame], list[tuple[dt.date, bool]]]:
    """Validate and apply every archive in date order.

    With a ``store`` each accepted archive is written (upserts, stop-time
    replacement) before the next one is validated; without one the result is
    the same tables as lazy DataFrames.  Returns the tables and, per archive,
    whether it was accepted.
    """
    current: dict[str, DataFrame] | None = None
    if store is not None and all(store.exists(t) for t in TABLES):
        current = {t: store.read(t) for t in TABLES}
    outcomes = []
    dates = member_dates(members)
    for date in sorted(set().union(*dates.values())):
        present = archive_members(members, dates, date)
        present = {m: _kept(df) for m, df in present.items()}
        normalized = {
            tt.MEMBERS[m]: _kept(tt.NORMALIZERS[tt.MEMBERS[m]](df)) for m, df in present.items()
        }
        base = current if current is not None else _empty_tables(spark, members)
        after = apply_archive(base, normalized)
        accepted = archive_problems(spark, present, normalized, after).count() == 0
        outcomes.append((date, accepted))
        if not accepted:
            continue
        if store is not None:
            for table in TABLES:
                store.replace(table, after[table])
            current = {t: store.read(t) for t in TABLES}
        else:
            current = {t: _kept(df) for t, df in after.items()}
    if current is None:
        current = _empty_tables(spark, members)
    return current, outcomes


def load_timetable(store: TableStore, members: dict[str, DataFrame]) -> DataFrame:
    """Load all archives into the store; one row per table with its row count."""
    spark = store.spark
    tables, _ = load_archives(spark, members, store)
    counts = [(t, tables[t].count()) for t in TABLES]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")

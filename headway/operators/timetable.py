"""Timetable members (all-text CSV columns) to typed tables, and their key rules.

Each ``normalize_*`` function takes one member of one archive as landed
(every value text, ``""`` for an empty field, NULL for a column the archive
lacks) and returns the typed table.  Each also reports values that do not
parse, because a malformed number or date must reject the archive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.functions.text import blank_to_null, flag_is_one, or_default
from headway.functions.timefn import compact_date, hms_seconds

# Defaults the loader applies to empty agency and route fields.
DEFAULT_AGENCY_ID = "default"
DEFAULT_AGENCY_NAME = "Unknown Agency"
DEFAULT_TIMEZONE = "Australia/Brisbane"
DEFAULT_ROUTE_TYPE = 3

WEEKDAYS = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]

# Table name -> key columns.
KEYS: dict[str, list[str]] = {
    "agencies": ["agency_id"],
    "routes": ["route_id"],
    "stops": ["stop_id"],
    "trips": ["trip_id"],
    "stop_times": ["trip_id", "stop_sequence"],
    "calendar": ["service_id"],
    "calendar_dates": ["service_id", "date"],
}
# (child table, column, parent table, parent column): references a load must satisfy.
REFERENCES = [
    ("routes", "agency_id", "agencies", "agency_id"),
    ("trips", "route_id", "routes", "route_id"),
    ("stop_times", "trip_id", "trips", "trip_id"),
    ("stop_times", "stop_id", "stops", "stop_id"),
]
# Landed member name -> table name.
MEMBERS = {
    "agency_txt": "agencies",
    "routes_txt": "routes",
    "stops_txt": "stops",
    "trips_txt": "trips",
    "stop_times_txt": "stop_times",
    "calendar_txt": "calendar",
    "calendar_dates_txt": "calendar_dates",
}
REQUIRED_MEMBERS = [m for m in MEMBERS if m != "calendar_dates_txt"]


def _int(c: str, kind: str = "int") -> Column:
    return blank_to_null(F.trim(F.col(c))).try_cast(kind)


def _num(c: str) -> Column:
    return blank_to_null(F.trim(F.col(c))).try_cast("double")


def _bad_number(c: str, kind: str = "int") -> Column:
    """True when the text is present but does not parse as ``kind``."""
    text = blank_to_null(F.trim(F.col(c)))
    return text.isNotNull() & text.try_cast(kind).isNull()


def _bad_date(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) != "") & compact_date(F.col(c)).isNull()


def normalize_agencies(raw: DataFrame) -> DataFrame:
    return raw.select(
        or_default("agency_id", DEFAULT_AGENCY_ID).alias("agency_id"),
        or_default("agency_name", DEFAULT_AGENCY_NAME).alias("name"),
        blank_to_null("agency_url").alias("url"),
        or_default("agency_timezone", DEFAULT_TIMEZONE).alias("timezone"),
    )


def normalize_routes(raw: DataFrame) -> DataFrame:
    return raw.select(
        "route_id",
        or_default("agency_id", DEFAULT_AGENCY_ID).alias("agency_id"),
        blank_to_null("route_short_name").alias("short_name"),
        blank_to_null("route_long_name").alias("long_name"),
        F.coalesce(_int("route_type", "smallint"), F.lit(DEFAULT_ROUTE_TYPE).cast("smallint")).alias(
            "route_type"
        ),
        blank_to_null("route_color").alias("color"),
        blank_to_null("route_text_color").alias("text_color"),
    )


def _has_coordinates(raw: DataFrame) -> Column:
    return blank_to_null("stop_lat").isNotNull() & blank_to_null("stop_lon").isNotNull()


def normalize_stops(raw: DataFrame) -> DataFrame:
    """Stops with both coordinates ('0' is a coordinate); an empty name stays ''."""
    return raw.filter(_has_coordinates(raw)).select(
        "stop_id",
        blank_to_null("stop_code").alias("code"),
        F.coalesce(F.col("stop_name"), F.lit("")).alias("name"),
        blank_to_null("stop_desc").alias("description"),
        _num("stop_lat").alias("lat"),
        _num("stop_lon").alias("lon"),
        _int("location_type", "smallint").alias("location_type"),
        blank_to_null("parent_station").alias("parent_station"),
        blank_to_null("platform_code").alias("platform_code"),
    )


def normalize_trips(raw: DataFrame) -> DataFrame:
    return raw.select(
        "trip_id",
        "route_id",
        "service_id",
        blank_to_null("trip_headsign").alias("headsign"),
        blank_to_null("trip_short_name").alias("short_name"),
        _int("direction_id", "smallint").alias("direction_id"),
        blank_to_null("block_id").alias("block_id"),
        blank_to_null("shape_id").alias("shape_id"),
    )


def _has_times(raw: DataFrame) -> Column:
    return blank_to_null("arrival_time").isNotNull() & blank_to_null("departure_time").isNotNull()


def normalize_stop_times(raw: DataFrame, *more: str) -> DataFrame:
    """Stop times with both times, as seconds past service-day midnight (may pass 24 h), and ``more`` columns."""
    return raw.filter(_has_times(raw)).select(
        *more,
        "trip_id",
        _int("stop_sequence").alias("stop_sequence"),
        "stop_id",
        hms_seconds(F.col("arrival_time")).alias("arrival_time"),
        hms_seconds(F.col("departure_time")).alias("departure_time"),
        _int("pickup_type", "smallint").alias("pickup_type"),
        _int("drop_off_type", "smallint").alias("drop_off_type"),
        _num("shape_dist_traveled").alias("shape_dist_traveled"),
    )


def normalize_calendar(raw: DataFrame) -> DataFrame:
    return raw.select(
        "service_id",
        *[flag_is_one(d).alias(d) for d in WEEKDAYS],
        compact_date(F.col("start_date")).alias("start_date"),
        compact_date(F.col("end_date")).alias("end_date"),
    )


def normalize_calendar_dates(raw: DataFrame) -> DataFrame:
    return raw.select(
        "service_id",
        compact_date(F.col("date")).alias("date"),
        _int("exception_type", "smallint").alias("exception_type"),
    )


NORMALIZERS = {
    "agencies": normalize_agencies,
    "routes": normalize_routes,
    "stops": normalize_stops,
    "trips": normalize_trips,
    "stop_times": normalize_stop_times,
    "calendar": normalize_calendar,
    "calendar_dates": normalize_calendar_dates,
}


def _failure_rows(table: str, raw: DataFrame) -> DataFrame | None:
    """(table_name, column_name, value) for each value of one member that does not parse."""
    checks: list[tuple[str, Column]] = []
    if table == "routes":
        checks.append(("route_type", _bad_number("route_type", "smallint")))
    elif table == "stops":
        kept = _has_coordinates(raw)
        for c in ("stop_lat", "stop_lon"):
            checks.append((c, kept & _bad_number(c, "double")))
        checks.append(("location_type", kept & _bad_number("location_type", "smallint")))
    elif table == "trips":
        checks.append(("direction_id", _bad_number("direction_id", "smallint")))
    elif table == "stop_times":
        kept = _has_times(raw)
        for c in ("arrival_time", "departure_time"):
            checks.append((c, kept & hms_seconds(F.col(c)).isNull()))
        checks.append(("stop_sequence", kept & _int("stop_sequence").isNull()))
        for c in ("pickup_type", "drop_off_type"):
            checks.append((c, kept & _bad_number(c, "smallint")))
        checks.append(("shape_dist_traveled", kept & _bad_number("shape_dist_traveled", "double")))
    elif table == "calendar":
        for c in ("start_date", "end_date"):
            checks.append((c, compact_date(F.col(c)).isNull()))
    elif table == "calendar_dates":
        checks.append(("date", compact_date(F.col("date")).isNull()))
        checks.append(("exception_type", _int("exception_type", "smallint").isNull()))
    if not checks:
        return None
    failing = raw.select(
        F.explode(
            F.array_compact(
                F.array(
                    *[
                        F.when(
                            F.coalesce(bad, F.lit(True)),
                            F.struct(
                                F.lit(c).alias("column_name"),
                                F.coalesce(F.col(c), F.lit("")).alias("value"),
                            ),
                        )
                        for c, bad in checks
                    ]
                )
            )
        ).alias("f")
    )
    return failing.select(
        F.lit(table).alias("table_name"), F.col("f.column_name"), F.col("f.value")
    )


def parse_failures(members: dict[str, DataFrame]) -> DataFrame:
    """Unparsable values of several members (table name -> raw member), counted in one pass."""
    rows = [r for t, raw in members.items() if (r := _failure_rows(t, raw)) is not None]
    if not rows:
        return _empty_violations(next(iter(members.values())))
    union = rows[0]
    for r in rows[1:]:
        union = union.unionByName(r)
    return union.groupBy(
        F.lit("unparsable").alias("rule"), "table_name", "column_name", "value"
    ).agg(F.count("*").alias("n"))


def _empty_violations(df: DataFrame) -> DataFrame:
    return df.sparkSession.createDataFrame(
        [], "rule string, table_name string, column_name string, value string, n bigint"
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def integrity_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Key and reference violations of loaded tables, one row per offending value.

    ``duplicate_key``: a key value held by more than one row.  ``missing_parent``:
    a reference value absent from its parent table.  Comparison is exact text.
    All tables' keys go through one aggregation and all references through
    one anti-join, so the check costs a few shuffles however many tables.
    """
    keyed = _union(
        [
            tables[t].select(
                F.lit(t).alias("table_name"),
                F.lit(",".join(keys)).alias("column_name"),
                F.concat_ws("|", *[F.col(k).cast("string") for k in keys]).alias("value"),
            )
            for t, keys in KEYS.items()
            if t in tables
        ]
    )
    dupes = (
        keyed.groupBy("table_name", "column_name", "value")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") > 1)
        .select(F.lit("duplicate_key").alias("rule"), "table_name", "column_name", "value", "n")
    )
    links = [r for r in REFERENCES if r[0] in tables and r[2] in tables]
    if not links:
        return dupes
    refs = _union(
        [
            tables[child]
            .filter(F.col(column).isNotNull())
            .select(
                F.lit(child).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.lit(parent).alias("parent"),
                F.col(column).cast("string").alias("value"),
            )
            for child, column, parent, _ in links
        ]
    )
    parents = _union(
        [
            tables[parent].select(
                F.lit(parent).alias("parent"), F.col(parent_column).cast("string").alias("value")
            )
            for parent, parent_column in sorted({(r[2], r[3]) for r in links})
        ]
    )
    missing = (
        refs.join(parents, ["parent", "value"], "left_anti")
        .groupBy("table_name", "column_name", "value")
        .agg(F.count("*").alias("n"))
        .select(F.lit("missing_parent").alias("rule"), "table_name", "column_name", "value", "n")
    )
    return dupes.unionByName(missing)

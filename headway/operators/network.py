"""Network read queries answered for whole tables of requests.

Each function takes a table of requests (one row per request, parameters as
columns) and the tables it reads, and returns every request's answer rows in
one plan.  Per-request "first N" limits use rank bins (``topk``) or per-request
windows over bounded candidate sets, never requests x table pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.functions import geo
from headway.functions.text import contains_like
from headway.functions.timefn import SECONDS_PER_DAY, seconds_of_day, utc_midnight, utc_wall_clock
from headway.operators.realtime import UPDATE_POSITION, flatten_trip_updates, trip_update_rows
from headway.operators.topk import RANK_BIN, first_rows, ranked
from headway.sources.requests import limit_of, within_limit

STOP_COLUMNS = [
    "stop_id",
    "code",
    "name",
    "description",
    "lat",
    "lon",
    "location_type",
    "parent_station",
    "platform_code",
]


# --- stop search ---------------------------------------------------------------

GRAM = 3
# Shares of a search text's matches that different tasks can return.
SEARCH_SHARES = 32


def _grams(text: Column, n: int) -> Column:
    """All substrings of length ``n`` of ``text`` (empty when shorter)."""
    length = F.length(text)
    idx = F.sequence(F.lit(1), F.greatest(length - n + 1, F.lit(1)))
    return F.when(length >= n, F.transform(idx, lambda i: F.substring(text, i, n))).otherwise(
        F.array().cast("array<string>")
    )


def _tagged(grams: Column, n: int) -> Column:
    """Each gram as a struct (n, gram)."""
    return F.transform(grams, lambda g: F.struct(F.lit(n).alias("n"), g.alias("gram")))


def stop_gram_index(stops: DataFrame) -> DataFrame:
    """(n, gram, stop_id) for every 1-, 2- and 3-character substring of lower-case name and code."""
    name = F.lower(F.col("name"))
    code = F.lower(F.coalesce(F.col("code"), F.lit("")))
    grams = F.array_distinct(
        F.flatten(
            F.array(
                *[
                    _tagged(F.array_union(_grams(name, n), _grams(code, n)), n)
                    for n in range(1, GRAM + 1)
                ]
            )
        )
    )
    return stops.select("stop_id", F.explode(grams).alias("g")).select(
        F.col("g.n").alias("n"), F.col("g.gram").alias("gram"), "stop_id"
    )


def _literal_grams(q: Column) -> Column:
    """Grams of the pattern's literal runs (the text between ``%`` and ``_`` wildcards).

    A run of three or more characters gives its 3-grams; a shorter run is
    itself a 1- or 2-gram.  Every match contains every run, so any of these
    grams selects a superset of the matches.
    """
    runs = F.filter(F.split(F.lower(q), r"[%_]"), lambda r: F.length(r) > 0)
    long_runs = F.flatten(
        F.transform(
            F.filter(runs, lambda r: F.length(r) >= GRAM),
            lambda r: F.transform(_grams(r, GRAM), lambda g: F.struct(F.lit(GRAM).alias("n"), g.alias("gram"))),
        )
    )
    short_runs = F.transform(
        F.filter(runs, lambda r: F.length(r) < GRAM),
        lambda r: F.struct(F.length(r).alias("n"), r.alias("gram")),
    )
    return F.concat(long_runs, short_runs)


def _matches(q: Column) -> Column:
    match_all = q.isNull() | (q == "")
    return (
        match_all
        | contains_like(F.col("name"), q)
        | F.coalesce(contains_like(F.col("code"), q), F.lit(False))
    )


def stop_candidates(requests: DataFrame, stops: DataFrame) -> DataFrame:
    """(request_id, q, stop_id) pairs that may match: a superset of the matches.

    Patterns with a literal character take the stops sharing the pattern's
    rarest gram (an equi-join on a substring index of the stops).  Patterns
    without one (NULL, '' or only wildcards) take every stop, since the
    answer itself may be every stop.
    """
    reqs = requests.select("request_id", "q")
    index = stop_gram_index(stops)
    counts = index.groupBy("n", "gram").agg(F.count("*").alias("freq"))
    grams = reqs.select("request_id", F.explode(_literal_grams(F.col("q"))).alias("g"))
    chosen = (
        grams.select("request_id", F.col("g.n").alias("n"), F.col("g.gram").alias("gram"))
        .join(counts, ["n", "gram"], "left")
        .groupBy("request_id")
        .agg(F.min_by(F.struct("n", "gram"), F.coalesce(F.col("freq"), F.lit(0))).alias("pick"))
        .select("request_id", F.col("pick.n").alias("n"), F.col("pick.gram").alias("gram"))
    )
    by_gram = reqs.join(chosen, "request_id").join(index, ["n", "gram"]).select(
        "request_id", "q", "stop_id"
    )
    scan = (
        reqs.join(chosen, "request_id", "left_anti")
        .crossJoin(stops.select("stop_id"))
        .select("request_id", "q", "stop_id")
    )
    return by_gram.unionByName(scan)


def search_stops(requests: DataFrame, stops: DataFrame) -> DataFrame:
    """Every (request, stop) whose name or code contains ``q`` case-insensitively.

    ``%`` and ``_`` in ``q`` are wildcards; NULL or '' matches every stop; a
    NULL code never matches.  Each distinct search text is answered once; its stops are
    then dealt into shares, so that a frequent text with many matches is spread over tasks.
    """
    text = F.coalesce("q", F.lit(""))
    share = F.pmod(F.xxhash64("stop_id"), F.lit(SEARCH_SHARES)).cast("int")
    matched = _matched_stops(requests, stops, "stop_id", "name", "code").withColumn("_share", share)
    shares = F.explode(F.sequence(F.lit(0), F.lit(SEARCH_SHARES - 1)))
    asked = requests.select("request_id", text.alias("q"), shares.alias("_share"))
    # The answer is far larger than what is shuffled for it, so the number of tasks must not follow the latter.
    tasks = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    asked, matched = (side.repartition(tasks, "q", "_share") for side in (asked, matched))
    return asked.join(matched.hint("merge"), ["q", "_share"]).select("request_id", "stop_id", "name", "code")


def _matched_stops(requests: DataFrame, stops: DataFrame, *columns: str) -> DataFrame:
    """The stops that match each distinct search text ``q`` ('' for NULL)."""
    text = F.coalesce("q", F.lit(""))
    searches = requests.select(text.alias("request_id"), text.alias("q")).distinct()
    candidates = stop_candidates(searches, stops).select("q", "stop_id")
    return candidates.join(stops.select(*columns), "stop_id").filter(_matches(F.col("q")))


def page_stops(requests: DataFrame, stops: DataFrame) -> DataFrame:
    """One page of each request's matches, ordered by name (code points), then stop_id.

    ``requests`` are validated ``stops`` requests (``max_rows``, ``skip_rows``).
    Each distinct search text is answered and ranked once; a request then reads
    only the rank bins of its page.
    """
    text = F.coalesce("q", F.lit(""))
    matched = _matched_stops(requests, stops, *STOP_COLUMNS)
    # Spark compares strings by UTF-8 bytes, which is code-point order.
    answers = ranked(matched, ["q"], [F.col("name"), F.col("stop_id")])
    skip = F.col("skip_rows").cast("bigint")
    pages = requests.select(
        "request_id", text.alias("q"), skip.alias("_skip"), (skip + F.col("max_rows")).alias("_last")
    ).withColumn(
        "_bin", F.explode(F.sequence(F.floor(F.col("_skip") / RANK_BIN), F.floor((F.col("_last") - 1) / RANK_BIN)))
    )
    page = pages.join(answers, ["q", "_bin"]).filter("_rank > _skip AND _rank <= _last")
    return page.select("request_id", (F.col("_rank") - F.col("_skip")).cast("int").alias("rank"), *STOP_COLUMNS)


def lookup_stops(requests: DataFrame, stops: DataFrame) -> DataFrame:
    """Each request's stop row by exact id; unknown ids give no row."""
    return requests.select("request_id", "stop_id").join(stops.select(*STOP_COLUMNS), "stop_id").select(
        "request_id", *STOP_COLUMNS
    )


# --- nearby stops ------------------------------------------------------------------


def _with_ecef(df: DataFrame, lat: str, lon: str, prefix: str) -> DataFrame:
    x, y, z = geo.ecef(F.col(lat), F.col(lon))
    return df.withColumns({f"{prefix}x": x, f"{prefix}y": y, f"{prefix}z": z})


def nearby_stops(requests: DataFrame, stops: DataFrame) -> DataFrame:
    """Stops within each request's radius of its point, nearest first, with ``distance_m``.

    Stops are indexed in cubic Earth-centred cells at every power-of-two size
    from 1 m to 16 km; a request looks only at the 27 cells around its point
    at the smallest size not below its radius, so the join is an equi-join
    and candidates stay within a few radii of the point.
    """
    s = _with_ecef(stops.select(*STOP_COLUMNS), "lat", "lon", "s_")
    s_cells = s.withColumn("level", F.explode(geo.cell_levels())).withColumns(
        {
            "cx": geo.cell(F.col("s_x"), F.col("level")),
            "cy": geo.cell(F.col("s_y"), F.col("level")),
            "cz": geo.cell(F.col("s_z"), F.col("level")),
        }
    )
    r = _with_ecef(
        requests.select(
            "request_id", F.col("lat").alias("r_lat"), F.col("lon").alias("r_lon"), within_limit("nearby", "radius_m"), "max_rows"
        ),
        "r_lat",
        "r_lon",
        "r_",
    ).withColumn("level", geo.level_for_radius(F.col("radius_m")))
    offsets = F.array(F.lit(-1), F.lit(0), F.lit(1))
    r_cells = (
        r.withColumn("dx", F.explode(offsets))
        .withColumn("dy", F.explode(offsets))
        .withColumn("dz", F.explode(offsets))
        .withColumns(
            {
                "cx": geo.cell(F.col("r_x"), F.col("level")) + F.col("dx"),
                "cy": geo.cell(F.col("r_y"), F.col("level")) + F.col("dy"),
                "cz": geo.cell(F.col("r_z"), F.col("level")) + F.col("dz"),
            }
        )
        .drop("dx", "dy", "dz")
    )
    pairs = r_cells.join(s_cells, ["level", "cx", "cy", "cz"]).withColumn(
        "distance_m",
        geo.distance_m(F.col("r_x"), F.col("r_y"), F.col("r_z"), F.col("s_x"), F.col("s_y"), F.col("s_z")),
    )
    within = pairs.filter(F.col("distance_m") <= F.col("radius_m"))
    w = Window.partitionBy("request_id").orderBy("distance_m", "stop_id")
    ranked_rows = within.withColumn("rank", F.row_number().over(w)).filter(
        F.col("rank") <= F.col("max_rows")
    )
    return ranked_rows.select("request_id", F.col("rank").cast("int").alias("rank"), "distance_m", *STOP_COLUMNS)


# --- trip detail -------------------------------------------------------------------


def trip_detail(requests: DataFrame, trips: DataFrame, stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """Each requested trip's header with its stop times nested in stop-sequence order.

    The nested list is built once per trip, then joined to the requests.
    A trip without stop times gets an empty list; an unknown trip no row.
    """
    wanted = requests.select("request_id", "trip_id")
    wanted_trips = wanted.select("trip_id").distinct()
    entries = stop_times.join(wanted_trips, "trip_id", "left_semi").join(
        stops.select("stop_id", F.col("name").alias("stop_name")), "stop_id", "left"
    ).select(
        "trip_id",
        F.struct(
            "stop_sequence", "stop_id", "stop_name", "arrival_time", "departure_time"
        ).alias("e"),
    )
    lists = entries.groupBy("trip_id").agg(F.sort_array(F.collect_list("e")).alias("stop_times"))
    headers = trips.join(wanted_trips, "trip_id", "left_semi")
    detail = headers.join(lists, "trip_id", "left").select(
        "trip_id",
        "route_id",
        "service_id",
        "headsign",
        "short_name",
        "direction_id",
        F.coalesce(
            F.col("stop_times"),
            F.array().cast(
                "array<struct<stop_sequence:int,stop_id:string,stop_name:string,arrival_time:bigint,departure_time:bigint>>"
            ),
        ).alias("stop_times"),
    )
    return wanted.join(detail, "trip_id").select("request_id", *detail.columns)


# --- departures ----------------------------------------------------------------------

DEPARTURE_BIN_S = 15 * 60


def scheduled_departures(
    requests: DataFrame, stop_times: DataFrame, trips: DataFrame, routes: DataFrame
) -> DataFrame:
    """Each request's next departures from its stop within its window, earliest first.

    ``requests``: validated departures requests (``window_len`` minutes,
    ``max_rows``).  The window starts at the second of the UTC day of
    ``received_at`` and does not wrap past midnight; the calendar is not
    consulted.  Departures and requests meet on (stop, 15-minute bin), so a
    busy stop is not paired with every request for it.
    """
    reqs = requests.select(
        "request_id",
        "stop_id",
        "max_rows",
        seconds_of_day(F.col("received_at")).alias("_s"),
        (seconds_of_day(F.col("received_at")) + 60 * F.col("window_len")).alias("_e"),
        utc_midnight(F.col("received_at")).alias("_midnight"),
    ).withColumn(
        "_bin",
        F.explode(
            F.sequence(
                F.floor(F.col("_s") / DEPARTURE_BIN_S), F.floor(F.col("_e") / DEPARTURE_BIN_S)
            )
        ),
    )
    times = stop_times.select(
        "trip_id", "stop_id", "departure_time",
        F.floor(F.col("departure_time") / DEPARTURE_BIN_S).alias("_bin"),
    )
    candidates = reqs.join(times, ["stop_id", "_bin"]).filter(
        (F.col("departure_time") >= F.col("_s")) & (F.col("departure_time") <= F.col("_e"))
    )
    enriched = candidates.join(
        trips.select("trip_id", "route_id", F.col("headsign")), "trip_id"
    ).join(routes.select("route_id", F.col("short_name").alias("route_short_name")), "route_id")
    w = Window.partitionBy("request_id").orderBy("departure_time", "trip_id")
    top = enriched.withColumn("rank", F.row_number().over(w)).filter(
        F.col("rank") <= F.col("max_rows")
    )
    return top.select(
        "request_id",
        F.col("rank").cast("int").alias("rank"),
        "trip_id",
        "route_id",
        "route_short_name",
        "headsign",
        "stop_id",
        F.timestamp_add("SECOND", F.col("departure_time"), F.col("_midnight")).alias(
            "scheduled_departure"
        ),
    )


def departure_board(
    departures: DataFrame, realtime_delays: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Scheduled departures with a realtime delay where known, else a predicted one.

    ``realtime_delays``: (trip_id, stop_id, delay_seconds) of the newest
    update.  ``predictions``: (request_id, rank, predicted_delay_seconds,
    confidence) for the departures without a realtime delay.
    """
    rt = realtime_delays.filter(F.col("delay_seconds").isNotNull()).select(
        "trip_id", "stop_id", F.col("delay_seconds").alias("_rt_delay")
    )
    joined = departures.join(rt, ["trip_id", "stop_id"], "left").join(
        predictions.select(
            "request_id", "rank", F.col("predicted_delay_seconds").alias("_p_delay"),
            F.col("confidence").alias("_p_conf"),
        ),
        ["request_id", "rank"],
        "left",
    )
    has_rt = F.col("_rt_delay").isNotNull()
    delay = F.when(has_rt, F.col("_rt_delay")).otherwise(F.col("_p_delay")).cast("int")
    return joined.select(
        "request_id",
        "rank",
        "trip_id",
        "route_id",
        "route_short_name",
        "headsign",
        "scheduled_departure",
        delay.alias("predicted_delay_seconds"),
        F.timestamp_add("SECOND", delay, F.col("scheduled_departure")).alias("predicted_departure"),
        F.when(has_rt, F.lit(1.0)).otherwise(F.col("_p_conf")).alias("confidence"),
        F.when(has_rt, F.lit("realtime")).otherwise(F.lit("predicted")).alias("source"),
    )


def departure_prediction_requests(departures: DataFrame, realtime_delays: DataFrame) -> DataFrame:
    """Prediction requests for departures without a realtime delay (wall clock = UTC)."""
    known = realtime_delays.filter(F.col("delay_seconds").isNotNull()).select("trip_id", "stop_id")
    return departures.join(known, ["trip_id", "stop_id"], "left_anti").select(
        "request_id",
        "rank",
        "route_id",
        "stop_id",
        utc_wall_clock(F.col("scheduled_departure")).alias("target_time"),
    )


# --- live delays -------------------------------------------------------------------------

def live_delays(requests: DataFrame, feed: DataFrame) -> DataFrame:
    """Newest stop-level delays within each request's window before the feed's latest update.

    The anchor (``snapshot_at``) is the greatest header ``recorded_at`` of
    the whole feed, taken before any filter.  Rows are ordered newest first,
    then by feed position; within the window this order is the same for
    every request, so rows are ranked once per filter key (all, route, stop,
    route and stop) and each request reads only its first ``max_rows``.

    Feed rows outside the longest window a request may ask for are left out
    before repeated deliveries are removed, so only the feed's end is shuffled.
    """
    snap = flatten_trip_updates(feed, dedupe=False).select(F.max("recorded_at")).scalar()
    longest = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(limit_of("live_delays", "window_len")))
    rows = (
        trip_update_rows(feed)
        .filter(F.col("recorded_at") >= snap - longest)
        .select(
            *UPDATE_POSITION, "trip_id", "route_id", "stop_id", "stop_sequence",
            "arrival_delay_seconds", "departure_delay_seconds",
            F.coalesce("departure_delay_seconds", "arrival_delay_seconds").alias("delay_seconds"),
            "arrival_time", "departure_time", "recorded_at",
        )
        .dropDuplicates(UPDATE_POSITION)
    )
    most = limit_of("live_delays", "max_rows")
    order = [
        F.col("recorded_at").desc(), F.col("poll_seq").desc(), F.col("entity_idx").desc(),
        F.col("update_idx").asc(),
    ]
    reqs = requests.select(
        "request_id",
        F.col("route_id").alias("_route"),
        F.col("stop_id").alias("_stop"),
        within_limit("live_delays", "max_rows"),
        (snap - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), within_limit("live_delays", "window_len"))).alias("_since"),
    )
    families = []
    for by_route, by_stop in ((False, False), (True, False), (False, True), (True, True)):
        keys = (["_route"] if by_route else []) + (["_stop"] if by_stop else [])
        fam_rows = rows
        if by_route:
            fam_rows = fam_rows.filter(F.col("route_id").isNotNull()).withColumn("_route", F.col("route_id"))
        if by_stop:
            fam_rows = fam_rows.filter(F.col("stop_id").isNotNull()).withColumn("_stop", F.col("stop_id"))
        fam_reqs = reqs.filter(
            (F.col("_route").isNotNull() if by_route else F.col("_route").isNull())
            & (F.col("_stop").isNotNull() if by_stop else F.col("_stop").isNull())
        ).drop(*[k for k in ("_route", "_stop") if k not in keys])
        hits = first_rows(fam_reqs, ranked(fam_rows, keys, order, most), keys, "max_rows")
        families.append(hits.drop(*[k for k in ("_route", "_stop") if k in hits.columns]))
    hits = families[0]
    for f in families[1:]:
        hits = hits.unionByName(f)
    hits = hits.filter(F.col("recorded_at") >= F.col("_since"))
    n = F.count("*").over(Window.partitionBy("request_id"))
    return hits.select(
        "request_id",
        F.col("_rank").cast("int").alias("rank"),
        snap.alias("snapshot_at"),
        n.cast("int").alias("n_returned"),
        "trip_id", "route_id", "stop_id", "stop_sequence",
        "arrival_delay_seconds", "departure_delay_seconds", "delay_seconds",
        "arrival_time", "departure_time", "recorded_at",
    )


# --- vehicles -------------------------------------------------------------------------------

VEHICLE_COLUMNS = [
    "poll_seq", "entity_idx", "vehicle_id", "trip_id", "route_id", "recorded_at",
    "lat", "lon", "bearing", "speed", "status", "stop_sequence", "current_stop_id",
]
_NUM = r"^\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*$"
# Box search grid: level L cells are BOX_BASE_DEG * 2**L degrees wide; a box is about BOX_SPAN cells wide.
BOX_BASE_DEG = 0.001
BOX_LEVELS = 18
BOX_SPAN = 8


def parse_bbox(bbox: Column) -> Column:
    """'min_lon,min_lat,max_lon,max_lat' as a struct; anything else is NULL."""
    parts = F.split(bbox, ",")
    ok = (F.size(parts) == 4) & F.forall(parts, lambda p: p.rlike(_NUM))

    def val(i: int) -> Column:
        return F.trim(F.element_at(parts, i)).try_cast("double")

    return F.when(
        ok,
        F.struct(val(1).alias("min_lon"), val(2).alias("min_lat"), val(3).alias("max_lon"), val(4).alias("max_lat")),
    )


def vehicles_in_bbox(requests: DataFrame, latest: DataFrame) -> DataFrame:
    """Latest positions per request, filtered by route and box after choosing the latest.

    Which rows are returned when more than ``max_rows`` qualify is not
    specified; rows are taken in (vehicle_id, poll_seq, entity_idx) order.
    """

    def given(c: str) -> Column:
        return F.col(c).isNotNull() & (F.col(c) != "")

    reqs = requests.select(
        "request_id",
        F.when(given("route_id"), F.col("route_id")).alias("_route"),
        F.when(given("bbox"), F.col("bbox")).alias("_bbox_text"),
        within_limit("vehicles", "max_rows"),
    ).withColumn("_box", parse_bbox(F.col("_bbox_text")))
    # A box that does not parse gives no rows.
    reqs = reqs.filter(F.col("_bbox_text").isNull() | F.col("_box").isNotNull())
    rows = latest.select(*VEHICLE_COLUMNS)
    order = [F.col("vehicle_id"), F.col("poll_seq"), F.col("entity_idx")]
    most = limit_of("vehicles", "max_rows")

    no_box = reqs.filter(F.col("_box").isNull())
    plain = first_rows(
        no_box.filter(F.col("_route").isNull()).select("request_id", "max_rows"),
        ranked(rows, [], order, most), [], "max_rows",
    )
    by_route = first_rows(
        no_box.filter(F.col("_route").isNotNull()).select("request_id", "_route", "max_rows"),
        ranked(rows.filter(F.col("route_id").isNotNull()).withColumn("_route", F.col("route_id")), ["_route"], order, most),
        ["_route"], "max_rows",
    ).drop("_route")

    # Boxes: positions are indexed in lon/lat cells at every level; a request
    # reads the cells covering its box at the level where it spans a few.  An inner
    # cell holds nothing but matches, so its first rows are enough however many
    # vehicles are there; only cells on the box's edge are read row by row.
    # Larger boxes end beyond the globe, which leaves the globe to inner cells.
    edges = {"min_lon": F.greatest, "min_lat": F.greatest, "max_lon": F.least, "max_lat": F.least}
    limits = {"min_lon": -540.0, "min_lat": -540.0, "max_lon": 540.0, "max_lat": 540.0}
    clamped = F.struct(*[edge(F.col(f"_box.{name}"), F.lit(limits[name])).alias(name) for name, edge in edges.items()])
    boxed = reqs.filter(F.col("_box").isNotNull()).withColumn("_box", clamped).filter(
        "_box.min_lon <= _box.max_lon AND _box.min_lat <= _box.max_lat"
    )
    width = F.greatest(F.col("_box.max_lon") - F.col("_box.min_lon"), F.col("_box.max_lat") - F.col("_box.min_lat"), F.lit(BOX_BASE_DEG))
    level = F.least(F.lit(BOX_LEVELS), F.greatest(F.lit(0), F.ceil(F.log2(width / BOX_BASE_DEG / BOX_SPAN)))).cast("int")
    size = F.lit(BOX_BASE_DEG) * F.pow(F.lit(2.0), F.col("level"))
    west, east, south, north = (F.floor(F.col(f"_box.{side}") / size) for side in ("min_lon", "max_lon", "min_lat", "max_lat"))
    cell = ["level", "cx", "cy"]
    cells = (
        boxed.withColumn("level", level)
        .withColumn("cx", F.explode(F.sequence(west, east)))
        .withColumn("cy", F.explode(F.sequence(south, north)))
        .withColumn("_inner", (F.col("cx") > west) & (F.col("cx") < east) & (F.col("cy") > south) & (F.col("cy") < north))
    )
    indexed = rows.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).withColumn(
        "level", F.explode(F.sequence(F.lit(0), F.lit(BOX_LEVELS)))
    ).withColumns({"cx": F.floor(F.col("lon") / size), "cy": F.floor(F.col("lat") / size)})
    cols = ["request_id", *VEHICLE_COLUMNS]
    any_route = F.col("_route").isNull()
    inner = first_rows(cells.filter(any_route & F.col("_inner")), ranked(indexed, cell, order, most), cell, "max_rows")
    of_route = indexed.withColumn("_route", F.col("route_id"))
    read = cells.filter(any_route & ~F.col("_inner")).join(indexed, cell).select(*cols, "max_rows", "_box").unionByName(
        cells.filter(~any_route).join(of_route, [*cell, "_route"]).select(*cols, "max_rows", "_box")
    )
    inside = read.filter(
        F.col("lon").between(F.col("_box.min_lon"), F.col("_box.max_lon"))
        & F.col("lat").between(F.col("_box.min_lat"), F.col("_box.max_lat"))
    ).drop("_box").unionByName(inner.select(*cols, "max_rows"))
    w = Window.partitionBy("request_id").orderBy(*order)
    in_box = inside.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= F.col("max_rows"))

    return plain.select(*cols).unionByName(by_route.select(*cols)).unionByName(in_box.select(*cols))

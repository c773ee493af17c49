"""API request tables: defaults, bounds and quarantine.

Each request row names an endpoint and carries that endpoint's parameters
(NULL otherwise).  Validation fills the documented defaults, then checks the
bounds; a rejected request reports the alphabetically first failing
parameter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Defaults applied to NULL parameters, per endpoint.
DEFAULTS: dict[str, dict[str, int]] = {
    "live_delays": {"window_len": 90, "max_rows": 200},
    "stops": {"max_rows": 50, "skip_rows": 0},
    "nearby": {"radius_m": 500, "max_rows": 25},
    "departures": {"window_len": 60, "max_rows": 20},
    "vehicles": {"max_rows": 200},
    "features": {"max_rows": 200},
}

# Parameters that must be present, per endpoint.
REQUIRED: dict[str, list[str]] = {
    "predict": ["route_id", "stop_id"],
    "predictions": ["at_time", "route_id", "stop_id"],
    "stop": ["stop_id"],
    "trip": ["trip_id"],
    "departures": ["stop_id"],
}

# Inclusive bounds (None: unbounded on that side), per endpoint.
BOUNDS: dict[str, dict[str, tuple[float | None, float | None]]] = {
    "departures": {"window_len": (1, 240), "max_rows": (1, 100)},
    "live_delays": {"window_len": (10, 600), "max_rows": (1, 1000)},
    "stops": {"max_rows": (1, 500), "skip_rows": (0, None)},
    "nearby": {
        "lat": (-90, 90),
        "lon": (-180, 180),
        "radius_m": (1, 10000),
        "max_rows": (1, 100),
    },
    "vehicles": {"max_rows": (1, 1000)},
    "features": {"max_rows": (1, 1000)},
}

_DEFAULTED = sorted({p for d in DEFAULTS.values() for p in d})


def with_defaults(requests: DataFrame) -> DataFrame:
    """Fill each endpoint's defaults into its NULL parameters."""
    endpoint = F.col("endpoint")
    replaced = {}
    for param in _DEFAULTED:
        expr: Column = F.col(param)
        for ep, defaults in DEFAULTS.items():
            if param in defaults:
                expr = F.when(
                    (endpoint == ep) & F.col(param).isNull(), F.lit(defaults[param])
                ).otherwise(expr)
        replaced[param] = expr.cast("int")
    return requests.withColumns(replaced)


def _failures(ep: str) -> list[Column]:
    checks: list[Column] = []
    for param in REQUIRED.get(ep, []):
        checks.append(F.when(F.col(param).isNull(), F.lit(param)))
    for param, (lo, hi) in BOUNDS.get(ep, {}).items():
        c = F.col(param)
        bad = c.isNull()
        if lo is not None:
            bad = bad | (c < lo)
        if hi is not None:
            bad = bad | (c > hi)
        checks.append(F.when(bad, F.lit(param)))
    return checks


def bad_param(defaulted: DataFrame) -> Column:
    """The alphabetically first failing parameter, NULL when the request is valid."""
    expr = F.lit(None).cast("string")
    for ep in sorted(set(REQUIRED) | set(BOUNDS)):
        checks = _failures(ep)
        expr = F.when(
            F.col("endpoint") == ep, F.array_min(F.array_compact(F.array(*checks)))
        ).otherwise(expr)
    return expr


def validate_api_requests(requests: DataFrame) -> DataFrame:
    """Rejected requests with the failing parameter (the quarantine table)."""
    defaulted = with_defaults(requests)
    return (
        defaulted.select("request_id", "endpoint", bad_param(defaulted).alias("bad_param"))
        .filter(F.col("bad_param").isNotNull())
    )


def limit_of(endpoint: str, param: str) -> int:
    """The greatest value an endpoint accepts for a parameter."""
    return BOUNDS[endpoint][param][1]


def within_limit(endpoint: str, param: str) -> Column:
    """The parameter itself; a value beyond the endpoint's limit raises an error."""
    most = limit_of(endpoint, param)
    error = F.raise_error(F.lit(f"{param} of {endpoint} requests must not exceed {most}"))
    return F.when(F.col(param) > most, error).otherwise(F.col(param)).alias(param)


def accepted_requests(requests: DataFrame, endpoint: str) -> DataFrame:
    """Requests of one endpoint that pass validation, with defaults filled in."""
    defaulted = with_defaults(requests.filter(F.col("endpoint") == endpoint))
    return defaulted.filter(bad_param(defaulted).isNull())

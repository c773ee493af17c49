"""Compare a Spark result with the same question answered by DuckDB SQL."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def duckdb_frame(sql: str, data_dir: str) -> pa.Table:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(f"{data_dir}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).to_arrow_table()


def _normal(v):
    import datetime as dt

    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_normal(x) for x in v)
    if isinstance(v, dict):
        return tuple(_normal(x) for x in v.values())
    return v


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def rows_of(table: pa.Table, columns: list[str]) -> list[tuple]:
    cols = [table.column(c).to_pylist() for c in columns]
    return [tuple(_normal(v) for v in row) for row in zip(*cols)]


def _sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def assert_same(spark_df: DataFrame, expected: pa.Table, ignore: tuple[str, ...] = ()) -> None:
    columns = [c for c in spark_df.columns if c not in ignore]
    missing = [c for c in columns if c not in expected.column_names]
    assert not missing, f"columns missing from the SQL result: {missing}"
    got = sorted(rows_of(spark_df.toArrow(), columns), key=_sort_key)
    want = sorted(rows_of(expected, columns), key=_sort_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert _close(g, w), f"row {i} differs:\n spark {g}\n sql   {w}"

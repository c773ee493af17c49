"""First rows per request when every request shares one row order.

Several read endpoints answer "the first ``max_rows`` rows in a fixed order,
optionally restricted to one key, cut off at a threshold of the order's
leading column".  Joining each request to every candidate row and ranking per
request would emit requests x rows pairs.  Instead, rows are ranked once per
key (keeping only the first ``cap`` ranks, which plans as a window group
limit), cut into rank bins, and each request joins only the bins it needs:
pairs never exceed ``max_rows`` plus one bin per request, and a hot key is
spread over its bins instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANK_BIN = 100


def ranked(rows: DataFrame, keys: list[str], order: list[Column], cap: int | None = None) -> DataFrame:
    """Rows numbered 1.. within each key by ``order``; no request may ask for ranks above ``cap``."""
    w = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    numbered = rows.withColumn("_rank", F.row_number().over(w.orderBy(*order)))
    if cap is not None:
        numbered = numbered.filter(F.col("_rank") <= cap)
    return numbered.withColumn("_bin", F.floor((F.col("_rank") - 1) / RANK_BIN).cast("int"))


def first_rows(
    requests: DataFrame, ranked_rows: DataFrame, keys: list[str], max_rows: str
) -> DataFrame:
    """Join requests to the first ``max_rows`` ranked rows of their key.

    ``requests`` carries ``keys`` and the ``max_rows`` column; the result has
    the request columns, the row columns and ``_rank``.
    """
    bins = requests.withColumn(
        "_bin",
        F.explode(F.sequence(F.lit(0), F.floor((F.col(max_rows) - 1) / RANK_BIN).cast("int"))),
    )
    joined = bins.join(ranked_rows, [*keys, "_bin"])
    return joined.filter(F.col("_rank") <= F.col(max_rows)).drop("_bin")

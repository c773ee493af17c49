"""Daily retraining and the stored model.

The model is published only after it trains: it is saved under a new
folder, and the one-row metrics table, which names that folder, is replaced
afterwards.  Loading reads the metrics table; a missing or unreadable model
means "no model" and predictions fall back to bucket statistics.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.functions.timefn import instant
from headway.operators import model as ml
from headway.plans.store import TableStore

METRICS = "model_metrics"
METRICS_SCHEMA = (
    "status string, n_total bigint, n_train bigint, n_test bigint, train_rmse double, "
    "test_rmse double, features array<string>, target string, trained_at timestamp, "
    "model_version string"
)


def _errors(model: PipelineModel, rows: DataFrame, mean: float) -> dict[bool, tuple[int, float, float]]:
    """Per split: rows, RMSE of the estimates, and RMSE of always saying ``mean``."""
    return {r["is_test"]: (r["n"], r["rmse"], r["mean_rmse"]) for r in ml.errors(model, rows, mean, "is_test").collect()}


def retrain_delay_model(
    store: TableStore, training_rows: DataFrame, as_of, trees: int = ml.TREES
) -> DataFrame:
    """Split, fit, evaluate and publish; under 200 rows report 'skipped' and keep the old model.

    A model whose estimates do worse on the test rows than the train rows' mean delay is
    published with that mean as its estimate.
    """
    spark = store.spark
    staged, staging = store.stage(ml.split_train_test(training_rows))
    n_total = staged.count()
    if n_total < ml.MIN_TRAINING_ROWS:
        store.drop_stage(staging)
        return spark.createDataFrame(
            [("skipped", n_total, None, None, None, None, None, None, None, None)], METRICS_SCHEMA
        )
    train = staged.filter(~F.col("is_test"))
    model = ml.train_delay_model(train, trees)
    mean = train.agg(F.avg(ml.TARGET)).first()[0]
    by_split = _errors(model, staged, mean)
    n_test, test_rmse, mean_rmse = by_split.get(True, (0, None, None))
    if n_test and test_rmse > mean_rmse:
        model = ml.constant_model(model, mean)
        by_split = _errors(model, staged, mean)
        test_rmse = by_split[True][1]
    n_train, train_rmse, _ = by_split.get(False, (0, None, None))
    stamp = spark.range(1).select(
        instant(as_of).alias("t"),
        F.date_format(instant(as_of), "yyyyMMdd'T'HHmmss'Z'").alias("v"),
    ).first()
    model_path = f"{store.path('models')}/{stamp['v']}-{uuid.uuid4().hex[:8]}"
    model.write().overwrite().save(model_path)
    metrics = spark.createDataFrame(
        [
            (
                "trained", n_total, n_train, n_test, train_rmse, test_rmse,
                ml.FEATURES, ml.TARGET, stamp["t"], stamp["v"],
            )
        ],
        METRICS_SCHEMA,
    )
    store.replace(METRICS, metrics.withColumn("model_path", F.lit(model_path)))
    store.drop_stage(staging)
    return metrics


def load_model(store: TableStore) -> PipelineModel | None:
    """The published model, or None when there is none or it cannot be read."""
    try:
        if not store.exists(METRICS):
            return None
        row = store.read(METRICS).select("model_path").first()
        if row is None:
            return None
        return PipelineModel.load(row["model_path"])
    except Exception:
        return None

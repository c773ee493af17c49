"""The boosted-tree delay model on MLlib.

Features are the route, stop and weather condition as ordinal codes (fitted
in sorted order on the training rows; unseen values and NULL are -1) and
the hour and weekday as numbers.  Holiday, month, temperature, humidity and
route history are deliberately not inputs.  Training is distributed; the
fitted ``PipelineModel`` scores any table of rows.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Bucketizer, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.session import shared_dir

FEATURES = ["route_id", "stop_id", "hour_of_day", "day_of_week", "weather_condition"]
CATEGORICAL = ["route_id", "stop_id", "weather_condition"]
TARGET = "delay_seconds"
CODES = {"route_id": "route_code", "stop_id": "stop_code", "weather_condition": "weather_code"}

# Model settings: trees, depth, learning rate, seed; test share of the split.
TREES = 400
DEPTH = 6
LEARNING_RATE = 0.05
SEED = 42
TEST_SHARE = 0.2
MIN_TRAINING_ROWS = 200


def _indexers() -> list[StringIndexer]:
    # StringIndexer codes unseen values (and NULL) as the label count and marks
    # its output categorical; the codes are re-derived as plain numbers with
    # that bucket mapped to -1, which also drops the categorical marking, so
    # the trees split on codes as ordered numbers whatever the number of
    # routes and stops.
    return [
        StringIndexer(
            inputCol=c,
            outputCol=f"_{CODES[c]}_idx",
            stringOrderType="alphabetAsc",
            handleInvalid="keep",
        )
        for c in CATEGORICAL
    ]


def _label_counts(model: PipelineModel) -> dict[str, int]:
    counts = {}
    for stage in model.stages:
        if hasattr(stage, "labelsArray"):
            counts[stage.getInputCol()] = len(stage.labelsArray[0])
    return counts


def encoding_pipeline() -> Pipeline:
    """Ordinal codes for route, stop and weather condition, fitted in sorted order."""
    return Pipeline(stages=_indexers())


def apply_codes(indexed: DataFrame, label_counts: dict[str, int]) -> DataFrame:
    """Turn indexer output into codes with -1 for values unseen at fitting time."""
    out = indexed
    for c in CATEGORICAL:
        idx = F.col(f"_{CODES[c]}_idx")
        out = out.withColumn(
            CODES[c], F.when(idx >= label_counts[c], F.lit(-1)).otherwise(idx).cast("int")
        )
    return out.drop(*[f"_{CODES[c]}_idx" for c in CATEGORICAL])


def encode_categories(train: DataFrame, rows: DataFrame) -> DataFrame:
    """Codes for ``rows`` from an encoding fitted on ``train``."""
    fitted = encoding_pipeline().fit(train)
    return apply_codes(fitted.transform(rows), _label_counts(fitted))


def split_train_test(rows: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED) -> DataFrame:
    """Add ``is_test``: a seeded hash of the row's key, so any partitioning gives the same split."""
    h = F.xxhash64(F.lit(seed), F.col("trip_id"), F.col("stop_id"), F.col("service_date"))
    u = F.pmod(h, F.lit(1_000_000)) / 1_000_000.0
    return rows.withColumn("is_test", u < test_share)


# Delays between these shares of the train rows are ordinary.
USUAL = (0.1, 0.9)
# Most values of one input that the trees tell apart, and the inputs themselves.
BINS = 64
INPUTS = ["route_f", "stop_f", "weather_f", "hour_f", "weekday_f"]
# Groups of equal inputs that one task of a training step takes.
CELLS_PER_TASK = 50_000


def _input_stages(encoder: PipelineModel, train: DataFrame) -> list:
    """Stages from a row to the trees' inputs: codes, with many routes or stops binned by their share of rows."""
    counts = _label_counts(encoder)
    codes = ", ".join(
        f"CAST(IF(_{code}_idx = {counts[name]}, -1, _{code}_idx) AS DOUBLE) AS {code}_f" for name, code in CODES.items()
    )
    coded = PipelineModel(stages=[*encoder.stages, SQLTransformer(statement=f"SELECT *, {codes} FROM __THIS__")])
    wide = ["route_code_f", "stop_code_f"]
    found = coded.transform(train).approxQuantile(wide, [k / (BINS - 1) for k in range(1, BINS - 1)], 0.001)
    splits = []
    for name, quantiles in zip(("route_id", "stop_id"), found):
        starts = range(counts[name]) if counts[name] < BINS else sorted(set(quantiles))
        splits.append([-math.inf, *map(float, starts), math.inf])
    # Bins are marked as categories; adding zero makes them ordered numbers, as the codes are.
    numbers = ["_route_bin + 0D", "_stop_bin + 0D", "weather_code_f", "CAST(hour_of_day AS DOUBLE)", "CAST(day_of_week AS DOUBLE)"]
    named = ", ".join(f"{number} AS {name}" for number, name in zip(numbers, INPUTS))
    return [
        *coded.stages,
        Bucketizer(inputCols=wide, outputCols=["_route_bin", "_stop_bin"], splitsArray=splits),
        SQLTransformer(statement=f"SELECT *, {named} FROM __THIS__"),
    ]


def _cells(inputs: DataFrame, *by: str) -> DataFrame:
    """Rows with equal inputs as one: their number, mean delay and variance.

    Trees fitted by squared error on the weighted means are those fitted on the rows.  The bins
    bound the number of cells, however many rows there are.
    """
    delay = F.col(TARGET).cast("double")
    return inputs.groupBy(*by, *INPUTS).agg(
        F.count(delay).cast("double").alias("_n"), F.avg(delay).alias("_label"), F.var_pop(delay).alias("_variance")
    )


def train_delay_model(train: DataFrame, trees: int = TREES) -> PipelineModel:
    """Fit encoding and boosted trees on all train rows.

    The model gives two columns.  ``tree_estimate`` is what the trees say: squared error
    makes them follow extreme delays, so that a single row can send the estimates of its
    route and stop off by hours.  ``estimate`` keeps what the trees tell of ordinary rows:
    no estimate departs further from their middle than ordinary delays differ, and
    departures still average out over the train rows.
    """
    inputs = _input_stages(encoding_pipeline().fit(train), train)
    assembler = VectorAssembler(inputCols=INPUTS, outputCol="features", handleInvalid="keep")
    boosting = GBTRegressor(
        featuresCol="features", labelCol="_label", weightCol="_n", predictionCol="tree_estimate", maxIter=trees,
        maxDepth=DEPTH, stepSize=LEARNING_RATE, lossType="squared", seed=SEED, maxBins=BINS, checkpointInterval=4,
    )
    cells = assembler.transform(_cells(PipelineModel(stages=inputs).transform(train))).persist()
    # Every level of every tree is a pass over the cells: few large tasks beat many small ones,
    # and a short history of the data makes each of them quicker to send.
    shared_dir(train.sparkSession)
    fitted = boosting.fit(cells.coalesce(-(-cells.count() // CELLS_PER_TASK)).checkpoint())
    scored = fitted.transform(cells)
    low, high = train.agg(F.percentile_approx(F.col(TARGET).cast("double"), list(USUAL))).first()[0]
    mean, middle = scored.agg(
        F.sum(F.col("_label") * F.col("_n")) / F.sum("_n"), F.percentile(F.round("tree_estimate", 1), 0.5, F.col("_n").cast("long"))
    ).first()
    departure = f"least(greatest(tree_estimate - {middle!r}D, {low - high!r}D), {high - low!r}D)"
    surplus = scored.agg(F.sum(F.expr(departure) * F.col("_n")) / F.sum("_n")).first()[0]
    cells.unpersist()
    estimate = SQLTransformer(statement=f"SELECT *, {mean - surplus!r}D + {departure} AS estimate FROM __THIS__")
    return PipelineModel(stages=[*inputs, assembler, fitted, estimate])


def constant_model(model: PipelineModel, value: float) -> PipelineModel:
    """The model with ``value`` as every row's ``estimate``."""
    return PipelineModel(stages=[*model.stages[:-1], SQLTransformer(statement=f"SELECT *, {value!r}D AS estimate FROM __THIS__")])


def score_delays(model: PipelineModel, rows: DataFrame, column: str = "estimate") -> DataFrame:
    """Rows with the model's ``estimate`` (unseen categories score as code -1).

    ``column`` may name ``tree_estimate`` to get what the trees say instead.
    """
    return model.transform(rows).select(*rows.columns, F.col(column).alias("estimate"))


def rmse(scored: DataFrame) -> F.Column:
    return F.sqrt(F.avg(F.pow(F.col("estimate") - F.col(TARGET), 2)))


def errors(model: PipelineModel, rows: DataFrame, mean: float, *by: str) -> DataFrame:
    """For each group of rows: ``n``, ``rmse`` of the estimates and ``mean_rmse`` of always saying ``mean``.

    The trees score each cell of equal inputs once.
    """
    inputs, scoring = PipelineModel(stages=model.stages[:-3]), PipelineModel(stages=model.stages[-3:])
    scored = scoring.transform(_cells(inputs.transform(rows), *by))

    def error(said: F.Column) -> F.Column:
        return F.sqrt(F.sum((F.pow(said - F.col("_label"), 2) + F.col("_variance")) * F.col("_n")) / F.sum("_n"))

    n = F.sum("_n").cast("long").alias("n")
    return scored.groupBy(*by).agg(n, error(F.col("estimate")).alias("rmse"), error(F.lit(mean)).alias("mean_rmse"))

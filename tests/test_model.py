"""The delay model: quality against the mean, unseen categories, publishing, the row gate."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from headway import jobs
from headway.operators import model as ml
from headway.plans import training
from headway.plans.store import TableStore
from headway.session import new_run_dir

NOW = "2031-07-02 12:00:00"


def timetable_rows(spark, n, extreme=0):
    """Made-up rows: each line has its own delay, doubled on Sundays; every ``extreme``-th is absurd."""
    line = F.col("id") * 7 % 5
    delay = 40 * line * F.when(F.col("id") % 7 == 6, 2).otherwise(1) + F.pmod(F.xxhash64("id"), F.lit(9))
    if extreme:
        delay = F.when(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(extreme)) == 0, F.lit(-86_400)).otherwise(delay)
    return spark.range(n).select(
        F.concat(F.lit("line-"), line).alias("route_id"),
        F.concat(F.lit("t"), "id").alias("trip_id"),
        F.concat(F.lit("halt-"), F.col("id") % 11).alias("stop_id"),
        F.lit("2031-07-01").cast("date").alias("service_date"),
        (F.col("id") % 24).cast("smallint").alias("hour_of_day"),
        (F.col("id") % 7).cast("smallint").alias("day_of_week"),
        F.when(F.col("id") % 4 == 0, "heavy_rain").otherwise("clear").alias("weather_condition"),
        delay.cast("int").alias("delay_seconds"),
    )


def errors(rows, trees):
    """Test RMSE of the model and of the train mean."""
    split = ml.split_train_test(rows).cache()
    train, test = split.filter("NOT is_test"), split.filter("is_test")
    scored = ml.score_delays(ml.train_delay_model(train, trees), test)
    mean = train.agg(F.avg("delay_seconds")).first()[0]
    return scored.agg(ml.rmse(scored), F.sqrt(F.avg(F.pow(F.col("delay_seconds") - mean, 2)))).first()


def test_learns_lines_and_days(spark):
    model, mean = errors(timetable_rows(spark, 1_500), 25)
    assert model < mean / 3


def test_extreme_delays_do_not_make_it_worse_than_the_mean(spark):
    model, mean = errors(timetable_rows(spark, 1_500, extreme=150), 25)
    assert model <= mean * 1.0001


def test_extreme_delays_leave_lines_apart(spark):
    """Made-up extreme delays of a day neither hide the lines' own delays nor carry estimates away."""
    rows = timetable_rows(spark, 3_000, extreme=300).cache()
    usual = "delay_seconds > -86400"
    scored = ml.score_delays(ml.train_delay_model(rows, 25), rows)
    mean = rows.agg(F.avg("delay_seconds")).first()[0]
    assert abs(scored.agg(F.avg("estimate")).first()[0] - mean) < 1e-6
    scored = scored.where(usual)
    found = {r["route_id"]: r["estimate"] for r in scored.groupBy("route_id").agg(F.percentile_approx("estimate", 0.5).alias("estimate")).collect()}
    assert found["line-4"] - found["line-0"] > 60
    assert scored.agg(F.max(F.abs(F.col("estimate") - mean))).first()[0] < 1_000


def test_a_model_worse_than_the_mean_is_published_as_the_mean(spark, tmp_path):
    """Made up: test rows have the opposite delays of the train rows."""
    rows = ml.split_train_test(timetable_rows(spark, 600))
    turned = F.when(F.col("is_test"), 160 - F.col("delay_seconds")).otherwise(F.col("delay_seconds"))
    store = TableStore(spark, str(tmp_path / "model"))
    rows = rows.withColumn("delay_seconds", turned.cast("int")).drop("is_test")
    report = training.retrain_delay_model(store, rows, NOW, trees=5).first()
    scored = ml.score_delays(training.load_model(store), ml.split_train_test(rows))
    (low, high, error), = scored.where("is_test").agg(F.min("estimate"), F.max("estimate"), ml.rmse(scored)).collect()
    assert low == high and abs(report["test_rmse"] - error) < 1e-6


@pytest.mark.parametrize("rows", [0, 199])
def test_jobs_without_a_model(spark, odd, monkeypatch, rows):
    monkeypatch.setattr(jobs, "_training_rows", lambda *_: timetable_rows(spark, rows))
    monkeypatch.setattr(jobs, "_model_store", lambda *_: TableStore(spark, new_run_dir(spark, "no_model")))
    assert jobs.score_delays(spark, odd).count() == 0
    report = jobs.model_save_load(spark, odd).first()
    assert (report["reloaded"], report["scored_rows"], report["status"]) == (False, 0, None)
    assert jobs.retrain_delay_model(spark, odd).first()["status"] == "skipped"
    assert {r["method"] for r in jobs.answer_predict(spark, odd).select("method").distinct().collect()} <= {"bucket_mean", "route_fallback", "no_data"}


def test_equal_inputs_are_scored_once(spark):
    """Errors measured on groups of equal inputs are those of the rows, whose copies add no groups."""
    rows = ml.split_train_test(timetable_rows(spark, 600)).cache()
    model, mean = ml.train_delay_model(rows.where("not is_test"), 4), 70.0
    scored = ml.score_delays(model, rows)
    constant = F.sqrt(F.avg(F.pow(F.col("delay_seconds") - mean, 2)))
    expected = scored.groupBy("is_test").agg(F.count("*"), ml.rmse(scored), constant).collect()
    found = ml.errors(model, rows, mean, "is_test").collect()
    assert [pytest.approx(tuple(row)) for row in sorted(expected)] == [tuple(row) for row in sorted(found)]
    encoded = ml.PipelineModel(stages=model.stages[:-3]).transform(rows)
    assert ml._cells(encoded.union(encoded)).count() == ml._cells(encoded).count()


def test_many_stops_are_binned(spark):
    """Each of 300 made-up stops has a delay of its own; neighbours in text order share a bin."""
    stop = F.col("id") % 300
    rows = timetable_rows(spark, 3_000).withColumn("id", F.substring("trip_id", 2, 9).cast("long"))
    rows = rows.withColumns({"stop_id": F.format_string("s%03d", stop), "delay_seconds": stop.cast("int")}).drop("id")
    model = ml.train_delay_model(rows, 60)
    scored = ml.score_delays(model, rows, "tree_estimate")
    assert scored.agg(ml.rmse(scored)).first()[0] < 20
    inputs = ml.PipelineModel(stages=model.stages[:-3]).transform(rows)
    assert 50 < inputs.select("stop_f").distinct().count() <= ml.BINS


def test_split_does_not_depend_on_partitions(spark):
    rows = timetable_rows(spark, 2_000)
    chosen = [{r.trip_id for r in ml.split_train_test(rows.repartition(k)).filter("is_test").collect()} for k in (1, 5)]
    assert chosen[0] == chosen[1] and 330 < len(chosen[0]) < 470


def test_codes_follow_text_order(spark):
    train = spark.createDataFrame([("b", "10", "clear"), ("a", "9", "heavy_rain"), ("b", "x", "clear")], "route_id string, stop_id string, weather_condition string")
    probe = train.union(spark.createDataFrame([("c", None, "hail")], train.schema))
    got = [tuple(r) for r in ml.encode_categories(train, probe).select("route_code", "stop_code", "weather_code").collect()]
    assert got == [(1, 0, 0), (0, 1, 1), (1, 2, 0), (-1, -1, -1)]


@pytest.mark.parametrize("rows", [0, 199])
def test_too_few_rows_publish_nothing(spark, tmp_path, rows):
    store = TableStore(spark, str(tmp_path / "model"))
    report = training.retrain_delay_model(store, timetable_rows(spark, rows), NOW, trees=2).first()
    assert (report["status"], report["n_total"]) == ("skipped", rows)
    assert training.load_model(store) is None


def test_published_model_scores_unknown_values(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "model"))
    report = training.retrain_delay_model(store, timetable_rows(spark, 200), NOW, trees=3).first()
    assert report["status"] == "trained" and report["n_train"] + report["n_test"] == 200
    strange = timetable_rows(spark, 3).withColumns({"route_id": F.lit("ferry"), "stop_id": F.lit(None).cast("string")})
    assert all(abs(r["estimate"]) < 500 for r in ml.score_delays(training.load_model(store), strange).collect())

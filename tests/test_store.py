"""Stored tables: rewrites that fail, readers of a replaced table, appends afterwards."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from headway.plans.store import TableStore


def test_replaced_tables_are_whole_or_unchanged(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    values = lambda: sorted(r.id for r in store.read("t").collect())
    assert not store.exists("t")
    store.append("t", spark.range(4))
    before = store.read("t")
    broken = before.withColumn("id", F.when(F.col("id") < 3, F.col("id")).otherwise(F.raise_error(F.lit("made to fail for the test")).cast("long")))
    with pytest.raises(Exception, match="made to fail"):
        store.replace("t", broken)
    assert values() == [0, 1, 2, 3]
    store.replace("t", before.filter("id > 1"))
    assert values() == [2, 3] and before.count() == 4
    store.append("t", spark.range(9, 10))
    assert sorted(r.id for r in TableStore(spark, store.root).read("t").collect()) == [2, 3, 9]
    for least in (3, 9, 10):
        store.replace("t", store.read("t").filter(F.col("id") >= least))
    assert values() == []


def test_partitions_of_a_replaced_table(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    rows = spark.range(6).withColumn("part", F.col("id") % 3)
    store.replace("p", rows, ["part"])
    store.replace_partitions("p", rows.filter("id = 4"), ["part"])
    assert sorted(r.id for r in store.read("p").collect()) == [0, 2, 3, 4, 5]

"""The balanced training set agrees with the bands and is balanced."""

from __future__ import annotations

from pyspark.sql import functions as F

from plugwatch.functions.bands import band_state
from plugwatch.operators.training_set import balanced_training_set, state_regions


def test_eligible_appliances():
    assert len(state_regions("Active")) == 17
    assert len(state_regions("Strange")) == 16
    assert len(state_regions("Idle")) == 11


def test_balanced_and_agrees_with_bands(spark):
    rows = balanced_training_set(spark, 500, seed=7).cache()
    counts = {r.state: r["count"] for r in rows.groupBy("state").count().collect()}
    assert counts == {"Active": 500, "Strange": 500, "Idle": 500}
    disagree = rows.filter(band_state(F.col("appliance"), F.col("power_w")) != F.col("state"))
    assert disagree.count() == 0
    idle = rows.filter("state = 'Idle'").agg(F.min("power_w"), F.max("power_w")).first()
    assert 1.0 <= idle[0] and idle[1] <= 20.0
    assert rows.filter("state = 'Active'").select("appliance").distinct().count() == 17


def test_does_not_depend_on_partitioning(spark):
    a = sorted(map(tuple, balanced_training_set(spark, 100, seed=3).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(map(tuple, balanced_training_set(spark, 100, seed=3).repartition(5).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b

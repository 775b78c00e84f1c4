"""Distributed ordered numbering against a sort on the driver."""

from __future__ import annotations

import random

from plugwatch.operators.numbering import number_in_order


def test_positions_follow_the_order(spark):
    rng = random.Random(5)
    rows = [(rng.randrange(50), f"n{i:04d}") for i in range(997)]
    df = spark.createDataFrame(rows, "a int, b string").repartition(7)
    got = sorted((r.position, r.a, r.b) for r in number_in_order(df, ["a", "b"], n_partitions=6).collect())
    want = [(i + 1, a, b) for i, (a, b) in enumerate(sorted(rows))]
    assert got == want


def test_empty_and_single_partition(spark):
    empty = spark.createDataFrame([], "a int")
    assert number_in_order(empty, ["a"]).count() == 0
    one = spark.createDataFrame([(3,), (1,), (2,)], "a int")
    assert [r.position for r in number_in_order(one, ["a"], n_partitions=1).orderBy("a").collect()] == [1, 2, 3]


def test_descending_order_expressions(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([("a", 3), ("b", 5), ("c", 3), ("d", 1)], "k string, n int")
    got = [r.k for r in number_in_order(df, [F.col("n").desc(), F.col("k").asc()], n_partitions=3)
           .orderBy("position").collect()]
    assert got == ["b", "a", "c", "d"]

"""Broadcast sizing and input spreading."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from plugwatch.operators.joins import sized_for_broadcast
from plugwatch.sources.tables import spread_over_cores


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_small_dimension_is_broadcast_and_large_is_not(spark):
    facts = spark.range(1000).withColumnRenamed("id", "k")
    dim = spark.range(10).withColumnRenamed("id", "k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small = facts.join(sized_for_broadcast(dim, row_limit=100), "k", "left")
        large = facts.join(sized_for_broadcast(dim, row_limit=5), "k", "left")
        assert "BroadcastHashJoin" in _plan(small)
        assert "BroadcastHashJoin" not in _plan(large)
        assert small.count() == large.count() == 1000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_known_upper_bound_skips_the_count(spark):
    dim = spark.range(10)
    assert "BroadcastHashJoin" in _plan(spark.range(5).join(sized_for_broadcast(dim, n_rows=3), "id"))


def test_spread_only_when_splits_are_few(spark):
    cores = spark.sparkContext.defaultParallelism
    few = spark.range(100).coalesce(1)
    assert spread_over_cores(few).rdd.getNumPartitions() == cores
    many = spark.range(100).repartition(cores * 2)
    assert spread_over_cores(many).rdd.getNumPartitions() == cores * 2

"""The exact median against a brute-force median."""

from __future__ import annotations

import random
import statistics

import pytest

from plugwatch.operators.stats import exact_median, value_counts


@pytest.mark.parametrize("n, distinct", [(1, 1), (2, 2), (1001, 1001), (2000, 37), (5000, 5000)])
def test_exact_median_matches_brute_force(spark, n, distinct):
    rng = random.Random(n)
    values = [float(rng.randrange(distinct)) + rng.random() * (distinct > 100) for _ in range(n)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "p double").repartition(5)
    count, median = exact_median(df, "p")
    assert count == n
    assert median == pytest.approx(statistics.median(values))


def test_empty_median(spark):
    df = spark.createDataFrame([(None,)], "p double")
    assert exact_median(df, "p") == (0, None)


def test_equal_values_are_one_row(spark):
    df = spark.range(5000).selectExpr("if(id < 4990, 1.5D, double(id)) AS p")
    assert exact_median(df, "p") == (5000, 1.5)
    assert value_counts(df, "p").count() == 11

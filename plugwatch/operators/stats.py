"""Exact and approximate medians that never gather a whole group in one task.

Spark's exact ``median`` keeps every distinct value of a group in one
aggregation buffer.  ``exact_median`` instead counts each value once, so that
any number of equal readings is a single row, range-partitions the values, and
finds the middle rank through the partitions' totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plugwatch.session import reliable_checkpoint

APPROX_ACCURACY = 10_000


def approx_median(column: str, accuracy: int = APPROX_ACCURACY):
    """Aggregate: a value of ``column`` whose rank is within n / accuracy of the middle."""
    return F.percentile_approx(column, 0.5, accuracy)


def value_counts(values: DataFrame, column: str) -> DataFrame:
    """Each non-null value with its count ``n`` and its range partition ``part``, in value order."""
    return reliable_checkpoint(
        values.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
        .repartitionByRange(column).withColumn("part", F.spark_partition_id()))


def exact_median(values: DataFrame, column: str) -> tuple[int, float | None]:
    """(count, median) of the non-null values of ``column``.

    The median is the middle value, or the mean of the two middle values when
    the count is even.
    """
    counted = value_counts(values, column)
    totals = counted.groupBy("part").agg(F.sum("n").alias("n")).orderBy("part").collect()
    n = sum(t.n for t in totals)
    if n == 0:
        return 0, None
    upto = F.sum("n").over(Window.partitionBy("part").orderBy(column))
    middle = []
    for rank in ((n + 1) // 2, n // 2 + 1):
        for total in totals:
            if rank <= total.n:
                break
            rank -= total.n
        inside = counted.where(F.col("part") == total.part).withColumn("upto", upto)
        middle.append(inside.where(F.col("upto") >= rank).agg(F.min(column)).first()[0])
    return n, sum(middle) / 2


# Ranks this share of a group away from the middle bound the values that can be
# its median; the approximate ranks are 20 times as accurate.
MEDIAN_MARGIN = 20 / APPROX_ACCURACY


def grouped_median(values: DataFrame, keys: list[str], column: str, out: str) -> DataFrame:
    """``keys``, ``n`` and the exact median ``out`` of each group's non-null values.

    Approximate percentiles on either side of the middle leave few values to
    put in order; those below are only counted.  ``values`` is read twice and
    ``keys`` must not be null.
    """
    values = values.where(F.col(column).isNotNull()).select(*keys, column)
    bounds = values.groupBy(*keys).agg(F.percentile_approx(
        column, [0.5 - MEDIAN_MARGIN, 0.5 + MEDIAN_MARGIN], APPROX_ACCURACY).alias("_bounds"), F.count(F.lit(1)).alias("n"))
    # Values outside the bounds count as one lowest or one highest value.
    inside = F.when(F.col(column).between(F.col("_bounds")[0], F.col("_bounds")[1]), F.col(column))
    side = F.when(inside.isNotNull(), 0).when(F.col(column) < F.col("_bounds")[0], -1).otherwise(1)
    counted = values.join(bounds, keys).groupBy(*keys, "n", side.alias("_side"), inside.alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    upto = F.sum("_n").over(Window.partitionBy(*keys).orderBy("_side", "_value"))

    def at_rank(rank):
        return F.min(F.when(F.col("_upto") >= rank, F.col("_value")))

    return counted.withColumn("_upto", upto).groupBy(*keys, "n").agg(
        ((at_rank(F.floor((F.col("n") + 1) / 2)) + at_rank(F.floor(F.col("n") / 2) + 1)) / 2).alias(out))

"""Top-k groups, remainders and shares of a displayed total.

Ranking a whole grouped table in one ordered window would put every group
in one task.  Instead the k largest groups are taken with ``orderBy().limit()``
(a distributed top-k), and only those k rows, plus at most one remainder row,
are numbered and summed in a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(metric: str, keys: list[str]):
    return [F.col(metric).desc(), *[F.col(k).asc() for k in keys]]


def rank_top(groups: DataFrame, keys: list[str], metric: str, k: int) -> DataFrame:
    """The k groups with the largest metric (ties by keys ascending), ranked 1..k."""
    top = groups.orderBy(*_order(metric, keys)).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*_order(metric, keys))))


def top_with_remainder(groups: DataFrame, key: str, metric: str, k: int) -> DataFrame:
    """Top k groups plus, when more exist, one remainder row (key null, is_other)."""
    top = rank_top(groups, [key], metric, k).withColumn("is_other", F.lit(False))
    rest = (groups.join(top.select(key), key, "left_anti")
            .agg(F.sum(metric).alias(metric), F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") > 0)
            .select(F.lit(None).cast("string").alias(key), F.col(metric),
                    F.lit(k + 1).alias("rank"), F.lit(True).alias("is_other")))
    return top.select(key, metric, "rank", "is_other").unionByName(rest)


def percent_of_total(rows: DataFrame, metric: str, out: str = "share_pct") -> DataFrame:
    """Each row's share of the metric's total over the (few) given rows."""
    total = F.sum(metric).over(Window.partitionBy())
    return rows.withColumn(out, F.when(total != 0, F.lit(100.0) * F.col(metric) / total))


def first_keys(rows: DataFrame, key: str, k: int, *facts: Column) -> DataFrame:
    """The k smallest distinct non-null keys, each with aggregates ``facts`` of its rows."""
    return rows.dropna(subset=[key]).groupBy(key).agg(*facts).orderBy(key).limit(k)

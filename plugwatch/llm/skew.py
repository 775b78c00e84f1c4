"""Joins whose left side may hold most of its rows under a few keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plugwatch.llm.store import stored

# A key is hot when it has more than this share of all rows, so there are at
# most as many hot keys as the number says.
HOT_SHARE = 1_000
LEAST_HOT_ROWS = 100_000


def join_with_hot_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """``left`` joined to ``right``, which has each key at most once; ``how`` is inner or left.

    Rows of hot keys meet a broadcast of those keys' rows (at most
    ``HOT_SHARE``) where they are; only the others are shuffled.
    """
    hot = left.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    hot = stored(hot.where(F.col("_rows") > LEAST_HOT_ROWS).orderBy(F.col("_rows").desc())
                 .limit(HOT_SHARE).select(*keys), "hot-keys")
    if hot.isEmpty():
        return left.join(right, keys, how)
    hot = F.broadcast(hot)
    there = left.join(hot, keys, "left_semi").join(F.broadcast(right.join(hot, keys, "left_semi")), keys, how)
    return there.unionByName(left.join(hot, keys, "left_anti").join(right, keys, how))

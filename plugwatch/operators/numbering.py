"""Numbering rows 1, 2, 3, ... in a global order without gathering them in one task.

Rows are range-partitioned on the order columns (equal keys land in the same
partition), numbered within each partition, and shifted by the number of
rows in all earlier partitions.  Only the per-partition counts, one row per
partition, are ordered in a single window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plugwatch.session import reliable_checkpoint


def number_in_order(rows: DataFrame, order_cols: list[str | Column], out: str = "position",
                    n_partitions: int | None = None) -> DataFrame:
    """``rows`` with ``out`` = 1-based position in ``order_cols`` order (ties in any order).

    ``order_cols`` are column names (ascending) or sort expressions such as
    ``F.col("n").desc()``.
    """
    n = n_partitions or rows.sparkSession.sparkContext.defaultParallelism
    # The partition of every row is fixed by the checkpoint, so the counts and
    # the local numbers below agree even if a stage is recomputed.
    ranged = reliable_checkpoint(
        rows.repartitionByRange(max(1, n), *order_cols).withColumn("_part", F.spark_partition_id()))
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order_cols)))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # offsets holds one row per partition.
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn(out, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_part", "_local", "_offset"))

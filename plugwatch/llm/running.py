"""Running totals along ordered groups of any length."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plugwatch.llm.store import stored

_JOINED = {"sum": lambda a, b: a + b, "bit_xor": lambda a, b: a.bitwiseXOR(b)}


def totals_before(rows: DataFrame, key: str, order: list[Column], totals: dict[str, Column],
                  function: str = "sum", backwards: bool = False) -> DataFrame:
    """``rows`` with the totals of the rows before each one in its group (after it, if ``backwards``).

    ``totals`` maps new column names to the values that ``function`` (``sum``
    or ``bit_xor``) puts together.  Rows are divided by range, so that a long
    group lies in several partitions; what the earlier ones hold is carried
    over, which is at most one row for each partition.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    divided = stored(rows.withColumns({f"_{c}": v for c, v in totals.items()})
                     .repartitionByRange(parts, key, *order).withColumn("_part", F.spark_partition_id()), "ordered-groups")
    together, join = getattr(F, function), _JOINED[function]
    before = (1, Window.unboundedFollowing) if backwards else (Window.unboundedPreceding, -1)
    here = Window.partitionBy("_part", key).orderBy(*order).rowsBetween(*before)
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(*before)
    carried = divided.groupBy(key, "_part").agg(*[together(f"_{c}").alias(f"_{c}") for c in totals]).select(
        key, "_part", *[together(f"_{c}").over(earlier).alias(f"_carried_{c}") for c in totals])
    carried = stored(carried.where(F.coalesce(*[f"_carried_{c}" for c in totals]).isNotNull()), "carried-totals")
    found = divided.withColumns({c: F.coalesce(together(f"_{c}").over(here), F.lit(0)) for c in totals})
    return found.join(F.broadcast(carried), [key, "_part"], "left").withColumns(
        {c: join(F.col(c), F.coalesce(f"_carried_{c}", F.lit(0))) for c in totals}
    ).drop("_part", *[f"_{c}" for c in totals], *[f"_carried_{c}" for c in totals])

"""Replaying a stored broker table as a stream, in broker order.

The records are cut into consecutive broker-time slices in one pass; each
slice is moved into a source folder only after the stream has consumed the
previous one, so every slice is one micro-batch and late records meet the
watermark that earlier slices set, as they would on the live topic.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugwatch.functions.timestamps import EPOCH, collect_instants, ts_literal
from plugwatch.session import new_work_dir
from plugwatch.sources.tables import make_folder, move_folder, path_exists

SLICE_COLUMN = "slice"


def broker_time_slices(records: DataFrame, n_slices: int) -> list[tuple[dt.datetime, dt.datetime]]:
    """n equal broker-time intervals covering every record ([lo, hi), last one closed)."""
    lo, hi = collect_instants(records, F.min("broker_ts"), F.max("broker_ts"))
    if lo is None:
        return []
    step = (hi - lo) / n_slices
    edges = [lo + step * i for i in range(n_slices)] + [hi + dt.timedelta(microseconds=1)]
    return list(zip(edges[:-1], edges[1:]))


def broker_hour_slices(records: DataFrame, hours: int) -> list[tuple[dt.datetime, dt.datetime]]:
    """The UTC intervals of ``hours`` hours from the first record's to the last one's."""
    lo, hi = collect_instants(records, F.min("broker_ts"), F.max("broker_ts"))
    if lo is None:
        return []
    step = dt.timedelta(hours=hours)
    first = lo - (lo - EPOCH) % step
    return [(first + i * step, first + (i + 1) * step) for i in range((hi - first) // step + 1)]


def _slice_number(slices: list[tuple[dt.datetime, dt.datetime]]) -> Column:
    """Which slice holds a record; all but the last are equally long."""
    (first, end), last = slices[0], len(slices) - 1
    if end == first:  # too short to be divided
        return F.when(F.col("broker_ts").isNotNull(), last)
    passed = F.unix_micros("broker_ts") - F.unix_micros(ts_literal(first))
    number = F.floor(passed / F.lit((end - first) // dt.timedelta(microseconds=1)))
    return F.when(number > last, last).otherwise(number).cast("int")


def replay_in_broker_order(records: DataFrame, source_folder: str, n_slices: int = 1,
                           slice_hours: int | None = None,
                           prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> Iterator[int]:
    """Add slice after slice to ``source_folder``, each as a subfolder; yields after each that has records.

    ``prepare`` is applied once to all records before they are cut; it keeps their ``broker_ts``.
    """
    slices = broker_hour_slices(records, slice_hours) if slice_hours else broker_time_slices(records, n_slices)
    if not slices:
        return
    spark = records.sparkSession
    waiting = new_work_dir(spark, "slices")
    prepare(records).withColumn(SLICE_COLUMN, _slice_number(slices)).write.partitionBy(SLICE_COLUMN).parquet(waiting)
    make_folder(spark, source_folder)
    for i in range(len(slices)):
        if path_exists(spark, f"{waiting}/{SLICE_COLUMN}={i}"):
            move_folder(spark, f"{waiting}/{SLICE_COLUMN}={i}", f"{source_folder}/{i:06d}")
            yield i

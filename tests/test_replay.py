"""Replaying stored records slice by slice."""

from __future__ import annotations

import datetime as dt

from plugwatch.streaming.replay import replay_in_broker_order

START = dt.datetime(2025, 10, 20, 1, tzinfo=dt.timezone.utc)


def _records(spark, hours):
    return spark.createDataFrame([(i, START + dt.timedelta(hours=h)) for i, h in enumerate(hours)],
                                 "record_offset long, broker_ts timestamp")


def _arrivals(spark, records, folder, **slices):
    """The offsets that each slice adds."""
    seen, found = set(), []
    for _ in replay_in_broker_order(records, folder, **slices):
        there = {r.record_offset for r in spark.read.option("recursiveFileLookup", "true").parquet(folder).collect()}
        found.append(sorted(there - seen))
        seen = there
    return found


def test_slices_arrive_in_broker_order(spark, scratch):
    records = _records(spark, [30, 0, 4.999, 5, 29, 11])
    # Six UTC hours each; those from 12 to 30 o'clock have no records.
    assert _arrivals(spark, records, f"{scratch}/a", slice_hours=6) == [[1, 2], [3], [5], [0, 4]]
    assert _arrivals(spark, records, f"{scratch}/b", n_slices=3) == [[1, 2, 3], [5], [0, 4]]
    assert _arrivals(spark, _records(spark, [1, 1]), f"{scratch}/c", n_slices=3) == [[0, 1]]
    assert _arrivals(spark, _records(spark, []), f"{scratch}/d", n_slices=3) == []


def test_records_are_prepared_once_for_all_slices(spark, scratch):
    prepared = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            prepared.add(batch.num_rows)
            yield batch

    records = _records(spark, range(48))
    slices = _arrivals(spark, records, f"{scratch}/topic", n_slices=12,
                       prepare=lambda rows: rows.mapInArrow(count, rows.schema))
    assert len(slices) == 12 and sum(map(len, slices)) == 48
    assert prepared.value == 48

"""Documents of the search index: their content, their ids, and loading them again."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from plugwatch.plans import search
from plugwatch.plans.energy import minutes
from plugwatch.plans.readings import band_states
from plugwatch.streaming import search_index as si


def _utc(text):
    return dt.datetime.fromisoformat(text).timestamp()


def test_every_row_is_one_document(spark, tables_small, scratch):
    found = search.index_series_job(spark, tables_small, f"{scratch}/index").collect()
    got = {s: sorted(str(sorted(json.loads(r.document).items())) for r in found if r.series == s) for s in ("states", "energy")}
    assert len({(r.series, r.doc_id) for r in found}) == len(found)

    def expected(rows, time, names):
        rows = rows.withColumn("_time", F.date_format(time, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"))
        return sorted(str(sorted((out, r[c]) for out, c in names.items() if r[c] is not None)) for r in rows.collect())

    names = {"nome_zona": "zone_name", "elettrodomestico": "appliance"}
    assert got["states"] == expected(band_states(spark, tables_small), "ts", names | {
        "timestamp": "_time", "potenza_istantanea": "power_w", "state": "state", "role": "role"})
    assert got["energy"] == expected(minutes(spark, tables_small), "window_end", names | {
        "f_timestamp": "_time", "consumo_Wm": "energy_wh"})


def test_loading_again_replaces(spark, scratch):
    def batch(watt_hours, zones):
        start = dt.datetime(2025, 10, 20, tzinfo=dt.timezone.utc)
        rows = [(z, "1", start, start + dt.timedelta(minutes=1), "Hall", None, watt_hours) for z in zones]
        return si.energy_documents(spark.createDataFrame(
            rows, "zone_id string, device_id string, window_start timestamp, window_end timestamp, zone_name string, appliance string, energy_wh double"))

    def stored():
        documents = [json.loads(r.document) for r in si.read_documents(spark, f"{scratch}/index").collect()]
        assert all(_utc(d["f_timestamp"]) == _utc("2025-10-20T00:01:00+00:00") and "elettrodomestico" not in d for d in documents)
        return sorted(d["consumo_Wm"] for d in documents)

    si.append_documents(batch(1.0, ["1", None, ""]), f"{scratch}/index", 1)
    si.append_documents(batch(2.0, ["1", "2"]), f"{scratch}/index", 2)
    assert stored() == [1.0, 1.0, 2.0, 2.0]
    si.append_documents(batch(3.0, ["1", "2"]), f"{scratch}/index", 2)  # the second batch is retried
    assert stored() == [1.0, 1.0, 3.0, 3.0]


def test_documents_loaded_once_are_not_grouped_with_their_texts(spark, scratch):
    documents = spark.range(100).selectExpr("'states' series", "cast(id as string) doc_id", "'{}' document")
    si.append_documents(documents, f"{scratch}/index", 1)
    si.append_documents(documents.where("doc_id < 3"), f"{scratch}/index", 2)
    found = si.read_documents(spark, f"{scratch}/index")
    assert found.count() == found.select("doc_id").distinct().count() == 100
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in plan and plan.index("LeftAnti") < plan.index("Aggregate"), plan


def test_bulk_files_hold_an_action_before_each_document(spark, scratch):
    documents = spark.createDataFrame([("states", "0-1", '{"state":"Idle"}'), ("energy", "x", "{}")], "series string, doc_id string, document string")
    si.write_bulk_files(documents.coalesce(1), f"{scratch}/bulk")
    lines = [json.loads(r.value) for r in spark.read.text(f"{scratch}/bulk").collect()]
    assert lines == [{"index": {"_index": "states", "_id": "0-1"}}, {"state": "Idle"}, {"index": {"_index": "energy", "_id": "x"}}, {}]

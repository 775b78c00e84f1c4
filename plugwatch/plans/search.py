"""Loading the served series into the dashboard's search index."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from plugwatch.operators.energy import minute_energy
from plugwatch.operators.enrich import band_served_states, enrich_readings
from plugwatch.plans.readings import devices, rooms, valid
from plugwatch.session import new_work_dir
from plugwatch.streaming import search_index as si


def index_series_job(spark: SparkSession, tables_dir: str, index_dir: str | None = None, batch_id: int = 0) -> DataFrame:
    """Append served states and minute energy to the index, and return its documents.

    Running it again, as the same batch or a later one, duplicates nothing.
    Both series come from readings that are decoded once.
    """
    index_dir = index_dir or new_work_dir(spark, "search-index")
    readings = valid(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    plugs, names = devices(spark, tables_dir), rooms(spark, tables_dir)
    try:
        documents = si.state_documents(band_served_states(enrich_readings(readings, plugs, names))).unionByName(
            si.energy_documents(minute_energy(readings, plugs, names)))
        si.append_documents(documents, index_dir, batch_id)
    finally:
        readings.unpersist()
    return si.read_documents(spark, index_dir)

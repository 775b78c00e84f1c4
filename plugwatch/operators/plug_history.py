"""What a plug's readings tell over time: outages, silences, energy by state, a wrong clock.

One plug may send a large share of all readings, so readings are combined per
plug and short span first; only those totals are ordered per plug.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plugwatch.functions.power import power_to_energy
from plugwatch.functions.timestamps import ts_literal, utc_date
from plugwatch.operators.enrich import band_served_states
from plugwatch.operators.readings import drop_negative_power

PLUG = ["zone_id", "device_id"]
PLUG_FACTS = [*PLUG, "zone_name", "appliance"]
MICROS = 1_000_000


def _runs(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Successive rows with the same ``down`` joined into one, for each group of ``keys``."""
    order = Window.partitionBy(*keys).orderBy("started_at")
    changed = F.when(F.col("down") == F.lag("down").over(order), 0).otherwise(1)
    return (rows.withColumn("_changed", changed).withColumn("_run", F.sum("_changed").over(order))
            .groupBy(*keys, "_run", "down")
            .agg(F.min("started_at").alias("started_at"), F.sum("n_readings").alias("n_readings"),
                 F.max("unreachable").alias("unreachable"))
            .drop("_run"))


def outages(states: DataFrame) -> DataFrame:
    """When each plug in ``states`` was off or unreachable, and for how long.

    At an instant with several readings a plug is down only if all of them say
    so.  An outage lasts until the plug's next reading that is up; one without
    such a reading is still open, with null ``recovered_at`` and ``duration_s``.
    """
    moments = states.groupBy(*PLUG_FACTS, F.col("ts").alias("started_at")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.min(F.col("state").isin("OFF", "DISCONNECTED")).alias("down"),
        F.max(F.col("state") == "DISCONNECTED").alias("unreachable"))
    hourly = _runs(moments.withColumn("_hour", F.date_trunc("hour", "started_at")), [*PLUG_FACTS, "_hour"])
    following = F.lead("started_at").over(Window.partitionBy(*PLUG_FACTS).orderBy("started_at"))
    seconds = (F.unix_micros("recovered_at") - F.unix_micros("started_at")) / F.lit(MICROS)
    return (_runs(hourly.drop("_hour"), PLUG_FACTS).withColumn("recovered_at", following).filter("down")
            .select(*PLUG_FACTS, "started_at", "recovered_at", seconds.alias("duration_s"),
                    "n_readings", "unreachable"))


def _seconds(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(MICROS)


def silences(readings: DataFrame, plugs: DataFrame, as_of: dt.datetime | None, silence_s: float = 60) -> DataFrame:
    """When each of ``plugs`` sent nothing for more than ``silence_s`` seconds up to ``as_of``.

    A silence that still lasts has no ``silent_until``; a plug that never sent
    anything has one row without times.  Gaps are found hour by hour, then
    between one hour's last reading and the next one's first.  Without
    ``as_of`` all readings count and no silence lasts.
    """
    now = F.lit(None).cast("timestamp") if as_of is None else ts_literal(as_of)
    if as_of is not None:
        readings = readings.where(F.col("ts") <= now)
    keys = plugs.select(*PLUG).dropna()
    moments = readings.select(*PLUG, "ts").join(keys, PLUG, "left_semi").distinct() \
        .withColumn("_hour", F.date_trunc("hour", "ts"))
    following = F.lead("ts").over(Window.partitionBy(*PLUG, "_hour").orderBy("ts"))
    gap = F.struct(F.col("ts").alias("silent_from"), F.col("_next").alias("silent_until"))
    hours = moments.withColumn("_next", following).groupBy(*PLUG, "_hour").agg(
        F.min("ts").alias("_first"), F.max("ts").alias("_last"),
        F.collect_list(F.when(_seconds(F.col("ts"), F.col("_next")) > silence_s, gap)).alias("_gaps"))
    next_hour = F.lead("_first").over(Window.partitionBy(*PLUG).orderBy("_hour"))
    between = F.struct(F.col("_last").alias("silent_from"), next_hour.alias("silent_until"))
    gaps = hours.select(*PLUG, F.concat("_gaps", F.array(between)).alias("_gaps"))
    never = F.array(F.struct(F.lit(None).cast("timestamp").alias("silent_from"),
                             F.lit(None).cast("timestamp").alias("silent_until")))
    found = plugs.join(gaps, PLUG, "left").select(
        *PLUG_FACTS, F.explode(F.coalesce("_gaps", never)).alias("_gap")).select(*PLUG_FACTS, "_gap.*")
    lasted = found.withColumn("duration_s", _seconds(F.col("silent_from"), F.coalesce("silent_until", now)))
    return lasted.where(F.col("silent_from").isNull() | (F.col("duration_s") > silence_s))


def state_energy(enriched: DataFrame) -> DataFrame:
    """Each plug's energy per UTC day, split by the state it was in.

    A minute's energy is shared among its readings by their power, so the
    states of a day add up to the plug's minute energy of that day.
    """
    per_minute = (band_served_states(drop_negative_power(enriched))
                  .groupBy(*PLUG_FACTS, F.window("ts", "1 minute").alias("_minute"), "state")
                  .agg(F.sum("power_w").alias("_power"), F.count(F.lit(1)).alias("_n")))
    samples = F.sum("_n").over(Window.partitionBy(*PLUG_FACTS, "_minute"))
    daily = (per_minute.withColumn("_wh", power_to_energy(F.col("_power") / samples))
             .groupBy(utc_date(F.col("_minute.end")).alias("day"), *PLUG_FACTS, "state")
             .agg(F.sum("_n").alias("n_readings"), F.sum("_wh").alias("energy_wh")))
    total = F.sum("energy_wh").over(Window.partitionBy("day", *PLUG))
    share = F.when(total != 0, F.lit(100.0) * F.col("energy_wh") / total)
    return daily.select("day", *PLUG_FACTS, "state", "n_readings", "energy_wh", share.alias("share_pct"))


def clock_report(readings: DataFrame, ahead_s: int = 60) -> DataFrame:
    """How far each plug's timestamps are ahead of the broker's.

    ``n_ahead`` counts readings more than ``ahead_s`` seconds ahead.  The exact
    median is found in two steps: counts per whole second tell in which second
    it lies, and only that second's offsets are put in order.  ``readings`` is
    read twice.
    """
    offsets = readings.select(*PLUG, (F.unix_micros("ts") - F.unix_micros("broker_ts")).alias("_offset")) \
        .withColumn("_second", F.floor(F.col("_offset") / MICROS))
    seconds = offsets.groupBy(*PLUG, "_second").agg(
        F.count(F.lit(1)).alias("_n"), F.max("_offset").alias("_max"),
        F.sum((F.col("_offset") > ahead_s * MICROS).cast("long")).alias("_ahead"))
    totals = seconds.groupBy(*PLUG).agg(
        F.sum("_n").alias("n_readings"), F.sum("_ahead").alias("n_ahead"),
        (F.max("_max") / F.lit(MICROS)).alias("max_offset_s"))

    # Ranks of the one or two middle offsets, and the seconds that hold them.
    everything = F.sum("_n").over(Window.partitionBy(*PLUG))
    before = F.sum("_n").over(Window.partitionBy(*PLUG).orderBy("_second")) - F.col("_n")
    middle = (seconds.select(*[F.col(c).alias(f"_{c}") for c in PLUG], F.col("_second").alias("_at"), "_n",
                             before.alias("_before"), F.floor((everything + 1) / 2).alias("_low"),
                             (F.floor(everything / 2) + 1).alias("_high"))
              .filter("_before < _high AND _before + _n >= _low").drop("_n"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PLUG]
    exact = offsets.join(middle, [*same, F.col("_second") == F.col("_at")]) \
        .groupBy(*PLUG, "_second", "_offset", "_before", "_low", "_high").agg(F.count(F.lit(1)).alias("_n"))
    rank = F.col("_before") + F.sum("_n").over(Window.partitionBy(*PLUG, "_second").orderBy("_offset"))
    medians = exact.withColumn("_rank", rank).groupBy(*[F.col(c).alias(f"_{c}") for c in PLUG]).agg(
        ((F.min(F.when(F.col("_rank") >= F.col("_low"), F.col("_offset")))
          + F.min(F.when(F.col("_rank") >= F.col("_high"), F.col("_offset")))) / F.lit(2 * MICROS))
        .alias("median_offset_s"))
    return totals.join(medians, same).select(*PLUG, "n_readings", "n_ahead", "median_offset_s", "max_offset_s")

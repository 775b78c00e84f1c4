"""The monitoring dashboard's panels over stored state rows.

Every panel is a batch query for one ``as_of`` instant, supplied by the
caller (no panel reads the clock); trailing ranges include both ends.
"Current" panels look back 12 seconds, the standby panel one hour.
Filters on ``ts`` come first so they reach the Parquet scan, and every
ranking aggregates before it takes its top k.

The default panels count readings and appliance names, as the dashboard
does, so a plug that reported twice in 12 seconds counts twice and two
fridges count as one name.  The ``*_latest`` and ``*_device*`` variants
count each plug once by its ids instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugwatch.functions.timestamps import as_utc, collect_instants, seconds_before, ts_literal, utc_date
from plugwatch.operators import stats
from plugwatch.operators.topk import first_keys, percent_of_total, rank_top, top_with_remainder
from plugwatch.session import reliable_checkpoint

CURRENT_SECONDS = 12
STANDBY_SECONDS = 3600

# Gauge bounds of the current-load panel, in watts.
GAUGE_MIN_W, GAUGE_GOAL_W, GAUGE_MAX_W = 0.0, 3000.0, 4500.0

PLUG_KEY = ["zone_id", "device_id"]


def filter_terms(rows: DataFrame, column: str, include: list[str] | None = None,
                 exclude: list[str] | None = None, exists: bool = False) -> DataFrame:
    """Exact-match panel filters: value in ``include``, not in ``exclude``, field present."""
    c = F.col(column)
    if exists:
        rows = rows.filter(c.isNotNull())
    if include is not None:
        rows = rows.filter(c.isin(*include))
    if exclude:
        rows = rows.filter(c.isNull() | ~c.isin(*exclude))
    return rows


def plug_availability(states: DataFrame) -> DataFrame:
    """Per plug and UTC day: readings served, how many were OFF or DISCONNECTED.

    Partial aggregation per (plug, day) runs before the shuffle, so a plug
    that sends many records adds no skew.
    """
    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")
    per_day = states.groupBy(*PLUG_KEY, utc_date(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        n(F.col("state") == F.lit("OFF")).alias("n_off"),
        n(F.col("state") == F.lit("DISCONNECTED")).alias("n_disconnected"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return per_day.withColumn("disconnected_share",
                              F.col("n_disconnected") / F.col("n_readings"))


def latest_ts(states: DataFrame) -> dt.datetime | None:
    """The default as_of: the greatest ts of the rows."""
    return collect_instants(states, F.max("ts"))[0]


def least_ts(states: DataFrame) -> dt.datetime | None:
    return collect_instants(states, F.min("ts"))[0]


def within(ts: Column, as_of: dt.datetime, seconds: float) -> Column:
    """ts in [as_of - seconds, as_of], both ends included."""
    return ts.between(ts_literal(seconds_before(as_of, seconds)), ts_literal(as_of))


def not_after(ts: Column, as_of: dt.datetime) -> Column:
    return ts <= ts_literal(as_of)


def _as_of_col(as_of: dt.datetime | None) -> Column:
    return ts_literal(as_of) if as_of is not None else F.lit(None).cast("timestamp")


def _null_if_zero(c: Column) -> Column:
    return F.when(c != 0, c)


def _recent(states: DataFrame, as_of, seconds=CURRENT_SECONDS) -> DataFrame:
    if as_of is None:
        return states.limit(0)
    return states.filter(within(F.col("ts"), as_of, seconds))


def current_total_power(states: DataFrame, as_of: dt.datetime | None) -> DataFrame:
    """Sum of power over the last 12 s, every reading counted, with gauge bounds."""
    recent = _recent(states, as_of)
    return recent.agg(
        _null_if_zero(F.sum("power_w")).alias("total_power_w"),
        F.count(F.lit(1)).alias("n_readings"),
    ).select(_as_of_col(as_of).alias("as_of"), "total_power_w", "n_readings",
             F.lit(GAUGE_MIN_W).alias("gauge_min"), F.lit(GAUGE_GOAL_W).alias("gauge_goal"),
             F.lit(GAUGE_MAX_W).alias("gauge_max"))


def latest_per_plug(rows: DataFrame) -> DataFrame:
    """Each plug's row with the greatest (ts, broker_partition, record_offset).

    A max over a struct aggregates partially on the map side, so a plug that
    sends a large share of all records is reduced before the shuffle.
    """
    others = [c for c in rows.columns if c not in ("ts", "broker_partition", "record_offset", *PLUG_KEY)]
    latest = F.max(F.struct("ts", "broker_partition", "record_offset", *others)).alias("_last")
    return rows.groupBy(*PLUG_KEY).agg(latest).select(*PLUG_KEY, "_last.*")


def plug_summary(states: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """One row per plug with what every per-plug panel needs, from one pass.

    Over the rows at or before ``as_of`` (all rows when it is None): the
    latest row by (ts, broker_partition, record_offset), the latest time the
    plug was served Idle, and its latest essential row with a state (ties by
    the greater state).  A plug's latest reading in the last 12 s is its
    latest reading overall when that falls in the window, so the 12-second
    panels need nothing else.  The summary has one row per plug and is
    checkpointed, so the readings are read once however many panels use it.
    """
    rows = states if as_of is None else states.filter(not_after(F.col("ts"), as_of))
    essential = (F.col("role") == F.lit("essential")) & F.col("state").isNotNull()
    summary = rows.groupBy(*PLUG_KEY).agg(
        F.max(F.struct("ts", "broker_partition", "record_offset", "zone_name", "appliance",
                       "role", "state", "power_w")).alias("last"),
        F.max(F.when(F.col("state") == F.lit("Idle"), F.col("ts"))).alias("last_idle_ts"),
        F.max(F.when(essential, F.struct("ts", "state", "zone_name", "appliance"))).alias("essential"))
    return reliable_checkpoint(summary)


def summary_as_of(summary: DataFrame) -> dt.datetime | None:
    """The default as_of: the latest reading time of any plug."""
    return collect_instants(summary, F.max("last.ts"))[0]


def _recent_latest(summary: DataFrame, as_of: dt.datetime | None) -> DataFrame:
    """Each plug's latest reading when it lies in the last 12 s."""
    latest = summary.select(*PLUG_KEY, "last.*")
    if as_of is None:
        return latest.limit(0)
    return latest.filter(within(F.col("ts"), as_of, CURRENT_SECONDS))


def current_total_power_latest(summary: DataFrame, as_of: dt.datetime | None) -> DataFrame:
    """Sum of each plug's latest reading in the last 12 s (from ``plug_summary``)."""
    kept = _recent_latest(summary, as_of)
    return kept.agg(_null_if_zero(F.sum("power_w")).alias("total_power_w"),
                    F.count(F.lit(1)).alias("n_plugs")) \
        .select(_as_of_col(as_of).alias("as_of"), "total_power_w", "n_plugs")


def _zone_share(recent: DataFrame, k: int) -> DataFrame:
    # One row per room; read twice (top k and remainder), so it is checkpointed.
    by_name = recent.filter(F.col("zone_name").isNotNull()) \
        .groupBy("zone_name").agg(F.sum("power_w").alias("power_w"))
    by_name = reliable_checkpoint(by_name)
    rows = top_with_remainder(by_name, "zone_name", "power_w", k)
    return percent_of_total(rows, "power_w").select(
        F.col("rank").cast("int"), "zone_name", "is_other", "power_w", "share_pct")


def zone_power_share(states: DataFrame, as_of: dt.datetime | None, k: int = 10) -> DataFrame:
    """Top k room names by 12 s power plus a remainder, in percent."""
    return _zone_share(_recent(states, as_of).select("zone_name", "power_w"), k)


def zone_power_share_latest(summary: DataFrame, as_of: dt.datetime | None, k: int = 10) -> DataFrame:
    """As zone_power_share, counting each plug's latest recent reading once."""
    return _zone_share(_recent_latest(summary, as_of).select("zone_name", "power_w"), k)


def _rank_zones(power: DataFrame, k: int) -> DataFrame:
    """The k room names with the most ``power_w``, where null counts as 0."""
    known = power.withColumn("power_w", F.coalesce(F.col("power_w"), F.lit(0.0)))
    return rank_top(known, ["zone_name"], "power_w", k).select(F.col("rank").cast("int"), "zone_name", "power_w")


def _top_zones(candidates: DataFrame, current: DataFrame, k: int) -> DataFrame:
    sums = current.groupBy("zone_name").agg(F.sum("power_w").alias("power_w"))
    return _rank_zones(candidates.select("zone_name").distinct().join(sums, "zone_name", "left"), k)


def current_zone_power(states: DataFrame, as_of: dt.datetime | None,
                       range_start: dt.datetime | None = None, k: int = 6) -> DataFrame:
    """The k room names drawing most in the last 12 s, no remainder; empty sums are 0.

    Rooms without a reading since ``range_start`` are left out.
    """
    if as_of is None:
        return _top_zones(states.limit(0), states.limit(0), k)
    named = states.filter(F.col("zone_name").isNotNull() & not_after(F.col("ts"), as_of))
    in_range = F.lit(True)
    if range_start is not None:
        in_range = F.col("ts") >= ts_literal(range_start)
        named = named.filter(F.col("ts") >= ts_literal(min(as_utc(range_start), as_utc(seconds_before(as_of, CURRENT_SECONDS)))))
    per_zone = named.groupBy("zone_name").agg(
        F.max(in_range).alias("_in_range"),
        F.sum(F.when(within(F.col("ts"), as_of, CURRENT_SECONDS), F.col("power_w"))).alias("power_w"))
    return _rank_zones(per_zone.filter("_in_range").drop("_in_range"), k)


def current_zone_power_latest(summary: DataFrame, as_of: dt.datetime | None,
                              range_start: dt.datetime | None = None, k: int = 6) -> DataFrame:
    """As current_zone_power, counting each plug's latest recent reading once.

    A room name is a candidate when one of its plugs has a reading in
    [range_start, as_of], that is, when the plug's latest reading up to
    as_of is not before range_start.
    """
    plugs = summary.select(*PLUG_KEY, "last.*").filter(F.col("zone_name").isNotNull())
    if as_of is None:
        return _top_zones(plugs.limit(0), plugs.limit(0), k)
    candidates = plugs if range_start is None else plugs.filter(F.col("ts") >= ts_literal(range_start))
    current = _recent_latest(summary, as_of).filter(F.col("zone_name").isNotNull())
    return _top_zones(candidates, current, k)


def _idle(states: DataFrame) -> DataFrame:
    return states.filter(F.col("state") == F.lit("Idle"))


def idle_median_power(states: DataFrame, as_of: dt.datetime | None, approximate: bool = False,
                      accuracy: int = stats.APPROX_ACCURACY) -> DataFrame:
    """Median power of Idle readings in the last hour (a median, not a mean)."""
    spark = states.sparkSession
    schema = "as_of timestamp, n_idle bigint, median_power_w double"
    rows = _recent(_idle(states), as_of, STANDBY_SECONDS).filter(F.col("power_w").isNotNull())
    if approximate:
        return rows.agg(F.count(F.lit(1)).alias("n_idle"),
                        stats.approx_median("power_w", accuracy).alias("median_power_w")) \
            .select(_as_of_col(as_of).alias("as_of"), "n_idle", "median_power_w")
    n, median = stats.exact_median(rows, "power_w")
    return spark.createDataFrame([(as_utc(as_of) if as_of else None, n, median)], schema)


def idle_appliance_count(states: DataFrame, as_of: dt.datetime | None,
                         approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Distinct appliance names served Idle in the last 12 s; null when none."""
    recent = _recent(_idle(states), as_of)
    count = (F.approx_count_distinct("appliance", rsd) if approximate
             else F.count_distinct("appliance"))
    return recent.agg(_null_if_zero(count).alias("idle_appliances")) \
        .select(_as_of_col(as_of).alias("as_of"), "idle_appliances")


def idle_device_count(summary: DataFrame, as_of: dt.datetime | None) -> DataFrame:
    """Distinct plugs (by ids, a null id counting as a value) served Idle in the last 12 s."""
    if as_of is None:
        plugs = summary.limit(0)
    else:
        plugs = summary.filter(within(F.col("last_idle_ts"), as_of, CURRENT_SECONDS))
    return plugs.agg(_null_if_zero(F.count(F.lit(1))).alias("idle_plugs")) \
        .select(_as_of_col(as_of).alias("as_of"), "idle_plugs")


def essential_state_share(states: DataFrame, as_of: dt.datetime | None, k: int = 5) -> DataFrame:
    """Distinct essential appliance names per non-idle state in the last 12 s, in percent."""
    rows = _recent(states, as_of).filter(
        (F.col("role") == F.lit("essential")) & F.col("state").isNotNull()
        & (F.col("state") != F.lit("Idle")))
    per_state = rows.groupBy("state").agg(F.count_distinct("appliance").alias("n_appliances"))
    top = rank_top(per_state, ["state"], "n_appliances", k)
    return percent_of_total(top, "n_appliances").select(
        F.col("rank").cast("int"), "state", "n_appliances", "share_pct")


def essential_last_state(states: DataFrame, as_of: dt.datetime | None, k: int = 200) -> DataFrame:
    """Latest state of each essential appliance name among the first k names."""
    if as_of is None:
        return states.select("appliance", "state", F.col("ts").alias("last_ts")).limit(0)
    upto = states.filter(not_after(F.col("ts"), as_of))
    essential = (F.col("role") == F.lit("essential")) & F.col("state").isNotNull()
    first = first_keys(upto, "appliance", k, F.max(F.when(essential, F.struct("ts", "state"))).alias("_l"))
    return first.filter(F.col("_l").isNotNull()).select(
        "appliance", F.col("_l.state").alias("state"), F.col("_l.ts").alias("last_ts"))


def essential_device_last_state(summary: DataFrame) -> DataFrame:
    """Latest non-null state of every essential plug, by its ids (from ``plug_summary``)."""
    return summary.filter(F.col("essential").isNotNull()).select(
        *PLUG_KEY, F.col("essential.zone_name").alias("zone_name"),
        F.col("essential.appliance").alias("appliance"), F.col("essential.state").alias("state"),
        F.col("essential.ts").alias("last_ts"))


def device_current_status(summary: DataFrame) -> DataFrame:
    """Each plug's latest served state, flagged when it is OFF or DISCONNECTED."""
    last = summary.select(*PLUG_KEY, "last.*")
    return last.select(
        *PLUG_KEY, "zone_name", "appliance", "role", F.col("ts").alias("last_ts"),
        F.col("state").alias("last_state"), F.col("power_w").alias("last_power_w"),
        F.coalesce(F.col("state").isin("OFF", "DISCONNECTED"), F.lit(False)).alias("flagged"))

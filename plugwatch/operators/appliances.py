"""What the fleet as a whole tells about an appliance name: usual draw and power bands."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plugwatch.functions.bands import OTHER
from plugwatch.operators.stats import grouped_median
from plugwatch.session import written_once

# Splits whose quality differs by less than this share count as equally good.
EQUAL_SPLITS = 1e-12
# Steps per unit of ln(power) in which readings are summed before they are put in order.
LOG_STEPS = 1000


def appliance_efficiency(minutes: DataFrame) -> DataFrame:
    """Each plug's mean draw beside the median draw of all plugs with the same appliance name.

    Every minute of a plug weighs the same, and so does every plug in the
    median.  Unregistered plugs and those named Other have no peers and are
    left out.
    """
    named = minutes.where(F.col("appliance") != OTHER)
    plugs = written_once(named.groupBy("zone_id", "device_id", "zone_name", "appliance").agg(
        F.count(F.lit(1)).alias("n_minutes"), F.sum("energy_wh").alias("energy_wh"),
        F.avg("avg_power_w").alias("mean_power_w")), "plug-draw")
    peers = grouped_median(plugs, ["appliance"], "mean_power_w", "peer_median_w").withColumnRenamed("n", "n_peers")
    excess = F.when(F.col("peer_median_w") != 0, F.lit(100.0) * (F.col("mean_power_w") / F.col("peer_median_w") - 1))
    return plugs.join(peers, "appliance").select(
        "zone_id", "device_id", "zone_name", "appliance", "n_minutes", "energy_wh", "mean_power_w",
        "n_peers", "peer_median_w", excess.alias("excess_pct"))


def learned_bands(readings: DataFrame) -> DataFrame:
    """Idle and active watt bands for each ``appliance``, from its readings' ``power_w`` (above 0).

    The limit between the bands is the one that leaves the least squared
    differences of ln(power) within both; of equally good ones, the lowest.  A
    name with a single power has only an active band.  Equal readings are
    counted first; running sums are then taken over steps of ln(power) and
    within each step, so no task puts all values of a name in order.
    """
    counted = written_once(readings.groupBy("appliance", "power_w").agg(F.count(F.lit(1)).alias("n")), "power-counts")
    log = F.ln("power_w")
    means = counted.groupBy("appliance").agg(
        F.sum("n").alias("total"), (F.sum(F.col("n") * log) / F.sum("n")).alias("mean"))
    # With logs taken from their mean, both groups' sums cancel out and one running sum tells a split's quality.
    centred = counted.join(means, "appliance").select(
        "appliance", "power_w", "total", "n", (F.col("n") * (log - F.col("mean"))).alias("sum"),
        F.floor(log * LOG_STEPS).alias("step"))
    steps = centred.groupBy("appliance", "step").agg(F.sum("n").alias("step_n"), F.sum("sum").alias("step_sum"))
    earlier = Window.partitionBy("appliance").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    before = steps.select("appliance", "step", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"before_{c}")
                                                 for c in ("step_n", "step_sum")])
    upto = Window.partitionBy("appliance", "step").orderBy("power_w")
    splits = centred.join(before, ["appliance", "step"]).select(
        "appliance", "power_w", "total", (F.col("before_step_n") + F.sum("n").over(upto)).alias("n_idle"),
        (F.col("before_step_sum") + F.sum("sum").over(upto)).alias("sum")).where("n_idle < total")
    gain = F.col("sum") * F.col("sum") * F.col("total") / (F.col("n_idle") * (F.col("total") - F.col("n_idle")))
    splits = written_once(splits.select("appliance", "power_w", gain.alias("gain")), "power-splits")
    best = splits.groupBy("appliance").agg(F.max("gain").alias("best"))
    limits = splits.join(best, "appliance").where(F.col("gain") >= F.col("best") * (1 - EQUAL_SPLITS)) \
        .groupBy("appliance").agg(F.min("power_w").alias("limit"))
    idle = F.coalesce(F.col("power_w") <= F.col("limit"), F.lit(False))
    return counted.join(limits, "appliance", "left").groupBy("appliance").agg(
        F.sum("n").alias("n_readings"), F.sum(F.when(idle, F.col("n")).otherwise(0)).alias("n_idle"),
        F.min(F.when(idle, F.col("power_w"))).alias("idle_lo_w"), F.max(F.when(idle, F.col("power_w"))).alias("idle_hi_w"),
        F.min(F.when(~idle, F.col("power_w"))).alias("active_lo_w"), F.max(F.when(~idle, F.col("power_w"))).alias("active_hi_w"))

"""A balanced labelled training set drawn from the power bands.

For each state, an appliance is picked uniformly among those that can be in
that state, then a power uniformly from the part of the sampling range where
the bands give that state to that appliance (Active wins an overlap).  The
parts are a small fixed table of intervals, so each row needs two uniforms
and one broadcast lookup, with no rejection loop.  The uniforms come from a
seeded hash of the row id, so the set does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plugwatch.functions.bands import OTHER, POWER_BANDS

# Power ranges (watts) the powers of each state are drawn from.
SAMPLING_RANGES = {"Active": (1.0, 3000.0), "Strange": (1.0, 3000.0), "Idle": (1.0, 20.0)}

_TWO_53 = float(2 ** 53)


def _minus(pieces: list[tuple[float, float]], lo: float, hi: float) -> list[tuple[float, float]]:
    out = []
    for a, b in pieces:
        if hi <= a or lo >= b:
            out.append((a, b))
            continue
        if a < lo:
            out.append((a, lo))
        if hi < b:
            out.append((hi, b))
    return out


def state_regions(state: str) -> list[tuple[str, list[tuple[float, float]]]]:
    """Per appliance, the intervals of the sampling range labelled ``state``."""
    r_lo, r_hi = SAMPLING_RANGES[state]
    regions = []
    for name, alo, ahi, ilo, ihi in POWER_BANDS:
        if state == "Active":
            pieces = [(max(alo, r_lo), min(ahi, r_hi))]
        elif state == "Idle":
            pieces = [] if ilo is None else _minus([(max(ilo, r_lo), min(ihi, r_hi))], alo, ahi)
        else:
            pieces = _minus([(r_lo, r_hi)], alo, ahi)
            if ilo is not None:
                pieces = _minus(pieces, ilo, ihi)
        pieces = [(a, b) for a, b in pieces if b > a]
        if pieces:
            regions.append((name, pieces))
    if state == "Active":
        regions.append((OTHER, [(max(r_lo, 0.0), r_hi)]))
    return regions


def region_table(spark: SparkSession) -> DataFrame:
    """(state, k, appliance, lo, hi, cum_lo, cum_hi): the k-th eligible appliance's pieces,
    with their share of its total length as [cum_lo, cum_hi)."""
    rows = []
    for state in SAMPLING_RANGES:
        for k, (name, pieces) in enumerate(state_regions(state)):
            total = sum(b - a for a, b in pieces)
            cum = 0.0
            for a, b in pieces:
                share = (b - a) / total
                rows.append((state, k, name, float(a), float(b), cum, min(1.0, cum + share)))
                cum += share
    return spark.createDataFrame(
        rows, "state string, k int, appliance string, lo double, hi double, cum_lo double, cum_hi double")


def _uniform(seed: int, *parts) -> F.Column:
    """A uniform in (0, 1) from a seeded hash."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *parts), 11)
    return (bits.cast("double") + F.lit(0.5)) / F.lit(_TWO_53)


def balanced_training_set(spark: SparkSession, n_per_state: int = 3000, seed: int = 42) -> DataFrame:
    """``n_per_state`` labelled rows for each of Active, Strange and Idle."""
    regions = region_table(spark)
    counts = {s: len(state_regions(s)) for s in SAMPLING_RANGES}
    ids = spark.range(n_per_state * len(SAMPLING_RANGES))
    states = F.array(*[F.lit(s) for s in SAMPLING_RANGES])
    n_eligible = F.element_at(F.array(*[F.lit(counts[s]) for s in SAMPLING_RANGES]),
                              (F.col("id") % len(SAMPLING_RANGES) + 1).cast("int"))
    draws = ids.select(
        F.element_at(states, (F.col("id") % len(SAMPLING_RANGES) + 1).cast("int")).alias("state"),
        F.floor(_uniform(seed, F.col("id"), F.lit(1)) * n_eligible).cast("int").alias("k"),
        _uniform(seed, F.col("id"), F.lit(2)).alias("u"))
    joined = draws.join(F.broadcast(regions),  # fixed table of a few dozen intervals
                        (draws.state == regions.state) & (draws.k == regions.k)
                        & (draws.u >= regions.cum_lo) & (draws.u < regions.cum_hi))
    position = (F.col("u") - F.col("cum_lo")) / (F.col("cum_hi") - F.col("cum_lo"))
    return joined.select(
        "appliance", (F.col("lo") + position * (F.col("hi") - F.col("lo"))).alias("power_w"),
        draws.state.alias("state"))


def even_shares(available: dict[str, int], total: int) -> dict[str, int]:
    """Split ``total`` as evenly as what each name has ``available`` allows."""
    shares = {}
    for name in sorted(available, key=lambda n: (available[n], n)):
        shares[name] = min(available[name], (total - sum(shares.values())) // (len(available) - len(shares)))
    return shares


def fleet_training_set(labelled: DataFrame, n_per_state: int = 3000, seed: int = 42) -> DataFrame:
    """Up to ``n_per_state`` band-labelled readings of each state, the same number of each.

    Within a state the appliances share the rows evenly.  A seeded hash of the
    reading's key decides which are drawn, whatever the order of the input;
    each appliance's readings are first narrowed in 256 parts, so that no task
    orders all readings of a common one.  ``labelled`` is read twice.
    """
    low, high = SAMPLING_RANGES["Active"]
    candidates = labelled.filter(F.col("band_state").isin(*SAMPLING_RANGES) & F.col("power_w").between(low, high)) \
        .withColumnRenamed("band_state", "state")
    counts = {state: {} for state in SAMPLING_RANGES}
    for row in candidates.groupBy("state", "appliance").count().collect():  # one row for each band at most
        counts[row["state"]][row["appliance"]] = row["count"]
    most = min(n_per_state, *(sum(c.values()) for c in counts.values()))
    shares = labelled.sparkSession.createDataFrame(
        [(state, name, share) for state, c in counts.items() for name, share in even_shares(c, most).items()],
        "state string, appliance string, _share int")
    keys, order = ["state", "appliance"], ["_draw", "broker_partition", "record_offset"]
    drawn = candidates.join(F.broadcast(shares), keys) \
        .withColumn("_draw", F.xxhash64(F.lit(seed), "broker_partition", "record_offset"))
    for group in ([*keys, F.pmod("_draw", F.lit(256))], keys):
        drawn = drawn.withColumn("_place", F.row_number().over(Window.partitionBy(*group).orderBy(*order))) \
            .filter("_place <= _share")
    return drawn.select("broker_partition", "record_offset", "appliance", "power_w", "state")

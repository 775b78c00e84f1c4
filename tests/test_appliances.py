"""Comparing plugs with their peers, and learning power bands, on small fleets."""

from __future__ import annotations

import itertools
import math
import random
import statistics

import pytest

from plugwatch.operators.appliances import appliance_efficiency, learned_bands
from plugwatch.operators.stats import grouped_median


def test_grouped_median_equals_plain_median(spark):
    draw = random.Random(5)
    groups = {f"g{n}": [draw.choice([draw.uniform(0, 9), 3.0, -0.0]) for _ in range(n)] for n in [*range(1, 12), 500, 30_001]}
    groups["equal"] = [7.5] * 1000
    rows = spark.createDataFrame([(k, v) for k, vs in groups.items() for v in vs] + [("g2", None)], "k string, v double")
    got = {r.k: (r.n, r.m) for r in grouped_median(rows, ["k"], "v", "m").collect()}
    assert got == {k: (len(v), pytest.approx(statistics.median(v))) for k, v in groups.items()}


def test_each_plug_weighs_the_same(spark):
    minutes = spark.createDataFrame(
        [("1", "1", "Hall", "TV", 10.0, 1.0)] * 5 + [("1", "2", "Hall", "TV", 0.0, 0.0), ("1", "2", "Hall", "TV", 60.0, 2.0)]
        + [("2", "1", None, "TV", 20.0, 0.5), ("2", "2", None, "tv", 0.0, 0.0), ("2", "3", None, "Other", 5.0, 1.0), ("2", "4", None, None, 5.0, 1.0)],
        "zone_id string, device_id string, zone_name string, appliance string, avg_power_w double, energy_wh double")
    got = {(r.zone_id, r.device_id): (r.n_minutes, r.energy_wh, r.mean_power_w, r.n_peers, r.peer_median_w, r.excess_pct)
           for r in appliance_efficiency(minutes).collect()}
    assert got == {("1", "1"): (5, 5.0, 10.0, 3, 20.0, -50.0), ("1", "2"): (2, 2.0, 30.0, 3, 20.0, 50.0),
                   ("2", "1"): (1, 0.5, 20.0, 3, 20.0, 0.0), ("2", "2"): (1, 0.0, 0.0, 1, 0.0, None)}


def _best_split(values):
    """The bands of one name by trying every limit."""
    def spread(group):
        logs = [math.log(v) for v in group]
        mean = math.fsum(logs) / len(logs)
        return math.fsum((x - mean) ** 2 for x in logs)

    values = sorted(values)
    parts = [([v for v in values if v <= limit], [v for v in values if v > limit]) for limit in sorted(set(values))[:-1]]
    idle, active = min(parts, key=lambda p: round(spread(p[0]) + spread(p[1]), 9), default=([], values))
    return len(values), len(idle), min(idle, default=None), max(idle, default=None), min(active), max(active)


def test_bands_equal_best_of_all_splits(spark):
    draw = random.Random(3)
    fleet = {f"name{i}": [round(math.exp(draw.gauss(draw.choice([1, 5]), 0.7)) + 1, 1) for _ in range(draw.randrange(2, 60))]
             for i in range(12)}
    fleet |= {"single": [4.0] * 3, "tie": [1.0, 2.0, 4.0], "TV ": [1.0, 900.0]}
    rows = spark.createDataFrame(list(itertools.chain(*[[(k, v) for v in vs] for k, vs in fleet.items()])), "appliance string, power_w double")
    assert {r[0]: tuple(r)[1:] for r in learned_bands(rows).collect()} == {k: _best_split(v) for k, v in fleet.items()}
    assert learned_bands(rows.limit(0)).isEmpty()

"""Band labels and served-state rules at their edges."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from plugwatch.functions.bands import POWER_BANDS, band_state
from plugwatch.functions.states import confidence_pct, resolve_state, served_power


def _label(spark, appliance, power):
    df = spark.createDataFrame([(appliance, float(power))], "appliance string, power_w double")
    return df.select(band_state(F.col("appliance"), F.col("power_w"))).first()[0]


@pytest.mark.parametrize("appliance, power, expected", [
    ("Computer", 20, "Active"), ("Computer", 19.99, "Idle"), ("Computer", 1000.01, "Strange"),
    ("Monitor", 5, "Active"), ("Monitor", 4.99, "Idle"), ("Monitor", 0.5, "Strange"),
    ("Robot_Cucina", 4.5, "Strange"), ("Robot_Cucina", 4, "Idle"),
    ("Other", 0, "Unknown"), ("Other", 0.01, "Active"), ("tv", 100, "Unknown"),
    ("Luci ", 50, "Unknown"), ("TV", 2, "Idle"), ("TV", -2, "Strange"),
    ("Asciugacapelli", 5, "Strange"), ("Caldaia", 91, "Active"), ("Caldaia", 7, "Idle"),
])
def test_band_edges(spark, appliance, power, expected):
    assert _label(spark, appliance, power) == expected


def test_every_band_bound_is_inclusive(spark):
    rows = []
    for name, alo, ahi, ilo, ihi in POWER_BANDS:
        rows += [(name, float(alo), "Active"), (name, float(ahi), "Active")]
        if ilo is not None and not (alo <= ilo <= ahi):
            rows.append((name, float(ilo), "Idle"))
        if ihi is not None and not (alo <= ihi <= ahi):
            rows.append((name, float(ihi), "Idle"))
    df = spark.createDataFrame(rows, "appliance string, power_w double, want string")
    got = df.select("want", band_state(F.col("appliance"), F.col("power_w")).alias("got")).collect()
    assert all(r.want == r.got for r in got)


@pytest.mark.parametrize("power, appliance, label, state, stored", [
    (-0.99, "TV", "Active", "OFF", -0.99), (0.0, "TV", "Active", "OFF", 0.0),
    (0.99, "TV", "Idle", "OFF", 0.99), (-1.0, "Luci", "Active", "DISCONNECTED", 0.0),
    (1.0, "TV", "Strange", "Strange", 1.0), (-2.0, "TV", "Idle", "Idle", -2.0),
    (2000.0, "Luci", "Strange", "Active", 2000.0), (50.0, "Other", None, "Active", 50.0),
    (50.0, "Forno", None, "Unknown", 50.0),
])
def test_served_state_rules(spark, power, appliance, label, state, stored):
    df = spark.createDataFrame([(power, appliance, label)], "p double, a string, l string")
    row = df.select(resolve_state(F.col("p"), F.col("a"), F.col("l")).alias("s"),
                    served_power(F.col("p")).alias("w")).first()
    assert (row.s, row.w) == (state, stored)


def test_confidence(spark):
    df = spark.createDataFrame([([0.2, 0.7, 0.1],)], "p array<double>")
    assert df.select(confidence_pct(F.col("p"))).first()[0] == 70.0

"""Fixed power bands that label appliance states.

A reading is Active inside its appliance's active band, else Idle inside the
idle band, else Strange; bounds are inclusive and names match exactly.
``Other`` is Active above 0 W and Unknown otherwise; any other name is
Unknown.  The expression is a plain CASE chain, so labelling needs no join.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Power bands in watts: (appliance, active low, active high, idle low, idle high);
# None where an appliance has no idle band.
POWER_BANDS = [
    ("Frigorifero", 100, 300, 1, 10),
    ("Climatizzatore", 100, 300, 1, 10),
    ("Microonde", 60, 2500, 1, 10),
    ("Forno", 60, 2500, 1, 10),
    ("TV", 50, 200, 1, 3),
    ("Robot_Cucina", 5, 1200, 1, 4),
    ("Rilevatore_allagamento", 1, 5, None, None),
    ("Rilevatore_gas", 1, 5, None, None),
    ("Lampade", 1, 60, None, None),
    ("Luci", 1, 100, None, None),
    ("Sistema_surround", 6, 800, 1, 5),
    ("Computer", 20, 1000, 1, 20),
    ("Monitor", 5, 500, 1, 5),
    ("Asciugacapelli", 1000, 2000, None, None),
    ("Caldaia", 10, 91, 1, 7),
    ("Lavatrice", 500, 2400, 1, 20),
]

# The catch-all appliance name, Active whenever it draws power.
OTHER = "Other"


def band_state(appliance: Column, power: Column) -> Column:
    """Active, Idle, Strange or Unknown from the fixed bands."""
    expr = F.when(appliance == F.lit(OTHER),
                  F.when(power > 0, F.lit("Active")).otherwise(F.lit("Unknown")))
    for name, active_lo, active_hi, idle_lo, idle_hi in POWER_BANDS:
        inner = F.when(power.between(active_lo, active_hi), F.lit("Active"))
        if idle_lo is not None:
            inner = inner.when(power.between(idle_lo, idle_hi), F.lit("Idle"))
        expr = expr.when(appliance == F.lit(name), inner.otherwise(F.lit("Strange")))
    return expr.otherwise(F.lit("Unknown"))


def band_table(spark):
    """The bands as a small DataFrame (appliance, state, lo_w, hi_w)."""
    rows = []
    for name, active_lo, active_hi, idle_lo, idle_hi in POWER_BANDS:
        rows.append((name, "Active", float(active_lo), float(active_hi)))
        if idle_lo is not None:
            rows.append((name, "Idle", float(idle_lo), float(idle_hi)))
    return spark.createDataFrame(rows, "appliance string, state string, lo_w double, hi_w double")

"""The served state of a reading and the model's confidence."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plugwatch.functions.power import UNREACHABLE_W

# Appliances served as Active whenever they are on, whatever the model says.
ALWAYS_ACTIVE_APPLIANCES = ("Other", "Lampade", "Luci")

SERVED_STATES = ("OFF", "DISCONNECTED", "Active", "Idle", "Strange", "Unknown")


def resolve_state(power: Column, appliance: Column, label: Column) -> Column:
    """First match: OFF, DISCONNECTED, always-active names, the label, Unknown."""
    return (F.when((power > -1) & (power < 1), F.lit("OFF"))
            .when(power == F.lit(UNREACHABLE_W), F.lit("DISCONNECTED"))
            .when(appliance.isin(*ALWAYS_ACTIVE_APPLIANCES), F.lit("Active"))
            .when(label.isNotNull(), label)
            .otherwise(F.lit("Unknown")))


def served_power(power: Column) -> Column:
    """Power as stored after the state is decided: exactly -1 becomes 0."""
    return F.when(power == F.lit(UNREACHABLE_W), F.lit(0.0)).otherwise(power)


def confidence_pct(probabilities: Column) -> Column:
    """Highest class probability in percent, rounded to two decimals."""
    return F.round(F.array_max(probabilities) * F.lit(100.0), 2)

"""Power values: parsing the raw text and billing watt-hours."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Watt-hours billed per watt of mean power over one minute.  The served
# energy series uses 0.0167, slightly above 1/60; a different window length
# needs its own factor.
ENERGY_FACTOR_PER_MINUTE = 0.0167

# Power value text read as a number: decimals and exponents, plus "NaN".
NUMBER_TEXT = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# The optional gateway check: an unsigned decimal, which also rejects -1.
UNSIGNED_DECIMAL_TEXT = r"^[0-9]+(\.[0-9]+)?\z"

# Power a plug reports when it cannot be reached.
UNREACHABLE_W = -1.0


def parse_power(value_text: Column) -> Column:
    """Raw value text to watts; anything that is not a number gives null."""
    numeric = value_text.rlike(NUMBER_TEXT) | (value_text == F.lit("NaN"))
    return F.when(numeric, value_text.try_cast("double"))


def is_finite(power: Column) -> Column:
    return ~F.isnan(power) & (F.abs(power) != F.lit(float("inf")))


def power_to_energy(avg_power_w: Column, factor: float = ENERGY_FACTOR_PER_MINUTE) -> Column:
    """A window's mean watts to billed watt-hours."""
    return avg_power_w * F.lit(factor)


def is_unsigned_decimal(value_text: Column) -> Column:
    return F.coalesce(value_text.rlike(UNSIGNED_DECIMAL_TEXT), F.lit(False))

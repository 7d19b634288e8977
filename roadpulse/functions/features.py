"""Shared model-feature expressions, used identically by training and scoring."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Six half-open four-hour bins from midnight, in hour order.
HOUR_BINS = ["late_night", "early_morning", "morning", "midday", "evening_peak", "night_peak"]

CATEGORICAL_FEATURES = ["cause", "corridor", "hour_bin", "event_type"]


def hour_bin(hour: Column) -> Column:
    """Bin of an hour 0-23; a null or out-of-range hour falls in 'late_night'."""
    valid = hour.isNotNull() & (hour >= 0) & (hour <= 23)
    idx = F.when(valid, F.floor(hour / 4).cast("int")).otherwise(F.lit(0))
    expr = None
    for i, name in enumerate(HOUR_BINS):
        expr = (F.when if expr is None else expr.when)(idx == F.lit(i), F.lit(name))
    return expr.otherwise(F.lit(HOUR_BINS[0]))


def filled_event_type(c: Column) -> Column:
    """Null event type trains as 'unplanned'; other values are kept exactly."""
    return F.coalesce(c, F.lit("unplanned"))


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def seeded_key(id_col: Column, seed: int) -> Column:
    """A repeatable non-negative 63-bit pseudo-random key of an id."""
    return F.xxhash64(F.lit(seed).cast("long"), id_col).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))

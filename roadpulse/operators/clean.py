"""Cleaning: the narrow incident table every profile and model reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions import calendar as cal
from roadpulse.functions.text import cause_label, clean_cause, clean_corridor

CLEAN_COLUMNS = [
    "incident_id",
    "event_type",
    "cause",
    "corridor",
    "zone",
    "junction",
    "police_station",
    "address",
    "priority",
    "is_high",
    "closure",
    "latitude",
    "longitude",
    "start_ts",
    "end_ts",
    "duration_hr",
    "duration_ok",
    "hour",
    "weekday",
    "month",
]

MAX_DURATION_HR = 48.0


def _coordinate(c):
    return F.when(c.isNull() | F.isnan(c) | (c == F.lit(0.0)), F.lit(None).cast("double")).otherwise(c)


def clean_incidents(store: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Normalise one row per incident; no row is dropped.

    Cause: null to 'others', white space stripped, any casing of 'debris'
    merged.  Corridor: null or empty to 'Non-corridor'.  ``is_high`` is
    priority exactly 'High'; ``closure`` is the flag with null as false.  Zero,
    NaN or null coordinates become null, each axis on its own.  The end time is
    the first of closed, resolved, modified; the duration is valid from 0 to 48
    hours inclusive.  Calendar fields are of the UTC start.
    """
    start = F.col("start_datetime")
    end = F.coalesce("closed_datetime", "resolved_datetime", "modified_datetime")
    duration = cal.hours_between(start, end)
    return store.select(
        "incident_id",
        "event_type",
        clean_cause(F.col("event_cause")).alias("cause"),
        clean_corridor(F.col("corridor")).alias("corridor"),
        "zone",
        "junction",
        "police_station",
        "address",
        "priority",
        F.coalesce(F.col("priority") == F.lit("High"), F.lit(False)).alias("is_high"),
        F.coalesce(F.col("requires_road_closure"), F.lit(False)).alias("closure"),
        _coordinate(F.col("latitude")).alias("latitude"),
        _coordinate(F.col("longitude")).alias("longitude"),
        start.alias("start_ts"),
        end.alias("end_ts"),
        duration.alias("duration_hr"),
        F.coalesce(duration.between(0.0, MAX_DURATION_HR), F.lit(False)).alias("duration_ok"),
        cal.utc_hour(start).alias("hour"),
        cal.utc_weekday(start).alias("weekday"),
        cal.utc_month(start).alias("month"),
        *keep,
    )


def duration_micros(clean: DataFrame) -> DataFrame:
    """Valid durations as whole microseconds, an exact integer key for order statistics."""
    return clean.where("duration_ok").withColumn("_us", cal.micros_between(F.col("start_ts"), F.col("end_ts")))


def cause_labels(clean: DataFrame) -> DataFrame:
    """One row per distinct cleaned cause with its display label."""
    causes = clean.select("cause").distinct()
    return causes.select("cause", cause_label(F.col("cause")).alias("label"))

"""Small hand-built input rows for tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from roadpulse.schema import INCIDENT_STORE

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, 0, 0, tzinfo=UTC)

_DEFAULTS = {
    "event_type": "unplanned",
    "event_cause": "accident",
    "corridor": "A",
    "zone": None,
    "junction": None,
    "police_station": None,
    "address": None,
    "priority": "Low",
    "requires_road_closure": False,
    "latitude": None,
    "longitude": None,
    "start_datetime": T0,
    "closed_datetime": None,
    "resolved_datetime": None,
    "modified_datetime": None,
    "ingested_at": T0,
}


def incident(incident_id: int, hours: float | None = None, **fields) -> dict:
    row = dict(_DEFAULTS, incident_id=incident_id, **fields)
    if hours is not None and row["start_datetime"] is not None:
        row["closed_datetime"] = row["start_datetime"] + dt.timedelta(hours=hours)
    return row


def store(spark: SparkSession, rows: list[dict]) -> DataFrame:
    names = [f.name for f in INCIDENT_STORE.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], INCIDENT_STORE)

"""Fixed schemas of the input tables.  Columns are always selected by name."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, B, TS, DT = (
    T.StringType(),
    T.LongType(),
    T.DoubleType(),
    T.BooleanType(),
    T.TimestampType(),
    T.DateType(),
)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


INCIDENT_FIELDS = [
    ("incident_id", L),
    ("event_type", S),
    ("event_cause", S),
    ("corridor", S),
    ("zone", S),
    ("junction", S),
    ("police_station", S),
    ("address", S),
    ("priority", S),
    ("requires_road_closure", B),
    ("latitude", D),
    ("longitude", D),
    ("start_datetime", TS),
    ("closed_datetime", TS),
    ("resolved_datetime", TS),
    ("modified_datetime", TS),
]

RAW_INCIDENTS = _struct(*INCIDENT_FIELDS, ("reported_by", S), ("ingested_at", TS))

# The incident store: one row per incident, latest delivery, personal data not kept.
INCIDENT_STORE = _struct(*INCIDENT_FIELDS, ("ingested_at", TS))

INCIDENT_EXPORT = _struct(
    *[(n, S) for n, _ in INCIDENT_FIELDS],
    ("reporter_name", S),
    ("reporter_phone", S),
    ("source_file", S),
    ("line_no", L),
)

RAW_REQUESTS = _struct(
    ("request_id", L),
    ("cause", S),
    ("corridor", S),
    ("time", S),
    ("size", S),
    ("requires_closure", B),
    ("requested_at", TS),
)

PLANNED_EVENTS = _struct(
    ("request_id", L),
    ("cause", S),
    ("corridor", S),
    ("time", S),
    ("size", S),
    ("requires_closure", B),
    ("date", DT),
    ("created_at", TS),
)

PLANNED_REMOVALS = _struct(("request_id", L), ("removed_at", TS))

OUTCOMES = _struct(
    ("session_id", L),
    ("outcome_id", L),
    ("incident_id", L),
    ("actual_hours", D),
    ("submitted_at", TS),
)

ROAD_LINKS = _struct(("link_id", L), ("from_node", L), ("to_node", L), ("corridor", S), ("length_m", L))

MODEL_WEIGHTS = _struct(("model", S), ("feature", S), ("category", S), ("value", D))

TABLES = {
    "raw_incidents": RAW_INCIDENTS,
    "incident_export": INCIDENT_EXPORT,
    "raw_requests": RAW_REQUESTS,
    "planned_events": PLANNED_EVENTS,
    "planned_removals": PLANNED_REMOVALS,
    "outcomes": OUTCOMES,
    "road_links": ROAD_LINKS,
    "model_weights": MODEL_WEIGHTS,
}

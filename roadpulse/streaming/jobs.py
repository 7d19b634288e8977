"""Runnable streaming jobs over a folder of input tables.

Each job streams one input table (``raw_incidents``, ``outcomes`` or
``planned_events``) through its query with an available-now trigger, keeps its
checkpoint and epoch log in the folder ``out``, and returns the final result read
back from the log.  Called again with the same ``out``, it goes on where it stopped;
without one it starts anew in the shared checkpoint folder.  Static inputs
(profiles, published models, predictions) are computed from the whole batch
tables and materialised before the stream starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.operators import liveops
from roadpulse.plans.history import IncidentHistory, keep, published_models
from roadpulse.session import run_folder
from roadpulse.sources.tables import stream_table, table_path
from roadpulse.streaming import operators as S
from roadpulse.streaming.bursts import BurstState, start_burst_alerts
from roadpulse.streaming.sinks import EpochLog


def _run(query) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name} failed: {error}")


def stream_ingest_incidents(spark: SparkSession, folder: str, source: str | None = None, max_files: int | None = None, out: str | None = None) -> DataFrame:
    """Upsert arriving deliveries into the incident store; returns the store."""
    out = out or run_folder(spark, "stream_ingest")
    log = EpochLog(f"{out}/log")
    stream = stream_table(spark, source or table_path(folder, "raw_incidents"), "raw_incidents", max_files)
    _run(S.start_incident_ingest(stream, log, f"{out}/checkpoint"))
    return S.incident_store(spark, log)


def incident_store_compaction(spark: SparkSession, folder: str, source: str | None = None, out: str | None = None) -> DataFrame:
    """Take in what has arrived, then fold the store's log into one snapshot row per
    incident, which bounds what readers scan."""
    out = out or run_folder(spark, "stream_ingest")
    stream_ingest_incidents(spark, folder, source, out=out)
    return S.compact_incident_store(spark, EpochLog(f"{out}/log"))


def stream_triage(spark: SparkSession, folder: str, source: str | None = None, max_files: int | None = None, out: str | None = None) -> DataFrame:
    """Triage arriving deliveries against the static bundle and models."""
    history = IncidentHistory.from_folder(spark, folder)
    out = out or run_folder(spark, "stream_triage")
    log = EpochLog(f"{out}/log")
    stream = stream_table(spark, source or table_path(folder, "raw_incidents"), "raw_incidents", max_files)
    _run(S.start_triage(stream, history.cause_plan, published_models(spark, folder), log, f"{out}/checkpoint"))
    log.fold(spark, ["incident_id"], ["ingested_at"])
    return S.triage_result(spark, log)


def stream_feed_totals(spark: SparkSession, folder: str, source: str | None = None, max_files: int | None = None, out: str | None = None) -> DataFrame:
    """Keep the feed totals current over the latest version of every incident."""
    history = IncidentHistory.from_folder(spark, folder)
    out = out or run_folder(spark, "stream_feed_totals")
    log = EpochLog(f"{out}/log")
    stream = stream_table(spark, source or table_path(folder, "raw_incidents"), "raw_incidents", max_files)
    _run(S.start_triage(stream, history.cause_plan, published_models(spark, folder), log, f"{out}/checkpoint"))
    log.fold(spark, ["incident_id"], ["ingested_at"])
    return S.feed_totals_result(spark, log)


def stream_accuracy(spark: SparkSession, folder: str, source: str | None = None, max_files: int | None = None, out: str | None = None) -> DataFrame:
    """Score outcomes as they arrive against the published predictions."""
    history = IncidentHistory.from_folder(spark, folder)
    predictions = keep(
        liveops.triage_rows(history.clean, history.cause_plan, published_models(spark, folder)).select(
            "incident_id", "predicted_hours"
        )
    )
    out = out or run_folder(spark, "stream_accuracy")
    log = EpochLog(f"{out}/log")
    stream = stream_table(spark, source or table_path(folder, "outcomes"), "outcomes", max_files)
    _run(S.start_accuracy(S.session_accuracy_stream(stream, predictions), log, f"{out}/checkpoint"))
    log.fold(spark, ["session_id"], [])
    return S.accuracy_result(spark, log)


def stream_conflicts(spark: SparkSession, folder: str, source: str | None = None, max_files: int | None = None, out: str | None = None) -> DataFrame:
    """Detect zone conflicts as bookings arrive (withdrawals need the batch form)."""
    history = IncidentHistory.from_folder(spark, folder)
    out = out or run_folder(spark, "stream_conflicts")
    log = EpochLog(f"{out}/log")
    stream = stream_table(spark, source or table_path(folder, "planned_events"), "planned_events", max_files)
    per_zone = S.conflict_stream(stream, history.planning, published_models(spark, folder))
    _run(S.start_conflicts(per_zone, log, f"{out}/checkpoint"))
    log.fold(spark, ["date", "zone"], [])
    return S.conflicts_result(spark, log)




def corridor_burst_alerts(spark: SparkSession, folder: str, source: str | None = None, max_files: int | None = None, out: str | None = None) -> DataFrame:
    """Alert while a corridor has far more incidents than usual for the hour."""
    out = out or run_folder(spark, "burst_alerts")
    state = BurstState(f"{out}/state")
    stream = stream_table(spark, source or table_path(folder, "raw_incidents"), "raw_incidents", max_files)
    _run(start_burst_alerts(stream, state, f"{out}/checkpoint"))
    return state.alerts(spark)

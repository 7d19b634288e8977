"""Streams equal their batch forms across micro-batches, arrival order and restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from roadpulse.operators import liveops, planning
from roadpulse.plans.history import IncidentHistory, published_models
from roadpulse.sources.store import latest_versions
from roadpulse.sources.tables import read_table, stream_table
from roadpulse.streaming import jobs as stream_jobs
from roadpulse.streaming import operators as S
from roadpulse.streaming.sinks import EpochLog


def _spread_files(df, folder: str, parts: int, column: str) -> list[str]:
    """Write ``df`` as ``parts`` files in descending order of ``column`` buckets,
    so newer versions often arrive before older ones."""
    bucketed = df.withColumn("_b", F.pmod(F.xxhash64(column), F.lit(parts)))
    paths = []
    for b in range(parts):
        path = os.path.join(folder, f"part{b:02d}")
        bucketed.where(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(paths: list[str], landing: str) -> None:
    """Move finished parquet files into the watched folder (atomic renames)."""
    for i, p in enumerate(paths):
        for name in sorted(os.listdir(p)):
            if name.endswith(".parquet"):
                os.rename(os.path.join(p, name), os.path.join(landing, f"{os.path.basename(p)}-{i}-{name}"))


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


@pytest.fixture(scope="module")
def history(spark, sf0001):
    return IncidentHistory.from_folder(spark, sf0001)


def test_ingest_and_triage_survive_restart(spark, sf0001, scratch, history):
    raw = read_table(spark, sf0001, "raw_incidents")
    staged = _spread_files(raw, os.path.join(scratch, "parts"), 6, "ingested_at")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    store_log, triage_log, totals_log = (EpochLog(os.path.join(scratch, n)) for n in ("store", "triage", "totals"))
    models = published_models(spark, sf0001)
    checkpoints = {n: os.path.join(scratch, f"ckpt-{n}") for n in ("store", "triage", "totals")}

    def run_all():
        stream = stream_table(spark, landing, "raw_incidents", max_files_per_trigger=1)
        _run(S.start_incident_ingest(stream, store_log, checkpoints["store"]))
        stream = stream_table(spark, landing, "raw_incidents", max_files_per_trigger=1)
        _run(S.start_triage(stream, history.cause_plan, models, triage_log, checkpoints["triage"]))
        stream = stream_table(spark, landing, "raw_incidents", max_files_per_trigger=1)
        _run(S.start_triage(stream, history.cause_plan, models, totals_log, checkpoints["totals"]))

    _stage(staged[:3], landing)
    run_all()
    epochs_before = len(os.listdir(store_log.path))
    _stage(staged[3:], landing)
    run_all()
    assert len(os.listdir(store_log.path)) > epochs_before

    batch_store = latest_versions(raw).drop("ingested_at")
    stream_store = S.incident_store(spark, store_log).drop("ingested_at")
    assert stream_store.count() == batch_store.count()
    assert stream_store.exceptAll(batch_store).count() == 0

    batch_triage = liveops.triage_live_feed(history.clean, history.cause_plan, models)
    stream_triage = S.triage_result(spark, triage_log)
    assert stream_triage.exceptAll(batch_triage).count() == 0 and batch_triage.exceptAll(stream_triage).count() == 0

    batch_totals = liveops.feed_totals(liveops.triage_rows(history.clean, history.cause_plan, models)).collect()[0]
    stream_totals = S.feed_totals_result(spark, totals_log).collect()[0]
    assert stream_totals.asDict() == batch_totals.asDict()


def test_accuracy_and_conflicts_streams(spark, sf0001, scratch, history):
    models = published_models(spark, sf0001)
    predictions = liveops.triage_rows(history.clean, history.cause_plan, models).select("incident_id", "predicted_hours").cache()
    outcomes = read_table(spark, sf0001, "outcomes")
    landing = os.path.join(scratch, "outcomes")
    os.makedirs(landing)
    _stage(_spread_files(outcomes, os.path.join(scratch, "oparts"), 4, "outcome_id"), landing)
    log = EpochLog(os.path.join(scratch, "acc"))
    stream = stream_table(spark, landing, "outcomes", max_files_per_trigger=1)
    _run(S.start_accuracy(S.session_accuracy_stream(stream, predictions), log, os.path.join(scratch, "ckpt-acc")))
    streamed = {r["session_id"]: r for r in S.accuracy_result(spark, log).collect()}
    tracked = liveops.track_forecast_accuracy(liveops.outcome_errors(outcomes, predictions)).collect()
    last = {}
    for r in tracked:
        if r["session_id"] not in last or r["seq"] > last[r["session_id"]]["seq"]:
            last[r["session_id"]] = r
    assert set(streamed) == set(last)
    for sid, r in last.items():
        assert (streamed[sid]["counted"], streamed[sid]["accuracy"], streamed[sid]["signal"]) == (r["seq"], r["accuracy"], r["signal"])

    bookings = read_table(spark, sf0001, "planned_events")
    blanding = os.path.join(scratch, "bookings")
    os.makedirs(blanding)
    _stage(_spread_files(bookings, os.path.join(scratch, "bparts"), 3, "request_id"), blanding)
    clog = EpochLog(os.path.join(scratch, "conf"))
    stream = stream_table(spark, blanding, "planned_events", max_files_per_trigger=1)
    _run(S.start_conflicts(S.conflict_stream(stream, history.planning, models), clog, os.path.join(scratch, "ckpt-conf")))
    streamed_conf = S.conflicts_result(spark, clog)
    batch_conf = planning.zone_conflicts(planning.plan_week(bookings, None, history.planning, models))
    assert sorted(map(tuple, streamed_conf.collect())) == sorted(map(tuple, batch_conf.collect()))


def test_jobs_resume_and_compaction_keeps_the_store(spark, sf0001, scratch):
    """A stopped ingest goes on in its folder; snapshots change no result."""
    raw = read_table(spark, sf0001, "raw_incidents")
    staged = _spread_files(raw, os.path.join(scratch, "parts"), 4, "ingested_at")
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    os.makedirs(landing)
    _stage(staged[:2], landing)
    stream_jobs.stream_ingest_incidents(spark, sf0001, landing, 1, out)
    first = stream_jobs.incident_store_compaction(spark, sf0001, landing, out)
    log = EpochLog(os.path.join(out, "log"))
    assert log.epochs(spark) == [0, 1] and log.compacted(spark) == 1
    assert S.incident_store(spark, log).count() == first.count()
    _stage(staged[2:], landing)
    expected = latest_versions(raw)
    resumed = stream_jobs.stream_ingest_incidents(spark, sf0001, landing, 1, out)
    assert log.epochs(spark) == [0, 1, 2, 3]
    assert resumed.exceptAll(expected).count() == 0 and resumed.count() == expected.count()
    versions = raw.where("incident_id is not null").groupBy("incident_id").agg(F.countDistinct("ingested_at").alias("versions"))
    for _ in range(2):
        compacted = stream_jobs.incident_store_compaction(spark, sf0001, landing, out)
        assert compacted.drop("versions").exceptAll(expected).count() == 0
        assert compacted.select("incident_id", "versions").exceptAll(versions).count() == 0
        assert compacted.count() == expected.count()


def test_folded_logs_give_the_same_rows(spark, scratch):
    log = EpochLog(os.path.join(scratch, "log"))

    def latest():
        return sorted(map(tuple, log.latest(spark, ["key"], ["at"]).collect()))

    for epoch in range(7):
        rows = [(k, (k * 5 + epoch * 3) % 7, f"{k} in {epoch}") for k in range(epoch % 3, 6)]
        log.write(spark.createDataFrame(rows, "key long, at long, value string"), epoch)
        before = latest()
        log.fold(spark, ["key"], ["at"], every=3)
        assert latest() == before
    assert sorted(os.listdir(f"{log.path}-folded")) == ["epoch=2", "epoch=5"]

"""Jobs go on from what they stored: incident store, models, bundle and predictions."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from roadpulse.operators import planning, profiles, scoring
from roadpulse.plans import bundle as B
from roadpulse.plans import jobs
from roadpulse.sources.store import LINE_COLUMNS, STORE_COLUMNS, apply_deliveries, latest_versions, merge_lines
from roadpulse.sources.tables import folder_numbers, read_table
from tests.builders import T0, incident, store


def _same(left, right) -> bool:
    right = right.select(left.columns)
    return left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0


def test_store_applies_only_new_batches(spark, sf0001, scratch):
    raw = read_table(spark, sf0001, "raw_incidents")
    late = F.xxhash64("ingested_at") % 3 == 0
    apply_deliveries(raw.where(~late), scratch)
    raw.limit(1).write.parquet(f"{scratch}/version=2/incidents")  # what a run that stopped midway leaves
    assert _same(apply_deliveries(raw, scratch), latest_versions(raw))
    assert _same(apply_deliveries(raw, scratch), latest_versions(raw))
    assert folder_numbers(spark, scratch, "version", "batches/_SUCCESS") == [1, 3]


def test_export_lines_replace_stored_incidents(spark):
    """Made-up incidents and lines: ties, nulls and a repeated merge."""
    stored = store(spark, [incident(1, zone="N"), incident(2)])
    later = T0 + dt.timedelta(days=1)
    lines = [
        incident(1, corridor="old", source_file="b", line_no=9),
        incident(1, corridor="new", modified_datetime=later, source_file="a", line_no=2),
        incident(3, corridor="low", source_file="a", line_no=10),
        incident(3, corridor="high", source_file="b", line_no=1),
    ]
    names = [c for c in [*STORE_COLUMNS, *LINE_COLUMNS] if c != "ingested_at"]
    types = [f"{f.name} {f.dataType.simpleString()}" for f in stored.schema if f.name != "ingested_at"]
    typed = spark.createDataFrame([tuple(x.get(n) for n in names) for x in lines], ", ".join([*types, "source_file string, line_no long"]))
    once = merge_lines(stored, typed)
    told = ("incident_id", "corridor", "zone", "source_file", "line_no", "action")
    assert sorted(tuple(r) for r in once.select(*told).collect()) == [
        (1, "new", None, "a", 2, "replaced"), (2, "A", None, None, None, "kept"), (3, "high", None, "b", 1, "added")
    ]
    assert {r.incident_id for r in once.where("ingested_at is null").collect()} == {1, 3}
    assert _same(merge_lines(once, typed).drop("action"), once.drop("action"))


def test_export_merged_into_stored_incidents(spark, sf0001, scratch):
    once = jobs.merge_export_into_store(spark, sf0001, scratch)
    assert _same(jobs.merge_export_into_store(spark, sf0001, scratch).drop("action"), once.drop("action"))
    assert {r.action for r in once.select("action").distinct().collect()} == {"kept", "replaced", "added"}
    quarantined = spark.read.parquet(f"{scratch}/version=2/quarantine")
    assert quarantined.count() > 0 and quarantined.columns == ["source_file", "line_no", "reason"]
    raw = read_table(spark, sf0001, "raw_incidents").limit(5).withColumn("ingested_at", F.lit("2030-01-01").cast("timestamp"))
    after = apply_deliveries(raw, scratch)
    assert after.count() == once.count() and after.where("line_no is not null").count() > 0


def test_plans_from_a_stored_bundle(spark, sf0001, scratch):
    bundle_dir = os.path.join(scratch, "bundle")
    jobs.build_profile_bundle(spark, sf0001, bundle_dir)
    direct = jobs.plan_deployments(spark, sf0001)
    assert _same(jobs.plan_deployments(spark, sf0001, bundle_dir=bundle_dir), direct)
    told = jobs.explain_deployments(spark, sf0001, bundle_dir)
    assert told.count() == direct.count()
    terms = "scale * (0.30 * priority_norm + 0.25 * duration_norm + 0.20 * closure_norm + 0.15 * density_norm + 0.10 * hour_norm)"
    assert told.where(f"abs(raw_score - {terms}) > 1e-9").count() == 0
    assert told.where("(raw_score is null) != (advice is null) or (scale is null) != (band is null)").count() == 0
    assert {tuple(r) for r in told.where("band = 'high'").select("band_label", "signal").distinct().collect()} <= {("High", "amber")}
    feed = jobs.stratified_feed(spark, sf0001, bundle_dir)
    assert _same(B.load_bundle(spark, bundle_dir)["feed"], feed)


def test_fits_write_coefficients_and_row_counts(spark, sf0001, scratch):
    for name, fit in (("closure", jobs.fit_closure_model), ("duration", jobs.fit_duration_model)):
        folder = os.path.join(scratch, name)
        assert _same(fit(spark, sf0001, folder), spark.read.parquet(f"{folder}/coefficients"))
        row = spark.read.parquet(f"{folder}/trained_on").collect()[0]
        rows = jobs.model_features(spark, sf0001).where("true" if name == "closure" else "log_duration is not null")
        assert (row["model"], row["trained_on_n"]) == (name, rows.count())


def test_errors_from_stored_predictions(spark, sf0001, scratch):
    stored = os.path.join(scratch, "predictions")
    jobs.triage_live_feed(spark, sf0001, predictions_dir=stored)
    assert _same(jobs.outcome_errors(spark, sf0001, stored), jobs.outcome_errors(spark, sf0001))


def test_peak_staffing_counts_overlaps(spark):
    day, next_day = dt.date(2024, 5, 6), dt.date(2024, 5, 7)
    rows = [
        ("north", day, 10, 8, 3.0),
        ("north", day, 12, 6, 3.0),
        ("north", day, 13, 4, 1.0),
        ("south", day, 23, 5, 2.5),
        ("south", next_day, 1, 2, 0.5),
        ("south", next_day, 2, 7, 1.0),
        ("south", next_day, 1, 1, 1.0),
        ("south", next_day, 30, 9, 1.0),
        ("west", day, None, 9, 1.0),
    ]
    scored = spark.createDataFrame(rows, "zone string, date date, hour int, personnel int, duration_high_hr double")
    found = {tuple(r) for r in planning.peak_staffing(scored).collect()}
    assert found == {("north", day, 14, 12, 2), ("south", day, 5, 23, 1), ("south", next_day, 8, 1, 3)}


def test_corridor_hours_and_request_quality(spark):
    clean = spark.createDataFrame([("A", 3), ("A", 3), ("A", 1), ("B", None), ("a", 5), ("a", 4)], "corridor string, hour int")
    hours = profiles.corridor_hour_profile(clean).collect()
    assert len(hours) == 72 and sum(r["n"] for r in hours) == 5
    assert {(r["corridor"], r["peak_hour"]) for r in hours} == {("A", 3), ("B", 0), ("a", 4)}

    at = dt.datetime(2024, 5, 6, 12, tzinfo=dt.timezone.utc)
    requests = [("accident", "A", time, size, at) for time, size in [("7:5", "Huge"), ("23:59", "Small"), (None, None), ("", "small"), (" 09:30 ", "Mega"), ("10:00\n", None)]]
    requests += [(None, "Z", "24:00", "", at), ("accident", "A", "00:00", None, None)]
    report = scoring.request_quality(
        spark.createDataFrame(requests, "cause string, corridor string, time string, size string, requested_at timestamp"),
        spark.createDataFrame([("accident",)], "cause string"),
        spark.createDataFrame([("A",)], "corridor string"),
    )
    assert [tuple(r) for r in report.collect()] == [(dt.date(2024, 5, 6), 7, 5, 3, 1, 1)]

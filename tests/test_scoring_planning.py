"""Deployment plans, outlook and week planning on a hand-built bundle."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from roadpulse.operators import liveops, planning
from roadpulse.operators.scoring import (
    PlanningBundle,
    band_of,
    cause_plan_table,
    corridor_plan_table,
    load_models,
    plan_deployments,
    staging_points,
)


@pytest.fixture(scope="module")
def bundle(spark):
    cause_prof = spark.createDataFrame(
        [("parade", "Parade", 10, 50.0, 40.0, 3.0, 6.0, True, 18)],
        "cause string, label string, n bigint, pct_high_priority double, pct_road_closure double, "
        "median_duration_hr double, p75_duration_hr double, is_planned boolean, peak_hour int",
    )
    shares = {18: 0.5, 9: 0.25, 10: 0.25}
    hour_shares = spark.createDataFrame(
        [("parade", h, shares.get(h, 0.0), h == 18) for h in range(24)], "cause string, hour int, share double, is_peak boolean"
    )
    corridor_prof = spark.createDataFrame(
        [("A", 50, "Z1", 1.0, 1.0, 50.0, 0.5), ("B", 20, "Z1", 1.0, 1.0, 50.0, 0.2), ("C", 10, "Z2", 1.0, 1.0, 50.0, 0.1),
         ("Non-corridor", 100, "Unzoned", 1.0, 1.0, 50.0, 1.0)],
        "corridor string, n bigint, zone string, lat double, lon double, pct_high_priority double, density_norm double",
    )
    pts = "corridor string, rank int, name string, lat double, lon double, n bigint"
    junctions = spark.createDataFrame([("A", i, f"j{i}", 1.0, 1.0, 10 - i) for i in range(1, 5)], pts)
    stations = spark.createDataFrame([("A", 1, "s1", 1.0, 1.0, 5), ("A", 2, "s2", 1.0, 1.0, 4), ("Non-corridor", 1, "s3", 1.0, 1.0, 3)], pts)
    return PlanningBundle(
        cause_plan=cause_plan_table(cause_prof, hour_shares).cache(),
        corridor_plan=corridor_plan_table(corridor_prof, junctions, stations).cache(),
        cause_profile=cause_prof,
        pair_counts=spark.createDataFrame([], "corridor string, cause string, n bigint"),
        corridor_profile=corridor_prof,
    ), (corridor_prof, junctions, stations)


@pytest.fixture(scope="module")
def models(spark):
    weights = spark.createDataFrame(
        [("closure", "intercept", None, 0.0), ("duration", "intercept", None, math.log(4)), ("duration", "residual_std", None, math.log(2))],
        "model string, feature string, category string, value double",
    )
    return load_models(weights)


WORKED = [
    # corridor, hour, scale, closure, models, score, band, low, high, personnel, staging, tier, diversion, reduction
    ("A", 18, 1.0, False, False, 0.4675, "moderate", 3, 6, 8, ["j1", "j2", "j3", "s1"], 1, "B", 60),
    ("A", 18, 1.4, True, False, 0.8225, "critical", 5.25, 10.5, 14, ["j1", "j2", "j3", "s1"], 1, "B", 60),
    ("B", 9, 0.7, False, False, 0.26075, "low", 2.1, 4.2, 6, ["j1", "j2"], 2, "A", -150),
    ("C", 3, 1.8, False, False, 0.5535, "high", 5.4, 10.8, 12, ["s1", "s2", "s3"], 3, None, None),
    ("X", 18, 1.0, False, False, 0.3925, "moderate", 3, 6, 8, ["s1", "s2", "s3"], 3, "Non-corridor", None),
    ("A", 18, 1.0, False, True, 0.4875, "moderate", 1, 7, 8, ["j1", "j2", "j3", "s1"], 1, "B", 60),
    ("A", 18, 1.8, True, True, 1.0575, "critical", 1.8, 12.6, 18, ["j1", "j2", "j3", "s1"], 1, "B", 60),
]


def test_worked_plans(spark, bundle, models):
    b, _ = bundle
    schema = "request_id long, cause string, corridor string, hour int, scale double, requires_closure boolean, status string"
    for with_models in (False, True):
        rows = [(i, "parade", w[0], w[1], w[2], w[3], "ok") for i, w in enumerate(WORKED) if w[4] == with_models]
        rows.append((99, "unknown", "A", 18, 1.0, False, "unknown_cause"))
        plan = plan_deployments(spark.createDataFrame(rows, schema), b, models if with_models else None)
        got = {r["request_id"]: r for r in plan.collect()}
        assert got[99]["band"] is None and got[99]["status"] == "unknown_cause" and got[99]["personnel"] is None
        for i, w in enumerate(WORKED):
            if w[4] != with_models:
                continue
            r = got[i]
            assert r["used_models"] is with_models
            assert r["raw_score"] == pytest.approx(w[5], abs=1e-9)
            assert r["score"] == pytest.approx(min(w[5], 1.0), abs=1e-9)
            assert r["band"] == w[6]
            assert r["duration_low_hr"] == pytest.approx(w[7], abs=1e-9)
            assert r["duration_high_hr"] == pytest.approx(w[8], abs=1e-9)
            assert r["personnel"] == w[9]
            assert r["staging_points"] == w[10] and r["staging_tier"] == w[11]
            assert (r["diversion_corridor"], r["diversion_reduction_pct"]) == (w[12], w[13])


def test_staging_table_sources(spark, bundle):
    _, (corridor_prof, junctions, stations) = bundle
    rows = staging_points(corridor_prof, junctions, stations).collect()
    b_rows = sorted((r["position"], r["name"], r["source_corridor"], r["tier"]) for r in rows if r["corridor"] == "B")
    assert b_rows == [(1, "j1", "A", 2), (2, "j2", "A", 2)]
    unknown = sorted((r["position"], r["name"], r["kind"]) for r in rows if r["corridor"] is None)
    assert unknown == [(1, "s1", "station"), (2, "s2", "station"), (3, "s3", "station")]


def test_band_edges_and_staffing(spark, bundle):
    df = spark.createDataFrame([(0.35,), (0.55,), (0.75,), (0.3499,)], "s double")
    assert [r["b"] for r in df.select(band_of(F.col("s")).alias("b")).collect()] == ["moderate", "high", "critical", "low"]
    b, _ = bundle
    cause_prof = spark.createDataFrame(
        [("all_high", "All High", 10, 100.0, 0.0, 1.0, 1.5, False, 0)],
        "cause string, label string, n bigint, pct_high_priority double, pct_road_closure double, "
        "median_duration_hr double, p75_duration_hr double, is_planned boolean, peak_hour int",
    )
    shares = spark.createDataFrame([("all_high", h, 0.0, h == 0) for h in range(24)], "cause string, hour int, share double, is_peak boolean")
    b2 = PlanningBundle(cause_plan_table(cause_prof, shares), b.corridor_plan, cause_prof, b.pair_counts, b.corridor_profile)
    req = spark.createDataFrame([(1, "all_high", "Z", 0, 1.0, True, "ok")], "request_id long, cause string, corridor string, hour int, scale double, requires_closure boolean, status string")
    assert plan_deployments(req, b2).collect()[0]["personnel"] == 14


def test_daily_outlook_drops_after_ranking(spark):
    day = dt.date(2024, 5, 6)
    expected = spark.createDataFrame(
        [(day, 0, "R1", "a", 1.0, 0.9), (day, 0, "R2", "a", 0.5, 0.95), (day, 0, "R1", "b", 0.8, 0.8),
         (day, 0, "R1", "c", 0.05, 0.7), (day, 0, "R1", "d", 0.06, 0.6)],
        "date date, weekday int, corridor string, cause string, expected double, risk double",
    )
    prof = spark.createDataFrame([(c, c.upper(), 12, True) for c in "abcd"], "cause string, label string, peak_hour int, is_planned boolean")
    picks = planning.daily_outlook(expected, prof).orderBy("rank").collect()
    assert [(r["rank"], r["cause"], r["corridor"]) for r in picks] == [(1, "a", "R2"), (2, "b", "R1")]


def test_zone_conflicts_and_week_summary(spark):
    d1, d2 = dt.date(2024, 5, 6), dt.date(2024, 5, 7)
    plan = spark.createDataFrame(
        [(1, 1, d1, 6, "Z1", "high", "Parade", 8), (2, 2, d1, 18, "Z1", "critical", "Rally", 10),
         (3, 3, d1, 9, "Z2", "high", "Parade", 8), (4, 4, d1, 10, "Z2", "moderate", "Fair", 6),
         (5, 5, d2, None, "Z1", "high", "Late", 18)],
        "request_id long, seq int, date date, hour int, zone string, band string, label string, personnel int",
    )
    conflicts = planning.zone_conflicts(plan).collect()
    assert [(r["date"], r["zone"], r["n"], r["labels"]) for r in conflicts] == [(d1, "Z1", 2, ["Parade", "Rally"])]
    summary = planning.week_summary(plan).collect()[0]
    assert (summary["events"], summary["total_personnel"], summary["busiest_date"]) == (5, 50, d1)
    assert planning.week_summary(plan.limit(0)).count() == 0


def test_outcome_errors_and_running_accuracy(spark):
    preds = spark.createDataFrame([(1, 2.0), (2, 3.0), (3, 2.0)], "incident_id long, predicted_hours double")
    outcomes = spark.createDataFrame(
        [(7, 1, 1, 4.0), (7, 2, 2, 3.0), (7, 3, 3, 0.0), (7, 4, 4, 1.0), (7, 5, None, 2.0), (7, 6, 1, float("nan"))],
        "session_id long, outcome_id long, incident_id long, actual_hours double",
    )
    errors = liveops.outcome_errors(outcomes, preds)
    got = sorted((r["outcome_id"], r["error"], r["match_pct"]) for r in errors.collect())
    assert got == [(1, 0.5, 50), (2, 0.0, 100), (4, 1.0, 0)]
    acc = sorted((r["seq"], r["accuracy"], r["signal"]) for r in liveops.track_forecast_accuracy(errors).collect())
    assert acc == [(1, 50, "amber"), (2, 75, "green"), (3, 50, "amber")]

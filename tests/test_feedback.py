"""Learning from outcomes, versioned bundles, and plans compared before and after a refresh."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadpulse.operators import learning
from roadpulse.plans import bundle as B
from roadpulse.plans import jobs
from roadpulse.sources.tables import read_table

FEATURES = ("cause", "corridor", "hour_bin", "event_type")


def numpy_errors(train: list, test: list, published: dict, alpha: float = 2.0) -> tuple[float, float]:
    """Mean error of a ridge solved with NumPy, and of given weights."""
    levels = sorted({(f, r[f]) for r in train for f in FEATURES})
    place = {level: i + 1 for i, level in enumerate(levels)}

    def design(rows):
        x = np.zeros((len(rows), len(levels) + 2))
        x[:, 0] = 1
        for i, r in enumerate(rows):
            x[i, -1] = r["closure"]
            for f in FEATURES:
                if (f, r[f]) in place:
                    x[i, place[f, r[f]]] = 1
        return x

    x, y = design(train), np.log1p([r["actual_hours"] for r in train])
    penalty = alpha * np.eye(x.shape[1])
    penalty[0, 0] = 0
    beta = np.linalg.solve(x.T @ x + penalty, x.T @ y)
    actual = np.array([r["actual_hours"] for r in test])
    given = [
        published["intercept", None] + published.get(("closure", None), 0) * r["closure"] + sum(published.get((f, r[f]), 0) for f in FEATURES)
        for r in test
    ]
    return np.abs(np.exp(design(test) @ beta) - 1 - actual).mean(), np.abs(np.exp(given) - 1 - actual).mean()


def test_relearned_model_matches_numpy(spark):
    # Made-up incidents and reports, with repeats, unknown incidents and values that don't count.
    rng = random.Random(6)
    pick = {"cause": "ab", "corridor": "XYZ", "hour_bin": "mn", "event_type": "pu"}
    features = {i: {f: rng.choice(v) for f, v in pick.items()} | {"closure": rng.randint(0, 1)} for i in range(150)}
    outcomes = [(1, 1000 - i, rng.randrange(170), rng.choice([0.5, 1.0, 3.0, 7.5, 20.0, 60.0, 0.01, -1.0, float("nan"), None])) for i in range(400)]
    table = spark.createDataFrame([(i, *v.values()) for i, v in features.items()], "incident_id long, cause string, corridor string, hour_bin string, event_type string, closure int")
    reported = spark.createDataFrame(outcomes, "session_id long, outcome_id long, incident_id long, actual_hours double").repartition(4)
    last = {}
    for _, outcome, incident, hours in sorted(outcomes):
        if hours is not None and hours > 0 and incident in features:
            last[incident] = (outcome, {**features[incident], "actual_hours": hours})
    reports = [r for _, r in sorted(last.values(), key=lambda x: x[0]) if 0.02 <= r["actual_hours"] <= 48]
    cut = len(reports) - len(reports) // 5
    weights = {("intercept", None): 0.7, ("closure", None): 0.2, ("cause", "a"): 0.1, ("corridor", "Z"): -0.3}
    published = spark.createDataFrame([("duration", f, c, v) for (f, c), v in weights.items()], "model string, feature string, category string, value double")
    found, errors = learning.relearn_durations(learning.outcome_reports(reported, table), published)
    got = {r["model"]: (r["n_test"], r["mae_hours"]) for r in errors.collect()}
    relearned, given = numpy_errors(reports[:cut], reports[cut:], weights)
    assert got == {"relearned": (len(reports) - cut, pytest.approx(relearned)), "published": (len(reports) - cut, pytest.approx(given))}
    assert found.where("feature = 'intercept'").count() == 1
    none, errors = learning.relearn_durations(learning.outcome_reports(reported.limit(0), table), published)
    assert none.count() == 0 and {tuple(r) for r in errors.collect()} == {("published", 0, None), ("relearned", 0, None)}


def test_candidates_leave_the_models_in_use(spark, sf0001, scratch):
    models, coefficients = jobs._published_model_tables(spark, sf0001)
    B.attach_models(scratch, models, coefficients)
    for _ in range(2):
        jobs.relearn_from_outcomes(spark, sf0001, scratch)
    assert B.versions(spark, scratch, "models") == [1] and B.versions(spark, scratch, "candidates") == [1, 2]
    stored = B.read_part(spark, scratch, "candidates")["coefficients"]
    assert {r["source"] for r in stored.select("source").distinct().collect()} == {"published", "relearned"}


def test_readers_see_whole_versions_only(spark, scratch):
    one = spark.range(3)
    B.publish({"a": one, "b": one}, scratch, "profiles")
    held = B.read_part(spark, scratch, "profiles")
    spark.range(9).write.parquet(f"{scratch}/profiles/version=2/a")  # what a run that stopped midway leaves
    assert B.load_bundle(spark, scratch)["a"].count() == 3
    B.publish({"a": spark.range(5), "b": one}, scratch, "profiles")
    assert B.versions(spark, scratch) == [1, 3] and B.load_bundle(spark, scratch)["a"].count() == 5
    assert held["a"].count() == 3 and B.load_bundle(spark, scratch, 1)["a"].count() == 3
    with pytest.raises(ValueError):
        B.load_bundle(spark, scratch, 2)


def test_replan_after_refresh(spark, sf0001, scratch):
    bundle_dir, store_dir = os.path.join(scratch, "bundle"), os.path.join(scratch, "store")
    first = jobs.replan_after_refresh(spark, sf0001, store_dir, bundle_dir)
    rows = {r["request_id"]: r for r in first.collect()}
    removed = {r[0] for r in read_table(spark, sf0001, "planned_removals").select("request_id").collect()}
    booked = read_table(spark, sf0001, "planned_events").where("date is not null").collect()
    assert set(rows) == {r["request_id"] for r in booked} - removed
    before = {r["request_id"]: (r["band"], r["personnel"]) for r in jobs.plan_week(spark, sf0001).collect()}
    assert all(before.get(i, (None, None)) == (r["old_band"], r["old_personnel"]) for i, r in rows.items())
    assert all(r["changed"] == ((r["old_band"], r["old_personnel"]) != (r["new_band"], r["new_personnel"])) for r in rows.values())
    # The same export once more adds and replaces nothing, so no plan changes.
    again = jobs.replan_after_refresh(spark, sf0001, store_dir, bundle_dir)
    assert B.versions(spark, bundle_dir) == [1, 2, 3]
    assert again.where(F.col("changed")).count() == 0
    assert {r["request_id"]: r["old_band"] for r in again.collect()} == {i: r["new_band"] for i, r in rows.items()}

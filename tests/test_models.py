"""Model fits against NumPy solutions, AUC against brute force, exact splits."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadpulse.functions.features import CATEGORICAL_FEATURES
from roadpulse.operators import models as M

CAUSES = ["accident", "debris", "fog", "others", "parade"]
CORRIDORS = ["A", "B", "Non-corridor", "C "]
BINS = ["late_night", "morning", "evening_peak"]


@pytest.fixture(scope="module")
def features(spark):
    rng = random.Random(17)
    rows = []
    for i in range(3000):
        cause, corridor, hb = rng.choice(CAUSES), rng.choice(CORRIDORS), rng.choice(BINS)
        et = "planned" if cause == "parade" else rng.choice(["unplanned", "unplanned", "Planned"])
        z = {"accident": 0.5, "parade": 1.2}.get(cause, -1.0) + (0.7 if corridor == "A" else 0.0)
        closure = int(rng.random() < 1 / (1 + np.exp(-z)))
        y = rng.gauss(1.0 + 0.3 * closure + (0.5 if hb == "morning" else 0.0), 0.5)
        log_duration = y if rng.random() < 0.9 else None
        rows.append((i, cause, corridor, hb, et, closure, log_duration, rng.random() < 0.5, None))
    schema = "incident_id long, cause string, corridor string, hour_bin string, event_type string, closure int, log_duration double, is_high boolean, _us long"
    return spark.createDataFrame(rows, schema).cache()


def _design(pdf, slots):
    cols = []
    for f, c in slots[1:]:
        cols.append((pdf[f] == c).astype(float).values if c is not None else pdf[f].astype(float).values)
    return np.column_stack([np.ones(len(pdf))] + cols)


def test_closure_fit_matches_newton_in_numpy(features):
    fitted = M.fit_closure(M.closure_groups(features))
    pdf = features.toPandas()
    x = _design(pdf, fitted.slots)
    y = pdf.closure.values.astype(float)
    n, n1 = len(y), y.sum()
    s = np.where(y == 1, n / (2 * n1), n / (2 * (n - n1)))
    beta, pen = np.zeros(x.shape[1]), np.eye(x.shape[1])
    pen[0, 0] = 0
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        g = x.T @ (s * (p - y)) + pen @ beta
        h = (x * (s * p * (1 - p))[:, None]).T @ x + pen
        beta -= np.linalg.solve(h, g)
    assert np.max(np.abs(np.array(fitted.beta) - beta)) < 1e-6
    assert [c for f, c in fitted.slots if f == "cause"] == sorted(CAUSES)


def test_duration_fit_matches_closed_form(features):
    rows = M.duration_rows(features)
    fitted = M.fit_duration(rows, alpha=2.0)
    pdf = rows.toPandas()
    x = _design(pdf, fitted.slots)
    pen = np.eye(x.shape[1]) * 2.0
    pen[0, 0] = 0
    beta = np.linalg.solve(x.T @ x + pen, x.T @ pdf.log_duration.values)
    assert np.max(np.abs(np.array(fitted.beta) - beta)) < 1e-8
    resid = pdf.log_duration.values - x @ beta
    assert M.residual_std(fitted, rows) == pytest.approx(resid.std(), abs=1e-9)


def test_single_class_is_an_error(features):
    with pytest.raises(ValueError):
        M.fit_closure(M.closure_groups(features.where("closure = 1")))


def test_auc_counts_ties_half(spark):
    rng = random.Random(4)
    rows = [(float(rng.randint(0, 5)), int(rng.random() < 0.3)) for _ in range(400)]
    df = spark.createDataFrame(rows, "_p double, closure int").withColumn("_cnt", F.lit(1))
    pos = [p for p, y in rows if y == 1]
    neg = [p for p, y in rows if y == 0]
    brute = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg) / (len(pos) * len(neg))
    assert M.auc_value(df) == pytest.approx(brute, abs=1e-12)


def test_split_and_folds_are_exact_and_repeatable(features):
    split = M.closure_holdout(features).select("incident_id", "closure", "is_test").cache()
    for label, n in [(r["closure"], r["count"]) for r in features.groupBy("closure").count().collect()]:
        tests = split.where((F.col("closure") == label) & F.col("is_test")).count()
        assert abs(tests - 0.2 * n) <= 1
    again = M.closure_holdout(features.repartition(7)).select("incident_id", "is_test")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, split.select("incident_id", "is_test").collect()))
    folds = M.assign_folds(features.select("incident_id", "closure"), ["closure"], 5)
    sizes = folds.groupBy("closure", "fold").count().collect()
    for label in (0, 1):
        counts = [r["count"] for r in sizes if r["closure"] == label]
        assert len(counts) == 5 and max(counts) - min(counts) <= 1
    dur = M.duration_holdout(features)
    total, tests = dur.count(), dur.where("is_test").count()
    assert abs(tests - 0.2 * total) <= 1


def test_vocabulary_positions(features):
    vocab = M.feature_vocabulary(features).collect()
    closure_causes = sorted((r["position"], r["category"]) for r in vocab if r["model"] == "closure" and r["feature"] == "cause")
    assert [c for _, c in closure_causes] == sorted(CAUSES)
    flag = [r for r in vocab if r["model"] == "duration" and r["feature"] == "closure"]
    assert len(flag) == 1 and flag[0]["category"] is None and flag[0]["position"] == 0
    assert {r["feature"] for r in vocab} == set(CATEGORICAL_FEATURES) | {"closure"}


def test_fits_with_very_many_road_names(spark):
    """A square matrix over 50,000 names would take 20 GB."""
    names = F.concat(F.lit("Road "), (F.col("id") % 50_000).cast("string"))
    rows = spark.range(150_000).select(
        F.col("id").alias("incident_id"), F.concat(F.lit("c"), F.col("id") % 7).alias("cause"), names.alias("corridor"),
        F.lit("morning").alias("hour_bin"), F.lit("unplanned").alias("event_type"), F.when(F.xxhash64("id") % 4 == 0, 1).otherwise(0).alias("closure"),
        F.log1p((F.col("id") % 7) + 1.0).alias("log_duration"),
    )
    fitted = M.fit_duration(rows)
    weights = {(f, c): w for f, c, w in fitted.coefficient_rows()}
    assert len(weights) == 50_000 + 7 + 2 + 2
    # Level weights of a feature sum to 0 where all its levels are equally frequent, since only the penalty fixes their height.
    assert abs(sum(w for (f, _), w in weights.items() if f == "corridor")) < 1e-6
    causes = [weights["cause", f"c{i}"] for i in range(7)]
    assert causes == sorted(causes) and causes[-1] - causes[0] == pytest.approx(np.log(8 / 2), rel=0.01)
    assert len(M.fit_closure(M.closure_groups(rows)).beta) == 50_000 + 7 + 2 + 1

"""Evaluations, baselines, folds and approximate quantiles against NumPy, on made-up incidents."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadpulse.functions.features import CATEGORICAL_FEATURES
from roadpulse.operators import models as M
from roadpulse.operators import profiles, scoring
from roadpulse.plans import jobs
from roadpulse.plans.history import IncidentHistory, published_models

WEIGHTS = {
    ("closure", "intercept", None): -0.4, ("closure", "cause", "fog"): 0.9, ("closure", "corridor", "B"): -0.7,
    ("duration", "intercept", None): 0.8, ("duration", "closure", None): 0.3, ("duration", "hour_bin", "morning"): 0.25,
}


@pytest.fixture(scope="module")
def features(spark):
    rng = random.Random(23)
    rows = []
    for i in range(900):
        levels = rng.choice(["fog", "debris", "others"]), rng.choice("ABC"), rng.choice(["morning", "late_night"]), "unplanned"
        closure = int(rng.random() < (0.6 if levels[0] == "fog" else 0.2))
        micros = None if i % 11 == 0 else int(3.6e9 * rng.choice([0.5, 1, 2, 4, 9]) * (1 + closure))
        rows.append((i, *levels, closure, None if micros is None else math.log1p(micros / 3.6e9), False, micros))
    schema = "incident_id long, cause string, corridor string, hour_bin string, event_type string, closure int, log_duration double, is_high boolean, _us long"
    return spark.createDataFrame(rows, schema).cache()


@pytest.fixture(scope="module")
def published(spark):
    rows = [(*key, value) for key, value in WEIGHTS.items()]
    return scoring.load_models(spark.createDataFrame(rows, "model string, feature string, category string, value double"))


def given_scores(rows, model: str) -> np.ndarray:
    own = {(f, c): v for (m, f, c), v in WEIGHTS.items() if m == model}
    level = rows.apply(lambda r: sum(own.get((f, r[f]), 0) for f in CATEGORICAL_FEATURES), axis=1).to_numpy(float)
    return own["intercept", None] + own.get(("closure", None), 0) * rows.closure.to_numpy() + level


def ridge(train, test, alpha: float = 2.0) -> np.ndarray:
    levels = [(f, c) for f in CATEGORICAL_FEATURES for c in sorted(train[f].unique())]

    def design(rows):
        return np.column_stack([np.ones(len(rows)), *[(rows[f] == c).to_numpy(float) for f, c in levels], rows.closure])

    x = design(train)
    penalty = alpha * np.eye(x.shape[1])
    penalty[0, 0] = 0
    return design(test) @ np.linalg.solve(x.T @ x + penalty, x.T @ train.log_duration.to_numpy())


def r2(actual: np.ndarray, predicted: np.ndarray) -> float:
    return 1 - ((actual - predicted) ** 2).sum() / ((actual - actual.mean()) ** 2).sum()


def test_published_models_are_evaluated(features, published):
    rows = features.toPandas()
    y, z = rows.closure.to_numpy(), given_scores(rows, "closure")
    said = z >= 0
    hit, precision, recall = (said == y).mean(), y[said].mean(), said[y == 1].mean()
    above = z[y == 1][:, None] - z[y == 0][None, :]
    expected = {
        "n": 900, "positives": y.sum(), "accuracy": hit, "precision": precision, "recall": recall,
        "f1": 2 * precision * recall / (precision + recall), "auc": ((above > 1e-12) + 0.5 * (abs(above) <= 1e-12)).mean(),
    }
    assert {r.metric: r.value for r in M.evaluate_closure(features, published).collect()} == pytest.approx(expected, abs=6e-5)
    rows = rows[rows.log_duration.notna()]
    y, z = rows.log_duration.to_numpy(), given_scores(rows, "duration")
    expected = {"n": len(rows), "r2_log": r2(y, z), "mae_hours": abs(np.exp(z) - np.exp(y)).mean(), "residual_std": (y - z).std()}
    found = {r.metric: r.value for r in M.evaluate_duration(features, published).collect()}
    assert found.pop("mae_hours") == pytest.approx(expected.pop("mae_hours"), abs=6e-3) and found == pytest.approx(expected, abs=6e-5)


def test_approximate_quantiles(spark):
    hours = [(c, float(i % 37), i % 5 > 0) for i in range(700) for c in "ab"]
    table = spark.createDataFrame(hours, "cause string, duration_hr double, duration_ok boolean")
    for r in profiles.approx_duration_quantiles(table).collect():
        valid = sorted(h for c, h, ok in hours if c == r.cause and ok)
        assert r.n_valid == len(valid)
        assert (r.median_hr, r.p75_hr) == tuple(valid[math.ceil(q * len(valid)) - 1] for q in (0.5, 0.75))


def test_outlook_plans_each_pick(spark, sf0001):
    history, models = IncidentHistory.from_folder(spark, sf0001), published_models(spark, sf0001)
    picks = [r for r in jobs.daily_outlook(spark, sf0001).collect()]
    requests = [(i, r.cause, r.corridor, r.peak_hour, 1.0, False, "ok") for i, r in enumerate(picks)]
    table = spark.createDataFrame(requests, "request_id long, cause string, corridor string, hour int, scale double, requires_closure boolean, status string")
    plans = {r.request_id: r for r in scoring.plan_deployments(table, history.planning, models).collect()}
    got = jobs.project_outlook(spark, sf0001).collect()
    assert len({r.date for r in got}) == 7
    shown = {(r.date, r["rank"]): (r.cause, r.corridor, r.band, r.personnel, r.diversion_corridor) for r in got if r["rank"]}
    assert shown == {
        (r.date, r["rank"]): (r.cause, r.corridor, plans[i].band, plans[i].personnel, plans[i].diversion_corridor) for i, r in enumerate(picks)
    }

"""Calibrated closure rates and the report on delivery batches, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from roadpulse.operators import calibration, scoring
from roadpulse.operators.arrivals import batch_arrival_report
from tests.builders import T0, incident, store

WEIGHTS = "model string, feature string, category string, value double"


def pooled(points: list[tuple[float, int]]) -> dict[float, float]:
    """The nearest curve that never falls, by merging neighbours that do."""
    blocks = []
    for score in sorted({s for s, _ in points}):
        labels = [y for s, y in points if s == score]
        blocks.append([[score], sum(labels), len(labels)])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            scores, total, n = blocks.pop()
            blocks[-1] = [blocks[-1][0] + scores, blocks[-1][1] + total, blocks[-1][2] + n]
    return {s: total / n for scores, total, n in blocks for s in scores}


@pytest.mark.parametrize("intercept", [-0.5, 0.5])
def test_calibrated_rates(spark, intercept):
    rng = random.Random(3)
    level = {f"c{i}": round(rng.uniform(-2, 2), 5) for i in range(25)}
    models = scoring.load_models(spark.createDataFrame([("closure", "intercept", None, intercept)] + [("closure", "cause", c, w) for c, w in level.items()], WEIGHTS))
    rows = [(c, "A", "morning", "unplanned", int(rng.random() < 0.1 + 0.05 * (w > 0) + 0.2 * (w > 1))) for c, w in level.items() for _ in range(rng.randint(1, 60))]
    features = spark.createDataFrame(rows, "cause string, corridor string, hour_bin string, event_type string, closure int")
    rates = pooled([(round(level[r[0]] + intercept, 5), r[4]) for r in rows])
    asked = [(i, rng.uniform(-4, 4), 0.5) for i in range(200)] + [(1000 + i, s, 0.5) for i, s in enumerate(rates)]
    predicted = spark.createDataFrame(asked, "request_id long, z_closure double, closure_prob double")
    got = {r.request_id: r.likelihood for r in calibration.calibrate_closures(predicted, *calibration.closure_rates(features, models)).collect()}
    for i, z, _ in asked:
        assert got[i] == pytest.approx(rates[max((s for s in rates if s <= round(z, 5)), default=min(rates))])
    assert sum(rates[round(level[r[0]] + intercept, 5)] for r in rows) == pytest.approx(sum(r[4] for r in rows))
    nothing = calibration.calibrate_closures(predicted, *calibration.closure_rates(features.limit(0), models))
    assert nothing.where("likelihood is null").count() == len(asked)


def test_arrivals(spark):
    at = [T0 + dt.timedelta(minutes=m) for m in (0, 15, 45, 60)]
    rows = [incident(i, ingested_at=at[0]) for i in (1, 2, 3, 3)]
    rows += [incident(1, ingested_at=at[1]), incident(2, zone="N", ingested_at=at[1]), incident(4, ingested_at=at[1])]
    rows += [incident(2, zone="N", ingested_at=at[2]), incident(3, address="x", ingested_at=at[2])] * 2
    rows += [incident(3, ingested_at=at[3])]
    got = [tuple(r)[1:] for r in batch_arrival_report(store(spark, rows)).orderBy("ingested_at").collect()]
    assert got == [(None, 4, 3, 0, 1), (15.0, 3, 1, 1, 1), (30.0, 4, 0, 1, 3), (15.0, 1, 0, 1, 0)]
    assert batch_arrival_report(store(spark, rows).limit(0)).count() == 0

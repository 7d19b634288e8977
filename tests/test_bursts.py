"""Burst alerts against a plain Python version, for one batch, many batches and restarts."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from roadpulse.schema import RAW_INCIDENTS
from roadpulse.streaming import jobs
from roadpulse.streaming.bursts import BurstState

HOUR = dt.timedelta(hours=1)
T0 = dt.datetime(2024, 1, 1)


def plain_alerts(rows: list[dict]) -> set[tuple]:
    first = {}
    for r in sorted(rows, key=lambda r: r["ingested_at"]):
        first.setdefault(r["incident_id"], r)
    counts = {}
    for r in first.values():
        start, corridor = r["start_datetime"], r["corridor"]
        if start and r["ingested_at"] - start <= 12 * HOUR and corridor not in (None, "", "Non-corridor"):
            key = corridor, start.replace(minute=0, second=0)
            counts[key] = counts.get(key, 0) + 1
    begun = {c: min(h for x, h in counts if x == c) for c, _ in counts}

    def burst(corridor, hour):
        n = counts.get((corridor, hour), 0)
        usual = sum(counts.get((corridor, hour - 24 * k * HOUR), 0) for k in range(1, 29)) / 28
        return n >= 3 and n > 3 * usual and hour >= begun[corridor] + 28 * 24 * HOUR

    found = set()
    for corridor, hour in counts:
        if burst(corridor, hour) and not burst(corridor, hour - HOUR):
            end, total = hour, 0
            while burst(corridor, end):
                total += counts[corridor, end]
                end += HOUR
            found.add((corridor, hour, end, total))
    return found


@pytest.fixture(scope="module")
def deliveries() -> list[dict]:
    """Made-up deliveries of ten weeks: quiet corridors with sudden bursts, repeats, changed and late versions."""
    rng = random.Random(11)
    rows = []
    for i in range(2500):
        corridor = rng.choice(["A", "A", "a", "A ", "B", "Non-corridor", "", None])
        start = T0 + dt.timedelta(minutes=rng.randrange(70 * 24 * 60))
        if i % 3 == 0:
            start = T0 + rng.choice([30, 31, 45, 60, 69]) * 24 * HOUR + dt.timedelta(minutes=rng.randrange(600, 900))
        ingested = start + dt.timedelta(minutes=15 * rng.choice([0, 1, 2, 3, 20, 40, 47, 60, 600]))
        row = {"incident_id": i, "corridor": corridor, "start_datetime": start if i % 20 else None, "ingested_at": ingested}
        rows.append(row)
        if i % 4 == 0:
            rows.append(row)
        if i % 5 == 0:
            later = ingested + dt.timedelta(minutes=15 * rng.choice([1, 8, 30, 300]))
            rows.append({**row, "corridor": "B", "start_datetime": start + rng.choice([0, 5]) * HOUR, "ingested_at": later})
    rows.sort(key=lambda r: r["ingested_at"] + dt.timedelta(minutes=rng.randrange(12 * 60)))
    return rows


def land(spark, rows: list[dict], folder: str, files: int, first: int = 0) -> None:
    """Write the deliveries as files that arrive one after the other."""
    for i in range(files):
        part = rows[i * len(rows) // files : (i + 1) * len(rows) // files]
        data = [tuple(r.get(name) for name in RAW_INCIDENTS.names) for r in part]
        spark.createDataFrame(data, RAW_INCIDENTS).coalesce(1).write.mode("append").parquet(folder)
        newest = max((os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet")), key=os.path.getmtime)
        os.utime(newest, (1_700_000_000 + 60 * (first + i),) * 2)


def told(frame) -> set[tuple]:
    rows = [tuple(r) for r in frame.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_alerts_do_not_depend_on_batches_or_restarts(spark, scratch, deliveries):
    expected = plain_alerts(deliveries)
    assert len(expected) > 10 and any(end - start > HOUR for _, start, end, _ in expected)
    source = os.path.join(scratch, "landing")
    half = len(deliveries) // 2
    land(spark, deliveries[:half], source, 4)
    out = os.path.join(scratch, "out")
    assert told(jobs.corridor_burst_alerts(spark, scratch, source, 1, out)) == plain_alerts(deliveries[:half])
    land(spark, deliveries[half:], source, 3, first=4)
    assert told(jobs.corridor_burst_alerts(spark, scratch, source, 1, out)) == expected
    assert told(jobs.corridor_burst_alerts(spark, scratch, source, 1, out)) == expected
    assert told(jobs.corridor_burst_alerts(spark, scratch, source)) == expected
    # Hours that no alert can depend on any more are forgotten.
    state = BurstState(f"{out}/state")
    hours = state.table(spark, state.last(spark), "hours", "corridor string, hour bigint, n bigint")
    oldest = hours.agg({"hour": "min"}).first()[0] * HOUR + dt.datetime(1970, 1, 1)
    assert oldest > deliveries[-1]["ingested_at"] - 31 * 24 * HOUR

"""Crew placement, secondary incidents and time left against plain Python on small made-up histories."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import pytest

from roadpulse.operators.crews import place_crews
from roadpulse.operators.secondary import secondary_incidents
from roadpulse.operators.survival import open_incident_time_left

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = (
    "incident_id long, cause string, police_station string, latitude double, longitude double, "
    "start_ts timestamp, end_ts timestamp, duration_hr double, duration_ok boolean"
)


def metres(a, b) -> float:
    p, q = math.radians(a[0]), math.radians(b[0])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(h)))


@pytest.fixture(scope="module")
def history():
    """Made-up incidents in three places: a city, the date line, and a pole; with odd rows."""
    rng = random.Random(9)
    rows = []
    for i in range(500):
        lat, lon = rng.choice([(12.9, 77.6), (5.0, 179.998), (89.999, 40.0)])
        lat, lon = lat + rng.uniform(-0.03, 0.03) * (lat < 80), lon + rng.uniform(-0.03, 0.03) * (60 if lat > 80 else 1)
        lon = lon - 360 if lon > 180 else lon
        if i % 9 == 0:
            lat, lon = 12.9, 77.6  # many at one spot
        start = None if i % 50 == 7 else T0 + dt.timedelta(minutes=rng.randrange(6000))
        hours = rng.choice([None, 0, 0.5, 2, 2, 3, 9, 60, -1])
        end = None if start is None or hours is None else start + dt.timedelta(hours=hours)
        ok = end is not None and 0 <= hours <= 48
        lat = rng.choice([None, 95.0]) if i % 40 == 3 else lat
        rows.append((i, rng.choice("ab"), rng.choice([" S1", "S1", "S2", "s2", "S3 ", "S4", "S5", "S6", None, " "]), lat, lon, start, end, float(hours) if ok else None, ok))
    return rows


def test_secondary_incidents(spark, history):
    placed = [r for r in history if r[3] is not None and r[3] <= 90 and r[5] is not None]
    expected = {}
    for b in placed:
        near = [(a[5], a[0], a) for a in placed if a[8] and a[5] < b[5] < a[6] and metres(a[3:5], b[3:5]) <= 500]
        if near:
            first = min(near)[2]
            expected[b[0]] = (b[1], first[0], first[1], (b[5] - first[5]).total_seconds() / 60, metres(first[3:5], b[3:5]), len(near))
    clean = spark.createDataFrame(history, SCHEMA).repartition(4)
    for part_rows in (5000, 3):  # the second deals nearly every cell into parts
        got = {r[0]: tuple(r)[1:] for r in secondary_incidents(clean, part_rows=part_rows).collect()}
        assert got.keys() == expected.keys() and len(got) > 50
        for i, row in expected.items():
            assert (got[i][:3], got[i][5]) == (row[:3], row[5])
            assert got[i][3:5] == pytest.approx(row[3:5], abs=1e-5)
    assert secondary_incidents(clean.limit(0)).count() == 0


def test_crews(spark, history):
    placed = [r for r in history if r[3] is not None and r[3] <= 90]
    homes = {}
    for r in placed:
        if r[2] and r[2].strip():
            homes.setdefault(r[2].strip(), []).append(r[3:5])
    homes = {s: tuple(sum(x) / len(x) for x in zip(*points)) for s, points in homes.items()}
    reach = {s: {r[0] for r in placed if metres(home, r[3:5]) <= 2_000_000} for s, home in homes.items()}
    done, expected = set(), []
    while left := {s: len(r - done) for s, r in reach.items() if r - done}:
        best = min(left, key=lambda s: (-left[s], s))
        done |= reach[best]
        expected.append((best, left[best], len(done)))
        reach.pop(best)
    clean = spark.createDataFrame(history, SCHEMA).repartition(4)
    got = place_crews(clean, radius_km=2000).orderBy("rank").collect()
    assert [(r.station, r.added, r.covered) for r in got] == expected
    assert [(r.lat, r.lon) for r in got] == [pytest.approx(homes[r.station]) for r in got]
    assert place_crews(clean.limit(0)).count() == 0


def test_crews_choose_well_among_overlapping_stations(spark):
    rng = random.Random(2)
    spots = [(rng.uniform(0, 0.08), rng.uniform(0, 0.08)) for _ in range(12)]
    rows = []
    for i in range(600):
        k = rng.randrange(12)
        lat, lon = (v + rng.gauss(0, 0.01) for v in spots[k])
        rows.append((i, "a", f"S{k:02}", lat, lon, None, None, None, False))
    got = place_crews(spark.createDataFrame(rows, SCHEMA)).orderBy("rank").collect()
    homes = {f"S{k:02}": [r[3:5] for r in rows if r[2] == f"S{k:02}"] for k in range(12)}
    reach = {s: {r[0] for r in rows if metres([sum(x) / len(p) for x in zip(*p)], r[3:5]) <= 2000} for s, p in homes.items()}
    assert [r.added for r in got] == sorted((r.added for r in got), reverse=True)
    covered = set()
    for r in got:
        assert r.added == len(reach[r.station] - covered) == max(len(x - covered) for x in reach.values())
        covered |= reach[r.station]
    for k in (1, 2, 3):
        most = max(len(set().union(*(reach[s] for s in some))) for some in itertools.combinations(reach, k))
        assert got[k - 1].covered >= 0.63 * most


def test_time_left(spark, history):
    now = T0 + dt.timedelta(minutes=5000)
    rows = [r for r in history if r[5] is not None and r[5] <= now]
    times = [(r[0], r[1], r[6] is None or r[6] > now, ((now if r[6] is None or r[6] > now else r[6]) - r[5]).total_seconds() / 3600) for r in rows]
    expected = {}
    for cause in "ab":
        known = [(t, o) for _, c, o, t in times if c == cause and 0 <= t <= 48]
        curve, height = [], 1.0
        for d in sorted({t for t, o in known if not o}):
            height *= 1 - sum(t == d and not o for t, o in known) / sum(t >= d for t, _ in known)
            curve.append((d, height))
        for i, c, o, t in times:
            if c == cause and o:
                own = ([1.0] + [s for d, s in curve if d <= t])[-1]
                until = next((d for d, s in curve if d > t and s <= own * (0.5 + 1e-9)), None)
                expected[i] = (t, None if until is None or t > 48 else until - t)
    got = {r.incident_id: (r.open_hours, r.left_hours) for r in open_incident_time_left(spark.createDataFrame(history, SCHEMA).repartition(3), now).collect()}
    assert got.keys() == expected.keys() and sum(v[1] is not None for v in got.values()) > 10
    for i, (hours, left) in expected.items():
        assert got[i][0] == pytest.approx(hours) and got[i][1] == (None if left is None else pytest.approx(left))


def test_time_left_by_hand(spark):
    # Closed after 1, 2 and 4 hours, open for 1, 3 and 50: the curve is 4/5 at 1 h, 4/5 * 2/3 at 2 h, and 0 at 4 h.
    hours = [(1, 1), (2, 2), (4, 4), (1, None), (3, None), (50, None)]
    now = T0 + dt.timedelta(hours=100)
    rows = []
    for i, (age, length) in enumerate(hours):
        start = now - dt.timedelta(hours=age if length is None else 60)
        rows.append((i, "a", None, None, None, start, length and start + dt.timedelta(hours=length), None, True))
    got = {r.incident_id: (r.open_hours, r.left_hours) for r in open_incident_time_left(spark.createDataFrame(rows, SCHEMA), now).collect()}
    assert got == {3: (1.0, 3.0), 4: (3.0, 1.0), 5: (50.0, None)}
    assert open_incident_time_left(spark.createDataFrame([], SCHEMA)).count() == 0


def test_secondary_incidents_of_a_crowded_district(spark):
    # Two million made-up pairs in one cell: they are counted in blocks where they meet, not joined as rows.
    rng = random.Random(4)
    rows = []
    for i in range(1500):
        start = T0 + dt.timedelta(seconds=rng.randrange(40_000))
        rows.append((i, "a", None, 12.9 + rng.uniform(0, 0.01), 77.6 + rng.uniform(0, 0.01), start, start + dt.timedelta(hours=2), 2.0, True))
    counts, first = {}, {}
    for b in rows:
        near = [(a[5], a[0]) for a in rows if a[5] < b[5] < a[6] and metres(a[3:5], b[3:5]) <= 500]
        if near:
            counts[b[0]], first[b[0]] = len(near), min(near)[1]
    found = secondary_incidents(spark.createDataFrame(rows, SCHEMA))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Join" in line and "later_part" in line]
    assert {r.incident_id: (r.open_nearby, r.primary_id) for r in found.collect()} == {i: (n, first[i]) for i, n in counts.items()}

"""Cleaning and profile rules on small hand-built histories."""

from __future__ import annotations

import datetime as dt

from roadpulse.operators import clean as C
from roadpulse.operators import profiles as P
from roadpulse.operators import spatial as SP
from roadpulse.operators.models import feature_rows
from roadpulse.operators.sampling import stratified_feed
from tests.builders import T0, UTC, incident, store


def _clean(spark, rows):
    return C.clean_incidents(store(spark, rows))


def test_durations_bounds_and_calendar(spark):
    rows = [incident(i, hours=h) for i, h in enumerate([-1, 0, 0.01, 48, 48.01])]
    rows.append(incident(9, start_datetime=None))
    rows.append(incident(10, start_datetime=dt.datetime(2024, 1, 7, 23, 30, tzinfo=UTC), modified_datetime=dt.datetime(2024, 1, 8, 1, 0, tzinfo=UTC)))
    out = {r["incident_id"]: r for r in _clean(spark, rows).collect()}
    assert [out[i]["duration_ok"] for i in range(5)] == [False, True, True, True, False]
    assert out[9]["duration_ok"] is False and out[9]["hour"] is None and out[9]["month"] is None
    assert (out[10]["hour"], out[10]["weekday"], out[10]["month"], out[10]["duration_hr"]) == (23, 6, "2024-01", 1.5)
    feats = {r["incident_id"]: r for r in feature_rows(_clean(spark, rows)).collect()}
    assert [feats[i]["log_duration"] is not None for i in range(5)] == [False, False, False, True, False]


def test_cause_profile_rules(spark):
    rows = [incident(i, hours=h, event_cause="x") for i, h in enumerate([1, 2, 4, 10])]
    rows += [incident(10, event_cause="y", event_type="planned"), incident(11, event_cause="y", event_type="unplanned")]
    rows += [incident(12, event_cause="z", event_type="planned"), incident(13, event_cause="z", event_type=None, start_datetime=None)]
    rows += [incident(20, event_cause="w", event_type="planned", priority="High", requires_road_closure=None)]
    prof = {r["cause"]: r for r in P.cause_profile(_clean(spark, rows)).collect()}
    assert (prof["x"]["median_duration_hr"], prof["x"]["p75_duration_hr"]) == (3.0, 5.5)
    assert (prof["y"]["median_duration_hr"], prof["y"]["p75_duration_hr"]) == (1.0, 1.5)
    assert prof["y"]["is_planned"] is False and prof["z"]["is_planned"] is False and prof["w"]["is_planned"] is True
    assert prof["w"]["pct_high_priority"] == 100.0 and prof["w"]["pct_road_closure"] == 0.0
    assert prof["x"]["label"] == "X"


def test_hour_shares_and_peaks(spark):
    rows = [
        incident(1, event_cause="a", start_datetime=T0.replace(hour=9)),
        incident(2, event_cause="a", start_datetime=T0.replace(hour=5)),
        incident(3, event_cause="a", start_datetime=None),
        incident(4, event_cause="b", start_datetime=None),
    ]
    shares = P.cause_hour_shares(_clean(spark, rows)).collect()
    a = {r["hour"]: r for r in shares if r["cause"] == "a"}
    b = {r["hour"]: r for r in shares if r["cause"] == "b"}
    assert len(a) == 24 and len(b) == 24
    assert a[5]["share"] == 0.5 and a[9]["share"] == 0.5 and sum(r["share"] for r in a.values()) == 1.0
    assert [h for h, r in a.items() if r["is_peak"]] == [5]
    assert all(r["share"] == 0.0 for r in b.values()) and [h for h, r in b.items() if r["is_peak"]] == [0]
    weekdays = [r for r in P.cause_weekday_shares(_clean(spark, rows)).collect() if r["cause"] == "b"]
    assert len(weekdays) == 7 and all(r["share"] == 0.0 for r in weekdays)


def test_corridor_zone_centroid_density(spark):
    rows = [
        incident(1, corridor="A", zone="b", latitude=10.0, longitude=0.0),
        incident(2, corridor="A", zone="a", latitude=0.0, longitude=20.0),
        incident(3, corridor="A", zone=None, latitude=float("nan"), longitude=None),
        incident(4, corridor="A", zone=None, latitude=12.0, longitude=22.0),
        incident(5, corridor="B", zone=None),
        incident(6, corridor=None),
        incident(7, corridor=""),
    ]
    prof = {r["corridor"]: r for r in P.corridor_profile(_clean(spark, rows)).collect()}
    assert prof["A"]["zone"] == "a" and prof["B"]["zone"] == "Unzoned"
    assert (prof["A"]["lat"], prof["A"]["lon"]) == (11.0, 21.0)
    assert prof["B"]["lat"] is None
    assert prof["A"]["density_norm"] == 1.0 and prof["Non-corridor"]["n"] == 2 and prof["Non-corridor"]["density_norm"] == 0.5


def test_observation_span_and_hotspots(spark):
    start, end = dt.datetime(2024, 1, 1, 23, tzinfo=UTC), dt.datetime(2024, 1, 15, 1, tzinfo=UTC)
    rows = [incident(1, start_datetime=start), incident(2, start_datetime=end)]
    span = P.observation_span(_clean(spark, rows)).collect()[0]
    assert span["days"] == 13 and span["weeks"] == round(13 / 7, 2)
    assert P.observation_span(_clean(spark, [incident(1)])).collect()[0]["weeks"] == 1.0
    rows = [incident(100 + i, corridor="R1", event_cause="c14") for i in range(14)]
    rows += [incident(200 + i, corridor="R2", event_cause="c15") for i in range(15)]
    rows += [incident(300 + i, corridor=None, event_cause="c15") for i in range(100)]
    clean = _clean(spark, rows)
    hot = P.hotspot_rates(P.corridor_pair_counts(clean), 2.0, P.cause_profile(clean)).collect()
    assert [(r["rank"], r["corridor"], r["cause"], r["n"], r["rate_per_week"]) for r in hot] == [(1, "R2", "c15", 15, 7.5)]


def test_heat_grid_cells_and_cap(spark):
    rows = [
        incident(1, latitude=12.9715, longitude=77.5),
        incident(2, latitude=12.9725, longitude=77.5),
        incident(3, latitude=12.9715, longitude=0.0),
        incident(4, latitude=1.0, longitude=2.0),
    ]
    grid = SP.heat_grid(_clean(spark, rows)).collect()
    assert [(r["rank"], r["lat"], r["lon"], r["n"]) for r in grid] == [(1, 12.972, 77.5, 2), (2, 1.0, 2.0, 1)]
    capped = SP.heat_grid(_clean(spark, rows), limit=1).collect()
    assert len(capped) == 1


def test_points_drop_blank_and_missing_latitude(spark):
    rows = [
        incident(1, junction="J1", latitude=1.0, longitude=None),
        incident(2, junction="J1", latitude=3.0, longitude=0.0),
        incident(3, junction=" ", latitude=1.0, longitude=1.0),
        incident(4, junction="J2", latitude=None, longitude=1.0),
        incident(5, police_station=" ", latitude=5.0, longitude=6.0),
    ]
    clean = _clean(spark, rows)
    junctions = SP.junction_points(clean).collect()
    assert [(r["name"], r["lat"], r["lon"], r["n"]) for r in junctions] == [("J1", 2.0, None, 2)]
    stations = SP.station_points(clean).collect()
    assert [(r["name"], r["n"]) for r in stations] == [(" ", 1)]


def test_stratified_feed_quotas(spark):
    def history(counts):
        rows, i = [], 0
        for c, n in enumerate(counts):
            for _ in range(n):
                rows.append(incident(i, event_cause=f"cause{c:02d}", address=f"{i}, Road, Town"))
                i += 1
        return _clean(spark, rows)

    for counts, expected in (([12] * 14, 14), ([15] * 5, 20), ([40 - c for c in range(30)], 24)):
        clean = history(counts)
        feed = stratified_feed(clean, P.selectable_causes(P.cause_profile(clean))).collect()
        assert len(feed) == expected
        assert len({r["incident_id"] for r in feed}) == expected
        assert all(r["address"].count(",") == 1 for r in feed)
    chosen = {r["cause"] for r in feed}
    assert chosen == {f"cause{c:02d}" for c in range(24)}

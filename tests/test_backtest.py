"""The backtest's single pass against a loop that rebuilds every profile for each week."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadpulse.operators import profiles
from roadpulse.operators.backtest import backtest_outlook, forecast_weeks
from roadpulse.operators.clean import clean_incidents
from roadpulse.operators.planning import expected_hotspots
from roadpulse.session import materialize
from roadpulse.sources.store import latest_versions
from roadpulse.sources.tables import read_table


@pytest.fixture(scope="module")
def clean(spark, sf001):
    return materialize(clean_incidents(latest_versions(read_table(spark, sf001, "raw_incidents"))))


def forecast_from_scratch(clean, monday: dt.date) -> dict:
    known = clean.where(F.col("start_ts") < F.lit(str(monday)).cast("timestamp"))
    causes = profiles.cause_profile(known)
    rates = profiles.hotspot_rates(
        profiles.corridor_pair_counts(known), profiles.weeks_of(profiles.observation_days(known)), causes
    )
    rows = expected_hotspots(rates, causes, profiles.cause_weekday_shares(known), monday).collect()
    return {(r.date, r.corridor, r.cause): r.expected for r in rows}


def test_forecasts_equal_a_loop_over_weeks(spark, clean):
    _, forecasts = forecast_weeks(clean)
    got = {}
    for r in forecasts.collect():
        got.setdefault(r.week_start, {})[(r.date, r.corridor, r.cause)] = r
    results = {r.week_start: r for r in backtest_outlook(clean).collect()}
    starts = clean.where("start_ts is not null").select(F.date_trunc("week", "start_ts").cast("date").alias("w")).distinct()
    assert sorted(results) == sorted(r.w for r in starts.collect())[1:-1]
    actual = {
        (r.date, r.corridor, r.cause): r["count"]
        for r in clean.groupBy(F.to_date("start_ts").alias("date"), "corridor", "cause").count().collect()
    }
    weeks = sorted(results)
    for monday in (weeks[0], weeks[1], weeks[len(weeks) // 2], weeks[-1]):
        expected, rows, result = forecast_from_scratch(clean, monday), got.get(monday, {}), results[monday]
        assert {k: r.expected for k, r in rows.items()} == pytest.approx(expected)
        assert all(r.actual == actual.get(k, 0) for k, r in rows.items())
        assert result.pairs * 7 == len(expected) and result.actual == sum(actual.get(k, 0) for k in expected)
        assert result.expected == pytest.approx(sum(expected.values()))
        errors = [abs(v - actual.get(k, 0)) for k, v in expected.items()]
        assert result.mae == (pytest.approx(sum(errors) / len(errors)) if errors else None)


def test_later_incidents_change_no_forecast(spark, clean):
    weeks = sorted(r.week_start for r in backtest_outlook(clean).collect())
    cut = weeks[len(weeks) // 2]
    before = clean.where(F.col("start_ts") < F.lit(str(cut + dt.timedelta(8))).cast("timestamp"))
    whole = {r.week_start: r for r in backtest_outlook(clean).collect()}
    for r in backtest_outlook(before).collect():
        assert (r.pairs, r.expected) == pytest.approx((whole[r.week_start].pairs, whole[r.week_start].expected))


def incidents(spark, rows):
    return spark.createDataFrame(rows, "start_ts timestamp, corridor string, cause string")


def test_gaps_and_weeks_without_forecast(spark):
    # Made-up incidents: a busy first week, one in the third, one in the fifth; the second and fourth have none.
    monday = dt.datetime(2024, 1, 1, 12)
    rows = [(monday + dt.timedelta(i % 7), "A", "x") for i in range(21)] + [(None, "A", "x")] * 9
    rows += [(monday + dt.timedelta(14), "B", "y"), (monday + dt.timedelta(28), "A", "x"), (monday + dt.timedelta(42), "A", "x")]
    got = {r.week_start: r for r in backtest_outlook(incidents(spark, rows)).collect()}
    assert sorted(got) == [dt.date(2024, 1, 15), dt.date(2024, 1, 29)]
    third, fifth = got[dt.date(2024, 1, 15)], got[dt.date(2024, 1, 29)]
    assert (third.pairs, third.actual, third.expected) == (1, 0, pytest.approx(7 * 21 * 0.1429))
    assert (fifth.pairs, fifth.actual, fifth.expected) == (1, 1, pytest.approx(7 * 10.5 * 0.1429))
    few = {r.week_start: r for r in backtest_outlook(incidents(spark, rows), min_n=50).collect()}
    assert all((r.pairs, r.expected, r.actual, r.mae, r.flat_mae) == (0, 0, 0, None, None) for r in few.values())
    assert backtest_outlook(incidents(spark, rows).limit(0)).count() == 0

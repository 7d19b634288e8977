"""Outlook and week planning: expected hotspots, daily picks, booked events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.text import cause_label
from roadpulse.operators.order_stats import prefix_scan
from roadpulse.operators.profiles import top_per_group
from roadpulse.operators.scoring import LinearModels, PlanningBundle, normalize_requests, plan_deployments

HIGH_BANDS = ("high", "critical")


def _dates(start_date: dt.date | str, days: int) -> Column:
    start = F.to_date(F.lit(str(start_date)))
    return F.sequence(start, F.date_add(start, days - 1))


def expected_hotspots(
    hotspots: DataFrame,
    cause_prof: DataFrame,
    weekday_shares: DataFrame,
    start_date: dt.date | str = "2024-05-06",
    days: int = 7,
) -> DataFrame:
    """Expected count and risk of each hotspot pair on each day from ``start_date``.

    expected = weekly rate x the cause's weekday share (1/7 without shares);
    risk = expected x (0.4 + 0.6 x high-priority share), 50% for an unknown cause.
    """
    per_day = hotspots.select("corridor", "cause", "rate_per_week", F.explode(_dates(start_date, days)).alias("date"))
    per_day = per_day.withColumn("weekday", F.weekday("date").cast("int"))
    shares = weekday_shares.select("cause", "weekday", F.col("share").alias("_share"))
    pct = cause_prof.select("cause", F.col("pct_high_priority").alias("_pct"))
    joined = per_day.join(shares, ["cause", "weekday"], "left").join(pct, "cause", "left")
    expected = F.col("rate_per_week") * F.coalesce(F.col("_share"), F.lit(1.0 / 7.0))
    return joined.select(
        "date",
        "weekday",
        "corridor",
        "cause",
        expected.alias("expected"),
        (expected * (F.lit(0.4) + F.lit(0.6) * F.coalesce(F.col("_pct"), F.lit(50.0)) / F.lit(100.0))).alias("risk"),
    )


def daily_outlook(expected: DataFrame, cause_prof: DataFrame, top: int = 3, min_expected: float = 0.05) -> DataFrame:
    """Per date up to ``top`` causes most at risk, each at its riskiest corridor;
    picks with expected <= ``min_expected`` are dropped after ranking."""
    best = top_per_group(expected, ["date", "cause"], [F.desc("risk"), F.asc("corridor")], 1, name="_best").drop("_best")
    picks = top_per_group(best, ["date"], [F.desc("risk"), F.asc("corridor"), F.asc("cause")], top)
    picks = picks.where(F.col("expected") > F.lit(min_expected))
    facts = cause_prof.select("cause", "label", "peak_hour", "is_planned")
    return picks.join(facts, "cause", "left").select(
        "date", "rank", "cause", "label", "corridor", "expected", "risk", "peak_hour", "is_planned"
    )


def project_outlook(
    outlook: DataFrame,
    bundle: PlanningBundle,
    models: LinearModels | None,
    start_date: dt.date | str = "2024-05-06",
    days: int = 7,
) -> DataFrame:
    """Plan every daily pick at its cause's peak hour, scale 1, no closure; dates
    without a pick keep one row with null pick and plan columns."""
    known = bundle.cause_profile.select("cause", F.lit(True).alias("_known"))
    requests = outlook.join(known, "cause", "left").select(
        F.lit(None).cast("long").alias("request_id"),
        "cause",
        "corridor",
        F.col("peak_hour").alias("hour"),
        F.lit(1.0).alias("scale"),
        F.lit(False).alias("requires_closure"),
        F.when(F.col("_known"), F.lit("ok")).otherwise(F.lit("unknown_cause")).alias("status"),
        "date",
        "rank",
        "expected",
        "risk",
    )
    planned = plan_deployments(requests, bundle, models)
    spark = outlook.sparkSession
    dates = spark.range(1).select(F.explode(_dates(start_date, days)).alias("date"))
    return dates.join(planned, "date", "left").select(
        "date",
        "rank",
        "cause",
        "corridor",
        "expected",
        "risk",
        "status",
        "band",
        "raw_score",
        "personnel",
        "duration_low_hr",
        "duration_high_hr",
        "diversion_corridor",
    )


def score_bookings(bookings: DataFrame, bundle: PlanningBundle, models: LinearModels | None) -> DataFrame:
    """Normalise and plan dated bookings with a known cause; add zone and label.

    Works on batch and streaming bookings alike (only broadcast joins)."""
    norm = normalize_requests(bookings.where(F.col("date").isNotNull()), bundle.cause_profile, keep=("date",))
    planned = plan_deployments(norm.where(F.col("status") == "ok"), bundle, models)
    return planned.select(
        "request_id",
        "date",
        "hour",
        "cause",
        cause_label(F.col("cause")).alias("label"),
        "corridor",
        "zone",
        "band",
        "raw_score",
        "personnel",
        "duration_high_hr",
    )


def without_removed(bookings: DataFrame, removals: DataFrame) -> DataFrame:
    return bookings.join(removals.select("request_id").distinct(), "request_id", "left_anti")


def plan_week(
    bookings: DataFrame, removals: DataFrame | None, bundle: PlanningBundle, models: LinearModels | None
) -> DataFrame:
    """Plan every booked event not withdrawn, numbered by date, hour (null last), id."""
    if removals is not None:
        bookings = without_removed(bookings, removals)
    scored = score_bookings(bookings, bundle, models)
    keyed = scored.withColumn("_hour_last", F.coalesce(F.col("hour"), F.lit(2**31 - 1)))
    seq = prefix_scan(keyed, [], ["date", "_hour_last", "hour", "request_id"])
    return seq.select(
        "request_id",
        F.col("_seq").cast("int").alias("seq"),
        "date",
        "hour",
        "cause",
        "label",
        "corridor",
        "zone",
        "band",
        "raw_score",
        "personnel",
    )


def compare_plans(
    bookings: DataFrame, old: PlanningBundle, new: PlanningBundle, models: LinearModels | None
) -> DataFrame:
    """Band and personnel of every dated booking as planned from two bundles, and whether they differ.

    A booking whose cause a bundle doesn't know has no band or personnel there.
    """
    out = bookings.where("date is not null").select("request_id", "date", "corridor")
    for name, bundle in (("old", old), ("new", new)):
        plan = score_bookings(bookings, bundle, models)
        out = out.join(
            plan.select("request_id", F.col("band").alias(f"{name}_band"), F.col("personnel").alias(f"{name}_personnel")), "request_id", "left"
        )
    same = F.col("old_band").eqNullSafe(F.col("new_band")) & F.col("old_personnel").eqNullSafe(F.col("new_personnel"))
    return out.select(
        "request_id", "date", "corridor", "old_band", "new_band", "old_personnel", "new_personnel", (~same).alias("changed")
    )


def week_summary(plan: DataFrame) -> DataFrame:
    """One row: events, personnel and the date with most personnel (earliest on a tie)."""
    per_date = plan.groupBy("date").agg(F.count(F.lit(1)).alias("_n"), F.sum("personnel").alias("_p"))
    return (
        per_date.agg(
            F.sum("_n").cast("long").alias("events"),
            F.sum("_p").cast("long").alias("total_personnel"),
            F.min_by("date", F.struct(-F.col("_p"), F.col("date"))).alias("busiest_date"),
        )
        .where(F.col("events") > 0)
    )


def zone_conflicts(plan: DataFrame) -> DataFrame:
    """(date, zone) groups with two or more high or critical events, labels in
    plan order (hour, null last, then request id) with duplicates kept."""
    hot = plan.where(F.col("band").isin(*HIGH_BANDS))
    order_key = F.struct(F.col("hour").isNull().alias("_nh"), F.col("hour").alias("_h"), F.col("request_id").alias("_id"), F.col("label").alias("_label"))
    return (
        hot.groupBy("date", "zone")
        .agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list(order_key)).alias("_items"))
        .where(F.col("n") >= 2)
        .select("date", "zone", "n", F.transform("_items", lambda x: x["_label"]).alias("labels"))
    )


def peak_staffing(scored: DataFrame) -> DataFrame:
    """Most personnel needed at once per zone and day, over bookings that overlap.

    Bookings start on the hour, so one that lasts 2.3 hours counts at three starts.
    Each adds its personnel when it starts and takes them away when it is over; the
    running sum per zone is a distributed prefix scan over hours, not bookings.
    Only hours at which a booking starts count; the earliest wins a tie.
    """
    start = F.unix_date("date").cast("long") * 24 + F.col("hour")
    end = start + F.greatest(F.lit(1), F.ceil("duration_high_hr"))
    people = F.col("personnel").cast("long")
    one = F.lit(1).cast("long")
    changes = F.array(
        F.struct(start.alias("at"), people.alias("people"), one.alias("running"), F.lit(True).alias("starts")),
        F.struct(end.alias("at"), (-people).alias("people"), (-one).alias("running"), F.lit(False).alias("starts")),
    )
    moments = (
        scored.where("hour between 0 and 23")
        .select("zone", F.inline(changes))
        .groupBy("zone", "at")
        .agg(F.sum("people").alias("people"), F.sum("running").alias("running"), F.max("starts").alias("starts"))
    )
    totals = prefix_scan(moments, ["zone"], ["at"], ["people", "running"]).where("starts")
    hour = (F.col("at") % 24).cast("int")
    best = F.struct(F.col("_run_people").alias("people"), (-hour).alias("before"), F.col("_run_running").alias("running"))
    return (
        totals.groupBy("zone", F.date_from_unix_date(F.floor(F.col("at") / 24).cast("int")).alias("date"))
        .agg(F.max(best).alias("_top"))
        .select(
            "zone",
            "date",
            F.col("_top.people").alias("peak_personnel"),
            (-F.col("_top.before")).alias("peak_hour"),
            F.col("_top.running").alias("running"),
        )
    )

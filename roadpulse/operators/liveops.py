"""Live operations: triage of current incidents and the forecast-accuracy loop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.features import hour_bin
from roadpulse.functions.rounding import round_half_up_int
from roadpulse.operators.order_stats import prefix_scan
from roadpulse.operators.scoring import LinearModels, linear_score

UNKNOWN_CAUSE_HOURS = 2.0
CLOSED_FACTOR = 1.25


def triage_rows(
    clean: DataFrame,
    cause_plan: DataFrame,
    models: LinearModels | None,
    as_of_hour: int | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Band, personnel and predicted hours per incident, keeping ``is_high``
    and any ``keep`` columns of the input.

    Band and personnel follow the known facts: high priority with closure is
    critical (10), high only is high (8), closure only moderate (6), else low
    (4).  Hours come from the duration model when it is present, at the given
    hour or else each incident's UTC start hour; without it, the cause median
    (x1.25 when closed), or 2 hours for a cause without a profile.
    """
    high, closed = F.col("is_high"), F.col("closure")
    band = (
        F.when(high & closed, F.lit("critical")).when(high, F.lit("high")).when(closed, F.lit("moderate")).otherwise(F.lit("low"))
    )
    personnel = F.when(high & closed, 10).when(high, 8).when(closed, 6).otherwise(4).cast("int")
    facts = cause_plan.select("cause", "is_planned", "median_duration_hr", F.lit(True).alias("_profiled"))
    r = clean.select("incident_id", "cause", "corridor", "is_high", "closure", "hour", *keep).join(
        facts, "cause", "left"
    )
    if models is not None and models.duration:
        hour = F.lit(as_of_hour).cast("int") if as_of_hour is not None else F.col("hour")
        r = r.withColumn("_hour_bin", hour_bin(hour)).withColumn(
            "_event_type",
            F.when(F.coalesce(F.col("is_planned"), F.lit(False)), F.lit("planned")).otherwise(F.lit("unplanned")),
        )
        r = linear_score(r, models, "duration", "_z", closure_col="closure")
        predicted = F.exp("_z") - 1
    else:
        predicted = F.when(
            F.col("_profiled").isNull(), F.lit(UNKNOWN_CAUSE_HOURS)
        ).otherwise(F.col("median_duration_hr") * F.when(closed, F.lit(CLOSED_FACTOR)).otherwise(F.lit(1.0)))
    return r.select(
        "incident_id", band.alias("band"), personnel.alias("personnel"), predicted.alias("predicted_hours"), "is_high", *keep
    )


def triage_live_feed(clean: DataFrame, cause_plan: DataFrame, models: LinearModels | None, as_of_hour: int | None = None) -> DataFrame:
    return triage_rows(clean, cause_plan, models, as_of_hour).drop("is_high")


def feed_totals(triaged: DataFrame) -> DataFrame:
    """One row: incidents, high-priority incidents, high-or-critical bands, personnel."""
    return triaged.agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count_if("is_high").alias("high_priority"),
        F.count_if(F.col("band").isin("high", "critical")).alias("high_or_critical"),
        F.coalesce(F.sum("personnel"), F.lit(0)).cast("long").alias("total_personnel"),
    )


def counted_outcomes(outcomes: DataFrame) -> DataFrame:
    """Outcomes that count: a known incident id and a positive, non-NaN actual."""
    a = F.col("actual_hours")
    return outcomes.where(F.col("incident_id").isNotNull() & a.isNotNull() & ~F.isnan(a) & (a > 0))


def relative_error(predicted, actual):
    return F.when(predicted > 0, F.abs(predicted - actual) / F.greatest(predicted, actual)).otherwise(F.lit(1.0))


def outcome_errors(outcomes: DataFrame, predictions: DataFrame) -> DataFrame:
    """Relative error of each counted outcome against its incident's prediction."""
    preds = predictions.select("incident_id", "predicted_hours")
    joined = counted_outcomes(outcomes).join(preds, "incident_id", "left")
    err = relative_error(F.col("predicted_hours"), F.col("actual_hours"))
    return joined.select(
        "outcome_id",
        "session_id",
        "incident_id",
        "predicted_hours",
        "actual_hours",
        err.alias("error"),
        round_half_up_int(F.lit(100.0) - F.lit(100.0) * err).alias("match_pct"),
    )


def accuracy_of(mean_error) -> F.Column:
    return F.greatest(F.lit(0), round_half_up_int(F.lit(100.0) * (F.lit(1.0) - mean_error)))


def signal_of(accuracy) -> F.Column:
    return F.when(accuracy >= 70, F.lit("green")).when(accuracy >= 40, F.lit("amber")).otherwise(F.lit("red"))


def track_forecast_accuracy(errors: DataFrame) -> DataFrame:
    """Running accuracy per session after each outcome, in outcome_id order.

    The running mean is a distributed prefix scan, so one busy session is
    spread over many tasks instead of being sorted in one."""
    scanned = prefix_scan(errors.select("session_id", "outcome_id", "error"), ["session_id"], ["outcome_id"], ["error"])
    acc = accuracy_of(F.col("_run_error") / F.col("_seq"))
    return scanned.select(
        "session_id", "outcome_id", F.col("_seq").cast("int").alias("seq"), acc.alias("accuracy"), signal_of(acc).alias("signal")
    )

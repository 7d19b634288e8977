"""Learn durations from what crews report, and test the result on later reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.rounding import round_half_even
from roadpulse.operators import models as M
from roadpulse.operators.liveops import counted_outcomes
from roadpulse.operators.order_stats import kth_smallest
from roadpulse.operators.scoring import linear_score, load_models
from roadpulse.session import materialize


def outcome_reports(outcomes: DataFrame, features: DataFrame) -> DataFrame:
    """Each incident's last counted report with the incident's features, if it lies in the trainable range."""
    last = (
        counted_outcomes(outcomes)
        .groupBy("incident_id")
        .agg(F.max(F.struct("outcome_id", "actual_hours")).alias("_last"))
        .select("incident_id", "_last.*")
    )
    known = features.select("incident_id", "cause", "corridor", "hour_bin", "event_type", "closure")
    return last.join(known, "incident_id").where(F.col("actual_hours").between(M.MIN_TRAIN_HOURS, M.MAX_HOURS))


def split_latest(reports: DataFrame, one_in: int = 5) -> DataFrame:
    """Add ``is_test``: the last of every ``one_in`` reports, counted over all, in ``outcome_id`` order."""
    first, n = reports.agg(F.min("outcome_id"), F.count(F.lit(1))).first()
    if n < one_in:
        return reports.withColumn("is_test", F.lit(False))
    target = reports.sparkSession.createDataFrame([(0, n - n // one_in)], "_t int, _k bigint")
    keyed = reports.select((F.col("outcome_id") - first).alias("_key"))
    cut = kth_smallest(keyed, [], "_key", target).first()["_value"]
    return reports.withColumn("is_test", F.col("outcome_id") - first > cut)


def relearn_durations(reports: DataFrame, published: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Refit the duration model on earlier reports; return its weights and both models' errors on later ones.

    The weights have the layout of ``published`` (model, feature, category, value) and its
    five decimals; the errors, one row per model, are those of the unrounded fit.  Without
    reports there are no new weights, and without later ones no errors.
    """
    spark = reports.sparkSession
    rows = materialize(split_latest(materialize(reports, "reports")).withColumn("log_duration", F.log1p("actual_hours")), "reports")
    test, train = rows.where("is_test"), rows.where("not is_test")
    layout = "model string, feature string, category string, value double"
    fitted = [] if train.isEmpty() else [("duration", f, c, w) for f, c, w in M.fit_duration(train).coefficient_rows()]
    weights = {"published": published, "relearned": spark.createDataFrame(fitted, layout)}
    scored = test.withColumns({"_hour_bin": F.col("hour_bin"), "_event_type": F.col("event_type"), "_closed": F.col("closure") == 1})
    for name, table in weights.items():
        scored = linear_score(scored, load_models(table), "duration", f"_{name}", closure_col="_closed")
    sizes = [F.avg(F.abs(F.exp(f"_{name}") - 1 - F.col("actual_hours"))).alias(name) for name in weights]
    found = scored.agg(F.count(F.lit(1)).alias("n"), *sizes).first()
    errors = spark.createDataFrame([(name, found["n"], found[name]) for name in weights], "model string, n_test bigint, mae_hours double")
    return weights["relearned"].withColumn("value", round_half_even(F.col("value"), 5)), errors

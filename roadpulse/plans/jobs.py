"""Runnable jobs over a folder of input tables, one function per query.

Each function takes a ``SparkSession`` and the folder holding the Parquet
tables (``raw_incidents.parquet``, ``model_weights.parquet`` and so on) and
returns the query's result as a DataFrame.  Jobs that persist tables return the
rows read back from what they wrote.  They write to the folder given as an
argument, so that later runs can go on from it, or else to a fresh run folder
under the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.rounding import round_half_even, round_half_even_py
from roadpulse.operators import (
    arrivals,
    audit,
    backtest,
    calibration,
    clean,
    crews,
    learning,
    liveops,
    planning,
    profiles,
    routing,
    scoring,
    secondary,
    spatial,
    survival,
)
from roadpulse.operators import models as M
from roadpulse.operators.clean import CLEAN_COLUMNS
from roadpulse.plans import bundle as B
from roadpulse.plans import training as TR
from roadpulse.plans.history import IncidentHistory, keep, published_models
from roadpulse.session import run_folder
from roadpulse.sources import export as export_src
from roadpulse.sources.store import LINE_COLUMNS, STORE_COLUMNS, apply_deliveries, latest_versions, merge_export
from roadpulse.sources.tables import read_table

OUTLOOK_START = dt.date(2024, 5, 6)
OUTLOOK_DAYS = 7


def _history(spark: SparkSession, folder: str) -> IncidentHistory:
    return IncidentHistory.from_folder(spark, folder)


def _models(spark: SparkSession, folder: str, with_models: bool = True):
    return published_models(spark, folder) if with_models else None


def _write(result: DataFrame, path: str) -> DataFrame:
    """Write a job's result, replacing an earlier one, and read it back."""
    result.write.mode("overwrite").parquet(path)
    return result.sparkSession.read.parquet(path)


# ---------------------------------------------------------------- sources


def ingest_incident_export(spark: SparkSession, folder: str) -> DataFrame:
    """Type and validate the text export; write accepted and quarantined lines."""
    return _write_export(read_table(spark, folder, "incident_export"), run_folder(spark, "incident_export"))


def _write_export(lines: DataFrame, out: str) -> DataFrame:
    accepted, quarantined = export_src.ingest_incident_export(lines)
    _write(quarantined, f"{out}/quarantine")
    return _write(accepted, f"{out}/incidents")


def ingest_incident_csv(spark: SparkSession, path: str, out_dir: str | None = None, multiline: bool = False) -> DataFrame:
    """Type and validate CSV files as the control room exports them; write accepted and quarantined lines."""
    return _write_export(export_src.read_incident_csv(spark, path, multiline), out_dir or run_folder(spark, "incident_csv"))


def upsert_incident_store(spark: SparkSession, folder: str, store_dir: str | None = None) -> DataFrame:
    """Merge the delivery batches that the store in ``store_dir`` lacks into it
    (latest version per incident)."""
    deliveries = read_table(spark, folder, "raw_incidents")
    return apply_deliveries(deliveries, store_dir or run_folder(spark, "incident_store")).select(*STORE_COLUMNS)


def merge_export_into_store(spark: SparkSession, folder: str, store_dir: str | None = None) -> DataFrame:
    """Bring the store in ``store_dir`` up to date with the deliveries, then merge the text
    export into it; unusable lines are quarantined beside the new version."""
    store_dir = store_dir or run_folder(spark, "incident_store")
    apply_deliveries(read_table(spark, folder, "raw_incidents"), store_dir)
    lines, quarantined = export_src.ingest_incident_export(read_table(spark, folder, "incident_export"))
    return merge_export(lines, quarantined, store_dir).select(*STORE_COLUMNS, *LINE_COLUMNS, "action")


def batch_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """New, changed and repeated incidents per delivery batch."""
    return arrivals.batch_arrival_report(read_table(spark, folder, "raw_incidents"))


def clean_incidents(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The clean incident table, written to ``out_dir`` for reuse by profiles and training."""
    cleaned = clean.clean_incidents(latest_versions(read_table(spark, folder, "raw_incidents")))
    out = out_dir or run_folder(spark, "clean_incidents")
    cleaned.select(*CLEAN_COLUMNS).write.parquet(out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- profiles


def cause_labels(spark: SparkSession, folder: str) -> DataFrame:
    return _history(spark, folder).cause_labels


def headline_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.headline_kpis(_history(spark, folder).clean)


def cause_profile(spark: SparkSession, folder: str) -> DataFrame:
    return _history(spark, folder).cause_profile


def cause_hour_shares(spark: SparkSession, folder: str) -> DataFrame:
    return _history(spark, folder).hour_shares


def cause_weekday_shares(spark: SparkSession, folder: str) -> DataFrame:
    return _history(spark, folder).weekday_shares


def corridor_profile(spark: SparkSession, folder: str) -> DataFrame:
    return _history(spark, folder).corridor_profile


def corridor_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _history(spark, folder).pair_counts


def corridor_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each road's own daily pattern, for staffing by corridor and hour."""
    return profiles.corridor_hour_profile(_history(spark, folder).clean)


def zone_corridors(spark: SparkSession, folder: str) -> DataFrame:
    return _history(spark, folder).zone_corridors


def observation_span(spark: SparkSession, folder: str) -> DataFrame:
    return _history(spark, folder).observation_span


def hotspot_rates(spark: SparkSession, folder: str) -> DataFrame:
    return _history(spark, folder).hotspot_rates


def heat_grid(spark: SparkSession, folder: str) -> DataFrame:
    return _history(spark, folder).heat_grid


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.monthly_trend(_history(spark, folder).clean)


def hour_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.hour_histogram(_history(spark, folder).clean)


def selectable_causes(spark: SparkSession, folder: str) -> DataFrame:
    return _history(spark, folder).selectable_causes


def corridor_top_causes(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.corridor_top_causes(_history(spark, folder).pair_counts)


def junction_points(spark: SparkSession, folder: str) -> DataFrame:
    return _history(spark, folder).junction_points


def station_points(spark: SparkSession, folder: str) -> DataFrame:
    return _history(spark, folder).station_points


def top_corridors(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.top_corridors(_history(spark, folder).clean)


def top_causes(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.top_causes(_history(spark, folder).clean)


def heat_cause_totals(spark: SparkSession, folder: str) -> DataFrame:
    return spatial.heat_cause_totals(_history(spark, folder).heat_grid)


def corridor_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.corridor_ranking(_history(spark, folder).corridor_profile)


def corridor_heat(spark: SparkSession, folder: str, corridor: str | None = None) -> DataFrame:
    history = _history(spark, folder)
    return spatial.corridor_heat(history.heat_grid, history.corridor_profile, corridor)


def approx_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.approx_duration_quantiles(_history(spark, folder).clean)


def stratified_feed(spark: SparkSession, folder: str, bundle_dir: str | None = None) -> DataFrame:
    """Draw the demonstration feed and write it into the bundle."""
    bundle_dir = bundle_dir or run_folder(spark, "bundle")
    B.publish({"feed": _history(spark, folder).feed}, bundle_dir, "feed")
    return B.read_part(spark, bundle_dir, "feed")["feed"]


def leakage_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audit.leakage_audit(_history(spark, folder).features)


# ---------------------------------------------------------------- bundle jobs


def _write_profiles(history: IncidentHistory, bundle_dir: str) -> DataFrame:
    B.publish({"clean_incidents": history.clean.select(*CLEAN_COLUMNS)}, bundle_dir, "history")
    counts = B.write_profiles(history.profile_tables(), bundle_dir)
    B.export_summary_json(history.spark, bundle_dir, f"{bundle_dir}/_summary_json")
    return counts


def build_profile_bundle(spark: SparkSession, folder: str, bundle_dir: str | None = None) -> DataFrame:
    """Clean the history, write the clean table, every profile table and the
    summary document; model tables are left as they are."""
    return _write_profiles(_history(spark, folder), bundle_dir or run_folder(spark, "bundle"))


def _published_model_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    weights = read_table(spark, folder, "model_weights")
    models = scoring.load_models(weights)
    features = _history(spark, folder).features
    trained = {"closure": features.count(), "duration": M.duration_rows(features).count()}
    table = B.models_table(spark, models.closure, models.duration, trained)
    coefficients = weights.select("model", "feature", "category", F.col("value").alias("weight"))
    return table, coefficients


def export_bundle_json(spark: SparkSession, folder: str, bundle_dir: str | None = None) -> DataFrame:
    """Build the profile bundle, attach the published models, and export both as one
    document, which replaces the bundle's previous one."""
    bundle_dir = bundle_dir or run_folder(spark, "bundle")
    build_profile_bundle(spark, folder, bundle_dir)
    models, coefficients = _published_model_tables(spark, folder)
    B.attach_models(bundle_dir, models, coefficients)
    return B.export_bundle_json(spark, bundle_dir, f"{bundle_dir}/_bundle_json")


def export_summary_json(spark: SparkSession, folder: str, bundle_dir: str | None = None) -> DataFrame:
    """Build the profile bundle with its summary document, which replaces the previous one."""
    bundle_dir = bundle_dir or run_folder(spark, "bundle")
    build_profile_bundle(spark, folder, bundle_dir)
    return spark.read.text(f"{bundle_dir}/_summary_json").select(F.col("value").alias("document"))


def _write_training(spark: SparkSession, result: TR.TrainingResult, bundle_dir: str) -> DataFrame:
    coefficients = spark.createDataFrame(
        result.coefficient_rows(), "model string, feature string, category string, weight double"
    )
    decimals = F.when(F.col("feature") == "residual_std", round_half_even(F.col("weight"), 4)).otherwise(round_half_even(F.col("weight"), 5))
    coefficients = coefficients.select("model", "feature", "category", decimals.alias("weight"))
    closure = {"intercept": round_half_even_py(result.closure.intercept, 5)}
    duration = {
        "intercept": round_half_even_py(result.duration.intercept, 5),
        "closure": round_half_even_py(result.duration.closure_weight, 5),
        "residual_std": round_half_even_py(result.residual_std, 4),
    }
    trained = {"closure": result.closure.trained_on_n, "duration": result.duration.trained_on_n}
    models = B.models_table(spark, closure, duration, trained)
    return B.attach_models(bundle_dir, models, coefficients, result.report, result.importances)


def train_validate_models(
    spark: SparkSession, folder: str, trees: int = M.FOREST_TREES, bundle_dir: str | None = None
) -> DataFrame:
    """Train, validate and compare both models, refit on all rows, write the
    coefficient, metric and importance tables; return the validation report."""
    bundle_dir = bundle_dir or run_folder(spark, "models")
    _write_training(spark, TR.train_validate(_history(spark, folder).features, trees=trees), bundle_dir)
    return B.read_part(spark, bundle_dir, "models")["metrics"]


def attach_models_to_bundle(
    spark: SparkSession, folder: str, trees: int = M.FOREST_TREES, bundle_dir: str | None = None
) -> DataFrame:
    """Add refitted models to the bundle in ``bundle_dir``, leaving its profiles as
    they are; without one, build the profiles first, from the same clean history."""
    history = _history(spark, folder)
    if bundle_dir is None:
        bundle_dir = run_folder(spark, "bundle")
        _write_profiles(history, bundle_dir)
    return _write_training(spark, TR.train_validate(history.features, trees=trees), bundle_dir)


# ---------------------------------------------------------------- models


def model_features(spark: SparkSession, folder: str) -> DataFrame:
    f = _history(spark, folder).features
    return f.select("incident_id", "cause", "corridor", "hour_bin", "event_type", "closure", "log_duration")


def feature_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return M.feature_vocabulary(_history(spark, folder).features)


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    return M.holdout_split(_history(spark, folder).features)


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    return M.class_weights(_history(spark, folder).features)


def _write_fit(coefficients: DataFrame, model: str, trained_on_n: int, model_dir: str | None) -> DataFrame:
    """Write a model's coefficients and the number of rows it was trained on."""
    spark = coefficients.sparkSession
    out = model_dir or run_folder(spark, f"{model}_model")
    trained_on = spark.createDataFrame([(model, trained_on_n)], "model string, trained_on_n bigint")
    trained_on.write.mode("overwrite").parquet(f"{out}/trained_on")
    return _write(coefficients, f"{out}/coefficients")


def fit_closure_model(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    table, fitted = TR.fit_closure_model(_history(spark, folder).features)
    return _write_fit(table, "closure", fitted.trained_on_n, model_dir)


def cross_validate_closure(spark: SparkSession, folder: str) -> DataFrame:
    table, _ = TR.cross_validate_closure(_history(spark, folder).features)
    return table


def majority_baseline(spark: SparkSession, folder: str) -> DataFrame:
    table, _ = TR.majority_baseline(_history(spark, folder).features)
    return table


def forest_closure_benchmark(spark: SparkSession, folder: str, trees: int = M.FOREST_TREES) -> DataFrame:
    table, _ = TR.forest_closure_benchmark(_history(spark, folder).features, trees)
    return table


def fit_duration_model(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    table, fitted, _ = TR.fit_duration_model(_history(spark, folder).features)
    return _write_fit(table, "duration", fitted.trained_on_n, model_dir)


def cross_validate_duration(spark: SparkSession, folder: str) -> DataFrame:
    table, _ = TR.cross_validate_duration(_history(spark, folder).features)
    return table


def median_baseline(spark: SparkSession, folder: str) -> DataFrame:
    table, _ = TR.median_baseline(_history(spark, folder).features)
    return table


def forest_duration_benchmark(spark: SparkSession, folder: str, trees: int = M.FOREST_TREES) -> DataFrame:
    table, _ = TR.forest_duration_benchmark(_history(spark, folder).features, trees)
    return table


def grouped_importance(spark: SparkSession, folder: str, trees: int = M.FOREST_TREES) -> DataFrame:
    return TR.grouped_importance(_history(spark, folder).features, trees)


def evaluate_closure_model(spark: SparkSession, folder: str) -> DataFrame:
    return M.evaluate_closure(_history(spark, folder).features, published_models(spark, folder))


def evaluate_duration_model(spark: SparkSession, folder: str) -> DataFrame:
    return M.evaluate_duration(_history(spark, folder).features, published_models(spark, folder))


# ---------------------------------------------------------------- scoring


def _planning(
    spark: SparkSession, folder: str, bundle_dir: str | None = None, with_models: bool = True
) -> tuple[scoring.PlanningBundle, scoring.LinearModels | None]:
    """What plans are scored with: the stored bundle in ``bundle_dir`` when given,
    without going back to incidents, else profiles of the folder's history.  A
    bundle without models is used with the published ones."""
    if bundle_dir is None:
        return _history(spark, folder).planning, _models(spark, folder, with_models)
    tables = B.load_bundle(spark, bundle_dir)
    stored = B.bundle_models(tables) if with_models else None
    return B.planning_bundle(tables), stored or _models(spark, folder, with_models)


def _normalized(
    spark: SparkSession, folder: str, profiled: IncidentHistory | scoring.PlanningBundle
) -> DataFrame:
    return scoring.normalize_requests(read_table(spark, folder, "raw_requests"), profiled.cause_profile)


def normalize_requests(spark: SparkSession, folder: str) -> DataFrame:
    return _normalized(spark, folder, _history(spark, folder))


def predict_requests(spark: SparkSession, folder: str) -> DataFrame:
    history = _history(spark, folder)
    return scoring.predict_requests(_normalized(spark, folder, history), history.cause_plan, published_models(spark, folder))


def request_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Faulty forecast requests per submission day, to watch the request feed."""
    history = _history(spark, folder)
    requests = read_table(spark, folder, "raw_requests")
    return scoring.request_quality(requests, history.cause_profile, history.corridor_profile)


def calibrate_closure_risk(spark: SparkSession, folder: str) -> DataFrame:
    """The closure rate that history supports for each request's closure score."""
    history, models = _history(spark, folder), published_models(spark, folder)
    predicted = scoring.predict_requests(_normalized(spark, folder, history), history.cause_plan, models)
    return calibration.calibrate_closures(predicted, *calibration.closure_rates(history.features, models))


def closure_support(spark: SparkSession, folder: str) -> DataFrame:
    history = _history(spark, folder)
    predicted = scoring.predict_requests(
        _normalized(spark, folder, history),
        history.cause_plan,
        published_models(spark, folder),
        keep=("cause", "corridor", "requires_closure"),
    )
    return scoring.closure_support(predicted, history.pair_counts)


def explain_deployments(spark: SparkSession, folder: str, bundle_dir: str | None = None) -> DataFrame:
    """Why each request got its severity: the score's factors and the band's advice."""
    bundle, models = _planning(spark, folder, bundle_dir)
    return scoring.explain_plans(scoring.plan_deployments(_normalized(spark, folder, bundle), bundle, models))


def plan_deployments(
    spark: SparkSession, folder: str, with_models: bool = True, bundle_dir: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Flagship: a deployment plan for every forecast request, written to ``out_dir``."""
    bundle, models = _planning(spark, folder, bundle_dir, with_models)
    plan = scoring.plan_deployments(_normalized(spark, folder, bundle), bundle, models)
    return _write(plan.select("request_id", *scoring.PLAN_COLUMNS), out_dir or run_folder(spark, "deployment_plans"))


def staging_points(spark: SparkSession, folder: str) -> DataFrame:
    h = _history(spark, folder)
    return scoring.staging_points(h.corridor_profile, h.junction_points, h.station_points)


def diversions(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.diversions(_history(spark, folder).corridor_profile)


# ---------------------------------------------------------------- outlook and week


def expected_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    h = _history(spark, folder)
    return planning.expected_hotspots(h.hotspot_rates, h.cause_profile, h.weekday_shares, OUTLOOK_START, OUTLOOK_DAYS)


def _outlook(h: IncidentHistory) -> DataFrame:
    expected = planning.expected_hotspots(h.hotspot_rates, h.cause_profile, h.weekday_shares, OUTLOOK_START, OUTLOOK_DAYS)
    return planning.daily_outlook(expected, h.cause_profile)


def daily_outlook(spark: SparkSession, folder: str) -> DataFrame:
    return _outlook(_history(spark, folder))


def project_outlook(spark: SparkSession, folder: str, with_models: bool = True, out_dir: str | None = None) -> DataFrame:
    """The coming week's daily picks with a plan for each, written to ``out_dir``."""
    h = _history(spark, folder)
    result = planning.project_outlook(_outlook(h), h.planning, _models(spark, folder, with_models), OUTLOOK_START, OUTLOOK_DAYS)
    return _write(result, out_dir or run_folder(spark, "outlook"))


def plan_week(
    spark: SparkSession, folder: str, with_models: bool = True, bundle_dir: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Plan every booked event that was not withdrawn, and write the plan to ``out_dir``."""
    bundle, models = _planning(spark, folder, bundle_dir, with_models)
    bookings = read_table(spark, folder, "planned_events")
    removals = read_table(spark, folder, "planned_removals")
    plan = planning.plan_week(bookings, removals, bundle, models)
    return _write(plan, out_dir or run_folder(spark, "week_plan"))


def _week_plan(spark: SparkSession, folder: str, plan_dir: str | None) -> DataFrame:
    return spark.read.parquet(plan_dir) if plan_dir else plan_week(spark, folder)


def week_summary(spark: SparkSession, folder: str, plan_dir: str | None = None) -> DataFrame:
    """Totals of the week plan stored in ``plan_dir``, or of a new one."""
    return planning.week_summary(_week_plan(spark, folder, plan_dir))


def zone_conflicts(spark: SparkSession, folder: str, plan_dir: str | None = None) -> DataFrame:
    """Dates and zones with several urgent events in the week plan stored in ``plan_dir``, or in a new one."""
    return planning.zone_conflicts(_week_plan(spark, folder, plan_dir))


def backtest_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly outlook tested on every past week."""
    return backtest.backtest_outlook(_history(spark, folder).clean)


def replan_after_refresh(
    spark: SparkSession, folder: str, store_dir: str | None = None, bundle_dir: str | None = None
) -> DataFrame:
    """Take the text export into the incident store, publish new profiles, and show which
    booked events they plan differently.

    The profiles that ``bundle_dir`` holds count as the old ones; without any, those of the
    store before the export are published first.  Both versions stay in the bundle.
    """
    store_dir, bundle_dir = store_dir or run_folder(spark, "incident_store"), bundle_dir or run_folder(spark, "bundle")
    if not B.versions(spark, bundle_dir):
        _write_profiles(IncidentHistory.from_store(spark, upsert_incident_store(spark, folder, store_dir)), bundle_dir)
    before = B.versions(spark, bundle_dir)[-1]
    merged = merge_export_into_store(spark, folder, store_dir)
    _write_profiles(IncidentHistory.from_store(spark, merged.select(*STORE_COLUMNS)), bundle_dir)
    old, new = (B.planning_bundle(B.load_bundle(spark, bundle_dir, v)) for v in (before, None))
    bookings = planning.without_removed(read_table(spark, folder, "planned_events"), read_table(spark, folder, "planned_removals"))
    return planning.compare_plans(bookings, old, new, published_models(spark, folder))


def closure_detours(spark: SparkSession, folder: str) -> DataFrame:
    """The shortest way round every stretch of every corridor when that corridor is closed."""
    return routing.closure_detours(read_table(spark, folder, "road_links"))


def peak_staffing(spark: SparkSession, folder: str, bundle_dir: str | None = None) -> DataFrame:
    """Most personnel that booked events of a zone need at once, per day."""
    bundle, models = _planning(spark, folder, bundle_dir)
    bookings = read_table(spark, folder, "planned_events")
    standing = planning.without_removed(bookings, read_table(spark, folder, "planned_removals"))
    return planning.peak_staffing(planning.score_bookings(standing, bundle, models))


# ---------------------------------------------------------------- live operations


def crew_placement(spark: SparkSession, folder: str) -> DataFrame:
    """Stations in the order in which crews there bring the most incidents within reach."""
    return crews.place_crews(_history(spark, folder).clean)


def secondary_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents that began near one that was still open."""
    return secondary.secondary_incidents(_history(spark, folder).clean)


def open_incident_time_left(spark: SparkSession, folder: str, as_of: dt.datetime | None = None) -> DataFrame:
    """How much longer every open incident will probably last."""
    return survival.open_incident_time_left(_history(spark, folder).clean, as_of)


def _triage(spark: SparkSession, folder: str, h: IncidentHistory, as_of_hour: int | None = None) -> DataFrame:
    return liveops.triage_rows(h.clean, h.cause_plan, published_models(spark, folder), as_of_hour)


def triage_live_feed(
    spark: SparkSession, folder: str, as_of_hour: int | None = None, predictions_dir: str | None = None
) -> DataFrame:
    """Triage every current incident and write the prediction table."""
    h = _history(spark, folder)
    out = predictions_dir or run_folder(spark, "triage")
    _triage(spark, folder, h, as_of_hour).drop("is_high").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def feed_totals(spark: SparkSession, folder: str) -> DataFrame:
    h = _history(spark, folder)
    return liveops.feed_totals(_triage(spark, folder, h))


def _predictions(spark: SparkSession, folder: str, predictions_dir: str | None) -> DataFrame:
    """The prediction table that triage wrote, or a new one."""
    if predictions_dir is not None:
        return spark.read.parquet(predictions_dir)
    h = _history(spark, folder)
    return keep(_triage(spark, folder, h).select("incident_id", "predicted_hours"))


def outcome_errors(spark: SparkSession, folder: str, predictions_dir: str | None = None) -> DataFrame:
    return liveops.outcome_errors(read_table(spark, folder, "outcomes"), _predictions(spark, folder, predictions_dir))


def track_forecast_accuracy(spark: SparkSession, folder: str, predictions_dir: str | None = None) -> DataFrame:
    return liveops.track_forecast_accuracy(outcome_errors(spark, folder, predictions_dir))


def relearn_from_outcomes(spark: SparkSession, folder: str, bundle_dir: str | None = None) -> DataFrame:
    """Refit the duration model on reported outcomes and test it and the published one on later ones.

    Both sets of weights go into the bundle as candidates; the models in use stay as they are.
    """
    reports = learning.outcome_reports(read_table(spark, folder, "outcomes"), _history(spark, folder).features)
    published = read_table(spark, folder, "model_weights")
    relearned, errors = learning.relearn_durations(reports, published)
    both = published.where("model = 'duration'").select(F.lit("published").alias("source"), *published.columns[1:]).unionByName(
        relearned.select(F.lit("relearned").alias("source"), *published.columns[1:])
    )
    B.publish({"coefficients": both, "errors": errors}, bundle_dir or run_folder(spark, "models"), "candidates")
    return errors

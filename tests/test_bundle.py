"""The profile bundle round trips through Parquet and JSON, and scores the same."""

from __future__ import annotations

import json
import os

from roadpulse.plans import bundle as B
from roadpulse.plans import jobs
from roadpulse.plans.history import IncidentHistory, published_models
from roadpulse.operators import scoring
from roadpulse.sources.tables import read_table


def test_bundle_round_trips_and_scores_alike(spark, sf0001, scratch):
    bundle_dir = os.path.join(scratch, "bundle")
    counts = {r["table_name"]: r["rows"] for r in jobs.build_profile_bundle(spark, sf0001, bundle_dir).collect()}
    assert set(counts) == set(B.PROFILE_TABLES) and counts["kpis"] == 1 and counts["hour_histogram"] == 24
    models, coefficients = jobs._published_model_tables(spark, sf0001)
    B.attach_models(bundle_dir, models, coefficients)
    tables = B.load_bundle(spark, bundle_dir)
    assert set(tables) == set(B.PROFILE_TABLES) | {"models", "coefficients"}

    document = B.export_bundle_json(spark, bundle_dir).collect()[0]["document"]
    parsed = json.loads(document)
    assert set(parsed) == set(tables) | {"generated"}
    assert [row["rank"] for row in parsed["heat_grid"]] == list(range(1, len(parsed["heat_grid"]) + 1))
    assert all("median_resolution_hr" in row for row in parsed["kpis"])

    docs = spark.createDataFrame([(document,)], "document string")
    back = B.tables_from_json(docs, {name: df.schema for name, df in tables.items()})
    for name, df in tables.items():
        assert back[name].exceptAll(df).count() == 0 and df.exceptAll(back[name]).count() == 0, name

    requests = scoring.normalize_requests(read_table(spark, sf0001, "raw_requests"), tables["cause_profile"])
    from_bundle = scoring.plan_deployments(requests, B.planning_bundle(tables), B.bundle_models(tables))
    history = IncidentHistory.from_folder(spark, sf0001)
    direct = scoring.plan_deployments(requests, history.planning, published_models(spark, sf0001))
    cols = ["request_id", *scoring.PLAN_COLUMNS]
    assert from_bundle.select(cols).exceptAll(direct.select(cols)).count() == 0


def test_summary_document_keys(spark, sf0001):
    document = json.loads(jobs.export_summary_json(spark, sf0001).collect()[0]["document"])
    assert set(document) == {"kpis", "monthly_trend", "hour_histogram", "top_corridors", "top_causes", "cause_profile"}
    assert isinstance(document["kpis"], dict) and "shares" not in json.dumps(document)
    assert [r["hour"] for r in document["hour_histogram"]] == list(range(24))

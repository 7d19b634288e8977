"""The profile bundle on disk: tidy Parquet tables plus JSON documents.

Tables that belong together are replaced together: each part of a bundle (profiles,
models, feed) is a series of ``version=<n>`` folders, and a version counts once its list
of contents is written.  Readers take the newest whole version, so they never see a mix
of old and new tables, and plans made from an earlier version can still be compared.
One writer at a time may publish a part.  The JSON exports are built
by Spark from the stored tables (each table becomes one sorted array) and
written as a single text document.  ``load_bundle`` and ``tables_from_json``
read either form back, and ``planning_bundle`` and ``bundle_models`` turn the
tables into what scoring needs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from roadpulse.functions.features import HOUR_BINS
from roadpulse.operators.scoring import (
    LinearModels,
    PlanningBundle,
    cause_plan_table,
    corridor_plan_table,
    load_models,
)
from roadpulse.sources.tables import folder_numbers

PROFILE_TABLES = [
    "kpis",
    "cause_profile",
    "cause_labels",
    "cause_hour_shares",
    "cause_weekday_shares",
    "corridor_profile",
    "pair_counts",
    "zone_corridors",
    "observation_span",
    "hotspot_rates",
    "junction_points",
    "station_points",
    "heat_grid",
    "monthly_trend",
    "hour_histogram",
    "top_corridors",
    "top_causes",
    "selectable_causes",
    "feed",
]
MODEL_TABLES = ["models", "coefficients", "metrics", "importances"]
#: What a bundle consists of; a table of a later part stands in for one of an earlier part.
PARTS = ("profiles", "models", "feed")

# Order of each table's rows in exported arrays: rank where a table has one, else its key.
EXPORT_ORDER = {
    "kpis": [],
    "cause_profile": ["cause"],
    "cause_labels": ["cause"],
    "cause_hour_shares": ["cause", "hour"],
    "cause_weekday_shares": ["cause", "weekday"],
    "corridor_profile": ["corridor"],
    "pair_counts": ["corridor", "cause"],
    "zone_corridors": ["zone"],
    "observation_span": [],
    "hotspot_rates": ["rank"],
    "junction_points": ["corridor", "rank"],
    "station_points": ["corridor", "rank"],
    "heat_grid": ["rank"],
    "monthly_trend": ["rank"],
    "hour_histogram": ["hour"],
    "top_corridors": ["rank"],
    "top_causes": ["rank"],
    "selectable_causes": ["rank"],
    "feed": ["incident_id"],
    "models": ["model"],
    "coefficients": ["model", "feature", "category"],
    "metrics": ["model", "metric"],
    "importances": ["model", "rank"],
}
SUMMARY_TABLES = ["monthly_trend", "hour_histogram", "top_corridors", "top_causes", "cause_profile"]
JSON_OPTIONS = {"ignoreNullFields": "false"}


def versions(spark: SparkSession, bundle_dir: str, part: str = "profiles") -> list[int]:
    """Numbers of the whole versions of a part, ascending."""
    return folder_numbers(spark, f"{bundle_dir.rstrip('/')}/{part}", "version", "contents/_SUCCESS")


def publish(tables: dict[str, DataFrame], bundle_dir: str, part: str) -> DataFrame:
    """Write a new version of a part; return its contents (table_name, rows).

    Earlier versions stay as they are, and so does the current one if the run stops midway.
    """
    spark = next(iter(tables.values())).sparkSession
    folder = f"{bundle_dir.rstrip('/')}/{part}"
    target = f"{folder}/version={max(folder_numbers(spark, folder, 'version'), default=0) + 1}"
    counts = []
    for name, table in tables.items():
        table.write.parquet(f"{target}/{name}")
        counts.append((name, spark.read.parquet(f"{target}/{name}").count()))
    spark.createDataFrame(counts, "table_name string, rows bigint").coalesce(1).write.parquet(f"{target}/contents")
    return spark.read.parquet(f"{target}/contents")


def read_part(spark: SparkSession, bundle_dir: str, part: str, version: int | None = None) -> dict[str, DataFrame]:
    """The tables of a part's newest or given version, by name; none if there is no whole version."""
    found = versions(spark, bundle_dir, part)
    if version is not None and version not in found:
        raise ValueError(f"{bundle_dir} has no whole version {version} of its {part}")
    if not found:
        return {}
    target = f"{bundle_dir.rstrip('/')}/{part}/version={version or found[-1]}"
    return {r["table_name"]: spark.read.parquet(f"{target}/{r['table_name']}") for r in spark.read.parquet(f"{target}/contents").collect()}


def write_profiles(tables: dict[str, DataFrame], bundle_dir: str) -> DataFrame:
    """Publish every profile table together and return (table_name, rows)."""
    return publish({name: tables[name] for name in PROFILE_TABLES}, bundle_dir, "profiles")


def models_table(spark: SparkSession, closure: dict, duration: dict, trained: dict) -> DataFrame:
    """One row per model: intercept, duration's closure weight and spread, row count."""
    rows = [
        ("closure", closure.get("intercept"), None, None, trained.get("closure")),
        ("duration", duration.get("intercept"), duration.get("closure"), duration.get("residual_std"), trained.get("duration")),
    ]
    df = spark.createDataFrame(
        rows, "model string, intercept double, closure_weight double, residual_std double, trained_on_n bigint"
    )
    return df


def attach_models(
    bundle_dir: str,
    models: DataFrame,
    coefficients: DataFrame,
    metrics: DataFrame | None = None,
    importances: DataFrame | None = None,
) -> DataFrame:
    """Publish the model tables of a bundle, leaving its profiles alone; the hour-bin
    names are recorded with the models."""
    named = models.withColumn("hour_bins", F.array(*[F.lit(b) for b in HOUR_BINS]))
    tables = {"models": named, "coefficients": coefficients, "metrics": metrics, "importances": importances}
    publish({name: table for name, table in tables.items() if table is not None}, bundle_dir, "models")
    return read_part(models.sparkSession, bundle_dir, "models")["models"].drop("hour_bins")


def _array_json(df: DataFrame, order: list[str]) -> DataFrame:
    """One row holding the table as a JSON array of row objects, in ``order``."""
    key = F.struct(*[F.col(c) for c in order]) if order else F.lit(0)
    item = F.struct(key.alias("k"), F.struct(*[F.col(c) for c in df.columns]).alias("v"))
    rows = F.transform(F.array_sort(F.collect_list(item)), lambda x: x["v"])
    return df.agg(F.to_json(rows, JSON_OPTIONS).alias("json"))


def _object_json(df: DataFrame) -> DataFrame:
    """One row holding the first row of a one-row table as a JSON object (null if empty)."""
    row = F.first(F.struct(*[F.col(c) for c in df.columns]))
    return df.agg(F.coalesce(F.to_json(row, JSON_OPTIONS), F.lit("null")).alias("json"))


def _document(parts: list[tuple[str, DataFrame]], generated: str | None) -> DataFrame:
    """Assemble one JSON object from (key, JSON value) parts, keys in name order."""
    keyed = [p.select(F.lit(name).alias("key"), "json") for name, p in parts]
    spark = keyed[0].sparkSession
    if generated is not None:
        quoted = F.to_json(F.array(F.lit(generated)))
        keyed.append(
            spark.range(1).select(
                F.lit("generated").alias("key"), quoted.substr(F.lit(2), F.length(quoted) - 2).alias("json")
            )
        )
    union = keyed[0]
    for k in keyed[1:]:
        union = union.unionByName(k)
    entries = F.array_sort(F.collect_list(F.struct("key", "json")))
    body = F.array_join(F.transform(entries, lambda e: F.concat(F.lit('"'), e["key"], F.lit('":'), e["json"])), ",")
    return union.agg(F.concat(F.lit("{"), body, F.lit("}")).alias("document"))


def export_bundle_json(spark: SparkSession, bundle_dir: str, out_path: str | None = None) -> DataFrame:
    """One JSON document with every stored bundle table plus a provenance string."""
    parts = [(name, _array_json(df, EXPORT_ORDER[name])) for name, df in load_bundle(spark, bundle_dir).items()]
    stamp = f"profile bundle exported {dt.datetime.now(dt.timezone.utc).isoformat(timespec='seconds')}"
    doc = _document(parts, stamp)
    if out_path:
        doc.coalesce(1).write.mode("overwrite").text(out_path)
        doc = spark.read.text(out_path).select(F.col("value").alias("document"))
    return doc


def export_summary_json(spark: SparkSession, bundle_dir: str, out_path: str | None = None) -> DataFrame:
    """The smaller document: headline figures, the four chart series, cause profiles."""
    tables = load_bundle(spark, bundle_dir)
    parts = [("kpis", _object_json(tables["kpis"]))]
    parts += [(name, _array_json(tables[name], EXPORT_ORDER[name])) for name in SUMMARY_TABLES]
    doc = _document(parts, None)
    if out_path:
        doc.coalesce(1).write.mode("overwrite").text(out_path)
        doc = spark.read.text(out_path).select(F.col("value").alias("document"))
    return doc


def load_bundle(spark: SparkSession, bundle_dir: str, profiles_version: int | None = None) -> dict[str, DataFrame]:
    """Every table of a stored bundle, by name: of the newest versions, or of an earlier one of the profiles."""
    tables: dict[str, DataFrame] = {}
    for part in PARTS:
        tables |= read_part(spark, bundle_dir, part, profiles_version if part == "profiles" else None)
    if "models" in tables:
        tables["models"] = tables["models"].drop("hour_bins")
    return tables


def tables_from_json(documents: DataFrame, schemas: dict[str, StructType]) -> dict[str, DataFrame]:
    """Tables of exported bundle documents (a ``document`` column), for clients
    that only have the JSON form: each key is parsed with its table's schema
    and exploded back into rows."""
    out = {}
    for name, schema in schemas.items():
        parsed = documents.select(
            F.explode(F.from_json(F.get_json_object("document", f"$.{name}"), ArrayType(schema))).alias("_row")
        )
        out[name] = parsed.select("_row.*")
    return out


def planning_bundle(tables: dict[str, DataFrame]) -> PlanningBundle:
    """The scoring view of a stored bundle (profiles only; models load separately)."""
    return PlanningBundle(
        cause_plan=cause_plan_table(tables["cause_profile"], tables["cause_hour_shares"]),
        corridor_plan=corridor_plan_table(tables["corridor_profile"], tables["junction_points"], tables["station_points"]),
        cause_profile=tables["cause_profile"],
        pair_counts=tables["pair_counts"],
        corridor_profile=tables["corridor_profile"],
    )


def bundle_models(tables: dict[str, DataFrame]) -> LinearModels | None:
    """The bundle's models in the published weight layout, if it has them."""
    coefficients = tables.get("coefficients")
    if coefficients is None:
        return None
    return load_models(coefficients.select("model", "feature", "category", F.col("weight").alias("value")))

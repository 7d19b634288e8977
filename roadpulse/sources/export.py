"""Ingest of the text incident export (CSV files, every column as text).

Each line is typed and validated with column expressions only.  Lines whose
``incident_id`` is missing or not a bigint are quarantined with their file, line
and reason; every other line is kept, with unusable values turned into nulls.
Reporter names and phone numbers are never selected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators.order_stats import prefix_scan
from roadpulse.schema import INCIDENT_EXPORT, INCIDENT_FIELDS

# Exact texts that mean "missing" in any column of the export.
NULL_TOKENS = ["", "NA", "N/A", "NULL", "null", "None", "NaN", "nan"]

TIMESTAMP_COLUMNS = ["start_datetime", "closed_datetime", "resolved_datetime", "modified_datetime"]
_TS_PATTERN = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"
_DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)$"
TEXT_COLUMNS = ["event_type", "event_cause", "corridor", "zone", "junction", "police_station", "address", "priority"]


def null_tokens(c: Column) -> Column:
    return F.when(c.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def parse_instant(text: Column) -> Column:
    """'YYYY-MM-DD', 'T' or a space, 'HH:MM:SS', optional fraction, optional 'Z'
    or '+HH:MM' offset; no zone means UTC.  Anything else is null.  The result
    is an instant, independent of the session time zone."""
    ok = text.rlike(_TS_PATTERN)
    date = F.regexp_extract(text, _TS_PATTERN, 1)
    time = F.regexp_extract(text, _TS_PATTERN, 2)
    frac = F.regexp_extract(text, _TS_PATTERN, 3)
    zone = F.regexp_extract(text, _TS_PATTERN, 4)
    micros = F.rpad(F.substring(F.concat(F.substring(frac, 2, 6), F.lit("000000")), 1, 6), 6, "0")
    offset = F.when((zone == F.lit("")) | (zone == F.lit("Z")), F.lit("+00:00")).otherwise(zone)
    iso = F.concat(date, F.lit("T"), time, F.lit("."), micros, offset)
    return F.when(ok, F.try_to_timestamp(iso, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")))


def parse_flag(text: Column) -> Column:
    t = F.lower(F.regexp_replace(text, r"^\s+|\s+$", ""))
    return F.when(t.isin("true", "yes", "1"), F.lit(True)).when(t.isin("false", "no", "0"), F.lit(False))


def parse_decimal(text: Column) -> Column:
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def _id_problem(raw: Column) -> Column:
    trimmed = F.regexp_replace(raw, r"^\s+|\s+$", "")
    return (
        F.when(raw.isNull(), F.lit("missing incident_id"))
        .when(~trimmed.rlike(r"^[0-9]+$"), F.lit("non-numeric incident_id"))
        .when(trimmed.try_cast("long").isNull(), F.lit("incident_id out of range"))
    )


def typed_export(export: DataFrame) -> DataFrame:
    """All export lines typed, with ``_problem`` set on lines to quarantine."""
    cols = {c: null_tokens(F.col(c)) for c in [f.name for f in INCIDENT_EXPORT.fields] if c not in ("line_no",)}
    raw_id = cols["incident_id"]
    out = [
        F.regexp_replace(raw_id, r"^\s+|\s+$", "").try_cast("long").alias("incident_id"),
        *[cols[c].alias(c) for c in TEXT_COLUMNS],
        parse_flag(cols["requires_road_closure"]).alias("requires_road_closure"),
        parse_decimal(cols["latitude"]).alias("latitude"),
        parse_decimal(cols["longitude"]).alias("longitude"),
        *[parse_instant(cols[c]).alias(c) for c in TIMESTAMP_COLUMNS],
        F.col("source_file"),
        F.col("line_no"),
        _id_problem(raw_id).alias("_problem"),
    ]
    return export.select(*out)


def ingest_incident_export(export: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted typed incidents, quarantined lines with a reason)."""
    typed = typed_export(export)
    names = [n for n, _ in INCIDENT_FIELDS]
    accepted = typed.where(F.col("_problem").isNull()).select(*names, "source_file", "line_no")
    quarantined = typed.where(F.col("_problem").isNotNull()).select(
        "source_file", "line_no", F.col("_problem").alias("reason")
    )
    return accepted, quarantined


def read_incident_csv(spark: SparkSession, path: str, multiline: bool = False, columns: int | None = None) -> DataFrame:
    """Read headered incident CSV files as text, selecting columns by name.

    Each file's own first line names its columns, so files may order them
    differently.  No file may have more than ``columns``; if it isn't given, one more
    than the commas of the fullest line, which takes a pass over the text.  ``source_file`` and ``line_no`` identify each line (the line
    number counts data lines from 1 within a file).  Multi-line records are
    opt-in because they stop Spark from splitting files."""
    if columns is None:
        commas = F.length("value") - F.length(F.replace("value", F.lit(",")))
        columns = (spark.read.text(path).agg(F.max(commas)).first()[0] or 0) + 1
    raw = (
        spark.read.schema(", ".join(f"_c{i} string" for i in range(columns)))
        .option("escape", '"')
        .option("multiLine", multiline)
        .csv(path)
        .select(
            F.array(*[f"_c{i}" for i in range(columns)]).alias("_values"),
            F.input_file_name().alias("source_file"),
            F.monotonically_increasing_id().alias("_mid"),
        )
    )
    scanned = prefix_scan(raw, ["source_file"], ["_mid"])
    headers = scanned.where("_seq = 1").select("source_file", F.transform("_values", F.trim).alias("_names"))
    cols = [
        F.get("_values", F.array_position("_names", F.lit(f.name)).cast("int") - 1).alias(f.name)
        for f in INCIDENT_EXPORT.fields
        if f.name not in ("source_file", "line_no")
    ]
    lines = scanned.where("_seq > 1").join(headers, "source_file")
    return lines.select(*cols, "source_file", (F.col("_seq") - 1).alias("line_no"))

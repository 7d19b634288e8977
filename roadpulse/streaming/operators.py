"""Streaming forms of ingest, triage, feed totals, accuracy and conflicts.

Each query reads a stream, joins it to small static tables (the profile
bundle, published models, predictions) by broadcast, and writes every
micro-batch to an idempotent epoch log (``sinks.EpochLog``).  A checkpoint
folder per query lets a stopped query resume at the first unprocessed batch.
No watermark is set, so no row is ever dropped as late; state is kept only
where the result needs it (one row per incident for feed totals, one per
session for accuracy, one per date and zone for conflicts).

Every stream gives the same final answer as its batch form, whatever the
micro-batch split or arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse.operators import liveops, planning
from roadpulse.operators.clean import clean_incidents
from roadpulse.operators.scoring import LinearModels, PlanningBundle
from roadpulse.sources.store import STORE_COLUMNS, upsert_incident_store
from roadpulse.streaming.sinks import EpochLog


def _start(stream: DataFrame, sink, checkpoint: str, name: str, available_now: bool, output_mode: str = "append") -> StreamingQuery:
    writer = stream.writeStream.queryName(name).option("checkpointLocation", checkpoint).outputMode(output_mode)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.foreachBatch(sink).start()


# ---------------------------------------------------------------- ingest


def start_incident_ingest(deliveries: DataFrame, log: EpochLog, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append every delivered version to the log, without personal data."""
    def sink(batch: DataFrame, epoch_id: int) -> None:
        log.write(batch.where(F.col("incident_id").isNotNull()).select(*STORE_COLUMNS), epoch_id)

    return _start(deliveries, sink, checkpoint, "incident_ingest", available_now)


def incident_store(spark: SparkSession, log: EpochLog) -> DataFrame:
    """The store as of the processed batches: greatest ingested_at per incident, from
    the last snapshot and the epochs after it."""
    fresh = log.read(spark, after=log.compacted(spark)).select(*STORE_COLUMNS)
    snapshot = log.snapshot(spark, "incidents")
    return upsert_incident_store(snapshot, fresh)


def compact_incident_store(spark: SparkSession, log: EpochLog) -> DataFrame:
    """Fold the log into a new snapshot: one row per incident and its number of
    distinct ``versions``.

    The snapshot's ``incidents`` are written last and count from then on, so readers
    see the old state or the new one, and a stop midway loses nothing.  The keys of all
    folded versions stay in ``versions``, so that a copy delivered later isn't counted
    again.  ``folded`` holds the total of versions that others replaced.
    """
    last = log.epochs(spark)[-1]
    fresh = log.read(spark, after=log.compacted(spark)).where(F.col("epoch") <= last)
    keys = fresh.select("incident_id", "ingested_at")
    known = log.snapshot(spark, "versions")
    target = log.new_snapshot(spark, last)
    (keys if known is None else keys.unionByName(known)).distinct().write.parquet(f"{target}/versions")
    counts = spark.read.parquet(f"{target}/versions").groupBy("incident_id").agg(F.count(F.lit(1)).alias("versions"))
    counts.agg(F.coalesce(F.sum(F.col("versions") - 1), F.lit(0)).alias("folded")).write.parquet(f"{target}/folded")
    merged = upsert_incident_store(log.snapshot(spark, "incidents"), fresh)
    merged.join(counts, "incident_id").write.parquet(f"{target}/incidents")
    return spark.read.parquet(f"{target}/incidents")


# ---------------------------------------------------------------- triage


def start_triage(
    deliveries: DataFrame, cause_plan: DataFrame, models: LinearModels | None, log: EpochLog, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    def sink(batch: DataFrame, epoch_id: int) -> None:
        log.write(batch, epoch_id)

    return _start(triaged_versions(deliveries, cause_plan, models), sink, checkpoint, "incident_triage", available_now)


def triaged_versions(deliveries: DataFrame, cause_plan: DataFrame, models: LinearModels | None) -> DataFrame:
    """Triage of every delivered version, keyed by (incident_id, ingested_at)."""
    rows = deliveries.where(F.col("incident_id").isNotNull())
    cleaned = clean_incidents(rows, keep=("ingested_at",))
    triaged = liveops.triage_rows(cleaned, cause_plan, models, keep=("ingested_at",))
    return triaged


def triage_result(spark: SparkSession, log: EpochLog) -> DataFrame:
    """Triage of each incident's latest delivered version."""
    latest = log.latest(spark, ["incident_id"], ["ingested_at"])
    return latest.select("incident_id", "band", "personnel", "predicted_hours")


# ---------------------------------------------------------------- feed totals


def feed_totals_result(spark: SparkSession, log: EpochLog) -> DataFrame:
    """Feed totals over the triage log: each incident counts once, by its latest version."""
    return liveops.feed_totals(log.latest(spark, ["incident_id"], ["ingested_at"]))


# ---------------------------------------------------------------- accuracy


def session_accuracy_stream(outcomes: DataFrame, predictions: DataFrame) -> DataFrame:
    """Counted outcomes scored against static predictions, summed per session."""
    errors = liveops.outcome_errors(outcomes, predictions)
    return errors.groupBy("session_id").agg(F.count(F.lit(1)).alias("counted"), F.sum("error").alias("_sum_error"))


def start_accuracy(per_session: DataFrame, log: EpochLog, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    def sink(batch: DataFrame, epoch_id: int) -> None:
        log.write(batch, epoch_id)

    return _start(per_session, sink, checkpoint, "session_accuracy", available_now, output_mode="update")


def accuracy_result(spark: SparkSession, log: EpochLog) -> DataFrame:
    latest = log.latest(spark, ["session_id"], [])
    mean = F.col("_sum_error") / F.col("counted")
    acc = liveops.accuracy_of(mean)
    return latest.select(
        "session_id", F.col("counted").cast("long"), mean.alias("mean_error"), acc.alias("accuracy"), liveops.signal_of(acc).alias("signal")
    )


# ---------------------------------------------------------------- conflicts


def conflict_stream(bookings: DataFrame, bundle: PlanningBundle, models: LinearModels | None) -> DataFrame:
    """High and critical bookings counted per (date, zone), labels kept."""
    scored = planning.score_bookings(bookings, bundle, models).where(F.col("band").isin(*planning.HIGH_BANDS))
    item = F.struct(
        F.col("hour").isNull().alias("_nh"), F.col("hour").alias("_h"), F.col("request_id").alias("_id"), F.col("label").alias("_label")
    )
    return scored.groupBy("date", "zone").agg(F.count(F.lit(1)).alias("n"), F.collect_list(item).alias("_items"))


def start_conflicts(per_zone: DataFrame, log: EpochLog, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    def sink(batch: DataFrame, epoch_id: int) -> None:
        log.write(batch, epoch_id)

    return _start(per_zone, sink, checkpoint, "zone_conflicts", available_now, output_mode="update")


def conflicts_result(spark: SparkSession, log: EpochLog) -> DataFrame:
    latest = log.latest(spark, ["date", "zone"], [])
    return latest.where(F.col("n") >= 2).select(
        "date", "zone", F.col("n").cast("long"), F.transform(F.array_sort("_items"), lambda x: x["_label"]).alias("labels")
    )

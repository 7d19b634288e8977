"""The incident store: the latest delivered version of every incident.

Deliveries arrive in batches identified by ``ingested_at``.  A later delivery of
an incident replaces the earlier one completely, so the store is simply, per
``incident_id``, the row with the greatest ``ingested_at``.  Computing it as a
``max_by`` aggregate makes the merge order-free and idempotent: applying a batch
twice, or all batches again, gives the same store, and partial aggregation
keeps a heavily re-delivered incident from landing whole on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.schema import INCIDENT_STORE
from roadpulse.sources.tables import folder_numbers

STORE_COLUMNS = [f.name for f in INCIDENT_STORE.fields]
#: The export line that a row comes from; stores without merged exports lack these columns.
LINE_COLUMNS = ["source_file", "line_no"]


def latest_versions(deliveries: DataFrame) -> DataFrame:
    """One row per incident_id: its row with the greatest ingested_at.

    Personal data (``reported_by``) is dropped before the shuffle.  Copies
    re-delivered in the same batch are identical, so any of them may win.  A row
    merged from an export has no ``ingested_at`` and gives way to any delivery.
    """
    payload = [c for c in [*STORE_COLUMNS, *LINE_COLUMNS] if c in deliveries.columns and c != "incident_id"]
    return (
        deliveries.where(F.col("incident_id").isNotNull())
        .groupBy("incident_id")
        .agg(F.max_by(F.struct(*payload), F.coalesce("ingested_at", F.timestamp_micros(F.lit(0)))).alias("_row"))
        .select("incident_id", *[F.col(f"_row.{c}").alias(c) for c in payload])
    )


def upsert_incident_store(store: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Apply a delivery batch to a store; a later ``ingested_at`` wins."""
    incoming = batch.select(*STORE_COLUMNS)
    merged = incoming if store is None else store.unionByName(incoming, allowMissingColumns=True)
    return latest_versions(merged)


def apply_deliveries(deliveries: DataFrame, store_dir: str) -> DataFrame:
    """Apply the batches that the store in ``store_dir`` has not seen; return the store.

    Every change writes a new ``version=<n>`` folder with the incidents and then the
    ``ingested_at`` of each applied batch.  A version counts once its batches are
    written, so a run that stopped midway changes nothing and the next one starts at
    the first unapplied batch.  Earlier versions stay readable.
    """
    spark = deliveries.sparkSession
    store, pending = None, deliveries
    batches = deliveries.select("ingested_at").distinct()
    complete = folder_numbers(spark, store_dir, "version", "batches/_SUCCESS")
    if complete:
        current = f"{store_dir}/version={complete[-1]}"
        store, applied = spark.read.parquet(f"{current}/incidents"), spark.read.parquet(f"{current}/batches")
        pending = deliveries.join(applied, "ingested_at", "left_anti")
        if pending.isEmpty():
            return store
        batches = batches.unionByName(applied).distinct()
    return _write_version(store_dir, upsert_incident_store(store, pending), batches)


def _write_version(store_dir: str, incidents: DataFrame, batches: DataFrame, quarantined: DataFrame | None = None) -> DataFrame:
    spark = incidents.sparkSession
    target = f"{store_dir}/version={max(folder_numbers(spark, store_dir, 'version'), default=0) + 1}"
    incidents.write.parquet(f"{target}/incidents")
    if quarantined is not None:
        quarantined.write.parquet(f"{target}/quarantine")
    batches.write.parquet(f"{target}/batches")
    return spark.read.parquet(f"{target}/incidents")


def merge_lines(store: DataFrame, lines: DataFrame) -> DataFrame:
    """Merge typed export ``lines``, all newer than the store, into its incidents.

    Of several lines for one incident, the last modified counts (no time is the
    earliest), then the greatest file name, then the greatest line number.  It
    replaces the stored row completely.  ``action`` says whether an incident was
    ``kept``, ``replaced`` or ``added``.
    """
    values = [c for c in STORE_COLUMNS if c not in ("incident_id", "ingested_at")]
    newest = lines.groupBy("incident_id").agg(
        F.max_by(F.struct(*values, *LINE_COLUMNS), F.struct("modified_datetime", *LINE_COLUMNS)).alias("line")
    )
    known = [F.col(c) if c in store.columns else F.lit(None).alias(c) for c in LINE_COLUMNS]
    stored = store.select("incident_id", F.struct(*values, "ingested_at", *known).alias("stored"))

    def merged(column: str) -> Column:
        return F.when(F.col("line").isNull(), F.col(f"stored.{column}")).otherwise(F.col(f"line.{column}")).alias(column)

    return stored.join(newest, "incident_id", "full").select(
        "incident_id",
        *[merged(c) for c in values],
        F.when(F.col("line").isNull(), F.col("stored.ingested_at")).alias("ingested_at"),
        *[merged(c) for c in LINE_COLUMNS],
        F.when(F.col("line").isNull(), "kept").when(F.col("stored").isNull(), "added").otherwise("replaced").alias("action"),
    )


def merge_export(lines: DataFrame, quarantined: DataFrame, store_dir: str) -> DataFrame:
    """Write a new version of the store in ``store_dir`` with the export ``lines`` merged
    and the ``quarantined`` ones beside it.  Merging the same lines again only changes ``action``."""
    spark = lines.sparkSession
    current = f"{store_dir}/version={folder_numbers(spark, store_dir, 'version', 'batches/_SUCCESS')[-1]}"
    incidents = merge_lines(spark.read.parquet(f"{current}/incidents"), lines)
    return _write_version(store_dir, incidents, spark.read.parquet(f"{current}/batches"), quarantined)

"""What each delivery batch brought."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.schema import INCIDENT_FIELDS

#: Nulls and microseconds count as well.
JSON = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def batch_arrival_report(deliveries: DataFrame) -> DataFrame:
    """One row per ``ingested_at``: rows delivered, and how many were new, changed or repeated.

    An incident is compared with its version in the latest earlier batch that holds it.
    Further rows for it in the same batch are copies, so they count as ``repeated``.
    ``gap_minutes`` is the time since the batch before: a long gap means one came late or empty.
    """
    told = F.sha2(F.to_json(F.struct(*[name for name, _ in INCIDENT_FIELDS]), JSON), 256)
    versions = deliveries.select("incident_id", "ingested_at", told.alias("told")).groupBy("incident_id", "ingested_at").agg(
        F.count(F.lit(1)).alias("rows"), F.min("told").alias("told")
    )
    before = F.lag("told").over(Window.partitionBy("incident_id").orderBy("ingested_at"))
    batches = versions.withColumn("before", before).groupBy("ingested_at").agg(
        F.sum("rows").alias("delivered"),
        F.count_if(F.col("before").isNull()).alias("new_incidents"),
        F.count_if(F.col("before") != F.col("told")).alias("replaced_incidents"),
    )
    # One row per batch is left, so one task can put them in order.
    last = F.lag("ingested_at").over(Window.orderBy("ingested_at"))
    gap = (F.unix_micros("ingested_at") - F.unix_micros(last)) / 60_000_000
    return batches.select(
        "ingested_at", gap.alias("gap_minutes"), "delivered", "new_incidents", "replaced_incidents",
        (F.col("delivered") - F.col("new_incidents") - F.col("replaced_incidents")).alias("repeated"),
    )

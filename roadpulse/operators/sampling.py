"""The demonstration live feed: a small cause-stratified sample of past incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.features import seeded_key
from roadpulse.functions.text import cause_label, short_address


def _finite_or_zero(c):
    return F.when(c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(0.0)).otherwise(c)


def stratified_feed(clean: DataFrame, selectable: DataFrame, size: int = 24, seed: int = 42) -> DataFrame:
    """Sample up to ``size`` incidents across selectable causes with an address.

    Causes are taken by pool count (descending, then name); each gets
    ``max(1, size // causes)`` rows at most, until ``size`` rows are taken.  Rows
    within a cause are chosen by a seeded hash of ``incident_id``.  Only public
    fields are kept: the address is shortened and coordinates default to 0.0.
    """
    pool = clean.where(F.col("address").isNotNull()).join(
        selectable.select("cause"), "cause", "left_semi"
    )
    # Per-cause candidates: no cause ever needs more than `size` rows, so the
    # window keeps `size` per cause and Spark prunes map-side before the shuffle.
    w = Window.partitionBy("cause").orderBy("_key", "incident_id")
    candidates = (
        pool.withColumn("_key", seeded_key(F.col("incident_id"), seed))
        .withColumn("_pick", F.row_number().over(w))
        .where(F.col("_pick") <= F.lit(size))
    )
    counts = pool.groupBy("cause").agg(F.count(F.lit(1)).alias("_pool"))
    order = Window.orderBy(F.desc("_pool"), F.asc("cause"))
    everyone = Window.partitionBy()
    quotas = (
        counts.withColumn("_causes", F.count(F.lit(1)).over(everyone))
        .withColumn("_quota", F.greatest(F.lit(1), F.floor(F.lit(size) / F.col("_causes"))))
        .withColumn("_take", F.least(F.col("_quota"), F.col("_pool")))
        .withColumn("_before", F.coalesce(F.sum("_take").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .where(F.col("_before") < F.lit(size))
        .withColumn("_take", F.least(F.col("_take"), F.lit(size) - F.col("_before")))
        .select("cause", "_take")
    )
    return candidates.join(quotas, "cause").where(F.col("_pick") <= F.col("_take")).select(
        "incident_id",
        "cause",
        cause_label(F.col("cause")).alias("label"),
        F.coalesce(F.col("priority"), F.lit("Low")).alias("priority"),
        "corridor",
        short_address(F.col("address")).alias("address"),
        F.col("closure").alias("requires_road_closure"),
        _finite_or_zero(F.col("latitude")).alias("lat"),
        _finite_or_zero(F.col("longitude")).alias("lon"),
    )

"""Leakage audit: how far each model feature alone determines high priority."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.features import CATEGORICAL_FEATURES
from roadpulse.functions.rounding import round_half_even as rhe


def leakage_audit(feature_rows: DataFrame, target: str = "is_high") -> DataFrame:
    """Per (feature, level): incidents, share with the target flag and the
    majority-class share.  A majority share near 1 means the level nearly fixes
    the target, as corridor does for priority.  One scan: the four features are
    stacked per row and combined map-side before the shuffle."""
    stacked = feature_rows.select(
        F.col(target).alias("_y"),
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("level")) for f in CATEGORICAL_FEATURES])
        ).alias("_f"),
    ).select("_f.feature", "_f.level", "_y")
    per = stacked.groupBy("feature", "level").agg(F.count(F.lit(1)).alias("n"), F.count_if("_y").alias("_hits"))
    share = F.col("_hits").cast("double") / F.col("n").cast("double")
    return per.select(
        "feature",
        "level",
        "n",
        rhe(share, 4).alias("high_rate"),
        rhe(F.greatest(share, F.lit(1.0) - share), 4).alias("majority_share"),
    )

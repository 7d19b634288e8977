"""Closure likelihoods that match how often roads were really closed.

The closure model weighs both classes equally, which ranks incidents well but makes its
probabilities far too high.  History tells the share of closures behind each score.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.literals import json_literal
from roadpulse.functions.rounding import round_half_even
from roadpulse.operators.models import closure_groups
from roadpulse.operators.scoring import LinearModels, linear_score

SCORE_DECIMALS = 5


def closure_rates(features: DataFrame, models: LinearModels) -> tuple[list[float], list[float]]:
    """Scores in rising order, and the closure rate that holds from each one on.

    The rates never fall as the score rises, and of all such curves theirs is nearest to
    the incidents' closures.  Incidents are first counted by score, of which there are no
    more than combinations of feature levels.
    """
    groups = closure_groups(features).withColumnsRenamed({"hour_bin": "_hour_bin", "event_type": "_event_type"})
    score = round_half_even(F.col("_z"), SCORE_DECIMALS)
    counted = linear_score(groups, models, "closure", "_z").groupBy(score.alias("score")).agg(
        F.sum("_cnt").cast("double").alias("n"), (F.sum(F.col("closure") * F.col("_cnt")) / F.sum("_cnt")).alias("rate")
    )
    if counted.isEmpty():
        return [], []
    fitted = IsotonicRegression(featuresCol="score", labelCol="rate", weightCol="n").fit(counted)
    return [float(x) for x in fitted.boundaries], [float(x) for x in fitted.predictions]


def calibrate_closures(predicted: DataFrame, scores: list[float], rates: list[float]) -> DataFrame:
    """Each request's ``closure_prob``, and the ``likelihood`` that history supports: the rate at
    the greatest known score not above its own, or at the least one; null without history."""
    known, own = json_literal(scores, "array<double>"), round_half_even(F.col("z_closure"), SCORE_DECIMALS)
    place = F.greatest(F.size(F.filter(known, lambda score: score <= own)), F.lit(1))
    likelihood = F.try_element_at(json_literal(rates, "array<double>"), place)
    return predicted.select("request_id", "closure_prob", likelihood.alias("likelihood"))

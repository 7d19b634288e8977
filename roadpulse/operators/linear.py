"""Exact penalised linear models over one-hot categorical features.

With every level of every feature one-hot encoded next to an intercept, the
level blocks are collinear with the intercept and only the L2 penalty fixes
the solution.  That direction is so flat that first-order optimisers stop far
from the optimum, so both models here are solved exactly:

* ridge regression through the normal equations, and
* the weighted logistic model through Newton's method.

Rows are first aggregated by their feature combination (count, label sums and
weights), a table bounded by the vocabulary, not by the history.  Each pass
then accumulates the gradient and the Gram or Hessian matrix in Spark by
exploding each group's few active slots into slot pairs and summing per pair;
only those sums reach the driver, where the system is solved.

No row has two levels of one feature, so the block of the feature with the most
levels (road names, typed by hand) is diagonal.  It is eliminated first, and the
dense system that is left has only the other features' levels.  Memory grows with
the number of road names, not with its square.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.features import CATEGORICAL_FEATURES
from roadpulse.functions.literals import json_literal
from roadpulse.session import materialize


@dataclass
class Design:
    """Slot layout: slot 0 is the intercept, then one slot per (feature, level),
    levels in code-point order within each feature, then optional flags."""

    slots: list[tuple[str, str | None]]
    vocabulary: DataFrame  # feature, category, slot

    @property
    def size(self) -> int:
        return len(self.slots)

    @property
    def widest(self) -> range:
        """The slots of the feature with the most levels, which lie together."""
        places: dict[str, list[int]] = {}
        for i, (feature, category) in enumerate(self.slots):
            if category is not None:
                places.setdefault(feature, []).append(i)
        most = max(places.values(), key=len, default=[])
        return range(most[0], most[-1] + 1) if most else range(0)


class Normal:
    """A symmetric matrix over the slots whose ``block`` is diagonal.

    ``rows``, ``columns`` and ``values`` list its entries; ``add`` is added to its diagonal."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, add: np.ndarray, block: range):
        p, m = len(add), len(block)
        self.inside = np.zeros(p, bool)
        self.inside[block.start : block.stop] = True
        place = np.where(self.inside, np.arange(p) - block.start, np.cumsum(~self.inside) - 1)
        a, b = self.inside[rows], self.inside[columns]
        self.dense, self.cross = np.diag(add[~self.inside]), np.zeros((p - m, m))
        self.diagonal = add[self.inside].copy()
        np.add.at(self.dense, (place[rows[~a & ~b]], place[columns[~a & ~b]]), values[~a & ~b])
        np.add.at(self.cross, (place[rows[~a & b]], place[columns[~a & b]]), values[~a & b])
        np.add.at(self.diagonal, place[rows[a & b]], values[a & b])

    def solve(self, right: np.ndarray) -> np.ndarray:
        out = np.empty(len(right))
        scaled = self.cross / self.diagonal
        out[~self.inside] = np.linalg.solve(self.dense - scaled @ self.cross.T, right[~self.inside] - scaled @ right[self.inside])
        out[self.inside] = (right[self.inside] - self.cross.T @ out[~self.inside]) / self.diagonal
        return out


def build_design(rows: DataFrame, flags: tuple[str, ...] = ()) -> Design:
    """Vocabulary of the categorical features seen in ``rows``."""
    stacked = rows.select(
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("category")) for f in CATEGORICAL_FEATURES])
        ).alias("_l")
    ).select("_l.*")
    levels = stacked.where(F.col("category").isNotNull()).distinct()
    order = {f: i for i, f in enumerate(CATEGORICAL_FEATURES)}
    feature_rank = F.create_map(*[x for f, i in order.items() for x in (F.lit(f), F.lit(i))])
    w = Window.orderBy(feature_rank[F.col("feature")], F.col("category"))
    vocab = materialize(levels.withColumn("slot", F.row_number().over(w).cast("int")), "design")
    listed = sorted(((r["slot"], r["feature"], r["category"]) for r in vocab.collect()))
    slots: list[tuple[str, str | None]] = [("intercept", None)] + [(f, c) for _, f, c in listed]
    for flag in flags:
        slots.append((flag, None))
    return Design(slots, vocab)


def with_slots(groups: DataFrame, design: Design, flags: tuple[str, ...] = ()) -> DataFrame:
    """Add ``_slots``: the active slot indices of each row (intercept first)."""
    df = groups
    parts: list[Column] = [F.array(F.lit(0))]
    for feature in CATEGORICAL_FEATURES:
        name = f"_slot_{feature}"
        lookup = design.vocabulary.where(F.col("feature") == feature).select(
            F.col("category").alias(feature), F.col("slot").alias(name)
        )
        df = df.join(lookup, feature, "left")
        parts.append(F.when(F.col(name).isNotNull(), F.array(F.col(name))).otherwise(F.array().cast("array<int>")))
    base = design.size - len(flags)
    for k, flag in enumerate(flags):
        parts.append(F.when(F.col(flag) == 1, F.array(F.lit(base + k))).otherwise(F.array().cast("array<int>")))
    return df.withColumn("_slots", F.concat(*parts)).drop(*[f"_slot_{f}" for f in CATEGORICAL_FEATURES])


def _penalty(p: int, weight: float = 1.0) -> np.ndarray:
    """The penalty on each slot; the intercept has none."""
    return np.where(np.arange(p) == 0, 0.0, weight)


def _split_sums(sums: pa.Table, penalty: np.ndarray, block: range) -> tuple[Normal, np.ndarray]:
    """Matrix and vector from sums per slot pair; the vector's entries have column -1."""
    i, j, value = (sums[name].to_numpy() for name in ("_i", "_j", "_s"))
    vector = np.zeros(len(penalty))
    vector[i[j < 0]] = value[j < 0]
    pairs = j >= 0
    return Normal(i[pairs], j[pairs], value[pairs], penalty, block), vector


def _moments(df: DataFrame, pair_weight: Column, slot_value: Column, penalty: np.ndarray, block: range) -> tuple[Normal, np.ndarray]:
    """One pass: sum of pair_weight * x x^T, with the penalty, and sum of slot_value * x
    over rows given by their active ``_slots``."""
    marked = F.concat(F.col("_slots"), F.array(F.lit(-1)))
    sums = (
        df.select(pair_weight.alias("_pw"), slot_value.alias("_sv"), F.explode("_slots").alias("_i"), marked.alias("_js"))
        .select("_pw", "_sv", "_i", F.explode("_js").alias("_j"))
        .groupBy("_i", "_j")
        .agg(F.sum(F.when(F.col("_j") < 0, F.col("_sv")).otherwise(F.col("_pw"))).alias("_s"))
    )
    return _split_sums(sums.toArrow(), penalty, block)


def ridge_normal_equations(groups: DataFrame, p: int, alpha: float, block: range = range(0)) -> np.ndarray:
    """Minimise sum_i (y_i - b - x_i.w)^2 + alpha |w|^2, b unpenalised.

    ``groups`` has ``_slots``, ``_n`` (rows) and ``_sy`` (sum of y).  Returns
    coefficients with the intercept at index 0."""
    gram, xty = _moments(groups, F.col("_n").cast("double"), F.col("_sy"), _penalty(p, alpha), block)
    return gram.solve(xty)


def linear_predictor(beta: np.ndarray) -> Column:
    """b + sum of the weights of a row's active slots."""
    weights = json_literal([float(b) for b in beta], "array<double>")
    return F.aggregate(F.transform("_slots", lambda i: F.element_at(weights, i + 1)), F.lit(0.0), lambda a, x: a + x)


def logistic_newton(
    groups: DataFrame, p: int, c: float = 1.0, tol: float = 1e-7, max_iter: int = 100, block: range = range(0)
) -> np.ndarray:
    """Minimise 0.5 |w|^2 + C sum_i s_i logloss_i, intercept unpenalised.

    ``groups`` has ``_slots``, ``_w1`` (summed weights of positive rows) and
    ``_w0`` (of negative rows).  Newton steps; gradient and Hessian are summed
    in Spark in one pass per step."""
    beta, penalty = np.zeros(p), _penalty(p)
    data = groups.select("_slots", "_w0", "_w1")
    for _ in range(max_iter):
        prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-linear_predictor(beta)))
        total = F.col("_w0") + F.col("_w1")
        scored = data.withColumn("_p", prob)
        resid = F.lit(c) * (total * F.col("_p") - F.col("_w1"))
        curvature = F.lit(c) * total * F.col("_p") * (F.lit(1.0) - F.col("_p"))
        hess, grad = _moments(scored, curvature, resid, penalty, block)
        step = hess.solve(grad + penalty * beta)
        beta = beta - step
        if np.max(np.abs(step)) < tol:
            return beta
    raise RuntimeError(f"the logistic fit did not converge in {max_iter} steps")


def logistic_newton_folds(
    groups: DataFrame,
    p: int,
    class_weights: dict[int, tuple[float, float]],
    c: float = 1.0,
    tol: float = 1e-7,
    max_iter: int = 100,
    block: range = range(0),
) -> dict[int, np.ndarray]:
    """Fit one weighted logistic model per fold, each on the other folds' rows.

    ``groups`` has one row per feature combination with ``_slots`` and arrays
    ``_c0s`` and ``_c1s`` of negative and positive row counts per fold (fold g
    at index g - 1); ``class_weights[g]`` is (w0, w1) for the model that leaves
    out fold g.  Each Newton step scores every combination under every model
    and sums all models' gradients and Hessians in the same Spark pass, so k
    folds cost one job per step, not k."""
    folds = sorted(class_weights)
    betas = {g: np.zeros(p) for g in folds}
    penalty = _penalty(p)
    active = list(folds)
    total0 = F.aggregate("_c0s", F.lit(0).cast("long"), lambda a, x: a + x)
    total1 = F.aggregate("_c1s", F.lit(0).cast("long"), lambda a, x: a + x)
    data = groups.select("_slots", "_c0s", "_c1s", total0.alias("_t0"), total1.alias("_t1"))
    for _ in range(max_iter):
        if not active:
            break
        by_fold = {g: [float(b) for b in betas[g]] for g in folds}
        coef = json_literal({str(g): v for g, v in by_fold.items()}, "map<string, array<double>>")
        w0 = json_literal({str(g): class_weights[g][0] for g in folds}, "map<string, double>")
        w1 = json_literal({str(g): class_weights[g][1] for g in folds}, "map<string, double>")
        rows = data.select("_slots", "_c0s", "_c1s", "_t0", "_t1", F.explode(F.array(*[F.lit(g) for g in active])).alias("_m"))
        c0 = F.col("_t0") - F.element_at("_c0s", F.col("_m"))
        c1 = F.col("_t1") - F.element_at("_c1s", F.col("_m"))
        key = F.col("_m").cast("string")
        z = F.aggregate(F.transform("_slots", lambda i: F.element_at(coef[key], i + 1)), F.lit(0.0), lambda a, x: a + x)
        pw0, pw1 = c0 * w0[key], c1 * w1[key]
        scored = (
            rows.withColumn("_wt", pw0 + pw1)
            .withColumn("_wp", pw1)
            .where(F.col("_wt") > 0)
            .withColumn("_p", F.lit(1.0) / (F.lit(1.0) + F.exp(-z)))
        )
        resid = F.lit(c) * (F.col("_wt") * F.col("_p") - F.col("_wp"))
        curvature = F.lit(c) * F.col("_wt") * F.col("_p") * (F.lit(1.0) - F.col("_p"))
        marked = F.concat(F.col("_slots"), F.array(F.lit(-1)))
        sums = (
            scored.select("_m", curvature.alias("_pw"), resid.alias("_sv"), F.explode("_slots").alias("_i"), marked.alias("_js"))
            .select("_m", "_pw", "_sv", "_i", F.explode("_js").alias("_j"))
            .groupBy("_m", "_i", "_j")
            .agg(F.sum(F.when(F.col("_j") < 0, F.col("_sv")).otherwise(F.col("_pw"))).alias("_s"))
            .toArrow()
        )
        still = []
        for g in active:
            hess, grad = _split_sums(sums.filter(pc.equal(sums["_m"], g)), penalty, block)
            step = hess.solve(grad + penalty * betas[g])
            betas[g] = betas[g] - step
            if np.max(np.abs(step)) >= tol:
                still.append(g)
        active = still
    if active:
        raise RuntimeError(f"the logistic fits of folds {active} did not converge in {max_iter} steps")
    return betas

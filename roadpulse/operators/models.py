"""Training and validation of the closure classifier and the duration regressor.

Every model input is categorical (cause, corridor, hour bin, event type, plus
the closure flag for duration).  That shapes the design for scale:

* The logistic closure model is fitted on rows aggregated by (features,
  label) with summed class weights.  The weighted log-loss of the aggregate
  equals that of the raw rows, so the coefficients are identical, while each
  of the optimiser's iterations touches a table bounded by the vocabulary
  rather than by the history.  Forests are trained on the same aggregates.
* The ridge duration model uses Spark's normal-equation solver, which needs
  one distributed pass to build the Gram matrix.
* ROC AUC is computed from positive and negative counts per distinct score,
  so only a table of distinct scores is ever ordered.
* Splits and folds are exact per stratum: rows are ordered by a seeded hash
  of ``incident_id`` and cut at ranks found by radix refinement.

Only model parameters and scalar metrics reach the Spark driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.functions.calendar import micros_between
from roadpulse.functions.features import CATEGORICAL_FEATURES, filled_event_type, hour_bin, seeded_key, sigmoid
from roadpulse.functions.literals import json_literal
from roadpulse.functions.rounding import round_half_even as rhe
from roadpulse.functions.text import OTHERS
from roadpulse.operators import linear
from roadpulse.operators.order_stats import exact_quantiles, rank_cutoffs
from roadpulse.operators.scoring import LinearModels, linear_score, load_models
from roadpulse.session import materialize

DURATION_FEATURES = [*CATEGORICAL_FEATURES, "closure"]
MIN_CAUSE_ROWS = 10
MIN_TRAIN_HOURS = 0.02
MAX_HOURS = 48.0
SPLIT_SEED = 42
FOLD_SEED = 4242
FOREST_TREES = 300
FOREST_DEPTH = 10
FOREST_SEED = 42
# Memory for tree node statistics per pass over the (aggregated) training rows.
FOREST_MEMORY_MB = 512


# ---------------------------------------------------------------- features


def feature_rows(clean: DataFrame, min_cause_rows: int = MIN_CAUSE_ROWS) -> DataFrame:
    """Model features plus helper columns (``is_high``, ``_us`` duration micros)."""
    counts = clean.groupBy("cause").agg(F.count(F.lit(1)).alias("_cause_n"))
    hours = F.col("duration_hr")
    trainable = hours.between(MIN_TRAIN_HOURS, MAX_HOURS)
    return clean.join(materialize(counts, "cause-counts"), "cause").select(
        "incident_id",
        F.when(F.col("_cause_n") < min_cause_rows, F.lit(OTHERS)).otherwise(F.col("cause")).alias("cause"),
        "corridor",
        hour_bin(F.col("hour")).alias("hour_bin"),
        filled_event_type(F.col("event_type")).alias("event_type"),
        F.when(F.col("closure"), F.lit(1)).otherwise(F.lit(0)).alias("closure"),
        F.when(F.coalesce(trainable, F.lit(False)), F.log1p(hours)).alias("log_duration"),
        "is_high",
        F.when(F.coalesce(trainable, F.lit(False)), micros_between(F.col("start_ts"), F.col("end_ts"))).alias("_us"),
    )


def model_features(clean: DataFrame) -> DataFrame:
    """Per incident: collapsed cause, corridor, hour bin, filled event type,
    closure label and log duration (null outside 0.02-48 hours)."""
    return feature_rows(clean).select(
        "incident_id", "cause", "corridor", "hour_bin", "event_type", "closure", "log_duration"
    )


def duration_rows(features: DataFrame) -> DataFrame:
    return features.where(F.col("log_duration").isNotNull())


def feature_vocabulary(features: DataFrame) -> DataFrame:
    """Levels of each categorical feature per model, positioned in code-point order."""
    def levels(rows: DataFrame, model: str) -> DataFrame:
        stacked = rows.select(
            F.explode(
                F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("category")) for f in CATEGORICAL_FEATURES])
            ).alias("_l")
        ).select("_l.*")
        return stacked.where(F.col("category").isNotNull()).distinct().withColumn("model", F.lit(model))

    both = levels(features, "closure").unionByName(levels(duration_rows(features), "duration"))
    w = Window.partitionBy("model", "feature").orderBy("category")
    ranked = both.withColumn("position", (F.row_number().over(w) - 1).cast("int"))
    spark = features.sparkSession
    flag = spark.createDataFrame([("duration", "closure", None, 0)], "model string, feature string, category string, position int")
    return ranked.select("model", "feature", "category", "position").unionByName(flag)


# ---------------------------------------------------------------- splits


def attach_cutoffs(rows: DataFrame, cuts: DataFrame, strata: list[str]) -> DataFrame:
    """Join per-stratum cut keys to the rows; without strata the single row of
    cut keys is a handful of scalars and is inlined as literals."""
    if strata:
        return rows.join(materialize(cuts, "cutoffs"), strata)
    found = cuts.collect()
    values = found[0].asDict() if found else {c: None for c in cuts.columns}
    for name in cuts.columns:
        rows = rows.withColumn(name, F.lit(values[name]).cast("long"))
    return rows


def with_holdout(rows: DataFrame, strata: list[str], test_fraction: float = 0.2, seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``is_test``: per stratum, the ``round(test_fraction * n)`` rows with the
    smallest seeded hash of ``incident_id``; repeatable whatever the partitioning."""
    keyed = rows.withColumn("_key", seeded_key(F.col("incident_id"), seed))
    cuts = rank_cutoffs(keyed.select(*strata, "_key"), strata, "_key", [test_fraction]).select(
        *strata, F.col("c0").alias("_cut")
    )
    joined = attach_cutoffs(keyed, cuts, strata)
    return joined.withColumn("is_test", F.coalesce(F.col("_key") <= F.col("_cut"), F.lit(False))).drop("_key", "_cut")


def closure_holdout(features: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    return with_holdout(features, ["closure"], seed=seed)


def duration_holdout(features: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    return with_holdout(duration_rows(features), [], seed=seed)


def holdout_split(features: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """(model, incident_id, is_test): the closure split is stratified by label,
    the duration split is plain; exact test counts per stratum."""
    closure = closure_holdout(features, seed).select(F.lit("closure").alias("model"), "incident_id", "is_test")
    duration = duration_holdout(features, seed).select(F.lit("duration").alias("model"), "incident_id", "is_test")
    return closure.unionByName(duration)


def assign_folds(rows: DataFrame, strata: list[str], k: int = 5, seed: int = FOLD_SEED) -> DataFrame:
    """Add ``fold`` 1..k: within each stratum fold sizes differ by at most one."""
    keyed = rows.withColumn("_key", seeded_key(F.col("incident_id"), seed))
    fractions = [j / k for j in range(1, k)]
    cuts = rank_cutoffs(keyed.select(*strata, "_key"), strata, "_key", fractions).drop("_n")
    joined = attach_cutoffs(keyed, cuts, strata)
    fold = F.lit(1)
    for j in range(k - 1):
        fold = fold + F.when(F.col("_key") > F.coalesce(F.col(f"c{j}"), F.lit(-1)), 1).otherwise(0)
    return joined.withColumn("fold", fold.cast("int")).drop("_key", *[f"c{j}" for j in range(k - 1)])


# ---------------------------------------------------------------- encoding


@dataclass
class Encoder:
    """A fitted one-hot encoding and the (feature, category) of each slot."""

    model: PipelineModel
    slots: list[tuple[str, str | None]]

    def transform(self, df: DataFrame) -> DataFrame:
        return self.model.transform(df)


def fit_encoder(rows: DataFrame, with_closure: bool = False) -> Encoder:
    """One-hot cause, corridor, hour bin and event type over the levels seen in
    ``rows`` (code-point order, none dropped; unseen levels encode as zeros)."""
    idx = [f"_{f}_idx" for f in CATEGORICAL_FEATURES]
    vec = [f"_{f}_vec" for f in CATEGORICAL_FEATURES]
    indexer = StringIndexer(inputCols=CATEGORICAL_FEATURES, outputCols=idx, handleInvalid="keep", stringOrderType="alphabetAsc")
    onehot = OneHotEncoder(inputCols=idx, outputCols=vec, dropLast=True, handleInvalid="keep")
    inputs = vec + (["_closure_num"] if with_closure else [])
    assembler = VectorAssembler(inputCols=inputs, outputCol="features")
    prepared = rows.withColumn("_closure_num", F.col("closure").cast("double")) if with_closure else rows
    model = Pipeline(stages=[indexer, onehot, assembler]).fit(prepared)
    labels = model.stages[0].labelsArray
    slots: list[tuple[str, str | None]] = [(f, lvl) for f, lv in zip(CATEGORICAL_FEATURES, labels) for lvl in lv]
    if with_closure:
        slots.append(("closure", None))
    return Encoder(model, slots)


def encode(encoder: Encoder, rows: DataFrame) -> DataFrame:
    prepared = rows.withColumn("_closure_num", F.col("closure").cast("double"))
    return encoder.transform(prepared)


# ---------------------------------------------------------------- closure model


def class_weights(rows: DataFrame) -> DataFrame:
    """Per closure class: n, balancing weight N / (2 N_k) and the positive base rate."""
    per = rows.groupBy(F.col("closure").alias("label")).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    pos = F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).over(Window.partitionBy())
    return per.select(
        F.col("label").cast("int").alias("label"),
        "n",
        (total.cast("double") / (F.lit(2.0) * F.col("n"))).alias("weight"),
        rhe(pos.cast("double") / total.cast("double"), 4).alias("base_rate"),
    )


def closure_groups(rows: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Rows aggregated by (features, label[, extra]) with their count."""
    return rows.groupBy(*extra, *CATEGORICAL_FEATURES, "closure").agg(F.count(F.lit(1)).alias("_cnt"))


def _weighted_groups(groups: DataFrame) -> tuple[DataFrame, float]:
    """Attach balanced weights (summed per group) computed on these groups."""
    per = groups.groupBy("closure").agg(F.sum("_cnt").alias("_nk"))
    counts = {r["closure"]: r["_nk"] for r in per.collect()}
    if len(counts) < 2:
        raise ValueError("closure training rows hold a single class; a classifier cannot be fitted")
    total = float(sum(counts.values()))
    w = {k: total / (2.0 * v) for k, v in counts.items()}
    weight = F.when(F.col("closure") == 1, F.lit(w[1])).otherwise(F.lit(w[0]))
    return groups.withColumn("_w", F.col("_cnt") * weight), total


@dataclass
class FittedClosure:
    slots: list[tuple[str, str | None]]
    beta: list[float]
    trained_on_n: int

    @property
    def intercept(self) -> float:
        return self.beta[0]

    def coefficient_rows(self) -> list[tuple[str, str | None, float]]:
        return [(f, c, float(w)) for (f, c), w in zip(self.slots, self.beta)]


def fit_closure(groups: DataFrame, c: float = 1.0) -> FittedClosure:
    """Class-balanced L2 logistic regression on aggregated (features, label) rows.

    Minimises 0.5|w|^2 + C sum_i s_i logloss_i with an unpenalised intercept
    and balancing weights s_i = N / (2 N_k) of these rows.  The weighted loss
    of a group equals the sum over its rows, so the optimum is the raw rows' one."""
    weighted, total = _weighted_groups(groups)
    pos = weighted.groupBy(*CATEGORICAL_FEATURES).agg(
        F.sum(F.when(F.col("closure") == 1, F.col("_w")).otherwise(0.0)).alias("_w1"),
        F.sum(F.when(F.col("closure") == 1, 0.0).otherwise(F.col("_w"))).alias("_w0"),
    )
    design = linear.build_design(pos)
    rows = materialize(linear.with_slots(pos, design), "closure-design")
    beta = linear.logistic_newton(rows, design.size, c=c, block=design.widest)
    return FittedClosure(design.slots, [float(b) for b in beta], int(total))


def fit_closure_folds(groups: DataFrame, k: int, c: float = 1.0) -> dict[int, FittedClosure]:
    """Closure models of k-fold cross-validation, one per left-out fold.

    ``groups`` are (fold, features, label) counts.  One design over all rows
    serves every fold: a level missing from a fold's training rows has no data
    there, so its penalised weight is exactly 0, as for an unseen level."""
    per = groups.groupBy("fold", "closure").agg(F.sum("_cnt").alias("_n")).collect()
    counts = {(r["fold"], r["closure"]): r["_n"] for r in per}
    weights = {}
    for g in range(1, k + 1):
        n1 = sum(v for (f, y), v in counts.items() if f != g and y == 1)
        n0 = sum(v for (f, y), v in counts.items() if f != g and y == 0)
        if n0 == 0 or n1 == 0:
            raise ValueError(f"training rows of fold {g} hold a single class; a classifier cannot be fitted")
        weights[g] = ((n0 + n1) / (2.0 * n0), (n0 + n1) / (2.0 * n1))
    per_fold = groups.groupBy("fold", *CATEGORICAL_FEATURES).agg(
        F.sum(F.when(F.col("closure") == 1, F.col("_cnt")).otherwise(0)).alias("_c1"),
        F.sum(F.when(F.col("closure") == 1, 0).otherwise(F.col("_cnt"))).alias("_c0"),
    )
    design = linear.build_design(per_fold)
    slotted = materialize(linear.with_slots(per_fold, design), "fold-design")
    fold_ids = list(range(1, k + 1))
    combined = slotted.groupBy("_slots").agg(
        *[
            F.array(*[F.sum(F.when(F.col("fold") == g, F.col(col)).otherwise(0)).cast("long") for g in fold_ids]).alias(f"{col}s")
            for col in ("_c0", "_c1")
        ]
    )
    betas = linear.logistic_newton_folds(materialize(combined, "fold-combos"), design.size, weights, c=c, block=design.widest)
    fits = {
        g: FittedClosure(design.slots, [float(b) for b in betas[g]], int(sum(v for (f, _), v in counts.items() if f != g)))
        for g in betas
    }
    return fits, slotted


def fold_aucs(fits: dict[int, FittedClosure], slotted: DataFrame) -> dict[int, tuple[int, float | None]]:
    """(test rows, AUC) of each fold's model on its own fold, in one pass.

    ``slotted`` has ``fold``, ``_slots``, ``_c0`` and ``_c1`` in the design the
    fits were made in."""
    coef = json_literal({str(g): f.beta for g, f in fits.items()}, "map<string, array<double>>")
    key = F.col("fold").cast("string")
    z = F.aggregate(F.transform("_slots", lambda i: F.element_at(coef[key], i + 1)), F.lit(0.0), lambda a, x: a + x)
    scored = slotted.select("fold", (F.lit(1.0) / (F.lit(1.0) + F.exp(-z))).alias("_s"), "_c0", "_c1")
    per_score = scored.groupBy("fold", "_s").agg(F.sum("_c1").alias("_pos"), F.sum("_c0").alias("_neg"))
    below = Window.partitionBy("fold").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    credit = per_score.withColumn("_neg_below", F.coalesce(F.sum("_neg").over(below), F.lit(0)))
    rows = credit.groupBy("fold").agg(
        (
            F.sum(F.col("_pos").cast("double") * (F.col("_neg_below").cast("double") + F.lit(0.5) * F.col("_neg")))
            / F.nullif(F.sum("_pos").cast("double") * F.sum("_neg").cast("double"), F.lit(0.0))
        ).alias("auc"),
        F.sum(F.col("_pos") + F.col("_neg")).alias("n"),
    ).collect()
    return {r["fold"]: (int(r["n"]), r["auc"]) for r in rows}


def coefficient_table(spark: SparkSession, rows: list[tuple[str, str | None, float]], decimals: int = 5) -> DataFrame:
    """(feature, category, weight) rounded half to even."""
    df = spark.createDataFrame(rows, "feature string, category string, weight double")
    return df.select("feature", "category", rhe(F.col("weight"), decimals).alias("weight"))


def as_linear_models(spark: SparkSession, closure_rows=None, duration_rows_=None) -> LinearModels:
    """Weights in the published (model, feature, category, value) layout."""
    data = [("closure", f, c, float(w)) for f, c, w in (closure_rows or [])]
    data += [("duration", f, c, float(w)) for f, c, w in (duration_rows_ or [])]
    df = spark.createDataFrame(data, "model string, feature string, category string, value double")
    return load_models(df)


def score_closure(fitted: FittedClosure, groups: DataFrame) -> DataFrame:
    """Closure probability per aggregated group (using the unrounded fit)."""
    spark = groups.sparkSession
    models = as_linear_models(spark, closure_rows=fitted.coefficient_rows())
    scored = linear_score(
        groups.withColumnRenamed("hour_bin", "_hour_bin").withColumnRenamed("event_type", "_event_type"),
        models,
        "closure",
        "_z",
    )
    return scored.withColumn("_p", sigmoid(F.col("_z")))


def auc_from_counts(scored: DataFrame, score_col: str = "_p", label_col: str = "closure", count_col: str = "_cnt") -> DataFrame:
    """Unweighted ROC AUC with tied scores counting half, from per-group counts.

    Returns one row (auc, n) with a null AUC when a class is absent."""
    per_score = scored.groupBy(F.col(score_col).alias("_s")).agg(
        F.sum(F.when(F.col(label_col) == 1, F.col(count_col)).otherwise(0)).alias("_pos"),
        F.sum(F.when(F.col(label_col) == 1, 0).otherwise(F.col(count_col))).alias("_neg"),
    )
    below = Window.orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    credit = per_score.withColumn("_neg_below", F.coalesce(F.sum("_neg").over(below), F.lit(0)))
    return credit.agg(
        (
            F.sum(F.col("_pos").cast("double") * (F.col("_neg_below").cast("double") + F.lit(0.5) * F.col("_neg")))
            / F.nullif(F.sum("_pos").cast("double") * F.sum("_neg").cast("double"), F.lit(0.0))
        ).alias("auc"),
        F.sum(F.col("_pos") + F.col("_neg")).alias("n"),
    )


def classification_metrics(scored: DataFrame, threshold: float = 0.5) -> dict:
    """Accuracy, precision, recall and F1 (unrounded) from aggregated scored groups."""
    pred = F.col("_p") >= threshold
    y = F.col("closure") == 1
    row = scored.agg(
        F.sum(F.when(pred & y, F.col("_cnt")).otherwise(0)).alias("tp"),
        F.sum(F.when(pred & ~y, F.col("_cnt")).otherwise(0)).alias("fp"),
        F.sum(F.when(~pred & ~y, F.col("_cnt")).otherwise(0)).alias("tn"),
        F.sum(F.when(~pred & y, F.col("_cnt")).otherwise(0)).alias("fn"),
    ).collect()[0]
    tp, fp, tn, fn = (int(row[k] or 0) for k in ("tp", "fp", "tn", "fn"))
    n = tp + fp + tn + fn

    def ratio(a: float, b: float) -> float:
        return a / b if b else 0.0

    precision, recall = ratio(tp, tp + fp), ratio(tp, tp + fn)
    return {
        "n": n,
        "positives": tp + fn,
        "accuracy": ratio(tp + tn, n),
        "precision": precision,
        "recall": recall,
        "f1": ratio(2 * precision * recall, precision + recall),
    }


def auc_value(scored: DataFrame, **kw) -> float | None:
    return auc_from_counts(scored, **kw).collect()[0]["auc"]


# ---------------------------------------------------------------- duration model


@dataclass
class FittedDuration:
    slots: list[tuple[str, str | None]]
    beta: list[float]
    trained_on_n: int

    @property
    def intercept(self) -> float:
        return self.beta[0]

    @property
    def closure_weight(self) -> float:
        return self.beta[-1]

    def coefficient_rows(self) -> list[tuple[str, str | None, float]]:
        return [(f, c, float(w)) for (f, c), w in zip(self.slots, self.beta)]


def duration_groups(rows: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Rows aggregated by feature combination: their number, and the sums of the log
    durations and of their squares."""
    y = F.col("log_duration")
    return rows.groupBy(*extra, *DURATION_FEATURES).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(y).alias("_sy"), F.sum(y * y).alias("_syy")
    )


def fit_duration(rows: DataFrame, alpha: float = 2.0) -> FittedDuration:
    """Ridge regression of log duration on the one-hot features and the closure
    flag: minimises sum (y - b - xw)^2 + alpha |w|^2 through the normal
    equations, built from rows aggregated by feature combination."""
    return fit_duration_groups(materialize(duration_groups(rows), "duration-groups"), alpha)


def fit_duration_groups(groups: DataFrame, alpha: float = 2.0) -> FittedDuration:
    """``fit_duration`` from ``duration_groups``; a combination may have several rows."""
    n = groups.agg(F.sum("_n")).collect()[0][0]
    if not n:
        raise ValueError("no rows with a usable duration to fit the duration model")
    design = linear.build_design(groups, flags=("closure",))
    slotted = materialize(linear.with_slots(groups, design, flags=("closure",)), "duration-design")
    beta = linear.ridge_normal_equations(slotted, design.size, alpha, design.widest)
    return FittedDuration(design.slots, [float(b) for b in beta], int(n))


def predict_duration(fitted: FittedDuration, rows: DataFrame) -> DataFrame:
    """Add ``_pred``: the fitted log duration of each row (unrounded weights)."""
    spark = rows.sparkSession
    models = as_linear_models(spark, duration_rows_=fitted.coefficient_rows())
    scored = linear_score(
        rows.withColumnRenamed("hour_bin", "_hour_bin")
        .withColumnRenamed("event_type", "_event_type")
        .withColumn("_closed", F.col("closure") == 1),
        models,
        "duration",
        "_pred",
        closure_col="_closed",
    )
    return scored.withColumnRenamed("_hour_bin", "hour_bin").withColumnRenamed("_event_type", "event_type").drop("_closed")


def log_fit(predicted: DataFrame) -> dict:
    """Rows and log-space R^2 (against the rows' own mean) of predicted ``duration_groups``."""
    p = F.col("_pred")
    row = predicted.agg(
        F.sum("_n").alias("n"), F.sum("_sy").alias("sy"), F.sum("_syy").alias("syy"),
        F.sum(F.col("_syy") - 2 * p * F.col("_sy") + F.col("_n") * p * p).alias("ssr"),
    ).collect()[0]
    n = int(row["n"] or 0)
    sst = row["syy"] - row["sy"] ** 2 / n if n > 1 else 0.0
    return {"n": n, "r2": 1.0 - row["ssr"] / sst if sst > 1e-12 * (row["syy"] or 0.0) else None}


def regression_metrics(predicted: DataFrame, pred_col: str = "_pred") -> dict:
    """Log-space R^2 (against the rows' own mean), MAE in hours and the residual
    spread (population), unrounded."""
    y, p = F.col("log_duration"), F.col(pred_col)
    row = predicted.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((y - p) * (y - p)).alias("ssr"),
        F.var_pop(y).alias("vy"),
        F.avg(F.abs((F.exp(p) - 1) - (F.exp(y) - 1))).alias("mae"),
        F.stddev_pop(y - p).alias("rsd"),
    ).collect()[0]
    n = int(row["n"])
    sst = (row["vy"] or 0.0) * n
    return {
        "n": n,
        "r2": (1.0 - row["ssr"] / sst) if sst else None,
        "mae": row["mae"],
        "residual_std": row["rsd"],
    }


def residual_std(fitted: FittedDuration, rows: DataFrame) -> float:
    """Population standard deviation of the in-sample log residuals."""
    return float(regression_metrics(predict_duration(fitted, rows))["residual_std"])


# ---------------------------------------------------------------- forests


def _spread(groups: DataFrame, name: str) -> DataFrame:
    """Store the training rows of a forest once, dealt evenly to all cores: the trainer
    reads them several times, and each task grows all trees on its share."""
    cores = groups.sparkSession.sparkContext.defaultParallelism
    return materialize(groups.repartition(cores, *DURATION_FEATURES), name)


def forest_closure_auc(train_groups: DataFrame, test_groups: DataFrame, trees: int = FOREST_TREES, depth: int = FOREST_DEPTH, seed: int = FOREST_SEED):
    """Holdout AUC of a class-balanced random forest fitted on aggregated rows."""
    weighted = _spread(_weighted_groups(train_groups)[0], "closure-forest")
    encoder = fit_encoder(weighted)
    rf = RandomForestClassifier(
        featuresCol="features",
        labelCol="closure",
        weightCol="_w",
        numTrees=trees,
        maxDepth=depth,
        seed=seed,
        featureSubsetStrategy="sqrt",
        maxMemoryInMB=FOREST_MEMORY_MB,
    )
    model = rf.fit(encoder.transform(weighted))
    scored = model.transform(encoder.transform(test_groups)).withColumn("_p", vector_to_array("probability")[1])
    return auc_value(scored), model, encoder


def forest_duration(train: DataFrame, test: DataFrame, trees: int = FOREST_TREES, depth: int = FOREST_DEPTH, seed: int = FOREST_SEED):
    """Holdout log-space R^2 and hour MAE of a random forest on the duration features.

    Trained on rows aggregated by feature vector (mean target, count weight),
    which gives the same split gains and leaf values as the raw rows.  Each feature
    vector of the test rows is predicted once."""
    groups = train.groupBy(*DURATION_FEATURES).agg(F.avg("log_duration").alias("log_duration"), F.count(F.lit(1)).alias("_cnt"))
    groups = _spread(groups, "duration-forest")
    encoder = fit_encoder(groups, with_closure=True)
    rf = RandomForestRegressor(
        featuresCol="features",
        labelCol="log_duration",
        weightCol="_cnt",
        numTrees=trees,
        maxDepth=depth,
        seed=seed,
        featureSubsetStrategy="all",
        maxMemoryInMB=FOREST_MEMORY_MB,
    )
    model = rf.fit(encode(encoder, groups))
    vectors = _spread(test.select(*DURATION_FEATURES).distinct(), "duration-vectors")
    known = model.transform(encode(encoder, vectors)).select(*[F.col(c).alias(f"_{c}") for c in DURATION_FEATURES], F.col("prediction").alias("_pred"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in DURATION_FEATURES]
    return regression_metrics(test.join(materialize(known, "duration-known"), same)), model, encoder


def grouped_importance(model, encoder: Encoder, name: str) -> list[tuple[str, str, float]]:
    """Importances summed per source feature and normalised (a zero total divides by 1)."""
    imp = model.featureImportances.toArray()
    sums: dict[str, float] = {}
    for (feature, _), v in zip(encoder.slots, imp):
        sums[feature] = sums.get(feature, 0.0) + float(v)
    total = sum(sums.values()) or 1.0
    return [(name, f, v / total) for f, v in sums.items()]


# ---------------------------------------------------------------- published models


def evaluate_closure(features: DataFrame, models: LinearModels) -> DataFrame:
    """Metrics of published closure weights over feature rows, as (metric, value)."""
    groups = closure_groups(features)
    scored = linear_score(
        groups.withColumnRenamed("hour_bin", "_hour_bin").withColumnRenamed("event_type", "_event_type"),
        models,
        "closure",
        "_z",
    ).withColumn("_p", sigmoid(F.col("_z")))
    m = classification_metrics(scored)
    auc = auc_value(scored)
    rows = [
        ("n", float(m["n"])),
        ("positives", float(m["positives"])),
        ("accuracy", m["accuracy"]),
        ("precision", m["precision"]),
        ("recall", m["recall"]),
        ("f1", m["f1"]),
        ("auc", auc),
    ]
    spark = features.sparkSession
    df = spark.createDataFrame(rows, "metric string, value double")
    rounded = F.when(F.col("metric").isin("n", "positives"), F.col("value")).otherwise(rhe(F.col("value"), 4))
    return df.select("metric", rounded.alias("value"))


def evaluate_duration(features: DataFrame, models: LinearModels) -> DataFrame:
    """Metrics of published duration weights over rows with a usable duration."""
    rows = duration_rows(features).withColumn("_closed", F.col("closure") == 1)
    scored = linear_score(
        rows.withColumnRenamed("hour_bin", "_hour_bin").withColumnRenamed("event_type", "_event_type"),
        models,
        "duration",
        "_pred",
        closure_col="_closed",
    )
    m = regression_metrics(scored)
    spark = features.sparkSession
    data = [
        ("n", float(m["n"]), None),
        ("r2_log", m["r2"], 4),
        ("mae_hours", m["mae"], 2),
        ("residual_std", m["residual_std"], 4),
    ]
    df = spark.createDataFrame(data, "metric string, value double, _d int")
    value = (
        F.when(F.col("_d") == 4, rhe(F.col("value"), 4))
        .when(F.col("_d") == 2, rhe(F.col("value"), 2))
        .otherwise(F.col("value"))
    )
    return df.select("metric", value.alias("value"))


def median_log_duration(rows: DataFrame) -> float | None:
    """Exact median of log durations (mean of the two middle values)."""
    q = exact_quantiles(
        rows.select("_us"), [], "_us", [0.5], lambda us: F.log1p(us / F.lit(3_600_000_000.0)), key_bits=38
    ).collect()
    return q[0]["q0"] if q else None

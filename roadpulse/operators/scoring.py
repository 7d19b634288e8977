"""Bulk scoring of forecast requests: normalisation, model scores, deployment plans.

Requests of any volume are scored by joining them to small profile tables (one
row per cause or per corridor).  Those tables are materialised as Parquet
before use, so Spark's planner knows their real size and broadcasts them below
``spark.sql.autoBroadcastJoinThreshold`` (a shuffle join above it, re-planned
by adaptive execution); the request side is never shuffled.  Staging points and diversions are resolved
once per corridor, not per request.  Linear models are applied from their
published weights: level weights by broadcast joins, scalar parameters inlined.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.calendar import utc_date
from roadpulse.functions.features import hour_bin, sigmoid
from roadpulse.functions.rounding import clamp01, round_half_up_int
from roadpulse.operators.profiles import UNZONED, top_per_group

# Event size labels and the scale each gives a planned event.
SIZE_SCALES = {"Small": 0.7, "Medium": 1.0, "Large": 1.4, "Mega": 1.8}
#: Label, signal and advice of each severity band.
BAND_ADVICE = {
    "low": ("Low", "green", "Routine — standard patrol coverage is sufficient."),
    "moderate": ("Moderate", "amber", "Notable impact expected — assign a dedicated response team."),
    "high": ("High", "amber", "Significant congestion risk — pre-position personnel & barricades."),
    "critical": ("Critical", "red", "Major disruption likely — full deployment plan, divert through-traffic."),
}
DEFAULT_REQUEST_HOUR = 18
DEFAULT_SPREAD = 0.5

PLAN_COLUMNS = [
    "status",
    "used_models",
    "closure_prob",
    "raw_score",
    "score",
    "band",
    "duration_low_hr",
    "duration_high_hr",
    "personnel",
    "staging_tier",
    "staging_points",
    "staging_source",
    "diversion_corridor",
    "diversion_reduction_pct",
]


# ---------------------------------------------------------------- requests


def request_hour(time: Column) -> Column:
    """Hour of an 'HH:MM' text: null gives 18; the leading digits of the trimmed
    text before ':' are read as an integer; no leading digit gives null."""
    digits = F.regexp_extract(F.regexp_replace(time, r"^\s+|\s+$", ""), r"^([0-9]+)", 1)
    parsed = F.when(digits != F.lit(""), digits.try_cast("int")).otherwise(F.lit(None).cast("int"))
    return F.when(time.isNull(), F.lit(DEFAULT_REQUEST_HOUR)).otherwise(parsed)


def size_scale(size: Column) -> Column:
    expr = None
    for label, value in SIZE_SCALES.items():
        expr = (F.when if expr is None else expr.when)(size == F.lit(label), F.lit(value))
    return expr.otherwise(F.lit(1.0))


def normalize_requests(requests: DataFrame, cause_prof: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Scorable rows: hour, scale (sizes apply to planned causes only), closure flag
    and a status, 'unknown_cause' when the cause has no profile (exact match)."""
    causes = cause_prof.select("cause", F.col("is_planned").alias("_cause_planned"), F.lit(True).alias("_known"))
    joined = requests.join(causes, "cause", "left")
    return joined.select(
        "request_id",
        "cause",
        "corridor",
        request_hour(F.col("time")).alias("hour"),
        F.when(F.coalesce(F.col("_cause_planned"), F.lit(False)), size_scale(F.col("size")))
        .otherwise(F.lit(1.0))
        .alias("scale"),
        F.coalesce(F.col("requires_closure"), F.lit(False)).alias("requires_closure"),
        F.when(F.col("_known").isNull(), F.lit("unknown_cause")).otherwise(F.lit("ok")).alias("status"),
        *keep,
    )


def request_quality(requests: DataFrame, cause_prof: DataFrame, corridor_prof: DataFrame) -> DataFrame:
    """Faulty requests per UTC submission date: times that are not exactly HH:MM,
    sizes outside the list, causes and corridors without a profile.  A null time or
    size means the default and is no fault."""
    causes = cause_prof.select("cause", F.lit(True).alias("_cause_known"))
    corridors = corridor_prof.select("corridor", F.lit(True).alias("_corridor_known"))
    return (
        requests.where("requested_at is not null")
        .join(causes, "cause", "left")
        .join(corridors, "corridor", "left")
        .groupBy(utc_date(F.col("requested_at")).alias("submitted_on"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(~F.col("time").rlike(r"\A([01][0-9]|2[0-3]):[0-5][0-9]\z")).alias("malformed_times"),
            F.count_if(~F.col("size").isin(*SIZE_SCALES)).alias("unknown_sizes"),
            F.count_if(F.col("_cause_known").isNull()).alias("unknown_causes"),
            F.count_if(F.col("_corridor_known").isNull()).alias("unknown_corridors"),
        )
    )


# ---------------------------------------------------------------- models


@dataclass
class LinearModels:
    """Published closure and duration weights (model, feature, category, value)."""

    weights: DataFrame
    closure: dict
    duration: dict

    @property
    def complete(self) -> bool:
        return bool(self.closure) and bool(self.duration)


def load_models(weights: DataFrame) -> LinearModels:
    """Split level weights from scalar parameters; the scalars are model
    parameters small enough to inline as literals."""
    scalars = (
        weights.where(F.col("feature").isin("intercept", "closure", "residual_std") & F.col("category").isNull())
        .select("model", "feature", "value")
        .collect()
    )
    present = {r["model"] for r in weights.select("model").distinct().collect()}
    params: dict[str, dict] = {m: {} for m in present}
    for r in scalars:
        params.setdefault(r["model"], {})[r["feature"]] = r["value"]
    levels = weights.where(F.col("category").isNotNull()).select("model", "feature", "category", "value")
    return LinearModels(levels, params.get("closure", {}), params.get("duration", {}))


def linear_score(df: DataFrame, models: LinearModels, model: str, out: str, closure_col: str | None = None) -> DataFrame:
    """``out`` = intercept + level weights of cause, corridor, hour_bin and
    event_type (unlisted levels weigh 0) [+ closure weight x flag]."""
    params = models.closure if model == "closure" else models.duration
    z = F.lit(float(params.get("intercept", 0.0) or 0.0))
    temp = []
    for feature, col in (("cause", "cause"), ("corridor", "corridor"), ("hour_bin", "_hour_bin"), ("event_type", "_event_type")):
        wname = f"_w_{model}_{feature}"
        table = models.weights.where((F.col("model") == model) & (F.col("feature") == feature)).select(
            F.col("category").alias(col), F.col("value").alias(wname)
        )
        df = df.join(table, col, "left")
        z = z + F.coalesce(F.col(wname), F.lit(0.0))
        temp.append(wname)
    if closure_col is not None:
        cw = float(params.get("closure", 0.0) or 0.0)
        z = z + F.lit(cw) * F.when(F.col(closure_col), F.lit(1.0)).otherwise(F.lit(0.0))
    return df.withColumn(out, z).drop(*temp)


def spread(models: LinearModels) -> float:
    sd = models.duration.get("residual_std")
    return DEFAULT_SPREAD if sd is None or sd == 0 else float(sd)


def with_model_columns(r: DataFrame, models: LinearModels) -> DataFrame:
    """Add hour bin and event type levels, both model scores, the closure
    probability and the predicted duration with its range (unrounded)."""
    r = r.withColumn("_hour_bin", hour_bin(F.col("hour"))).withColumn(
        "_event_type",
        F.when(F.coalesce(F.col("is_planned"), F.lit(False)), F.lit("planned")).otherwise(F.lit("unplanned")),
    )
    r = linear_score(r, models, "closure", "z_closure")
    r = linear_score(r, models, "duration", "z_duration", closure_col="requires_closure")
    sd = F.lit(spread(models))
    return (
        r.withColumn("closure_prob", sigmoid(F.col("z_closure")))
        .withColumn("hours", F.exp("z_duration") - 1)
        .withColumn("low_hours", F.exp(F.col("z_duration") - sd) - 1)
        .withColumn("high_hours", F.exp(F.col("z_duration") + sd) - 1)
    )


# ---------------------------------------------------------------- profile views


def cause_plan_table(cause_prof: DataFrame, hour_shares: DataFrame) -> DataFrame:
    """One row per cause with everything a plan reads: shares by hour as an array."""
    shares = hour_shares.groupBy("cause").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("hour", "share"))), lambda s: s["share"]).alias("shares"),
        F.max("share").alias("max_share"),
    )
    return cause_prof.join(shares, "cause", "left").select(
        "cause",
        "is_planned",
        "pct_high_priority",
        "pct_road_closure",
        "median_duration_hr",
        "p75_duration_hr",
        "peak_hour",
        "shares",
        "max_share",
    )


def _corridors_with_unknown(corridor_prof: DataFrame) -> DataFrame:
    """Profile corridors plus one null-named row standing for any unknown corridor."""
    spark = corridor_prof.sparkSession
    unknown = spark.createDataFrame([(None, UNZONED, 0.0)], "corridor string, zone string, density_norm double")
    return corridor_prof.select("corridor", "zone", "density_norm").unionByName(unknown)


def _point(kind: str, source: Column) -> Column:
    return F.struct(
        F.col("rank").alias("_r"),
        F.lit(kind).alias("kind"),
        F.col("name"),
        F.col("lat"),
        F.col("lon"),
        source.alias("source_corridor"),
    )


def _all_stations(station_pts: DataFrame) -> DataFrame:
    """Every station point of every corridor, by corridor then rank: one row, which all
    corridors of tier 3 share."""
    listed = F.collect_list(F.struct("corridor", "rank", _point("station", F.col("corridor")).alias("p")))
    return station_pts.agg(F.transform(F.array_sort(listed), lambda s: s["p"]).alias("_all_s")).withColumn("_tier", F.lit(3))


def corridor_staging(corridor_prof: DataFrame, junction_pts: DataFrame, station_pts: DataFrame) -> DataFrame:
    """Per corridor (and the unknown row): staging tier and ordered point list.

    Tier 1: the corridor's top three junctions and top station.  Tier 2, only
    when it has neither: the top two junctions of the first other corridor, by
    name, of its zone that has junction points.  Tier 3: every station of every
    corridor, by corridor then rank.
    """
    corridors = _corridors_with_unknown(corridor_prof)
    own_j = (
        junction_pts.where(F.col("rank") <= 3)
        .groupBy("corridor")
        .agg(F.array_sort(F.collect_list(_point("junction", F.col("corridor")))).alias("_own_j"))
    )
    own_s = (
        station_pts.where(F.col("rank") == 1)
        .groupBy("corridor")
        .agg(F.array_sort(F.collect_list(_point("station", F.col("corridor")))).alias("_own_s"))
    )
    zones = corridor_prof.select("corridor", "zone")
    with_j = junction_pts.select("corridor").distinct().join(zones, "corridor")
    first_sibling = top_per_group(with_j, ["zone"], [F.asc("corridor")], 1).select(
        "zone", F.col("corridor").alias("_sibling")
    )
    sibling_j = (
        junction_pts.where(F.col("rank") <= 2)
        .groupBy(F.col("corridor").alias("_sibling"))
        .agg(F.array_sort(F.collect_list(_point("junction", F.col("corridor")))).alias("_sib_j"))
    )

    staged = (
        corridors.join(own_j, "corridor", "left")
        .join(own_s, "corridor", "left")
        .join(first_sibling, "zone", "left")
        .join(sibling_j, "_sibling", "left")
    )
    own = F.concat(F.coalesce("_own_j", F.array()), F.coalesce("_own_s", F.array()))
    staged = staged.withColumn("_own", F.when(F.size(own) > 0, own)).withColumn(
        "_tier",
        F.when(F.col("_own").isNotNull(), F.lit(1)).when(F.col("_sib_j").isNotNull(), F.lit(2)).otherwise(F.lit(3)),
    )
    staged = staged.join(_all_stations(station_pts), "_tier", "left")
    points = (
        F.when(F.col("_tier") == 1, F.col("_own"))
        .when(F.col("_tier") == 2, F.col("_sib_j"))
        .otherwise(F.coalesce("_all_s", F.array()))
    )
    return staged.select(
        "corridor",
        "zone",
        "density_norm",
        F.col("_tier").cast("int").alias("staging_tier"),
        F.transform(points, lambda p: p.dropFields("_r")).alias("points"),
        F.when(F.col("_tier") == 2, F.col("_sibling"))
        .when(F.col("_tier") == 1, F.col("corridor"))
        .alias("staging_source"),
    )


def staging_points(corridor_prof: DataFrame, junction_pts: DataFrame, station_pts: DataFrame) -> DataFrame:
    """One row per staging point of each corridor (null corridor = any unknown one)."""
    staged = corridor_staging(corridor_prof, junction_pts, station_pts)
    return staged.select(
        "corridor", "staging_tier", F.posexplode("points").alias("_pos", "_p")
    ).select(
        "corridor",
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("staging_tier").alias("tier"),
        "_p.kind",
        "_p.name",
        "_p.lat",
        "_p.lon",
        "_p.source_corridor",
    )


def diversions(corridor_prof: DataFrame) -> DataFrame:
    """Per corridor (and the unknown row): the least busy other corridor of its
    zone and the signed load reduction in whole percent."""
    corridors = _corridors_with_unknown(corridor_prof)
    best = top_per_group(
        corridor_prof.select("zone", "corridor", "density_norm"),
        ["zone"],
        [F.asc("density_norm"), F.asc("corridor")],
        2,
    )
    pair = best.groupBy("zone").agg(
        F.max(F.when(F.col("rank") == 1, F.col("corridor"))).alias("_c1"),
        F.max(F.when(F.col("rank") == 1, F.col("density_norm"))).alias("_d1"),
        F.max(F.when(F.col("rank") == 2, F.col("corridor"))).alias("_c2"),
        F.max(F.when(F.col("rank") == 2, F.col("density_norm"))).alias("_d2"),
    )
    joined = corridors.join(pair, "zone", "left")
    first_is_self = F.coalesce(F.col("_c1") == F.col("corridor"), F.lit(False))
    alt = F.when(first_is_self, F.col("_c2")).otherwise(F.col("_c1"))
    alt_d = F.when(first_is_self, F.col("_d2")).otherwise(F.col("_d1"))
    d = F.col("density_norm")
    reduction = F.when(
        alt.isNotNull() & (d > 0),
        round_half_up_int(F.lit(100.0) * (d - alt_d) / d),
    )
    return joined.select(
        "corridor", "zone", alt.alias("diversion_corridor"), reduction.alias("reduction_pct")
    )


def corridor_plan_table(corridor_prof: DataFrame, junction_pts: DataFrame, station_pts: DataFrame) -> DataFrame:
    """One row per corridor (and the unknown row) with zone, density, staging and diversion."""
    staged = corridor_staging(corridor_prof, junction_pts, station_pts)
    div = diversions(corridor_prof).select(
        "corridor", "diversion_corridor", F.col("reduction_pct").alias("diversion_reduction_pct")
    )
    return staged.join(div, staged["corridor"].eqNullSafe(div["corridor"]), "left").select(
        staged["corridor"],
        "zone",
        "density_norm",
        "staging_tier",
        F.transform("points", lambda p: p["name"]).alias("staging_points"),
        "staging_source",
        "diversion_corridor",
        "diversion_reduction_pct",
    )


# ---------------------------------------------------------------- plans


@dataclass
class PlanningBundle:
    """Materialised profile views that plans are scored against."""

    cause_plan: DataFrame
    corridor_plan: DataFrame
    cause_profile: DataFrame
    pair_counts: DataFrame
    corridor_profile: DataFrame


def _attach_corridor(r: DataFrame, corridor_plan: DataFrame) -> DataFrame:
    """Join corridor facts; a corridor without a profile takes the facts of the
    null-named row that stands for any unknown corridor (null-safe equi-join)."""
    fields = ["zone", "density_norm", "staging_tier", "staging_points", "staging_source", "diversion_corridor", "diversion_reduction_pct"]
    names = corridor_plan.where(F.col("corridor").isNotNull()).select(F.col("corridor").alias("_kc"))
    facts = corridor_plan.select(F.col("corridor").alias("_fc"), *fields)
    keyed = r.join(names, r["corridor"] == F.col("_kc"), "left")
    joined = keyed.join(facts, keyed["_kc"].eqNullSafe(F.col("_fc")), "left")
    return joined.drop("_kc", "_fc")


def band_of(raw_score: Column) -> Column:
    """Severity band of the unclamped score."""
    return (
        F.when(raw_score < 0.35, F.lit("low"))
        .when(raw_score < 0.55, F.lit("moderate"))
        .when(raw_score < 0.75, F.lit("high"))
        .otherwise(F.lit("critical"))
    )


def plan_deployments(requests: DataFrame, bundle: PlanningBundle, models: LinearModels | None = None) -> DataFrame:
    """Severity, band, duration range, personnel, staging and diversion per request.

    The severity score is ``s * (0.30 P + 0.25 T + 0.20 K + 0.15 D + 0.10 H)``
    with P the cause's high-priority share, T the expected duration over 12
    hours, K the closure flag or probability, D the corridor density and H the
    hour's share relative to the cause's peak; the five terms are returned as
    ``term_*`` columns next to the raw and clamped scores.

    ``requests`` holds normalised rows (cause, corridor, hour, scale,
    requires_closure, status) plus any columns to carry through.  Rows whose
    status is not 'ok' keep null plan columns.  Models are used only when both
    are given.  Every join is a broadcast of a per-cause or per-corridor table.
    """
    use_models = models is not None and models.complete
    r = requests.join(bundle.cause_plan, "cause", "left")
    if use_models:
        r = with_model_columns(r, models)
    r = _attach_corridor(r, bundle.corridor_plan)
    ok = F.col("status") == F.lit("ok")
    s = F.col("scale")
    c = F.coalesce(F.col("requires_closure"), F.lit(False))
    p = F.col("pct_high_priority") / F.lit(100.0)
    d = F.coalesce(F.col("density_norm"), F.lit(0.0))
    if use_models:
        t = clamp01(F.col("hours") / F.lit(12.0))
        k_model = F.col("closure_prob")
    else:
        t = clamp01(F.col("median_duration_hr") / F.lit(12.0))
        k_model = F.col("pct_road_closure") / F.lit(100.0)
    k = F.when(c, F.lit(1.0)).otherwise(k_model)
    at_hour = F.get(F.col("shares"), F.col("hour"))
    h = F.coalesce(clamp01(at_hour / F.greatest(F.col("max_share"), F.lit(0.0001))), F.lit(0.0))
    raw = s * (F.lit(0.30) * p + F.lit(0.25) * t + F.lit(0.20) * k + F.lit(0.15) * d + F.lit(0.10) * h)
    closed_factor = F.when(c, F.lit(1.25)).otherwise(F.lit(1.0))
    if use_models:
        lo = F.greatest(F.lit(0.1), F.col("low_hours")) * s
        hi = F.greatest(lo + F.lit(0.1), F.col("high_hours")) * s
    else:
        lo = F.col("median_duration_hr") * s * closed_factor
        hi = F.col("p75_duration_hr") * s * closed_factor
    m = (F.lit(4.0) + F.lit(6.0) * p) * s * F.when(c, F.lit(1.3)).otherwise(F.lit(1.0)) * (F.lit(1.0) + F.lit(0.3) * d)
    personnel = F.greatest(F.lit(2), (F.lit(2) * F.floor(m / F.lit(2.0) + F.lit(0.5))).cast("int"))

    def when_ok(col: Column) -> Column:
        return F.when(ok, col)

    plan = r.withColumn("_raw", raw)
    carried = [col for col in requests.columns if col != "status"]
    terms = [("term_priority", p), ("term_duration", t), ("term_closure", k), ("term_density", d), ("term_hour", h)]
    return plan.select(
        *carried,
        "status",
        *[when_ok(expr).alias(name) for name, expr in terms],
        when_ok(F.lit(use_models)).alias("used_models"),
        when_ok(F.col("closure_prob") if use_models else F.lit(None).cast("double")).alias("closure_prob"),
        when_ok(F.col("_raw")).alias("raw_score"),
        when_ok(clamp01(F.col("_raw"))).alias("score"),
        when_ok(band_of(F.col("_raw"))).alias("band"),
        when_ok(lo).alias("duration_low_hr"),
        when_ok(hi).alias("duration_high_hr"),
        when_ok(personnel).alias("personnel"),
        when_ok(F.col("staging_tier")).alias("staging_tier"),
        when_ok(F.col("staging_points")).alias("staging_points"),
        when_ok(F.col("staging_source")).alias("staging_source"),
        when_ok(F.col("diversion_corridor")).alias("diversion_corridor"),
        when_ok(F.col("diversion_reduction_pct")).alias("diversion_reduction_pct"),
        F.col("zone"),
    )


def explain_plans(plans: DataFrame) -> DataFrame:
    """The factors behind each plan's severity score, with its band in words.
    ``plans`` are rows of ``plan_deployments``; those without a plan stay, all null."""
    known = F.col("status") == "ok"
    words = {name: F.lit(None).cast("string") for name in ("band_label", "signal", "advice")}
    for band, texts in BAND_ADVICE.items():
        for name, text in zip(words, texts):
            words[name] = F.when(F.col("band") == band, F.lit(text)).otherwise(words[name])
    return plans.select(
        "request_id",
        F.col("term_priority").alias("priority_norm"),
        F.col("term_duration").alias("duration_norm"),
        F.col("term_closure").alias("closure_norm"),
        F.col("term_density").alias("density_norm"),
        F.col("term_hour").alias("hour_norm"),
        F.when(known, F.col("scale")).alias("scale"),
        "raw_score",
        "band",
        *[column.alias(name) for name, column in words.items()],
    )


def predict_requests(
    normalized: DataFrame, cause_plan: DataFrame, models: LinearModels, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Closure probability and duration with its range for requests with a known
    cause, with any ``keep`` columns of the request."""
    r = normalized.where(F.col("status") == "ok").join(cause_plan.select("cause", "is_planned"), "cause", "left")
    r = with_model_columns(r, models)
    return r.select("request_id", "z_closure", "closure_prob", "z_duration", "hours", "low_hours", "high_hours", *keep)


def closure_support(predicted: DataFrame, pair_counts: DataFrame, min_n: int = 15) -> DataFrame:
    """Closure hint per scored request: whole percent, low flag, pair history.
    ``predicted`` keeps the request's cause, corridor and requires_closure."""
    joined = predicted.join(
        pair_counts.select("corridor", "cause", F.col("n").alias("_pair_n")),
        ["corridor", "cause"],
        "left",
    )
    pct = round_half_up_int(F.lit(100.0) * F.col("closure_prob"))
    pair_n = F.coalesce(F.col("_pair_n"), F.lit(0)).cast("long")
    return joined.select(
        "request_id",
        pct.alias("closure_pct"),
        (pct < 35).alias("low_likelihood"),
        pair_n.alias("pair_n"),
        (pair_n < min_n).alias("thin_sample"),
        F.coalesce(F.col("requires_closure"), F.lit(False)).alias("overridden"),
    )


"""Historical profiles of the clean incident table.

All of them are group-bys that Spark runs as partial plus final aggregates, so
a cause or corridor holding a large share of the rows is combined map-side
before any shuffle.  Rankings run on the small aggregated tables only.
Percentages and shares are rounded half to even on the exact double value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.calendar import MICROS_PER_DAY, utc_date
from roadpulse.functions.rounding import round_half_even as rhe
from roadpulse.functions.text import NON_CORRIDOR, cause_label
from roadpulse.operators.clean import duration_micros
from roadpulse.operators.order_stats import exact_quantiles

DURATION_KEY_BITS = 38  # 48 hours in microseconds is below 2**38
DEFAULT_MEDIAN_HR = 1.0
DEFAULT_P75_HR = 1.5
UNZONED = "Unzoned"


def ranked(df: DataFrame, order: Sequence[Column], limit: int | None = None, name: str = "rank") -> DataFrame:
    """Rank rows 1.. by ``order``; with ``limit``, keep the top ones first
    (a distributed top-k) so the final numbering sees at most ``limit`` rows."""
    if limit is not None:
        df = df.orderBy(*order).limit(limit)
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_per_group(df: DataFrame, part: Sequence[str], order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """Keep ranks 1..k within each group; Spark prunes to k rows per group map-side."""
    w = Window.partitionBy(*part).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int")).where(F.col(name) <= F.lit(k))


def _pct(part: Column, total: Column, decimals: int = 1) -> Column:
    return rhe(F.lit(100.0) * F.try_divide(part.cast("double"), total.cast("double")), decimals)


def _us_to_hours(c: Column) -> Column:
    return c / F.lit(3_600_000_000.0)


def duration_quantiles(clean: DataFrame, group_cols: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """Exact interpolated percentiles of valid durations (hours) per group."""
    return exact_quantiles(
        duration_micros(clean), group_cols, "_us", probs, _us_to_hours, key_bits=DURATION_KEY_BITS
    )


def headline_kpis(clean: DataFrame) -> DataFrame:
    """One row: volumes, priority and closure shares, median duration, corridors, date range."""
    totals = clean.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(F.col("event_type") == "planned").alias("planned_events"),
        F.count_if(F.col("event_type") == "unplanned").alias("unplanned_events"),
        F.count_if("is_high").alias("_high"),
        F.count_if("closure").alias("_closed"),
        F.count_distinct(F.when(F.col("corridor") != NON_CORRIDOR, F.col("corridor"))).alias("tracked_corridors"),
        F.min("start_ts").alias("_first"),
        F.max("start_ts").alias("_last"),
    )
    median_rows = duration_quantiles(clean, [], [0.5]).collect()
    median = median_rows[0]["q0"] if median_rows else None
    return totals.select(
        "total_events",
        "planned_events",
        "unplanned_events",
        _pct(F.col("_high"), F.col("total_events")).alias("pct_high_priority"),
        _pct(F.col("_closed"), F.col("total_events")).alias("pct_road_closure"),
        rhe(F.lit(median).cast("double"), 2).alias("median_resolution_hr"),
        F.col("tracked_corridors").cast("long"),
        utc_date(F.col("_first")).alias("date_min"),
        utc_date(F.col("_last")).alias("date_max"),
    )


def _dense_shares(clean: DataFrame, slot: str, slots: int) -> DataFrame:
    counts = clean.where(F.col(slot).isNotNull()).groupBy("cause", slot).agg(F.count(F.lit(1)).alias("_c"))
    totals = clean.groupBy("cause").agg(F.count_if(F.col("start_ts").isNotNull()).alias("_with_start"))
    dense = totals.select("cause", "_with_start", F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias(slot))
    return dense.join(counts, ["cause", slot], "left").select(
        "cause",
        F.col(slot).cast("int").alias(slot),
        rhe(
            F.coalesce(F.col("_c"), F.lit(0)).cast("double") / F.greatest(F.col("_with_start"), F.lit(1)).cast("double"),
            4,
        ).alias("share"),
    )


def cause_hour_shares(clean: DataFrame) -> DataFrame:
    """24 rows per cause: share of its timed incidents starting in each UTC hour, and the peak hour."""
    shares = _dense_shares(clean, "hour", 24)
    w = Window.partitionBy("cause").orderBy(F.desc("share"), F.asc("hour"))
    return shares.withColumn("is_peak", F.row_number().over(w) == 1)


def cause_weekday_shares(clean: DataFrame) -> DataFrame:
    """7 rows per cause: share of its timed incidents starting on each weekday, Monday = 0."""
    return _dense_shares(clean, "weekday", 7)


def cause_profile(clean: DataFrame, hour_shares: DataFrame | None = None) -> DataFrame:
    """Per cause: label, volume, priority and closure shares, duration quantiles,
    planned flag (strict majority) and peak hour."""
    hour_shares = hour_shares if hour_shares is not None else cause_hour_shares(clean)
    base = clean.groupBy("cause").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("is_high").alias("_high"),
        F.count_if("closure").alias("_closed"),
        F.count_if(F.col("event_type") == "planned").alias("_planned"),
    )
    quant = duration_quantiles(clean, ["cause"], [0.5, 0.75])
    peaks = hour_shares.where("is_peak").select("cause", F.col("hour").alias("peak_hour"))
    return (
        base.join(quant, "cause", "left")
        .join(peaks, "cause", "left")
        .select(
            "cause",
            cause_label(F.col("cause")).alias("label"),
            "n",
            _pct(F.col("_high"), F.col("n")).alias("pct_high_priority"),
            _pct(F.col("_closed"), F.col("n")).alias("pct_road_closure"),
            F.coalesce(rhe(F.col("q0"), 2), F.lit(DEFAULT_MEDIAN_HR)).alias("median_duration_hr"),
            F.coalesce(rhe(F.col("q1"), 2), F.lit(DEFAULT_P75_HR)).alias("p75_duration_hr"),
            (F.lit(2) * F.col("_planned") > F.col("n")).alias("is_planned"),
            F.coalesce(F.col("peak_hour"), F.lit(0)).cast("int").alias("peak_hour"),
        )
    )


def exact_mean(values: Column) -> tuple[Column, Column]:
    """Sum and count of a double column as an exact decimal, so means do not
    depend on partitioning or summation order."""
    return F.sum(values.cast("decimal(28,12)")), F.count(values)


def _mean(sum_col: str, cnt_col: str, decimals: int) -> Column:
    mean = F.when(F.col(cnt_col) > 0, (F.col(sum_col) / F.col(cnt_col)).cast("double"))
    return rhe(mean, decimals)


def modal_zone(clean: DataFrame, key: str = "corridor") -> DataFrame:
    """Most frequent non-null zone per key; the smallest zone on a tie."""
    return (
        clean.where(F.col("zone").isNotNull())
        .groupBy(key, "zone")
        .agg(F.count(F.lit(1)).alias("_zc"))
        .groupBy(key)
        .agg(F.min_by("zone", F.struct(-F.col("_zc"), F.col("zone"))).alias("zone"))
    )


def corridor_profile(clean: DataFrame) -> DataFrame:
    """Per corridor (sentinel included): volume, modal zone, centroid, high share, density."""
    lat_sum, lat_cnt = exact_mean(F.col("latitude"))
    lon_sum, lon_cnt = exact_mean(F.col("longitude"))
    base = clean.groupBy("corridor").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("is_high").alias("_high"),
        lat_sum.alias("_lat_s"),
        lat_cnt.alias("_lat_c"),
        lon_sum.alias("_lon_s"),
        lon_cnt.alias("_lon_c"),
    )
    busiest = F.max("n").over(Window.partitionBy())
    return base.join(modal_zone(clean), "corridor", "left").select(
        "corridor",
        "n",
        F.coalesce(F.col("zone"), F.lit(UNZONED)).alias("zone"),
        _mean("_lat_s", "_lat_c", 5).alias("lat"),
        _mean("_lon_s", "_lon_c", 5).alias("lon"),
        _pct(F.col("_high"), F.col("n")).alias("pct_high_priority"),
        rhe(F.col("n").cast("double") / busiest.cast("double"), 4).alias("density_norm"),
    )


def corridor_pair_counts(clean: DataFrame) -> DataFrame:
    """Incidents per observed (corridor, cause) pair."""
    return clean.groupBy("corridor", "cause").agg(F.count(F.lit(1)).alias("n"))


def corridor_hour_profile(clean: DataFrame) -> DataFrame:
    """Incidents per corridor and UTC start hour, all 24 hours, with the corridor's
    peak hour (the earliest on a tie)."""
    counts = clean.groupBy("corridor").agg(F.array(*[F.count_if(F.col("hour") == h) for h in range(24)]).alias("_counts"))
    peak = (F.array_position("_counts", F.array_max("_counts")) - 1).cast("int")
    return counts.select("corridor", peak.alias("peak_hour"), F.posexplode("_counts").alias("hour", "n")).select(
        "corridor", "hour", "n", "peak_hour"
    )


def zone_corridors(corridor_prof: DataFrame) -> DataFrame:
    """Corridors under each modal zone, sorted by code point."""
    return corridor_prof.groupBy("zone").agg(F.sort_array(F.collect_list("corridor")).alias("corridors"))


def observation_days(clean: DataFrame) -> int | None:
    """Whole days from the first to the last start (a scalar), None without starts."""
    row = clean.agg(
        F.floor(
            (F.max(F.unix_micros("start_ts")) - F.min(F.unix_micros("start_ts"))) / F.lit(MICROS_PER_DAY)
        ).alias("days")
    ).collect()[0]
    return None if row["days"] is None else int(row["days"])


def weeks_of(days: int | None) -> float:
    """Weeks of observation, at least one; the unrounded divisor of weekly rates."""
    return 1.0 if days is None else max(days / 7.0, 1.0)


def observation_span(clean: DataFrame) -> DataFrame:
    """One row: whole days of history and weeks (half-even at 2 decimals)."""
    days = observation_days(clean)
    spark = clean.sparkSession
    return spark.range(1).select(
        F.lit(days).cast("long").alias("days"), rhe(F.lit(weeks_of(days)), 2).alias("weeks")
    )


def hotspot_rates(
    pair_counts: DataFrame, weeks: float, cause_prof: DataFrame, min_n: int = 15, limit: int = 80
) -> DataFrame:
    """Named-corridor pairs with at least ``min_n`` incidents, by weekly rate; top ``limit``."""
    pairs = pair_counts.where((F.col("corridor") != NON_CORRIDOR) & (F.col("n") >= min_n)).withColumn(
        "_rate", F.col("n").cast("double") / F.lit(float(weeks))
    )
    top = ranked(pairs, [F.desc("_rate"), F.asc("corridor"), F.asc("cause")], limit)
    causes = cause_prof.select("cause", "peak_hour", "is_planned")
    return top.join(causes, "cause", "left").select(
        "rank", "corridor", "cause", "n", rhe(F.col("_rate"), 3).alias("rate_per_week"), "peak_hour", "is_planned"
    )


def monthly_trend(clean: DataFrame) -> DataFrame:
    """Planned and unplanned counts per UTC start month that has typed incidents."""
    months = (
        clean.where(F.col("month").isNotNull() & F.col("event_type").isNotNull())
        .groupBy("month")
        .agg(
            F.count_if(F.col("event_type") == "planned").alias("planned"),
            F.count_if(F.col("event_type") == "unplanned").alias("unplanned"),
        )
    )
    return ranked(months, [F.asc("month")]).select("month", "rank", "planned", "unplanned")


def hour_histogram(clean: DataFrame) -> DataFrame:
    """Incidents per UTC start hour, all 24 hours."""
    counts = clean.where(F.col("hour").isNotNull()).groupBy("hour").agg(F.count(F.lit(1)).alias("_c"))
    hours = clean.sparkSession.range(24).select(F.col("id").cast("int").alias("hour"))
    return (
        hours.join(counts, "hour", "left")
        .select("hour", F.coalesce(F.col("_c"), F.lit(0)).cast("long").alias("n"))
        .orderBy("hour")
    )


def selectable_causes(cause_prof: DataFrame, min_n: int = 10) -> DataFrame:
    """Causes with at least ``min_n`` incidents: planned first, then by volume."""
    keep = cause_prof.where(F.col("n") >= min_n)
    return ranked(keep, [F.desc("is_planned"), F.desc("n"), F.asc("cause")]).select(
        "rank", "cause", "label", "n", "is_planned"
    )


def corridor_top_causes(pair_counts: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most frequent causes per corridor."""
    return top_per_group(pair_counts, ["corridor"], [F.desc("n"), F.asc("cause")], k).select(
        "corridor", "rank", "cause", "n"
    )


def top_corridors(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest named corridors."""
    counts = (
        clean.where(F.col("corridor") != NON_CORRIDOR).groupBy("corridor").agg(F.count(F.lit(1)).alias("n"))
    )
    return ranked(counts, [F.desc("n"), F.asc("corridor")], k).select("rank", "corridor", "n")


def top_causes(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent causes with labels."""
    counts = clean.groupBy("cause").agg(F.count(F.lit(1)).alias("n"))
    return ranked(counts, [F.desc("n"), F.asc("cause")], k).select(
        "rank", "cause", cause_label(F.col("cause")).alias("label"), "n"
    )


def corridor_ranking(corridor_prof: DataFrame) -> DataFrame:
    """All corridors by volume, sentinel included."""
    return ranked(corridor_prof, [F.desc("n"), F.asc("corridor")]).select(
        "rank", "corridor", "n", "zone", "density_norm"
    )


def approx_duration_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate per-cause median and p75 of valid durations, bounded memory per group."""
    return (
        clean.where("duration_ok")
        .groupBy("cause")
        .agg(
            F.count(F.lit(1)).alias("n_valid"),
            F.percentile_approx("duration_hr", [0.5, 0.75], accuracy).alias("_q"),
        )
        .select("cause", "n_valid", F.col("_q")[0].alias("median_hr"), F.col("_q")[1].alias("p75_hr"))
    )

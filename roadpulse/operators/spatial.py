"""Map layers: the incident grid, heat layers and staging points per corridor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.text import is_blank
from roadpulse.operators.profiles import _mean, exact_mean, ranked, top_per_group


def heat_grid(clean: DataFrame, decimals: int = 3, limit: int = 4000) -> DataFrame:
    """Incidents per grid cell (coordinates scaled by 10**decimals and rounded half
    to even) by cause and corridor; the ``limit`` largest cells, ranked."""
    scale = float(10**decimals)
    cells = (
        clean.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .select(
            (F.rint(F.col("latitude") * scale) / scale).alias("lat"),
            (F.rint(F.col("longitude") * scale) / scale).alias("lon"),
            "cause",
            "corridor",
        )
        .groupBy("lat", "lon", "cause", "corridor")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    order = [F.desc("n"), F.asc("lat"), F.asc("lon"), F.asc("cause"), F.asc("corridor")]
    return ranked(cells, order, limit).select("rank", "lat", "lon", "cause", "corridor", "n")


def heat_cause_totals(grid: DataFrame, k: int = 8) -> DataFrame:
    """Top ``k`` causes by summed cell counts of the capped grid."""
    totals = grid.groupBy("cause").agg(F.sum("n").cast("long").alias("n"))
    return ranked(totals, [F.desc("n"), F.asc("cause")], k).select("rank", "cause", "n")


def corridor_heat(grid: DataFrame, corridor_prof: DataFrame, corridor: str | None = None) -> DataFrame:
    """Capped grid cells of one corridor (or all) with a display weight and the centroid."""
    cells = grid if corridor is None else grid.where(F.col("corridor") == F.lit(corridor))
    centroids = corridor_prof.select(
        "corridor", F.col("lat").alias("centroid_lat"), F.col("lon").alias("centroid_lon")
    )
    return cells.join(centroids, "corridor", "left").select(
        "lat",
        "lon",
        "cause",
        "corridor",
        "n",
        F.least(F.lit(3.0) + F.lit(1.4) * F.sqrt(F.col("n").cast("double")), F.lit(16.0)).alias("weight"),
        "centroid_lat",
        "centroid_lon",
    )


def _points(rows: DataFrame, name_col: str, k: int) -> DataFrame:
    lat_sum, lat_cnt = exact_mean(F.col("latitude"))
    lon_sum, lon_cnt = exact_mean(F.col("longitude"))
    groups = (
        rows.groupBy("corridor", F.col(name_col).alias("name"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            lat_sum.alias("_lat_s"),
            lat_cnt.alias("_lat_c"),
            lon_sum.alias("_lon_s"),
            lon_cnt.alias("_lon_c"),
        )
        .where(F.col("_lat_c") > 0)
        .select("corridor", "name", "n", _mean("_lat_s", "_lat_c", 5).alias("lat"), _mean("_lon_s", "_lon_c", 5).alias("lon"))
    )
    return top_per_group(groups, ["corridor"], [F.desc("n"), F.asc("name")], k).select(
        "corridor", "rank", "name", "lat", "lon", "n"
    )


def junction_points(clean: DataFrame, k: int = 6) -> DataFrame:
    """Up to ``k`` busiest non-blank junctions per corridor with mean positions."""
    return _points(clean.where(~is_blank(F.col("junction"))), "junction", k)


def station_points(clean: DataFrame, k: int = 4) -> DataFrame:
    """Up to ``k`` busiest police stations per corridor; names are kept untrimmed."""
    return _points(clean.where(F.col("police_station").isNotNull()), "police_station", k)


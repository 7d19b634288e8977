"""Where to keep response crews: stations that reach the most incidents together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.geo import arc_metres, cell_of, cells_near, located, position
from roadpulse.functions.text import strip_ws
from roadpulse.operators.profiles import exact_mean
from roadpulse.session import Workspace


def station_positions(clean: DataFrame) -> DataFrame:
    """Each named station at the mean position of its incidents."""
    name = strip_ws(F.col("police_station"))
    lat, lon = exact_mean(F.col("latitude")), exact_mean(F.col("longitude"))
    sums = clean.groupBy(name.alias("station")).agg(lat[0].alias("lat"), lon[0].alias("lon"), lat[1].alias("n")).where("station != ''")
    return sums.select("station", *[(F.col(c).cast("double") / F.col("n")).alias(c) for c in ("lat", "lon")])


def reached_groups(clean: DataFrame, stations: DataFrame, radius_m: float) -> DataFrame:
    """Incidents counted by the exact set of ``stations`` that reach them.

    Incidents at one place count together before they meet the stations.
    """
    size = 2 * radius_m
    spots = clean.groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("n"))
    spots = spots.select("n", "latitude", "longitude", position(F.col("latitude"), F.col("longitude")).alias("spot")).withColumn("cell", cell_of(F.col("spot"), size))
    near = stations.select("station", position(F.col("lat"), F.col("lon")).alias("home"))
    near = near.select("station", "home", F.explode(cells_near(F.col("home"), size, radius_m * 1.001)).alias("cell"))
    return (
        spots.join(near, "cell")
        .where(arc_metres(F.col("spot"), F.col("home")) <= radius_m)
        .groupBy("latitude", "longitude", "n").agg(F.array_sort(F.collect_set("station")).alias("stations"))
        .groupBy("stations").agg(F.sum("n").alias("n"))
    )


def place_crews(clean: DataFrame, radius_km: float = 2.0) -> DataFrame:
    """Stations in the order in which each brings the most incidents that no earlier one reaches.

    Columns: ``rank``, ``station``, ``lat``, ``lon``, ``added``, ``covered``.  Ties go to the
    smaller name.  Incidents without a position on Earth don't count.  The first k stations
    reach at least 63 % of what any k could.

    A station that brings more than every station it shares incidents with will be chosen
    before them whatever happens elsewhere, so all such stations are settled in one round.
    """
    space = Workspace(clean.sparkSession, "crews")
    known = space.save(clean.where(located(F.col("latitude"), F.col("longitude"))).select("police_station", "latitude", "longitude"), "incidents")
    stations = space.save(station_positions(known), "stations")
    groups = space.save(reached_groups(known, stations, radius_km * 1000), "groups0")
    number = 0
    while not groups.isEmpty():
        each = groups.select("stations", F.explode("stations").alias("station"))
        added = groups.select("n", F.explode("stations").alias("station")).groupBy("station").agg(F.sum("n").alias("added"))
        added = space.save(added, f"added{number}")
        rivals = each.join(added, "station").withColumn("first", F.struct("added", "station"))
        # The greatest gain wins, then the least name; both are compared within every group that a station reaches.
        best = rivals.groupBy("stations").agg(F.min_by("station", F.struct(-F.col("added"), F.col("station"))).alias("best"))
        won = each.join(best, "stations").groupBy("station").agg(F.bool_and(F.col("station") == F.col("best")).alias("won")).where("won")
        won = space.save(won.join(added, "station").select("station", "added"), f"won/round={number}")
        taken = each.join(won, "station", "left_semi").select("stations").distinct()
        number += 1
        groups = space.save(groups.join(taken, "stations", "left_anti"), f"groups{number}")
    if not number:
        return clean.sparkSession.createDataFrame([], "rank int, station string, lat double, lon double, added bigint, covered bigint")
    order = Window.orderBy(F.desc("added"), F.asc("station"))
    chosen = clean.sparkSession.read.parquet(f"{space.path}/won").drop("round")
    return chosen.join(stations, "station").select(
        F.row_number().over(order).cast("int").alias("rank"), "station", "lat", "lon", "added", F.sum("added").over(order).alias("covered")
    )

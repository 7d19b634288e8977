"""Shortest ways round closed corridors, over a road network spread across the cluster.

Every stretch of a closed corridor starts a search of its own, from both of its ends at
once.  A search knows the junctions it has reached and their distance from either end.
Each round all searches move one link further, by a join with the links and one
aggregation, so no task ever holds the network.  A way round is rarely longer than a few
blocks, and a search goes no further than half of the best way found so far; what all
searches hold together grows with the number of links, not with its square.

Where a closed corridor divides the network there is no way round, and a search would go
through a whole part of it to find out.  Searches that have found nothing after some
rounds are therefore checked against the network's connected components.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from roadpulse.operators.components import components
from roadpulse.session import Workspace

#: Distance from an end, the round that found it, and the link and junction before.
LABEL = "struct<dist: bigint, round: int, link: bigint, before: bigint>"
#: Steps of a route that one job follows back.
STEPS_PER_JOB = 6
#: Rounds after which searches without any way so far are checked for one.
ROUNDS_BEFORE_CHECK = 12


def _label(dist: Column, found: int, link: Column, before: Column) -> Column:
    return F.struct(dist.alias("dist"), F.lit(found).alias("round"), link.alias("link"), before.alias("before")).cast(LABEL)


def _open_steps(links: DataFrame) -> DataFrame:
    """Every link that a route may use, once in each direction."""
    usable = links.where("length_m >= 1 and from_node != to_node")
    there, back = (F.struct(F.col(a).alias("node"), F.col(b).alias("next")) for a, b in (("from_node", "to_node"), ("to_node", "from_node")))
    return usable.select(F.inline(F.array(there, back)), F.col("corridor").alias("on"), F.col("link_id").alias("link"), "length_m")


def _advance(state: DataFrame, steps: DataFrame, best: DataFrame, number: int) -> DataFrame:
    """Move every search that is still open one link further from both ends."""
    none = F.lit(None).cast(LABEL)
    state = state.join(best, "search")

    def worth_going_on(side: str) -> Column:
        return (F.col(f"{side}.round") == number - 1) & (F.col("best").isNull() | (2 * F.col(f"{side}.dist") < F.col("best")))

    front = state.select(
        "search", "corridor", "node",
        F.when(worth_going_on("head"), F.col("head.dist")).alias("head"), F.when(worth_going_on("tail"), F.col("tail.dist")).alias("tail"),
    ).where("head is not null or tail is not null")

    def offer(side: str) -> Column:
        label = _label(F.col(side) + F.col("length_m"), number, F.col("link"), F.col("node"))
        return F.when(F.col(side).isNotNull(), label).otherwise(none).alias(side)

    offers = front.join(steps, "node").where(~F.col("on").eqNullSafe(F.col("corridor"))).select(
        "search", "corridor", F.col("next").alias("node"), offer("head"), offer("tail")
    )
    # The least label has the least distance; of equal ones the older stays, so each is passed on once.
    reached = state.select("search", "corridor", "node", "head", "tail").unionByName(offers)
    return reached.groupBy("search", "corridor", "node").agg(F.min("head").alias("head"), F.min("tail").alias("tail"))


def _progress(state: DataFrame, number: int) -> DataFrame:
    """Per search: the best way so far, where its halves meet, and whether a shorter one is possible.

    While no way is known, a search ends as soon as one side finds nothing new, since the
    other end isn't in its part of the network.  A shorter way than the best would have
    its middle on a link that both sides reach within half of the best.
    """
    total = F.col("head.dist") + F.col("tail.dist")
    fresh = [F.min(F.when(F.col(f"{side}.round") == number, F.col(f"{side}.dist"))).alias(side) for side in ("head", "tail")]
    meeting = F.min(F.when(total.isNotNull(), F.struct(total.alias("dist"), F.col("node"), F.greatest("head.round", "tail.round").alias("steps"))))
    return state.groupBy("search").agg(meeting.alias("meeting"), *fresh).select(
        "search", F.col("meeting.dist").alias("best"), F.col("meeting.node").alias("node"), F.col("meeting.steps").alias("steps"),
        F.when(F.col("meeting").isNull(), F.col("head").isNotNull() & F.col("tail").isNotNull())
        .otherwise(F.coalesce(2 * F.least("head", "tail") < F.col("meeting.dist"), F.lit(False))).alias("open"),
    )


def _divided(searches: DataFrame, steps: DataFrame, space: Workspace) -> DataFrame:
    """Those of ``searches`` (``search``, ``corridor`` and its ends ``a`` and ``b``) without any way round.

    Links that stay open in all searches are joined into parts first.  What is left to
    look at per closed corridor are the other corridors' links between such parts.
    """
    closed = space.save(searches.select("corridor").distinct(), "closed")
    once = steps.where("node < next").select("on", F.col("node").alias("a"), F.col("next").alias("b"))
    on_closed = F.col("on") == F.col("corridor")
    parts = components(once.join(closed, on_closed, "left_anti"), space, "parts")

    def by_part(rows: DataFrame) -> DataFrame:
        for end in ("a", "b"):
            part = parts.select(F.col("node").alias(end), "component")
            rows = rows.join(part, end, "left").withColumn(end, F.coalesce("component", end)).drop("component")
        return rows

    between = space.save(by_part(once.join(closed, on_closed, "left_semi")).where("a != b").distinct(), "between")
    # A part is a node of its own for every closed corridor.  Equal hashes could only join nodes, and such a search goes on.
    own = [F.xxhash64("corridor", end).alias(end) for end in ("a", "b")]
    reach = components(closed.join(between, F.col("corridor") != F.col("on")).select(*own), space, "reach")
    ends = by_part(searches).select("search", *own)
    for end in ("a", "b"):
        ends = ends.join(reach.select(F.col("node").alias(end), F.col("component").alias(f"{end}_reach")), end, "left")
    return ends.where(F.coalesce("a_reach", "a") != F.coalesce("b_reach", "b")).select("search")


def _follow(found: DataFrame, labels: DataFrame, space: Workspace) -> DataFrame:
    """The links of each route, followed from where its halves meet back to both ends."""
    sides = [F.struct(F.lit(side).alias("side"), F.col(f"{side}.link").alias("link"), F.col(f"{side}.before").alias("before")) for side in ("head", "tail")]
    trail = space.save(labels.select("search", "node", F.inline(F.array(*sides))).where("link is not null"), "trail")
    longest = found.agg(F.max("steps")).first()[0] or 0
    walk = found.where("best is not null").select(
        "search", "node", F.explode(F.array(F.lit("head"), F.lit("tail"))).alias("side"), F.array().cast("array<bigint>").alias("links")
    )
    for step in range(1, longest + 1):
        walk = walk.join(trail, ["search", "node", "side"], "left").select(
            "search", "side", F.coalesce("before", "node").alias("node"),
            F.when(F.col("link").isNull(), F.col("links")).otherwise(F.array_append("links", F.col("link"))).alias("links"),
        )
        if step % STEPS_PER_JOB == 0:
            walk = space.save(walk, f"walk{step}")
    halves = [F.max(F.when(F.col("side") == side, F.col("links"))) for side in ("head", "tail")]
    return walk.groupBy("search").agg(F.concat(F.reverse(halves[0]), halves[1]).alias("detour_links"))


def closure_detours(links: DataFrame) -> DataFrame:
    """The shortest way round every stretch of a named corridor when that whole corridor is closed.

    Links can be used both ways, unless their length is unknown or below a metre.  A
    corridor is all links with exactly the same name; null and empty names are none.
    ``detour_m`` and ``detour_links`` are null where no way round exists, and 0 and empty
    where a stretch begins and ends at the same junction.  ``link_id`` must be unique.
    """
    space = Workspace(links.sparkSession, "detours")
    named = links.where("corridor is not null and corridor != ''")
    steps = space.save(_open_steps(links), "steps")
    start, none = _label(F.lit(0), 0, F.lit(None), F.lit(None)), F.lit(None).cast(LABEL)
    ends = F.array(
        F.struct(F.col("from_node").alias("node"), start.alias("head"), none.alias("tail")),
        F.struct(F.col("to_node").alias("node"), none.alias("head"), start.alias("tail")),
    )
    searches = named.where("from_node != to_node").select(F.col("link_id").alias("search"), "corridor", F.inline(ends))
    state = space.save(searches, "labels/at=0")
    best = state.select("search", F.lit(None).cast("bigint").alias("best")).distinct()
    number, left = 0, 1
    while left:
        number += 1
        state = space.save(_advance(state, steps, best, number), f"labels/at={number}")
        seen = Observation()
        progress = _progress(state, number)
        if number == ROUNDS_BEFORE_CHECK:
            progress = space.save(progress, "before-check")
            ends = named.select(F.col("link_id").alias("search"), "corridor", F.col("from_node").alias("a"), F.col("to_node").alias("b"))
            divided = _divided(space.save(progress.where("open and best is null").select("search").join(ends, "search"), "unsettled"), steps, space)
            progress = progress.join(divided.withColumn("divided", F.lit(True)), "search", "left").select(
                "search", "best", "node", "steps", (F.col("open") & F.col("divided").isNull()).alias("open")
            )
        progress = space.save(progress.observe(seen, F.count_if("open").alias("left")), f"progress/at={number}")
        best, left = progress.where("open").select("search", "best"), seen.get.get("left", 0)
    found = links.sparkSession.read.parquet(f"{space.path}/progress").where("not open")
    labels = links.sparkSession.read.parquet(f"{space.path}/labels").join(found.select("search", "at"), ["search", "at"])
    routes = _follow(found, labels, space)
    ways = found.select("search", "best").join(routes, "search", "left").withColumnRenamed("search", "link_id")
    same = F.col("from_node") == F.col("to_node")
    detour = F.when(same, 0).otherwise(F.col("best")).cast("bigint")
    return named.join(ways, "link_id", "left").select(
        "link_id", "corridor", "length_m", detour.alias("detour_m"), (detour - F.col("length_m")).alias("extra_m"),
        F.when(same, F.array().cast("array<bigint>")).otherwise(F.col("detour_links")).alias("detour_links"),
    )

"""Incidents that began near another one while it was still open."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.geo import AXES, EARTH_RADIUS_M, arc_metres, cell_of, cells_near, located, position
from roadpulse.session import Workspace

SLOT_MICROS = 24 * 3_600_000_000
#: Pairs compared at once: their distances stay in the processor's cache.
PAIRS = 1 << 18


def _share(rows: DataFrame, sizes: DataFrame, own: str, other: str) -> DataFrame:
    """Deal the rows of each busy cell into parts, one copy for every part of the other side."""
    part = F.pmod(F.xxhash64("incident_id"), F.col(f"{own}_parts"))
    return rows.join(sizes, ["cell", "slot"]).select(
        rows["*"], part.alias(f"{own}_part"), F.explode(F.sequence(F.lit(0), F.col(f"{other}_parts") - 1)).alias(f"{other}_part")
    )


def _blocks(place: np.ndarray, start: np.ndarray, size: float) -> Iterator[np.ndarray]:
    """Places of incidents that lie close together in space and time, some hundred at a time."""
    square = np.floor(place / size)
    order = np.lexsort((start, *square))
    new = np.any(square[:, order[1:]] != square[:, order[:-1]], axis=0)
    for some in np.split(order, np.flatnonzero(new) + 1):
        yield from np.split(some, range(256, len(some), 256))


def _meet(later: pa.Table, earlier: pa.Table, radius_m: float) -> pa.Table:
    """How many of ``earlier`` were open near each of ``later``, and which of them started first."""
    earlier = earlier.sort_by([("opened", "ascending"), ("primary_id", "ascending")])
    place, site = (np.stack([table[axis].to_numpy() for axis in AXES]) for table in (later, earlier))
    start, opened, closed = later["start"].to_numpy(), earlier["opened"].to_numpy(), earlier["closed"].to_numpy()
    chord = 2 * EARTH_RADIUS_M * math.sin(min(radius_m / (2 * EARTH_RADIUS_M), math.pi / 2))
    count, first = np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
    whole = len(start) * len(opened) <= PAIRS
    for block in [np.arange(len(start))] if whole else _blocks(place, start, radius_m):
        near = np.arange(len(opened))
        if not whole:
            near = near[: np.searchsorted(opened, start[block].max())]
            near = near[closed[near] > start[block].min()]
            for here, there in zip(place[:, block], site, strict=True):
                near = near[np.abs(there[near] - (here.min() + here.max()) / 2) <= (here.max() - here.min()) / 2 + radius_m]
        if not len(near):
            continue
        rows = max(1, PAIRS // len(near))
        for part in np.split(block, range(rows, len(block), rows)):
            square = sum((there[near] - here[part, None]) ** 2 for here, there in zip(place, site, strict=True))
            open_near = (square <= chord * chord) & (opened[near] < start[part, None]) & (closed[near] > start[part, None])
            count[part], first[part] = open_near.sum(axis=1), near[open_near.argmax(axis=1)]
    found = np.flatnonzero(count)
    chosen = earlier.take(first[found])
    return pa.table({
        "incident_id": later["incident_id"].take(found), "opened": chosen["opened"],
        "primary_id": chosen["primary_id"], "open_nearby": count[found],
    })


def secondary_incidents(clean: DataFrame, radius_m: float = 500.0, part_rows: int = 20_000) -> DataFrame:
    """One row per incident that started within ``radius_m`` of others still open then.

    Only incidents with a valid duration can be the earlier one.  ``open_nearby`` counts
    them; the primary is the one that started first, then the one with the smallest id.

    Incidents meet in cells of space and time.  Both sides of a busy cell are dealt into
    parts of about ``part_rows``, and every part of one side meets every part of the other,
    so no task gets a whole cell.  Pairs are counted where they meet and never stored.
    """
    space = Workspace(clean.sparkSession, "secondary")
    size = 8 * radius_m
    micros = F.unix_micros("start_ts")
    rows = clean.where("start_ts is not null").where(located(F.col("latitude"), F.col("longitude"))).select(
        "incident_id", "cause", micros.alias("start"), "duration_ok", F.unix_micros("end_ts").alias("end"),
        position(F.col("latitude"), F.col("longitude")).alias("place"),
    )
    rows = space.save(rows, "incidents")

    def slot(at: Column) -> Column:
        return F.floor(at / F.lit(SLOT_MICROS))

    later = rows.select("incident_id", "start", "place.*", cell_of(F.col("place"), size).alias("cell"), slot(F.col("start")).alias("slot"))
    earlier = rows.where("duration_ok and end > start").select(
        "incident_id", F.col("start").alias("opened"), F.col("end").alias("closed"), "place.*",
        F.explode(cells_near(F.col("place"), size, radius_m * 1.001)).alias("cell"),
    ).select("*", F.explode(F.sequence(slot(F.col("opened")), slot(F.col("closed")))).alias("slot"))
    counts = [side.groupBy("cell", "slot").agg(F.ceil(F.count(F.lit(1)) / part_rows).alias(f"{name}_parts")) for side, name in ((later, "later"), (earlier, "earlier"))]
    sizes = space.save(counts[0].join(counts[1], ["cell", "slot"]), "sizes")
    keys = ["cell", "slot", "later_part", "earlier_part"]
    theirs = _share(earlier, sizes, "earlier", "later").withColumnRenamed("incident_id", "primary_id")
    met = _share(later, sizes, "later", "earlier").groupBy(*keys).cogroup(theirs.groupBy(*keys)).applyInArrow(
        lambda a, b: _meet(a, b, radius_m), "incident_id long, opened long, primary_id long, open_nearby long"
    )
    found = met.groupBy("incident_id").agg(F.min(F.struct("opened", "primary_id")).alias("first"), F.sum("open_nearby").alias("open_nearby"))
    primary = rows.select(F.col("incident_id").alias("primary_id"), F.col("cause").alias("primary_cause"), F.col("place").alias("site"))
    return (
        found.select("incident_id", "first.*", "open_nearby").join(rows, "incident_id").join(primary, "primary_id")
        .select(
            "incident_id", "cause", "primary_id", "primary_cause", ((F.col("start") - F.col("opened")) / 60_000_000).alias("minutes_after"),
            arc_metres(F.col("place"), F.col("site")).alias("distance_m"), "open_nearby",
        )
    )

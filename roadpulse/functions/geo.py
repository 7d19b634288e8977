"""Distances on the sphere, and cells to find neighbours by equality.

Points become metres from the Earth's centre.  Cells are cubes of that space, so
neighbours across the date line or round a pole need no special treatment.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")


def located(lat: Column, lon: Column) -> Column:
    """Whether both coordinates are known and on Earth."""
    return F.coalesce(lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0), F.lit(False))


def position(lat: Column, lon: Column) -> Column:
    """A point in space as a struct of metres along three axes."""
    north, east = F.radians(lat), F.radians(lon)
    parts = (F.cos(north) * F.cos(east), F.cos(north) * F.sin(east), F.sin(north))
    return F.struct(*[(part * EARTH_RADIUS_M).alias(axis) for axis, part in zip(AXES, parts)])


def arc_metres(a: Column, b: Column) -> Column:
    """Great-circle distance between two positions."""
    chord = F.sqrt(sum(((a[axis] - b[axis]) * (a[axis] - b[axis]) for axis in AXES), F.lit(0.0)))
    return 2 * EARTH_RADIUS_M * F.asin(F.least(chord / (2 * EARTH_RADIUS_M), F.lit(1.0)))


def cell_of(point: Column, size: float) -> Column:
    """The cube that a position lies in."""
    return F.struct(*[F.floor(point[axis] / size).alias(axis) for axis in AXES])


def cells_near(point: Column, size: float, reach: float) -> Column:
    """Every cube that may hold a position at most ``reach`` metres away."""
    spans = [F.sequence(F.floor((point[axis] - reach) / size), F.floor((point[axis] + reach) / size)) for axis in AXES]

    def cells(x: Column) -> Column:
        return F.flatten(F.transform(spans[1], lambda y: F.transform(spans[2], lambda z: F.struct(x.alias("x"), y.alias("y"), z.alias("z")))))

    return F.flatten(F.transform(spans[0], cells))

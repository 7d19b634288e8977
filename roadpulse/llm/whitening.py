"""Whiten embeddings: centre them, turn them to their main directions, give each unit variance.

Entries become whole numbers, so that sums over any number of vectors are exact and do not
depend on how Spark splits them.  The covariance has one row per dimension, however many
vectors there are; its eigenvectors are found on the driver and go to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.spectral import EPS, eigenvectors

#: Entries beyond this size don't fit the exact sums.
LARGEST = float(1 << 24)
#: An entry c stands for floor(STEPS * c) + SHIFT.
STEPS, SHIFT = 64, 1_000_000


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` of the rows whose vector has entries, all of them finite numbers."""
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    rows = table.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    return rows.where(F.col("vector").isNotNull() & (F.size("vector") > 0) & F.coalesce(fine, F.lit(False)))


def _whole(column: pa.Array, width: int) -> np.ndarray:
    """The vectors of one Arrow column as rows of whole numbers."""
    return np.floor(STEPS * column.flatten().to_numpy(zero_copy_only=False)).astype(np.int64).reshape(-1, width) + SHIFT


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per width of vector, their number and the sum of each dimension."""
    for batch in batches:
        widths = np.diff(batch["vector"].offsets.to_numpy())
        for width in np.unique(widths):
            x = _whole(batch["vector"].filter(pa.array(widths == width)), int(width))
            size = len(x)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(width, v, np.int64)) for v in (width, size)] + [pa.array(np.arange(width)), pa.array(x.sum(0))],
                ["width", "n", "at", "total"],
            )


def exact_products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` in Python integers, for up to two million rows of entries below 2**32.

    Each entry is cut into two halves of 16 bits, whose products sum exactly in floating point.
    """
    low, high = (x & 0xFFFF).astype(float), (x >> 16).astype(float)
    cross = high.T @ low
    parts = [(high.T @ high, 32), (cross + cross.T, 16), (low.T @ low, 0)]
    return sum(part.astype(np.int64).astype(object) << by for part, by in parts)


def _products(batches: Iterator[pa.RecordBatch], centre: np.ndarray) -> Iterator[pa.RecordBatch]:
    """This task's sums of products of dimensions, centred."""
    total = None
    for batch in batches:
        if len(batch):
            now = exact_products(_whole(batch["vector"], len(centre)) - centre)
            total = now if total is None else total + now
    if total is not None:
        row, column = np.triu_indices(len(centre))
        values = pa.array([Decimal(v) for v in total[row, column]], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(column), values], ["i", "j", "total"])


@dataclass
class Whitening:
    """A fitted map to components of unit variance.

    ``totals`` are exact sums over ``n`` vectors; ``components`` are columns of length 1
    with the variances ``values``, in falling order, of all ``variance`` there is.
    """

    n: int
    totals: list[int]
    components: np.ndarray
    values: np.ndarray
    variance: float

    def __post_init__(self):
        self.centre = np.array([t // self.n for t in self.totals], np.int64)
        self.rest = np.array([t % self.n for t in self.totals], np.int64)

    def apply(self, column: pa.Array) -> np.ndarray:
        """Whitened vectors as rows."""
        centred = _whole(column, len(self.totals)) - self.centre - self.rest / self.n
        return centred @ (self.components / np.sqrt(self.values))

    def deviation(self, column: pa.Array) -> list[int]:
        """For each vector x, the exact sum of ``(n * x - totals) ** 2`` over its dimensions."""
        x = (_whole(column, len(self.totals)) - self.centre).astype(object)
        return (((self.n * x - self.rest.astype(object)) ** 2).sum(1)).tolist()


def fit_whitening(vectors: DataFrame, components: int = 32) -> Whitening | None:
    """Fit on all of ``vectors`` (``id``, ``vector``) of the commonest width, the greater on a tie.

    Directions without variance can't be scaled to 1 and are left out, so there may be fewer
    than ``components``.  Without vectors there is nothing to fit.
    """
    sums = vectors.select("vector").mapInArrow(_sums, "width long, n long, at long, total long")
    sums = sums.groupBy("width", "at").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    commonest = sums.where("at = 0").orderBy(F.desc("n"), F.desc("width")).first()
    if commonest is None:
        return None
    width, n = int(commonest["width"]), int(commonest["n"])
    totals = [int(r["total"]) for r in sums.where(F.col("width") == width).orderBy("at").collect()]
    centre, rest = np.array([t // n for t in totals], np.int64), [t % n for t in totals]
    pairs = (
        vectors.where(F.size("vector") == width).select("vector")
        .mapInArrow(lambda x: _products(x, centre), "i long, j long, total decimal(38,0)")
        .groupBy("i", "j").agg(F.sum("total").alias("total")).collect()
    )
    covariance = np.empty((width, width))
    for i, j, total in pairs:
        covariance[i, j] = covariance[j, i] = (n * int(total) - rest[i] * rest[j]) / (n * n)
    values, directions = eigenvectors(covariance)
    kept = min(components, int((values > 100 * width * EPS * max(values[0], 0)).sum()))
    return Whitening(n, totals, directions[:, :kept], values[:kept], float(np.trace(covariance)))


def _whiten(batches: Iterator[pa.RecordBatch], fitted: Whitening) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        white = fitted.apply(batch["vector"])
        offsets = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
        deviation = pa.array([Decimal(v) for v in fitted.deviation(batch["vector"])], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays(
            [batch["id"], deviation, pa.ListArray.from_arrays(pa.array(offsets), pa.array(white.ravel()))],
            ["id", "deviation", "whitened"],
        )


def whiten(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """One row per vector of the fitted width: ``id``, exact ``deviation``, ``whitened`` array."""
    rows = vectors.where(F.size("vector") == len(fitted.totals)).withColumn("id", F.col("id").cast("long"))
    return rows.mapInArrow(lambda x: _whiten(x, fitted), "id long, deviation decimal(38,0), whitened array<double>")


def _moments(batches: Iterator[pa.RecordBatch], fitted: Whitening) -> Iterator[pa.RecordBatch]:
    size = len(fitted.values)
    total = np.zeros((size + 1, size))
    for batch in batches:
        white = fitted.apply(batch["vector"])
        total += np.vstack([white.T @ white, white.sum(0)])
    row, column = np.indices(total.shape)
    yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (row, column, total)], ["i", "j", "total"])


def identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    """How far the whitened vectors' covariance is from the identity, in its worst entry."""
    size = len(fitted.values)
    if not size:
        return 0.0
    sums = (
        vectors.where(F.size("vector") == len(fitted.totals)).select("vector")
        .mapInArrow(lambda x: _moments(x, fitted), "i long, j long, total double")
        .groupBy("i", "j").agg(F.sum("total").alias("total")).collect()
    )
    moments = np.zeros((size + 1, size))
    for i, j, total in sums:
        moments[i, j] = total / fitted.n
    return float(np.abs(moments[:-1] - np.outer(moments[-1], moments[-1]) - np.eye(size)).max())


def whitened_components(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 32) -> DataFrame:
    """One row per vector and component: ``id``, ``component`` (from 1), ``n``, ``deviation``,
    ``whitened``, ``explained`` (share of all variance), ``identity_error``.

    Null and empty vectors, those with entries that are null, not finite or beyond
    ``LARGEST``, and those of an uncommon width are left out.  Repeated rows all count and
    all return; other columns are ignored.  Vectors that don't vary have no components, so no rows.
    """
    vectors = usable_vectors(table, id_col, vector_col)
    fitted = fit_whitening(vectors, components)
    schema = "id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if fitted is None or not len(fitted.values):
        return table.sparkSession.createDataFrame([], schema)
    shares = F.array(*[F.lit(float(v / fitted.variance)) for v in fitted.values])
    error = identity_error(vectors, fitted)
    return whiten(vectors, fitted).select("id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
        shares[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"),
    )


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """The main components of every embedding in ``folder``; a deviation too large for a bigint is null."""
    out = whitened_components(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return out.withColumn("deviation", F.col("deviation").try_cast("long")).withColumnRenamed("id", "vec_id")

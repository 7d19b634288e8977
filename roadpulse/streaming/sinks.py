"""Idempotent micro-batch sinks.

Every micro-batch is written to its own ``epoch=<id>`` folder, replacing any
earlier attempt of the same epoch.  A batch that is replayed after a failure or
a restart therefore rewrites exactly the same rows instead of adding them
twice, and the streaming checkpoint records which epochs are complete.
Readers take the latest version per key across epochs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from roadpulse.sources.tables import folder_numbers


class EpochLog:
    """A folder of per-epoch Parquet outputs of one streaming query."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def epoch_path(self, epoch_id: int) -> str:
        return f"{self.path}/epoch={int(epoch_id)}"

    def write(self, batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(self.epoch_path(epoch_id))

    def epochs(self, spark: SparkSession) -> list[int]:
        """Completely written epochs, ascending."""
        return folder_numbers(spark, self.path, "epoch", "_SUCCESS")

    def read(self, spark: SparkSession, after: int = -1) -> DataFrame | None:
        """Rows of the epochs later than ``after``; None while nothing was written."""
        try:
            log = spark.read.option("basePath", self.path).parquet(f"{self.path}/epoch=*")
        except AnalysisException:
            return None
        return log.where(F.col("epoch") > after)

    def _snapshots(self, spark: SparkSession) -> list[int]:
        return folder_numbers(spark, f"{self.path}-snapshots", "run", "epoch=*/incidents/_SUCCESS")

    def _current(self, spark: SparkSession) -> str | None:
        runs = self._snapshots(spark)
        return f"{self.path}-snapshots/run={runs[-1]}" if runs else None

    def compacted(self, spark: SparkSession) -> int:
        """The last epoch that the current snapshot holds, -1 without a snapshot."""
        current = self._current(spark)
        return folder_numbers(spark, current, "epoch")[-1] if current else -1

    def snapshot(self, spark: SparkSession, table: str) -> DataFrame | None:
        """A table of the current snapshot."""
        current = self._current(spark)
        return spark.read.parquet(f"{current}/epoch={self.compacted(spark)}/{table}") if current else None

    def new_snapshot(self, spark: SparkSession, epoch_id: int) -> str:
        """An unused folder for a snapshot of all epochs up to ``epoch_id``."""
        runs = folder_numbers(spark, f"{self.path}-snapshots", "run")
        return f"{self.path}-snapshots/run={max(runs, default=0) + 1}/epoch={epoch_id}"

    def _latest(self, spark: SparkSession, keys: Sequence[str], order: Sequence[str], last: int | None = None) -> DataFrame | None:
        """The greatest row per key with its epoch, from the last fold and the epochs after it."""
        folds = folder_numbers(spark, f"{self.path}-folded", "epoch", "_SUCCESS")
        log = self.read(spark, after=folds[-1] if folds else -1)
        if log is None:
            return None
        if last is not None:
            log = log.where(F.col("epoch") <= last)
        if folds:
            log = log.unionByName(spark.read.parquet(f"{self.path}-folded/epoch={folds[-1]}").withColumnRenamed("of_epoch", "epoch"))
        payload = [c for c in log.columns if c not in keys]
        ranked = F.struct(*[F.col(c) for c in order], F.col("epoch"))
        return (
            log.groupBy(*keys)
            .agg(F.max_by(F.struct(*[F.col(c) for c in payload]), ranked).alias("_row"))
            .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in payload])
        )

    def latest(self, spark: SparkSession, keys: Sequence[str], order: Sequence[str]) -> DataFrame | None:
        """Per key, the row that is greatest by ``order`` (then by epoch)."""
        rows = self._latest(spark, keys, order)
        return None if rows is None else rows.drop("epoch")

    def fold(self, spark: SparkSession, keys: Sequence[str], order: Sequence[str], every: int = 50) -> None:
        """Once ``every`` epochs have come since the last fold, write the latest row per key,
        so that readers scan one row per key and the few epochs after it.

        Use the keys and order of ``latest``.  Folded epochs stay on disk, unread; remove them with the storage's own rules.
        """
        folds, epochs = folder_numbers(spark, f"{self.path}-folded", "epoch", "_SUCCESS"), self.epochs(spark)
        if len([e for e in epochs if not folds or e > folds[-1]]) >= every:
            rows = self._latest(spark, keys, order, epochs[-1])
            rows.withColumnRenamed("epoch", "of_epoch").write.mode("overwrite").parquet(f"{self.path}-folded/epoch={epochs[-1]}")

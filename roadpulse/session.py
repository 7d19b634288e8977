"""Session helpers: a local session for development and the shared work folder.

Jobs that must persist intermediate results (clean incident tables, streaming
checkpoints, materialised profile bundles) write under the folder the cluster
names in ``spark.checkpoint.dir``.  Only when none is configured and Spark runs
in local mode do we create one ourselves; on a cluster a missing setting is an
error, because a machine-local folder would not be visible to other executors.
"""

from __future__ import annotations

import atexit
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, app: str = "roadpulse") -> SparkSession:
    """A local session with the settings every job here assumes work well."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up when missing in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs need a shared folder visible to all executors"
            )
        configured = tempfile.mkdtemp(prefix="roadpulse-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/roadpulse/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder under the shared checkpoint
    folder and read it back: one job, lineage cut, and later reads keep column
    pruning and filter pushdown (a checkpointed RDD has neither).  The folder
    goes when the Python process ends."""
    return Workspace(df.sparkSession, name).save(df, "table")


class Workspace:
    """Temporary tables of one run, under the shared checkpoint folder.

    ``save`` writes a table as Parquet and reads it back, which cuts the lineage
    and survives lost executors.  ``drop`` removes tables that nothing will read
    again; what is left goes when the Python process ends.  Only folders written
    here are ever removed.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.path = run_folder(spark, name)
        self._tables: set[str] = set()
        atexit.register(self.close)

    def save(self, df: DataFrame, table: str) -> DataFrame:
        path = f"{self.path}/{table}"
        df.write.parquet(path)
        self._tables.add(table)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *tables: str) -> None:
        for table in self._tables & set(tables):
            _delete(self.spark, f"{self.path}/{table}")
            self._tables.discard(table)

    def close(self) -> None:
        """Remove every table that is left; a stopped session leaves them to the cluster."""
        if self._tables and self.spark.sparkContext._jsc is not None:
            _delete(self.spark, self.path)
            self._tables.clear()


def _delete(spark: SparkSession, path: str) -> None:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)

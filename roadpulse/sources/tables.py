"""Readers of the Parquet input tables, by name and with a fixed schema."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.schema import TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``, selecting and casting its known columns
    by name; unknown extra columns are ignored."""
    schema = TABLES[name]
    df = spark.read.parquet(table_path(folder, name))
    present = set(df.columns)
    cols = [
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ]
    return df.select(*cols)


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def folder_numbers(spark: SparkSession, parent: str, name: str, marker: str = "") -> list[int]:
    """Numbers of the ``name=<number>`` folders in ``parent``, ascending; with
    ``marker``, of those that hold this file."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{parent}/{name}=*/{marker}")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [status.getPath().toString() for status in fs.globStatus(pattern) or []]
    return sorted(int(re.findall(rf"/{name}=(\d+)", path)[-1]) for path in found)


def stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read Parquet files of table ``name`` as a stream with its fixed schema.

    ``path`` is a folder of files, or a single file, which is streamed from its
    folder with a file-name filter (file sources watch folders)."""
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_directory(spark, path):
        return reader.parquet(path)
    folder, _, file_name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", file_name).parquet(folder)

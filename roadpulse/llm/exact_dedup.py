"""Exact deduplication of documents whose texts are equal apart from white space.

Copies are combined in three steps, so that one text which makes up a third of
the corpus never meets in one task: each task first combines its own rows, then
salted groups are merged, then the salts' winners are combined.  Every step
groups by the whole normalised text beside its digest.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: Separates the length from the id in a packed rank; more than twice any bigint.
ID_SPAN = Decimal(2 * 10**19)
MAX_ID = Decimal(2**63 - 1)


def _rank(size: Column, doc_id: Column) -> Column:
    """One number that is largest for the longest text, then the smallest id.
    A decimal stays in the hash aggregate's fixed-width buffer; a struct would not."""
    packed = size.cast("decimal(11,0)") * F.lit(ID_SPAN) + (F.lit(MAX_ID) - doc_id.cast("decimal(19,0)"))
    return packed.cast("decimal(38,0)")


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 32
) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when they match after deleting ASCII white space; null counts
    as empty, so null, empty and blank texts form one group.  The row with the
    longest original text stays, then the smallest id.  Rows that repeat one id
    and text are counted each and share one decision.  An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    normal = F.regexp_replace(text, WHITE_SPACE, "")
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.char_length(text).alias("size"), normal.alias("normal")
    ).withColumn("digest", F.unhex(F.sha2("normal", 256)))
    salted = (
        rows.withColumn("salt", F.pmod(F.spark_partition_id(), F.lit(salts)))
        .groupBy("digest", "normal", "salt")
        .agg(F.count(F.lit(1)).alias("n"), F.max(_rank(F.col("size"), F.col("doc_id"))).alias("best"))
    )
    winners = (
        salted.groupBy("digest", "normal")
        .agg(F.sum("n").alias("group_size"), F.max("best").alias("best"))
        .select("digest", "group_size", (F.lit(MAX_ID) - F.col("best") % F.lit(ID_SPAN)).cast("long").alias("keep_id"))
    )
    return rows.select("doc_id", "digest").join(winners, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The exact-copy decision of every document in ``folder``."""
    return exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))

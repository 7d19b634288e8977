"""Remove boilerplate lines: those that stand on many distinct sites.

A HyperLogLog sketch of sites per line merges by plain aggregation, however often
one line occurs.  Only lines whose estimate lies near the threshold get an exact
distinct count; the others are decided by their sketch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.session import Workspace


def _line_key(line: Column) -> list[Column]:
    """128 bits of a line's hash, as two columns."""
    return [F.xxhash64(line).alias("line_a"), F.xxhash64(F.lit(1), line).alias("line_b")]


def boilerplate_lines(lines: DataFrame, space: Workspace, min_sites: int, lg_registers: int = 10) -> DataFrame:
    """Keys (``line_a``, ``line_b``) of lines on at least ``min_sites`` distinct sites.

    ``lines`` has the keys and ``site``.  A sketch's relative error is about
    0.83 / sqrt(2**lg_registers); estimates within six errors of the threshold,
    and at least one site around it, are counted exactly.
    """
    margin = max(1.0, 6 * 0.83 / 2 ** (lg_registers / 2) * min_sites)
    sketched = space.save(
        lines.groupBy("line_a", "line_b")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(lg_registers))).alias("sites"))
        .where(F.col("sites") > min_sites - margin),
        "sketched",
    )
    near = sketched.where(F.col("sites") < min_sites + margin).select("line_a", "line_b")
    exact = (
        lines.join(near, ["line_a", "line_b"], "left_semi")
        .distinct()
        .groupBy("line_a", "line_b")
        .agg(F.count(F.lit(1)).alias("sites"))
        .where(F.col("sites") >= min_sites)
    )
    sure = sketched.where(F.col("sites") >= min_sites + margin)
    return sure.select("line_a", "line_b").unionByName(exact.select("line_a", "line_b"))


def drop_boilerplate(
    docs: DataFrame, min_sites: int = 10, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source"
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_lines``, ``n_removed`` and the cleaned ``text``.

    Lines end at ``\\n`` and are compared without white space at their ends; blank
    lines stay.  Every occurrence of a boilerplate line goes.  Rows without a site
    add no site to their lines, but lose boilerplate like others.  A null text stays
    null with no lines.  Rows that repeat an id lose the same lines.
    """
    space = Workspace(docs.sparkSession, "line-dedup")
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(site_col).cast("string").alias("site"), F.col(text_col).alias("text")
    )
    lines = rows.select("doc_id", "site", F.explode(F.split("text", "\n")).alias("line")).select(
        "doc_id", "site", F.regexp_replace("line", r"^\s+|\s+$", "").alias("line")
    ).where("line != ''")
    keyed = lines.select("doc_id", "site", *_line_key(F.col("line")))
    common = space.save(
        boilerplate_lines(keyed.where("site is not null").select("site", "line_a", "line_b"), space, min_sites), "common"
    )
    # Documents carry the keys of their boilerplate lines: at most as many as they have lines.
    marked = (
        keyed.select("doc_id", "line_a", "line_b")
        .join(common, ["line_a", "line_b"])
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("line_a", "line_b")).alias("gone"))
    )

    def stays(line: Column) -> Column:
        trimmed = F.regexp_replace(line, r"^\s+|\s+$", "")
        return ~F.array_contains(F.col("gone"), F.struct(*_line_key(trimmed)))

    split = F.split("text", "\n")
    # This table grows with the corpus, so it is merged at every size and never broadcast.
    cleaned = rows.join(space.save(marked, "marked").hint("merge"), "doc_id", "left").select(
        "doc_id",
        "text",
        F.coalesce(F.size(split), F.lit(0)).alias("n_lines"),
        F.when(F.col("gone").isNull(), split).otherwise(F.filter(split, stays)).alias("left"),
    )
    return cleaned.select(
        "doc_id",
        F.when(F.col("text").isNull(), 0).otherwise(F.col("n_lines")).alias("n_lines"),
        F.when(F.col("text").isNull(), 0).otherwise(F.col("n_lines") - F.size("left")).alias("n_removed"),
        F.array_join("left", "\n").alias("text"),
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in ``folder`` without lines that ten or more sources share."""
    return drop_boilerplate(spark.read.parquet(f"{folder}/documents.parquet"))

"""Rearrange texts for training on filling in the middle.

Each text is cut at two places into prefix, middle and suffix, and the middle goes last,
so that a model which reads from left to right learns to fill a gap.  The cuts are
counted in units, single characters by default, with a pattern made for each row:
possessive groups of exactly so many units take prefix and middle, and the rest is the
suffix.  One match yields all three parts, and its replacement puts them in order.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Units are counted in blocks of so many, so that a long text never becomes an array of single units.
BLOCK = 4096


@dataclass(frozen=True)
class Markers:
    """What stands before each part of a rearranged text."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __iter__(self):
        return iter((self.prefix, self.suffix, self.middle))


def count_units(text: Column, unit: str = ".") -> Column:
    """How often ``unit`` follows itself from the start of ``text``, which must consist of units."""
    block = f"(?s)(?:{unit}){{{BLOCK}}}"
    rest = F.regexp_replace(text, block, "")
    return F.regexp_count(text, F.lit(block)).cast("long") * BLOCK + F.regexp_count(rest, F.lit(f"(?s){unit}"))


def _inserted(text: str) -> str:
    """``text`` as a replacement that inserts it as it is."""
    return re.sub(r"([\\$])", r"\\\1", text)


def _draws(id_col: Column, seed: int) -> list[Column]:
    """Four unsigned 32-bit numbers that depend on the row's id and ``seed`` alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), id_col.cast("string")), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    markers: Markers = Markers(),
    plain_percent: int = 10,
    suffix_first_percent: int = 20,
    seed: int = 1,
    unit: str = ".",
) -> DataFrame:
    """One row per input row: ``id``, ``n`` units, ``form``, ``prefix_chars``, ``middle_chars``, ``output``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain``,
    the unchanged text.  ``plain_percent`` of all texts stay plain, and so does every text that
    is empty or null, or that holds a marker, since it couldn't be restored.  Of the others,
    ``suffix_first_percent`` are spm.  Cuts and form depend on id and seed alone; rows that
    share an id, a null one included, draw the same numbers.  ``unit`` is a pattern for what may not be cut,
    by default one character; texts must consist of such units.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("n", count_units(F.col("text"), unit))
    first, second, plain, order = _draws(F.coalesce(F.col("id").cast("string"), F.lit("")), seed)
    cuts = [draw % (F.col("n") + 1) for draw in (first, second)]
    marked = F.lit(False)
    for marker in markers:
        marked = marked | F.contains("text", F.lit(marker))
    rows = rows.select(
        "id", "text", "n",
        F.least(*cuts).alias("a"), F.greatest(*cuts).alias("b"),
        F.when((F.col("n") == 0) | marked | (plain % 100 >= 100 - plain_percent), "plain")
        .when(order % 100 < suffix_first_percent, "spm").otherwise("psm").alias("form"),
    )
    counted = f"(?:{unit}){{%d}}+"
    pattern = F.format_string(rf"(?s)\A({counted})({counted})(.*+)\z", "a", F.col("b") - F.col("a"))
    before, after, last = (_inserted(m) for m in markers)
    layout = F.when(F.col("form") == "spm", f"{after}$3{before}$1{last}$2").otherwise(f"{before}$1{after}$3{last}$2")
    cut = F.col("form") != "plain"
    return rows.select(
        "id", "n", "form",
        F.when(cut, F.col("a")).alias("prefix_chars"),
        F.when(cut, F.col("b") - F.col("a")).alias("middle_chars"),
        F.when(cut, F.regexp_replace("text", pattern, layout)).otherwise(F.col("text")).alias("output"),
    )


def restore(output: Column, form: Column, markers: Markers = Markers()) -> Column:
    """The text that a rearranged one was made of."""
    before, after, last = (re.escape(m) for m in markers)
    psm = F.regexp_replace(output, rf"(?s)\A{before}(.*?){after}(.*?){last}(.*+)\z", "$1$3$2")
    spm = F.regexp_replace(output, rf"(?s)\A{after}(.*?){before}(.*?){last}(.*+)\z", "$2$3$1")
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def middle_filling(spark: SparkSession, folder: str) -> DataFrame:
    """Form and digests of every rearranged document in ``folder``, and of the text restored from it."""
    done = fill_in_middle(spark.read.parquet(f"{folder}/documents.parquet"))
    return done.select(
        F.col("id").alias("doc_id"), "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )

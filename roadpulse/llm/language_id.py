"""Identify languages by Bayesian fusion of text with what stands around it.

The likelihood of a text comes from byte trigrams.  It is combined with the language
that the markup declares, the last part of the host's address, and a prior of the
host, smoothed towards its domain and that towards all rows.  How far each kind of
evidence can be trusted is counted over all rows by grouped aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm import arrays
from roadpulse.session import Workspace

BUCKETS = 1 << 16
#: Mean log probability of trigrams drawn at random.
CHANCE = -float(np.log(BUCKETS))
#: A text says no more than this many independent trigrams: neighbouring ones overlap.
MOST_EVIDENCE = 60.0
#: Letters keep their place; ASCII digits, signs and white space all count as blanks.
FOLDED = arrays.LOWER.copy()
FOLDED[[i for i in range(128) if not chr(i).isalpha()]] = 32


def _trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Trigram buckets, and each one's row.  Those around two blanks in a row say nothing."""
    data, offsets = arrays.text_bytes(column)
    data = FOLDED[data].astype(np.uint32)
    first = data[:-8]
    if len(first) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    code = (first[:-2] << 16 | first[1:-1] << 8 | first[2:]) * np.uint32(2654435769) >> np.uint32(16)
    row = np.repeat(np.arange(len(column)), np.diff(offsets))
    blank = first == 32
    use = (row[:-2] == row[2:]) & ~(blank[1:-1] & (blank[:-2] | blank[2:]))
    return code[use].astype(np.int64), row[:-2][use]


@dataclass
class TrigramModel:
    """Log probabilities of trigram buckets per language."""

    languages: list[str]
    table: np.ndarray

    def means(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Mean log probability of each row per language, and its number of trigrams."""
        code, row = _trigrams(column)
        count = np.bincount(row, minlength=len(column))
        sums = [np.bincount(row, weights=part[code], minlength=len(column)) for part in self.table]
        return np.stack(sums, 1) / np.maximum(count, 1)[:, None], count


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.portions(batches):
        names = batch["lang"].dictionary_encode()
        code, row = _trigrams(batch["text"])
        found, count = np.unique(names.indices.to_numpy()[row] * np.int64(BUCKETS) + code, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [names.dictionary.take(pa.array(found // BUCKETS)), pa.array(found % BUCKETS), pa.array(count)], ["lang", "code", "n"]
        )


def fit_trigrams(
    labelled: DataFrame, texts_per_language: int = 4000, text_col: str = "text", lang_col: str = "lang"
) -> TrigramModel:
    """Fit on about ``texts_per_language`` distinct texts of each label, or on all if it has no more.

    The texts are drawn by hash and read whole.  However rare it is, every label is in the
    model, unless its texts hold no trigrams.
    """
    rows = (
        labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
        .where("lang is not null and text != ''")
        .withColumn("key", F.xxhash64("text"))
    )
    sizes = Workspace(labelled.sparkSession, "trigrams").save(rows.groupBy("lang").agg(F.count_distinct("key").alias("texts")), "sizes")
    drawn = rows.join(sizes, "lang").where(F.pmod("key", F.lit(1 << 31)) / float(1 << 31) * F.col("texts") < texts_per_language)
    counts = (
        drawn.dropDuplicates(["lang", "key"]).select("lang", "text")
        .mapInArrow(_count_trigrams, "lang string, code long, n long")
        .groupBy("lang", "code").agg(F.sum("n").alias("n"))
        .toArrow()
    )
    languages = sorted(counts["lang"].unique().to_pylist())
    table = np.full((len(languages), BUCKETS), 0.05)
    place = pc.index_in(counts["lang"], pa.array(languages, counts["lang"].type)).to_numpy()
    table[place, counts["code"].to_numpy()] += counts["n"].to_numpy()
    return TrigramModel(languages, np.log(table / table.sum(1, keepdims=True)))


def _evidence(batches: Iterator[pa.RecordBatch], model: TrigramModel) -> Iterator[pa.RecordBatch]:
    for batch in arrays.portions(batches):
        means, count = model.means(batch["text"])
        data, bounds = arrays.text_bytes(batch["text"])
        letters = np.diff(np.append(0, np.cumsum(FOLDED[data[:-8]] != 32))[bounds]) > 0
        scores = means * np.minimum(count, MOST_EVIDENCE)[:, None]
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * len(model.languages)
        yield pa.RecordBatch.from_arrays(
            [batch["id"], batch["declared"], batch["host"],
             pa.ListArray.from_arrays(pa.array(offsets), pa.array(scores.ravel())),
             pa.array(np.where(count > 0, scores.argmax(1), -1)), pa.array(letters & (means.max(1) >= CHANCE))],
            ["id", "declared", "host", "scores", "guess", "readable"],
        )


def _counts(rows: DataFrame, key: str, languages: int) -> DataFrame:
    """Per value of ``key``, how many rows' texts speak for each language."""
    votes = [F.sum(F.when(F.col("guess") == i, 1.0).otherwise(0.0)) for i in range(languages)]
    return rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.array(*votes).alias(f"{key}_n"))


def identify_languages(
    docs: DataFrame,
    model: TrigramModel,
    id_col: str = "doc_id",
    text: Column | None = None,
    declared: Column | None = None,
    host: Column | None = None,
    smoothing: float = 20.0,
) -> DataFrame:
    """One row per input row: ``id``, ``lang``, ``probability``, ``text_lang``, ``accepted``.

    ``declared`` and ``host`` may be null, for a row or altogether; such evidence is left
    out.  A row is accepted if its text has letters and is likelier in some language than
    trigrams drawn at random.  Other rows, null and empty texts among them, get a language
    from the other evidence, but aren't accepted.  Without labelled rows to fit on, ``lang`` is null
    and nothing is accepted.
    """
    n = len(model.languages)
    none = F.lit(None).cast("string")
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(F.col("text") if text is None else text, F.lit("")).alias("text"),
        (none if declared is None else F.lower(declared)).alias("declared"), (none if host is None else F.lower(host)).alias("host"),
    )
    if not n:
        return rows.select(
            "id", none.alias("lang"), F.lit(0.0).alias("probability"), none.alias("text_lang"), F.lit(False).alias("accepted")
        )
    space = Workspace(docs.sparkSession, "languages")
    schema = "id long, declared string, host string, scores array<double>, guess long, readable boolean"
    read = rows.mapInArrow(lambda x: _evidence(x, model), schema)
    read = space.save(
        read.withColumn("domain", F.regexp_extract("host", r"([^.]+\.[^.]+)$|^([^.]+)$", 0)).withColumn(
            "suffix", F.when(F.col("host").contains("."), F.substring_index("host", ".", -1))
        ),
        "read",
    )
    total = [float(x or 0) for x in read.agg(*[F.sum(F.when(F.col("guess") == i, 1.0)) for i in range(n)]).first()]
    base = [(x + 1) / (sum(total) + n) for x in total]
    hosts = read.where("host is not null").groupBy("host", "domain").agg(
        F.array(*[F.sum(F.when(F.col("guess") == i, 1.0).otherwise(0.0)) for i in range(n)]).alias("host_n")
    )
    domains = hosts.groupBy("domain").agg(F.array(*[F.sum(F.col("host_n")[i]) for i in range(n)]).alias("domain_n"))

    def smoothed(counts: str, towards: list[Column]) -> list[Column]:
        size = sum((F.col(counts)[i] for i in range(n)), F.lit(0.0))
        return [(F.col(counts)[i] + smoothing * towards[i]) / (size + smoothing) for i in range(n)]

    prior = smoothed("host_n", smoothed("domain_n", [F.lit(x) for x in base]))
    priors = space.save(hosts.join(domains, "domain").select("host", F.array(*prior).alias("prior")), "priors")
    fused = read.join(priors, "host", "left")
    likelihoods = []
    for key in ("declared", "suffix"):
        counts = space.save(_counts(read, key, n), key)
        values = counts.count() or 1
        fused = fused.join(counts, key, "left")
        likelihoods.append([F.coalesce(F.log((F.col(f"{key}_n")[i] + 0.5) / (total[i] + 0.5 * values)), F.lit(0.0)) for i in range(n)])
    scores = [
        F.col("scores")[i] + F.log(F.coalesce(F.col("prior")[i], F.lit(base[i]))) + likelihoods[0][i] + likelihoods[1][i] for i in range(n)
    ]
    names = F.array(*[F.lit(x) for x in model.languages])
    best = F.array_max("fused")
    return fused.withColumn("fused", F.array(*scores)).select(
        "id",
        F.element_at(names, F.array_position("fused", best).cast("int")).alias("lang"),
        (1 / F.aggregate("fused", F.lit(0.0), lambda a, x: a + F.exp(x - best))).alias("probability"),
        F.when(F.col("guess") >= 0, F.element_at(names, F.col("guess").cast("int") + 1)).alias("text_lang"),
        F.col("readable").alias("accepted"),
    )


def visible_text(html: Column) -> Column:
    """A page's text without scripts, styles, comments and tags."""
    return F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every page in ``folder``, with a text model fitted on its labelled documents."""
    model = fit_trigrams(spark.read.parquet(f"{folder}/documents.parquet"))
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    declared = F.nullif(F.regexp_extract("html", r"(?i)<html[^>]*\slang=[\"']?([a-z]+)", 1), F.lit(""))
    host = F.nullif(F.regexp_extract("url", r"://([^/?#:]+)", 1), F.lit(""))
    return identify_languages(pages, model, "page_id", visible_text(F.col("html")), declared, host).withColumnRenamed("id", "page_id")

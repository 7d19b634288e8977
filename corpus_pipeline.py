"""Prepare a text corpus for training: from raw documents to a weighted mixture.

Each stage takes the documents that the one before it kept, and its decisions take
effect.  ``run`` writes every stage's result as Parquet under the session's shared
folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm import decontaminate, exact_dedup, language_id, mixing, near_dedup
from roadpulse.session import Workspace


def _without(docs: DataFrame, dropped: DataFrame, name: str) -> DataFrame:
    """``docs`` without the ids in ``dropped``.  The ids are written first, so that Spark
    joins by their real size: few enough go to every task, more are shuffled."""
    ids = Workspace(docs.sparkSession, name).save(dropped.select("doc_id").distinct(), "dropped")
    return docs.join(ids, "doc_id", "left_anti").select(*[f"`{name}`" for name in docs.columns])


def keep_readable(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set each document's language from its text, declared language and source; drop
    documents whose text is in no known language.

    Without a single labelled text no language is known, and every document stays as it is.
    """
    model = language_id.fit_trigrams(docs)
    if not model.languages:
        return docs
    found = language_id.identify_languages(docs, model, declared=F.col("lang"), host=F.col("source"))
    told = docs.select(F.col("doc_id").alias("id"), F.lower("lang").alias("told"))
    changed = Workspace(spark, "language-stage").save(
        found.join(told, "id").where("not accepted or not (lang <=> told)").select("id", "lang", "accepted"), "changed"
    )
    joined = docs.alias("docs").join(changed.alias("found"), F.col("docs.doc_id") == F.col("found.id"), "left")
    lang = F.coalesce("found.lang", "docs.lang").alias("lang")
    kept = joined.where("found.accepted is null or found.accepted")
    return kept.select(*[lang if name == "lang" else F.col(f"docs.`{name}`") for name in docs.columns])


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with equal texts."""
    return _without(docs, exact_dedup.exact_duplicates(docs).where("not kept"), "copies-stage")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return _without(docs, near_dedup.near_duplicates(docs).where("not kept"), "near-stage")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _without(docs, decontaminate.find_items(docs, items), "benchmark-stage")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the weighted mixture takes, one row each, with their ``size``, the words
    ``taken`` and the ``pieces`` that make up the mixture, repeats and cuts included.

    ``mixing.mixture_shares`` says how to lay out the mixture from them.  These columns replace
    the documents' own of the same names.
    """
    added = ["size", "taken", "first_slot", "pieces"]
    taken = mixing.mixture_shares(docs).where("taken > 0").select("doc_id", *added)
    return docs.drop(*added).join(Workspace(spark, "mixing-stage").save(taken, "taken"), "doc_id")


STAGES = [
    ("language ID", keep_readable),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    space = Workspace(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        docs = space.save(stage(spark, docs, sf_dir), f"stage{i}")
        space.drop(f"stage{i - 1}")
    return docs

"""Mix documents of several sources to target shares of words.

Each source's documents are shuffled and laid end to end as one stream of words,
cut into blocks of equal length.  A golden-ratio sequence, mapped through the
sources' cumulative shares, says which source supplies each slot of the mixture;
the n-th slot of a source takes its n-th block.  Any stretch of the mixture then
holds the sources near their shares.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators.order_stats import prefix_scan
from roadpulse.session import Workspace

WORD = r"[^\x20\x09-\x0D]+"
#: 2**32 divided by the golden ratio: multiples of it, modulo 2**32, spread evenly.
GOLDEN_STEP = 2654435769


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), budget: float = 1.5, max_repeats: int = 2
) -> DataFrame:
    """Words to take from each source: ``source``, ``source_size``, ``target``, ``ordinal``.

    ``sizes`` has ``source`` and ``source_size``.  Sources in code-point order,
    null last, take ``weights`` in turn and share ``budget`` times all words.  A
    target stops at ``max_repeats`` times the source; what is over goes to the
    others by weight.  In order of size per weight, a source is capped exactly if
    the share left to it and its successors exceeds its cap, so one running sum
    finds all caps.
    """
    ranked = prefix_scan(sizes.withColumn("no_name", F.col("source").isNull()), [], ["no_name", "source"]).select(
        "source", "source_size", F.col("_seq").alias("ordinal"),
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_seq") - 1).cast("int") % len(weights) + 1).alias("weight"),
    )
    everything = ranked.agg(F.sum("source_size"), F.sum("weight")).first()
    words, weight = (everything[0] or 0) * budget, everything[1] or 0.0
    scanned = prefix_scan(
        ranked.withColumn("per_weight", F.col("source_size") / F.col("weight")), [], ["per_weight", "ordinal"],
        ["source_size", "weight"],
    )
    room = F.lit(float(words)) - max_repeats * (F.col("_run_source_size") - F.col("source_size"))
    level = room / (F.lit(float(weight)) - (F.col("_run_weight") - F.col("weight")))
    scanned = scanned.withColumn("level", level).withColumn("capped", max_repeats * F.col("per_weight") < F.col("level"))
    left = scanned.agg(
        F.sum(F.when(F.col("capped"), F.col("source_size")).otherwise(0)),
        F.sum(F.when(F.col("capped"), 0.0).otherwise(F.col("weight"))),
    ).first()
    level_found = (words - max_repeats * (left[0] or 0)) / left[1] if left[1] else 0.0
    target = F.when(F.col("capped"), max_repeats * F.col("source_size").cast("double")).otherwise(
        F.least(F.lit(float(level_found)) * F.col("weight"), max_repeats * F.col("source_size").cast("double"))
    )
    return scanned.select("source", "source_size", "ordinal", target.alias("target"))


def slot_schedule(targets: DataFrame, block_words: int) -> DataFrame:
    """The mixture's slots: ``ordinal`` of the supplying source, ``slot`` and ``block``,
    the slot's 0-based rank within its source."""
    shares = prefix_scan(targets.where("target > 0"), [], ["ordinal"], ["target"])
    total, count = shares.agg(F.sum("target"), F.count(F.lit(1))).first()
    total, count = total or 0.0, count or 1
    high = F.col("_run_target") / F.lit(total or 1.0)
    low = (F.col("_run_target") - F.col("target")) / F.lit(total or 1.0)
    # Each source is listed under every cell of an even grid that its interval touches:
    # at most two rows a source on average, so the lookup of a point is an equi-join.
    cells = shares.select("ordinal", low.alias("low"), high.alias("high")).withColumn(
        "cell", F.explode(F.sequence(F.floor(F.col("low") * count), F.least(F.floor(F.col("high") * count), F.lit(count - 1))))
    )
    point = (F.col("slot") % 2**31 * GOLDEN_STEP % 2**32) / float(2**32)
    slots = targets.sparkSession.range(int(-(-total // block_words))).select(F.col("id").alias("slot"), point.alias("point"))
    slots = slots.withColumn("cell", F.floor(F.col("point") * count))
    picked = slots.join(cells, "cell").where("point >= low and point < high").select("ordinal", "slot")
    return prefix_scan(picked, ["ordinal"], ["slot"]).select("ordinal", "slot", (F.col("_seq") - 1).alias("block"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    budget: float = 1.5,
    max_repeats: int = 2,
    block_words: int = 1000,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> tuple[DataFrame, DataFrame]:
    """The documents' sizes and the mixture made of them.

    The first table has ``doc_id``, ``size``, ``source``, ``source_size``, ``target``
    and ``place`` (position in the shuffled source); the second has one row per piece
    of a document in a slot: ``ordinal``, ``place``, ``block`` (of the source), ``slot`` (null
    after the schedule's end), ``start`` (offset in the slot), ``offset`` (in the document)
    and ``words``.  A source's last block is cut
    where its target is reached.  Null and blank texts have size 0 and no pieces; a
    null source counts as a source of its own; an empty table gives two empty ones.
    The same rows and seed give the same mixture.
    """
    space = Workspace(docs.sparkSession, "mixing")
    sized = space.save(
        docs.select(
            F.col(id_col).cast("long").alias("doc_id"),
            F.col(source_col).cast("string").alias("source"),
            F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD)).cast("long").alias("size"),
        ),
        "sized",
    )
    targets = space.save(
        source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, budget, max_repeats), "targets"
    )
    known = sized.join(
        targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))
    ).drop("name").withColumn("turn", F.xxhash64(F.lit(seed), "doc_id"))
    placed = prefix_scan(known, ["ordinal"], ["turn", "doc_id", "size"], ["size"]).withColumnRenamed("_seq", "place")
    placed = space.save(placed.drop("turn"), "placed")

    wanted = F.round("target").cast("long")
    passes = placed.where("size > 0").withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1)))).select(
        "ordinal",
        "place",
        (F.col("_run_size") - F.col("size") + F.col("pass") * F.col("source_size")).alias("from"),
        F.least(F.col("_run_size") + F.col("pass") * F.col("source_size"), wanted).alias("to"),
    )
    pieces = passes.where("`from` < `to`").withColumn(
        "block", F.explode(F.sequence(F.floor(F.col("from") / block_words), F.floor((F.col("to") - 1) / block_words)))
    )
    begin = F.greatest(F.col("from"), F.col("block") * block_words)
    pieces = pieces.select(
        "ordinal", "place", "block", (begin - F.col("block") * block_words).alias("start"),
        (begin - F.col("from")).alias("offset"), (F.least(F.col("to"), (F.col("block") + 1) * block_words) - begin).alias("words"),
    )
    mixture = pieces.join(slot_schedule(targets, block_words), ["ordinal", "block"], "left")
    return placed, mixture


def mixture_shares(docs: DataFrame, **settings) -> DataFrame:
    """Per document: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (words the
    mixture takes, repeats counted), ``source``, ``first_slot`` and ``pieces``.

    ``pieces`` lists every stretch of the document in the mixture: ``block``, ``start``,
    ``slot``, ``offset`` and ``words``.  To lay out the mixture, explode it, order by ``slot``
    (nulls last), ``source``, ``block`` and ``start``, and take ``words`` words of each text,
    after its first ``offset``.
    """
    placed, mixture = mix_sources(docs, **settings)
    taken = mixture.groupBy("ordinal", "place").agg(
        F.sum("words").alias("taken"), F.min("slot").alias("first_slot"),
        F.sort_array(F.collect_list(F.struct("block", "start", "slot", "offset", "words"))).alias("pieces"),
    )
    return placed.join(taken, ["ordinal", "place"], "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source", "first_slot",
        F.coalesce("pieces", F.array()).alias("pieces"),
    )


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document in ``folder`` the weighted mixture takes."""
    return mixture_shares(spark.read.parquet(f"{folder}/documents.parquet"))

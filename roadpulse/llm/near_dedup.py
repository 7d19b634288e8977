"""Find near-duplicate documents by the overlap of their word shingles.

Documents with one set of shingles form a class, and one row stands for it.  A
sketch with one permutation puts each shingle into a bin and keeps the bin's least
hash; an empty bin copies a full one chosen by hashing.  Classes that agree in a
whole band of bins share a bucket, and each is compared with the bucket's least
member only: a star, not all pairs.  Comparisons use the full sets.

A link between two texts must not depend on the hub.  So documents of buckets that still
fall into several components meet again by their rarest shingles: two sets that overlap
enough share one of them.  Documents of one template that differ too much have their
own words as rarest shingles, and never meet, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm import arrays
from roadpulse.operators.components import components
from roadpulse.llm.ids import one_text_per_id
from roadpulse.session import Workspace

#: Bits of a set's parity sketch: each says whether an odd number of shingles fell on it.
PARITY = 512


def shingle_sets(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes in order of row and hash, and the rows' offsets into them."""
    data, offsets = arrays.text_bytes(column)
    data = arrays.LOWER[data]
    begins, ends, rows = arrays.word_spans(data, offsets)
    hashed = arrays.hash_words(data, begins, ends)
    sizes = np.diff(rows)
    grams = arrays.runs_of(hashed, list(range(1, words + 1))) if len(hashed) >= words else {n: hashed for n in range(1, words + 1)}
    if len(hashed) < words:
        grams = arrays.runs_of(hashed, list(range(1, len(hashed) + 1))) if len(hashed) else {}
    found, owner = [], []
    for length in grams:
        own = np.flatnonzero(sizes >= words) if length == words else np.flatnonzero(sizes == length)
        count = np.maximum(sizes[own] - length + 1, 0)
        first = np.cumsum(count) - count
        at = np.arange(count.sum()) + np.repeat(rows[own] - first, count)
        found.append(arrays.mix(grams[length][at] + np.uint64(length)))
        owner.append(np.repeat(own, count))
    if not found:
        return np.zeros(0, np.uint64), np.zeros(len(column) + 1, np.int64)
    found, owner = np.concatenate(found), np.concatenate(owner)
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[new], np.searchsorted(owner[new], np.arange(len(column) + 1))


def signatures(shingles: np.ndarray, bounds: np.ndarray, bins: int) -> np.ndarray:
    """One row of ``bins`` least hashes per set, which must not be empty."""
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    cell = row * bins + ((shingles >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
    first = np.ones(len(cell), bool)
    first[1:] = cell[1:] != cell[:-1]  # hashes ascend within a set, so a bin's first is its least
    full = np.zeros((len(bounds) - 1) * bins, bool)
    full[cell[first]] = True
    out = np.zeros(len(full), np.uint64)
    out[cell[first]] = shingles[first]
    empty, turn = np.flatnonzero(~full), 0
    while len(empty):
        turn += 1
        place = arrays.mix((empty % bins).astype(np.uint64) + np.uint64(turn * bins)) % np.uint64(bins)
        other = empty - empty % bins + place.astype(np.int64)
        hit = full[other]
        out[empty[hit]] = out[other[hit]]
        empty = empty[~hit]
    return out.reshape(-1, bins)


def _sketch(batches: Iterator[pa.RecordBatch], words: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    for batch in arrays.portions(batches):
        shingles, bounds = shingle_sets(batch["text"], words)
        sizes = np.diff(bounds)
        some = np.flatnonzero(sizes)
        sums = np.zeros((2, len(batch)), np.uint64)
        keys = np.zeros((len(some), bands), np.uint64)
        parity = np.zeros((len(some), PARITY // 64), np.uint64)
        if len(some):
            sums[0, some] = np.add.reduceat(arrays.mix(shingles), bounds[some])
            sums[1, some] = np.add.reduceat(arrays.mix(~shingles), bounds[some])
            edges = np.append(bounds[some], bounds[-1])
            for a in range(0, len(some), 1000):
                part = edges[a : a + 1001]
                drawn = signatures(shingles[part[0] : part[-1]], part - part[0], bands * rows)
                band = np.broadcast_to(np.arange(bands, dtype=np.uint64), (len(drawn), bands)).copy()
                for r in range(rows):
                    band = arrays.pair(band, drawn[:, r::rows])
                keys[a : a + 1000] = band
                cell = np.repeat(np.arange(len(drawn)) * PARITY, np.diff(part))
                cell += (shingles[part[0] : part[-1]] % np.uint64(PARITY)).astype(np.int64)
                odd = np.bincount(cell, minlength=len(drawn) * PARITY) & 1
                parity[a : a + 1000] = np.packbits(odd.astype(bool)).view(np.uint64).reshape(len(drawn), -1)
        lists = np.append(0, np.cumsum(np.where(sizes > 0, 1, 0)))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes), arrays.as_long(sums[0]), arrays.as_long(sums[1]),
             pa.ListArray.from_arrays(pa.array((lists * bands).astype(np.int32)), arrays.as_long(keys.ravel())),
             pa.ListArray.from_arrays(pa.array((lists * parity.shape[1]).astype(np.int32)), arrays.as_long(parity.ravel()))],
            ["doc_id", "n", "set_a", "set_b", "bands", "parity"],
        )


def _shingles(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in arrays.portions(batches):
        shingles, bounds = shingle_sets(batch["text"], words)
        lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), arrays.as_long(shingles))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], lists], ["doc_id", "shingles"])


def _confirm(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs whose full sets overlap enough."""
    for batch in arrays.portions(arrays.portions(batches, "text_a"), "text_b"):
        (one, one_at), (two, two_at) = (shingle_sets(batch[c], words) for c in ("text_a", "text_b"))
        sizes = np.diff(one_at), np.diff(two_at)
        owner = np.concatenate([np.repeat(np.arange(len(batch)), x) for x in sizes])
        both = np.concatenate([one, two])
        order = np.lexsort((both, owner))
        both, owner = both[order], owner[order]
        shared = np.bincount(owner[1:][(both[1:] == both[:-1]) & (owner[1:] == owner[:-1])], minlength=len(batch))
        near = 100 * shared >= percent * (sizes[0] + sizes[1] - shared)
        yield batch.select(["a", "b"]).filter(pa.array(near))


def _across(texts: DataFrame, docs: DataFrame, words: int, percent: int, space: Workspace) -> DataFrame:
    """Pairs ``a``, ``b`` of ``docs`` in different components that may overlap enough; none that does is left out.

    Shingles are put in one order for all sets, rarest first.  The overlap of two sets is at
    most what follows their first common shingle, so that one stands near the front of both:
    nearer in the smaller set, where the union is larger than the set itself.
    """
    sets = space.save(
        texts.join(docs.select("doc_id"), "doc_id").mapInArrow(lambda x: _shingles(x, words), "doc_id long, shingles array<long>"),
        "sets",
    )
    each = sets.select("doc_id", F.explode("shingles").alias("shingle"))
    # Shingles of one document only come first in the order, and no two sets share them.
    common = space.save(each.groupBy("shingle").agg(F.count(F.lit(1)).alias("uses")).where("uses > 1"), "common")
    ranked = each.join(common, "shingle").groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("uses", "shingle"))).alias("order"))
    front = (
        ranked.join(docs, "doc_id")
        .withColumn("own", F.col("n") - F.size("order"))
        .withColumn("order", F.expr(f"slice(order, 1, cast(greatest(0, n * {100 - percent} div 100 + 1 - own) as int))"))
        .select("doc_id", "component", "n", "parity", "own", F.posexplode("order").alias("place", "at"))
        .select("doc_id", "component", "n", "parity", "at.shingle", (F.col("n") - F.col("own") - F.col("place")).alias("rest"))
    )
    front = space.save(front, "front")
    # Most members of a group are often linked already: only the others look for partners.
    main = (
        front.groupBy("shingle", "component").count().groupBy("shingle")
        .agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count(F.lit(1)).alias("components"))
        .where("components > 1").select("shingle", "main")
    )
    groups = space.save(front.join(space.save(main, "groups"), "shingle").withColumn("outside", F.col("component") != F.col("main")).drop("main"), "grouped")
    small = groups.where(f"{100 + percent} * rest >= {2 * percent} * n")
    large = groups.select("shingle", *[F.col(c).alias(f"{c}_b") for c in ("doc_id", "component", "n", "parity", "rest", "outside")])
    # Each shingle that only one of two sets has turns one bit of parity, so the sets differ in
    # no fewer shingles than bits.  That rules out pairs before their texts are fetched.
    differ = reduce(Column.__add__, [F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("parity_b")[i])) for i in range(PARITY // 64)])
    met = small.where("outside").join(large, "shingle").unionByName(small.where("not outside").join(large.where("outside_b"), "shingle"))
    return (
        met.where("component != component_b and (n < n_b or n = n_b and doc_id < doc_id_b)")
        .where(f"{100 + percent} * least(rest, rest_b) >= {percent} * (n + n_b)")
        .where((100 + percent) * differ <= (100 - percent) * (F.col("n") + F.col("n_b")))
        .select(F.greatest("doc_id", "doc_id_b").alias("a"), F.least("doc_id", "doc_id_b").alias("b"))
        .distinct()
    )


def near_duplicates(
    docs: DataFrame,
    words: int = 5,
    percent: int = 80,
    bands: int = 64,
    rows: int = 8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Texts are lower-cased (A-Z) and cut into words at ASCII white space; a text with
    fewer than ``words`` words is one shingle.  Documents are linked when
    100 * intersection >= ``percent`` * union; ``component_id`` is the least id reachable
    over links.  Null and blank texts have no shingles, are linked with nothing and stay.
    Rows that repeat an id count as one document, with the greatest of their texts; rows
    without an id all stay.  At a similarity of 0.8, a pair shares none of the 64 bands of 8
    with a chance of about 1 in 130,000; at 0.85, of 1 in a billion.
    """
    space = Workspace(docs.sparkSession, "near-dedup")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    texts = one_text_per_id(texts, space)
    sketches = space.save(
        texts.mapInArrow(
            lambda x: _sketch(x, words, bands, rows),
            "doc_id long, n long, set_a long, set_b long, bands array<long>, parity array<long>",
        ),
        "sketches",
    )
    some = sketches.where("n > 0")
    # Written before the join, so that Spark can split a class that many documents belong to.
    classes = space.save(some.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("lead")), "classes")
    members = space.save(some.select("doc_id", "set_a", "set_b").join(classes, ["set_a", "set_b"]).select("doc_id", "lead"), "members")
    leads = sketches.join(members.where("doc_id = lead").select("doc_id"), "doc_id").select("doc_id", "n", "bands", "parity")
    buckets = leads.select("doc_id", F.explode("bands").alias("key"))
    hubs = space.save(
        buckets.groupBy("key").agg(F.min("doc_id").alias("hub"), F.count(F.lit(1)).alias("size")).where("size > 1").select("key", "hub"),
        "hubs",
    )
    shared = space.save(buckets.join(hubs, "key"), "shared")

    def confirmed(pairs: DataFrame, name: str) -> DataFrame:
        one = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
        two = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
        full = space.save(pairs, f"{name}-pairs").join(one, "a").join(two, "b")
        return space.save(full.mapInArrow(lambda x: _confirm(x, words, percent), "a long, b long"), name)

    stars = shared.where("doc_id != hub").select(F.col("doc_id").alias("a"), F.col("hub").alias("b")).distinct()
    links = confirmed(stars, "links")
    found = space.save(components(links, space, "first"), "found")

    # Buckets that still hold several components: links across them may be missing.
    labelled = shared.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")
    )
    split = labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    mixed = space.save(labelled.join(split, "key").select("doc_id", "component").distinct(), "mixed")
    across = _across(texts, mixed.join(leads.select("doc_id", "n", "parity"), "doc_id"), words, percent, space)
    more = confirmed(across, "more")
    if not more.isEmpty():
        found = space.save(components(links.unionByName(more), space, "second"), "refound")
    return (
        sketches.select("doc_id", "n")
        .join(members, "doc_id", "left")
        .join(found.withColumnRenamed("node", "lead"), "lead", "left")
        .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "lead", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents in ``folder`` that share 85 % of their three-word shingles."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), words=3, percent=85)

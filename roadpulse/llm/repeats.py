"""Find every string of a given length that starts at more than one place in a corpus.

Strings are windows of bytes or words.  They are put into buckets that are refined
level by level, like a suffix array whose sorting stops once buckets are decided:

* a window's first bucket is its least-hashed short gram.  Neighbouring windows
  mostly share it, so one row stands for a run of windows (about half a window long);
* a bucket with one run holds nothing repeated, and runs of equal content are
  repeated as a whole: both are decided by counts, which combine before the shuffle;
* only runs that share a bucket but differ are looked at again, one copy of each
  content, with a longer gram built from the shorter one's identifiers at later
  offsets.  The last gram is the window itself, so every window gets decided.

No step gathers a bucket in one task, however many places share it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm import arrays
from roadpulse.session import Workspace

#: Windows hashed at once: their identifiers stay in the processor's cache.
CHUNK = 1 << 15
PLACE = np.uint64((1 << 17) - 1)


def symbols(column: pa.Array, unit: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the column's bytes or words, the rows' offsets into them, each one's
    begin and end in the bytes, and the bytes."""
    data, offsets = arrays.text_bytes(column)
    if unit == "byte":
        places = np.arange(len(data) - 7)
        return data[:-8], offsets, places[:-1], places[1:], data
    begins, ends, rows = arrays.word_spans(data, offsets)
    return arrays.hash_words(data, begins, ends), rows, begins, ends, data


def _placed(grams: np.ndarray) -> np.ndarray:
    """Gram hashes with their place in the chunk as lowest bits: the least of a window
    is then one occurrence, the first, so equal windows never share a run."""
    return (grams & ~PLACE) | np.arange(len(grams), dtype=np.uint64)


def _runs(batches: Iterator[pa.RecordBatch], unit: str, width: int, gram: int) -> Iterator[pa.RecordBatch]:
    """Runs of windows that share their least gram, at the same place."""
    for batch in arrays.portions(batches):
        hashed, bounds = symbols(batch["text"], unit)[:2]
        found = []
        for begin in range(0, len(hashed) - width + 1, CHUNK):
            part = hashed[begin : begin + CHUNK + width - 1]
            grams = arrays.runs_of(arrays.mix(part.astype(np.uint64) + np.uint64(1)), [gram, width])
            windows = grams[width]
            anchor = arrays.least_in(_placed(grams[gram]), width - gram + 1)
            low = np.searchsorted(bounds, begin, "right") - 1
            high = np.searchsorted(bounds, begin + len(windows), "left")
            ends = np.clip(bounds[low : high + 1] - begin, 0, len(windows))
            row = np.repeat(np.arange(low, low + len(ends) - 1), np.diff(ends))
            at = np.flatnonzero(np.arange(begin, begin + len(windows)) + width <= bounds[row + 1])
            if not len(at):
                continue
            anchor, row, windows = anchor[at], row[at], windows[at]
            new = np.ones(len(at), bool)
            if gram < width:
                new[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
            first = np.flatnonzero(new)
            key = grams[gram][(anchor[first] & PLACE).astype(np.int64)]
            count = np.diff(np.append(first, len(at)))
            place = np.arange(len(at)) - np.repeat(first, count)
            content = np.add.reduceat(arrays.pair(windows, place.astype(np.uint64)), first)
            found.append((key, content, row[first], at[first] + begin - bounds[row[first]], count))
        if found:
            key, content, row, at, count = (np.concatenate(x) for x in zip(*found, strict=True))
            base = np.asarray(batch["base"])[row]
            yield pa.RecordBatch.from_arrays(
                [arrays.as_long(key), arrays.as_long(content), batch["id"].take(pa.array(row)), pa.array(base),
                 pa.array(base + at), pa.array(count.astype(np.int64)), batch["copies"].take(pa.array(row))],
                ["key", "content", "id", "base", "at", "n", "copies"],
            )


def _cut(batches: Iterator[pa.RecordBatch], unit: str, width: int) -> Iterator[pa.RecordBatch]:
    """The texts of the runs listed in each row's ``parts``."""
    for batch in arrays.portions(batches):
        _, bounds, begins, ends, data = symbols(batch["text"], unit)
        parts = batch["parts"]
        row = np.repeat(np.arange(len(parts)), np.asarray(parts.value_lengths()))
        fields = parts.flatten()
        at, n = np.asarray(fields.field("at")), np.asarray(fields.field("n"))
        base = np.asarray(batch["base"])[row]
        first = bounds[row] + at - base
        whole = data.tobytes()
        texts = [whole[a:b] for a, b in zip(begins[first], ends[first + n + width - 2], strict=True)]
        for some in range(0, len(texts), 20_000):
            to = slice(some, some + 20_000)
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(row[to])), pa.array(at[to]), pa.array(texts[to], pa.binary()), fields.field("copies")[to]],
                ["id", "base", "text", "copies"],
            )


def spread(texts: DataFrame) -> DataFrame:
    """``texts`` dealt out over all cores if one part holds far more rows than its share.

    Spark can't split a row group, so a file written as a single one is read by one task,
    which would then hash every window alone.  Tables in many parts aren't moved.
    """
    cores = texts.sparkSession.sparkContext.defaultParallelism
    parts = texts.groupBy(F.spark_partition_id().alias("part")).count()
    most, rows = parts.agg(F.max("count"), F.sum("count")).first()
    if most is None or most * cores <= 2 * rows:
        return texts
    return texts.repartition(2 * cores, "id")


def repeated_windows(texts: DataFrame, unit: str, width: int, grams: Sequence[int], space: Workspace) -> DataFrame:
    """Windows of ``width`` units (``byte`` or ``word``) that start anywhere else too.

    ``texts`` has ``id`` and ``text`` (binary).  Returns runs of repeated windows:
    ``id``, ``at`` (first start) and ``n`` (number of starts).  ``grams`` are the
    growing gram lengths of the levels before the last.
    """
    pieces = spread(texts).select("id", F.lit(0).cast("long").alias("base"), "text", F.lit(1).cast("long").alias("copies"))
    decided = []
    for level, gram in enumerate([*grams, width]):
        runs = space.save(
            pieces.mapInArrow(
                lambda x, gram=gram: _runs(x, unit, width, gram),
                "key long, content long, id long, base long, at long, n long, copies long",
            ),
            f"runs{level}",
        )
        buckets = space.save(
            runs.groupBy("key")
            .agg(F.sum("copies").alias("total"), F.min("content").alias("low"), F.max("content").alias("high"))
            .where("total > 1")
            .select("key", (F.col("low") != F.col("high")).alias("mixed")),
            f"buckets{level}",
        )
        shared = space.save(runs.join(buckets, "key"), f"shared{level}")
        space.drop(f"runs{level}", f"buckets{level}")
        decided.append(shared.where("not mixed").select("id", "at", "n"))
        if gram == width:
            break
        mixed = shared.where("mixed")
        contents = space.save(
            mixed.groupBy("key", "content")
            .agg(F.sum("copies").alias("copies"), F.min(F.struct("id", "base", "at", "n")).alias("first"))
            .select("key", "content", "copies", "first.*"),
            f"contents{level}",
        )
        decided.append(
            mixed.join(contents.where("copies > 1").select("key", "content"), ["key", "content"]).select("id", "at", "n")
        )
        parts = contents.groupBy("id", "base").agg(F.collect_list(F.struct("at", "n", "copies")).alias("parts"))
        pieces = space.save(
            pieces.select("id", "base", "text")
            .join(parts, ["id", "base"])
            .mapInArrow(lambda x: _cut(x, unit, width), "id long, base long, text binary, copies long"),
            f"pieces{level}",
        )
    out = decided[0]
    for more in decided[1:]:
        out = out.unionByName(more)
    return out


def covered(lists: pa.Array, bounds: np.ndarray, width: int) -> np.ndarray:
    """Marks the units that the repeated windows of each row cover."""
    depth = np.zeros(int(bounds[-1]) + 1, np.int64)
    row = np.repeat(np.arange(len(lists)), np.asarray(lists.value_lengths().fill_null(0)))
    fields = lists.flatten()
    first = bounds[row] + np.asarray(fields.field("at"))
    np.add.at(depth, first, 1)
    np.add.at(depth, first + np.asarray(fields.field("n")) + width - 1, -1)
    return np.cumsum(depth)[:-1] > 0

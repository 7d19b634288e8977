"""Remove byte strings of a given length that occur more than once in a corpus.

The repeated strings come from bucket refinement (``repeats``): buckets of short
byte grams are split by the identifiers of later offsets until each string is
known to be repeated or not.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm import arrays, repeats
from roadpulse.session import Workspace


def _strip(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in arrays.portions(batches):
        data, bounds, *_ = repeats.symbols(batch["text"], "byte")
        gone = repeats.covered(batch["runs"], bounds, width)
        edges = gone.copy()
        edges[1:] &= ~gone[:-1]
        edges[bounds[:-1][bounds[:-1] < len(gone)]] = gone[bounds[:-1][bounds[:-1] < len(gone)]]
        removed, spans = (np.diff(np.append(0, np.cumsum(x))[bounds]) for x in (gone, edges))
        left = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(np.diff(bounds)), pa.array(removed), pa.array(spans), pa.array(left, pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def remove_repeated_bytes(
    docs: DataFrame, width: int = 200, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``
    (the bytes that stay; a cut may fall inside a character).

    Every byte covered by a ``width``-byte string that also starts anywhere else in
    the corpus goes, whichever copy it is.  Strings never cross documents; overlaps
    count.  Null and empty texts have no bytes.  Ids must be unique.
    """
    space = Workspace(docs.sparkSession, "byte-dedup")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    found = repeats.repeated_windows(texts, "byte", width, [width // 6, width * 4 // 5], space)
    runs = space.save(found.groupBy("id").agg(F.collect_list(F.struct("at", "n")).alias("runs")), "found")
    return (
        texts.join(runs, "id", "left")
        .select(F.col("id").alias("doc_id"), "text", "runs")
        .mapInArrow(lambda x: _strip(x, width), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    )


def byte_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document in ``folder`` without repeated 200-byte strings."""
    left = remove_repeated_bytes(spark.read.parquet(f"{folder}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

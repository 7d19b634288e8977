"""Remove passages of words that occur more than once in a corpus."""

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
        _, bounds, begins, ends, data = repeats.symbols(batch["text"], "word")
        gone = repeats.covered(batch["runs"], bounds, width)
        removed = np.diff(np.append(0, np.cumsum(gone))[bounds])
        # Bytes that stay: those of kept words, and one blank after each but a row's last.
        words = np.flatnonzero(~gone)
        sizes = ends[words] - begins[words] + 1
        to = np.append(0, np.cumsum(sizes))
        source = np.arange(to[-1]) + np.repeat(begins[words] - to[:-1], sizes)
        out = data[source]
        out[to[1:] - 1] = 32
        rows = to[np.searchsorted(words, bounds)]
        whole = out.tobytes()
        left = [whole[a : max(a, b - 1)] for a, b in zip(rows[:-1], rows[1:], strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(np.diff(bounds)), pa.array(removed), pa.array(left, pa.binary())],
            ["doc_id", "n_words", "n_removed", "kept"],
        )


def remove_repeated_passages(
    docs: DataFrame, width: int = 35, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (the words
    that stay, joined by one space, as text).

    Every word covered by ``width`` consecutive words that also start anywhere else in
    the corpus goes, whichever copy it is.  Null and blank texts have no words.  Ids
    must be unique.
    """
    space = Workspace(docs.sparkSession, "passage-dedup")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    found = repeats.repeated_windows(texts, "word", width, [max(1, width // 4)], space)
    runs = space.save(found.groupBy("id").agg(F.collect_list(F.struct("at", "n")).alias("runs")), "found")
    return (
        texts.join(runs, "id", "left")
        .select(F.col("id").alias("doc_id"), "text", "runs")
        .mapInArrow(lambda x: _strip(x, width), "doc_id long, n_words long, n_removed long, kept binary")
        .withColumn("kept", F.col("kept").cast("string"))
    )


def passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document in ``folder`` without repeated 35-word passages."""
    left = remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))

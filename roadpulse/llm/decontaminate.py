"""Find benchmark items inside documents, allowing for small edits.

An item with at most k edits, cut into k + 1 pieces, keeps at least one piece
untouched.  Documents are searched for all pieces at once; each hit is verified by
the edit distance of the whole item to the text around it, computed for all of the
item's characters at once in the bits of one integer.  Short items must stand in the
document unchanged and as whole words.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.session import Workspace

#: Blanks, and letters of scripts written without blanks (Thai to Tibetan, Burmese, Khmer,
#: Japanese, Chinese): a word may begin or end on either side of them.
BREAKS = re.compile("[ \u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3005-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def plain(text: Column) -> Column:
    """Lower-cased letters and digits, with one blank for whatever stands between."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def pieces(length: int, errors: int) -> list[tuple[int, int]]:
    """Begin and end of ``errors + 1`` pieces of nearly equal length."""
    cuts = [length * i // (errors + 1) for i in range(errors + 2)]
    return list(zip(cuts[:-1], cuts[1:], strict=True))


class Pattern:
    """An item's text, prepared for edit distances to any part of a text."""

    def __init__(self, text: str):
        self.text = text
        self.last = 1 << (len(text) - 1)
        self.all = (1 << len(text)) - 1
        self.places: dict[str, int] = defaultdict(int)
        for i, char in enumerate(text):
            self.places[char] |= 1 << i

    def nearest(self, text: str) -> tuple[int, int]:
        """Least distance to a substring of ``text``, and that substring's first end."""
        up, down, score = self.all, 0, len(self.text)
        best, end = score, 0
        for i, char in enumerate(text, 1):
            same = self.places.get(char, 0)
            across = (((same & up) + up) ^ up) | same | down
            more, less = down | ~(across | up) & self.all, up & across
            if more & self.last:
                score += 1
            elif less & self.last:
                score -= 1
            more, less = more << 1 & self.all, less << 1 & self.all
            up, down = less | ~((same | down) | more) & self.all, more & (same | down)
            if score < best:
                best, end = score, i
        return best, end


def whole_words(text: str, begin: int, end: int) -> bool:
    """Whether no word of ``text`` is cut at ``begin`` or ``end``."""
    return all(at in (0, len(text)) or BREAKS.search(text, at - 1, at + 1) for at in (begin, end))


def _search(
    batches: Iterator[pa.RecordBatch], items: list[tuple[int, str]], rate: float, min_chars: int
) -> Iterator[pa.RecordBatch]:
    patterns = [(item, Pattern(text), int(len(text) * rate) if len(text) >= min_chars else 0) for item, text in items]
    spots = defaultdict(list)
    for i, (_, pattern, errors) in enumerate(patterns):
        for begin, end in pieces(len(pattern.text), errors):
            spots[pattern.text[begin:end]].append((i, end))
    finder = ahocorasick.Automaton()
    for piece, where in spots.items():
        finder.add_word(piece, where)
    finder.make_automaton()
    for batch in batches:
        out = []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
            text = text.as_py()
            starts = defaultdict(set)
            for last, where in finder.iter(text):
                for i, end in where:
                    if len(patterns[i][1].text) >= min_chars or whole_words(text, last + 1 - end, last + 1):
                        starts[i].add(last + 1 - end)
            for i, found in starts.items():
                item, pattern, errors = patterns[i]
                size, best, done = len(pattern.text), (errors + 1, 0), -1
                for start in sorted(found):
                    if text.startswith(pattern.text, max(start, 0)):
                        best = (0, max(start, 0))
                        break
                    if start <= done:
                        continue  # the last window held this start and its errors
                    low, done = max(0, start - errors), start + errors
                    distance, end = pattern.nearest(text[low : done + size + errors])
                    best = min(best, (distance, max(0, low + end - size)))
                if best[0] <= errors:
                    out.append((doc_id, item, *best))
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, pa.int64()) for x in (zip(*out, strict=True) if out else [[]] * 4)], ["doc_id", "item_id", "distance", "start"]
        )


def find_items(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = 0.05,
    min_chars: int = 25,
    block_chars: int = 1_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Pairs of documents and the items they hold: ``doc_id``, ``item_id``, ``distance``
    (edits) and ``start`` (about where, in the plain text).

    Both sides are compared as lower-case letters and digits with single blanks.  An
    item may have ``error_rate`` times its length in edits.  Items under ``min_chars``
    plain characters are found only unchanged and as whole words, so an item of one common
    word marks every document with that word.  Items without letters or digits, and null
    ones, are not searched.  Items are sent to the tasks in blocks of about ``block_chars``
    characters, with one pass over the documents for each.  No items give no rows.
    """
    space = Workspace(docs.sparkSession, "decontaminate")
    wanted = space.save(
        items.select(F.col(item_col).cast("long").alias("item_id"), plain(F.col(item_text_col)).alias("text"))
        .where("text != ''")
        .distinct(),
        "items",
    )
    total = wanted.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = -(-total // block_chars)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), plain(F.col(text_col)).alias("text")).where("text != ''")
    schema = "doc_id long, item_id long, distance long, start long"
    found = docs.sparkSession.createDataFrame([], schema)
    for block in range(blocks):
        some = [tuple(x) for x in wanted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()]
        found = found.unionByName(texts.mapInArrow(lambda x, some=some: _search(x, some, error_rate, min_chars), schema))
    return found


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents in ``folder`` hold which benchmark items."""
    return find_items(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))

"""Judge texts by how far their make-up diverges from that of their language.

Two histograms describe a text: its characters by class (small and capital letters,
digits, punctuation and so on) and its common words.  Each is compared with the same
histogram of the text's language, which is counted over all documents, by
Jensen-Shannon distance: 0 for equal shares, 1 for nothing in common.  Histograms of
short texts scatter, so each comparison applies from a minimum length on.  Plain
rules for length and repetition come first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm import arrays
from roadpulse.session import Workspace

#: Character classes in order; the bytes after the first one of a character belong to none.
CLASSES = ("white space", "small letter", "capital letter", "digit", "comma or full stop", "other punctuation", "symbol", "not ASCII")
CLASS = np.full(256, 6, np.uint8)
CLASS[[9, 10, 11, 12, 13, 32]] = 0
CLASS[97:123], CLASS[65:91], CLASS[48:58] = 1, 2, 3
CLASS[[ord(c) for c in ",."]] = 4
CLASS[[ord(c) for c in "!?;:'\"()-"]] = 5
CLASS[128:192], CLASS[192:] = len(CLASSES), 7
SYMBOL = np.zeros(256, bool)
SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True
#: Each document adds this much to its language's histograms, however long it is.
UNIT = 10_000_000


@dataclass(frozen=True)
class Rules:
    """Limits of the verdict.

    ``common_share``: words that make up at least this share of a language are its common
    ones, so it has at most ``1 / common_share`` of them.  ``min_documents``: a language
    with fewer is compared with the whole corpus.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    max_class_distance: float = 0.25
    min_chars_compared: int = 300
    max_word_distance: float = 0.4
    min_words_compared: int = 50
    common_share: float = 0.004
    min_documents: int = 20


class Measured:
    """Counts of every text in an Arrow column, taken at once over all of its bytes."""

    def __init__(self, column: pa.Array):
        self.rows = len(column)
        data, offsets = arrays.text_bytes(column)
        begins, ends, bounds = arrays.word_spans(data, offsets)
        text, row = data[:-8], np.repeat(np.arange(self.rows), np.diff(offsets))
        self.classes = self._histogram(row, CLASS[text], len(CLASSES) + 1)[:, :-1]
        self.symbols = np.bincount(row[SYMBOL[text]], minlength=self.rows)
        self.words = np.diff(bounds)
        self.word_chars = self.classes[:, 1:].sum(1)
        self.word_row = np.repeat(np.arange(self.rows), self.words)
        self.repeated = self._repeated(arrays.hash_words(data, begins, ends))
        self.word = arrays.hash_words(arrays.LOWER[data], begins, ends)
        self.repeated_lines = np.array([self._copies(data[a:b].tobytes()) for a, b in zip(offsets[:-1], offsets[1:])], np.int64)

    def _histogram(self, row: np.ndarray, kind: np.ndarray, kinds: int) -> np.ndarray:
        return np.bincount(row * kinds + kind, minlength=self.rows * kinds).reshape(self.rows, kinds)

    @staticmethod
    def _copies(text: bytes) -> int:
        lines = [line for line in text.split(b"\n") if line and not line.isspace()]
        return len(lines) - len(set(lines))

    def _repeated(self, word: np.ndarray) -> np.ndarray:
        """Per text, words that lie in a run of three that it holds more than once."""
        if len(word) < 3:
            return np.zeros(self.rows, np.int64)
        row = self.word_row
        begins = np.flatnonzero(row[:-2] == row[2:])
        runs = arrays.runs_of(word, [3])[3][begins]
        order = np.argsort(runs, kind="stable")
        runs, begins = runs[order], begins[order]
        same = (runs[1:] == runs[:-1]) & (row[begins[1:]] == row[begins[:-1]])
        found = np.concatenate([begins[1:][same], begins[:-1][same]])
        covered = np.zeros(len(word), bool)
        for i in range(3):
            covered[found + i] = True
        return np.bincount(row[covered], minlength=self.rows)

    def failed(self, rules: Rules) -> np.ndarray:
        return (self.words < rules.min_words) | (100 * self.repeated > rules.max_repeated_percent * self.words)


def _count(batches: Iterator[pa.RecordBatch], rules: Rules) -> Iterator[pa.RecordBatch]:
    """Per language, each class's and word's share of a document, summed over the documents."""
    for batch in arrays.portions(batches):
        names = batch["lang"].dictionary_encode()
        lang = np.asarray(names.indices.fill_null(len(names.dictionary)), np.int64)
        texts = Measured(batch["text"])
        good = ~texts.failed(rules)
        chars = np.maximum(texts.classes.sum(1), 1)
        share = np.where(good[:, None], texts.classes * UNIT // chars[:, None], 0)
        values = pa.concat_arrays([names.dictionary, pa.nulls(1, names.dictionary.type)])
        for language in np.unique(lang):
            mine = lang == language
            used = (mine & good)[texts.word_row]
            word, place = np.unique(texts.word[used], return_inverse=True)
            weight = np.bincount(place, weights=(UNIT // np.maximum(texts.words, 1))[texts.word_row[used]], minlength=len(word))
            code = np.concatenate([np.arange(len(CLASSES) + 1), word.view(np.int64)])
            total = np.concatenate([share[mine].sum(0), [(mine & good).sum()], weight.astype(np.int64)])
            kind = np.repeat(["class", "documents", "word"], [len(CLASSES), 1, len(word)])
            yield pa.RecordBatch.from_arrays(
                [values.take(pa.array(np.full(len(code), language))), pa.array(kind), pa.array(code), pa.array(total)],
                ["lang", "kind", "code", "n"],
            )


def language_references(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Histograms of every value of ``lang`` over all of ``docs`` that pass the plain rules.

    Columns: ``lang``, ``documents``, ``classes`` (shares), and the common words' hashes ``words``
    with their ``shares``.  The row whose ``whole`` is true describes all documents together.
    """
    counts = docs.select("lang", "text").mapInArrow(lambda x: _count(x, rules), "lang string, kind string, code long, n long")
    space = Workspace(docs.sparkSession, "language-references")
    counts = space.save(counts.groupBy("lang", "kind", "code").agg(F.sum("n").alias("n")), "counts")
    levels = counts.select(F.lit(False).alias("whole"), "*").unionByName(
        counts.groupBy("kind", "code").agg(F.sum("n").alias("n")).select(F.lit(True).alias("whole"), F.lit(None).cast("string").alias("lang"), "*")
    )
    documents = space.save(levels.where("kind = 'documents' and n > 0").select("whole", "lang", F.col("n").alias("documents")), "documents")
    same = (F.col("l.whole") == F.col("d.whole")) & F.col("l.lang").eqNullSafe(F.col("d.lang"))
    shares = levels.alias("l").join(documents.alias("d"), same).select(
        "d.whole", "d.lang", "documents", "kind", "code", (F.col("n") / F.col("documents") / UNIT).alias("share")
    )
    entries = F.array_sort(F.collect_list(F.when(F.col("kind") == "word", F.struct("code", "share"))))
    classes = F.array_sort(F.collect_list(F.when(F.col("kind") == "class", F.struct("code", "share"))))
    return (
        shares.where((F.col("kind") == "class") | ((F.col("kind") == "word") & (F.col("share") >= rules.common_share)))
        .groupBy("whole", "lang", "documents")
        .agg(classes.alias("c"), entries.alias("w"))
        .select("whole", "lang", "documents", F.col("c.share").alias("classes"), F.col("w.code").alias("words"), F.col("w.share").alias("shares"))
    )


def divergence(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2) of each row of counts from the reference; 0 for an empty row."""
    p = counts / np.maximum(counts.sum(1, keepdims=True), 1)
    q = np.broadcast_to(reference / max(reference.sum(), 1e-300), p.shape)
    middle = (p + q) / 2

    def part(x: np.ndarray) -> np.ndarray:
        return np.where(x > 0, x * np.log2(np.where(x > 0, x, 1) / np.where(x > 0, middle, 1)), 0).sum(1)

    out = np.sqrt(np.clip((part(p) + part(q)) / 2, 0, 1))
    return np.where(counts.sum(1) > 0, out, 0.0)


def _word_histogram(texts: Measured, rows: np.ndarray, common: np.ndarray) -> np.ndarray:
    """How often each of ``rows`` holds each common word (ascending as signed hashes), and all others."""
    place = np.full(texts.rows, -1)
    place[rows] = np.arange(len(rows))
    used = place[texts.word_row] >= 0
    word, row = texts.word[used].view(np.int64), place[texts.word_row[used]]
    at = np.minimum(np.searchsorted(common, word), max(len(common) - 1, 0))
    kind = np.where(common[at] == word, at, len(common)) if len(common) else np.zeros(len(word), np.int64)
    return np.bincount(row * (len(common) + 1) + kind, minlength=len(rows) * (len(common) + 1)).reshape(len(rows), -1)


def _judge(batches: Iterator[pa.RecordBatch], whole: tuple | None, rules: Rules) -> Iterator[pa.RecordBatch]:
    for batch in arrays.portions(batches):
        texts = Measured(batch["text"])
        far, strange = np.zeros(len(batch)), np.zeros(len(batch))
        names = batch["lang"].dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
        for language in np.unique(names):
            rows = np.flatnonzero(names == language)
            first = int(rows[0])
            known = batch["classes"][first].as_py()
            classes, words, shares = whole if known is None else (known, batch["words"][first].as_py(), batch["shares"][first].as_py())
            far[rows] = divergence(texts.classes[rows], np.array(classes))
            shares = np.append(shares, max(0.0, 1 - sum(shares)))
            strange[rows] = divergence(_word_histogram(texts, rows, np.array(words, np.int64)), shares)
        failed = texts.failed(rules)
        odd = (far > rules.max_class_distance) & (texts.classes.sum(1) >= rules.min_chars_compared)
        odd |= (strange > rules.max_word_distance) & (texts.words >= rules.min_words_compared)
        columns = [texts.words, texts.word_chars, texts.symbols, texts.repeated_lines, texts.repeated, failed, ~failed & ~odd, far, strange]
        yield pa.RecordBatch.from_arrays([batch["id"], *map(pa.array, columns)], [x.split()[0] for x in VERDICT.split(", ")])


VERDICT = (
    "id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, class_distance double, word_distance double"
)


def judge_texts(
    docs: DataFrame, rules: Rules = Rules(), id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """One row per input row: counts, ``base_failed``, ``kept`` and both distances.

    A text fails the plain rules if it is too short or if too many of its words lie in
    runs of three that it repeats; null and empty texts do.  Others are kept unless a
    histogram is too far from their language's.  Rows with a null or rare language are compared with
    the whole corpus.  Repeated rows are judged alike, and other columns are ignored.
    If no document passes the plain rules, none is kept.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    references = Workspace(docs.sparkSession, "text-quality").save(language_references(rows, rules), "references")
    whole = references.where("whole").select("classes", "words", "shares").first()
    known = references.where(~F.col("whole") & (F.col("documents") >= rules.min_documents)).select("lang", "classes", "words", "shares")
    overall = tuple(whole) if whole else ([0.0] * len(CLASSES), [], [])
    return rows.join(known, "lang", "left").select("id", "lang", "text", "classes", "words", "shares").mapInArrow(
        lambda x: _judge(x, overall, rules), VERDICT
    )


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every document in ``folder``."""
    return judge_texts(spark.read.parquet(f"{folder}/documents.parquet")).withColumnRenamed("id", "doc_id")

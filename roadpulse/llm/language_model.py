"""Score texts with a word n-gram model learned from part of the corpus.

With c(h, w) occurrences of word w after context h and c(h) of h, a word's probability is
(c(h, w) + s * p(w)) / (c(h) + s), p(w) being its probability after the shorter context.
The model is an automaton.  Its states are the contexts that were seen, with an arc for
each word seen after them; for any other word, a failure arc leads to the shorter
context at the price of s / (c(h) + s).  A text is read once, from left to right.

The automaton of a whole corpus fits no machine.  Documents are dealt to blocks of
bounded size, and each block gets the states and arcs that its texts can reach: those
of the n-grams that occur in it, with their counts over the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm import arrays
from roadpulse.session import Workspace

END = np.uint64(0x5851F42D4C957F2D)
#: Longer n-grams are told apart by 48 bits, single words by all 64.  Among 10^12 distinct
#: n-grams, 1 in 280 that the corpus lacks is taken for one that it has.
GRAM_BITS = ~np.uint64(0xFFFF)
#: Long texts are read in runs of so many words, side by side.
RUN = 256


def _bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch's rows by block, compressed together: texts travel twice."""
    for batch in batches:
        block = np.asarray(batch["block"])
        order = np.argsort(block, kind="stable")
        found, first = np.unique(block[order], return_index=True)
        packed = []
        for some in np.split(order, first[1:]):
            sink = pa.BufferOutputStream()
            rows = batch.select(["doc_id", "text", "held_out"]).take(pa.array(some))
            with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                writer.write_batch(rows)
            packed.append(sink.getvalue().to_pybytes())
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(packed, pa.binary())], ["block", "bundle"])


def _unbundle(table: pa.Table) -> pa.Table:
    return pa.concat_tables(pa.ipc.open_stream(x.as_buffer()).read_all() for x in table["bundle"]).combine_chunks()


def _tokens(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all rows' words, an end mark after each row's, and the rows' offsets."""
    data, offsets = arrays.text_bytes(table["text"])
    data = arrays.LOWER[data]
    begins, ends, rows = arrays.word_spans(data, offsets)
    out = np.full(len(begins) + len(table), END, np.uint64)
    row = np.repeat(np.arange(len(table)), np.diff(rows))
    out[np.arange(len(begins)) + row] = arrays.hash_words(data, begins, ends)
    return out, rows + np.arange(len(rows))


class Grams(NamedTuple):
    """The distinct n-grams of one length in some texts, in order of their hashes."""

    hashes: np.ndarray
    last: np.ndarray  #: position of the last token, where the n-gram occurs first
    learned: np.ndarray  #: occurrences in training rows
    at: np.ndarray  #: positions that end an n-gram
    which: np.ndarray  #: the n-gram that ends there


def _grams(tokens: np.ndarray, bounds: np.ndarray, held_out: np.ndarray, order: int) -> Iterator[Grams]:
    """The n-grams of each length up to ``order``, one length at a time."""
    room = np.arange(len(tokens)) - np.repeat(bounds[:-1], np.diff(bounds))
    learned = np.repeat(~held_out, np.diff(bounds))
    now = arrays.mix(tokens)
    for n in range(order):
        if n:
            now = np.append(np.uint64(0), arrays.pair(now[:-1], tokens[1:]))
        at = np.flatnonzero(room >= n).astype(np.int32)
        hashes, first, which = np.unique(now[at] & GRAM_BITS if n else now, return_index=True, return_inverse=True)
        which = which.astype(np.int32)
        yield Grams(hashes, at[first], np.bincount(which[learned[at]], minlength=len(hashes)), at, which)


def _pack(values: np.ndarray) -> bytes:
    """First bytes, then second bytes and so on, without those that are zero in all values."""
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T
    used = planes.any(axis=1)
    used[0] = True
    return np.packbits(used).tobytes() + planes[used].tobytes()


def _unpack(packed: pa.Scalar, kind: type) -> np.ndarray:
    data, width = np.frombuffer(packed.as_buffer(), np.uint8), np.dtype(kind).itemsize
    used = np.unpackbits(data[:1], count=width).astype(bool)
    planes = data[1:].reshape(np.count_nonzero(used), -1)
    out = np.zeros((planes.shape[1], width), np.uint8)
    out[:, used] = planes.T
    return out.view(kind).ravel()


def _ask(table: pa.Table, order: int, bits: int) -> pa.Table:
    """A block's distinct n-grams with their counts in training rows, by range of hashes."""
    block, table = table["block"][0].as_py(), _unbundle(table)
    tokens, bounds = _tokens(table)
    out = []
    for n, grams in enumerate(_grams(tokens, bounds, np.asarray(table["held_out"]), order)):
        known, counts = grams.hashes, grams.learned.astype(np.int32)
        cuts = np.searchsorted(known >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
        for part in np.flatnonzero(np.diff(cuts)):
            some = slice(cuts[part], cuts[part + 1])
            out.append((n, int(part), block, _pack(np.diff(known[some], prepend=np.uint64(0))), _pack(counts[some])))
    return pa.table(
        [pa.array(x, t) for x, t in zip(zip(*out, strict=True), (pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary()), strict=True)],
        ["n", "part", "block", "grams", "counts"],
    )


def _answer(table: pa.Table) -> pa.Table:
    """For each block that asked, how often one range of n-grams occurs in other blocks; with the
    range's number of distinct n-grams and of all in training rows on its first row."""
    grams = [np.cumsum(_unpack(x, np.uint64), dtype=np.uint64) for x in table["grams"]]
    known, place = np.unique(np.concatenate(grams), return_inverse=True)
    counts = np.concatenate([_unpack(x, np.int32) for x in table["counts"]])
    totals = np.bincount(place, weights=counts, minlength=len(known)).astype(np.int64)
    cuts = np.cumsum([0] + [len(x) for x in grams])
    others = totals[place] - counts
    replies = [_pack(others[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    first = np.arange(len(table)) == 0
    return pa.table(
        [table["n"], table["part"], table["block"], pa.array(replies, pa.binary()),
         pa.array(np.where(first, np.count_nonzero(totals), 0)), pa.array(np.where(first, totals.sum(), 0))],
        ["n", "part", "block", "others", "types", "tokens"],
    )


class Automaton:
    """The states and arcs that some texts can reach.

    State 0 has read nothing and has an arc for every word of the texts.  Arcs are sorted by
    ``keys``, their state times the number of words plus their word; each has a ``target`` and a
    log10 ``weight``, as has each state's failure arc (``shorter``, ``price``).
    """

    def __init__(self, levels: Iterator[Grams], others: list[np.ndarray], n_tokens: int, size: int, types: int, prior: float):
        """``others`` has what each length's n-grams count besides those learned here."""
        self.depth = len(others) - 1
        keys, targets, weights, shorter, prices = [], [], [], [np.zeros(1, np.int32)], [np.zeros(1)]
        states = 1
        for n, (grams, more) in enumerate(zip(levels, others, strict=True)):
            count = grams.learned + more
            seen = np.flatnonzero(count)
            if n == 0:
                self.words, self.known = grams.which, count > 0
                chance = (count + 0.1) / (size + 0.1 * (types + 1))
                arcs, source, suffix = np.arange(len(count)), 0, np.zeros(len(count), np.int32)
            else:
                before, after = below[grams.last - 1], below[grams.last]
                chance = (count + prior * chance_below[after]) / (count_below[before] + prior)
                arcs, source, suffix = seen, state_below[before[seen]].astype(np.int64), state_below[after]
            state = np.zeros(len(count), np.int32)
            if n < self.depth:
                state[seen] = states + np.arange(len(seen))
                states += len(seen)
                shorter.append(suffix[seen])
                prices.append(np.log10(prior / (count[seen] + prior)))
            keys.append(source * len(self.known) + self.words[grams.last[arcs]])
            targets.append((state if n < self.depth else suffix)[arcs])
            weights.append(np.log10(chance[arcs]))
            below = np.zeros(n_tokens, np.int32)
            below[grams.at] = grams.which
            state_below, count_below, chance_below = state, count, chance
        self.single = weights[0]
        keys = np.concatenate(keys)
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.target, self.weight = np.concatenate(targets)[order], np.concatenate(weights)[order]
        self.shorter, self.price = np.concatenate(shorter), np.concatenate(prices)

    def step(self, state: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Read one word in each state: the next states and the words' log10 probabilities."""
        state, gain, rest = state.copy(), np.zeros(len(state)), np.arange(len(state))
        while len(rest):
            key = state[rest].astype(np.int64) * len(self.known) + word[rest]
            arc = np.searchsorted(self.keys, key)
            hit = self.keys[arc] == key
            found, arc, rest = rest[hit], arc[hit], rest[~hit]
            gain[found] += self.weight[arc]
            state[found] = self.target[arc]
            gain[rest] += self.price[state[rest]]
            state[rest] = self.shorter[state[rest]]
        return state, gain

    def read(self, bounds: np.ndarray) -> np.ndarray:
        """Log10 probabilities of the texts between ``bounds``.

        A state depends on the last ``depth`` words only, so a run within a text first
        reads so many words before it, uncounted.
        """
        runs = -(-np.diff(bounds) // RUN)
        text = np.repeat(np.arange(len(runs)), runs)
        begin = bounds[text] + RUN * (np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs))
        lead = np.minimum(self.depth, begin - bounds[text])
        length = np.minimum(RUN, bounds[text + 1] - begin) + lead
        order = np.argsort(-length, kind="stable")
        text, begin, lead, length = text[order], (begin - lead)[order], lead[order], length[order]
        state, total = np.zeros(len(text), np.int32), np.zeros(len(text))
        for turn in range(length[0]):
            live = np.searchsorted(-length, -turn)  # runs that have a word left come first
            state, gain = self.step(state[:live], self.words[begin[:live] + turn])
            total[:live] += np.where(turn >= lead[:live], gain, 0)
        return np.bincount(text, weights=total, minlength=len(runs))


def _score(docs: pa.Table, answers: pa.Table, order: int, size: int, types: int, prior: float) -> pa.Table:
    """Read each document of a block through the block's part of the automaton."""
    docs = _unbundle(docs)
    tokens, bounds = _tokens(docs)
    docs = docs.drop_columns("text")
    answers = answers.sort_by([("n", "ascending"), ("part", "ascending")])
    level = np.asarray(answers["n"])
    others = [
        np.concatenate([np.zeros(0, np.int64), *[_unpack(x, np.int64) for x in answers["others"].filter(pa.array(level == n))]])
        for n in range(order)
    ]
    grams = _grams(tokens, bounds, np.asarray(docs["held_out"]), order)
    model = Automaton(grams, others, len(tokens), size, types, prior)
    first = bounds[:-1]
    return pa.table(
        [docs["doc_id"], docs["held_out"], pa.array(np.diff(bounds)), pa.array(np.add.reduceat(model.known[model.words].astype(np.int64), first)),
         pa.array(np.full(len(docs), size)), pa.array(np.add.reduceat(model.single[model.words], first)), pa.array(model.read(bounds))],
        ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
    )


def score_texts(
    docs: DataFrame,
    held_out: str = "crc32(cast(cast(doc_id as string) as binary)) % 10 = 0",
    order: int = 3,
    prior: float = 5.0,
    block_bytes: int = 3 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` and ``score`` (log10 probabilities by single words and by the automaton).

    Tokens are words, lower-cased (A-Z), and one end per text; null and blank texts have
    just the end.  The model learns from rows for which ``held_out``, an expression of
    ``doc_id``, is false.  ``prior`` is s above, and ``order`` the longest n-gram.  An
    empty table gives no rows.
    """
    space = Workspace(docs.sparkSession, "language-model")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // block_bytes))
    bits = max(1, (blocks - 1).bit_length())
    dealt = texts.select(
        "doc_id", "text", F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out"),
        F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"),
    ).mapInArrow(_bundle, "block long, bundle binary")
    asked = dealt.groupBy("block").applyInArrow(
        lambda x: _ask(x, order, bits), "n int, part int, block long, grams binary, counts binary"
    )
    answers = space.save(
        asked.groupBy("n", "part").applyInArrow(_answer, "n int, part int, block long, others binary, types long, tokens long"), "answers"
    )
    types, size = (x or 0 for x in answers.where("n = 0").agg(F.sum("types"), F.sum("tokens")).first())
    return (
        dealt.groupBy("block")
        .cogroup(answers.select("n", "part", "block", "others").groupBy("block"))
        .applyInArrow(
            lambda a, b: _score(a, b, order, size, types, prior),
            "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
        )
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every document in ``folder``; one in ten is held out from learning."""
    return score_texts(spark.read.parquet(f"{folder}/documents.parquet"))

"""Corpus operators against brute force, on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from itertools import groupby

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from roadpulse.llm import (
    byte_dedup,
    decontaminate,
    exact_dedup,
    language_id,
    language_model,
    line_dedup,
    mixing,
    near_dedup,
    passage_dedup,
    repeats,
    url_filter,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng: random.Random, n: int) -> list[str]:
    return [rng.choice("ab") + "".join(rng.choice("klmnoé") for _ in range(rng.randint(1, 3))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, shared passages, periodic, blank, null and long ones."""
    rng = random.Random(5)
    passage, base = words(rng, 60), words(rng, 120)
    texts = [" ".join(words(rng, rng.randint(1, 90))) for _ in range(40)]
    texts += [" ".join(words(rng, 9) + passage[i:] + words(rng, 7)) for i in range(6)]
    texts += [" ".join([*base[:i], "Zz", *base[i + 1 :]]) for i in (5, 50, 119)] + [" ".join(base), "  ".join(base).upper()]
    texts += ["is on " * 80, "x" * 900, "same", "sa me", " same\n", "", None, " \t\n", "\x1f", "ß é"]
    texts += [" ".join(words(rng, 4000)), f"head\nshared line\n{texts[3]}"] + [f"a{i}\nshared line \n\nb{i}" for i in range(9)]
    return [(i, t, None if i % 11 == 3 else "en", None if i % 13 == 5 else f"s{i % 9}", None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    extra = spark.createDataFrame(rows, SCHEMA).repartition(5)
    return extra.withColumn("id", F.lit("clash")).withColumn("key", F.lit(1)).withColumn("size", F.lit("x")).withColumn("at", F.lit(0))


def encoded(rows) -> dict[int, bytes]:
    return {r[0]: (r[1] or "").encode() for r in rows}


def repeated(sequences: dict, width: int) -> dict[int, list[bool]]:
    counts = Counter(s[i : i + width] for s in sequences.values() for i in range(len(s) - width + 1))
    out = {}
    for key, s in sequences.items():
        gone = [False] * len(s)
        for i in range(len(s) - width + 1):
            if counts[s[i : i + width]] > 1:
                gone[i : i + width] = [True] * width
        out[key] = gone
    return out


def test_exact_duplicates(docs, rows):
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    found = {r.doc_id: r for r in exact_dedup.exact_duplicates(docs).collect()}
    assert len(found) == len(rows)
    for text, members in groups.items():
        for _, i in members:
            assert (found[i].keep_id, found[i].group_size, found[i].kept) == (min(members)[1], len(members), min(members)[1] == i)
            assert found[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_repeated_passages(docs, rows):
    sequences = {i: tuple(t.split()) for i, t in encoded(rows).items()}
    gone = repeated(sequences, 35)
    for r in passage_dedup.remove_repeated_passages(docs).collect():
        assert (r.n_words, r.n_removed) == (len(sequences[r.doc_id]), sum(gone[r.doc_id]))
        assert r.kept.encode() == b" ".join(w for w, g in zip(sequences[r.doc_id], gone[r.doc_id], strict=True) if not g)


def test_repeated_bytes(docs, rows):
    sequences = encoded(rows)
    gone = repeated(sequences, 200)
    for r in byte_dedup.remove_repeated_bytes(docs).collect():
        mask = gone[r.doc_id]
        assert bytes(r.kept) == bytes(b for b, g in zip(sequences[r.doc_id], mask, strict=True) if not g)
        assert (r.n_removed, r.n_spans) == (sum(mask), sum(g and not (i and mask[i - 1]) for i, g in enumerate(mask)))


def test_texts_of_a_single_part_are_dealt_out(spark):
    texts = spark.range(400, numPartitions=1).selectExpr("id", "cast(repeat(cast(id as string), 9) as binary) as text")
    dealt = repeats.spread(texts)
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 400 and max(sizes) < 400
    assert sorted(dealt.collect()) == sorted(texts.collect())
    even = texts.repartition(4 * spark.sparkContext.defaultParallelism)
    assert repeats.spread(even) is even and repeats.spread(texts.limit(0)).count() == 0


def test_near_duplicates(docs, rows):
    sets = {}
    for i, text in encoded(rows).items():
        w = text.lower().split()
        sets[i] = {tuple(w[j : j + 3]) for j in range(max(1, len(w) - 2))} if w else set()
    parent = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    parent[a] = parent[b] = min(parent[a], parent[b])
        if all(parent[parent[a]] == parent[a] for a in parent):
            break
    found = near_dedup.near_duplicates(docs, words=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), parent[i]) for i in sets}


def test_short_near_duplicates_apart_from_the_hub(spark):
    # Pairs of four and five words, among made-up texts that share their buckets but aren't near.
    longer = ["w99480 w32388 w23286 w54737 w55283", "w98452 w85242 w48330 w9153 w73699",
              "w57146 w64168 w56199 w96119 w23501", "w89013 w14518 w44780 w96141 w43123"]
    shorter = [t.rsplit(" ", 1)[0] for t in longer]
    hubs = [f"{t} x{i} y{i}" for t in shorter for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(hubs + shorter + longer)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs, words=1, percent=80).collect()}
    assert found == {i: i - 4 if i >= len(hubs) + 4 else i for i in found}


def test_near_duplicates_among_texts_of_one_template(spark):
    # Made-up notices: one template with two words of its own in each, too far apart to be
    # linked, and for some of them a copy with one more word changed, which is linked.
    rng = random.Random(3)
    template, texts = words(rng, 60), []
    for i in range(3000):
        text = list(template)
        for at in (rng.randrange(3, 28), rng.randrange(32, 57)):
            text[at] = f"own{i}x{at}"
        texts.append((i, " ".join(text)))
        if i % 100 == 7:
            text[-1] = f"more{i}"
            texts.append((10_000 + i, " ".join(text)))
    found = near_dedup.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), words=3, percent=85).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i % 10_000 for i, _ in texts}


def test_near_duplicates_with_repeated_and_missing_ids(spark):
    text = "one two three four five six"
    docs = spark.createDataFrame([(1, text), (1, text), (1, None), (2, text), (3, "a"), (3, text), (None, text), (None, "b")], "doc_id long, text string")
    found = near_dedup.near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in found if r.doc_id) == [(1, 1, True), (2, 1, False), (3, 1, False)]
    assert [r.kept for r in found if r.doc_id is None] == [True, True]


def test_mixture_meets_targets(docs, rows):
    found = mixing.mixture_shares(docs, block_words=50).collect()
    sizes = defaultdict(int)
    for _, text, _, source, _ in rows:
        sizes[source] += len((text or "").encode().split())
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, free, left = {}, set(order), 1.5 * sum(sizes.values())
    while over := {s for s in free if left * weight[s] / sum(weight[x] for x in free) > 2 * sizes[s]}:
        target |= {s: 2 * sizes[s] for s in over}
        free, left = free - over, left - sum(2 * sizes[s] for s in over)
    target |= {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
    taken = defaultdict(int)
    for r in found:
        assert r.taken <= 2 * r.size and r.target == pytest.approx(target[r.source])
        taken[r.source] += r.taken
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in target)
    assert sorted(found) == sorted(mixing.mixture_shares(docs.repartition(3), block_words=50).collect())


def test_mixture_can_be_laid_out(docs):
    found = mixing.mixture_shares(docs, block_words=50).collect()
    assert all(r.taken == sum(p.words for p in r.pieces) for r in found)
    pieces = sorted(((r.source is None, r.source or ""), p.block, p.start, r.doc_id, r.size, p) for r in found for p in r.pieces)
    slots = defaultdict(set)
    for source, own in groupby(pieces, key=lambda x: x[0]):
        at, last, left = 0, None, 0
        for _, block, start, doc, size, piece in own:
            assert block * 50 + start == at
            assert (doc, piece.offset) == (last, size - left) if left else piece.offset == 0
            at, last, left = at + piece.words, doc, size - piece.offset - piece.words
            slots[piece.slot].add((source, block))
    assert all(len(blocks) == 1 for slot, blocks in slots.items() if slot is not None)


def test_shared_lines_go(docs, rows):
    found = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(docs, min_sites=5).collect()}
    for i, text, *_ in rows:
        expected = None if text is None else "\n".join(x for x in text.split("\n") if x.strip() != "shared line")
        assert found[i] == expected


def test_edited_items_are_found(spark):
    rng = random.Random(8)
    item = " ".join(words(rng, 40))
    edited = item[:50] + "x" + item[51:90] + item[91:]
    texts = [f"intro {item.upper()}!! end", f"{' '.join(words(rng, 30))} {edited} tail", " ".join(words(rng, 200)), None, "", item[: len(item) // 2]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "no")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.distance for r in decontaminate.find_items(docs, items).collect()}
    assert found == {(0, 7): 0, (1, 7): 2}
    assert decontaminate.find_items(docs, items.limit(0)).count() == 0


def test_short_items_are_found_as_whole_words(spark):
    texts = ["Well: who wrote Hamlet? He did.", "who wrote hamlets", "他问今天天气怎么样呢", "今天天气", "Who, wrote -- HAMLET"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, "Who wrote Hamlet?"), (2, "今天天气怎么样？"), (3, "?!")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.distance, r.start) for r in decontaminate.find_items(docs, items).collect()}
    assert found == {(0, 1, 0, 5), (2, 2, 0, 2), (4, 1, 0, 0)}


def test_edit_distance_matches_table():
    rng = random.Random(3)
    for _ in range(200):
        item, text = ("".join(rng.choice("abc") for _ in range(rng.randint(1, n))) for n in (9, 25))
        row = list(range(len(item) + 1))
        best = row[-1]
        for char in text:
            last, row = row, [0]
            for i, own in enumerate(item, 1):
                row.append(min(last[i] + 1, row[i - 1] + 1, last[i - 1] + (own != char)))
            best = min(best, row[-1])
        assert decontaminate.Pattern(item).nearest(text)[0] == best


def test_language_model(docs, rows):
    held = "doc_id % 10 = 0"
    tokens = {i: (*t.lower().split(), None) for i, t in encoded(rows).items()}
    learned = [t for i, t in tokens.items() if i % 10]
    seen = Counter(t[i : i + n] for t in learned for n in (1, 2, 3) for i in range(len(t) - n + 1))
    size, types = sum(map(len, learned)), sum(len(x) == 1 for x in seen)

    def chance(context, word):
        if not context:
            return (seen[word,] + 0.1) / (size + 0.1 * (types + 1))
        return (seen[*context, word] + 4 * chance(context[1:], word)) / (seen[context] + 4)

    assert max(map(len, tokens.values())) > 2 * language_model.RUN
    for r in language_model.score_texts(docs, held, prior=4, block_bytes=2000).collect():
        t = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(t), sum(seen[w,] > 0 for w in t), size)
        assert r.base_score == pytest.approx(sum(math.log10(chance((), w)) for w in t))
        assert r.score == pytest.approx(sum(math.log10(chance(t[max(0, i - 2) : i], w)) for i, w in enumerate(t)))


def test_url_rules_and_list(spark):
    cases = {
        "https://WWW.Shop.org/a?b": ("www.shop.org", "/a", "org/", "allow"),
        "http://m.example.org/es/1#x": ("m.example.org", "/es/1", "example.org/es/", "block"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://a.com/de/x": ("a.com", "/de/x", "com/de/", "block"),
        "http://x.bad.net?u=/": ("x.bad.net", "", None, "block"),
        "http://notbad.net/": ("notbad.net", "/", None, "allow"),
        "bad.net/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    found = url_filter.judge_urls(pages, ["bad.net"]).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in found] == list(cases.values())


def test_long_host_lists(spark, tmp_path):
    # Made-up hosts, on a list that is dealt into many parts.
    rng = random.Random(4)
    names = [".".join(rng.choice(("a", "b", "cc", "d-e", "é")) + str(rng.randint(0, 9)) for _ in range(rng.randint(1, 4))) for _ in range(3000)]
    listed = names[:600]
    (tmp_path / "hosts.txt").write_text("# a comment\n\n" + "".join(f"0.0.0.0\t{x.upper() if x.isascii() else x} # why\n" for x in listed + listed[:9]))
    blocked = url_filter.read_hosts(spark, str(tmp_path / "hosts.txt"))
    urls = [None, "", "http://", "http://...", "no host", "http://" + "x." * 5000 + listed[0]] + [f"http://{x}/p" for x in names + names[:50]]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("domain", F.lit("clash"))
    want = set()
    for i, url in enumerate(urls):
        parts = (url or "").removeprefix("http://").removesuffix("/p").split(".")
        if {".".join(parts[n:]) for n in range(max(0, len(parts) - 5), len(parts))} & set(listed):
            want.add(i)
    for most in (2000, 1 << 20):
        found = url_filter.judge_urls(pages, blocked, rules=[("allow", "none.invalid", "/")], max_list_bytes=most).collect()
        assert len(found) == len(urls) and {r.page_id for r in found if r.verdict == "block"} == want
    assert url_filter.judge_urls(pages, blocked.limit(0)).where("verdict = 'block'").count() == 0
    assert url_filter.judge_urls(pages.limit(0), blocked, max_list_bytes=2000).count() == 0


def test_languages_on_held_out_rows(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = language_id.fit_trigrams(docs.where("doc_id % 2 = 0"))
    found = language_id.identify_languages(docs.where("doc_id % 2 = 1"), model).join(docs.withColumnRenamed("lang", "told"), F.col("id") == F.col("doc_id"))
    assert found.where("lang = told").count() > 0.97 * found.count()
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !! 34"), (4, "A.")], "doc_id long, text string")
    assert {r.id: r.accepted for r in language_id.identify_languages(odd, model).collect()} == {1: False, 2: False, 3: False, 4: True}


def test_rare_languages_are_known(spark):
    # Made-up documents: many in one language, and two languages with one document each.
    rare = [(-1, "Сегодня утром на главной дороге было много машин и снега", "ru"), (-2, "η κίνηση στον δρόμο ήταν μεγάλη " * 700, "el")]
    common = spark.range(20_000).select("id", F.concat(F.lit("the road was closed this morning near exit "), F.hex("id")), F.lit("en"))
    docs = common.union(spark.createDataFrame(rare, "id long, text string, lang string")).toDF("doc_id", "text", "lang")
    assert language_id.fit_trigrams(docs).languages == ["el", "en", "ru"]
    kept = corpus_pipeline.keep_readable(spark, docs.withColumn("source", F.lit("s")), "").where("doc_id < 0")
    assert {(r.doc_id, r.lang) for r in kept.collect()} == {(-1, "ru"), (-2, "el")}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    for job in (exact_dedup.exact_duplicates, mixing.mixture_shares, line_dedup.drop_boilerplate, language_model.score_texts,
                passage_dedup.remove_repeated_passages, near_dedup.near_duplicates, byte_dedup.remove_repeated_bytes):
        assert job(none).count() == 0
    assert language_id.identify_languages(none, language_id.fit_trigrams(none)).count() == 0


def test_pipeline(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    out = corpus_pipeline.run(spark, sf0001)
    assert set(docs.columns) <= set(out.columns)
    assert 0 < out.count() <= docs.count() and out.select("doc_id").distinct().count() == out.count()


def test_pipeline_keeps_an_unlabelled_corpus_and_survives_clashing_columns(spark, tmp_path, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    extra = {name: F.lit("clash") for name in ("found", "accepted", "size", "taken", "id", "told", "a.b")}
    labelled = corpus_pipeline.keep_readable(spark, docs.withColumns(extra), sf0001)
    assert labelled.columns == docs.withColumns(extra).columns and labelled.count() > 0.9 * docs.count()
    spark.read.parquet(f"{sf0001}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs.withColumns(extra).withColumn("lang", F.lit(None).cast("string")).write.parquet(f"{tmp_path}/documents.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert {"found", "accepted", "size", "taken", "a.b"} <= set(out.columns)
    assert out.count() > 0.5 * docs.count()


def test_pipeline_of_an_empty_corpus(spark, tmp_path, sf0001):
    for table in ("documents", "benchmark"):
        spark.read.parquet(f"{sf0001}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

"""Text quality, middle filling and whitening against plain Python and NumPy, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadpulse.llm import fill_middle, text_quality, whitening
from roadpulse.llm.spectral import eigenvectors

WORD = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Made-up prose in two languages, shouting, symbols, repeats, and odd rows."""
    rng = random.Random(3)
    common = {"xa": "the of and to in".split(), "xb": "der und von zu ist".split()}

    def prose(lang: str, n: int) -> str:
        words = [rng.choice(common[lang]) if rng.random() < 0.5 else "".join(rng.choices("abdeilnorst", k=6)) for _ in range(n)]
        return ". ".join(" ".join(words[i : i + 9]) for i in range(0, n, 9))

    rows = [(prose(lang, rng.randint(60, 200)), lang) for lang in ("xa", "xb") * 30]
    rows += [(prose("xa", 200).upper() + "!!", "xa"), (" | ".join(prose("xa", 200).split()), "xa"), (prose("xb", 200), "xa")]
    rows += [("one two three " * 40, "xa"), ("a\nb\na\n \n \na", None), ("", "xa"), (None, "xb"), ("\x1f é😀\r\nß", "rare"), rows[0]]
    rows += [(prose("xa", 3000), None), ("<P>" + prose("xa", 60), "xa"), ("😀é" * 5000, "xb"), ("$1 \\ {2} $", "xa")]
    return [(i if i else None, text, lang, "clash") for i, (text, lang) in enumerate(rows)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    frame = spark.createDataFrame(texts, "doc_id long, text string, lang string, words string")
    return frame.withColumn("classes", F.lit(1)).withColumn("a", F.lit("x")).withColumn("id", F.lit("y")).repartition(3)


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(WORD, text)
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_text_quality(docs, texts):
    got = {r["id"]: r for r in text_quality.judge_texts(docs).collect()}
    assert len(got) == len(texts)
    for doc_id, text, _, _ in texts:
        r = got[doc_id]
        counts = plain_counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
    assert all(got[i or None].kept for i in range(60))
    assert not any(got[i].kept for i in (60, 61, 62, 63, 64, 65, 66))  # shouted, symbols, wrong language, repeats, short, empty, null


def test_divergence_is_the_jensen_shannon_distance():
    counts, reference = np.array([[3, 1, 0], [0, 0, 0], [0, 0, 7]]), np.array([0.75, 0.25, 0])
    assert np.allclose(text_quality.divergence(counts, reference), [0, 0, 1])
    p, q = np.array([0.5, 0.5]), np.array([0.9, 0.1])
    half = (p + q) / 2
    expected = np.sqrt(((p * np.log2(p / half)).sum() + (q * np.log2(q / half)).sum()) / 2)
    assert np.isclose(text_quality.divergence(np.array([[4, 4]]), q)[0], expected)


def test_quality_of_an_empty_table_and_of_only_short_texts(spark, docs):
    assert text_quality.judge_texts(docs.limit(0)).count() == 0
    short = spark.createDataFrame([(1, "too short", "xa")], "doc_id long, text string, lang string")
    assert [r.kept for r in text_quality.judge_texts(short).collect()] == [False]


def test_fill_in_middle(docs, texts):
    done = fill_middle.fill_in_middle(docs)
    got = {r["id"]: r for r in done.withColumn("back", fill_middle.restore(F.col("output"), F.col("form"))).collect()}
    forms = Counter()
    for doc_id, text, _, _ in texts:
        text, r = text or "", got[doc_id]
        digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
        a, b = sorted(x % (len(text) + 1) for x in h[:2])
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        form = "plain" if not text or "<P>" in text or h[2] % 100 >= 90 else "spm" if h[3] % 100 < 20 else "psm"
        expected = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        assert (r["n"], r["form"], r["output"], r["back"]) == (len(text), form, expected, text)
        assert r["prefix_chars"] == (None if form == "plain" else a) and r["middle_chars"] == (None if form == "plain" else b - a)
        forms[form] += 1
    assert min(forms.values()) > 3
    assert fill_middle.fill_in_middle(docs.limit(0)).count() == 0


def test_middle_is_cut_between_units(spark):
    text = "ab12cd34" * 1500
    row = spark.createDataFrame([(7, text)], "doc_id long, text string")
    marks = fill_middle.Markers("$p", "\\s", "(m")
    done = fill_middle.fill_in_middle(row, markers=marks, plain_percent=0, unit="[a-z]{2}[0-9]{2}")
    r = done.withColumn("back", fill_middle.restore(F.col("output"), F.col("form"), marks)).first()
    assert r["n"] == 3000 and r["back"] == text
    assert all(len(part) % 4 == 0 for part in re.split(r"\$p|\\s|\(m", r["output"]))


@pytest.mark.parametrize("kind", ["random", "equal", "rank one", "clusters", "zero"])
def test_eigenvectors(kind):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((40, 25))
    matrix = {
        "random": base @ base.T, "equal": 3 * np.eye(7), "rank one": np.ones((6, 6)),
        "clusters": np.diag([1.0, 1, 2, 2 + 1e-9, 3, 1e6]), "zero": np.zeros((3, 3)),
    }[kind]
    values, vectors = eigenvectors(matrix)
    scale = max(np.linalg.norm(matrix), 1)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1], atol=1e-13 * scale)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-13 * scale)
    assert np.allclose(vectors.T @ vectors, np.eye(len(matrix)), atol=1e-12)


def test_exact_products():
    x = np.random.default_rng(1).integers(-(2**31), 2**31, (50, 3))
    assert (whitening.exact_products(x) == x.astype(object).T @ x.astype(object)).all()


def test_whitened_components(spark):
    rng = np.random.default_rng(2)
    good = (rng.standard_normal((300, 5)) * [3, 2, 1, 0.5, 0]).round(3)  # the last dimension never varies
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(good)] + [(1, good[1].tolist(), "clash")]
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0], [float("nan")] * 5, [float("inf")] + [0.0] * 4, [1e300] + [0.0] * 4, [1.0, 2.0]]
    table = spark.createDataFrame(rows + [(1000 + i, v, "odd") for i, v in enumerate(odd)], "vec_id long, embedding array<double>, n string")
    got = whitening.whitened_components(table.repartition(4)).toPandas().sort_values(["id", "component"])
    x = np.floor(64 * np.array([r[1] for r in sorted(rows)])) + 1_000_000
    n = len(x)
    assert len(got) == 4 * n and set(got.n) == {n} and got.identity_error.max() < 1e-9
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = ((x - x.mean(0)) @ vectors / np.sqrt(np.maximum(values, 1e-9)))[:, :0:-1]
    got, x, expected = got.drop_duplicates(["id", "component"]), np.delete(x, 2, 0), np.delete(expected, 2, 0)  # the repeated row
    white = got.whitened.to_numpy().reshape(n - 1, 4)
    assert np.allclose(white * np.sign((white * expected).sum(0)), expected, atol=1e-8)
    assert np.allclose(got.explained.to_numpy()[:4], values[:0:-1] / values.sum())
    deviation = [int(v) for v in ((n * x - x.sum(0) - x[1]) ** 2).sum(1)]
    assert [int(v) for v in got.deviation.to_numpy()[::4]] == deviation
    assert whitening.whitened_components(table.where("n = 'odd' and vec_id < 1005")).count() == 0
    assert whitening.whitened_components(table.where("vec_id = 1")).count() == 0

"""Exact order statistics and prefix scans against brute-force versions."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from roadpulse.operators.order_stats import exact_quantiles, kth_smallest, prefix_scan, rank_cutoffs


def _skewed_rows(n: int = 4000, seed: int = 3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        group = "hot" if i % 3 else rng.choice(["a", "b", "c"])  # one group holds two thirds of all rows
        key = rng.choice([rng.randint(0, 50), rng.randint(0, 2**40), 2**62 + rng.randint(0, 9)])
        rows.append((group, key))
    rows.append(("single", 5))
    return rows


def test_kth_smallest_matches_sorting(spark):
    rows = _skewed_rows()
    values = spark.createDataFrame(rows, "g string, key long")
    by_group: dict[str, list[int]] = {}
    for g, k in rows:
        by_group.setdefault(g, []).append(k)
    targets, expected = [], {}
    for g, keys in by_group.items():
        keys.sort()
        for t, k in enumerate(sorted({1, len(keys), (len(keys) + 1) // 2, max(1, len(keys) // 7)})):
            targets.append((g, t, k))
            expected[(g, t)] = keys[k - 1]
    tdf = spark.createDataFrame(targets, "g string, _t int, _k long")
    got = {(r["g"], r["_t"]): r["_value"] for r in kth_smallest(values, ["g"], "key", tdf).collect()}
    assert got == expected


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(11)
    rows = [("hot", rng.randint(0, 10**9)) for _ in range(3000)] + [("x", v) for v in (1, 2, 4, 10)] + [("one", 7)]
    df = spark.createDataFrame(rows, "g string, us long")
    out = exact_quantiles(df, ["g"], "us", [0.5, 0.75], lambda c: c.cast("double")).collect()
    for r in out:
        vals = np.array([v for g, v in rows if g == r["g"]], dtype=float)
        assert r["_n"] == len(vals)
        assert abs(r["q0"] - np.percentile(vals, 50)) < 1e-6
        assert abs(r["q1"] - np.percentile(vals, 75)) < 1e-6
    small = {r["g"]: (r["q0"], r["q1"]) for r in out}
    assert small["x"] == (3.0, 5.5)
    assert small["one"] == (7.0, 7.0)


def test_rank_cutoffs_give_exact_counts(spark):
    rng = random.Random(5)
    rows = [(rng.randint(0, 1), rng.randint(0, 2**62)) for _ in range(5003)]
    df = spark.createDataFrame(rows, "s int, key long")
    cuts = {r["s"]: r for r in rank_cutoffs(df, ["s"], "key", [0.2, 0.4]).collect()}
    for s in (0, 1):
        keys = sorted(k for g, k in rows if g == s)
        n = len(keys)
        assert sum(k <= cuts[s]["c0"] for k in keys) == round(0.2 * n)
        assert sum(k <= cuts[s]["c1"] for k in keys) == round(0.4 * n)


def test_prefix_scan_matches_cumulative_sums(spark):
    rng = random.Random(2)
    rows = [(("big" if i % 4 else f"s{i % 7}"), i, rng.random()) for i in range(3000)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "g string, o long, v double")
    out = prefix_scan(df, ["g"], ["o"], ["v"], partitions=6).collect()
    expected = {}
    for g in {r[0] for r in rows}:
        seq = sorted((o, v) for gg, o, v in rows if gg == g)
        run = 0.0
        for i, (o, v) in enumerate(seq, start=1):
            run += v
            expected[(g, o)] = (i, run)
    for r in out:
        seq, run = expected[(r["g"], r["o"])]
        assert r["_seq"] == seq
        assert abs(r["_run_v"] - run) < 1e-9


def test_prefix_scan_global_order(spark):
    df = spark.range(0, 1000).select(((F.col("id") * 7919) % 1000).alias("o"))
    out = prefix_scan(df, [], ["o"], partitions=5).collect()
    assert sorted((r["o"], r["_seq"]) for r in out) == [(i, i + 1) for i in range(1000)]

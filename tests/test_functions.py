"""Column expressions: rounding, labels, request parsing, hour bins."""

from __future__ import annotations

import random

import numpy as np

from pyspark.sql import functions as F

from roadpulse.functions.features import hour_bin
from roadpulse.functions.rounding import clamp01, round_half_even, round_half_even_py, round_half_up_int
from roadpulse.functions.text import cause_label, clean_cause, clean_corridor, short_address
from roadpulse.operators.scoring import request_hour, size_scale


def test_round_half_even_scales_then_rounds(spark):
    rng = random.Random(7)
    tricky = [2.675, 1.005, 0.125, 0.375, 2.5, -2.5, 12.25, 18.75, 0.0, 3 / 160, 1 / 8, 5 / 16, 123456.785, 0.01875]
    values = tricky + [rng.uniform(-1000, 1000) for _ in range(2000)] + [rng.randint(0, 4000) / 400 for _ in range(2000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for d in (1, 2, 3, 4, 5):
        got = df.select(round_half_even(F.col("x"), d).alias("r")).collect()
        expected = np.round(np.array(values), d)
        for v, r, e in zip(values, got, expected):
            assert r["r"] == e == round_half_even_py(v, d), (v, d, r["r"], e)
    shares = spark.createDataFrame([(3, 160), (1, 8), (5, 16)], "a long, b long")
    got = [r["r"] for r in shares.select(round_half_even(F.col("a") / F.col("b"), 4).alias("r")).collect()]
    assert got == [0.0188, 0.125, 0.3125]


def test_round_half_up_and_clamp(spark):
    df = spark.createDataFrame([(0.5,), (1.5,), (-0.5,), (2.4999,), (None,)], "x double")
    rows = df.select(round_half_up_int(F.col("x")).alias("r"), clamp01(F.col("x")).alias("c")).collect()
    assert [r["r"] for r in rows] == [1, 2, 0, 2, None]
    assert [r["c"] for r in rows] == [0.5, 1.0, 0.0, 1.0, None]


def test_cause_cleaning_and_labels(spark):
    # causes as they arrive: null, padded and tab-suffixed casings, open vocabulary
    raw = [None, "DEBRIS\t", " debris ", "Debris", "Fog", "vehicle_breakdown", "Vehicle_Breakdown", "others", "Others",
           "pot_holes", "water_logging", "vip_movement", "test_demo", "Fog / Low Visibility", "1st_road_x"]
    df = spark.createDataFrame([(r,) for r in raw], "c string").select(clean_cause(F.col("c")).alias("cause"))
    labelled = df.select("cause", cause_label(F.col("cause")).alias("label")).collect()
    got = [(r["cause"], r["label"]) for r in labelled]
    assert got == [
        ("others", "Other"),
        ("debris", "Debris"),
        ("debris", "Debris"),
        ("debris", "Debris"),
        ("Fog", "Fog"),
        ("vehicle_breakdown", "Vehicle Breakdown"),
        ("Vehicle_Breakdown", "Vehicle Breakdown"),
        ("others", "Other"),
        ("Others", "Others"),
        ("pot_holes", "Pothole"),
        ("water_logging", "Water-logging"),
        ("vip_movement", "VIP Movement"),
        ("test_demo", "Test / Demo"),
        ("Fog / Low Visibility", "Fog / Low Visibility"),
        ("1st_road_x", "1St Road X"),
    ]


def test_corridor_and_address(spark):
    df = spark.createDataFrame(
        [(None, None), ("", "12,  Main Road , Block 3, City"), (" ", "Only part"), ("Ring Road ", ' "A, B" , C')],
        "corridor string, address string",
    )
    rows = df.select(clean_corridor(F.col("corridor")).alias("c"), short_address(F.col("address")).alias("a")).collect()
    assert [r["c"] for r in rows] == ["Non-corridor", "Non-corridor", " ", "Ring Road "]
    assert [r["a"] for r in rows] == [None, "12, Main Road", "Only part", '"A, B"']


def test_request_hour_and_size(spark):
    times = [None, "18:30", "7:5", "25:70", "9", " 07:45 ", "noon", "", "x7:00"]
    sizes = ["Small", "Medium", "Large", "Mega", None, "XL", "small", "Mega ", "Small"]
    df = spark.createDataFrame(list(zip(times, sizes)), "t string, s string")
    rows = df.select(request_hour(F.col("t")).alias("h"), size_scale(F.col("s")).alias("k")).collect()
    assert [r["h"] for r in rows] == [18, 18, 7, 25, 9, 7, None, None, None]
    assert [r["k"] for r in rows] == [0.7, 1.0, 1.4, 1.8, 1.0, 1.0, 1.0, 1.0, 0.7]


def test_hour_bins(spark):
    hours = [0, 3, 4, 7, 8, 11, 12, 15, 16, 19, 20, 23, None, 24, -1]
    df = spark.createDataFrame([(h,) for h in hours], "h int")
    got = [r["b"] for r in df.select(hour_bin(F.col("h")).alias("b")).collect()]
    assert got == [
        "late_night", "late_night", "early_morning", "early_morning", "morning", "morning", "midday", "midday",
        "evening_peak", "evening_peak", "night_peak", "night_peak", "late_night", "late_night", "late_night",
    ]

"""Exact order statistics and running totals without single-task groups.

``kth_smallest`` finds exact k-th smallest keys per group by radix refinement:
each pass counts rows per (group, next digit of the key) with map-side partial
aggregation, so a group holding a third of all rows costs no more than any
other, and only bounded count tables are ever ordered.  Durations in
microseconds (38 bits) need two passes of 19-bit digits, other 63-bit keys three
of 21 bits; group sizes come from the first pass.  Hash keys spread evenly, so a
short first digit leaves few rows and keeps the count tables of all passes small.

``exact_quantiles`` builds linear-interpolated percentiles on top of it, and
``rank_cutoffs`` gives the per-stratum thresholds used by seeded splits and
folds.

``prefix_scan`` numbers rows and accumulates sums in a global order within
groups, the distributed way: range-partition and sort, total each partition,
then add the totals of earlier partitions.  No group is ever sorted in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.session import materialize



def _checkpointed(df: DataFrame) -> DataFrame:
    """Materialise a small intermediate table and cut its lineage."""
    return materialize(df, "order-stats")


#: Digit widths for evenly spread 63-bit keys, such as hashes.
HASH_DIGITS = (15, 24, 24)


def _digit_plan(key_bits: int) -> list[int]:
    """Digit widths, most significant first: two passes for keys of up to 40
    bits (durations in microseconds), three for 63-bit hash keys."""
    passes = 2 if key_bits <= 40 else 3
    width = -(-key_bits // passes)
    widths = [width] * passes
    widths[-1] = key_bits - width * (passes - 1)
    return widths


def _narrow(values: DataFrame, group_cols: list[str], key_col: str) -> DataFrame:
    return values.select(*group_cols, F.col(key_col).cast("long").alias("_key")).where(F.col("_key").isNotNull())


def _locate(counts: DataFrame, state: DataFrame, group_cols: list[str], width: int) -> DataFrame:
    """For each target, the digit whose cumulative count reaches its remaining rank."""
    w = Window.partitionBy(*group_cols, "_t").orderBy("_digit").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return _checkpointed(
        counts.join(state, group_cols + ["_prefix"])
        .withColumn("_cum", F.sum("_cnt").over(w))
        .where((F.col("_cum") >= F.col("_rem")) & (F.col("_cum") - F.col("_cnt") < F.col("_rem")))
        .select(
            *group_cols,
            "_t",
            (F.col("_rem") - (F.col("_cum") - F.col("_cnt"))).alias("_rem"),
            F.shiftleft("_prefix", width).bitwiseOR(F.col("_digit")).alias("_prefix"),
        )
    )


def _radix_select(
    vals: DataFrame, group_cols: list[str], make_targets, key_bits: int, widths: Sequence[int] = ()
) -> tuple[DataFrame, DataFrame]:
    """Run the radix passes.  ``make_targets(sizes)`` turns per-group row counts
    (``_n``) into targets (group cols, ``_t``, ``_k``); sizes come from the
    first pass's count table, so the values are scanned once per pass.
    ``widths`` are the digits' widths, if not the usual ones."""
    widths = widths or _digit_plan(key_bits)
    shift = key_bits - widths[0]
    first = _checkpointed(
        vals.groupBy(*group_cols, F.shiftrightunsigned("_key", shift).alias("_digit")).agg(F.count(F.lit(1)).alias("_cnt"))
    )
    sizes = first.groupBy(*group_cols).agg(F.sum("_cnt").alias("_n"))
    targets = make_targets(sizes)
    state = targets.select(*group_cols, "_t", F.col("_k").cast("long").alias("_rem"), F.lit(0).cast("long").alias("_prefix"))
    state = _locate(first.withColumn("_prefix", F.lit(0).cast("long")), state, group_cols, widths[0])
    for width in widths[1:]:
        prefix_shift, shift = shift, shift - width
        wanted = state.select(*group_cols, "_prefix").distinct()
        counts = (
            vals.select(
                *group_cols,
                F.shiftrightunsigned("_key", prefix_shift).alias("_prefix"),
                F.shiftrightunsigned("_key", shift).bitwiseAND(F.lit((1 << width) - 1)).alias("_digit"),
            )
            .join(wanted, group_cols + ["_prefix"], "left_semi")
            .groupBy(*group_cols, "_prefix", "_digit")
            .agg(F.count(F.lit(1)).alias("_cnt"))
        )
        state = _locate(counts, state, group_cols, width)
    return state.select(*group_cols, "_t", F.col("_prefix").alias("_value")), sizes


def kth_smallest(
    values: DataFrame,
    group_cols: Sequence[str],
    key_col: str,
    targets: DataFrame,
    key_bits: int = 63,
) -> DataFrame:
    """Exact k-th smallest key per target.

    ``values`` has ``group_cols`` and a non-negative long ``key_col`` below
    ``2**key_bits``.  ``targets`` has ``group_cols``, a target id ``_t`` and a
    1-based rank ``_k`` no larger than the group's row count.  Returns the
    targets with ``_value``, the key of that rank (duplicates counted).
    """
    group_cols = list(group_cols)
    found, _ = _radix_select(_narrow(values, group_cols, key_col), group_cols, lambda sizes: targets, key_bits)
    return found


def exact_quantiles(
    values: DataFrame,
    group_cols: Sequence[str],
    key_col: str,
    probs: Sequence[float],
    to_value: Callable[[Column], Column],
    key_bits: int = 63,
) -> DataFrame:
    """Exact linear-interpolated percentiles per group.

    Keys are non-negative longs ordered like the measured values; ``to_value``
    turns a key into the measure (for example microseconds into hours).  For
    probability ``p`` over ``m`` rows the position is ``p * (m - 1)`` and the
    result interpolates between the neighbouring order statistics.  Returns
    ``group_cols``, ``_n`` and ``q0``, ``q1``, ... in the order of ``probs``.
    """
    group_cols = list(group_cols)
    narrow = _narrow(values, group_cols, key_col)
    plans = {}

    def make_targets(sizes: DataFrame) -> DataFrame:
        picks = []
        for i, p in enumerate(probs):
            pos = F.lit(float(p)) * (F.col("_n") - 1)
            picks.append(
                F.struct(
                    F.lit(i).alias("_q"),
                    (F.floor(pos) + 1).cast("long").alias("_lo"),
                    (F.ceil(pos) + 1).cast("long").alias("_hi"),
                    (pos - F.floor(pos)).alias("_frac"),
                )
            )
        plan = sizes.select(*group_cols, "_n", F.explode(F.array(*picks)).alias("_p")).select(*group_cols, "_n", "_p.*")
        plans["plan"] = plan
        return (
            plan.select(*group_cols, F.col("_lo").alias("_k"))
            .union(plan.select(*group_cols, F.col("_hi").alias("_k")))
            .distinct()
            .withColumn("_t", F.col("_k"))
        )

    found, _ = _radix_select(narrow, group_cols, make_targets, key_bits)
    plan = plans["plan"]
    lo = found.select(*group_cols, F.col("_t").alias("_lo"), to_value(F.col("_value")).alias("_vlo"))
    hi = found.select(*group_cols, F.col("_t").alias("_hi"), to_value(F.col("_value")).alias("_vhi"))
    joined = plan.join(lo, group_cols + ["_lo"]).join(hi, group_cols + ["_hi"])
    interp = F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * F.col("_frac")
    return joined.groupBy(*group_cols, "_n").pivot("_q", list(range(len(probs)))).agg(F.first(interp)).select(
        *group_cols, "_n", *[F.col(str(i)).alias(f"q{i}") for i in range(len(probs))]
    )


def rank_cutoffs(
    values: DataFrame,
    group_cols: Sequence[str],
    key_col: str,
    fractions: Sequence[float],
) -> DataFrame:
    """Per group, the key at rank ``round(f * n)`` for each fraction ``f``; keys are 63-bit hashes.

    Returns ``group_cols``, ``_n`` and ``c0``, ``c1``, ... (null where the rank
    is 0).  Rows with key <= c_j are the first ``round(f_j * n)`` rows of the
    group in key order.
    """
    group_cols = list(group_cols)
    narrow = _narrow(values, group_cols, key_col)
    wanted = {}

    def make_targets(sizes: DataFrame) -> DataFrame:
        all_targets = sizes.select(
            *group_cols,
            "_n",
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(i).alias("_t"), F.rint(F.lit(float(f)) * F.col("_n")).cast("long").alias("_k"))
                        for i, f in enumerate(fractions)
                    ]
                )
            ).alias("_c"),
        ).select(*group_cols, "_n", "_c._t", "_c._k")
        wanted["all"] = all_targets
        return all_targets.where(F.col("_k") >= 1)

    found, _ = _radix_select(narrow, group_cols, make_targets, 63, HASH_DIGITS)
    return (
        wanted["all"]
        .join(found, group_cols + ["_t"], "left")
        .groupBy(*group_cols, "_n")
        .pivot("_t", list(range(len(fractions))))
        .agg(F.first("_value"))
        .select(*group_cols, "_n", *[F.col(str(i)).alias(f"c{i}") for i in range(len(fractions))])
    )


def prefix_scan(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    sum_cols: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Add ``_seq`` (1-based position within the group in ``order_cols`` order)
    and ``_run_<c>`` running sums for each of ``sum_cols``.

    ``order_cols`` must order rows uniquely within a group.  Rows are range
    partitioned on (group, order) and the sorted partitions are checkpointed, so
    partition contents are fixed even if an executor is lost; each partition is
    totalled per group, and the totals of earlier partitions are added back.
    """
    group_cols, order_cols, sum_cols = list(group_cols), list(order_cols), list(sum_cols)
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        df.repartitionByRange(n, *group_cols, *order_cols)
        .sortWithinPartitions(*group_cols, *order_cols)
        .withColumn("_pid", F.spark_partition_id())
    )
    ordered = materialize(ordered, "prefix-scan")
    part_totals = ordered.groupBy("_pid", *group_cols).agg(
        F.count(F.lit(1)).alias("_pcnt"), *[F.sum(c).alias(f"_psum_{c}") for c in sum_cols]
    )
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = part_totals.select(
        "_pid",
        *group_cols,
        F.coalesce(F.sum("_pcnt").over(before), F.lit(0)).alias("_off_cnt"),
        *[F.coalesce(F.sum(f"_psum_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sum_cols],
    )
    within = Window.partitionBy("_pid", *group_cols).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    scanned = ordered.withColumn("_lseq", F.row_number().over(within))
    for c in sum_cols:
        scanned = scanned.withColumn(f"_lrun_{c}", F.sum(c).over(within))
    joined = scanned.join(offsets, ["_pid", *group_cols])
    out = joined.withColumn("_seq", (F.col("_off_cnt") + F.col("_lseq")).cast("long"))
    for c in sum_cols:
        out = out.withColumn(f"_run_{c}", F.col(f"_off_{c}") + F.col(f"_lrun_{c}"))
    drop = ["_pid", "_lseq", "_off_cnt"] + [f"_lrun_{c}" for c in sum_cols] + [f"_off_{c}" for c in sum_cols]
    return out.drop(*drop)

"""How much longer open incidents will probably last.

Leaving open incidents out would make durations look short, since the long ones are still
open.  Each cause's survival curve counts them for as long as they have lasted so far.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.operators.order_stats import prefix_scan
from roadpulse.session import Workspace

LONGEST = 48 * 3_600_000_000
#: The share still open halves; shares this close to a half count as one.
HALF = math.log(0.5 + 1e-9)


def survival_curves(times: DataFrame) -> DataFrame:
    """Per ``cause`` and distinct ``time``: ``log_open``, the log of the share that lasts longer, and ``closed``.

    ``times`` holds one row per incident with ``time`` and whether it was ``open`` then.
    """
    steps = times.groupBy("cause", "time").agg(F.count(F.lit(1)).alias("n"), F.count_if(~F.col("open")).alias("closed"))
    sizes = times.groupBy("cause").agg(F.count(F.lit(1)).alias("size"))
    counted = prefix_scan(steps, ["cause"], ["time"], ["n"]).join(sizes, "cause")
    at_risk = F.col("size") - F.col("_run_n") + F.col("n")
    ended = F.when(F.col("closed") == at_risk, F.lit(float("-inf"))).otherwise(F.log1p(-F.col("closed") / at_risk))
    scanned = prefix_scan(counted.select("cause", "time", "closed", ended.alias("log_open")), ["cause"], ["time"], ["log_open"])
    return scanned.select("cause", "time", "closed", F.col("_run_log_open").alias("log_open"))


def open_incident_time_left(clean: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """One row per incident open at ``as_of`` (UTC; the latest start if not given): ``open_hours``, ``left_hours``.

    ``left_hours`` is the time until half of the cause's incidents that lasted as long are
    over.  It is null where the curve doesn't fall that far, and for incidents open for more than
    48 hours, which no curve covers.  Later starts, and ends after ``as_of``, change nothing.
    """
    space = Workspace(clean.sparkSession, "time-left")
    if as_of is None:
        moment = clean.agg(F.unix_micros(F.max("start_ts"))).first()[0]
    else:
        since = (as_of if as_of.tzinfo else as_of.replace(tzinfo=dt.timezone.utc)) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        moment = since // dt.timedelta(microseconds=1)
    now, start, end = F.lit(moment).cast("bigint"), F.unix_micros("start_ts"), F.unix_micros("end_ts")
    is_open = end.isNull() | (end > now)
    rows = space.save(
        clean.where(start <= now).select("incident_id", "cause", is_open.alias("open"), F.when(is_open, now - start).otherwise(end - start).alias("time")), "rows"
    )
    curve = space.save(survival_curves(rows.where(F.col("time").between(0, LONGEST)).select("cause", "time", "open")), "curve")
    # An open incident's half lies at the first step of the curve as low as its own height less a half.
    # Both are put in one order; the steps before it give that step's number.
    asked = rows.where("open").select("cause", "time").distinct().join(curve, ["cause", "time"])
    points = curve.where("closed > 0").select("cause", (-F.col("log_open")).alias("fallen"), F.lit(1).alias("step"), "time")
    wanted = asked.select("cause", (-F.col("log_open") - HALF).alias("fallen"), F.lit(0).alias("step"), "time")
    placed = space.save(prefix_scan(points.unionByName(wanted), ["cause"], ["fallen", "step", "time"], ["step"]), "placed")
    steps = placed.where("step = 1").select("cause", F.col("_run_step").alias("number"), F.col("time").alias("until"))
    halves = placed.where("step = 0").select("cause", "time", (F.col("_run_step") + 1).alias("number")).join(steps, ["cause", "number"])
    return rows.where("open").join(halves, ["cause", "time"], "left").select(
        "incident_id", "cause", (F.col("time") / 3.6e9).alias("open_hours"), ((F.col("until") - F.col("time")) / 3.6e9).alias("left_hours")
    )

"""Test the weekly hotspot outlook on the past.

A loop over weeks would read the history once for each.  Here one pass counts incidents
per day, corridor and cause, and running totals over the weeks give every forecast what
was known on its Monday.  All later steps work on those counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.calendar import MICROS_PER_DAY, utc_date
from roadpulse.functions.rounding import round_half_even
from roadpulse.functions.text import NON_CORRIDOR
from roadpulse.operators.profiles import top_per_group
from roadpulse.session import Workspace


def _known_spans(weeks: DataFrame) -> DataFrame:
    """Per week, its place among the weeks with incidents, and the weeks of history before it."""
    earlier = Window.orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)
    days = F.floor((F.max("last").over(earlier) - F.min("first").over(earlier)) / F.lit(MICROS_PER_DAY))
    return weeks.select(
        "week_start",
        F.row_number().over(Window.orderBy("week_start")).alias("place"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("places"),
        F.greatest(days / F.lit(7.0), F.lit(1.0)).alias("weeks"),
    )


def forecast_weeks(clean: DataFrame, min_n: int = 15, limit: int = 80) -> tuple[DataFrame, DataFrame]:
    """The weeks to test, and the forecasts for them beside what happened.

    The second table has one row per hotspot pair and day: ``week_start``, ``date``,
    ``corridor``, ``cause``, ``expected``, ``flat`` (the weekly rate spread evenly) and
    ``actual``.  Forecasts are those of the weekly outlook, made on the week's Monday 00:00
    UTC from incidents that had started by then.  Pairs without incidents since an
    earlier week still count; a week without any incident isn't tested.
    """
    space = Workspace(clean.sparkSession, "backtest")
    date = utc_date(F.col("start_ts"))
    micros = F.unix_micros("start_ts")
    daily = space.save(
        clean.where("start_ts is not null")
        .groupBy(date.alias("date"), "corridor", "cause")
        .agg(F.count(F.lit(1)).alias("n"), F.min(micros).alias("first"), F.max(micros).alias("last"))
        .select(F.date_sub("date", F.weekday("date")).alias("week_start"), F.weekday("date").alias("weekday"), "*"),
        "daily",
    )
    spans = space.save(_known_spans(daily.groupBy("week_start").agg(F.min("first").alias("first"), F.max("last").alias("last"))), "spans")
    tested = spans.where("place > 1 and place < places")
    placed = daily.join(spans.select("week_start", "place", "places"), "week_start")

    # A running total holds for every week after its own, up to the pair's next week with incidents.
    order = Window.partitionBy("corridor", "cause").orderBy("place")
    totals = placed.where(F.col("corridor") != NON_CORRIDOR).groupBy("corridor", "cause", "place", "places").agg(F.sum("n").alias("n"))
    known = totals.select(
        "corridor", "cause", F.sum("n").over(order).alias("n"), (F.col("place") + 1).alias("since"),
        F.coalesce(F.lead("place").over(order), F.col("places")).alias("until"),
    ).where((F.col("n") >= min_n) & (F.col("since") <= F.col("until")))
    known = known.select("corridor", "cause", "n", F.explode(F.sequence("since", "until")).alias("place"))
    rate = round_half_even(F.col("n").cast("double") / F.col("weeks"), 3)
    hotspots = top_per_group(
        known.join(tested, "place"), ["week_start"], [F.desc("n"), F.asc("corridor"), F.asc("cause")], limit
    ).select("week_start", "place", "corridor", "cause", rate.alias("rate"))

    # Each cause's incidents per weekday before the week: counts of a cause end with the weeks, so one window holds few rows.
    by_day = F.array(*[F.sum(F.when(F.col("weekday") == day, F.col("n")).otherwise(0)) for day in range(7)])
    causes = placed.groupBy("cause", (F.col("place") + 1).alias("place")).agg(by_day.alias("own"))
    asked = hotspots.select("cause", "place").distinct()
    running = Window.partitionBy("cause").orderBy("place")
    shares = (
        asked.join(causes, ["cause", "place"], "full")
        .select("cause", "place", F.array(*[F.sum(F.col("own")[day]).over(running) for day in range(7)]).alias("before"))
        .join(asked, ["cause", "place"])
    )
    total = F.aggregate("before", F.lit(0).cast("long"), lambda a, x: a + x)
    share = round_half_even(F.col("count").cast("double") / F.greatest(total, F.lit(1)).cast("double"), 4)
    days = hotspots.join(shares, ["cause", "place"]).select(
        "week_start", "corridor", "cause", "rate", "before", F.posexplode("before").alias("weekday", "count")
    )
    forecasts = days.select(
        "week_start", F.date_add("week_start", F.col("weekday")).alias("date"), "corridor", "cause",
        (F.col("rate") * share).alias("expected"), (F.col("rate") / 7).alias("flat"),
    )
    happened = daily.select("date", "corridor", "cause", F.col("n").alias("actual"))
    return tested.select("week_start"), forecasts.join(happened, ["date", "corridor", "cause"], "left").fillna(0, ["actual"])


def backtest_outlook(clean: DataFrame, min_n: int = 15, limit: int = 80) -> DataFrame:
    """One row per tested week: how the outlook, and an even spread over the week, met what happened.

    Weeks run from Monday to Sunday, UTC.  The first and the last week with incidents are
    left out, since one has no history and the other may not be over.  A week before any
    pair has ``min_n`` incidents has no forecast: totals of 0 and null errors.
    """
    tested, forecasts = forecast_weeks(clean, min_n, limit)
    results = forecasts.groupBy("week_start").agg(
        F.count_if(F.col("date") == F.col("week_start")).alias("pairs"),
        F.sum("expected").alias("expected"),
        F.sum("actual").alias("actual"),
        F.avg(F.abs(F.col("expected") - F.col("actual"))).alias("mae"),
        F.avg(F.abs(F.col("flat") - F.col("actual"))).alias("flat_mae"),
    )
    return tested.join(results, "week_start", "left").fillna(0, ["pairs", "expected", "actual"])

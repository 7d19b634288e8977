"""Alerts while a corridor has far more incidents than usual for the hour.

Spark's own aggregation keeps each incident's first version.  Everything else is a small
state that every micro-batch reads from the one before it and writes anew: incidents that
an earlier version may still replace, hourly counts of the last four weeks, and the alerts
that can still change.  An hour is judged again with every batch until no incident can
join it any more, so alerts open at once and the result doesn't depend on the batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse.functions.calendar import MICROS_PER_HOUR
from roadpulse.functions.text import NON_CORRIDOR
from roadpulse.sources.tables import folder_numbers

#: Deliveries arrive in order give or take this long; later ones are too late to count.
DISORDER_HOURS = 12
#: An incident counts only if it was delivered this soon after its start.
DELAY_HOURS = 12
USUAL_DAYS = 28
LEAST, TIMES_USUAL = 3, 3
BEGINNING = -(1 << 60)


def first_versions(deliveries: DataFrame) -> DataFrame:
    """Each incident's first delivered version, and the newest delivery of any of its versions.

    ``hour`` (since 1970) is null if that version doesn't count: delivered late, or without
    a start or a named corridor.  The stream remembers every incident for good, since a
    later version must not count however late it comes.
    """
    delivered, start = F.unix_micros("ingested_at"), F.unix_micros("start_datetime")
    named = F.col("corridor").isNotNull() & ~F.col("corridor").isin("", NON_CORRIDOR)
    hour = F.when(named & (delivered - start <= DELAY_HOURS * MICROS_PER_HOUR), F.floor(start / F.lit(MICROS_PER_HOUR)))
    version = F.struct(delivered.alias("delivered"), "corridor", hour.alias("hour"))
    return (
        deliveries.where("incident_id is not null and ingested_at is not null")
        .groupBy("incident_id").agg(F.min(version).alias("first"), F.max(delivered).alias("newest"))
        .select("incident_id", "first.*", "newest")
    )


def runs(bursts: DataFrame) -> DataFrame:
    """``bursts`` (corridor, hour, n) with the first and last hour of the unbroken run that each is in."""
    order = Window.partitionBy("corridor").orderBy("hour")
    run = Window.partitionBy("corridor", F.col("hour") - F.col("_place"))
    placed = bursts.withColumn("_place", F.row_number().over(order))
    return placed.select("corridor", "hour", "n", F.min("hour").over(run).alias("opened"), F.max("hour").over(run).alias("last"))


def burst_hours(counts: DataFrame, firsts: DataFrame, since: int) -> DataFrame:
    """Hours from ``since`` on with at least three incidents and more than three times the usual number.

    Usual is the mean of the same hour on the 28 days before; a corridor is judged once it
    has been known for as long.
    """
    asked = counts.where((F.col("hour") >= since) & (F.col("n") >= LEAST)).join(firsts, "corridor")
    asked = asked.where(F.col("hour") >= F.col("first_hour") + 24 * USUAL_DAYS).select("corridor", "hour", "n")
    before = asked.select("corridor", "hour", F.explode(F.sequence(F.lit(1), F.lit(USUAL_DAYS))).alias("day"))
    before = before.select("corridor", "hour", (F.col("hour") - 24 * F.col("day")).alias("earlier"))
    past = counts.select("corridor", F.col("hour").alias("earlier"), F.col("n").alias("then"))
    usual = before.join(past, ["corridor", "earlier"]).groupBy("corridor", "hour").agg(F.sum("then").alias("sum"))
    return asked.join(usual, ["corridor", "hour"], "left").where(
        F.col("n") * USUAL_DAYS > TIMES_USUAL * F.coalesce("sum", F.lit(0))
    ).select("corridor", "hour", "n")


class BurstState:
    """The state after each micro-batch, in ``epoch=<id>`` folders; one counts once its ``mark`` is written.

    A batch that runs again after a failure reads the state before it and writes the same again.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def last(self, spark: SparkSession, before: int | None = None) -> int | None:
        found = [e for e in folder_numbers(spark, self.path, "epoch", "mark/_SUCCESS") if before is None or e < before]
        return found[-1] if found else None

    def table(self, spark: SparkSession, epoch: int | None, name: str, schema: str) -> DataFrame:
        if epoch is None:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(f"{self.path}/epoch={epoch}/{name}")

    def advance(self, batch: DataFrame, epoch: int) -> None:
        """Take in the first versions that changed in a micro-batch."""
        spark = batch.sparkSession
        last, target = self.last(spark, epoch), f"{self.path}/epoch={epoch}"
        mark = self.table(spark, last, "mark", "final bigint, judged bigint").first()
        final, since = (mark["final"], mark["judged"]) if mark else (BEGINNING, BEGINNING // MICROS_PER_HOUR)

        def save(table: DataFrame, name: str) -> DataFrame:
            table.write.mode("overwrite").parquet(f"{target}/{name}")
            return spark.read.schema(table.schema).parquet(f"{target}/{name}")

        # What was delivered before ``final`` has settled; repeats of it bring nothing new.
        changed = save(batch, "changed")
        newest = changed.agg(F.max("newest")).first()[0]
        now_final = final if newest is None else max(final, newest - DISORDER_HOURS * MICROS_PER_HOUR)
        now_judged = max(since, now_final // MICROS_PER_HOUR - DELAY_HOURS)
        changed = changed.where(F.col("delivered") >= final).drop("newest")
        recent = self.table(spark, last, "recent", "incident_id bigint, delivered bigint, corridor string, hour bigint")
        recent = save(recent.join(changed.select("incident_id"), "incident_id", "left_anti").unionByName(changed), "all_recent")
        save(recent.where(F.col("delivered") >= now_final), "recent")

        settled = self.table(spark, last, "hours", "corridor string, hour bigint, n bigint")

        def added(rows: DataFrame) -> DataFrame:
            own = rows.where("hour is not null").select("corridor", "hour", F.lit(1).cast("bigint").alias("n"))
            return settled.unionByName(own).groupBy("corridor", "hour").agg(F.sum("n").alias("n"))

        counts = save(added(recent), "all_hours")
        save(added(recent.where(F.col("delivered") < now_final)).where(F.col("hour") >= now_judged - 24 * USUAL_DAYS), "hours")
        known = self.table(spark, last, "firsts", "corridor string, first_hour bigint")
        seen = counts.select("corridor", F.col("hour").alias("first_hour"))
        firsts = save(known.unionByName(seen).groupBy("corridor").agg(F.min("first_hour").alias("first_hour")), "firsts")

        # Alerts whose next hour is judged for good are over; the hours of the others go on to the next batch.
        kept = self.table(spark, last, "kept", "corridor string, hour bigint, n bigint")
        found = save(runs(kept.unionByName(burst_hours(counts, firsts, since))), "bursts")
        over = F.col("last") + 1 < now_judged
        save(found.where(~over & (F.col("hour") < now_judged)).select("corridor", "hour", "n"), "kept")
        alerts = found.groupBy("corridor", "opened", "last").agg(F.sum("n").alias("incidents"))
        save(alerts.select("*", over.alias("over")), "alerts")
        save(spark.createDataFrame([(now_final, now_judged)], "final bigint, judged bigint"), "mark")

    def alerts(self, spark: SparkSession) -> DataFrame:
        """All alerts so far: those that are over, from any batch, and the last batch's open ones."""
        last = self.last(spark)
        schema = "corridor string, opened bigint, last bigint, incidents bigint, over boolean"
        if last is None:
            rows = spark.createDataFrame([], schema)
        else:
            log = spark.read.schema(schema).option("basePath", self.path).parquet(f"{self.path}/epoch=*/alerts")
            rows = log.where(((F.col("epoch") < last) & F.col("over")) | (F.col("epoch") == last))

        def moment(hour: Column) -> Column:
            return F.timestamp_seconds(hour * 3600)

        return rows.select("corridor", moment(F.col("opened")).alias("opened_at"), moment(F.col("last") + 1).alias("closed_at"), "incidents")


def start_burst_alerts(deliveries: DataFrame, state: BurstState, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Judge corridors with every micro-batch of ``deliveries``."""
    writer = first_versions(deliveries).writeStream.queryName("burst_alerts").outputMode("update")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.option("checkpointLocation", checkpoint).foreachBatch(state.advance).start()

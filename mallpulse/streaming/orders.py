"""Structured Streaming jobs over the order feed.

The feed arrives as Parquet files in a folder. Event time is ``ctime``, a
local wall-clock time without zone; it is turned into an instant whose UTC
rendering equals the wall clock, so one-day windows align to local midnight
whatever the session time zone is.

All sinks are file sinks (exactly-once through their own commit log) or
``foreachBatch`` writes that replace their batch's partition, and every
query keeps a checkpoint, so a restart after a stop emits nothing twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mallpulse.operators import outreach
from mallpulse.plans.storage import read_table_or_empty
from mallpulse.sources.tables import SCHEMAS


def event_time(ctime: str = "ctime") -> Column:
    """Wall-clock ``timestamp_ntz`` to an instant aligned so that UTC days are local days."""
    return F.from_utc_timestamp(F.col(ctime).cast("timestamp"), F.current_timezone())


def read_order_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["shop_orders"]).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def daily_totals(stream: DataFrame, delay: str = "0 seconds") -> DataFrame:
    """Tumbling one-day totals per mall, final once the watermark passes the day's end."""
    ts = stream.withColumn("event_ts", event_time()).withWatermark("event_ts", delay)
    agg = ts.groupBy("mid", F.window("event_ts", "1 day"), F.to_date("ctime").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("origin_amount").cast("decimal(22,2)").alias("origin_amount"))
    return agg.select("mid", "day", "orders", "origin_amount")


def run_daily_rollup(spark: SparkSession, folder: str, sink: str, checkpoint: str,
                     pattern: str = "*.parquet") -> None:
    """Consume what is in ``folder`` now, append closed days to ``sink``, then stop."""
    q = (daily_totals(read_order_stream(spark, folder, pattern)).writeStream.outputMode("append")
         .format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def once_per_day(stream: DataFrame, shop_agents: DataFrame) -> DataFrame:
    """At most one row per (agent, customer, day) of unhandled orders in the agent's shops.

    Deduplication state is keyed by agent, customer and day and is dropped
    once the watermark passes the day; rows of closed days are ignored.
    """
    todo = stream.where((F.col("send_status") == 0) & F.col("gid").isNotNull())
    pairs = outreach.agent_shops(shop_agents)
    # The watermark follows the orders' own times: a day closes when a later day's order arrives.
    joined = (todo.join(pairs, "sid").withColumn("day", F.to_date("ctime")).withColumn("event_ts", event_time())
              .withWatermark("event_ts", "0 seconds").withColumn("open_day", F.window("event_ts", "1 day")))
    dedup = joined.dropDuplicates(["aid", "gid", "open_day"])
    return dedup.select("aid", "gid", "day", "order_no", "mid", "sid")


def run_once_per_day(spark: SparkSession, folder: str, shop_agents: DataFrame, sink: str, checkpoint: str,
                     pattern: str = "*.parquet") -> None:
    q = (once_per_day(read_order_stream(spark, folder, pattern), shop_agents).writeStream.outputMode("append")
         .format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def release_time(ctime: Column, open_hour: int, close_hour: int) -> Column:
    """When a decision may be acted on: now within opening hours, else the next opening time."""
    day = F.to_date(ctime)
    opening = F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), F.lit(open_hour), F.lit(0), F.lit(0))
    h = F.hour(ctime)
    return (F.when(h < open_hour, opening)
            .when(h >= close_hour, F.timestamp_add("DAY", F.lit(1), opening))
            .otherwise(ctime))


DECISION_SCHEMA = T.StructType([
    T.StructField("mid", T.LongType()), T.StructField("sid", T.LongType()), T.StructField("gid", T.LongType()),
    T.StructField("aid", T.StringType()), T.StructField("order_no", T.DecimalType(38, 0)),
    T.StructField("code", T.IntegerType()), T.StructField("release_at", T.TimestampNTZType()),
    T.StructField("day", T.DateType()), T.StructField("batch_id", T.LongType()),
])


def decide_batch(batch: DataFrame, batch_id: int, tables: dict[str, DataFrame], limits: outreach.Limits,
                 open_hour: int, close_hour: int, earlier: DataFrame) -> DataFrame:
    """Eligibility decisions for one micro-batch of orders, one per (mid, sid, gid, aid).

    An agent and a customer get one decision a day, for the customer's latest
    order: pairs that ``earlier`` decisions settled that day are left out, and
    invitations queued by those count as sent. "Now" for the rules is the latest order time in the batch, so replaying
    a batch gives the same decisions.
    """
    todo = batch.where((F.col("send_status") == 0) & F.col("gid").isNotNull())
    pairs = outreach.agent_shops(tables["shop_agents"])
    latest = todo.join(pairs, "sid").groupBy("mid", "sid", "gid", "aid").agg(
        F.max(F.struct("ctime", "order_no")).alias("o")).withColumn("day", F.to_date("o.ctime"))
    latest = latest.groupBy("aid", "gid", "day").agg(F.max(F.struct("o", "mid", "sid")).alias("b")).select(
        "aid", "gid", "day", "b.o", "b.mid", "b.sid").join(earlier.select("aid", "gid", "day"), ["aid", "gid", "day"], "left_anti")
    cand = latest.select("mid", "sid", "gid", "aid")
    as_of = latest.agg(F.max("o.ctime")).first()[0]
    if as_of is None:
        return batch.sparkSession.createDataFrame([], DECISION_SCHEMA)
    known = ["mid", "sid", "gid", "aid", "status", "ctime"]
    queued = earlier.where("code = 0").select("mid", "sid", "gid", "aid", F.lit(outreach.SENT), "release_at")
    invites = tables["invite_log"].select(*known).union(queued)
    codes = outreach.outreach_eligibility(cand, tables["staff"], tables["members"], tables["contacts"], invites, as_of, limits)
    return latest.join(codes, ["mid", "sid", "gid", "aid"]).select(
        "mid", "sid", "gid", "aid", F.col("o.order_no").alias("order_no"), "code",
        release_time(F.col("o.ctime"), open_hour, close_hour).alias("release_at"), "day",
        F.lit(batch_id).cast("bigint").alias("batch_id"))


def run_outreach_decisions(spark: SparkSession, folder: str, tables: dict[str, DataFrame], decisions: str,
                           outcomes: str, checkpoint: str, pattern: str = "*.parquet",
                           limits: outreach.Limits = outreach.Limits(), open_hour: int = 9, close_hour: int = 21,
                           max_files_per_trigger: int | None = None) -> None:
    """Turn new unhandled orders into decisions and outcome rows; nothing is sent.

    Each micro-batch replaces its own ``batch_id`` partitions in both tables,
    so a batch replayed after a failure overwrites, never duplicates. Decisions
    are also stored by day, and a batch reads those of the days its rules look back to.
    Outcome status is the decision code: 0 queued for ``release_at``, a
    negative code skipped by that rule.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        first = batch.agg(F.min("ctime").cast("date")).first()[0]
        if first is None:
            return
        # Invitations older than this count for no rule; one queued in the evening is released a day later.
        since = first - dt.timedelta(days=max(limits.recent_days, limits.cooldown_days) + 1)
        earlier = read_table_or_empty(spark, decisions, DECISION_SCHEMA).where(
            (F.col("day") >= F.lit(since)) & (F.col("batch_id") < batch_id))
        made = decide_batch(batch, batch_id, tables, limits, open_hour, close_hour, earlier).persist()
        status = made.select("mid", "sid", "gid", "aid", "order_no", F.col("code").alias("status"), "release_at", "batch_id")
        for target, rows, keys in ((decisions, made, ["day", "batch_id"]), (outcomes, status, ["batch_id"])):
            rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(target)
        made.unpersist()

    q = (read_order_stream(spark, folder, pattern, max_files_per_trigger).writeStream.foreachBatch(handle)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()

"""Streaming jobs run over a warehouse folder until the files present are consumed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mallpulse.operators import outreach
from mallpulse.plans.storage import is_folder, read_table_or_empty
from mallpulse.session import run_folder
from mallpulse.sources.tables import Tables, table_path
from mallpulse.streaming import orders as streams

STREAM_DAILY_ROLLUP_SQL = """
SELECT mid, ctime::DATE AS day, count(*) AS orders, sum(origin_amount)::DECIMAL(22,2) AS origin_amount
FROM shop_orders WHERE ctime::DATE < (SELECT max(ctime)::DATE FROM shop_orders) GROUP BY ALL"""
STREAM_ONCE_PER_DAY_KEYS_SQL = """
SELECT DISTINCT a.phone AS aid, o.gid, o.ctime::DATE AS day FROM shop_orders o
JOIN shop_agents a ON a.sid = o.sid AND a.status = 1 WHERE o.send_status = 0 AND o.gid IS NOT NULL"""


def _feed(spark: SparkSession, base_dir: str) -> tuple[str, str]:
    """Folder and file names of the order feed, whether it is stored as one file or as a folder of files."""
    path = table_path(base_dir, "shop_orders")
    return (path, "*") if is_folder(spark, path) else (base_dir.rstrip("/"), "shop_orders.parquet")


def stream_daily_rollup(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Run the daily rollup stream, stop, restart from its checkpoint, and return the sink."""
    folder = folder or run_folder(spark, "stream_daily_rollup")
    src, pattern = _feed(spark, base_dir)
    for _ in range(2):
        streams.run_daily_rollup(spark, src, f"{folder}/sink", f"{folder}/checkpoint", pattern)
    return spark.read.parquet(f"{folder}/sink").select("mid", "day", "orders", "origin_amount")


def stream_once_per_day(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    folder = folder or run_folder(spark, "stream_once_per_day")
    src, pattern = _feed(spark, base_dir)
    agents = Tables(spark, base_dir).shop_agents
    for _ in range(2):
        streams.run_once_per_day(spark, src, agents, f"{folder}/sink", f"{folder}/checkpoint", pattern)
    return spark.read.parquet(f"{folder}/sink").select("aid", "gid", "day", "order_no", "mid", "sid")


def outreach_stream_job(spark: SparkSession, base_dir: str, folder: str | None = None,
                        limits: outreach.Limits = outreach.Limits()) -> DataFrame:
    """Decisions for every unhandled order in the feed, held until opening hours; returns the decisions."""
    folder = folder or run_folder(spark, "outreach_stream")
    src, pattern = _feed(spark, base_dir)
    t = Tables(spark, base_dir)
    tables = {n: getattr(t, n) for n in ("shop_agents", "staff", "members", "contacts", "invite_log")}
    for _ in range(2):
        streams.run_outreach_decisions(spark, src, tables, f"{folder}/decisions", f"{folder}/outcomes",
                                       f"{folder}/checkpoint", pattern, limits)
    return read_table_or_empty(spark, f"{folder}/decisions", streams.DECISION_SCHEMA)

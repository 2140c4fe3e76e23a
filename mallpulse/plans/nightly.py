"""The nightly batch: all warehouse jobs in order, each storing its tables, none stopping the others."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from mallpulse.operators.orders import dealt_by_order
from mallpulse.plans import affinity, audit, customers, rollups, sales, scorecard
from mallpulse.plans.storage import store_snapshot
from mallpulse.session import run_folder
from mallpulse.sources.tables import Tables

AS_OF = "2025-01-01"
LOG = logging.getLogger(__name__)

Query = Callable[[SparkSession, str, str], DataFrame]


@dataclass(frozen=True)
class FromStored:
    """A table computed from another one that the same job has just stored."""

    table: str
    query: Callable[[DataFrame], DataFrame]


def _daily_sales(spark: SparkSession, base_dir: str, as_of: str) -> DataFrame:
    return sales.shop_daily_stats(spark, base_dir, end=_day_before(as_of))


def _hourly_visits(spark: SparkSession, base_dir: str, as_of: str) -> DataFrame:
    return sales.shop_hourly_visits(spark, base_dir, end=_day_before(as_of))


def _day_before(as_of: str) -> str:
    return str(dt.date.fromisoformat(as_of) - dt.timedelta(days=1))


#: The tables that each job stores, and the query behind each.
JOBS: dict[str, dict[str, Query | FromStored]] = {
    "shop_affinity": {"rules": affinity.rule_kulc_ir},
    "customer_rfm": {"scores": customers.customer_rfm},
    "customer_retention": {"cohorts": customers.customer_retention},
    "shop_daily_sales": {"days": _daily_sales},
    "shop_hourly_visits": {"days": _hourly_visits},
    "shop_scorecard": {"scores": scorecard.shop_scorecard},
    "identifier_audit": {
        "by_system": lambda spark, base_dir, as_of: audit.identifier_by_system(spark, base_dir),
        "across_systems": FromStored("by_system", audit.across_systems),
    },
    "order_rollup": {"rollup": lambda spark, base_dir, as_of: rollups.order_rollup_by_shop(spark, base_dir)},
}
#: Order of the batch. ``shop_join`` is on the schedule without a job behind it, which the run reports.
SCHEDULE = ("shop_affinity", "customer_rfm", "customer_retention", "shop_daily_sales", "shop_hourly_visits", "shop_scorecard",
            "identifier_audit", "shop_join", "order_rollup")


def run_step(spark: SparkSession, base_dir: str, target: str, as_of: str, tables: Mapping[str, Query | FromStored]) -> int:
    """Store a job's tables, in their order, as the snapshots of ``as_of``; returns the rows that they hold."""
    stored: dict[str, DataFrame] = {}
    for name, query in tables.items():
        rows = query.query(stored[query.table]) if isinstance(query, FromStored) else query(spark, base_dir, as_of)
        stored[name] = store_snapshot(spark, rows, f"{target}/{name}", as_of)
    return sum(table.count() for table in stored.values())


@contextmanager
def _orders_dealt_once(spark: SparkSession, base_dir: str):
    """Jobs run in here share one shuffle of the order feed, kept on the executors' disks until the end.

    A feed that can't be read is left to the jobs that read it.
    """
    dealt = None
    try:
        dealt = dealt_by_order(Tables(spark, base_dir).shop_orders).persist(StorageLevel.DISK_ONLY)
        dealt.count()  # Spark knows how the rows are dealt out once they are stored, and plans the jobs by that.
    except Exception:  # Whatever is wrong with the feed must not stop the night.
        LOG.exception("the orders are not shared")
    try:
        yield
    finally:
        if dealt is not None:
            dealt.unpersist()


def nightly_batch_job(spark: SparkSession, base_dir: str, target: str | None = None, as_of: str = AS_OF,
                      schedule=SCHEDULE, jobs: Mapping[str, Mapping[str, Query | FromStored]] = JOBS) -> DataFrame:
    """Run the jobs of ``schedule`` in order and report how each one ended.

    Each job stores its tables under ``target`` by its name, and the report goes to
    ``target``/runs, all as snapshots of ``as_of``: a rerun replaces them. A job that
    fails, or that ``jobs`` doesn't have, ends as ``aborting`` without a row count;
    its error is logged and the next job starts.
    """
    target = target or run_folder(spark, "nightly_batch")
    report = []
    with _orders_dealt_once(spark, base_dir):
        for number, job in enumerate(schedule, 1):
            try:
                report.append((number, job, "successful", run_step(spark, base_dir, f"{target}/{job}", as_of, jobs[job])))
            except Exception:  # Whatever stops one job must not stop the night.
                LOG.exception("%s is aborting", job)
                report.append((number, job, "aborting", None))
    status = spark.createDataFrame(report, "step_no int, job string, status string, rows bigint")
    return store_snapshot(spark, status, f"{target}/runs", as_of)

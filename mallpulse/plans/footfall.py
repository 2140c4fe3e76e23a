"""Jobs on footfall: how customers walk between shops, and the orders to plan staff for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mallpulse.operators import footfall
from mallpulse.plans.sales import CURRENT_ORDERS_SQL
from mallpulse.plans.storage import staged_overwrite, store_snapshot
from mallpulse.session import run_folder
from mallpulse.sources.tables import Tables

FORECAST_FROM = "2024-12-04"

SHOP_FLOW_SQL = f"""
WITH {CURRENT_ORDERS_SQL},
w AS (SELECT mid, gid, ctime, sid AS to_sid, lag(sid) OVER walk AS from_sid, lag(ctime) OVER walk AS from_time
      FROM current_orders WHERE gid <> {footfall.UNKNOWN_CUSTOMER} AND ctime::DATE = trade_date
      WINDOW walk AS (PARTITION BY mid, gid, trade_date ORDER BY ctime, order_no))
SELECT mid, from_sid, to_sid, count(*) AS moves, count(DISTINCT gid) AS customers,
       median(date_diff('microsecond', from_time, ctime) / 60e6) AS median_minutes
FROM w WHERE from_sid <> to_sid GROUP BY ALL"""


def shop_flow_job(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Store from which shop customers go on to which next one, how often and how soon, replacing the table as a whole."""
    target = target or run_folder(spark, "shop_flow")
    found = footfall.shop_flow(Tables(spark, base_dir).shop_orders)
    staged_overwrite(spark, found, target)
    return spark.read.schema(found.schema).parquet(target)


def shop_order_forecast_job(spark: SparkSession, base_dir: str, target: str | None = None, first_day: str = FORECAST_FROM,
                            days: int = 28) -> DataFrame:
    """Store the orders that every shop can expect on each of the ``days`` from ``first_day``, as that day's snapshot."""
    target = target or run_folder(spark, "shop_order_forecast")
    return store_snapshot(spark, footfall.order_forecast(Tables(spark, base_dir).shop_orders, first_day, days), target, first_day)

"""Daily shop tables read from a warehouse folder, and their nightly jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mallpulse.operators import sales
from mallpulse.plans.storage import replace_slices, staged_overwrite
from mallpulse.session import run_folder
from mallpulse.sources.tables import Tables

BEG, END = "2023-07-01", "2024-12-31"

# Current order versions; shared by the reference SQL below.
CURRENT_ORDERS_SQL = """
current_orders AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_no
      ORDER BY coalesce(mtime, TIMESTAMP '0001-01-01') DESC) AS rn
    FROM shop_orders) WHERE rn = 1)
"""

SHOP_DAILY_STATS_SQL = f"""
WITH {CURRENT_ORDERS_SQL},
refunded AS (SELECT DISTINCT mid, order_no FROM payments WHERE kind = 'refund'),
o AS (
  SELECT c.*, r.order_no IS NOT NULL AS is_refund FROM current_orders c
  LEFT JOIN refunded r ON r.mid = c.mid AND r.order_no = c.order_no
  WHERE c.trade_date BETWEEN DATE '{BEG}' AND DATE '{END}'),
cat AS (
  SELECT trade_date AS stat_date, mid, sid, coalesce(prm_category_1, 0) AS prm_category_1,
         coalesce(prm_category_2, 0) AS prm_category_2,
         coalesce(sum(origin_amount), 0) AS sales_amount, count(order_no) AS order_num,
         count(DISTINCT gid) AS pay_person
  FROM o GROUP BY ALL),
ref AS (
  SELECT trade_date AS stat_date, mid, sid, count(*) FILTER (WHERE is_refund) AS refund_order,
         coalesce(sum(origin_amount) FILTER (WHERE is_refund), 0) AS refund_amount
  FROM o GROUP BY ALL)
SELECT cat.stat_date, cat.mid, cat.sid, cat.prm_category_1, cat.prm_category_2,
       coalesce(s.area, 0) AS area, sales_amount, order_num, pay_person, refund_order, refund_amount
FROM cat JOIN ref USING (stat_date, mid, sid) LEFT JOIN shops s ON s.sid = cat.sid
"""

SHOP_HOURLY_VISITS_SQL = f"""
WITH {CURRENT_ORDERS_SQL}
SELECT trade_date AS stat_date, mid, sid,
  {", ".join(f"count(*) FILTER (WHERE gid IS NOT NULL AND order_hour = {h}) AS h{h:02d}" for h in range(24))}
FROM current_orders WHERE trade_date BETWEEN DATE '{BEG}' AND DATE '{END}'
GROUP BY ALL
"""

SHOP_SALES_TREND_SQL = f"""
WITH {CURRENT_ORDERS_SQL},
p AS (SELECT mid, sid, gid, origin_amount, 'week' AS period, date_trunc('week', trade_date)::DATE AS period_start FROM current_orders
      UNION ALL SELECT mid, sid, gid, origin_amount, 'month', date_trunc('month', trade_date)::DATE FROM current_orders),
t AS (SELECT mid, sid, period, period_start, coalesce(sum(origin_amount), 0)::DECIMAL(22,2) AS sales_amount,
      count(*) AS order_num, count(DISTINCT gid) AS pay_person FROM p GROUP BY ALL),
c AS (SELECT t.*, coalesce(b.sales_amount, 0) AS prev_amount, (100 * t.sales_amount)::HUGEINT AS now,
      (100 * coalesce(b.sales_amount, 0))::HUGEINT AS was FROM t LEFT JOIN t b ON b.mid = t.mid AND b.sid = t.sid
      AND b.period = t.period AND b.period_start + CASE t.period WHEN 'week' THEN INTERVAL 7 DAY ELSE INTERVAL 1 MONTH END = t.period_start)
SELECT * EXCLUDE (now, was), CASE WHEN was <> 0 THEN sign(now - was) * sign(was)
       * ((2000 * abs(now - was) + abs(was)) // (2 * abs(was))) / 10 END::DECIMAL(22,1) AS growth FROM c"""


def shop_daily_stats(spark: SparkSession, base_dir: str, beg: str = BEG, end: str = END) -> DataFrame:
    t = Tables(spark, base_dir)
    return sales.shop_daily_stats(t.shop_orders, t.payments, t.shops, beg, end)


def shop_hourly_visits(spark: SparkSession, base_dir: str, beg: str = BEG, end: str = END) -> DataFrame:
    t = Tables(spark, base_dir)
    return sales.shop_hourly_visits(t.shop_orders, beg, end)


def approx_daily_payers(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.approx_daily_payers(Tables(spark, base_dir).shop_orders)


def shop_daily_sales_job(spark: SparkSession, base_dir: str, target: str | None = None,
                         beg: str = BEG, end: str = END) -> DataFrame:
    """Nightly daily-sales load: replaces the run's date range in ``target`` for each mall with sales.

    Days of the range that have no sales any more disappear. The table is
    partitioned by ``stat_date``; other malls' rows in a touched date are kept, so a rerun over the same range leaves the table unchanged.
    Returns the table read back.
    """
    target = target or run_folder(spark, "shop_daily_sales")
    daily = shop_daily_stats(spark, base_dir, beg, end)
    replace_slices(spark, daily, target, ["stat_date"], ["mid"], within=sales.in_date_range("stat_date", beg, end))
    return spark.read.schema(daily.schema).parquet(target).select(*daily.columns)


def shop_hourly_visits_job(spark: SparkSession, base_dir: str, target: str | None = None,
                           beg: str = BEG, end: str = END) -> DataFrame:
    """Nightly hourly-traffic load, replacing the run's date range per mall."""
    target = target or run_folder(spark, "shop_hourly_visits")
    hourly = shop_hourly_visits(spark, base_dir, beg, end)
    replace_slices(spark, hourly, target, ["stat_date"], ["mid"], within=sales.in_date_range("stat_date", beg, end))
    return spark.read.schema(hourly.schema).parquet(target).select(*hourly.columns)


def shop_sales_trend_job(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Store every shop's weekly and monthly sales and their growth, replacing the table as a whole."""
    target = target or run_folder(spark, "shop_sales_trend")
    trend = sales.shop_sales_trend(Tables(spark, base_dir).shop_orders)
    staged_overwrite(spark, trend, target)
    return spark.read.schema(trend.schema).parquet(target)

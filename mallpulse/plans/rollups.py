"""Rollup queries, reports and the incremental rollup load."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mallpulse.operators import rollups
from mallpulse.operators.orders import current_orders, spread
from mallpulse.operators.sales import in_date_range
from mallpulse.plans.sales import CURRENT_ORDERS_SQL
from mallpulse.plans.scorecard import LATEST_MEMBER_SQL
from mallpulse.plans.storage import append, path_exists, read_table_or_empty, replace_slices
from mallpulse.session import run_folder
from mallpulse.sources.tables import Tables

AS_OF = "2025-01-01"
EMPTY_TARGET_LATEST = "2000-01-01"

_SUMS = ", ".join(f"sum({a})::DECIMAL(22,2) AS {a}" for a in rollups.AMOUNTS)
ROLLUP_SQL = f"""
{CURRENT_ORDERS_SQL},
rollup AS (SELECT mid, sid, trade_date AS sales_date, status, order_type, biz_type, {_SUMS}, count(*) AS count
           FROM current_orders GROUP BY ALL)
"""
ORDER_ROLLUP_BY_SHOP_SQL = f"WITH {ROLLUP_SQL} SELECT * FROM rollup"
ORDER_ROLLUP_BY_CUSTOMER_SQL = f"""WITH {CURRENT_ORDERS_SQL}
SELECT mid, gid, trade_date AS sales_date, status, order_type, biz_type, {_SUMS}, count(*) AS count,
       max(mtime) AS mtime FROM current_orders GROUP BY ALL"""
PAYMENT_ROLLUP_SQL = """SELECT mid, kind, pay_type, sales_date, status, sum(pay_amount)::DECIMAL(22,2) AS pay_amount,
       count(*) AS count FROM payments GROUP BY ALL"""
DAILY_SALES_REPORT_SQL = f"""WITH {ROLLUP_SQL},
p AS (SELECT * FROM rollup WHERE status = 2 AND sales_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31')
SELECT 'order_type' AS dimension, order_type::BIGINT AS dim_value, sales_date,
       sum(origin_amount)::DECIMAL(32,2) AS amount, sum(count)::BIGINT AS orders FROM p GROUP BY ALL
UNION ALL SELECT 'mid', mid, sales_date, sum(origin_amount), sum(count) FROM p GROUP BY ALL
UNION ALL SELECT 'sid', sid, sales_date, sum(origin_amount), sum(count) FROM p WHERE mid = 2 GROUP BY ALL"""
_MIX = ", ".join(
    f"count(*) FILTER (WHERE pay_type = {t}) AS cnt_{'m1' if t < 0 else t}, "
    f"coalesce(sum(pay_amount) FILTER (WHERE pay_type = {t}), 0)::DECIMAL(32,2) AS amt_{'m1' if t < 0 else t}"
    for t in rollups.MIX_PAY_TYPES)
PAYMENT_MIX_REPORT_SQL = f"""WITH {ROLLUP_SQL},
t AS (SELECT mid, sales_date, sum(origin_amount)::DECIMAL(32,2) AS total_amount, sum(count)::BIGINT AS total_count
      FROM rollup WHERE status = 2 AND sales_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' GROUP BY ALL),
m AS (SELECT mid, sales_date, {_MIX} FROM payments WHERE kind = 'pay' AND status = 1 AND pay_type <> 8
      AND sales_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' GROUP BY ALL)
SELECT * FROM t JOIN m USING (mid, sales_date)"""
MEMBER_SPEND_REPORT_SQL = f"""WITH {CURRENT_ORDERS_SQL}, {LATEST_MEMBER_SQL},
s AS (SELECT mid, gid, count(*) AS cnt, sum(origin_amount)::DECIMAL(22,2) AS origin_amount FROM current_orders
      WHERE status = 2 AND sid <> 0 AND ctime::DATE >= DATE '2022-01-01' GROUP BY ALL)
SELECT s.mid, s.gid, CASE m.grade_code WHEN 1 THEN '银卡' WHEN 2 THEN '金卡' WHEN 3 THEN '白金卡' END AS grade_label,
       m.point, s.cnt, s.origin_amount
FROM s LEFT JOIN m ON m.mid = s.mid AND m.gid = s.gid"""
RECONCILE_ROLLUP_SQL = f"""WITH {ROLLUP_SQL},
a AS (SELECT sales_date, sum(count) AS rollup_count FROM rollup GROUP BY 1),
b AS (SELECT trade_date AS sales_date, count(*) AS raw_count FROM current_orders GROUP BY 1)
SELECT coalesce(a.sales_date, b.sales_date) AS sales_date, coalesce(rollup_count, 0)::BIGINT AS rollup_count,
       coalesce(raw_count, 0)::BIGINT AS raw_count,
       (coalesce(rollup_count, 0) - coalesce(raw_count, 0))::BIGINT AS diff
FROM a FULL OUTER JOIN b ON a.sales_date = b.sales_date"""
ORDER_ROLLUP_INCREMENTAL_SQL = f"""WITH {ROLLUP_SQL}
SELECT * FROM rollup WHERE sales_date > DATE '{EMPTY_TARGET_LATEST}' AND sales_date < DATE '{AS_OF}'"""

#: Nights of which each loads the days before it; the last one, a rerun, has nothing to add.
NIGHTS = ("2024-12-01", "2025-01-01", "2025-01-01")
NIGHTLY_ROLLUPS_SQL = f"""
WITH {CURRENT_ORDERS_SQL}
SELECT 'customer' AS rollup, mid, trade_date AS sales_date, count(*) AS stored_count, sum(pay_amount)::DECIMAL(32,2) AS stored_amount,
       count(*) AS source_count, true AS matched FROM current_orders WHERE trade_date < DATE '{AS_OF}' GROUP BY ALL
UNION ALL SELECT 'payment', mid, sales_date, count(*), sum(pay_amount), count(*), true FROM payments
WHERE sales_date < DATE '{AS_OF}' GROUP BY ALL"""


def order_rollup_by_shop(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.order_rollup_by_shop(Tables(spark, base_dir).shop_orders)


def order_rollup_by_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.order_rollup_by_customer(Tables(spark, base_dir).shop_orders)


def payment_rollup(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """The nightly payment rollup, written partitioned by ``sales_date`` and read back."""
    target = target or run_folder(spark, "payment_rollup")
    rolled = rollups.payment_rollup(Tables(spark, base_dir).payments)
    replace_slices(spark, rolled, target, ["sales_date"])
    return spark.read.schema(rolled.schema).parquet(target).select(*rolled.columns)


def _rollup_in_range(orders: DataFrame, beg: str, end: str) -> DataFrame:
    """Per-shop rollup of one date range; all versions of an order share its date, so raw rows are filtered."""
    return rollups.order_rollup_by_shop(orders.where(in_date_range("trade_date", beg, end)))


def daily_sales_report(spark: SparkSession, base_dir: str, beg: str = "2024-12-01", end: str = "2024-12-31"):
    return rollups.daily_sales_report(_rollup_in_range(Tables(spark, base_dir).shop_orders, beg, end), beg, end)


def payment_mix_report(spark: SparkSession, base_dir: str, beg: str = "2024-01-01", end: str = "2024-12-31"):
    t = Tables(spark, base_dir)
    return rollups.payment_mix_report(_rollup_in_range(t.shop_orders, beg, end), t.payments, beg, end)


def member_spend_report(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return rollups.member_spend_report(t.shop_orders, t.members)


def reconcile_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rollup count against order count per day, both from one checkpointed reduction of the feed.

    The two sides need different columns, so without the checkpoint Spark
    would reduce the whole feed twice.
    """
    orders = Tables(spark, base_dir).shop_orders.select(
        "order_no", "mid", "sid", "trade_date", "status", "order_type", "biz_type", *rollups.AMOUNTS, "mtime")
    cur = current_orders(orders).checkpoint()
    return rollups.reconcile_rollup(rollups.order_rollup(cur, rollups.SHOP_KEYS), cur)


def latest_loaded_days(spark: SparkSession, target: str, schema) -> DataFrame:
    """Latest loaded ``sales_date`` per mall in the rollup target (empty when there is none)."""
    if not path_exists(spark, target):
        return spark.createDataFrame([], "mid bigint, latest date")
    return spark.read.schema(schema).parquet(target).groupBy("mid").agg(F.max("sales_date").alias("latest"))


def shop_rollup(current: DataFrame) -> DataFrame:
    return rollups.order_rollup(current, rollups.SHOP_KEYS)


def customer_rollup(current: DataFrame) -> DataFrame:
    return rollups.order_rollup(current, rollups.CUSTOMER_KEYS, with_mtime=True)


def check_loaded_days(source: DataFrame, day: str, stored: DataFrame) -> None:
    """Raise unless ``stored`` counts as many rows as ``source`` has for each mall and day of ``source``."""
    raw = source.groupBy("mid", F.col(day).alias("sales_date")).agg(F.count(F.lit(1)).alias("raw_count"))
    held = stored.groupBy("mid", "sales_date").agg(F.sum("count").alias("rollup_count"))
    bad = raw.join(held, ["mid", "sales_date"], "left").where(
        F.coalesce("rollup_count", F.lit(0)) != F.col("raw_count")).limit(1).collect()
    if bad:
        raise ValueError(f"rollup count mismatch: {bad[0].asDict()}")


def load_new_days(spark: SparkSession, rows: DataFrame, target: str, as_of: str,
                  empty_latest: str = EMPTY_TARGET_LATEST, lookback_days: int = 0,
                  roll: Callable[[DataFrame], DataFrame] = shop_rollup, day: str = "trade_date",
                  versioned: bool = True) -> int:
    """Append complete days after each mall's latest loaded day; return the rollup rows appended.

    ``roll`` turns current orders into a rollup: ``shop_rollup`` or
    ``customer_rollup``. The payment ledger, whose rows have no versions, loads
    with ``rollups.payment_rollup``, ``day="sales_date"`` and ``versioned=False``.

    Each mall is tracked separately, so one mall's failed night is picked up
    the next night. The scan starts after the lowest latest day of the malls
    already loaded; only malls not loaded yet are read from ``empty_latest`` on.
    ``lookback_days`` > 0 also reloads that many days before the latest
    (those slices are replaced, not appended). After the write, the stored
    counts of every loaded day must add up to the source's, or it raises.
    """
    schema = roll(rows.limit(0)).schema
    loaded = latest_loaded_days(spark, target, schema).collect()  # one row per mall
    back, default = dt.timedelta(days=lookback_days), dt.date.fromisoformat(empty_latest)
    unread = F.col(day) > F.lit(default - back)
    if loaded:
        known = F.col("mid").isin([r.mid for r in loaded])
        unread = (known & (F.col(day) > F.lit(min(r.latest for r in loaded) - back))) | (~known & unread)
    as_of_date = F.lit(as_of).cast("date")
    # A mall can hold a large share of all rows, so they aren't shuffled by mall to meet its one row here.
    latest = F.broadcast(spark.createDataFrame(loaded, "mid bigint, latest date"))
    # Malls not yet in the target start after ``empty_latest``.
    start = F.date_sub(F.coalesce("latest", F.lit(empty_latest).cast("date")), lookback_days)
    fresh = (
        rows.where(unread & (F.col(day) < as_of_date) & F.col("mid").isNotNull())
        .join(latest, "mid", "left")
        .where(F.col(day) > start)
        .drop("latest")
    )
    source = (current_orders(spread(fresh, "order_no")) if versioned else fresh).checkpoint()
    first = source.agg(F.min(day)).first()[0]
    if first is None:
        return 0
    batch = roll(source).checkpoint()
    if lookback_days:
        replace_slices(spark, batch, target, ["sales_date"], ["mid"])
    else:
        append(batch, target, ["sales_date"])
    check_loaded_days(source, day, spark.read.schema(schema).parquet(target).where(F.col("sales_date") >= F.lit(first)))
    return batch.count()


def order_rollup_schema(orders: DataFrame):
    return rollups.order_rollup(orders.limit(0), rollups.SHOP_KEYS).schema


def order_rollup_incremental_job(spark: SparkSession, base_dir: str, target: str | None = None,
                                 as_of: str = AS_OF) -> DataFrame:
    """Two nightly runs with the same ``as_of``: the second adds nothing. Returns the target."""
    target = target or run_folder(spark, "order_rollup")
    orders = Tables(spark, base_dir).shop_orders
    load_new_days(spark, orders, target, as_of)
    load_new_days(spark, orders, target, as_of)
    schema = order_rollup_schema(orders)
    return spark.read.schema(schema).parquet(target).select(*schema.names)


def reconcile_days(source: DataFrame, day: str, stored: DataFrame, as_of: str) -> DataFrame:
    """Stored count and amount of every mall and day before ``as_of`` beside the number of source rows."""
    before = F.col("sales_date") < F.lit(as_of).cast("date")
    held = stored.where(before).groupBy("mid", "sales_date").agg(
        F.sum("count").alias("stored_count"), F.sum("pay_amount").cast("decimal(32,2)").alias("stored_amount"))
    raw = source.select("mid", F.col(day).alias("sales_date")).where(before).groupBy("mid", "sales_date").agg(
        F.count(F.lit(1)).alias("source_count"))
    both = held.join(raw, ["mid", "sales_date"], "full").withColumn(
        "stored_amount", F.when(F.col("stored_count").isNull(), F.lit(0)).otherwise(F.col("stored_amount")).cast("decimal(32,2)"))
    return both.fillna(0, ["stored_count", "source_count"]).withColumn("matched", F.col("stored_count") == F.col("source_count"))


def nightly_rollups_job(spark: SparkSession, base_dir: str, target: str | None = None, nights=NIGHTS) -> DataFrame:
    """Load the customer and the payment rollup night after night, then compare every stored day with its source.

    A night appends the complete days after each mall's newest stored one, so a
    rerun adds nothing. ``target`` gets the tables ``customer`` and ``payment``.
    """
    target = target or run_folder(spark, "nightly_rollups")
    t = Tables(spark, base_dir)
    orders = t.shop_orders.select("order_no", "mid", "gid", "trade_date", "status", "order_type", "biz_type", *rollups.AMOUNTS, "mtime")
    for as_of in nights:
        load_new_days(spark, orders, f"{target}/customer", as_of, roll=customer_rollup)
        load_new_days(spark, t.payments, f"{target}/payment", as_of, roll=rollups.payment_rollup, day="sales_date", versioned=False)

    def compared(name: str, source: DataFrame, day: str, roll: Callable[[DataFrame], DataFrame]) -> DataFrame:
        stored = read_table_or_empty(spark, f"{target}/{name}", roll(source.limit(0)).schema)
        return reconcile_days(source, day, stored, nights[-1]).select(F.lit(name).alias("rollup"), "*")
    return compared("customer", current_orders(spread(orders, "order_no")), "trade_date", customer_rollup).unionByName(
        compared("payment", t.payments, "sales_date", rollups.payment_rollup))

"""Warehouse maintenance jobs run over a folder of tables.

Jobs that change stored tables work on tables in their own run folder: the
source folder is only read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mallpulse.functions import dates, text
from mallpulse.plans import sync
from mallpulse.session import run_folder
from mallpulse.sources import files
from mallpulse.sources.tables import SCHEMAS, Tables

MALLS = [2, 3, 4, 5, 6, 7]

HISTORY_BACKFILL_SQL = """
WITH s AS (SELECT count(*) AS n, min(trade_date) AS lo, max(trade_date) AS hi FROM shop_orders)
SELECT 0 AS slice_no, lo AS beg_date, hi + 1 AS end_date, n AS rows_loaded FROM s"""
FRESHNESS_CHECK_SQL = """
WITH t AS (SELECT 'shop_orders' AS table_name, mid, ctime FROM shop_orders UNION ALL
  SELECT 'payments', mid, ctime FROM payments UNION ALL SELECT 'invite_log', mid, ctime FROM invite_log UNION ALL
  SELECT 'contacts', mid, ctime FROM contacts UNION ALL SELECT 'members', mid, ctime FROM members),
e AS (SELECT n.table_name, m.mid FROM (SELECT DISTINCT table_name FROM t) n,
      (SELECT unnest([2, 3, 4, 5, 6, 7])::BIGINT AS mid) m),
c AS (SELECT table_name, mid, count(*) AS rows_new FROM t WHERE ctime > TIMESTAMP '2024-12-31' - INTERVAL 1 DAY
      GROUP BY ALL)
SELECT e.table_name, e.mid, coalesce(c.rows_new, 0)::BIGINT AS rows_new, coalesce(c.rows_new, 0) = 0 AS is_stale
FROM e LEFT JOIN c USING (table_name, mid)"""
HISTORY_PURGE_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, count(*) AS rows_before,
        count(*) FILTER (WHERE ctime::DATE BETWEEN DATE '2024-01-01' AND DATE '2024-03-31') AS rows_removed,
        count(*) FILTER (WHERE ctime IS NULL OR ctime::DATE NOT BETWEEN DATE '2024-01-01' AND DATE '2024-03-31')
        AS rows_after FROM {t}""" for t in ("invite_log", "contacts", "shop_feedback"))
CSV_EXPORT_SQL = "SELECT * FROM payments WHERE status = 1"
ORDER_UPSERT_SQL = """SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY order_no
  ORDER BY coalesce(mtime, TIMESTAMP '0001-01-01') DESC) AS rn FROM shop_orders) WHERE rn = 1"""
NULL_PROFILE_SQL = "SELECT column_name, missing, rows, missing / rows AS missing_ratio FROM (UNPIVOT (SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in SCHEMAS["shop_orders"].names
) + """ FROM shop_orders) ON COLUMNS(*) INTO NAME column_name VALUE missing)
  CROSS JOIN (SELECT count(*) AS rows FROM shop_orders)"""
CLEAN_TEXT_SQL = f"""SELECT sid, sname AS raw,
  regexp_replace(coalesce(sname, ''), '^{text.WHITESPACE_CLASS}+|{text.WHITESPACE_CLASS}+$', '', 'g') AS stripped,
  regexp_replace(coalesce(sname, ''), '{text.WHITESPACE_CLASS}+', '', 'g') AS no_space,
  regexp_replace(regexp_replace(coalesce(sname, ''), '^{text.WHITESPACE_CLASS}+|{text.WHITESPACE_CLASS}+$', '', 'g'),
                 '{text.WHITESPACE_CLASS}+', ' ', 'g') AS collapsed FROM shops"""
EPOCH_CONVERT_SQL = """SELECT DISTINCT ctime, floor(epoch(ctime - INTERVAL 8 HOUR))::BIGINT AS epoch_raw FROM shop_orders"""


def history_backfill_job(spark: SparkSession, base_dir: str, target: str | None = None,
                         slice_rows: int = 2_000_000) -> DataFrame:
    target = target or run_folder(spark, "orders_backfill")
    return sync.backfill(spark, Tables(spark, base_dir).shop_orders, target, "trade_date", slice_rows)


def freshness_check_job(spark: SparkSession, base_dir: str, as_of: str = "2024-12-31 00:00:00",
                        malls=MALLS) -> DataFrame:
    t = Tables(spark, base_dir)
    names = ["shop_orders", "payments", "invite_log", "contacts", "members"]
    return sync.freshness({n: getattr(t, n).select("mid", "ctime") for n in names}, list(malls), as_of)


def history_purge_job(spark: SparkSession, base_dir: str, beg: str = "2024-01-01", end: str = "2024-03-31",
                      folder: str | None = None) -> DataFrame:
    """Purge a ctime range from copies of three log tables; run twice; report the first run."""
    folder = folder or run_folder(spark, "history_purge")
    t = Tables(spark, base_dir)
    report = []
    for name in ("invite_log", "contacts", "shop_feedback"):
        path = f"{folder}/{name}"
        getattr(t, name).write.mode("overwrite").parquet(path)
        first = sync.purge_date_range(spark, path, SCHEMAS[name], beg, end)
        second = sync.purge_date_range(spark, path, SCHEMAS[name], beg, end)
        if second[1] != 0:
            raise ValueError(f"rerun removed {second[1]} more rows from {name}")
        report.append((name, *first))
    return spark.createDataFrame(report, "table_name string, rows_before bigint, rows_removed bigint, rows_after bigint")


def csv_export_job(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Export paid ledger rows to CSV with a header and read them back under the ledger schema."""
    folder = folder or run_folder(spark, "payments_csv")
    rows = Tables(spark, base_dir).payments.where(F.col("status") == 1)
    files.export_csv(rows, folder)
    return files.read_csv(spark, folder, SCHEMAS["payments"])


def order_upsert_job(spark: SparkSession, base_dir: str, target: str | None = None,
                     split: str = "2024-07-01") -> DataFrame:
    """Feed the order table in two batches (and the first again) into a latest-version target."""
    target = target or run_folder(spark, "orders_latest")
    orders = Tables(spark, base_dir).shop_orders
    first = orders.where(F.col("trade_date") < F.lit(split).cast("date"))
    rest = orders.where(F.col("trade_date") >= F.lit(split).cast("date"))
    for batch in (first, rest, first):
        sync.upsert_latest(spark, batch, target)
    return spark.read.schema(SCHEMAS["shop_orders"]).parquet(target).select(*SCHEMAS["shop_orders"].names)


def conform_table_job(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    target = target or run_folder(spark, "contracts_flat")
    required = ["contract_no", "ext_id", "contract_kind", "beg_date", "end_date", "status"]
    return sync.conform_contracts(spark, Tables(spark, base_dir).shop_contracts, target, required)


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return sync.null_profile(Tables(spark, base_dir).shop_orders)


def clean_text(spark: SparkSession, base_dir: str) -> DataFrame:
    shops = Tables(spark, base_dir).shops
    raw = F.col("sname")
    return shops.select("sid", raw.alias("raw"), text.strip_text(raw).alias("stripped"),
                        text.remove_space(raw).alias("no_space"), text.collapse_space(raw).alias("collapsed"))


def epoch_convert(spark: SparkSession, base_dir: str, zone: str = dates.LOCAL_ZONE) -> DataFrame:
    values = Tables(spark, base_dir).shop_orders.select("ctime").distinct()
    epoch = dates.local_to_epoch(F.col("ctime"), zone)
    return values.select("ctime", epoch.alias("epoch")).withColumn("back", dates.epoch_to_local(F.col("epoch"), zone))


def sql_scalar_functions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The text cleaners called from SQL over shop names."""
    text.register_sql_functions(spark)
    view = f"shops_{uuid.uuid4().hex[:8]}"
    Tables(spark, base_dir).shops.createOrReplaceTempView(view)
    return spark.sql(f"SELECT sid, sname AS raw, strip_text(sname) AS stripped, remove_space(sname) AS no_space, "
                     f"collapse_space(sname) AS collapsed FROM {view}")

"""Nightly checks of the orders against the payment and refund ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mallpulse.operators import fraud, ledger
from mallpulse.plans.sales import CURRENT_ORDERS_SQL
from mallpulse.plans.storage import staged_overwrite, store_snapshot
from mallpulse.session import run_folder
from mallpulse.sources.tables import Tables

AS_OF = "2025-01-01"

ORDER_PAYMENT_MATCH_SQL = f"""
WITH {CURRENT_ORDERS_SQL},
l AS (SELECT mid, order_no, coalesce(sum(pay_amount) FILTER (WHERE kind = 'pay'), 0)::DECIMAL(22,2) AS paid,
      coalesce(sum(pay_amount) FILTER (WHERE kind = 'refund'), 0)::DECIMAL(22,2) AS refunded
      FROM payments WHERE status = 1 GROUP BY ALL),
b AS (SELECT coalesce(o.mid, l.mid) AS mid, coalesce(o.order_no, l.order_no) AS order_no, o.status, o.order_no IS NULL AS missing,
      CASE WHEN o.order_no IS NOT NULL THEN coalesce(o.pay_amount, 0) END AS order_amount,
      coalesce(paid, 0) AS paid, coalesce(refunded, 0) AS refunded
      FROM current_orders o FULL JOIN l ON l.mid = o.mid AND l.order_no = o.order_no)
SELECT mid, order_no, CASE WHEN missing THEN 'no_order' WHEN status IN (2, 4) AND paid <> order_amount THEN 'amount_differs'
       WHEN status IN (2, 4) AND refunded > paid THEN 'over_refunded' END AS issue, order_amount, paid, refunded
FROM b WHERE issue IS NOT NULL"""


def order_payment_match_job(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Store the orders whose money disagrees with the ledger, replacing the table as a whole."""
    target = target or run_folder(spark, "order_payment_match")
    t = Tables(spark, base_dir)
    found = ledger.payment_mismatches(t.shop_orders, t.payments)
    staged_overwrite(spark, found, target)
    return spark.read.schema(found.schema).parquet(target)


def fraud_detection_job(spark: SparkSession, base_dir: str, target: str | None = None, as_of: str = AS_OF,
                        excluded_customers=(), contrast: float = 2.0) -> DataFrame:
    """Store the groups of customers and shops whose orders were refunded far more often among them than elsewhere.

    A rerun replaces the snapshot of ``as_of``.
    """
    target = target or run_folder(spark, "fraud_detection")
    t = Tables(spark, base_dir)
    links = fraud.suspicious_links(t.shop_orders, t.payments, excluded_customers)
    return store_snapshot(spark, fraud.fraud_groups(links, contrast), target, as_of)

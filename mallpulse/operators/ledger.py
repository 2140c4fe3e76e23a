"""Orders against the payment and refund ledger: mismatches, and groups that look like organised fraud."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mallpulse.operators.orders import current_orders

PAID, REFUNDED = 2, 4
SUCCESS = 1
NOTHING = "cast(0 as decimal(22,2))"


def ledger_totals(payments: DataFrame) -> DataFrame:
    """Money successfully ``paid`` and ``refunded`` per mall and order; NULL amounts count as 0."""
    def total(kind: str) -> Column:
        return F.sum(F.when(F.col("kind") == kind, F.col("pay_amount"))).alias(kind)
    return payments.where(F.col("status") == SUCCESS).groupBy("mid", "order_no").agg(total("pay"), total("refund")).select(
        "mid", "order_no", F.coalesce("pay", F.expr(NOTHING)).alias("paid"), F.coalesce("refund", F.expr(NOTHING)).alias("refunded"))


def orders_with_ledger(orders: DataFrame, payments: DataFrame, *more: str) -> DataFrame:
    """Current orders and ledger totals side by side, those without a counterpart included.

    ``order_amount`` is what the order says was paid, 0 if unknown, and NULL on
    ledger rows without an order of that mall and number.
    """
    cur = current_orders(orders.select("order_no", "mid", "status", "pay_amount", "mtime", *more)).select(
        "mid", "order_no", "status", F.coalesce("pay_amount", F.lit(0).cast("decimal(12,2)")).alias("order_amount"), *more)
    return cur.join(ledger_totals(payments), ["mid", "order_no"], "full").withColumns(
        {c: F.coalesce(c, F.expr(NOTHING)) for c in ("paid", "refunded")})


def payment_mismatches(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders and ledger rows whose money disagrees, each with its first issue.

    ``no_order``: money moved for an order that doesn't exist. ``amount_differs``:
    a paid or refunded order was paid another amount than it says.
    ``over_refunded``: more went back than was paid.
    """
    both = orders_with_ledger(orders, payments)
    settled = F.col("status").isin(PAID, REFUNDED)
    issue = (
        F.when(F.col("order_amount").isNull(), "no_order")
        .when(settled & (F.col("paid") != F.col("order_amount")), "amount_differs")
        .when(settled & (F.col("refunded") > F.col("paid")), "over_refunded")
    )
    return both.withColumn("issue", issue).where("issue IS NOT NULL").select(
        "mid", "order_no", "issue", "order_amount", "paid", "refunded")

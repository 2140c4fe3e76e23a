"""Orders matched with the ledger, against reference SQL and a worked example."""

import random

import pytest
from compare import assert_same, duck
from pyspark.sql import functions as F

from mallpulse.operators import fraud
from mallpulse.operators import ledger as operators
from mallpulse.plans import ledger as plans
from mallpulse.session import checkpoint_root


def test_payment_match(spark, sf001):
    assert_same(plans.order_payment_match_job(spark, sf001), duck(plans.ORDER_PAYMENT_MATCH_SQL, sf001))


def test_first_issue_counts(spark):
    orders = spark.createDataFrame(
        [(1, 2, 2, 10), (2, 2, 2, 10), (3, 2, 4, 10), (4, 2, 1, 10), (5, 2, 2, None), (6, 3, 2, 10)],
        "order_no long, mid long, status int, pay_amount int").selectExpr(
        "order_no", "mid", "status", "cast(pay_amount as decimal(12,2)) pay_amount", "cast(null as timestamp_ntz) mtime")
    payments = spark.createDataFrame(
        [(1, 2, "pay", 1, 10), (2, 2, "pay", 1, 9), (2, 2, "refund", 1, 99), (3, 2, "pay", 1, 10), (3, 2, "refund", 1, 10),
         (3, 2, "refund", 1, 10), (4, 2, "refund", 1, 5), (6, 2, "pay", 1, 10), (6, 3, "pay", 1, 10), (7, 2, "pay", 0, 10)],
        "order_no long, mid long, kind string, status int, pay_amount int").selectExpr(
        "order_no", "mid", "kind", "status", "cast(pay_amount as decimal(12,2)) pay_amount")
    got = {(r.mid, r.order_no): r.issue for r in operators.payment_mismatches(orders, payments).collect()}
    assert got == {(2, 2): "amount_differs", (2, 3): "over_refunded", (2, 6): "no_order"}


def test_planted_fraud_groups_are_found(spark):
    # Made up for the test: two rings in which everyone returns goods to every shop, among occasional refunds.
    rng = random.Random(4)
    rings = {1000: (range(1000, 1006), range(900, 903)), 2000: (range(2000, 2006), range(910, 913))}
    links = {(g, s): 3.0 for customers, shops in rings.values() for g in customers for s in shops}
    for _ in range(900):
        links.setdefault((rng.randrange(1, 500), rng.randrange(880, 920)), 0.4)
        links[rng.choice([1003, 2001]), rng.randrange(880, 900)] = 0.4
    table = spark.createDataFrame([(g, s, 2, w) for (g, s), w in links.items()], "gid long, sid long, orders long, weight double")
    found = fraud.fraud_groups(table.withColumn("refunded", F.lit(1).cast("decimal(12,2)"))).collect()
    groups = {}
    for r in found:
        groups.setdefault(r.group_id, {"customer": set(), "shop": set()})[r.kind].add(r.member_id)
    assert groups == {k: {"customer": set(customers), "shop": set(shops)} for k, (customers, shops) in rings.items()}
    assert {round(r.density, 9) for r in found} == {6.0}
    assert fraud.fraud_groups(table.withColumn("refunded", F.lit(1)).limit(0)).count() == 0


def test_fraud_job_reads_orders_and_ledger(spark, sf0001):
    found = plans.fraud_detection_job(spark, sf0001, contrast=1.0)
    assert found.where("kind = 'customer' and orders >= links").count() > 0
    assert found.count() == found.select("kind", "member_id").distinct().count()


def test_peeling_stores_few_steps_and_finds_the_same_in_memory(spark, monkeypatch):
    # Made up for the test: customer n bought at the shops 1 to n, so that peeling takes one layer after another.
    links = spark.createDataFrame([(g, s, 1.1 ** g) for g in range(1, 25) for s in range(1, g + 1)], "gid long, sid long, weight double")
    checkpoint_root(spark)
    steps, weights = [], fraud._weights
    monkeypatch.setattr(fraud, "_weights", lambda *args: steps.append(1) or weights(*args))
    density, part = fraud.densest_part(links)
    assert len(steps) == 1
    monkeypatch.setattr(fraud, "CORE", 0)
    expected, whole = fraud.densest_part(links)
    assert len(steps) > 5 and density == pytest.approx(expected)
    assert sorted(part.collect()) == sorted(whole.collect())

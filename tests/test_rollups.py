import pytest
from compare import assert_same, duck
from pyspark.sql import functions as F

from mallpulse.operators.orders import current_orders
from mallpulse.plans import rollups
from mallpulse.session import run_folder
from mallpulse.sources.tables import Tables


def test_rollups(spark, sf001):
    assert_same(rollups.order_rollup_by_shop(spark, sf001), duck(rollups.ORDER_ROLLUP_BY_SHOP_SQL, sf001))
    assert_same(rollups.order_rollup_by_customer(spark, sf001), duck(rollups.ORDER_ROLLUP_BY_CUSTOMER_SQL, sf001))
    assert_same(rollups.payment_rollup(spark, sf001), duck(rollups.PAYMENT_ROLLUP_SQL, sf001))


def test_reports(spark, sf001):
    assert_same(rollups.daily_sales_report(spark, sf001), duck(rollups.DAILY_SALES_REPORT_SQL, sf001))
    assert_same(rollups.payment_mix_report(spark, sf001), duck(rollups.PAYMENT_MIX_REPORT_SQL, sf001))
    assert_same(rollups.member_spend_report(spark, sf001), duck(rollups.MEMBER_SPEND_REPORT_SQL, sf001))
    assert_same(rollups.reconcile_rollup(spark, sf001), duck(rollups.RECONCILE_ROLLUP_SQL, sf001))


def test_incremental_equals_full(spark, sf001):
    assert_same(rollups.order_rollup_incremental_job(spark, sf001),
                duck(rollups.ORDER_ROLLUP_INCREMENTAL_SQL, sf001))


def test_daily_report_breakdowns_worked_example(spark):
    import datetime as dt

    from mallpulse.operators import rollups as ops

    d1, d2, out = dt.date(2024, 12, 1), dt.date(2024, 12, 2), dt.date(2025, 1, 1)
    rows = [  # mid, sid, sales_date, status, order_type, origin_amount, count
        (2, 10, d1, 2, 1, "5.00", 1), (2, None, d1, 2, 1, "1.50", 2), (None, 11, d1, 2, 2, "2.00", 1),
        (3, 12, d2, 2, 2, "4.00", 3), (2, 10, d2, 1, 1, "9.00", 1), (2, 10, out, 2, 1, "8.00", 1),
    ]
    rollup = spark.createDataFrame(rows, "mid bigint, sid bigint, sales_date date, status int, order_type int, "
                                         "origin_amount string, count bigint").withColumn(
        "origin_amount", F.col("origin_amount").cast("decimal(22,2)"))
    got = [(r.dimension, r.dim_value, r.sales_date, float(r.amount), r.orders)
           for r in ops.daily_sales_report(rollup, "2024-12-01", "2024-12-31").collect()]
    want = sorted([
        ("order_type", 1, d1, 6.5, 3), ("order_type", 2, d1, 2.0, 1), ("order_type", 2, d2, 4.0, 3),
        ("mid", 2, d1, 6.5, 3), ("mid", None, d1, 2.0, 1), ("mid", 3, d2, 4.0, 3),
        ("sid", 10, d1, 5.0, 1), ("sid", None, d1, 1.5, 2),
    ], key=lambda t: tuple((x is None, str(x)) for x in t))
    assert sorted(got, key=lambda t: tuple((x is None, str(x)) for x in t)) == want


def test_stored_days_are_checked_and_loaded_once(spark, sf0001):
    tables = Tables(spark, sf0001)
    for rows, roll, day, versioned in ((tables.shop_orders, rollups.customer_rollup, "trade_date", True),
                                       (tables.payments, rollups.rollups.payment_rollup, "sales_date", False)):
        target = run_folder(spark, "new-days")
        assert rollups.load_new_days(spark, rows, target, "2024-10-01", roll=roll, day=day, versioned=versioned) > 0
        assert rollups.load_new_days(spark, rows, target, "2024-12-01", roll=roll, day=day, versioned=versioned) > 0
        assert rollups.load_new_days(spark, rows, target, "2024-12-01", roll=roll, day=day, versioned=versioned) == 0
        source = rows.where((F.col(day) < "2024-12-01") & F.col("mid").isNotNull())
        source = current_orders(source) if versioned else source
        stored = spark.read.parquet(target)
        rollups.check_loaded_days(source, day, stored)
        lost = stored.select("mid", "sales_date").first()
        with pytest.raises(ValueError):
            rollups.check_loaded_days(source, day, stored.where((F.col("mid") != lost.mid) | (F.col("sales_date") != lost.sales_date)))


def test_nightly_rollups_load_each_day_once(spark, sf001):
    assert_same(rollups.nightly_rollups_job(spark, sf001), duck(rollups.NIGHTLY_ROLLUPS_SQL, sf001))


def test_new_days_are_not_shuffled_by_mall(spark, sf0001, monkeypatch):
    shuffles = []

    def watched(rows, *args):
        shuffles.append(rows._jdf.queryExecution().executedPlan().toString())
        return current_orders(rows, *args)

    monkeypatch.setattr(rollups, "current_orders", watched)
    target, orders = run_folder(spark, "rollup-plan"), Tables(spark, sf0001).shop_orders
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # As if the tables were large.
    try:
        assert rollups.load_new_days(spark, orders, target, "2024-12-01") > 0
        assert rollups.load_new_days(spark, orders, target, "2025-01-01") > 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    plans = [p for p in shuffles if "hashpartitioning(order_no" in p]
    assert len(plans) == 2 and not any("hashpartitioning(mid" in p for p in plans)

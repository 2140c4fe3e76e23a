"""The nightly batch stores every job's rows, carries on after a failure and can be rerun."""

import datetime as dt
import os

from pyspark import StorageLevel

from mallpulse.operators import affinity as baskets
from mallpulse.operators import customers, rollups, sales
from mallpulse.operators.orders import as_dealt, dealt_by_order
from mallpulse.plans import affinity, nightly, scorecard
from mallpulse.session import run_folder
from mallpulse.sources.tables import SCHEMAS, Tables


def test_nightly_batch(spark, sf0001):
    target = run_folder(spark, "nightly")
    report = [nightly.nightly_batch_job(spark, sf0001, target).orderBy("step_no").collect() for _ in range(2)]
    assert report[0] == report[1]
    assert [r.job for r in report[0] if r.status == "aborting"] == ["shop_join"]
    rows = {r.job: r.rows for r in report[0]}
    assert rows["shop_join"] is None
    assert rows["shop_affinity"] == affinity.rule_kulc_ir(spark, sf0001).count()
    assert rows["shop_scorecard"] == scorecard.shop_scorecard(spark, sf0001).count()
    audit = [spark.read.parquet(f"{target}/identifier_audit/{t}").count() for t in ("by_system", "across_systems")]
    assert rows["identifier_audit"] == sum(audit)


def test_a_failing_job_stops_no_other(spark, sf0001):
    def broken(spark, base_dir, as_of):
        return spark.range(3).selectExpr("raise_error('broken') AS id")

    def fine(spark, base_dir, as_of):
        return spark.range(3)
    target = run_folder(spark, "nightly-broken")
    report = nightly.nightly_batch_job(spark, sf0001, target, schedule=("a", "b", "c"), jobs={"a": {"t": broken}, "c": {"t": fine, "u": fine}})
    assert sorted(map(tuple, report.collect())) == [(1, "a", "aborting", None), (2, "b", "aborting", None), (3, "c", "successful", 6)]
    assert sorted(os.listdir(f"{target}/c")) == ["t", "u"]


def test_a_table_can_be_computed_from_the_one_stored_before_it(spark, sf0001):
    reads = []

    def first(spark, base_dir, as_of):
        reads.append(base_dir)
        return spark.range(5)
    tables = {"a": first, "b": nightly.FromStored("a", lambda stored: stored.where("id > 2"))}
    assert nightly.run_step(spark, sf0001, run_folder(spark, "nightly-stored"), nightly.AS_OF, tables) == 7
    assert reads == [sf0001]
    assert nightly.JOBS["identifier_audit"]["across_systems"].table == "by_system"


def test_jobs_share_one_shuffle_of_the_orders(spark, sf0001):
    seen = []

    def orders(spark, base_dir, as_of):
        rolled = rollups.order_rollup_by_shop(Tables(spark, base_dir).shop_orders)
        seen.append(rolled._jdf.queryExecution().executedPlan().toString())
        return rolled
    nightly.nightly_batch_job(spark, sf0001, run_folder(spark, "nightly-shared"), schedule=("a", "b"), jobs={x: {"t": orders} for x in "ab"})
    assert len(seen) == 2
    for plan in seen:
        above = plan.split("InMemoryRelation")[0]
        assert "InMemoryTableScan" in above and "hashpartitioning(order_no" not in above
    assert not dealt_by_order(Tables(spark, sf0001).shop_orders).storageLevel.useDisk


def test_orders_dealt_once_give_the_same_rows(spark):
    day = dt.datetime(2024, 5, 1)
    # Made up for the test: repeated rows, changed orders, and NULL customers, amounts, categories and change times.
    rows = [{"order_no": i // 2, "mid": 2 + i % 4 // 2, "sid": i // 2 % 5, "gid": None if i % 14 < 2 else i // 2 % 9, "trade_date": (day + dt.timedelta(i // 2 % 40)).date(),
             "order_hour": i % 24, "status": 2, "order_type": 1, "biz_type": i // 2 % 3, "pay_amount": None if i % 5 == 0 else i, "prm_category_1": None if i % 6 < 2 else 1 + i % 4,
             "mtime": None if i % 4 == 0 else day + dt.timedelta(i)} for i in range(400)]
    schema = SCHEMAS["shop_orders"]
    feed = spark.createDataFrame([[r.get(c) for c in schema.names] for r in [*rows, *rows[:50]]], schema.simpleString().replace("decimal(12,2)", "bigint").replace("decimal(38,0)", "bigint"))
    feed = feed.select([feed[f.name].cast(f.dataType) for f in schema])
    queries = (rollups.order_rollup_by_shop, lambda o: sales.shop_hourly_visits(o, None, "2024-05-20"), lambda o: baskets.basket_orders(o, "2024-06-01"),
               lambda o: customers.paid_visits(o, "2024-06-01", 12, "sid"))

    def found():
        return [sorted(map(str, query(feed).collect())) for query in queries]
    before = found()
    dealt = dealt_by_order(feed).persist(StorageLevel.DISK_ONLY)
    dealt.count()
    assert as_dealt(feed).storageLevel.useDisk
    assert found() == before and all(before)
    dealt.unpersist()


def test_a_missing_feed_stops_only_the_jobs_that_read_it(spark):
    jobs = {"a": {"t": lambda spark, base_dir, as_of: Tables(spark, base_dir).shop_orders}, "b": {"t": lambda spark, base_dir, as_of: spark.range(2)}}
    empty = run_folder(spark, "no-tables")
    report = nightly.nightly_batch_job(spark, empty, run_folder(spark, "nightly-missing"), schedule=("a", "b"), jobs=jobs)
    assert sorted(map(tuple, report.collect())) == [(1, "a", "aborting", None), (2, "b", "successful", 2)]

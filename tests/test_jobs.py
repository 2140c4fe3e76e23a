import datetime as dt

from compare import assert_same, duck
from pyspark.sql import functions as F

from mallpulse.operators.orders import current_orders
from mallpulse.plans import jobs, sync


def test_backfill_and_slices(spark, sf001):
    assert_same(jobs.history_backfill_job(spark, sf001), duck(jobs.HISTORY_BACKFILL_SQL, sf001))
    many = jobs.history_backfill_job(spark, sf001, slice_rows=1000)
    total = spark.read.parquet(f"{sf001}/shop_orders.parquet").count()
    assert many.agg(F.sum("rows_loaded")).first()[0] == total and many.count() > 5
    b = sync.slice_bounds(10_000_000, dt.date(2022, 1, 1), dt.date(2022, 4, 11))
    assert [x[0].isoformat()[5:] for x in b] + [b[-1][1].isoformat()[5:]] == [
        "01-01", "01-22", "02-12", "03-05", "03-26", "04-12"]


def test_freshness_purge_export(spark, sf001):
    assert_same(jobs.freshness_check_job(spark, sf001), duck(jobs.FRESHNESS_CHECK_SQL, sf001))
    assert_same(jobs.history_purge_job(spark, sf001), duck(jobs.HISTORY_PURGE_SQL, sf001))
    assert_same(jobs.csv_export_job(spark, sf001), duck(jobs.CSV_EXPORT_SQL, sf001))


def test_upsert_conform_profile(spark, sf001):
    assert_same(jobs.order_upsert_job(spark, sf001), duck(jobs.ORDER_UPSERT_SQL, sf001))
    flat = jobs.conform_table_job(spark, sf001)
    raw = spark.read.parquet(f"{sf001}/shop_contracts.parquet")
    assert flat.count() == raw.count() and dict(flat.dtypes)["fees"] == "string"
    sample = [r.fees for r in flat.where(F.col("fees").isNotNull()).limit(20).collect()]
    assert all(s.startswith("[") for s in sample)
    assert_same(jobs.null_profile(spark, sf001), duck(jobs.NULL_PROFILE_SQL, sf001))


def test_text_and_epoch(spark, sf001):
    assert_same(jobs.clean_text(spark, sf001), duck(jobs.CLEAN_TEXT_SQL, sf001))
    got = jobs.epoch_convert(spark, sf001)
    want = duck(jobs.EPOCH_CONVERT_SQL, sf001)
    assert_same(got.select("ctime", "epoch"), want.rename(columns={"epoch_raw": "epoch"}))
    assert got.where(F.col("back") != F.date_trunc("second", "ctime").cast("timestamp_ntz")).count() == 0


def test_mapping_check():
    sync.check_mapping(["t.pay_id", "mid AS MID"], ["PAY_ID", "mid"], None, None, "truncate")
    for args in ((["a"], ["a", "b"], None, None, "append"), (["a"], ["b"], None, None, "append"),
                 (["a"], ["a"], None, None, "delete"), (["a"], ["a"], "x > 1", None, "append")):
        try:
            sync.check_mapping(*args)
        except sync.MappingError:
            continue
        raise AssertionError(f"accepted {args}")


def test_sql_scalar_functions(spark, sf001):
    assert_same(jobs.sql_scalar_functions(spark, sf001), duck(jobs.CLEAN_TEXT_SQL, sf001))
    row = spark.sql("SELECT unique_tokens(' b, a ,b,,a') AS t").first()
    assert row.t == ",a,b"


def test_conform_rules(spark):
    df = spark.createDataFrame([(1, None, [1, 2], bytearray(b"x")), (2, "b", [], None)],
                               "id int, name string, tags array<int>, blob binary")
    flat = sync.conform(df, ["id", "name"], defaults={"name": "?"})
    assert flat.columns == ["id", "name", "tags"]
    assert sorted((r.id, r.name, r.tags) for r in flat.collect()) == [(1, "?", "[1,2]"), (2, "b", "[]")]
    try:
        sync.conform(df, ["name"])
    except ValueError:
        return
    raise AssertionError("NULL in a NOT NULL column was accepted")


def test_upsert_deals_out_orders_by_an_explicit_count(spark, sf0001, monkeypatch):
    plans = []

    def watched(rows, *args):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return current_orders(rows, *args)

    monkeypatch.setattr(sync, "current_orders", watched)
    jobs.order_upsert_job(spark, sf0001)
    assert len(plans) == 3 and all("REPARTITION_BY_NUM" in p for p in plans)

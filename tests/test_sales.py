from compare import assert_same, duck

from mallpulse.operators.sales import shop_sales_trend
from mallpulse.plans import sales
from mallpulse.session import run_folder
from mallpulse.sources.tables import Tables


def test_shop_daily_stats_matches_sql(spark, sf001):
    assert_same(sales.shop_daily_stats(spark, sf001), duck(sales.SHOP_DAILY_STATS_SQL, sf001))


def test_shop_hourly_visits_matches_sql(spark, sf001):
    assert_same(sales.shop_hourly_visits(spark, sf001), duck(sales.SHOP_HOURLY_VISITS_SQL, sf001))


def test_daily_sales_job_rerun_is_stable(spark, sf001):
    target = run_folder(spark, "daily_sales_rerun")
    sales.shop_daily_sales_job(spark, sf001, target)
    got = sales.shop_daily_sales_job(spark, sf001, target)
    assert_same(got, duck(sales.SHOP_DAILY_STATS_SQL, sf001))
    assert [f.dataType.simpleString() for f in got.schema.fields][:3] == ["date", "bigint", "bigint"]


def test_hourly_visits_job_rerun_is_stable(spark, sf001):
    target = run_folder(spark, "hourly_visits_rerun")
    want = duck(sales.SHOP_HOURLY_VISITS_SQL, sf001)
    assert_same(sales.shop_hourly_visits_job(spark, sf001, target), want)
    assert_same(sales.shop_hourly_visits_job(spark, sf001, target), want)


def test_sales_trend(spark, sf001):
    stored = sales.shop_sales_trend_job(spark, sf001)
    assert_same(stored, duck(sales.SHOP_SALES_TREND_SQL, sf001))
    by_grain = stored.groupBy("mid", "sid").pivot("period", ["week", "month"]).sum("sales_amount")
    assert by_grain.where("week <> month").count() == 0


def test_sales_trend_deals_out_orders_by_an_explicit_count(spark, sf001):
    trend = shop_sales_trend(Tables(spark, sf001).shop_orders)
    assert trend._jdf.queryExecution().executedPlan().toString().count("REPARTITION_BY_NUM") == 2

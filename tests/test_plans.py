"""Plan properties: filters reach the scan, no Cartesian products, Python only where pages are split."""

import contextlib
import io

import pytest

from mallpulse.plans import affinity, audit, hierarchy, outreach, rollups, sales, scorecard


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_date_range_is_pushed_to_scan(spark, sf001):
    plan = plan_of(sales.shop_daily_stats(spark, sf001, beg="2024-01-01", end="2024-01-31"))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters") and "trade_date" in line]
    assert pushed and "GreaterThanOrEqual(trade_date,2024-01-01)" in pushed[0]
    assert "LessThanOrEqual(trade_date,2024-01-31)" in pushed[0]


def test_columns_are_pruned(spark, sf001):
    plan = plan_of(sales.shop_hourly_visits(spark, sf001))
    schema = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "order_hour" in line]
    assert schema and "origin_amount" not in schema[0]


QUERIES = [sales.shop_daily_stats, scorecard.shop_value_metrics, affinity.rule_kulc_ir, audit.identifier_across_systems,
           rollups.payment_mix_report, outreach.outreach_eligibility, outreach.invite_funnel_by_id,
           hierarchy.department_users]


@pytest.mark.parametrize("fn", QUERIES, ids=[f.__name__ for f in QUERIES])
def test_no_cartesian_and_no_python(spark, sf001, fn):
    plan = plan_of(fn(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "MapInArrow" not in plan


FEED_QUERIES = [sales.shop_daily_stats, sales.shop_hourly_visits, scorecard.shop_value_metrics,
                scorecard.shop_scorecard, scorecard.approx_quantile_score, affinity.rule_kulc_ir,
                affinity.affinity_edges, audit.identifier_across_systems, audit.audit_phones,
                rollups.order_rollup_by_shop, rollups.daily_sales_report, rollups.payment_mix_report,
                rollups.member_spend_report, rollups.reconcile_rollup, outreach.outreach_candidates,
                outreach.outreach_eligibility]


@pytest.mark.parametrize("fn", FEED_QUERIES, ids=[f.__name__ for f in FEED_QUERIES])
def test_order_feed_is_read_once(spark, sf001, fn):
    plan = fn(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("shop_orders.parquet") <= 1

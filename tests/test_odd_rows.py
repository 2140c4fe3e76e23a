"""The same queries over a small copy of the tables with NULLs, repeated rows and repeated keys."""

import pytest
from compare import assert_same, duck

from mallpulse.plans import affinity, audit, hierarchy, outreach, rollups, sales, scorecard

CASES = [
    (sales.shop_daily_stats, sales.SHOP_DAILY_STATS_SQL),
    (sales.shop_hourly_visits, sales.SHOP_HOURLY_VISITS_SQL),
    (scorecard.shop_contract_profile, scorecard.SHOP_CONTRACT_PROFILE_SQL),
    (scorecard.shop_tier_spend, scorecard.SHOP_TIER_SPEND_SQL),
    (rollups.order_rollup_by_customer, rollups.ORDER_ROLLUP_BY_CUSTOMER_SQL),
    (rollups.member_spend_report, rollups.MEMBER_SPEND_REPORT_SQL),
    (outreach.outreach_eligibility, outreach.OUTREACH_ELIGIBILITY_SQL),
    (outreach.agent_capacity, outreach.AGENT_CAPACITY_SQL),
    (outreach.invite_funnel_by_nickname, outreach.INVITE_FUNNEL_BY_NICKNAME_SQL),
    (outreach.outreach_candidates, outreach.OUTREACH_CANDIDATES_SQL),
    (scorecard.shop_value_metrics, scorecard.SHOP_VALUE_METRICS_SQL),
    (affinity.rule_kulc_ir, affinity.RULE_KULC_IR_SQL),
    (rollups.payment_mix_report, rollups.PAYMENT_MIX_REPORT_SQL),
    (rollups.reconcile_rollup, rollups.RECONCILE_ROLLUP_SQL),
    (hierarchy.department_tree, hierarchy.DEPARTMENT_TREE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, odd_dir, fn, sql):
    assert_same(fn(spark, odd_dir), duck(sql, odd_dir))


def test_odd_audit(spark, odd_dir):
    assert_same(audit.identifier_across_systems(spark, odd_dir), duck(audit.IDENTIFIER_ACROSS_SYSTEMS_SQL, odd_dir),
                ignore=("ctime",))

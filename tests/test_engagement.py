"""Effect of outreach and tags of contacts against reference SQL and worked examples."""

import datetime as dt

import pytest
from compare import assert_same, duck

from mallpulse.operators import engagement as operators
from mallpulse.plans import engagement as plans


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_outreach_effect(spark, folder, request):
    folder = request.getfixturevalue(folder)
    assert_same(plans.outreach_effect_job(spark, folder), duck(plans.OUTREACH_EFFECT_SQL, folder))


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_contact_tags(spark, folder, request):
    folder = request.getfixturevalue(folder)
    assert_same(plans.contact_tagging_job(spark, folder), duck(plans.CONTACT_TAGS_SQL, folder))


def at(day):
    return dt.datetime.fromisoformat(day)


def test_only_the_first_invitation_counts(spark):
    # Orders and invitations made up for the test.
    orders = spark.createDataFrame(
        [(1, 2, 7, 2, 5, at("2024-03-01"), None), (2, 2, 7, 2, None, at("2024-03-31"), None), (3, 2, 7, 2, 9, at("2024-03-30"), None),
         (4, 2, 7, 2, 4, at("2024-04-30"), None), (5, 2, 7, 1, 8, at("2024-04-01"), None), (6, 3, 7, 2, 8, at("2024-04-01"), None)],
        "order_no long, mid long, gid long, status int, pay_amount int, ctime timestamp_ntz, mtime timestamp_ntz")
    orders = orders.withColumn("pay_amount", orders.pay_amount.cast("decimal(12,2)"))
    invites = spark.createDataFrame(
        [(1, 2, 7, "late", 9, 1, at("2024-04-02")), (2, 2, 7, "first", 3, 1, at("2024-03-31")), (3, 2, 7, "tied", 3, 1, at("2024-03-31")),
         (4, 2, 7, "failed", 3, 0, at("2024-03-01")), (5, 2, 8, "first", 3, 1, at("2024-03-31")), (6, 2, 9, "first", 3, 1, at("2024-12-30"))],
        "log_id long, mid long, gid long, aid string, order_no long, status int, ctime timestamp_ntz")
    got = operators.outreach_effect(orders, invites, "2025-01-01").collect()
    assert [tuple(r) for r in got] == [(2, "first", 2, 1, 1, 5, 0)]
    assert operators.outreach_effect(orders, invites.limit(0), "2025-01-01").count() == 0

from compare import assert_same, duck

from mallpulse.operators import outreach as ops
from mallpulse.plans import outreach
from mallpulse.session import run_folder


def test_funnels(spark, sf001):
    assert_same(outreach.invite_funnel_by_id(spark, sf001), duck(outreach.INVITE_FUNNEL_BY_ID_SQL, sf001))
    assert_same(outreach.invite_funnel_by_nickname(spark, sf001), duck(outreach.INVITE_FUNNEL_BY_NICKNAME_SQL, sf001))


def test_eligibility(spark, sf001):
    got = outreach.outreach_eligibility(spark, sf001)
    assert_same(got, duck(outreach.OUTREACH_ELIGIBILITY_SQL, sf001))


def test_candidates_and_capacity(spark, sf001):
    assert_same(outreach.outreach_candidates(spark, sf001), duck(outreach.OUTREACH_CANDIDATES_SQL, sf001))
    assert_same(outreach.agent_capacity(spark, sf001), duck(outreach.AGENT_CAPACITY_SQL, sf001))


def test_outcome_job(spark, sf001):
    folder = run_folder(spark, "outcomes_rerun")
    want = duck(outreach.OUTREACH_OUTCOME_SQL, sf001)
    assert_same(outreach.outreach_outcome_job(spark, sf001, folder=folder), want)
    assert_same(outreach.outreach_outcome_job(spark, sf001, folder=folder), want)


def test_cooldown_direction(spark):
    cand = spark.createDataFrame([(3, 10, 1, "13000000001"), (3, 10, 2, "13000000001"), (3, 10, 9, "13000000001")],
                                 "mid bigint, sid bigint, gid bigint, aid string")
    staff = spark.createDataFrame([("u1", "13000000001")], "userid string, mobile string")
    members = spark.createDataFrame([(3, 1, "x1", 0, "2024-01-01 00:00:00", 1), (3, 2, "x2", 0, "2024-01-01 00:00:00", 2)],
                                    "mid bigint, gid bigint, union_id string, worker int, ctime string, member_id bigint"
                                    ).selectExpr("mid", "gid", "union_id", "worker", "cast(ctime as timestamp_ntz) ctime",
                                                 "member_id")
    contacts = spark.createDataFrame([], "mid bigint, userid string, unionid string, chat_id string, chat_owner string")
    log = spark.createDataFrame([(3, 10, 1, "13000000001", 1, "2024-12-30 10:00:00"),
                                 (3, 10, 2, "13000000001", 1, "2024-12-22 10:00:00")],
                                "mid bigint, sid bigint, gid bigint, aid string, status int, ctime string"
                                ).selectExpr("*", "cast(ctime as timestamp_ntz) as ts").drop("ctime").withColumnRenamed(
                                    "ts", "ctime")
    codes = {r.gid: r.code for r in ops.outreach_eligibility(cand, staff, members, contacts, log, "2025-01-01").collect()}
    assert codes == {1: -4, 2: 0, 9: 0}
    inv = ops.outreach_eligibility(cand, staff, members, contacts, log, "2025-01-01", ops.Limits(inverted_cooldown=True))
    assert {r.gid: r.code for r in inv.collect()} == {1: 0, 2: -4, 9: 0}

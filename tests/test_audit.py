import pytest
from compare import assert_same, duck

from mallpulse.operators import audit
from mallpulse.plans import audit as plans


@pytest.mark.parametrize("kind", list(audit.SPECS))
def test_collectors_match_sql(spark, sf001, kind):
    got = getattr(plans, f"audit_{kind}")(spark, sf001)
    assert_same(got, duck(plans.OCCURRENCES_SQL[kind], sf001), ignore=("ctime",))


def test_by_and_across_systems(spark, sf001):
    assert_same(plans.identifier_by_system(spark, sf001), duck(plans.IDENTIFIER_BY_SYSTEM_SQL, sf001),
                ignore=("ctime",))
    assert_same(plans.identifier_across_systems(spark, sf001), duck(plans.IDENTIFIER_ACROSS_SYSTEMS_SQL, sf001),
                ignore=("ctime",))


def test_worked_example(spark):
    occ = spark.createDataFrame(
        [(1, "v", "A", "a.x"), (1, "v", "A", "a.x"), (1, "v", "A", "a.y"), (1, "v", "B", "b.z"), (1, "v", "B", "b.z")],
        audit.OCCURRENCE_SCHEMA)
    by = audit.identifier_by_system(occ)
    assert sorted((r.system_type, r.fields) for r in by.collect()) == [("A", 3), ("B", 2)]
    row = audit.identifier_across_systems(by).first()
    assert (row.systems, row.system_type, row.fields, row.field_name) == (2, "AB", 5, "a.x,a.y,b.z")


def test_name_filters(spark):
    # Made-up names for the test.
    df = spark.createDataFrame([("Bob",), ("bobby",), ("　张三\t",), ("ab",), (None,)], "name string")
    spec = audit.AuditSpec(1, (("A", "t", "name"),), "Z", 3, length_in_bytes=True)
    got = sorted(r.field_value for r in audit.collect_identifiers(spec, lambda _: df).collect())
    assert got == ["bobby", "张三"]

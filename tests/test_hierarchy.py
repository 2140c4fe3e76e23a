from compare import assert_same, duck

from mallpulse.operators import hierarchy
from mallpulse.plans import hierarchy as plans
from mallpulse.session import run_folder


def test_tree_queries(spark, sf001):
    assert_same(plans.department_tree(spark, sf001), duck(plans.DEPARTMENT_TREE_SQL, sf001))
    assert_same(plans.mall_departments(spark, sf001), duck(plans.MALL_DEPARTMENTS_SQL, sf001))
    assert_same(plans.department_users(spark, sf001), duck(plans.DEPARTMENT_USERS_SQL, sf001))
    target = run_folder(spark, "directory_rerun")
    want = duck(plans.DEPARTMENT_DIRECTORY_SQL, sf001)
    assert_same(plans.department_directory_job(spark, sf001, target), want)
    assert_same(plans.department_directory_job(spark, sf001, target), want)


def test_table_function(spark, sf001):
    assert_same(plans.sql_table_functions(spark, sf001), duck(plans.DEPARTMENT_TREE_SQL, sf001))
    assert plans.sql_table_functions(spark, sf001, roots=[]).count() == 0


def test_chain_and_cycle(spark):
    deps = spark.createDataFrame([(1, "a", None), (2, "b", 1), (3, "c", 2), (4, "x", 5), (5, "y", 4)],
                                 "id bigint, name string, parentid bigint")
    rows = {tuple(r.path): r for r in hierarchy.department_tree(deps, [1, 2]).collect()}
    assert len(rows) == 5
    c = rows[(1, 2, 3)]
    assert c.name == "a/b/c" and c.depth == 3 and c.tree_name == " " * 10 + "c"
    cyc = hierarchy.department_tree(deps, [4]).collect()
    assert sorted(tuple(r.path) for r in cyc) == [(4,), (4, 5)]

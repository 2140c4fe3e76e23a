"""Department tree queries and the department directory job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mallpulse.operators import hierarchy
from mallpulse.plans.storage import staged_overwrite
from mallpulse.session import run_folder
from mallpulse.sources.tables import Tables

ROOTS = [1, 2]

def _tree_sql(seeds: str, select: str) -> str:
    return f"""
WITH RECURSIVE seeds AS ({seeds}),
tree(seed, mid, id, name, tree_name, parentid, path, depth) AS (
  SELECT s.seed, s.mid, d.id, d.name[1:255], d.name[1:255], d.parentid, [d.id], 1
  FROM seeds s JOIN departments d ON d.id = s.id
  UNION ALL
  SELECT t.seed, t.mid, d.id, (t.name || '/' || d.name)[1:255], (repeat(' ', 5 * t.depth) || d.name)[1:255],
         d.parentid, list_append(t.path, d.id), t.depth + 1
  FROM tree t JOIN departments d ON d.parentid = t.id WHERE NOT list_contains(t.path, d.id))
{select}"""


_TREE_COLS = "SELECT id, name, tree_name, parentid, path, depth::INT AS depth FROM tree"
_MALL_COLS = "SELECT mid, id, name, tree_name, parentid, path, depth::INT AS depth FROM tree"
DEPARTMENT_TREE_SQL = _tree_sql("SELECT id AS seed, NULL::BIGINT AS mid, id FROM departments WHERE id IN (1, 2)",
                                _TREE_COLS)
MALL_DEPARTMENTS_SQL = _tree_sql("SELECT id AS seed, mid, id FROM departments WHERE mid = 2", _MALL_COLS)
DEPARTMENT_DIRECTORY_SQL = _tree_sql("SELECT id AS seed, mid, id FROM departments WHERE mid IS NOT NULL", _MALL_COLS)
DEPARTMENT_USERS_SQL = _tree_sql(
    "SELECT id AS seed, NULL::BIGINT AS mid, id FROM departments WHERE id IN (1, 2)",
    """SELECT t.id AS dept_id, t.name AS dept_fullname, d.name AS dept_name, s.userid, s.name, s.mobile,
       s.position, s.gender, s.email FROM tree t JOIN departments d ON d.id = t.id
       JOIN staff s ON s.main_department = t.id""")


def department_tree(spark: SparkSession, base_dir: str, roots=ROOTS) -> DataFrame:
    return hierarchy.department_tree(Tables(spark, base_dir).departments, roots)


def department_users(spark: SparkSession, base_dir: str, roots=ROOTS) -> DataFrame:
    t = Tables(spark, base_dir)
    deps = t.departments
    return hierarchy.department_users(hierarchy.department_tree(deps, roots), deps, t.staff)


def mall_departments(spark: SparkSession, base_dir: str, mid: int = 2) -> DataFrame:
    return hierarchy.seeded_departments(Tables(spark, base_dir).departments, mid)


def sql_table_functions(spark: SparkSession, base_dir: str, roots=ROOTS) -> DataFrame:
    """The tree of ``roots`` through the registered SQL table function, called in a FROM clause."""
    fn = hierarchy.register_tree_function(spark, Tables(spark, base_dir).departments)
    listed = ", ".join(f"{int(r)}L" for r in roots)
    return spark.sql(f"SELECT * FROM {fn}(array({listed}))" if roots
                     else f"SELECT * FROM {fn}(CAST(array() AS ARRAY<BIGINT>))")


def department_directory_job(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Store every mall's department subtrees; a rerun replaces the table whole."""
    target = target or run_folder(spark, "department_directory")
    tree = hierarchy.seeded_departments(Tables(spark, base_dir).departments)
    staged_overwrite(spark, tree, target)
    return spark.read.schema(tree.schema).parquet(target)

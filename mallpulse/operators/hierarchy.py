"""Department trees by recursive SQL.

Descendants of seed departments are found with ``WITH RECURSIVE``: each step
is one join of the frontier with the department table on ``parentid``. A node
already on the path is not added again, so a cycle in the data ends the walk.
The same body is offered as a SQL table function taking a list of root ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NAME_LIMIT = 255
INDENT = 5
#: Levels after which a walk counts as runaway; cycles end on their own.
MAX_DEPTH = 10_000


def _recursive_sql(departments: str, seeds: str) -> str:
    """Tree rows reachable from ``seeds`` (a query giving seed, mid, id)."""
    return f"""
    WITH RECURSIVE tree(seed, mid, id, name, tree_name, parentid, path, depth) MAX RECURSION LEVEL {MAX_DEPTH} AS (
      SELECT s.seed, s.mid, d.id, substring(d.name, 1, {NAME_LIMIT}), substring(d.name, 1, {NAME_LIMIT}),
             d.parentid, array(d.id), 1
      FROM ({seeds}) s JOIN {departments} d ON d.id = s.id
      UNION ALL
      SELECT t.seed, t.mid, d.id,
             substring(concat(t.name, '/', d.name), 1, {NAME_LIMIT}),
             substring(concat(repeat(' ', {INDENT} * t.depth), d.name), 1, {NAME_LIMIT}),
             d.parentid, concat(t.path, array(d.id)), t.depth + 1
      FROM tree t JOIN {departments} d ON d.parentid = t.id
      WHERE NOT array_contains(t.path, d.id)
    )
    SELECT seed, mid, id, name, tree_name, parentid, path, depth FROM tree
    """


def _view(df: DataFrame, prefix: str) -> str:
    name = f"{prefix}_{uuid.uuid4().hex[:10]}"
    df.createOrReplaceTempView(name)
    return name


def department_tree(departments: DataFrame, roots: list[int]) -> DataFrame:
    """Descendants of ``roots`` with full name, indented name, id path and depth; once per root."""
    spark = departments.sparkSession
    dep = _view(departments.select("id", "name", "parentid"), "departments")
    seeds = spark.createDataFrame([(int(r),) for r in roots], "id bigint").select(
        F.col("id").alias("seed"), F.lit(None).cast("bigint").alias("mid"), "id")
    tree = spark.sql(_recursive_sql(dep, f"SELECT * FROM {_view(seeds, 'roots')}"))
    return tree.select("id", "name", "tree_name", "parentid", "path", "depth")


def seeded_departments(departments: DataFrame, mid: int | None = None) -> DataFrame:
    """Subtrees under each mall's root departments (rows with ``mid`` set), carrying ``mid``."""
    spark = departments.sparkSession
    dep = _view(departments.select("id", "name", "parentid"), "departments")
    seeds = departments.where(F.col("mid").isNotNull())
    if mid is not None:
        seeds = seeds.where(F.col("mid") == mid)
    seeds = seeds.select(F.col("id").alias("seed"), "mid", "id")
    tree = spark.sql(_recursive_sql(dep, f"SELECT * FROM {_view(seeds, 'seeds')}"))
    return tree.select("mid", "id", "name", "tree_name", "parentid", "path", "depth")


def department_users(tree: DataFrame, departments: DataFrame, staff: DataFrame) -> DataFrame:
    """Staff whose main department is a tree node; a node reached twice lists its staff twice."""
    own = departments.select(F.col("id").alias("dept_id"), F.col("name").alias("dept_name"))
    nodes = tree.select(F.col("id").alias("dept_id"), F.col("name").alias("dept_fullname"))
    people = staff.withColumnRenamed("main_department", "dept_id")
    return nodes.join(own, "dept_id").join(people, "dept_id").select(
        "dept_id", "dept_fullname", "dept_name", "userid", "name", "mobile", "position", "gender", "email")


def register_tree_function(spark: SparkSession, departments: DataFrame, name: str = "department_tree") -> str:
    """Register ``name(roots ARRAY<BIGINT>)`` as a SQL table function over ``departments``."""
    dep = _view(departments.select("id", "name", "parentid"), "departments")
    body = _recursive_sql(dep, f"SELECT id AS seed, CAST(NULL AS BIGINT) AS mid, id FROM {dep} "
                               "WHERE array_contains(roots, id)")
    spark.sql(f"""
      CREATE OR REPLACE TEMPORARY FUNCTION {name}(roots ARRAY<BIGINT>)
      RETURNS TABLE (id BIGINT, name STRING, tree_name STRING, parentid BIGINT, path ARRAY<BIGINT>, depth INT)
      RETURN SELECT id, name, tree_name, parentid, path, depth FROM ({body})
    """)
    return name

"""Deduplication, numbering and ranking of staff rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ...operators.dedup import nth_within_key, number_within_key
from ...operators.numbering import first_n, global_row_number, ranks_within
from ...operators.ordering import asc, desc
from .tables import DEDUP_STAFF_SQL, clean_staff, dedup_order, staff


def dedup_staff_lowest_commission(spark: SparkSession, base: str) -> DataFrame:
    return clean_staff(spark, base)


def find_duplicate_employees(spark: SparkSession, base: str) -> DataFrame:
    s = staff(spark, base)
    return nth_within_key(s, ["employee_id"], dedup_order(s), 2).select(
        "employee_id", "hire_date", "commission_pct", "department_id")


def employee_row_keys(spark: SparkSession, base: str) -> DataFrame:
    s = staff(spark, base)
    n = number_within_key(s, ["employee_id"], dedup_order(s), "_n")
    return n.select(F.concat_ws(".", F.col("employee_id").cast("string"), F.col("_n").cast("string")).alias("row_key"),
                    "employee_id", "hire_date", "commission_pct")


def hire_order_numbering(spark: SparkSession, base: str) -> DataFrame:
    """Row numbers 1..N by hire date across the whole table, without a single-task window."""
    s = staff(spark, base)
    spec = [asc("hire_date"), asc("employee_id")] + dedup_order(s)
    return global_row_number(s, spec, "row_num").select("row_num", "employee_id", "hire_date", "last_name")


def lowest_earners(s: DataFrame) -> DataFrame:
    """Rows at their department's lowest salary (all rows when a department has no salary).

    The minimum is an aggregate joined back with null-safe equality, which combines
    map-side and so does not sort a large department in one task.
    """
    lows = s.groupBy("department_id").agg(F.min("salary").alias("_low"))
    joined = s.join(lows, s["department_id"].eqNullSafe(lows["department_id"])).drop(lows["department_id"])
    return joined.where(F.col("salary").eqNullSafe(F.col("_low"))).select(
        "department_id", "employee_id", "last_name", "salary")


def lowest_earners_per_department(spark: SparkSession, base: str) -> DataFrame:
    return lowest_earners(clean_staff(spark, base))


def salary_rank_variants(spark: SparkSession, base: str) -> DataFrame:
    """Row number, rank and dense rank of salaries in each department, highest (and unknown ones) first."""
    rows = clean_staff(spark, base).select("employee_id", "department_id", "salary")
    return ranks_within(rows, "department_id", desc("salary", "first"), [asc("employee_id")])


LISTING_ORDER = [asc("department_id", "last"), desc("salary", "first"), asc("last_name"), asc("employee_id")]


def staff_sorted_listing(spark: SparkSession, base: str) -> DataFrame:
    return global_row_number(clean_staff(spark, base), LISTING_ORDER, "list_position").select(
        "list_position", "employee_id", "department_id", "salary", "last_name")


def earliest_hires(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    return first_n(clean_staff(spark, base), [asc("hire_date"), asc("employee_id")], n).select(
        F.col("list_position").cast("int"), "employee_id", "hire_date", "last_name")


_STAFF_ORDER = """commission_pct ASC NULLS LAST, hire_date ASC NULLS LAST, first_name NULLS LAST, last_name NULLS LAST,
  email NULLS LAST, phone_number NULLS LAST, job_id NULLS LAST, salary NULLS LAST, manager_id NULLS LAST,
  department_id NULLS LAST, prev_department_id NULLS LAST"""

FIND_DUPLICATES_SQL = f"""
SELECT employee_id, hire_date, commission_pct, department_id FROM (
  SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY {_STAFF_ORDER}) rn FROM staff) WHERE rn = 2
"""

ROW_KEYS_SQL = f"""
SELECT CAST(employee_id AS VARCHAR) || '.' || CAST(rn AS VARCHAR) AS row_key, employee_id, hire_date, commission_pct FROM (
  SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY {_STAFF_ORDER}) rn FROM staff)
"""

HIRE_ORDER_SQL = f"""
SELECT row_number() OVER (ORDER BY hire_date, employee_id, {_STAFF_ORDER}) AS row_num, employee_id, hire_date, last_name
FROM staff
"""

LOWEST_EARNERS_SQL = f"""
SELECT department_id, employee_id, last_name, salary FROM (
  SELECT *, rank() OVER (PARTITION BY department_id ORDER BY salary ASC NULLS LAST) rk FROM ({DEDUP_STAFF_SQL}))
WHERE rk = 1
"""

RANK_VARIANTS_SQL = f"""
SELECT employee_id, department_id, salary,
  CAST(row_number() OVER (PARTITION BY department_id ORDER BY salary DESC NULLS FIRST, employee_id) AS INTEGER) row_num,
  CAST(rank() OVER (PARTITION BY department_id ORDER BY salary DESC NULLS FIRST) AS INTEGER) rnk,
  CAST(dense_rank() OVER (PARTITION BY department_id ORDER BY salary DESC NULLS FIRST) AS INTEGER) dense_rnk
FROM ({DEDUP_STAFF_SQL})
"""

SORTED_LISTING_SQL = f"""
SELECT row_number() OVER (ORDER BY department_id ASC NULLS LAST, salary DESC NULLS FIRST, last_name,
  employee_id) AS list_position, employee_id, department_id, salary, last_name FROM ({DEDUP_STAFF_SQL})
"""

EARLIEST_HIRES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY hire_date, employee_id) AS INTEGER) AS list_position, employee_id, hire_date,
  last_name FROM ({DEDUP_STAFF_SQL}) ORDER BY hire_date, employee_id LIMIT 10
"""

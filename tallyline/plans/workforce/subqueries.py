"""Semi, anti and NOT IN matches, single-value lookups, set operations and row filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ...functions.numbers import rounded_mean
from ...operators.joins import not_in
from .tables import departments, job_history, staff


def staffed_departments(spark: SparkSession, base: str) -> DataFrame:
    d, s = departments(spark, base), staff(spark, base)
    return d.join(s.select("department_id"), "department_id", "left_semi").select("department_id", "department_name")


def employees_with_history(spark: SparkSession, base: str) -> DataFrame:
    s = staff(spark, base)
    return s.join(job_history(spark, base).select("employee_id"), "employee_id", "left_semi").select(
        "employee_id", "first_name", "last_name", "hire_date")


def staff_without_department_not_exists(spark: SparkSession, base: str) -> DataFrame:
    """NOT EXISTS: a null department equals nothing, so those rows are returned."""
    s, d = staff(spark, base), departments(spark, base).select(F.col("department_id").alias("_d"))
    return s.join(d, s["department_id"] == d["_d"], "left_anti").select("employee_id", "last_name", "department_id")


def staff_department_not_in_history(spark: SparkSession, base: str) -> DataFrame:
    return not_in(staff(spark, base), job_history(spark, base), "department_id", "department_id").select(
        "employee_id", "last_name", "department_id")


def same_job_as_employee(spark: SparkSession, base: str, employee: int = 100) -> DataFrame:
    """Rows with the job of ``employee``; several distinct jobs for that employee is an error."""
    s = staff(spark, base)
    job = s.where(F.col("employee_id") == F.lit(employee)).select("job_id").distinct().scalar()
    return s.where(F.col("job_id") == job).select("employee_id", "last_name", "job_id")


def salary_extremes(spark: SparkSession, base: str) -> DataFrame:
    """Rows at the maximum, the minimum and above the rounded average, one row per label that applies.

    The limits are scalar subqueries, which Spark merges into one aggregate.
    """
    s = staff(spark, base).where(F.col("salary").isNotNull())
    top, bottom, mean = (s.select(limit).scalar() for limit in (F.max("salary"), F.min("salary"), rounded_mean("salary")))
    salary = F.col("salary")
    labels = F.array(F.when(salary == top, "max"), F.when(salary == bottom, "min"), F.when(salary > mean, "above_avg"))
    return s.select(F.explode(F.array_compact(labels)).alias("which"), "employee_id", "last_name", "salary")


def _pairs(spark: SparkSession, base: str):
    return (staff(spark, base).select("employee_id", "job_id"), job_history(spark, base).select("employee_id", "job_id"))


def staff_history_job_union(spark: SparkSession, base: str, all: bool = False) -> DataFrame:
    a, b = _pairs(spark, base)
    both = a.union(b)
    return both if all else both.distinct()


def staff_history_job_except(spark: SparkSession, base: str, op: str = "except") -> DataFrame:
    a, b = _pairs(spark, base)
    if op == "except":
        return a.subtract(b)
    if op == "intersect":
        return a.intersect(b)
    raise ValueError("op must be 'except' or 'intersect'")


def staff_name_pattern(spark: SparkSession, base: str) -> DataFrame:
    s = staff(spark, base)
    return s.where(F.col("last_name").like("Ka%") & ~F.col("first_name").like("%a")).select(
        "employee_id", "first_name", "last_name")


def staff_nested_filter(spark: SparkSession, base: str) -> DataFrame:
    s = staff(spark, base)
    programmers = (F.col("job_id") == "DV_PROG") & (F.col("salary") <= 10000)
    sales = F.col("job_id").startswith("SL_") & (F.col("hire_date") > F.lit("2015-01-01").cast("date"))
    return s.where(programmers | sales).select("employee_id", "job_id", "salary", "hire_date")


def staff_hired_outside_range(spark: SparkSession, base: str) -> DataFrame:
    s = staff(spark, base)
    inside = F.col("hire_date").between(F.lit("2005-01-01").cast("date"), F.lit("2010-12-31").cast("date"))
    return s.where(~inside).select("employee_id", "hire_date")


def staff_in_listed_departments(spark: SparkSession, base: str, depts: tuple = (10, 20, 30),
                                min_salary: int = 3000) -> DataFrame:
    s = staff(spark, base)
    return s.where(F.col("department_id").isin(*depts) & F.col("commission_pct").isNull()
                   & (F.col("salary") >= min_salary)).select("employee_id", "department_id", "salary")


STAFFED_DEPARTMENTS_SQL = """
SELECT department_id, department_name FROM departments d
WHERE EXISTS (SELECT 1 FROM staff s WHERE s.department_id = d.department_id)
"""

EMPLOYEES_WITH_HISTORY_SQL = """
SELECT employee_id, first_name, last_name, hire_date FROM staff s
WHERE EXISTS (SELECT 1 FROM job_history h WHERE h.employee_id = s.employee_id)
"""

WITHOUT_DEPARTMENT_SQL = """
SELECT employee_id, last_name, department_id FROM staff s
WHERE NOT EXISTS (SELECT 1 FROM departments d WHERE d.department_id = s.department_id)
"""

NOT_IN_HISTORY_SQL = """
SELECT employee_id, last_name, department_id FROM staff
WHERE department_id NOT IN (SELECT department_id FROM job_history)
"""

SAME_JOB_SQL = """
SELECT employee_id, last_name, job_id FROM staff
WHERE job_id = (SELECT DISTINCT job_id FROM staff WHERE employee_id = 100)
"""

SALARY_EXTREMES_SQL = """
SELECT 'max' AS which, employee_id, last_name, salary FROM staff WHERE salary = (SELECT max(salary) FROM staff)
UNION ALL SELECT 'min', employee_id, last_name, salary FROM staff WHERE salary = (SELECT min(salary) FROM staff)
UNION ALL SELECT 'above_avg', employee_id, last_name, salary FROM staff
  WHERE salary > (SELECT round(avg(salary), 2) FROM staff)
"""

JOB_UNION_SQL = "SELECT employee_id, job_id FROM staff UNION SELECT employee_id, job_id FROM job_history"

JOB_EXCEPT_SQL = "SELECT employee_id, job_id FROM staff EXCEPT SELECT employee_id, job_id FROM job_history"

NAME_PATTERN_SQL = """
SELECT employee_id, first_name, last_name FROM staff WHERE last_name LIKE 'Ka%' AND first_name NOT LIKE '%a'
"""

NESTED_FILTER_SQL = """
SELECT employee_id, job_id, salary, hire_date FROM staff
WHERE (job_id = 'DV_PROG' AND salary <= 10000) OR (job_id LIKE 'SL\\_%' ESCAPE '\\' AND hire_date > DATE '2015-01-01')
"""

OUTSIDE_RANGE_SQL = """
SELECT employee_id, hire_date FROM staff WHERE NOT (hire_date BETWEEN DATE '2005-01-01' AND DATE '2010-12-31')
"""

LISTED_DEPARTMENTS_SQL = """
SELECT employee_id, department_id, salary FROM staff
WHERE department_id IN (10, 20, 30) AND commission_pct IS NULL AND salary >= 3000
"""

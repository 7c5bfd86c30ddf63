"""Matches between staff, departments, managers and locations.

No join here carries a broadcast hint: departments and locations grow with the
data, so the planner (and adaptive execution, from measured sizes) decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ...functions.numbers import rounded_mean
from .tables import departments, job_history, locations, staff

PAIR_COLUMNS = ["department_id", "department_name", "employee_id", "last_name"]


def directory(s: DataFrame, d: DataFrame, loc: DataFrame) -> DataFrame:
    e, dd, m, lo = s.alias("e"), d.alias("d"), s.alias("m"), loc.alias("l")
    return (
        e.join(dd, F.col("e.department_id") == F.col("d.department_id"), "left")
        .join(m, F.col("m.employee_id") == F.col("e.manager_id"), "left")
        .join(lo, F.col("l.location_id") == F.col("d.location_id"), "left")
        .select("e.employee_id", "e.first_name", "e.last_name", "e.job_id", "e.salary", "d.department_name",
                F.col("m.first_name").alias("manager_first_name"), F.col("m.last_name").alias("manager_last_name"),
                "l.city", "l.country_name")
    )


def employee_directory(spark: SparkSession, base: str) -> DataFrame:
    return directory(staff(spark, base), departments(spark, base), locations(spark, base))


def details(s: DataFrame, d: DataFrame, loc: DataFrame) -> DataFrame:
    e, dd, lo = s.alias("e"), d.alias("d"), loc.alias("l")
    return e.join(dd, F.col("e.department_id") == F.col("d.department_id")).join(
        lo, F.col("d.location_id") == F.col("l.location_id")
    ).select("e.employee_id", "e.job_id", "e.manager_id", "e.department_id", "d.location_id", "l.country_id",
             "e.first_name", "e.last_name", "e.salary", "e.commission_pct", "d.department_name", "l.city",
             "l.state_province", "l.country_name", "l.region_name")


def employee_details_view(spark: SparkSession, base: str, view: str = "employee_details") -> DataFrame:
    """Register the detail view (a temporary view is read-only) and return it."""
    details(staff(spark, base), departments(spark, base), locations(spark, base)).createOrReplaceTempView(view)
    return spark.table(view)


def scorecard(d: DataFrame, s: DataFrame, loc: DataFrame, hist: DataFrame) -> DataFrame:
    """Each fact is aggregated per department before joining, so no join fans out."""
    per_dept = s.where(F.col("department_id").isNotNull()).groupBy("department_id").agg(
        F.max("salary").alias("max_salary"), F.min("salary").alias("min_salary"),
        rounded_mean("salary").cast("decimal(12,2)").alias("avg_salary"),
        F.sum("salary").cast("decimal(18,2)").alias("sum_salary"), F.count(F.lit(1)).alias("headcount"),
    )
    resigned = hist.where(F.col("department_id").isNotNull()).groupBy("department_id").agg(
        F.count(F.lit(1)).alias("resigned"))
    managers = s.groupBy(F.col("employee_id").alias("_mid")).agg(F.min("last_name").alias("manager_last_name"))
    out = (
        d.join(managers, d["manager_id"] == managers["_mid"], "left")
        .join(loc.select("location_id", "city"), "location_id", "left")
        .join(per_dept, "department_id", "left")
        .join(resigned, "department_id", "left")
    )
    return out.select("department_id", "department_name", "manager_last_name", "city", "max_salary", "min_salary",
                      "avg_salary", "sum_salary", "headcount", "resigned")


def department_scorecard(spark: SparkSession, base: str) -> DataFrame:
    return scorecard(departments(spark, base), staff(spark, base), locations(spark, base), job_history(spark, base))


def manager_report_counts(s: DataFrame) -> DataFrame:
    from ...functions.text import concat_text

    counts = s.where(F.col("manager_id").isNotNull()).groupBy("manager_id").agg(F.count(F.lit(1)).alias("reports"))
    names = s.select(F.col("employee_id"),
                     concat_text(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("manager_name")).distinct()
    return names.join(counts, names["employee_id"] == counts["manager_id"]).select(
        "manager_id", "manager_name", "reports")


def reports_per_manager(spark: SparkSession, base: str) -> DataFrame:
    return manager_report_counts(staff(spark, base))


def manager_pairs(s: DataFrame) -> DataFrame:
    e, m = s.alias("e"), s.alias("m")
    return e.join(m, F.col("m.employee_id") == F.col("e.manager_id"), "left").select(
        "e.employee_id", "e.first_name", "e.last_name", "e.manager_id",
        F.col("m.first_name").alias("manager_first_name"), F.col("m.last_name").alias("manager_last_name"))


def employee_manager_pairs(spark: SparkSession, base: str) -> DataFrame:
    return manager_pairs(staff(spark, base))


def _pairs(d: DataFrame, s: DataFrame, how: str, extra=None) -> DataFrame:
    dd, e = d.alias("d"), s.alias("e")
    cond = F.col("d.department_id") == F.col("e.department_id")
    if extra is not None:
        cond = cond & extra
    return dd.join(e, cond, how)


def staff_department_inner_join(spark: SparkSession, base: str) -> DataFrame:
    return _pairs(departments(spark, base), staff(spark, base), "inner").select(
        "e.employee_id", "e.last_name", "e.department_id", "d.department_name")


def department_staff_left_join(spark: SparkSession, base: str) -> DataFrame:
    return _pairs(departments(spark, base), staff(spark, base), "left").select(
        "d.department_id", "d.department_name", "e.employee_id", "e.last_name")


def staff_department_right_join(spark: SparkSession, base: str) -> DataFrame:
    return _pairs(departments(spark, base), staff(spark, base), "right").select(
        "d.department_id", "d.department_name", "e.employee_id", "e.last_name")


def department_staff_full_join(spark: SparkSession, base: str) -> DataFrame:
    return _pairs(departments(spark, base), staff(spark, base), "full").select(
        "d.department_id", "d.department_name", "e.employee_id", "e.last_name")


def full_join_by_union(spark: SparkSession, base: str) -> DataFrame:
    """Distinct union of the left and the right match; equals the distinct full match."""
    return department_staff_left_join(spark, base).union(staff_department_right_join(spark, base)).distinct()


def department_join_filter_in_on(spark: SparkSession, base: str, min_salary: int = 10000) -> DataFrame:
    """The salary test sits in the match condition: departments without such staff stay, with nulls."""
    return _pairs(departments(spark, base), staff(spark, base), "left",
                  F.col("e.salary") > F.lit(min_salary)).select(
        "d.department_id", "d.department_name", "e.employee_id", "e.last_name", "e.salary")


def department_join_filter_in_where(spark: SparkSession, base: str, min_salary: int = 10000) -> DataFrame:
    """The salary test runs after the left match, so departments without such staff vanish."""
    return _pairs(departments(spark, base), staff(spark, base), "left").where(
        F.col("e.salary") > F.lit(min_salary)).select(
        "d.department_id", "d.department_name", "e.employee_id", "e.last_name", "e.salary")


def department_city_inline_view(spark: SparkSession, base: str, region_id: int = 10) -> DataFrame:
    """Department and city come from one inner view, so both are set or both are null."""
    d, loc = departments(spark, base), locations(spark, base)
    view = d.join(loc, "location_id").where(F.col("region_id") == F.lit(region_id)).select(
        F.col("department_id").alias("_did"), "department_name", "city")
    s = staff(spark, base)
    return s.join(view, s["department_id"] == view["_did"], "left").select(
        "employee_id", "last_name", "department_id", "department_name", "city")


EMPLOYEE_DIRECTORY_SQL = """
SELECT e.employee_id, e.first_name, e.last_name, e.job_id, e.salary, d.department_name,
       m.first_name AS manager_first_name, m.last_name AS manager_last_name, l.city, l.country_name
FROM staff e LEFT JOIN departments d ON e.department_id = d.department_id
LEFT JOIN staff m ON m.employee_id = e.manager_id
LEFT JOIN work_locations l ON l.location_id = d.location_id
"""

EMPLOYEE_DETAILS_SQL = """
SELECT e.employee_id, e.job_id, e.manager_id, e.department_id, d.location_id, l.country_id, e.first_name, e.last_name,
       e.salary, e.commission_pct, d.department_name, l.city, l.state_province, l.country_name, l.region_name
FROM staff e JOIN departments d ON e.department_id = d.department_id JOIN work_locations l ON d.location_id = l.location_id
"""

DEPARTMENT_SCORECARD_SQL = """
WITH s AS (SELECT department_id, max(salary) max_salary, min(salary) min_salary,
             CAST(round(avg(salary), 2) AS DECIMAL(12,2)) avg_salary, CAST(sum(salary) AS DECIMAL(18,2)) sum_salary,
             count(*) headcount FROM staff WHERE department_id IS NOT NULL GROUP BY department_id),
h AS (SELECT department_id, count(*) resigned FROM job_history WHERE department_id IS NOT NULL GROUP BY department_id),
m AS (SELECT employee_id, min(last_name) manager_last_name FROM staff GROUP BY employee_id)
SELECT d.department_id, d.department_name, m.manager_last_name, l.city, s.max_salary, s.min_salary, s.avg_salary,
       s.sum_salary, s.headcount, h.resigned
FROM departments d LEFT JOIN m ON d.manager_id = m.employee_id LEFT JOIN work_locations l ON d.location_id = l.location_id
LEFT JOIN s ON s.department_id = d.department_id LEFT JOIN h ON h.department_id = d.department_id
"""

REPORTS_PER_MANAGER_SQL = """
WITH c AS (SELECT manager_id, count(*) reports FROM staff WHERE manager_id IS NOT NULL GROUP BY manager_id),
n AS (SELECT DISTINCT employee_id, coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS manager_name FROM staff)
SELECT c.manager_id, n.manager_name, c.reports FROM n JOIN c ON n.employee_id = c.manager_id
"""

EMPLOYEE_MANAGER_PAIRS_SQL = """
SELECT e.employee_id, e.first_name, e.last_name, e.manager_id, m.first_name AS manager_first_name,
       m.last_name AS manager_last_name
FROM staff e LEFT JOIN staff m ON m.employee_id = e.manager_id
"""

STAFF_DEPARTMENT_INNER_SQL = """
SELECT e.employee_id, e.last_name, e.department_id, d.department_name
FROM departments d JOIN staff e ON d.department_id = e.department_id
"""

DEPARTMENT_STAFF_LEFT_SQL = """
SELECT d.department_id, d.department_name, e.employee_id, e.last_name
FROM departments d LEFT JOIN staff e ON d.department_id = e.department_id
"""

STAFF_DEPARTMENT_RIGHT_SQL = """
SELECT d.department_id, d.department_name, e.employee_id, e.last_name
FROM departments d RIGHT JOIN staff e ON d.department_id = e.department_id
"""

DEPARTMENT_STAFF_FULL_SQL = """
SELECT d.department_id, d.department_name, e.employee_id, e.last_name
FROM departments d FULL JOIN staff e ON d.department_id = e.department_id
"""

FULL_JOIN_BY_UNION_SQL = f"{DEPARTMENT_STAFF_LEFT_SQL} UNION {STAFF_DEPARTMENT_RIGHT_SQL}"

FILTER_IN_ON_SQL = """
SELECT d.department_id, d.department_name, e.employee_id, e.last_name, e.salary
FROM departments d LEFT JOIN staff e ON d.department_id = e.department_id AND e.salary > 10000
"""

FILTER_IN_WHERE_SQL = """
SELECT d.department_id, d.department_name, e.employee_id, e.last_name, e.salary
FROM departments d LEFT JOIN staff e ON d.department_id = e.department_id WHERE e.salary > 10000
"""

DEPARTMENT_CITY_SQL = """
SELECT e.employee_id, e.last_name, e.department_id, v.department_name, v.city
FROM staff e LEFT JOIN (SELECT d.department_id, d.department_name, l.city FROM departments d
  JOIN work_locations l ON d.location_id = l.location_id WHERE l.region_id = 10) v ON e.department_id = v.department_id
"""

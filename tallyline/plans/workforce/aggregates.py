"""Aggregates, conditional one-pass metrics and pivots over staff."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ...functions.numbers import rounded_mean
from ...operators.reshape import pivot_count, pivot_sum, stack_rows
from .tables import departments, locations, staff


def _avg2(col: str = "salary"):
    return rounded_mean(col).cast("decimal(12,2)")


def distinct_job_departments(spark: SparkSession, base: str) -> DataFrame:
    return staff(spark, base).select("job_id", "department_id").distinct()


def salary_global_aggregates(spark: SparkSession, base: str) -> DataFrame:
    return staff(spark, base).agg(
        F.max("salary").alias("max_salary"), F.min("salary").alias("min_salary"),
        F.sum("salary").cast("decimal(18,2)").alias("sum_salary"), _avg2().alias("avg_salary"),
        F.count(F.lit(1)).alias("n_rows"))


def department_filtered_aggregates(spark: SparkSession, base: str, department: int = 50,
                                   hired_after: str = "2010-01-01") -> DataFrame:
    s = staff(spark, base).where((F.col("department_id") == department)
                                 & (F.col("hire_date") > F.lit(hired_after).cast("date")))
    return s.agg(F.count(F.lit(1)).alias("n_rows"), F.sum("salary").cast("decimal(18,2)").alias("sum_salary"),
                 F.max("salary").alias("max_salary"), F.min("salary").alias("min_salary"))


def count_star_vs_column(spark: SparkSession, base: str) -> DataFrame:
    return staff(spark, base).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("commission_pct").alias("n_commission"),
        F.count("department_id").alias("n_department"), F.count("manager_id").alias("n_manager"))


def labelled_aggregate_rows(spark: SparkSession, base: str) -> DataFrame:
    """Five labelled aggregates computed in one scan, returned as rows."""
    v = "decimal(18,2)"
    out = stack_rows(staff(spark, base), [
        ("max_salary", F.max("salary").cast(v)),
        ("min_salary", F.min("salary").cast(v)),
        ("avg_salary", rounded_mean("salary").cast(v)),
        ("with_commission", F.count("commission_pct").cast(v)),
        ("no_department", F.count_if(F.col("department_id").isNull()).cast(v)),
    ])
    return out.select("label", "value")


def workforce_kpi_row(spark: SparkSession, base: str) -> DataFrame:
    """Eight metrics, each with its own filter, from a single scan."""
    return staff(spark, base).agg(
        F.count(F.lit(1)).alias("n_staff"),
        F.count("commission_pct").alias("n_with_commission"),
        F.count_if(F.col("manager_id").isNull()).alias("n_no_manager"),
        F.count_if(F.col("department_id").isNull()).alias("n_no_department"),
        F.max("salary").alias("max_salary"),
        F.min("salary").alias("min_salary"),
        F.max(F.when(F.col("job_id").startswith("SL_"), F.col("salary"))).alias("max_salary_sales"),
        F.count_if(F.col("hire_date") >= F.lit("2020-01-01").cast("date")).alias("n_hired_since_2020"),
    )


def salary_by_department_job(spark: SparkSession, base: str) -> DataFrame:
    return staff(spark, base).groupBy("department_id", "job_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("salary").cast("decimal(18,2)").alias("sum_salary"),
        _avg2().alias("avg_salary"))


def departments_having_headcount(spark: SparkSession, base: str, min_rows: int = 5) -> DataFrame:
    return staff(spark, base).groupBy("department_id").agg(
        F.count(F.lit(1)).alias("headcount"), _avg2().alias("avg_salary")).where(F.col("headcount") > min_rows)


def location_city_list(spark: SparkSession, base: str) -> DataFrame:
    """All distinct cities, sorted by bytes, each quoted and followed by a comma, in one value."""
    cities = locations(spark, base).select("city").distinct()
    quoted = F.transform(F.array_sort(F.collect_list("city")), lambda c: F.concat(F.lit("'"), c, F.lit("',")))
    return cities.agg(F.array_join(quoted, "").alias("cities"))


SALARY_JOBS = ["SL_REP", "ST_CLERK", "DV_PROG", "FN_ACCT"]


def salary_pivot_by_job(spark: SparkSession, base: str) -> DataFrame:
    out = pivot_sum(staff(spark, base), ["department_id"], "job_id", SALARY_JOBS, SALARY_JOBS, "salary")
    return out.select("department_id", *[F.col(j).cast("decimal(18,2)").alias(j) for j in SALARY_JOBS])


LOCATION_IDS = [1000, 1100, 1200, 1300]


def department_count_pivot_by_location(spark: SparkSession, base: str) -> DataFrame:
    joined = departments(spark, base).join(locations(spark, base).select("location_id", "region_name"), "location_id")
    return pivot_count(joined, ["region_name"], "location_id", LOCATION_IDS, [f"loc_{i}" for i in LOCATION_IDS])


DEPARTMENT_NAMES = {"Treasury": "treasury_salary", "Payroll": "payroll_salary", "Sales": "sales_salary",
                    "Support": "support_salary"}


def pivot_joined_aliased(spark: SparkSession, base: str) -> DataFrame:
    joined = staff(spark, base).join(departments(spark, base).select("department_id", "department_name"),
                                     "department_id")
    out = pivot_sum(joined, ["job_id"], "department_name", list(DEPARTMENT_NAMES), list(DEPARTMENT_NAMES.values()),
                    "salary")
    return out.select("job_id", *[F.col(c).cast("decimal(18,2)").alias(c) for c in DEPARTMENT_NAMES.values()])


DISTINCT_JOB_DEPARTMENTS_SQL = "SELECT DISTINCT job_id, department_id FROM staff"

GLOBAL_AGGREGATES_SQL = """
SELECT max(salary) max_salary, min(salary) min_salary, CAST(sum(salary) AS DECIMAL(18,2)) sum_salary,
       CAST(round(avg(salary), 2) AS DECIMAL(12,2)) avg_salary, count(*) n_rows FROM staff
"""

FILTERED_AGGREGATES_SQL = """
SELECT count(*) n_rows, CAST(sum(salary) AS DECIMAL(18,2)) sum_salary, max(salary) max_salary, min(salary) min_salary
FROM staff WHERE department_id = 50 AND hire_date > DATE '2010-01-01'
"""

COUNT_STAR_SQL = """
SELECT count(*) n_rows, count(commission_pct) n_commission, count(department_id) n_department,
       count(manager_id) n_manager FROM staff
"""

LABELLED_ROWS_SQL = """
SELECT 'max_salary' AS label, CAST(max(salary) AS DECIMAL(18,2)) AS value FROM staff
UNION ALL SELECT 'min_salary', CAST(min(salary) AS DECIMAL(18,2)) FROM staff
UNION ALL SELECT 'avg_salary', CAST(round(avg(salary), 2) AS DECIMAL(18,2)) FROM staff
UNION ALL SELECT 'with_commission', CAST(count(commission_pct) AS DECIMAL(18,2)) FROM staff
UNION ALL SELECT 'no_department', CAST(count(*) FILTER (WHERE department_id IS NULL) AS DECIMAL(18,2)) FROM staff
"""

KPI_ROW_SQL = """
SELECT count(*) n_staff, count(commission_pct) n_with_commission,
  count(*) FILTER (WHERE manager_id IS NULL) n_no_manager, count(*) FILTER (WHERE department_id IS NULL) n_no_department,
  max(salary) max_salary, min(salary) min_salary, max(salary) FILTER (WHERE starts_with(job_id, 'SL_')) max_salary_sales,
  count(*) FILTER (WHERE hire_date >= DATE '2020-01-01') n_hired_since_2020 FROM staff
"""

BY_DEPARTMENT_JOB_SQL = """
SELECT department_id, job_id, count(*) n_rows, CAST(sum(salary) AS DECIMAL(18,2)) sum_salary,
       CAST(round(avg(salary), 2) AS DECIMAL(12,2)) avg_salary FROM staff GROUP BY department_id, job_id
"""

HAVING_HEADCOUNT_SQL = """
SELECT department_id, count(*) headcount, CAST(round(avg(salary), 2) AS DECIMAL(12,2)) avg_salary
FROM staff GROUP BY department_id HAVING count(*) > 5
"""

CITY_LIST_SQL = """
SELECT string_agg('''' || city || ''',', '' ORDER BY city) AS cities
FROM (SELECT DISTINCT city FROM work_locations)
"""

SALARY_PIVOT_SQL = """
SELECT department_id,
  CAST(sum(salary) FILTER (WHERE job_id = 'SL_REP') AS DECIMAL(18,2)) "SL_REP",
  CAST(sum(salary) FILTER (WHERE job_id = 'ST_CLERK') AS DECIMAL(18,2)) "ST_CLERK",
  CAST(sum(salary) FILTER (WHERE job_id = 'DV_PROG') AS DECIMAL(18,2)) "DV_PROG",
  CAST(sum(salary) FILTER (WHERE job_id = 'FN_ACCT') AS DECIMAL(18,2)) "FN_ACCT"
FROM staff GROUP BY department_id
"""

COUNT_PIVOT_SQL = """
SELECT l.region_name,
  count(*) FILTER (WHERE d.location_id = 1000) loc_1000, count(*) FILTER (WHERE d.location_id = 1100) loc_1100,
  count(*) FILTER (WHERE d.location_id = 1200) loc_1200, count(*) FILTER (WHERE d.location_id = 1300) loc_1300
FROM departments d JOIN work_locations l ON d.location_id = l.location_id GROUP BY l.region_name
"""

JOINED_PIVOT_SQL = """
SELECT s.job_id,
  CAST(sum(salary) FILTER (WHERE department_name = 'Treasury') AS DECIMAL(18,2)) treasury_salary,
  CAST(sum(salary) FILTER (WHERE department_name = 'Payroll') AS DECIMAL(18,2)) payroll_salary,
  CAST(sum(salary) FILTER (WHERE department_name = 'Sales') AS DECIMAL(18,2)) sales_salary,
  CAST(sum(salary) FILTER (WHERE department_name = 'Support') AS DECIMAL(18,2)) support_salary
FROM staff s JOIN departments d ON s.department_id = d.department_id GROUP BY s.job_id
"""

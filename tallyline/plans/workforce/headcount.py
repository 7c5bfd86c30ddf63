"""Headcount of departments over time, from past jobs and present staff."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import DEDUP_STAFF_SQL, clean_staff, job_history


def month_number(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def job_months(past: DataFrame, present: DataFrame, until: Column) -> DataFrame:
    """The first and last month at whose end each job is held: employee_id, department_id, first, last.

    A present job starts the day after the employee's last past one ended, or else on the hire date.
    """
    ended = past.groupBy("employee_id").agg(F.max("end_date").alias("ended"))
    now = present.join(ended, "employee_id", "left").select(
        "employee_id", "department_id", F.coalesce(F.date_add("ended", 1), "hire_date").alias("start_date"),
        until.alias("end_date"))
    after = F.date_add(F.least("end_date", until), 1)  # its month is the first at whose end the job is over
    return past.select(now.columns).unionByName(now).select(
        "employee_id", "department_id", month_number(F.col("start_date")).alias("first"),
        (month_number(after) - 1).alias("last"))


def headcounts(months: DataFrame) -> DataFrame:
    """Distinct employees per month and department.

    Overlapping jobs of an employee in a department are cut so that they meet without overlap. Then arrivals
    and departures are added up, so rows per month exist only for departments, never for employees.
    """
    earlier = (Window.partitionBy("employee_id", "department_id").orderBy("first", "last")
               .rowsBetween(Window.unboundedPreceding, -1))
    apart = months.withColumn("first", F.greatest("first", F.max("last").over(earlier) + 1)).where("first <= last")
    moves = F.array(F.struct(F.col("first").alias("month"), F.lit(1).alias("change")),
                    F.struct((F.col("last") + 1).alias("month"), F.lit(-1).alias("change")))
    changes = apart.select("department_id", F.inline(moves)).groupBy("department_id", "month").agg(F.sum("change").alias("change"))
    in_time = Window.partitionBy("department_id").orderBy("month")
    steps = changes.select("department_id", "month", F.sum("change").over(in_time).alias("headcount"),
                           F.lead("month").over(in_time).alias("next")).where("headcount > 0")
    month = F.explode(F.sequence("month", F.col("next") - 1)).alias("month")
    return steps.select("department_id", "headcount", month).select(
        F.last_day(F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1))).alias("month_end"),
        "department_id", "headcount")


def monthly_headcount(spark: SparkSession, base: str, until: str = "2025-06-30") -> DataFrame:
    """Employees of each department on the last day of every month up to ``until``."""
    past = job_history(spark, base).where("end_date > start_date")
    return headcounts(job_months(past, clean_staff(spark, base), F.lit(until).cast("date")))


# DuckDB reference: every month end is compared with every job.
MONTHLY_HEADCOUNT_SQL = f"""
WITH past AS (SELECT employee_id, department_id, start_date AS a, end_date AS b FROM job_history WHERE end_date > start_date),
ended AS (SELECT employee_id, max(b) AS b FROM past GROUP BY 1),
jobs AS (SELECT * FROM past UNION ALL
  SELECT s.employee_id, s.department_id, coalesce(ended.b + 1, s.hire_date), DATE '9999-12-31'
  FROM ({DEDUP_STAFF_SQL}) s LEFT JOIN ended ON s.employee_id = ended.employee_id),
months AS (SELECT last_day(unnest(generate_series((SELECT date_trunc('month', min(a)) FROM jobs)::TIMESTAMP,
  TIMESTAMP '2025-06-01', INTERVAL 1 MONTH))) AS month_end)
SELECT month_end, department_id, count(DISTINCT employee_id) AS headcount
FROM months JOIN jobs ON month_end BETWEEN a AND b GROUP BY 1, 2
"""

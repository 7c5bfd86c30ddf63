"""Typed readers of the workforce tables and the deduplicated staff view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ...operators.dedup import keep_first, total_order
from ...operators.ordering import asc

STAFF = T.StructType([
    T.StructField("employee_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone_number", T.StringType()),
    T.StructField("hire_date", T.DateType()),
    T.StructField("job_id", T.StringType()),
    T.StructField("salary", T.DecimalType(8, 2)),
    T.StructField("commission_pct", T.DecimalType(2, 2)),
    T.StructField("manager_id", T.LongType()),
    T.StructField("department_id", T.LongType()),
    T.StructField("prev_department_id", T.LongType()),
])

DEPARTMENTS = T.StructType([
    T.StructField("department_id", T.LongType()),
    T.StructField("department_name", T.StringType()),
    T.StructField("manager_id", T.LongType()),
    T.StructField("location_id", T.LongType()),
])

JOB_HISTORY = T.StructType([
    T.StructField("employee_id", T.LongType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("job_id", T.StringType()),
    T.StructField("department_id", T.LongType()),
])

LOCATIONS = T.StructType([
    T.StructField("location_id", T.LongType()),
    T.StructField("street_address", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state_province", T.StringType()),
    T.StructField("country_id", T.StringType()),
    T.StructField("country_name", T.StringType()),
    T.StructField("region_id", T.IntegerType()),
    T.StructField("region_name", T.StringType()),
])

SCHEMAS = {"staff": STAFF, "departments": DEPARTMENTS, "job_history": JOB_HISTORY, "work_locations": LOCATIONS}


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{base.rstrip('/')}/{name}.parquet")


def staff(spark: SparkSession, base: str) -> DataFrame:
    return read(spark, base, "staff")


def departments(spark: SparkSession, base: str) -> DataFrame:
    return read(spark, base, "departments")


def job_history(spark: SparkSession, base: str) -> DataFrame:
    return read(spark, base, "job_history")


def locations(spark: SparkSession, base: str) -> DataFrame:
    return read(spark, base, "work_locations")


def dedup_order(df: DataFrame):
    """Lowest commission first (nulls last), then earliest hire, then every column: a tie-free order."""
    return total_order(df, [asc("commission_pct"), asc("hire_date")])


def deduplicated_staff(df: DataFrame) -> DataFrame:
    """One row per employee_id, keeping the row first in ``dedup_order``."""
    return keep_first(df, ["employee_id"], dedup_order(df), combine=False)


def clean_staff(spark: SparkSession, base: str) -> DataFrame:
    return deduplicated_staff(staff(spark, base))


# DuckDB reference: the deduplicated staff table.
DEDUP_STAFF_SQL = """
SELECT employee_id, first_name, last_name, email, phone_number, hire_date, job_id, salary, commission_pct,
       manager_id, department_id, prev_department_id FROM (
  SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY commission_pct ASC NULLS LAST, hire_date ASC NULLS LAST,
    first_name NULLS LAST, last_name NULLS LAST, email NULLS LAST, phone_number NULLS LAST, job_id NULLS LAST,
    salary NULLS LAST, manager_id NULLS LAST, department_id NULLS LAST, prev_department_id NULLS LAST) rn
  FROM staff) WHERE rn = 1
"""

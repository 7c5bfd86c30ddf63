"""Constraint checks of the workforce tables and the quality report for sign-off."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ...operators.checks import failing, null_violations, orphans, repeated_keys, union_all
from ...session import work_dir
from .tables import departments, job_history, locations, staff

REQUIRED = {
    "staff": ["employee_id", "last_name", "email", "hire_date", "job_id"],
    "departments": ["department_id", "department_name"],
    "job_history": ["employee_id", "start_date", "end_date", "job_id"],
    "work_locations": ["location_id", "city"],
}
UNIQUE = [("staff", ["employee_id"]), ("staff", ["email"]), ("departments", ["department_id"]),
          ("job_history", ["employee_id", "start_date"]), ("work_locations", ["location_id"])]
REFERENCES = [
    ("staff", "department_id", "departments", "department_id"),
    ("staff", "prev_department_id", "departments", "department_id"),
    ("staff", "manager_id", "staff", "employee_id"),
    ("departments", "manager_id", "staff", "employee_id"),
    ("departments", "location_id", "work_locations", "location_id"),
    ("job_history", "employee_id", "staff", "employee_id"),
    ("job_history", "department_id", "departments", "department_id"),
]


def _tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return {"staff": staff(spark, base), "departments": departments(spark, base),
            "job_history": job_history(spark, base), "work_locations": locations(spark, base)}


def not_null_report(t: dict[str, DataFrame]) -> DataFrame:
    return union_all([null_violations(t[name], name, cols) for name, cols in REQUIRED.items()])


def unique_report(t: dict[str, DataFrame]) -> DataFrame:
    return union_all([repeated_keys(t[name], name, keys) for name, keys in UNIQUE])


def foreign_key_report(t: dict[str, DataFrame]) -> DataFrame:
    return union_all([orphans(t[c], c, col, t[p], pcol) for c, col, p, pcol in REFERENCES])


def predicate_report(t: dict[str, DataFrame]) -> DataFrame:
    s = failing(t["staff"], F.col("salary") > 0).select(
        F.lit("salary_positive").alias("check_name"), "employee_id", F.col("hire_date").alias("day"))
    h = failing(t["job_history"], F.col("end_date") > F.col("start_date")).select(
        F.lit("end_after_start").alias("check_name"), "employee_id", F.col("start_date").alias("day"))
    return s.unionByName(h)


def check_not_null(spark: SparkSession, base: str) -> DataFrame:
    return not_null_report(_tables(spark, base))


def check_unique_keys(spark: SparkSession, base: str) -> DataFrame:
    return unique_report(_tables(spark, base))


def check_foreign_keys(spark: SparkSession, base: str) -> DataFrame:
    return foreign_key_report(_tables(spark, base))


def check_predicates(spark: SparkSession, base: str) -> DataFrame:
    return predicate_report(_tables(spark, base))


def run_quality_report(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Load the typed tables, write each check's violations, and return one row per check family."""
    loaded = {}
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{out_dir}/tables/{name}")
        loaded[name] = spark.read.parquet(f"{out_dir}/tables/{name}")
    reports = {"not_null": not_null_report(loaded), "unique": unique_report(loaded),
               "foreign_key": foreign_key_report(loaded), "predicate": predicate_report(loaded)}
    for family, df in reports.items():
        df.write.mode("overwrite").parquet(f"{out_dir}/violations/{family}")
    v = {f: spark.read.parquet(f"{out_dir}/violations/{f}") for f in reports}
    summary = [
        v["not_null"].agg(F.coalesce(F.sum("violations"), F.lit(0)).cast("long").alias("violations")),
        v["unique"].agg(F.count(F.lit(1)).cast("long").alias("violations")),
        v["foreign_key"].agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("violations")),
        v["predicate"].agg(F.count(F.lit(1)).cast("long").alias("violations")),
    ]
    return union_all([s.select(F.lit(f).alias("check_family"), "violations") for f, s in zip(reports, summary)])


def workforce_quality_report(spark: SparkSession, base: str) -> DataFrame:
    return run_quality_report(spark, _tables(spark, base), work_dir(spark, "workforce_quality_report"))


NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS violations FROM {t}"
    for t, cols in REQUIRED.items() for c in cols)


def _key_text(c: str) -> str:
    return f"strftime({c}, '%Y-%m-%d')" if c.endswith("_date") else f"CAST({c} AS VARCHAR)"


UNIQUE_SQL = " UNION ALL ".join(
    f"SELECT '{t}.{'+'.join(ks)}' AS key_name, concat_ws('|', {', '.join(_key_text(k) for k in ks)}) AS key_value, "
    f"count(*) AS n FROM {t} WHERE {' AND '.join(k + ' IS NOT NULL' for k in ks)} GROUP BY {', '.join(ks)} HAVING count(*) > 1"
    for t, ks in UNIQUE)

FOREIGN_KEY_SQL = " UNION ALL ".join(
    f"SELECT '{c}.{col}' AS reference, CAST({col} AS BIGINT) AS value, count(*) AS n FROM {c} WHERE {col} IS NOT NULL "
    f"AND {col} NOT IN (SELECT {pcol} FROM {p} WHERE {pcol} IS NOT NULL) GROUP BY {col}"
    for c, col, p, pcol in REFERENCES)

PREDICATES_SQL = """
SELECT 'salary_positive' AS check_name, employee_id, hire_date AS day FROM staff WHERE salary <= 0
UNION ALL SELECT 'end_after_start', employee_id, start_date FROM job_history WHERE end_date <= start_date
"""

QUALITY_REPORT_SQL = f"""
SELECT 'not_null' AS check_family, CAST(coalesce(sum(violations), 0) AS BIGINT) AS violations FROM ({NOT_NULL_SQL})
UNION ALL SELECT 'unique', CAST(count(*) AS BIGINT) FROM ({UNIQUE_SQL})
UNION ALL SELECT 'foreign_key', CAST(coalesce(sum(n), 0) AS BIGINT) FROM ({FOREIGN_KEY_SQL})
UNION ALL SELECT 'predicate', CAST(count(*) AS BIGINT) FROM ({PREDICATES_SQL})
"""

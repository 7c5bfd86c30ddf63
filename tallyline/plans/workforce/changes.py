"""Table changes as DataFrame transforms written to a new table version.

Parquet tables cannot be updated in place, so an update or a delete is a
projection or filter whose result is written as the next version of the table;
backups, restores, appends and truncation use catalog tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ...operators.numbering import global_row_number
from ...operators.ordering import asc
from ...operators.versions import compare_versions
from ...session import table_name, work_dir
from ..fraud.members import read_members
from .tables import DEDUP_STAFF_SQL, JOB_HISTORY, clean_staff, dedup_order, job_history, locations, staff


def update_where(df: DataFrame, predicate, assignments: dict) -> DataFrame:
    """Set columns on rows where ``predicate`` is true; other rows are unchanged."""
    return df.withColumns({c: F.when(predicate, v).otherwise(F.col(c)) for c, v in assignments.items()})


def delete_where(df: DataFrame, predicate) -> DataFrame:
    """Remove rows where ``predicate`` is true; an unknown result keeps the row."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def write_version(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new table version in a fresh folder and return it read back."""
    path = work_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def raise_salaries(spark: SparkSession, base: str, job: str = "DV_PROG", factor: str = "1.10") -> DataFrame:
    s = staff(spark, base)
    raised = F.round(F.col("salary") * F.lit(factor).cast("decimal(4,2)"), 2).cast("decimal(8,2)")
    out = update_where(s, F.col("job_id") == F.lit(job), {"salary": raised})
    return write_version(spark, out.select("employee_id", "job_id", "hire_date", "salary", "commission_pct",
                                           "department_id"), "raise_salaries")


def delete_low_salaries(spark: SparkSession, base: str, min_salary: int = 3000) -> DataFrame:
    out = delete_where(staff(spark, base), F.col("salary") < F.lit(min_salary))
    return write_version(spark, out.select("employee_id", "hire_date", "salary"), "delete_low_salaries")


NEW_LOCATIONS = [(99000, "Harborview", "ZZ"), (99100, "Millbrook", "ZZ")]


def append_literal_locations(spark: SparkSession, base: str) -> DataFrame:
    """Append literal rows giving only id, city and country; unlisted columns are null."""
    loc = locations(spark, base)
    rows = spark.createDataFrame(NEW_LOCATIONS, "location_id long, city string, country_id string")
    return loc.unionByName(rows, allowMissingColumns=True)


NEXT_CITIES = ["Northgate", "Southgate", "Eastgate"]


def append_next_location_keys(spark: SparkSession, base: str) -> DataFrame:
    """New rows numbered after the current maximum location_id (0 for an empty table)."""
    top = locations(spark, base).select(F.coalesce(F.max("location_id"), F.lit(0))).scalar()
    rows = spark.createDataFrame([(i + 1, c, "ZZ") for i, c in enumerate(NEXT_CITIES)],
                                 "seq long, city string, country_id string")
    return rows.select((top + F.col("seq")).alias("location_id"), "city", "country_id")


def assign_sequence_keys(spark: SparkSession, base: str, start: int = 207, step: int = 1,
                         maximum: int | None = None) -> DataFrame:
    """New keys ``start + step * (k - 1)`` in hire order; past ``maximum`` the job fails before writing."""
    numbered = global_row_number(clean_staff(spark, base), [asc("hire_date"), asc("employee_id")], "_k")
    keyed = numbered.select((F.lit(start) + F.lit(step) * (F.col("_k") - 1)).cast("long").alias("new_id"),
                            "employee_id", "hire_date")
    if maximum is not None:
        top = keyed.agg(F.max("new_id")).first()[0]
        if top is not None and top > maximum:
            raise ValueError(f"sequence would exceed its maximum {maximum}")
    return write_version(spark, keyed, "assign_sequence_keys")


def archive_old_job_history(spark: SparkSession, base: str, before: str = "2010-01-01") -> DataFrame:
    """Create an empty archive with the history columns and append old entries by position."""
    name = table_name("job_history_archive")
    spark.createDataFrame([], JOB_HISTORY).write.option("path", work_dir(spark, "archive")).saveAsTable(name)
    job_history(spark, base).where(F.col("end_date") < F.lit(before).cast("date")).write.insertInto(name)
    return spark.table(name)


def backup_and_restore_staff(spark: SparkSession, base: str) -> DataFrame:
    """Back up staff, change the working table, then overwrite it from the backup."""
    backup, working = table_name("staff_backup"), table_name("staff_work")
    s = staff(spark, base)
    s.write.option("path", work_dir(spark, "staff_backup")).saveAsTable(backup)
    s.write.option("path", work_dir(spark, "staff_work")).saveAsTable(working)
    raised = update_where(spark.table(working), F.col("job_id") == "DV_PROG",
                          {"salary": F.round(F.col("salary") * F.lit("1.10").cast("decimal(4,2)"), 2).cast("decimal(8,2)")})
    raised.checkpoint().write.insertInto(working, overwrite=True)
    spark.table(backup).write.insertInto(working, overwrite=True)
    return spark.table(working)


def history_entries(current: DataFrame, history: DataFrame, as_of: str = "2025-07-01") -> DataFrame:
    """History rows for department changes; a change to the same department (nulls equal) emits nothing.

    The entry starts at the employee's latest history end date, else the hire date.
    """
    changes = current.where(F.col("prev_department_id").isNotNull()
                            & ~F.col("department_id").eqNullSafe(F.col("prev_department_id")))
    last_end = history.groupBy("employee_id").agg(F.max("end_date").alias("_last_end"))
    return changes.join(last_end, "employee_id", "left").select(
        "employee_id", F.coalesce("_last_end", "hire_date").alias("start_date"),
        F.lit(as_of).cast("date").alias("end_date"), "job_id", "department_id")


def job_changes(compared: DataFrame, history: DataFrame, as_of: str = "2025-07-01") -> DataFrame:
    """History entries for the old job and department of every changed row of a comparison in which either differs.

    The entry starts at the employee's latest history end date, else the hire date.
    """
    moved = compared.where(F.arrays_overlap("changed_columns", F.array(F.lit("job_id"), F.lit("department_id"))))
    last_end = history.groupBy("employee_id").agg(F.max("end_date").alias("_last_end"))
    return moved.join(last_end, "employee_id", "left").select(
        "employee_id", F.coalesce("_last_end", "old.hire_date").alias("start_date"), F.lit(as_of).cast("date").alias("end_date"),
        "old.job_id", "old.department_id")


def compare_staff(old: DataFrame, new: DataFrame, history: DataFrame, history_path: str) -> DataFrame:
    """The differences between two versions of staff; job changes are appended to the history table at ``history_path``."""
    compared = compare_versions(old, new, "employee_id", dedup_order(new)).checkpoint()
    job_changes(compared, history).write.mode("append").parquet(history_path)
    shown = ("job_id", "department_id", "salary")
    return compared.select("employee_id", "change", F.array_join("changed_columns", ",").alias("changed_columns"),
                           *(F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in shown for side in ("old", "new")))


def capture_job_history(spark: SparkSession, base: str) -> DataFrame:
    """Emit the history entries and append them to a copy of the job history table."""
    entries = history_entries(clean_staff(spark, base), job_history(spark, base))
    path = work_dir(spark, "job_history")
    job_history(spark, base).write.mode("overwrite").parquet(path)
    entries.write.mode("append").parquet(path)
    return entries


def business_hours_flags(changes: DataFrame, ts: str) -> DataFrame:
    """Flag a change made before 08:00, after 18:00 (by minute) or on a Saturday or Sunday."""
    hhmm = F.date_format(ts, "HH:mm")
    return changes.withColumn("flagged", (hhmm < "08:00") | (hhmm > "18:00") | F.dayofweek(ts).isin(1, 7))


def audit_business_hours(spark: SparkSession, base: str) -> DataFrame:
    m = read_members(spark, base).select("card_id", "member_id", F.col("member_joining_dt").alias("changed_at"))
    return business_hours_flags(m, "changed_at")


def truncate_staff_copy(spark: SparkSession, base: str) -> DataFrame:
    """Copy staff to a managed table, truncate it, keep its (empty) contents, then drop it twice."""
    name = table_name("staff_copy")
    staff(spark, base).write.saveAsTable(name)
    spark.sql(f"TRUNCATE TABLE {name}")
    emptied = spark.table(name).checkpoint()
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    return emptied


COMMENTS = {
    "staff": "Employees, one row per employment record",
    "departments": "Departments with their manager and location",
    "job_history": "Past jobs of employees, one row per job held",
    "work_locations": "Office addresses with country and region",
}


def create_workforce_tables(spark: SparkSession, base: str) -> DataFrame:
    """Create the typed tables with table and column comments, load them, and describe them.

    They are named ``workforce_<table>``; a rerun replaces them.
    """
    from .tables import SCHEMAS

    rows = []
    for name, schema in SCHEMAS.items():
        tname = f"workforce_{name.removeprefix('work_')}"
        spark.sql(f"DROP TABLE IF EXISTS {tname}")
        cols = ", ".join(f"{f.name} {f.dataType.simpleString()} COMMENT '{f.name.replace('_', ' ')}'" for f in schema)
        spark.sql(f"CREATE TABLE {tname} ({cols}) USING parquet LOCATION '{work_dir(spark, name)}' "
                  f"COMMENT '{COMMENTS[name]}'")
        spark.read.schema(schema).parquet(f"{base.rstrip('/')}/{name}.parquet").write.insertInto(tname)
        rows.append(spark.sql(f"DESCRIBE TABLE {tname}").where(~F.col("col_name").startswith("#")).select(
            F.lit(tname).alias("table_name"), F.col("col_name").alias("column_name"), "data_type", "comment"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


RAISE_SALARIES_SQL = """
SELECT employee_id, job_id, hire_date,
  CASE WHEN job_id = 'DV_PROG' THEN CAST(round(salary * 1.10, 2) AS DECIMAL(8,2)) ELSE salary END AS salary,
  commission_pct, department_id FROM staff
"""

DELETE_LOW_SQL = "SELECT employee_id, hire_date, salary FROM staff WHERE NOT coalesce(salary < 3000, false)"

NEXT_KEYS_SQL = """
SELECT (SELECT coalesce(max(location_id), 0) FROM work_locations) + seq AS location_id, city, country_id
FROM (VALUES (1, 'Northgate', 'ZZ'), (2, 'Southgate', 'ZZ'), (3, 'Eastgate', 'ZZ')) t(seq, city, country_id)
"""

LITERAL_LOCATIONS_SQL = """
SELECT * FROM work_locations UNION ALL
SELECT 99000, NULL, NULL, 'Harborview', NULL, 'ZZ', NULL, NULL, NULL UNION ALL
SELECT 99100, NULL, NULL, 'Millbrook', NULL, 'ZZ', NULL, NULL, NULL
"""

ARCHIVE_SQL = "SELECT * FROM job_history WHERE end_date < DATE '2010-01-01'"

AUDIT_SQL = """
SELECT card_id, member_id, member_joining_dt AS changed_at,
  strftime(member_joining_dt, '%H:%M') < '08:00' OR strftime(member_joining_dt, '%H:%M') > '18:00'
  OR dayofweek(member_joining_dt) IN (0, 6) AS flagged
FROM card_members
"""

BACKUP_RESTORE_SQL = "SELECT * FROM staff"
TRUNCATE_SQL = "SELECT * FROM staff WHERE false"

CAPTURE_HISTORY_SQL = f"""
WITH c AS ({DEDUP_STAFF_SQL}), h AS (SELECT employee_id, max(end_date) le FROM job_history GROUP BY employee_id)
SELECT c.employee_id, coalesce(h.le, c.hire_date) AS start_date, DATE '2025-07-01' AS end_date, c.job_id, c.department_id
FROM c LEFT JOIN h ON c.employee_id = h.employee_id
WHERE c.prev_department_id IS NOT NULL AND c.department_id IS DISTINCT FROM c.prev_department_id
"""

SEQUENCE_KEYS_SQL = f"""
SELECT CAST(207 + row_number() OVER (ORDER BY hire_date, employee_id) - 1 AS BIGINT) AS new_id, employee_id, hire_date
FROM ({DEDUP_STAFF_SQL})
"""

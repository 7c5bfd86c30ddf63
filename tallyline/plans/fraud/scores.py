"""Parse the weekly credit-score file into one score per member.

Each line, with trailing white space removed, must be 1 to 18 digits, a comma and
a non-negative number; anything else is rejected. A member on several valid lines
gets the highest score. Every refresh replaces the score table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ...session import work_dir
from ...sources.tables import write_bucketed
from .schemas import SCORE_LINES

LINE_PATTERN = r"^(\d{1,18}),(\d+(\.\d+)?)$"


def read_score_lines(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.schema(SCORE_LINES).parquet(f"{base.rstrip('/')}/score_lines.parquet")


def _trimmed(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_t", F.regexp_replace(F.col("line"), r"\s+$", ""))


def parse_scores(lines: DataFrame) -> DataFrame:
    """(member_id, score): the highest valid score of each member."""
    valid = _trimmed(lines).where(F.col("_t").rlike(LINE_PATTERN))
    return valid.groupBy(F.regexp_extract("_t", LINE_PATTERN, 1).cast("long").alias("member_id")).agg(
        F.max(F.regexp_extract("_t", LINE_PATTERN, 2).cast("double")).alias("score")
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    return (
        _trimmed(lines)
        .where(~F.col("_t").rlike(LINE_PATTERN) | F.col("_t").isNull())
        .select("line_no", "line", F.lit("malformed").alias("reason"))
    )


def run_score_refresh(spark: SparkSession, lines: DataFrame, out_dir: str, table: str | None = None) -> dict[str, str]:
    """Overwrite the score table (bucketed by member_id into 4 when ``table`` is named) and its rejects."""
    paths = {"scores": f"{out_dir}/scores", "rejects": f"{out_dir}/score_rejects"}
    scores = parse_scores(lines)
    if table:
        write_bucketed(scores, table, "member_id", 4, paths["scores"])
    else:
        scores.write.mode("overwrite").parquet(paths["scores"])
    rejected_lines(lines).write.mode("overwrite").parquet(paths["rejects"])
    return paths


def import_member_scores(spark: SparkSession, base: str) -> DataFrame:
    paths = run_score_refresh(spark, read_score_lines(spark, base), work_dir(spark, "import_member_scores"))
    return spark.read.parquet(paths["scores"])


def member_score_weekly_job(spark: SparkSession, base: str, name: str = "member_score") -> DataFrame:
    """Weekly full refresh into the bucketed score table; a rerun leaves one copy."""
    run_score_refresh(spark, read_score_lines(spark, base), work_dir(spark, "member_score_weekly_job"), table=name)
    return spark.table(name)


def score_files_table(spark: SparkSession, folder: str, name: str = "score_files") -> DataFrame:
    """Make a folder of score files readable as the table ``name``: member_id, score, and bad_line for malformed lines.

    Lines end with a line feed only, and every line is a row. The table is a view over the files, so those that land later appear too.
    """
    lines = f"{name}_lines"
    spark.sql(f"DROP TABLE IF EXISTS {lines}")
    spark.sql(f"CREATE TABLE {lines} (value STRING) USING text OPTIONS (lineSep '\\n') LOCATION '{folder}'")
    pattern = LINE_PATTERN.replace("\\", "\\\\")
    spark.sql(f"""
        CREATE OR REPLACE VIEW {name} AS
        SELECT CASE WHEN good THEN CAST(regexp_extract(line, '{pattern}', 1) AS BIGINT) END AS member_id,
               CASE WHEN good THEN CAST(regexp_extract(line, '{pattern}', 2) AS DOUBLE) END AS score,
               CASE WHEN NOT good THEN line END AS bad_line
        FROM (SELECT line, line RLIKE '{pattern}' AS good
              FROM (SELECT regexp_replace(value, '\\\\s+$', '') AS line FROM {lines}))""")
    return spark.table(name)


# DuckDB reference: one score per member.
MEMBER_SCORES_SQL = r"""
WITH t AS (SELECT regexp_replace(line, '\s+$', '') AS l FROM score_lines)
SELECT CAST(regexp_extract(l, '^(\d{1,18}),(\d+(\.\d+)?)$', 1) AS BIGINT) AS member_id,
       max(CAST(regexp_extract(l, '^(\d{1,18}),(\d+(\.\d+)?)$', 2) AS DOUBLE)) AS score
FROM t WHERE regexp_full_match(l, '\d{1,18},\d+(\.\d+)?') GROUP BY 1
"""

"""Card holder details: incremental import, the published one-row-per-card table and the support view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ...operators.dedup import keep_first
from ...operators.ordering import asc, desc
from ...session import work_dir
from ...sources.tables import write_bucketed
from .schemas import MEMBERS
from .scores import MEMBER_SCORES_SQL, parse_scores, read_score_lines

CARD_ORDER = [desc("member_id"), desc("card_purchase_dt"), desc("member_joining_dt"), asc("city"), asc("country")]


def read_members(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.schema(MEMBERS).parquet(f"{base.rstrip('/')}/card_members.parquet")


def rows_above_mark(source: DataFrame, last: int) -> DataFrame:
    """Source rows with member_id above the high-water mark (pushed down to the scan)."""
    return source.where(F.col("member_id") > F.lit(last))


def high_water_mark(spark: SparkSession, target_path: str) -> int:
    """Largest member_id already in the target folder, 0 when it is empty or absent."""
    try:
        row = spark.read.parquet(target_path).agg(F.max("member_id")).first()
    except Exception as err:  # a missing folder is an empty target
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return 0
        raise
    return int(row[0]) if row and row[0] is not None else 0


def append_new_members(spark: SparkSession, source: DataFrame, target_path: str) -> DataFrame:
    """Append rows above the target's high-water mark; return the rows appended."""
    last = high_water_mark(spark, target_path)
    new = rows_above_mark(source, last)
    new.write.mode("append").parquet(target_path)
    return new


def import_member_details(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Append members above the mark of ``target`` and return them; a fresh folder takes all."""
    target = target or work_dir(spark, "import_member_details") + "/member_details"
    return append_new_members(spark, read_members(spark, base), target)


def card_details(members: DataFrame) -> DataFrame:
    """One row per card: highest member_id, latest purchase and joining dates, lowest city and country."""
    return keep_first(members, ["card_id"], CARD_ORDER)


def load_member_details(spark: SparkSession, base: str, name: str = "member_details") -> DataFrame:
    """Publish card details bucketed by card_id into 4 buckets, replacing the previous table."""
    write_bucketed(card_details(read_members(spark, base)), name, "card_id", 4,
                   work_dir(spark, "load_member_details"))
    return spark.table(name)


def support_view(details: DataFrame, scores: DataFrame) -> DataFrame:
    """Card details with the holder's current score (null when the member has none)."""
    return card_details(details).join(scores, "member_id", "left").select(
        "card_id", "member_id", "member_joining_dt", "card_purchase_dt", "country", "city", "score"
    )


def member_support_view(spark: SparkSession, base: str) -> DataFrame:
    return support_view(read_members(spark, base), parse_scores(read_score_lines(spark, base)))


# DuckDB reference: one row per card.
CARD_DETAILS_SQL = r"""
SELECT card_id, member_id, member_joining_dt, card_purchase_dt, country, city FROM (
  SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY member_id DESC NULLS LAST,
    card_purchase_dt DESC NULLS LAST, member_joining_dt DESC NULLS LAST, city NULLS LAST, country NULLS LAST) rn
  FROM card_members) WHERE rn = 1
"""

# DuckDB reference: card details with the member's score.
MEMBER_SUPPORT_VIEW_SQL = f"""
WITH d AS ({CARD_DETAILS_SQL}), s AS ({MEMBER_SCORES_SQL})
SELECT d.card_id, d.member_id, d.member_joining_dt, d.card_purchase_dt, d.country, d.city, s.score
FROM d LEFT JOIN s ON d.member_id = s.member_id
"""

# DuckDB reference: the first import into an empty target appends every source row.
FIRST_IMPORT_SQL = "SELECT * FROM card_members WHERE member_id > 0"

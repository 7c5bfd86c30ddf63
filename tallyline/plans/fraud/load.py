"""Load staged card swipes into the typed transaction table.

Staged rows keep their time as text. A row is loaded when its time, with
surrounding white space removed, is exactly ``dd-MM-yyyy HH:mm:ss`` naming a real
instant and its amount is present; other rows go to rejects with a reason. One
row is kept per (card, instant): highest amount, then lowest pos_id, member_id,
postcode and status, nulls last. The rule is a deterministic function of the
staged rows, so loading twice gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ...functions.dates import DAY_FIRST, strict_timestamp
from ...operators.dedup import keep_first
from ...operators.filters import rows_where
from ...operators.ordering import asc, desc
from ...session import work_dir
from .common import postcode_text, strip_blanks
from .schemas import STAGING, TRANSACTION_COLUMNS

REPEAT_ORDER = [desc("amount"), asc("pos_id"), asc("member_id"), asc("postcode"), asc("status")]


def read_staging(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.schema(STAGING).parquet(f"{base.rstrip('/')}/card_txn_staging.parquet")


def classify_staged(staging: DataFrame) -> DataFrame:
    """Staged rows with the parsed instant ``_ts`` and ``reject_reason`` (null when valid)."""
    stripped = staging.withColumn("_text", strip_blanks(F.col("transaction_dt")))
    return stripped.withColumn("_ts", strict_timestamp(F.col("_text"), DAY_FIRST)).drop("_text").withColumn(
        "reject_reason",
        F.when(F.col("_ts").isNull(), F.lit("bad_time")).when(F.col("amount").isNull(), F.lit("no_amount")),
    )


def typed_rows(classified: DataFrame) -> DataFrame:
    """Valid staged rows in the transaction schema, repeats still present."""
    return rows_where(
        classified,
        F.col("reject_reason").isNull(),
        "card_id",
        F.col("_ts").alias("transaction_dt"),
        "member_id",
        F.col("amount").cast("decimal(18,3)").alias("amount"),
        postcode_text(F.col("postcode")).alias("postcode"),
        "pos_id",
        F.upper(strip_blanks(F.col("status"))).alias("status"),
    )


def clean_transactions(staging: DataFrame) -> DataFrame:
    """The loaded transaction table: one row per (card_id, transaction_dt)."""
    return without_repeats(typed_rows(classify_staged(staging)))


def latest_transactions(staging: DataFrame, n: int) -> DataFrame:
    """The ``n`` newest rows of each card in the loaded transaction table.

    Repeats share their time, so they are settled among the rows of each card's ``n`` latest times only. The rest of the history
    isn't dealt out by card and time.
    """
    newest = Window.partitionBy("card_id").orderBy(F.col("transaction_dt").desc())
    rows = typed_rows(classify_staged(staging)).withColumn("_time", F.dense_rank().over(newest))
    return without_repeats(rows.where(F.col("_time") <= n))


def without_repeats(rows: DataFrame) -> DataFrame:
    return keep_first(rows, ["card_id", "transaction_dt"], REPEAT_ORDER, combine=False).select(
        *TRANSACTION_COLUMNS
    )


def rejected_rows(staging: DataFrame) -> DataFrame:
    return classify_staged(staging).where(F.col("reject_reason").isNotNull()).drop("_ts")


def load_counts(staging: DataFrame) -> DataFrame:
    """(stage, n_rows) for staged, rejected, repeats and loaded; staged = rejected + repeats + loaded.

    Two aggregations unioned: no join, and the per-key counts are combined map-side.
    """
    classified = classify_staged(staging)
    totals = classified.agg(
        F.count(F.lit(1)).alias("staged"), F.count_if(F.col("reject_reason").isNotNull()).alias("rejected")
    )
    per_key = classified.where(F.col("reject_reason").isNull()).groupBy("card_id", "_ts").count()
    kept = per_key.agg(
        F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long").alias("repeats"),
        F.count(F.lit(1)).alias("loaded"),
    )
    a = totals.unpivot([], ["staged", "rejected"], "stage", "n_rows")
    b = kept.unpivot([], ["repeats", "loaded"], "stage", "n_rows")
    return a.unionByName(b).select("stage", F.col("n_rows").cast("long"))


def run_load(staging: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the transaction table, its rejects and the load counts under ``out_dir``.

    Each output replaces an earlier load. The table is clustered by card and time, so
    card-prefix reads skip most files and a busy card spreads over several. The counts
    are those of the written tables, which Parquet keeps in its footers.
    """
    paths = {name: f"{out_dir}/{name}" for name in ("transactions", "rejects", "load_counts")}
    (
        clean_transactions(staging)
        .repartitionByRange("card_id", "transaction_dt")
        .sortWithinPartitions("card_id", "transaction_dt")
        .write.mode("overwrite")
        .parquet(paths["transactions"])
    )
    rejected_rows(staging).write.mode("overwrite").parquet(paths["rejects"])
    spark = staging.sparkSession
    staged = staging.count()
    loaded, rejected = (spark.read.parquet(paths[name]).count() for name in ("transactions", "rejects"))
    counts = {"staged": staged, "rejected": rejected, "repeats": staged - rejected - loaded, "loaded": loaded}
    (spark.createDataFrame(list(counts.items()), "stage string, n_rows long").coalesce(1)
     .write.mode("overwrite").parquet(paths["load_counts"]))
    return paths


def load_card_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Run the load into a fresh folder and return the written transaction table."""
    paths = run_load(read_staging(spark, base), work_dir(spark, "load_card_transactions"))
    return spark.read.parquet(paths["transactions"])


def reconcile_load_counts(spark: SparkSession, base: str) -> DataFrame:
    return load_counts(read_staging(spark, base))


# DuckDB reference: the loaded transaction table.
LOADED_TRANSACTIONS_SQL = r"""
WITH parsed AS (
  SELECT *, CASE WHEN regexp_full_match(trim(transaction_dt, E' \t\r\n'), '\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}')
            THEN try_strptime(trim(transaction_dt, E' \t\r\n'), '%d-%m-%Y %H:%M:%S') END AS ts
  FROM card_txn_staging
), valid AS (
  SELECT card_id, ts AS transaction_dt, member_id, CAST(amount AS DECIMAL(18,3)) AS amount,
         CASE WHEN length(CAST(postcode AS VARCHAR)) >= 5 THEN CAST(postcode AS VARCHAR)
              ELSE lpad(CAST(postcode AS VARCHAR), 5, '0') END AS postcode,
         pos_id, upper(trim(status, E' \t\r\n')) AS status
  FROM parsed WHERE ts IS NOT NULL AND amount IS NOT NULL
)
SELECT card_id, transaction_dt, member_id, amount, postcode, pos_id, status FROM (
  SELECT *, row_number() OVER (PARTITION BY card_id, transaction_dt
     ORDER BY amount DESC NULLS LAST, pos_id NULLS LAST, member_id NULLS LAST, postcode NULLS LAST, status NULLS LAST) AS rn
  FROM valid) WHERE rn = 1
"""

# DuckDB reference: staged, rejected, repeats and loaded counts.
LOAD_COUNTS_SQL = r"""
WITH parsed AS (
  SELECT *, CASE WHEN regexp_full_match(trim(transaction_dt, E' \t\r\n'), '\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}')
            THEN try_strptime(trim(transaction_dt, E' \t\r\n'), '%d-%m-%Y %H:%M:%S') END AS ts
  FROM card_txn_staging
), v AS (SELECT * FROM parsed WHERE ts IS NOT NULL AND amount IS NOT NULL)
SELECT 'staged' AS stage, CAST(count(*) AS BIGINT) AS n_rows FROM card_txn_staging
UNION ALL SELECT 'rejected', CAST(count(*) AS BIGINT) FROM parsed WHERE ts IS NULL OR amount IS NULL
UNION ALL SELECT 'repeats', CAST((SELECT count(*) FROM v) - (SELECT count(*) FROM (SELECT DISTINCT card_id, ts FROM v)) AS BIGINT)
UNION ALL SELECT 'loaded', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT card_id, ts FROM v)
"""

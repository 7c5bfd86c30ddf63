"""Per-card views over the loaded transaction table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ...functions.dates import hours_between
from ...operators.sequence import hour_bucket, last_before
from .load import LOADED_TRANSACTIONS_SQL, clean_transactions, read_staging
from .profile import latest_per_card

FLEET_CARD = 5100000000000777


def _txns(spark: SparkSession, base: str) -> DataFrame:
    return clean_transactions(read_staging(spark, base))


def latest_ten_per_card(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    return latest_per_card(_txns(spark, base), n).select(
        "card_id", "transaction_dt", F.col("txn_rank").cast("int"), "member_id", "amount", "postcode", "pos_id", "status"
    )


def with_latest_postcode(txns: DataFrame) -> DataFrame:
    """Each transaction with its card's newest postcode, null when that row's postcode is null.

    The newest postcode is a per-card aggregate (combined map-side), joined back on
    card_id; adaptive execution splits the join partition of a hot card.
    """
    latest = txns.groupBy("card_id").agg(F.max_by("postcode", "transaction_dt").alias("latest_postcode"))
    return txns.select("card_id", "transaction_dt", "postcode").join(latest, "card_id")


def card_latest_postcode(spark: SparkSession, base: str) -> DataFrame:
    return with_latest_postcode(_txns(spark, base))


def amount_stats(txns: DataFrame) -> DataFrame:
    return txns.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("amount").cast("double")).alias("mean_amount"),
        F.stddev_samp(F.col("amount").cast("double")).alias("sd_amount"),
    )


def card_amount_stddev(spark: SparkSession, base: str) -> DataFrame:
    return amount_stats(_txns(spark, base))


def elapsed_since_previous(txns: DataFrame, bucket_hours: int = 24) -> DataFrame:
    """Hours since the same card's previous transaction, exact and truncated toward zero."""
    prev = last_before(
        txns.select("card_id", "transaction_dt"),
        "card_id",
        ["transaction_dt"],
        F.struct(F.col("transaction_dt").alias("ts")),
        F.lit(True),
        hour_bucket(F.col("transaction_dt"), bucket_hours),
        "_prev",
    )
    hours = hours_between(F.col("prev_dt"), F.col("transaction_dt"))
    return prev.select("card_id", "transaction_dt", F.col("_prev.ts").alias("prev_dt")).select(
        "card_id", "transaction_dt", "prev_dt", hours.alias("hours"), F.floor(hours).cast("long").alias("whole_hours")
    )


def swipe_elapsed_hours(spark: SparkSession, base: str) -> DataFrame:
    return elapsed_since_previous(_txns(spark, base))


def row_keys(txns: DataFrame) -> DataFrame:
    """Ledger row key ``card_id~yyyy-MM-dd HH:mm:ss``."""
    key = F.concat_ws("~", F.col("card_id").cast("string"), F.date_format("transaction_dt", "yyyy-MM-dd HH:mm:ss"))
    return txns.select(key.alias("row_key"), "card_id", "transaction_dt", "amount", "status")


def rows_of_card(keyed: DataFrame, card: int) -> DataFrame:
    """Rows whose key starts with ``card~``; the separator keeps longer card numbers out."""
    return keyed.where(F.col("row_key").startswith(f"{card}~"))


def card_row_keys(spark: SparkSession, base: str, card: int = FLEET_CARD) -> DataFrame:
    # The filter on the card reaches the scan; the one on the key could not.
    staged = read_staging(spark, base).where(F.col("card_id") == card)
    return rows_of_card(row_keys(clean_transactions(staged)), card)


LATEST_TEN_SQL = f"""
SELECT card_id, transaction_dt, CAST(txn_rank AS INTEGER) AS txn_rank, member_id, amount, postcode, pos_id, status FROM (
  SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY transaction_dt DESC) AS txn_rank
  FROM ({LOADED_TRANSACTIONS_SQL})) WHERE txn_rank <= 10
"""

LATEST_POSTCODE_SQL = f"""
WITH t AS ({LOADED_TRANSACTIONS_SQL})
SELECT card_id, transaction_dt, postcode,
       first_value(postcode) OVER (PARTITION BY card_id ORDER BY transaction_dt DESC) AS latest_postcode
FROM t
"""

AMOUNT_STATS_SQL = f"""
SELECT card_id, count(*) AS n, avg(CAST(amount AS DOUBLE)) AS mean_amount,
       stddev_samp(CAST(amount AS DOUBLE)) AS sd_amount
FROM ({LOADED_TRANSACTIONS_SQL}) GROUP BY card_id
"""

ELAPSED_HOURS_SQL = f"""
WITH t AS (SELECT card_id, transaction_dt,
  lag(transaction_dt) OVER (PARTITION BY card_id ORDER BY transaction_dt) AS prev_dt
  FROM ({LOADED_TRANSACTIONS_SQL}))
SELECT card_id, transaction_dt, prev_dt,
       date_diff('microsecond', prev_dt, transaction_dt) / 3600000000.0 AS hours,
       CAST(trunc(date_diff('microsecond', prev_dt, transaction_dt) / 3600000000.0) AS BIGINT) AS whole_hours
FROM t
"""

CARD_ROW_KEYS_SQL = f"""
SELECT CAST(card_id AS VARCHAR) || '~' || strftime(transaction_dt, '%Y-%m-%d %H:%M:%S') AS row_key,
       card_id, transaction_dt, amount, status
FROM ({LOADED_TRANSACTIONS_SQL}) WHERE starts_with(CAST(card_id AS VARCHAR) || '~', '{FLEET_CARD}~')
"""

EXPORTED_TRANSACTIONS_SQL = f"""
SELECT card_id, member_id, amount, postcode, pos_id, transaction_dt, status FROM ({LOADED_TRANSACTIONS_SQL})
"""

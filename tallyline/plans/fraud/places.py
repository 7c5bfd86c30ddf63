"""Places where cards may have been copied: many cards used there were defrauded soon after.

A card with a large share of all swipes spreads over as many tasks as it has days, and each card counts once per place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ...functions.dates import epoch_micros
from ...operators.sequence import hour_bucket, last_before
from .load import LOADED_TRANSACTIONS_SQL, clean_transactions, read_staging

#: Days within which a fraud is put down to an earlier genuine swipe.
DAYS = 30


def with_next_fraud(txns: DataFrame) -> DataFrame:
    """Add ``next_fraud``: the time of the same card's first fraud after each transaction."""
    backwards = txns.withColumn("_back", -epoch_micros(F.col("transaction_dt")))
    found = last_before(backwards, "card_id", ["_back"], F.struct(F.col("transaction_dt").alias("ts")), F.col("status") == "FRAUD",
                        -hour_bucket(F.col("transaction_dt"), 24), "_next")
    return found.withColumn("next_fraud", F.col("_next.ts")).drop("_back", "_next")


def places_before_fraud(txns: DataFrame, days: int = DAYS) -> DataFrame:
    """Per postcode, the cards with a genuine swipe there and those of them defrauded within ``days`` of one.

    ``times_usual`` compares the place's share of defrauded cards with that of all places together (null without any fraud).
    ``first_visit`` and ``last_visit`` are the earliest and latest genuine swipes that such a fraud followed. Swipes without a
    postcode belong to no place.
    """
    # Read twice when looking for the next fraud, so the swipes are cleaned once before.
    swipes = txns.select("card_id", "transaction_dt", "postcode", "status").checkpoint()
    visits = with_next_fraud(swipes).where("status = 'GENUINE' and postcode is not null")
    followed = F.when(F.col("next_fraud") <= F.col("transaction_dt") + F.expr(f"interval {int(days)} days"), F.col("transaction_dt"))
    cards = visits.groupBy("postcode", "card_id").agg(F.min(followed).alias("first_visit"), F.max(followed).alias("last_visit"))
    places = cards.groupBy("postcode").agg(
        F.count("*").alias("n_cards"), F.count("first_visit").alias("n_defrauded"),
        F.min("first_visit").alias("first_visit"), F.max("last_visit").alias("last_visit")).checkpoint()
    usual = places.agg(F.sum("n_defrauded") / F.sum("n_cards")).first()[0]
    share = F.col("n_defrauded") / F.col("n_cards")
    return places.select("postcode", "n_cards", "n_defrauded", share.alias("share"),
                         (share / F.lit(usual or None).cast("double")).alias("times_usual"), "first_visit", "last_visit")


def card_use_before_fraud(spark: SparkSession, base: str) -> DataFrame:
    """Places of the loaded history by the share of their cards that were defrauded within 30 days."""
    return places_before_fraud(clean_transactions(read_staging(spark, base)))


PLACES_BEFORE_FRAUD_SQL = f"""
WITH t AS ({LOADED_TRANSACTIONS_SQL}), frauds AS (SELECT card_id, transaction_dt AS ts FROM t WHERE status = 'FRAUD'),
visits AS (
  SELECT postcode, card_id, CASE WHEN EXISTS (
      SELECT 1 FROM frauds f WHERE f.card_id = t.card_id AND f.ts > transaction_dt AND f.ts <= transaction_dt + INTERVAL 30 DAY)
    THEN transaction_dt END AS followed
  FROM t WHERE status = 'GENUINE' AND postcode IS NOT NULL
), places AS (
  SELECT postcode, count(DISTINCT card_id) AS n_cards, count(DISTINCT card_id) FILTER (followed IS NOT NULL) AS n_defrauded,
         min(followed) AS first_visit, max(followed) AS last_visit
  FROM visits GROUP BY postcode
)
SELECT postcode, n_cards, n_defrauded, n_defrauded / n_cards AS share,
       n_defrauded / n_cards / nullif((SELECT sum(n_defrauded) / sum(n_cards) FROM places), 0) AS times_usual, first_visit, last_visit
FROM places
"""

"""Card profiles and the card lookup.

A profile holds, per card and member, the upper control limit (UCL) of spending
from the card's ten latest transactions (mean plus three sample deviations,
rounded), the member's credit score, and the last transaction time and postcode.
The lookup keeps one profile per card and is refreshed by a keyed upsert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ...operators.dedup import keep_first
from ...operators.ordering import desc
from ...operators.upsert import keyed_upsert
from ...session import table_name, work_dir
from ...sources.tables import write_bucketed
from .load import LOADED_TRANSACTIONS_SQL, clean_transactions, latest_transactions, read_staging
from .scores import MEMBER_SCORES_SQL, parse_scores, read_score_lines

LOOKUP_COLUMNS = ["card_id", "member_id", "ucl", "score", "last_txn_time", "last_txn_zip"]
LOOKUP_ORDER = [desc("last_txn_time"), desc("member_id")]
#: Latest transactions of a card that its profiles are made of.
PROFILED = 10
#: Transaction columns that profiles are made of.
PROFILED_COLUMNS = ["card_id", "member_id", "amount", "postcode", "transaction_dt"]


def latest_per_card(txns: DataFrame, n: int = 10, name: str = "txn_rank") -> DataFrame:
    """The ``n`` newest transactions of each card, ranked from 1.

    The filter on the rank sits directly on a rank-only window, so Spark plans a
    window group limit: each map task keeps at most ``n`` rows per card before the
    shuffle, and a card with millions of rows ships only its top ``n`` per task.
    """
    w = Window.partitionBy("card_id").orderBy(F.col("transaction_dt").desc())
    return txns.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)


def card_profile_rows(txns: DataFrame, scores: DataFrame, n: int = PROFILED, sigmas: float = 3.0) -> DataFrame:
    """Profiles per (card_id, member_id) from loaded transactions and member scores."""
    top = latest_per_card(txns.select(*PROFILED_COLUMNS), n, "_rank")
    by_card = Window.partitionBy("card_id")
    top = top.withColumn("last_txn_zip", F.max_by("postcode", "transaction_dt").over(by_card))
    kept = top.join(scores, "member_id")
    kept = kept.withColumn("_sd", F.stddev_samp(F.col("amount").cast("double")).over(by_card))
    return kept.groupBy("card_id", "member_id").agg(
        F.round(F.avg(F.col("amount").cast("double")) + F.lit(sigmas) * F.first("_sd"), 0).alias("ucl"),
        F.max("score").alias("score"),
        F.max("transaction_dt").alias("last_txn_time"),
        F.first("last_txn_zip").alias("last_txn_zip"),
    ).select(*LOOKUP_COLUMNS)


def one_per_card(profiles: DataFrame) -> DataFrame:
    """The lookup row of each card: latest last_txn_time, then highest member_id."""
    return keep_first(profiles.select(*LOOKUP_COLUMNS), ["card_id"], LOOKUP_ORDER)


def merge_lookup(existing: DataFrame, fresh: DataFrame) -> DataFrame:
    """Keyed upsert on card_id: the later last_txn_time wins, the fresh row wins ties."""
    return keyed_upsert(existing.select(*LOOKUP_COLUMNS), one_per_card(fresh), ["card_id"],
                        [desc("last_txn_time"), desc("_fresh")])


def card_lookup(spark: SparkSession, base: str) -> DataFrame:
    """The lookup built from all loaded transactions and current scores."""
    return one_per_card(card_profile(spark, base))


def card_profile(spark: SparkSession, base: str) -> DataFrame:
    return card_profile_rows(latest_transactions(read_staging(spark, base), PROFILED), parse_scores(read_score_lines(spark, base)))


def refresh_card_lookup(spark: SparkSession, base: str, cutoff: str = "2025-06-01 00:00:00") -> DataFrame:
    """Build a lookup from transactions before ``cutoff``, then merge fresh profiles into it.

    The merged lookup is written bucketed by card_id into 8 buckets. Both profiles read one cleaned copy
    of the transactions.
    """
    out = work_dir(spark, "refresh_card_lookup")
    clean_transactions(read_staging(spark, base)).select(*PROFILED_COLUMNS).write.parquet(f"{out}/transactions")
    txns = spark.read.parquet(f"{out}/transactions")
    scores = parse_scores(read_score_lines(spark, base))
    older = txns.where(F.col("transaction_dt") < F.lit(cutoff).cast("timestamp_ntz"))
    name = table_name("card_lookup")
    write_bucketed(one_per_card(card_profile_rows(older, scores)), name, "card_id", 8, f"{out}/lookup")
    fresh = card_profile_rows(txns, scores)
    write_bucketed(merge_lookup(spark.table(name), fresh), name, "card_id", 8, f"{out}/lookup", reads_itself=True)
    return spark.table(name)


def card_profile_sql(txn_sql: str) -> str:
    """DuckDB reference for card profiles over the transactions of ``txn_sql``."""
    return f"""
WITH t AS ({txn_sql}), s AS ({MEMBER_SCORES_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY transaction_dt DESC) rn FROM t),
top AS (SELECT * FROM r WHERE rn <= 10),
z AS (SELECT card_id, postcode AS last_txn_zip FROM r WHERE rn = 1),
k AS (SELECT top.*, s.score FROM top JOIN s USING (member_id)),
sd AS (SELECT card_id, stddev_samp(CAST(amount AS DOUBLE)) sd FROM k GROUP BY card_id)
SELECT k.card_id, k.member_id,
       round(avg(CAST(k.amount AS DOUBLE)) + 3 * any_value(sd.sd), 0) AS ucl,
       max(k.score) AS score, max(k.transaction_dt) AS last_txn_time, any_value(z.last_txn_zip) AS last_txn_zip
FROM k JOIN sd USING (card_id) JOIN z USING (card_id)
GROUP BY k.card_id, k.member_id
"""


def card_lookup_sql(txn_sql: str) -> str:
    """DuckDB reference for the lookup: one profile per card."""
    return f"""
SELECT card_id, member_id, ucl, score, last_txn_time, last_txn_zip FROM (
  SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY last_txn_time DESC, member_id DESC) rn
  FROM ({card_profile_sql(txn_sql)})) WHERE rn = 1
"""


CARD_PROFILE_SQL = card_profile_sql(LOADED_TRANSACTIONS_SQL)
CARD_LOOKUP_SQL = card_lookup_sql(LOADED_TRANSACTIONS_SQL)

# DuckDB reference: a lookup from transactions before the cutoff, merged with fresh profiles.
REFRESHED_LOOKUP_SQL = f"""
WITH e AS ({card_lookup_sql(f"SELECT * FROM ({LOADED_TRANSACTIONS_SQL}) WHERE transaction_dt < TIMESTAMP '2025-06-01 00:00:00'")}),
f AS ({CARD_LOOKUP_SQL}),
u AS (SELECT *, 0 AS fresh FROM e UNION ALL SELECT *, 1 AS fresh FROM f)
SELECT card_id, member_id, ucl, score, last_txn_time, last_txn_zip FROM (
  SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY last_txn_time DESC, fresh DESC) rn FROM u) WHERE rn = 1
"""

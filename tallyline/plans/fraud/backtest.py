"""The fraud rules replayed over history: each transaction judged by what its card's earlier ones told at that moment.

What was known is the card profile made of the strictly earlier transactions: spending of the ten latest, the credit score
of the member who last used the card, and its last time and place. Comparing the verdicts with the recorded status shows
how many frauds the rules would have caught, and how many honest customers they would have stopped.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ...functions.dates import hours_between
from ...functions.geo import haversine_km
from ...operators.sequence import hour_bucket, with_rows_before
from ...session import work_dir
from .load import clean_transactions, read_staging
from .scores import parse_scores, read_score_lines
from .scoring import MAX_SPEED_KMH, MIN_SCORE, read_geo

PROFILE_ROWS = 10
SIGMAS = 3


def known_before(txns: DataFrame, scores: DataFrame, n: int = PROFILE_ROWS, segment_rows: int = 4096) -> DataFrame:
    """Transactions with the card's profile as of just before each of them.

    Adds score, mean and sd of amounts (their spending limit is mean plus some sd), last_txn_time and last_txn_zip. All are null
    where no earlier transaction, of the ``n`` latest, is by a member with a score.
    """
    cut = with_rows_before(txns, "card_id", "transaction_dt", hour_bucket(F.col("transaction_dt"), 24), n, segment_rows).join(
        scores.withColumnRenamed("score", "_score"), "member_id", "left")
    in_time = Window.partitionBy("card_id", "_segment").orderBy("transaction_dt")
    rated = F.when(F.col("_score").isNotNull(), F.struct(
        "member_id", F.col("amount").cast("double").alias("amount"), F.col("_score").alias("score"), "transaction_dt"))
    seen = cut.withColumns({
        **{f"_{i}": F.lag(rated, i).over(in_time) for i in range(1, n + 1)},
        "_sd": F.stddev_samp(rated["amount"]).over(in_time.rowsBetween(-n, -1)),
        "_zip": F.lag("postcode").over(in_time),
    }).where(~F.col("_carried"))
    own = [F.when(F.col(f"_{i}.member_id") == F.col("_last.member_id"), F.col(f"_{i}.amount")) for i in range(n, 0, -1)]
    total, count = sum(F.coalesce(x, F.lit(0.0)) for x in own), sum(x.isNotNull().cast("int") for x in own)
    return seen.withColumn("_last", F.coalesce(*(f"_{i}" for i in range(1, n + 1)))).select(
        *txns.columns, F.col("_last.score").alias("score"), F.try_divide(total, count).alias("mean"), F.col("_sd").alias("sd"),
        F.col("_last.transaction_dt").alias("last_txn_time"),
        F.when(F.col("_last").isNotNull(), F.col("_zip")).alias("last_txn_zip"))


def with_travel(known: DataFrame, geo: DataFrame) -> DataFrame:
    """Add distance_km and hours since the card's last place, null where a place or time is unknown."""
    here = geo.select("postcode", F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"))
    there = geo.select(F.col("postcode").alias("last_txn_zip"), F.col("latitude").alias("_l_lat"), F.col("longitude").alias("_l_lon"))
    placed = known.join(here, "postcode", "left").join(there, "last_txn_zip", "left")
    return placed.select(
        *known.columns, haversine_km(F.col("_l_lat"), F.col("_l_lon"), F.col("_lat"), F.col("_lon")).alias("distance_km"),
        F.abs(hours_between(F.col("last_txn_time"), F.col("transaction_dt"))).alias("hours"))


def score_fires(min_score: float) -> Column:
    return F.coalesce(F.col("score") < min_score, F.lit(False))


def amount_fires(sigmas: float) -> Column:
    limit = F.round(F.col("mean") + sigmas * F.col("sd"), 0)
    return F.coalesce(F.col("amount").cast("double") > limit, F.lit(False))


def speed_fires(max_speed: float) -> Column:
    return F.coalesce(F.col("distance_km") > max_speed * F.col("hours"), F.lit(False))


def read_known(spark: SparkSession, base: str) -> DataFrame:
    path = work_dir(spark, "judged_history")
    clean_transactions(read_staging(spark, base)).write.parquet(path)
    txns = spark.read.parquet(path)
    return with_travel(known_before(txns, parse_scores(read_score_lines(spark, base))), read_geo(spark, base))


def judge_history(known: DataFrame) -> DataFrame:
    """The three rules and the verdict for each transaction, beside its recorded status."""
    rules = {"score_rule": score_fires(MIN_SCORE), "amount_rule": amount_fires(SIGMAS), "speed_rule": speed_fires(MAX_SPEED_KMH)}
    fraud = F.col("score_rule") | F.col("amount_rule") | F.col("speed_rule")
    return known.withColumns(rules).select("card_id", "transaction_dt", "amount", *rules,
                                           F.when(fraud, "FRAUD").otherwise("GENUINE").alias("verdict"), "status")


def fraud_rule_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Publish the verdict on every transaction, and the number of transactions by recorded status and verdict."""
    out = work_dir(spark, "fraud_rule_backtest")
    judge_history(read_known(spark, base)).write.parquet(f"{out}/verdicts")
    verdicts = spark.read.parquet(f"{out}/verdicts")
    verdicts.groupBy("status", "verdict").agg(F.count("*").alias("transactions")).write.parquet(f"{out}/counts")
    return verdicts


def compare_thresholds(known: DataFrame, min_scores: list[int], sigmas: list[int], max_speeds: list[int]) -> DataFrame:
    """Frauds caught and missed, and false alarms, under each combination of thresholds.

    Transactions are first counted by how many thresholds of each kind they would trip. That table has a few rows per
    recorded status however long the history, and every combination is read off it.
    """
    def tripped(rules: list[Column]) -> Column:
        return sum(rule.cast("int") for rule in rules)

    counts = known.where("status in ('FRAUD', 'GENUINE')").groupBy(
        "status", tripped([score_fires(x) for x in min_scores]).alias("scores"),
        tripped([amount_fires(x) for x in sigmas]).alias("amounts"), tripped([speed_fires(x) for x in max_speeds]).alias("speeds"),
    ).agg(F.count("*").alias("n"), F.sum("amount").alias("amount"))
    # A transaction that trips k thresholds trips the k strictest: the highest scores, fewest sigmas and lowest speeds.
    strictest = [sorted(min_scores, reverse=True), sorted(sigmas), sorted(max_speeds)]
    combinations = F.array(*(F.struct(*(F.lit(v).alias(n) for n, v in zip(("min_score", "sigmas", "max_speed"), values)),
                                      *(F.lit(kind.index(v)).alias(f"_{i}") for i, (kind, v) in enumerate(zip(strictest, values))))
                             for values in product(min_scores, sigmas, max_speeds)))
    each = known.sparkSession.range(1).select(F.explode(combinations).alias("c")).select("c.*")
    alarm = (F.col("scores") > F.col("_0")) | (F.col("amounts") > F.col("_1")) | (F.col("speeds") > F.col("_2"))
    fraud = F.col("status") == "FRAUD"

    def total(column: str, which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col(column))), F.lit(0))

    # Always some hundred rows against the few combinations.
    judged = each.join(F.broadcast(counts), F.lit(True), "left").groupBy("min_score", "sigmas", "max_speed").agg(
        total("n", fraud & alarm).alias("caught"), total("n", fraud & ~alarm).alias("missed"),
        total("n", ~fraud & alarm).alias("false_alarms"), total("n", ~fraud & ~alarm).alias("passed"),
        total("amount", fraud & ~alarm).cast("decimal(28,3)").alias("missed_amount"))
    return judged.withColumns({
        "alarm_precision": F.try_divide("caught", F.col("caught") + F.col("false_alarms")),
        "fraud_recall": F.try_divide("caught", F.col("caught") + F.col("missed"))})


def fraud_threshold_tuning(spark: SparkSession, base: str) -> DataFrame:
    """Frauds caught against false alarms for 27 combinations of thresholds, from one pass over history."""
    return compare_thresholds(read_known(spark, base), [150, 200, 250], [2, 3, 4], [500, 1000, 2000])

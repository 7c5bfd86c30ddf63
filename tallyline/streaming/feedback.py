"""What follows from live verdicts: profiles that learn from them, look-up by card, daily figures and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.fraud.load import clean_transactions, read_staging
from ..plans.fraud.profile import card_profile_rows, one_per_card
from ..plans.fraud.schemas import TRANSACTION_COLUMNS
from ..plans.fraud.scores import parse_scores, read_score_lines
from ..plans.fraud.scoring import prepared_events, read_geo, score_events
from ..session import published_dir, work_dir
from .jobs import scored_run
from .swipes import exists, first_lookup, ledger_rows, ledger_view, publish_profiles


def whole_ledger(history: DataFrame, live: DataFrame) -> DataFrame:
    """One row per card and time; where both hold a swipe, the live row replaces the historic one."""
    older = history.join(live.select("card_id", "transaction_dt"), ["card_id", "transaction_dt"], "left_anti")
    return older.select(*TRANSACTION_COLUMNS).unionByName(live.select(*TRANSACTION_COLUMNS))


def read_ledger(spark: SparkSession, base: str) -> DataFrame:
    """The ledger of history and live verdicts. History is cleaned once, for the first lookup and for the ledger."""
    path = work_dir(spark, "ledger_history")
    clean_transactions(read_staging(spark, base)).write.parquet(path)
    history = spark.read.parquet(path)
    lookup = one_per_card(card_profile_rows(history, parse_scores(read_score_lines(spark, base))))
    run = scored_run(spark, base, "ledger_live", lookup)
    return whole_ledger(history, ledger_view(ledger_rows(spark, run)))


def card_profile_feedback(spark: SparkSession, base: str, profiles: str | None = None) -> DataFrame:
    """Card profiles over genuine swipes only, live ones included.

    One profile per card is published below ``profiles``, from which live runs take their spending limits. By default that is
    ``published_dir(spark, "card_profiles")``.
    """
    genuine = read_ledger(spark, base).where("status = 'GENUINE'")
    path = work_dir(spark, "card_profile_feedback")
    card_profile_rows(genuine, parse_scores(read_score_lines(spark, base))).write.parquet(path)
    rows = spark.read.parquet(path)
    publish_profiles(rows, profiles or published_dir(spark, "card_profiles"))
    return rows


def publish_ledger(ledger: DataFrame, path: str) -> None:
    """Write the ledger under its row key ``card~time``, in key order, so that files cover narrow key ranges.

    Key ranges are found by reading all rows before they are dealt out, so the ledger is made and written once before that.
    """
    spark = ledger.sparkSession
    rows = work_dir(spark, "ledger_rows")
    ledger.write.parquet(rows)
    key = F.concat_ws("~", F.col("card_id").cast("string"), F.date_format("transaction_dt", "yyyy-MM-dd HH:mm:ss"))
    keyed = spark.read.parquet(rows).select(key.alias("row_key"), "card_id", "transaction_dt", "member_id", "amount", "postcode",
                                            "pos_id", "status")
    keyed.repartitionByRange("row_key").sortWithinPartitions("row_key").write.mode("overwrite").parquet(path)


def find_card(ledger: DataFrame, card: int) -> DataFrame:
    """The rows of one card by key prefix. The filter reaches the scan, which skips files of other keys."""
    return ledger.where(F.col("row_key").startswith(f"{card}~"))


def ledger_by_card_prefix(spark: SparkSession, base: str, card: int | None = None, target: str | None = None) -> DataFrame:
    """Publish the whole ledger by key and return it, or only the rows of ``card``.

    If a ledger is already published in ``target``, it is read from there and not built again.
    """
    path = target or work_dir(spark, "ledger_by_card_prefix")
    if not exists(spark, f"{path}/_SUCCESS"):
        publish_ledger(read_ledger(spark, base), path)
    ledger = spark.read.parquet(path)
    return ledger if card is None else find_card(ledger, card)


def fraud_figures(ledger: DataFrame, geo: DataFrame) -> DataFrame:
    """Swipes, frauds and their amounts per day and state; unknown postcodes form a group without a state.

    Swipes are added up per postcode first, so few rows are matched to states.
    """
    fraud = F.coalesce(F.col("status") == "FRAUD", F.lit(False))
    places = ledger.groupBy(F.to_date("transaction_dt").alias("day"), "postcode").agg(
        F.count("*").alias("swipes"), F.sum("amount").alias("amount"), F.count_if(fraud).alias("frauds"),
        F.sum(F.when(fraud, F.col("amount")).otherwise(0)).alias("fraud_amount"))
    return places.join(geo.select("postcode", "state"), "postcode", "left").groupBy("day", "state").agg(
        F.sum("swipes").alias("swipes"), F.sum("amount").cast("decimal(28,3)").alias("amount"),
        F.sum("frauds").alias("frauds"), F.sum("fraud_amount").cast("decimal(28,3)").alias("fraud_amount"))


def daily_fraud_report(spark: SparkSession, base: str) -> DataFrame:
    """Daily fraud figures by state over history and live verdicts."""
    return fraud_figures(read_ledger(spark, base), read_geo(spark, base))


def correct_late_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """The live ledger with verdicts given again in time order, and whether late arrival had made them differ.

    All swipes take part in the new judgement, also those that a later message has replaced in the ledger.
    """
    run = scored_run(spark, base, "correct_late_verdicts_live")
    live = ledger_view(ledger_rows(spark, run)).withColumnRenamed("status", "live_status")
    # Both judgements start from the same lookup, which is built once.
    judged = score_events(prepared_events(spark, base, lookup=first_lookup(spark, run)), "genuine").select("msg_id", "status")
    path = work_dir(spark, "correct_late_verdicts")
    live.join(judged, "msg_id", "left").select(
        "card_id", "transaction_dt", "msg_id", "amount", "postcode", "live_status", "status",
        (F.col("status") != F.col("live_status")).alias("corrected")).write.parquet(path)
    return spark.read.parquet(path)

"""Streaming jobs over a folder of landed swipe messages, each run to completion.

Each function reads the message stream from ``base`` (Parquet files with the
broker's columns), keeps its checkpoint in a fresh work folder, and returns the
final state of its sink as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.dedup import keep_first
from ..operators.ordering import desc
from ..operators.sequence import last_before
from ..plans.fraud.backtest import with_travel
from ..plans.fraud.members import card_details, read_members
from ..plans.fraud.messages import ACCEPTED_COLUMNS, accepted, decode
from ..plans.fraud.profile import LOOKUP_COLUMNS, card_lookup
from ..plans.fraud.schemas import MESSAGES
from ..plans.fraud.scoring import read_geo
from ..session import work_dir
from . import swipes

STATEFUL_COLUMNS = ["msg_id", "card_id", "transaction_dt", "amount", "postcode", "score_rule", "amount_rule",
                    "speed_rule", "is_late", "status"]


def messages_path(base: str) -> str:
    """The messages table: one file or a folder of files."""
    return f"{base.rstrip('/')}/pos_messages.parquet"


def lookup_snapshot(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    """The card lookup built from history, written once so the stream joins a fixed table."""
    card_lookup(spark, base).write.mode("overwrite").parquet(f"{out_dir}/lookup_snapshot")
    return spark.read.parquet(f"{out_dir}/lookup_snapshot")


def stream_decode_transactions(spark: SparkSession, base: str) -> DataFrame:
    out = work_dir(spark, "stream_decode_transactions")
    swipes.run_decode(swipes.file_message_stream(spark, messages_path(base)), out, f"{out}/_checkpoint")
    return swipes.read_batches(spark, f"{out}/accepted", swipes.ACCEPTED).select(*ACCEPTED_COLUMNS)


def stream_enrich(spark: SparkSession, base: str) -> DataFrame:
    """Every accepted streamed swipe, redeliveries included, left-matched to the fixed lookup."""
    out = work_dir(spark, "stream_enrich")
    lookup = lookup_snapshot(spark, base, out).select("card_id", "ucl", "score", "last_txn_time", "last_txn_zip")
    swiped = accepted(decode(swipes.file_message_stream(spark, messages_path(base))))
    enriched = swiped.join(lookup, "card_id", "left").select(
        "msg_id", "card_id", "member_id", "amount", "postcode", "transaction_dt", "ucl", "score", "last_txn_time",
        "last_txn_zip")
    q = (enriched.writeStream.format("parquet").option("path", f"{out}/enriched")
         .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.schema(enriched.schema).parquet(f"{out}/enriched")


def scored_run(spark: SparkSession, base: str, name: str, lookup: DataFrame | None = None) -> str:
    """Score all landed messages, and return the folder of the ledger and lookup. The first lookup is built from history unless given."""
    out = work_dir(spark, name)
    swipes.run_scoring(spark, swipes.file_message_stream(spark, messages_path(base)), card_lookup(spark, base) if lookup is None else lookup,
                       read_geo(spark, base), out, f"{out}/_checkpoint")
    return out


def stream_score_stateful(spark: SparkSession, base: str) -> DataFrame:
    out = scored_run(spark, base, "stream_score_stateful")
    return swipes.ledger_rows(spark, out).select(*STATEFUL_COLUMNS)


def stream_update_lookup(spark: SparkSession, base: str) -> DataFrame:
    out = scored_run(spark, base, "stream_update_lookup")
    return swipes.lookup_state(spark, out).select(*LOOKUP_COLUMNS)


def stream_ledger_sink(spark: SparkSession, base: str) -> DataFrame:
    out = scored_run(spark, base, "stream_ledger_sink")
    return swipes.ledger_view(swipes.ledger_rows(spark, out))


def stream_late_events_report(spark: SparkSession, base: str) -> DataFrame:
    """Per day and card, the swipes of the scored ledger, how many of them arrived late, and their share."""
    out = scored_run(spark, base, "stream_late_events_report")
    scored = swipes.ledger_rows(spark, out).select("card_id", "transaction_dt", "msg_id", "is_late")
    ledger = keep_first(scored, ["card_id", "transaction_dt"], [desc("msg_id")])
    days = ledger.groupBy(F.to_date("transaction_dt").alias("day"), "card_id").agg(
        F.count("*").alias("swipes"), F.count_if("is_late").alias("late_swipes"))
    return days.withColumn("late_share", F.col("late_swipes") / F.col("swipes"))


#: Numbers of messages that are looked through together for a card's last genuine swipe.
MESSAGE_BUCKET = 2**20


def declined_swipes(scored: DataFrame, lookup: DataFrame, geo: DataFrame, details: DataFrame) -> DataFrame:
    """Why each declined swipe of the ledger was declined, from where the card came, and who holds it.

    The place that a swipe was compared with is that of the card's latest on-time genuine swipe to arrive before it, or else the lookup's.
    """
    known = lookup.select("card_id", "score", "ucl", F.when(F.col("last_txn_time").isNotNull(), F.struct(
        F.col("last_txn_time").alias("time"), F.col("last_txn_zip").alias("postcode"))).alias("_first"))
    moves = (F.col("status") == "GENUINE") & ~F.col("is_late")
    placed = last_before(scored, "card_id", ["msg_id"], F.struct(F.col("transaction_dt").alias("time"), "postcode"), moves,
                         F.floor(F.col("msg_id") / MESSAGE_BUCKET), "_before")
    # The newest message of a key counts, declined or not.
    newest = keep_first(placed, ["card_id", "transaction_dt"], [desc("msg_id")]).where("status = 'FRAUD'")
    last = F.coalesce("_before", "_first")
    compared = newest.join(known, "card_id", "left").withColumns({"last_txn_time": last["time"], "last_txn_zip": last["postcode"]})
    reasons = F.array_compact(F.array(*(F.when(F.col(f"{rule}_rule"), F.lit(rule)) for rule in ("score", "amount", "speed"))))
    holders = details.select("card_id", F.col("member_id").alias("holder_id"), "country", "city")
    return with_travel(compared, geo).join(holders, "card_id", "left").select(
        "card_id", "transaction_dt", "msg_id", "amount", "postcode", F.array_join(reasons, ",").alias("reasons"), "score", "ucl",
        F.col("last_txn_time").alias("last_time"), F.col("last_txn_zip").alias("last_postcode"), "distance_km", "hours", "holder_id",
        "country", "city")


def explain_declined_swipes(spark: SparkSession, base: str) -> DataFrame:
    """Score the landed messages and explain every verdict of fraud, for support staff."""
    out = scored_run(spark, base, "explain_declined_swipes")
    return declined_swipes(swipes.ledger_rows(spark, out), swipes.first_lookup(spark, out), read_geo(spark, base),
                           card_details(read_members(spark, base)))


def fraud_stream_job(spark: SparkSession, base: str, profiles: str | None = None) -> DataFrame:
    """The whole live job over all landed messages.

    Spending limits and scores come from the history in ``base``, or from the newest version below ``profiles``, a folder that
    profile jobs publish to.
    """
    out = work_dir(spark, "fraud_stream_job")
    return swipes.run_fraud_stream(spark, lambda: swipes.file_message_stream(spark, messages_path(base)),
                                   card_lookup(spark, base), read_geo(spark, base), out, f"{out}/_checkpoint", profiles=profiles)


def start_live_run(spark: SparkSession, base: str, target: str, start: str, trigger: dict,
                   profiles: str | None = None) -> list[StreamingQuery]:
    """Score what arrives from the moment ``start`` on, until the returned queries are stopped.

    Messages that the broker took in before ``start`` are never read. Ledger, rejects, lookup and progress are kept in
    ``target``: a later call with it resumes where the run ended, from the same start, and scores what arrived meanwhile.
    """
    subscription = f"{target}/subscription"
    if not swipes.exists(spark, f"{subscription}/_SUCCESS"):
        spark.createDataFrame([(start,)], "start string").write.mode("overwrite").parquet(subscription)
    first = F.lit(spark.read.parquet(subscription).first()["start"]).cast("timestamp_ntz")

    def messages() -> DataFrame:
        return swipes.file_message_stream(spark, messages_path(base)).where(F.col("broker_ts") >= first)

    return swipes.start_fraud_stream(spark, messages, card_lookup(spark, base), read_geo(spark, base), target,
                                     f"{target}/_checkpoint", trigger, profiles)


def live_ledger(spark: SparkSession, target: str) -> DataFrame:
    """The verdicts of a live run so far, one row per card and time."""
    return swipes.ledger_view(swipes.ledger_rows(spark, target))


def live_fraud_run(spark: SparkSession, base: str, start: str = "2025-07-02 00:00:00", target: str | None = None) -> DataFrame:
    """Subscribe at ``start``, or resume the run kept in ``target``, score all that has arrived, and stop."""
    out = target or work_dir(spark, "live_fraud_run")
    swipes.await_all(start_live_run(spark, base, out, start, swipes.LANDED))
    return live_ledger(spark, out)


def starting_positions(messages: DataFrame) -> DataFrame:
    """Where a subscription from the latest offset starts in each partition, and what it skips."""
    return messages.groupBy("topic_partition").agg(
        (F.max("partition_offset") + 1).alias("start_offset"), F.count(F.lit(1)).alias("skipped_messages"))


def stream_from_latest_offset(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Subscribe to the landed topic from its latest offsets: what was there at the start is skipped.

    Returns per partition where the subscription started, the messages skipped and those read since. The
    positions are kept in ``target``, so a later call with it reads on from there (default: a new subscription).
    """
    out = target or work_dir(spark, "stream_from_latest_offset")
    if not swipes.exists(spark, f"{out}/start/_SUCCESS"):
        landed = spark.read.schema(MESSAGES).parquet(messages_path(base))
        starting_positions(landed).write.mode("overwrite").parquet(f"{out}/start")
    start = spark.read.parquet(f"{out}/start")
    later = (swipes.file_message_stream(spark, messages_path(base)).join(start, "topic_partition", "left")
             .where(F.col("start_offset").isNull() | (F.col("partition_offset") >= F.col("start_offset")))
             .select(*MESSAGES.fieldNames()))
    (later.writeStream.format("parquet").option("path", f"{out}/messages")
     .option("checkpointLocation", f"{out}/_checkpoint").trigger(**swipes.LANDED).start().awaitTermination())
    read = (spark.read.schema(MESSAGES).parquet(f"{out}/messages").groupBy("topic_partition")
            .agg(F.count(F.lit(1)).alias("read_messages")))
    return start.join(read, "topic_partition", "full").fillna(0, ["skipped_messages", "read_messages"])

"""Score incoming swipes FRAUD or GENUINE by credit score, spending limit and travel speed.

Rules, per swipe, against the card lookup:

* score: the holder's score is below 200 (a missing score passes);
* amount: the amount exceeds the card's UCL (a missing UCL passes);
* speed: the great-circle distance from the card's last place exceeds
  1000 km per elapsed hour (fractional, absolute); unknown places pass.

The card's last place and time start from the lookup and move with each swipe
(``advance="always"``) or only with genuine ones (``advance="genuine"``); a swipe
older than the state never moves it. Swipes are taken per card in
(transaction_dt, msg_id) order.

The last place before each swipe is found with ``last_before``, which splits every
card into hourly buckets, so a card with a third of all swipes still spreads over
many tasks. Under ``advance="genuine"`` a verdict depends on earlier verdicts:
``genuine_swipes`` finds them by folding segments of each card, and one more pass
over all swipes adds places and distances and confirms every verdict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ...functions.dates import hours_between
from ...functions.geo import haversine_km
from ...operators.dedup import keep_first
from ...operators.ordering import asc
from ...operators.sequence import hour_bucket, last_before
from .messages import DECODED_MESSAGES_SQL, INCOMING_SQL, accepted, decode, read_messages
from .profile import CARD_LOOKUP_SQL, card_lookup
from .schemas import GEO
from .segments import genuine_swipes

MIN_SCORE = 200
MAX_SPEED_KMH = 1000.0

SCORED_COLUMNS = ["msg_id", "card_id", "member_id", "transaction_dt", "amount", "postcode", "pos_id",
                  "score_rule", "amount_rule", "speed_rule", "status"]


def read_geo(spark: SparkSession, base: str) -> DataFrame:
    """Postcode coordinates; a NaN coordinate is treated as missing, like a null one."""
    geo = spark.read.schema(GEO).parquet(f"{base.rstrip('/')}/postcode_geo.parquet")
    return geo.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in ("latitude", "longitude")})


def incoming_swipes(decoded: DataFrame) -> DataFrame:
    """Accepted messages with redeliveries removed: identical value bytes once, lowest msg_id."""
    rows = accepted(decoded).drop("raw", "reason")
    return keep_first(rows, ["value"], [asc("msg_id")]).drop("value")


def enrich(events: DataFrame, lookup: DataFrame, geo: DataFrame) -> DataFrame:
    """Attach lookup fields and the coordinates of the swipe's and the lookup's postcodes."""
    coords = geo.select("postcode", "latitude", "longitude")
    here = coords.select(F.col("postcode").alias("_pc"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    there = coords.select(F.col("postcode").alias("_lz"), F.col("latitude").alias("l_lat"), F.col("longitude").alias("l_lon"))
    joined = events.join(lookup.select("card_id", "ucl", "score", "last_txn_time", "last_txn_zip"), "card_id", "left")
    joined = joined.join(here, joined["postcode"] == here["_pc"], "left").drop("_pc")
    return joined.join(there, joined["last_txn_zip"] == there["_lz"], "left").drop("_lz")


def base_rules(df: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    return df.withColumn("score_rule", F.coalesce(F.col("score") < F.lit(min_score), F.lit(False))).withColumn(
        "amount_rule", F.coalesce(F.col("amount").cast("double") > F.col("ucl"), F.lit(False))
    )


def _place(ts: Column, postcode: Column, lat: Column, lon: Column) -> Column:
    return F.struct(ts.alias("ts"), postcode.alias("postcode"), lat.alias("lat"), lon.alias("lon"))


def _with_state(df: DataFrame, candidate: str, bucket_hours: int) -> DataFrame:
    """Add ``_state``: the card's last place and time just before each swipe."""
    eligible = F.col(candidate) & (
        F.col("last_txn_time").isNull() | (F.col("transaction_dt") >= F.col("last_txn_time"))
    )
    carry = _place(F.col("transaction_dt"), F.col("postcode"), F.col("lat"), F.col("lon"))
    prev = last_before(df, "card_id", ["transaction_dt", "msg_id"], carry, eligible,
                       hour_bucket(F.col("transaction_dt"), bucket_hours), "_prev")
    from_lookup = F.when(
        F.col("last_txn_time").isNotNull(),
        _place(F.col("last_txn_time"), F.col("last_txn_zip"), F.col("l_lat"), F.col("l_lon")),
    )
    return prev.withColumn("_state", F.coalesce(F.col("_prev"), from_lookup)).drop("_prev")


def _speed(df: DataFrame, max_speed: float) -> DataFrame:
    distance = haversine_km(F.col("_state.lat"), F.col("_state.lon"), F.col("lat"), F.col("lon"))
    hours = F.abs(hours_between(F.col("_state.ts"), F.col("transaction_dt")))
    return (
        df.withColumn("distance_km", distance)
        .withColumn("hours", hours)
        .withColumn("speed_rule", F.coalesce(F.col("distance_km") > F.lit(max_speed) * F.col("hours"), F.lit(False)))
        .withColumn(
            "status",
            F.when(F.col("score_rule") | F.col("amount_rule") | F.col("speed_rule"), F.lit("FRAUD")).otherwise(
                F.lit("GENUINE")
            ),
        )
    )


def score_events(
    events: DataFrame,
    advance: str = "genuine",
    max_speed: float = MAX_SPEED_KMH,
    bucket_hours: int = 1,
) -> DataFrame:
    """Score enriched events (see ``enrich`` and ``base_rules``); adds state, distance, hours, rules and status."""
    if advance not in ("always", "genuine"):
        raise ValueError("advance must be 'always' or 'genuine'")
    if advance == "always":
        return _speed(_with_state(events.withColumn("_cand", F.lit(True)), "_cand", bucket_hours), max_speed).drop(
            "_cand"
        )
    passing = events.withColumn("_cand", ~(F.col("score_rule") | F.col("amount_rule"))).checkpoint()
    current = genuine_swipes(passing, max_speed).checkpoint()
    while True:  # once, unless rounding put a swipe on the other side of the speed limit
        scored = _speed(_with_state(current, "_cand", bucket_hours), max_speed)
        scored = scored.withColumn("_next", F.col("status") == "GENUINE").checkpoint()
        if scored.where(F.col("_next") != F.col("_cand")).limit(1).count() == 0:
            return scored.drop("_cand", "_next")
        current = scored.select(*events.columns, F.col("_next").alias("_cand")).checkpoint()


def prepared_events(spark: SparkSession, base: str, lookup_table: str | None = None, lookup: DataFrame | None = None) -> DataFrame:
    """Incoming swipes enriched with the lookup and coordinates, with base rules.

    The lookup is ``lookup``, or read from ``lookup_table``, such as the hourly batch publishes, or else built from history. That
    table is bucketed by card, so only the swipes are shuffled to meet it.
    """
    geo = read_geo(spark, base)
    events = incoming_swipes(decode(read_messages(spark, base)))
    if lookup is None:
        lookup = spark.table(lookup_table) if lookup_table else card_lookup(spark, base)
    return base_rules(enrich(events, lookup, geo))


def score_transactions(spark: SparkSession, base: str, advance: str, lookup_table: str | None = None) -> DataFrame:
    return score_events(prepared_events(spark, base, lookup_table), advance).select(*SCORED_COLUMNS)


def score_transactions_always(spark: SparkSession, base: str) -> DataFrame:
    return score_transactions(spark, base, "always")


def score_transactions_genuine(spark: SparkSession, base: str) -> DataFrame:
    return score_transactions(spark, base, "genuine")


def rule_credit_score(spark: SparkSession, base: str) -> DataFrame:
    return prepared_events(spark, base).select("msg_id", "card_id", "score", "score_rule")


def rule_amount_limit(spark: SparkSession, base: str) -> DataFrame:
    return prepared_events(spark, base).select("msg_id", "card_id", "amount", "ucl", "amount_rule")


def postcode_distance(spark: SparkSession, base: str) -> DataFrame:
    scored = score_events(prepared_events(spark, base), "always")
    return scored.select(
        "msg_id", "card_id", F.col("_state.postcode").alias("prev_postcode"), F.col("_state.ts").alias("prev_time"),
        "postcode", "distance_km", "hours",
    )


def rule_travel_speed(spark: SparkSession, base: str) -> DataFrame:
    return score_events(prepared_events(spark, base), "always").select(
        "msg_id", "card_id", "distance_km", "hours", "speed_rule"
    )


CREDIT_SCORE_RULE_SQL = f"""
SELECT i.msg_id, i.card_id, l.score, coalesce(l.score < 200, false) AS score_rule
FROM ({INCOMING_SQL}) i LEFT JOIN ({CARD_LOOKUP_SQL}) l ON i.card_id = l.card_id
"""

AMOUNT_LIMIT_RULE_SQL = f"""
SELECT i.msg_id, i.card_id, i.amount, l.ucl, coalesce(CAST(i.amount AS DOUBLE) > l.ucl, false) AS amount_rule
FROM ({INCOMING_SQL}) i LEFT JOIN ({CARD_LOOKUP_SQL}) l ON i.card_id = l.card_id
"""

STREAM_ENRICH_SQL = f"""
SELECT d.msg_id, d.card_id, d.member_id, d.amount, d.postcode, d.transaction_dt, l.ucl, l.score, l.last_txn_time,
  l.last_txn_zip
FROM ({DECODED_MESSAGES_SQL}) d LEFT JOIN ({CARD_LOOKUP_SQL}) l ON d.card_id = l.card_id
"""

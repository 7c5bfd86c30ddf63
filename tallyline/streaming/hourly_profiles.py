"""Live scoring whose spending limits follow the verdicts: every hour, profiles are made anew from history and ledger.

Messages count in order of (broker_ts, msg_id), and files must land in that order. A profile refresh at a set minute takes in the
verdicts on all messages before it, and later messages are judged by it. A card's verdicts depend on no other card, so the
hours needn't be worked off one after another: each micro-batch is sorted by card and read as a stream, in which a card's profile
is made anew at the first message after a refresh.

For that, a card carries its latest genuine swipes from batch to batch. A message can replace a swipe of the same card and time, and
turn it from genuine to fraud. If so many of the carried swipes are lost that a profile lacks some, the card is judged again with
more of them, taken from history and ledger.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from datetime import datetime
from functools import partial
from itertools import chain, islice
from math import isnan, nan

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.dates import epoch_micros
from ..functions.geo import kilometres
from ..operators.dedup import keep_first
from ..operators.ordering import desc
from ..plans.fraud.load import clean_transactions, read_staging
from ..plans.fraud.profile import LOOKUP_COLUMNS, card_profile_rows, latest_per_card, one_per_card
from ..plans.fraud.scores import parse_scores, read_score_lines
from ..plans.fraud.scoring import MAX_SPEED_KMH, MIN_SCORE, read_geo
from ..plans.fraud.segments import HOUR_MICROS, python_values
from ..session import ship_package, work_dir
from . import swipes
from .feedback import whole_ledger
from .jobs import messages_path

ORDER = ("broker_ts", "msg_id")
#: Swipes that a profile is made of.
PROFILED = 10
#: Genuine swipes that a card carries from one micro-batch to the next.
CARRIED = 40
#: Minute of the hour at which profiles are refreshed, and the moment of the first refresh.
MINUTE = 10
FIRST_REFRESH = datetime(2025, 7, 1, 0, MINUTE)

GENUINE_SWIPE = "struct<micros: bigint, member_id: bigint, amount: double, score: double>"
CARD = ("member_id bigint, ucl double, score double, last_txn_time timestamp_ntz, last_txn_zip string, last_micros bigint, "
        f"lat double, lon double, hour bigint, recent array<{GENUINE_SWIPE}>, complete_from bigint, short boolean, fresh boolean")
SWIPE = ("msg_id bigint, broker_ts timestamp_ntz, transaction_dt timestamp_ntz, member_id bigint, amount decimal(18,3), postcode string, "
         "pos_id bigint, micros bigint, hour bigint, lat double, lon double, member_score double, ucl double, score double, "
         "status string")
#: What the fold reads of a swipe.
JUDGED = ["hour", "micros", "amount", "member_id", "member_score", "postcode", "lat", "lon"]
ROWS = f"card_id bigint, card struct<{CARD}>, swipe struct<{SWIPE}>"
LEDGER = ["card_id", "transaction_dt", "msg_id", "member_id", "amount", "postcode", "pos_id", "ucl", "score", "status"]


def refresh_profile(card: dict, hour: int) -> None:
    """Set limit and score from the card's latest genuine swipes; without a member that has a score, both stay."""
    latest = card["recent"][-PROFILED:]
    card["hour"], card["fresh"] = hour, True
    card["short"] |= len(latest) < PROFILED and card["complete_from"] is not None
    if not (scored := [swipe for _, *swipe in latest if not isnan(swipe[-1])]):
        return
    holder, _, card["score"] = scored[-1]
    card["ucl"] = nan
    if len(scored) > 1:
        own = [amount for member_id, amount, _ in scored if member_id == holder]
        mean = sum(amount for _, amount, _ in scored) / len(scored)
        deviation = (sum((amount - mean) ** 2 for _, amount, _ in scored) / (len(scored) - 1)) ** 0.5
        card["ucl"] = float(round_half_up(sum(own) / len(own) + 3 * deviation))


def round_half_up(value: float) -> int:
    return int(value + 0.5) if value >= 0 else -int(0.5 - value)


def judge(card: dict, swipe: tuple, first_hour: int) -> tuple[float, float, str]:
    """The limit and score by which a swipe (its ``JUDGED`` fields) is judged, and its verdict. The card learns from it."""
    hour, micros, amount, member_id, member_score, postcode, lat, lon = swipe
    if hour >= first_hour and hour > card["hour"]:
        refresh_profile(card, hour)
    ucl, score, last, late = card["ucl"], card["score"], card["last_micros"], False
    fraud = score < MIN_SCORE or amount > ucl  # neither holds for a missing value, which is NaN
    if last is not None:
        late = micros < last
        distance = kilometres(card["lat"], card["lon"], lat, lon)
        fraud |= distance is not None and distance > MAX_SPEED_KMH * abs(micros - last) / HOUR_MICROS
    if not fraud and not late:
        if last is None and card["member_id"] is None:
            card["member_id"] = member_id
        card |= {"last_micros": micros, "last_txn_time": micros, "last_txn_zip": postcode, "lat": lat, "lon": lon}
    if card["complete_from"] is None or micros >= card["complete_from"]:
        # The newest message of a card and time replaces what was there.
        recent = card["recent"]
        at = bisect_left(recent, (micros,))
        known = at < len(recent) and recent[at][0] == micros
        recent[at:at + known] = [] if fraud else [(micros, member_id, amount, member_score)]
        card["fresh"] = False
    return ucl, score, "FRAUD" if fraud else "GENUINE"


def field_values(column: pa.Array) -> list:
    """Values for the fold: times as microseconds, amounts as the nearest floats."""
    if pa.types.is_timestamp(column.type):
        column = column.cast(pa.int64())
    elif pa.types.is_decimal(column.type):
        column = column.cast(pa.string()).cast(pa.float64())
    return python_values(column)


def read_cards(column: pa.StructArray) -> list[dict]:
    """Cards as dictionaries, their recent swipes as tuples."""
    fields = dict(zip(column.type.names, column.flatten()))
    recent = fields.pop("recent")
    flat = list(zip(*map(field_values, recent.flatten().flatten())))
    ends = np.cumsum(recent.value_lengths().to_numpy(zero_copy_only=False)).tolist()
    rows = zip(*map(field_values, fields.values()))
    return [dict(zip(fields, row), recent=flat[start:end]) for row, start, end in zip(rows, [0, *ends], ends)]


def write_cards(cards: list[dict], kind: pa.StructType) -> pa.StructArray:
    """The reverse of ``read_cards``."""
    columns = {field.name: [card[field.name] for card in cards] for field in kind}
    recent, swipe = columns["recent"], list(kind.field("recent").type.value_type)
    parts = list(zip(*chain.from_iterable(recent))) or [()] * len(swipe)
    flat = pa.StructArray.from_arrays([pa.array(part, field.type, from_pandas=True) for part, field in zip(parts, swipe)], fields=swipe)
    ends = pa.array(np.cumsum([0, *map(len, recent)]), pa.int32())
    columns["recent"] = pa.ListArray.from_arrays(ends, flat, type=kind.field("recent").type)
    return pa.StructArray.from_arrays(
        [column if isinstance(column, pa.Array) else pa.array(column, field.type, from_pandas=True)
         for column, field in zip(columns.values(), kind)], fields=list(kind))


def judge_cards(batches: Iterator[pa.RecordBatch], first_hour: int, now: int, carried: int) -> Iterator[pa.RecordBatch]:
    """Judge swipes that follow their card's row, and return the card as it is after the refresh of hour ``now``.

    A card without swipes whose profile is up to date is passed on unread.
    """
    opened, schema = [], None

    def rows(ids: pa.Array, **column: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [ids, *(column.get(name, pa.nulls(len(ids), schema.field(name).type)) for name in ("card", "swipe"))], schema=schema)

    def left(cards: list[dict]) -> pa.RecordBatch:
        for card in cards:
            if not card["fresh"] and now >= first_hour and now > card["hour"]:
                refresh_profile(card, now)
            if len(card["recent"]) > carried:
                card["recent"] = card["recent"][-carried:]
                card["complete_from"] = card["recent"][0][0]
        ids = pa.array([card.pop("card_id") for card in cards], schema.field("card_id").type)
        return rows(ids, card=write_cards(cards, schema.field("card").type))

    for batch in filter(len, batches):
        schema = batch.schema
        is_card = batch["swipe"].is_null().to_numpy(zero_copy_only=False)
        starts, swiped = np.flatnonzero(is_card), pa.array(~is_card)
        cards, card_ids = batch["card"].take(pa.array(starts)), batch["card_id"].take(pa.array(starts))
        # The last card stays open, as its swipes may go on in the next batch.
        alone = np.diff(starts, append=len(batch) + 1) == 1
        idle = alone & cards.field("fresh").fill_null(False).to_numpy(zero_copy_only=False)
        yield rows(card_ids.filter(pa.array(idle)), card=cards.filter(pa.array(idle)))

        busy = pa.array(~idle)
        ends = np.searchsorted(np.flatnonzero(~is_card), [*starts[~idle], len(batch)])
        counts = np.diff(ends, prepend=0)[0 if opened else 1:].tolist()
        opened += [card | {"card_id": card_id} for card, card_id in zip(read_cards(cards.filter(busy)), python_values(card_ids.filter(busy)))]
        swipe = batch["swipe"].filter(swiped)
        fields = dict(zip(swipe.type.names, swipe.flatten()))
        events = zip(*(field_values(fields[name]) for name in JUDGED))
        if found := [judge(card, event, first_hour) for card, n in zip(opened, counts) for event in islice(events, n)]:
            for name, values in zip(("ucl", "score", "status"), zip(*found)):
                fields[name] = pa.array(values, fields[name].type, from_pandas=True)
            yield rows(batch["card_id"].filter(swiped), swipe=pa.StructArray.from_arrays(list(fields.values()), fields=list(swipe.type)))
        if len(opened) > 1:
            yield left(opened[:-1])
            opened = opened[-1:]
    if opened:
        yield left(opened)


def carried_swipes(genuine: DataFrame, scores: DataFrame, n: int) -> DataFrame:
    """Per card its ``n`` latest genuine swipes, oldest first, and from when on they are complete (null: from the start)."""
    latest = latest_per_card(genuine.select("card_id", "transaction_dt", "member_id", "amount"), n)
    swipe = F.struct(epoch_micros(F.col("transaction_dt")).alias("micros"), "member_id", F.col("amount").cast("double").alias("amount"),
                     "score")
    return (latest.join(scores, "member_id", "left").groupBy("card_id").agg(F.sort_array(F.collect_list(swipe)).alias("recent"))
            .withColumn("complete_from", F.when(F.size("recent") == n, F.col("recent")[0]["micros"])))


def as_cards(lookup: DataFrame, carried: DataFrame, geo: DataFrame) -> DataFrame:
    """The cards as scoring starts, with limit, score, last time and place of the lookup."""
    places = geo.select(F.col("postcode").alias("last_txn_zip"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    rows = lookup.join(places, "last_txn_zip", "left").join(carried, "card_id", "full").withColumns({
        "last_micros": epoch_micros(F.col("last_txn_time")), "hour": F.lit(-1), "short": F.lit(False), "fresh": F.lit(False),
        "recent": F.coalesce("recent", F.array().cast(f"array<{GENUINE_SWIPE}>"))})
    card = F.struct(*T.StructType.fromDDL(CARD).fieldNames()).cast(f"struct<{CARD}>")
    return rows.select("card_id", card.alias("card"), F.lit(None).cast(f"struct<{SWIPE}>").alias("swipe"))


def as_swipes(accepted: DataFrame, scores: DataFrame, geo: DataFrame) -> DataFrame:
    """Accepted messages with the coordinates, the member's score and the hour's refresh by which they are judged."""
    places = geo.select("postcode", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    rows = accepted.join(places, "postcode", "left").join(scores.withColumnRenamed("score", "member_score"), "member_id", "left")
    rows = rows.withColumns({"micros": epoch_micros(F.col("transaction_dt")), "hour": refresh_hour(epoch_micros(F.col("broker_ts"))),
                             "ucl": F.lit(None), "score": F.lit(None), "status": F.lit(None)})
    swipe = F.struct(*T.StructType.fromDDL(SWIPE).fieldNames()).cast(f"struct<{SWIPE}>")
    return rows.select("card_id", F.lit(None).cast(f"struct<{CARD}>").alias("card"), swipe.alias("swipe"))


def refresh_hour(micros: Column) -> Column:
    """Number of the latest refresh at or before a moment."""
    return F.floor((micros - MINUTE * 60_000_000) / HOUR_MICROS)


def judged(cards: DataFrame, events: DataFrame, now: int, carried: int) -> DataFrame:
    """Rows with either a judged ``swipe`` or a ``card`` as the micro-batch leaves it.

    All swipes that a card has in a micro-batch, which is of limited size, pass through one task.
    """
    blank = F.from_json(F.lit('{"hour": -1, "recent": [], "short": false}'), f"struct<{CARD}>")
    new = events.select("card_id").distinct().join(cards, "card_id", "left_anti").select(
        "card_id", blank.alias("card"), F.lit(None).cast(f"struct<{SWIPE}>").alias("swipe"))
    first_hour = int((FIRST_REFRESH - datetime(1970, 1, 1)).total_seconds() // 3600)
    return (cards.unionByName(new).unionByName(events).repartition("card_id")
            .sortWithinPartitions("card_id", *(f"swipe.{name}" for name in ORDER))
            .mapInArrow(partial(judge_cards, first_hour=first_hour, now=now, carried=carried), ROWS))


def cards_before(spark: SparkSession, out_dir: str, batch_id: float = float("inf")) -> DataFrame:
    """The cards as a micro-batch finds them, or as the last one left them."""
    version = max(v for v in swipes.written_versions(spark, f"{out_dir}/judged") if v < batch_id)
    return spark.read.schema(ROWS).parquet(f"{out_dir}/judged/v={version}/part=cards")


def verdicts(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame:
    """The ledger, with one row per card and time: that of the newest message. ``before``: as this micro-batch finds it."""
    rows = spark.read.schema(f"{ROWS}, v bigint, part string").parquet(f"{out_dir}/judged").where("part = 'ledger'")
    if before is not None:
        rows = rows.where(F.col("v") < before)
    return keep_first(rows.select("card_id", "swipe.*"), ["card_id", "transaction_dt"], [desc(name) for name in ORDER])


def start_hourly_scoring(messages: DataFrame, transactions: DataFrame, scores: DataFrame, geo: DataFrame, out_dir: str, checkpoint: str,
                         trigger: dict = swipes.LANDED, carried: int = CARRIED) -> StreamingQuery:
    """Score the stream with profiles refreshed every hour; a resumed run goes on with its own cards and history.

    Each micro-batch writes its verdicts and all cards to ``judged/v=<n>``, and the lookup with the limits of the latest refresh
    to ``lookup/v=<n>``. A batch that runs again reads what earlier ones left, and replaces its own folders.
    """
    spark = messages.sparkSession
    ship_package(spark)

    def write(rows: DataFrame, batch_id: int) -> None:
        part = F.when(F.col("swipe").isNull(), "cards").otherwise("ledger")
        rows.withColumn("part", part).write.mode("overwrite").partitionBy("part").parquet(f"{out_dir}/judged/v={batch_id}")

    if not swipes.written_versions(spark, f"{out_dir}/judged"):
        transactions.write.mode("overwrite").parquet(f"{out_dir}/history")
        history = spark.read.parquet(f"{out_dir}/history")
        lookup = one_per_card(card_profile_rows(history, scores))
        write(as_cards(lookup, carried_swipes(history.where("status = 'GENUINE'"), scores, carried), geo), -1)

    def score(batch: DataFrame, batch_id: int) -> None:
        events = as_swipes(batch, scores, geo).checkpoint()
        now = events.agg(F.max("swipe.hour")).first()[0]
        if now is None:
            return
        cards = cards_before(spark, out_dir, batch_id)
        write(judged(cards, events, now, carried), batch_id)
        short = cards_before(spark, out_dir, batch_id + 1).where("card.short").select("card_id").checkpoint()
        if not short.isEmpty():
            # No card can lose more swipes than it has in this batch.
            most = events.join(short, "card_id").groupBy("card_id").count().agg(F.max("count")).first()[0] or 0
            ledger = whole_ledger(spark.read.parquet(f"{out_dir}/history"), verdicts(spark, out_dir, batch_id))
            more = carried_swipes(ledger.join(short, "card_id").where("status = 'GENUINE'"), scores, PROFILED + most)
            longer = F.when(F.col("recent").isNull(), F.col("card")).otherwise(
                F.col("card").withField("recent", F.col("recent")).withField("complete_from", F.col("complete_from")))
            cards = cards.join(more, "card_id", "left").select("card_id", longer.alias("card"), "swipe")
            write(judged(cards, events, now, carried), batch_id)
        refreshed_lookup(spark, out_dir, batch_id + 1).write.mode("overwrite").parquet(f"{out_dir}/lookup/v={batch_id}")

    return (swipes.decoded_stream(messages, ORDER).writeStream.foreachBatch(score)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def refreshed_lookup(spark: SparkSession, out_dir: str, before: float = float("inf")) -> DataFrame:
    """The card lookup with the limits of the latest refresh, without cards of which nothing is known."""
    cards = cards_before(spark, out_dir, before).select("card_id", "card.*")
    return cards.select(*LOOKUP_COLUMNS).where("score IS NOT NULL OR last_txn_time IS NOT NULL")


def live_run_hourly_profiles(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Score all landed messages, or those since the run kept in ``target`` stopped, with profiles refreshed every hour."""
    out = target or work_dir(spark, "live_run_hourly_profiles")
    messages = swipes.file_message_stream(spark, messages_path(base))
    swipes.await_all([
        swipes.start_decode(messages, out, f"{out}/_checkpoint/decode"),
        start_hourly_scoring(messages, clean_transactions(read_staging(spark, base)), parse_scores(read_score_lines(spark, base)),
                             read_geo(spark, base), out, f"{out}/_checkpoint/score")])
    return verdicts(spark, out).select(*LEDGER)

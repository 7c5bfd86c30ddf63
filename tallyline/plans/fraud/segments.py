"""Find the genuine swipes when each verdict depends on the genuine swipe before it.

Every card's swipes are cut into segments of some days. Each segment is folded in time order from an assumed
last place, and folded again only when the segments before it turn out to hand over another place. Two folds that
accept the same swipe agree from there on, so a wrong start seldom changes how a segment ends, and the hand-overs
settle in a few rounds. A card with a large share of all swipes spreads over as many tasks as it has segments.

Swipes can also be taken in order of arrival, as live scoring does. A swipe older than the card's last place is then late: it is
judged, but never moves the card.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ...functions.dates import epoch_micros
from ...functions.geo import kilometres
from ...session import ship_package

HOUR_MICROS = 3_600_000_000
KEYS = ["card_id", "_segment"]
#: What the fold reads of each swipe; the last three are the place from which its segment starts.
FOLDED = ["_micros", "lat", "lon", "_cand", "_start_micros", "_start_lat", "_start_lon"]
#: What the fold finds for each swipe.
FOUND = ["_cand", "_too_fast", "_late"]
#: Swipes of a card in one segment of a micro-batch, roughly.
SEGMENT_SWIPES = 20_000


def python_values(column: pa.Array) -> list:
    """A column as Python values, None where missing, or NaN among floats. Far faster than Arrow's own way by single scalars."""
    return column.to_pandas(integer_object_nulls=True).tolist()


def fold_segments(batches: Iterator[pa.RecordBatch], max_speed: float) -> Iterator[pa.RecordBatch]:
    """Find swipes out of reach of the card's last place, and clear their ``_cand``; rows come sorted by segment and order."""
    segment = last = None
    for batch in batches:
        found = []
        keys = zip(*(python_values(batch[name]) for name in KEYS))
        for key, (micros, lat, lon, candidate, *start) in zip(keys, zip(*(python_values(batch[name]) for name in FOLDED))):
            if key != segment:
                segment, last = key, start
            too_fast = late = False
            if last[0] is not None:
                late = micros < last[0]
                distance = kilometres(last[1], last[2], lat, lon)
                too_fast = distance is not None and distance > max_speed * abs(micros - last[0]) / HOUR_MICROS
            candidate = candidate and not too_fast
            if candidate and not late:
                last = micros, lat, lon
            found.append((candidate, too_fast, late))
        for name, values in zip(FOUND, zip(*found)):
            at = batch.schema.get_field_index(name)
            batch = batch.set_column(at, batch.schema.field(at), pa.array(values, pa.bool_()))
        yield batch


def _place(micros: Column, msg_id: Column, lat: str, lon: str) -> Column:
    """A place in an order in which the later one counts."""
    return F.struct(micros.alias("micros"), msg_id.alias("msg_id"), F.col(lat).alias("lat"), F.col(lon).alias("lon"))


def _fold(swipes: DataFrame, starts: DataFrame | None, max_speed: float, order: list[str], how: str = "inner") -> DataFrame:
    """The swipes of the segments in ``starts``, folded from the place ``given`` there, or else the lookup's.

    Without ``starts``, all segments start from the lookup's place; with a ``left`` join, those that aren't in it do.
    """
    known = F.when(F.col("last_txn_time").isNotNull(), _place(
        epoch_micros(F.col("last_txn_time")), F.lit(None).cast("long"), "l_lat", "l_lon"))
    start = F.coalesce("given", known)
    started = swipes.join(starts.select(*KEYS, "given"), KEYS, how) if starts else swipes.withColumn("given", F.lit(None))
    rows = started.withColumns(
        {f"_start_{name}": start[name] for name in ("micros", "lat", "lon")} | {name: F.lit(False) for name in FOUND[1:]})
    # A stated number of tasks, so that adaptive execution does not merge the segments into a few. Dealt by a hash
    # and not by the keys: Spark drops a shuffle that repeats the join's, and the join may then split segments.
    tasks = int(swipes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartition(tasks, F.xxhash64(*KEYS)).sortWithinPartitions(*KEYS, *order)
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in rows.schema])
    return rows.mapInArrow(partial(fold_segments, max_speed=max_speed), schema)


def _ends(swipes: DataFrame, *also: Column) -> DataFrame:
    """Per segment, the place of its latest genuine swipe that moves the card (null: none does)."""
    moves = F.col("_cand") & (F.col("last_txn_time").isNull() | (F.col("transaction_dt") >= F.col("last_txn_time")))
    place = _place(F.col("_micros"), F.col("msg_id"), "lat", "lon")
    return swipes.groupBy(*KEYS).agg(F.max(F.when(moves, place)).alias("end"), *also)


def _handed_over(ends: DataFrame) -> DataFrame:
    """Add ``given``: the place that the card's earlier segments leave."""
    earlier = Window.partitionBy("card_id").orderBy("_segment").rowsBetween(Window.unboundedPreceding, -1)
    return ends.withColumn("given", F.max("end").over(earlier))


def _settled(swipes: DataFrame, max_speed: float, order: list[str]) -> DataFrame:
    """The segments with ``given``, once each was folded from the place that its predecessors really leave.

    The result is that of taking each card's swipes one at a time.
    """
    used = F.first("given").alias("used")
    segments = _ends(_fold(swipes, _handed_over(_ends(swipes)), max_speed, order), used)
    while True:
        segments = _handed_over(segments).checkpoint()
        settled = F.col("given").eqNullSafe(F.col("used"))
        changed = segments.where(~settled)
        if changed.isEmpty():
            return segments
        segments = segments.where(settled).drop("given").unionByName(_ends(_fold(swipes, changed, max_speed, order), used))


def genuine_swipes(events: DataFrame, max_speed: float, segment_hours: int = 24) -> DataFrame:
    """Events whose ``_cand`` (passes the other rules) is cleared where the travel speed rule fires, taken in time order."""
    ship_package(events.sparkSession)
    micros, order = epoch_micros(F.col("transaction_dt")), ["transaction_dt", "msg_id"]
    swipes = events.withColumns({"_micros": micros, "_segment": F.floor(micros / (HOUR_MICROS * segment_hours))})
    narrow = swipes.where("_cand").select("msg_id", "transaction_dt", "last_txn_time", "l_lat", "l_lon", *KEYS,
                                          *FOLDED[:4])
    verdicts = _fold(narrow, _settled(narrow, max_speed, order), max_speed, order).where("_cand").select(
        "msg_id", F.lit(True).alias("_genuine"))
    return events.join(verdicts, "msg_id", "left").withColumn("_cand", F.col("_genuine").isNotNull()).drop("_genuine")


def judge_arrivals(events: DataFrame, max_speed: float, segment_swipes: int = SEGMENT_SWIPES) -> DataFrame:
    """Events with speed_rule, is_late and status, taken in order of arrival (msg_id), as a live run sees them.

    ``events`` carry the score and amount rules and each card's last time and place before them. Only cards with more than
    ``segment_swipes`` events are cut into segments.
    """
    ship_package(events.sparkSession)
    cards = events.groupBy("card_id").agg(F.count("*").alias("_n"), F.min("msg_id").alias("_first"), F.max("msg_id").alias("_last"))
    # At most one card, and one segment, for some ``segment_swipes`` events, so both are sent to where the events are.
    busy = F.broadcast(cards.where(F.col("_n") > segment_swipes).checkpoint())
    width = (F.col("_last") - F.col("_first") + 1) / F.ceil(F.col("_n") / segment_swipes)
    swipes = events.join(busy, "card_id", "left").withColumns({
        "_micros": epoch_micros(F.col("transaction_dt")), "_cand": ~(F.col("score_rule") | F.col("amount_rule")),
        "_segment": F.coalesce(F.floor((F.col("msg_id") - F.col("_first")) / width), F.lit(0)),
    }).drop("_n", "_first", "_last")
    # Only segments of busy cards have a predecessor to wait for.
    starts = None
    if not busy.isEmpty():
        starts = F.broadcast(_settled(swipes.join(busy, "card_id", "left_semi"), max_speed, ["msg_id"]).select(*KEYS, "given"))
    judged = _fold(swipes, starts, max_speed, ["msg_id"], "left")
    return judged.select(*events.columns, F.col("_too_fast").alias("speed_rule"), F.col("_late").alias("is_late"),
                         F.when(F.col("_cand"), "GENUINE").otherwise("FRAUD").alias("status"))

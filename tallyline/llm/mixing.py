"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order. A document's virtual finish time is the
number of words its source has sent up to and including it, divided by the source's target. Served in
order of finish time, all sources advance in proportion to their targets; the mix is what has been
served when the word budget is spent. A source whose target exceeds its size starts over, a limited
number of times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.llm.rows import WORD, read_documents, row_key, rows_of
from tallyline.sources.tables import saved

#: Parts into which a source's queue is cut, so that running totals of a large source spread over many tasks.
QUEUE_PARTS = 4096
#: Slices into which virtual time is cut to find where the budget ends. That slice is cut again until it holds few turns.
TIME_SLICES, SORTED_TURNS = 4096, 100_000


def source_targets(sizes: DataFrame, weights: Sequence[float], most_rounds: int) -> DataFrame:
    """Per source (source, source_size, target): its share of the total size by weight.

    Sources take the weights in turn, in code point order with null last. No target exceeds
    ``most_rounds`` times the source's size; what a source can't take is shared among the others by
    weight. That is water-filling: with sources in order of size per weight, the limit binds for the
    first few, and one common level per weight holds for the rest.
    """
    listed = Window.orderBy(F.col("source").isNull(), "source")
    filling = Window.orderBy("fill", "turn")
    above = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = total.withColumn("turn", F.row_number().over(listed))
    weighed = (turn.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                                      ((F.col("turn") - 1) % len(weights) + 1).cast("int")))
               .withColumn("limit", F.col("source_size") * float(most_rounds))
               .withColumn("fill", F.col("limit") / F.col("weight")))
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(above), F.lit(0.0)))
             / F.sum("weight").over(onward))
    levels = weighed.withColumn("level", level)
    common = F.min(F.when(F.col("fill") > F.col("level"), F.struct("fill", "turn", "level"))).over(everything)["level"]
    return levels.select("source", "source_size",
                         F.least("limit", F.coalesce(common * F.col("weight"), F.col("limit"))).alias("target"))


def finish(round_: int | Column) -> Column:
    """Virtual finish time of a document in the given round of its queue (from 0)."""
    return (F.col("source_size") * round_ + F.col("sent")) / F.col("target")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_rounds: int = 3,
                budget: int | None = None, seed: int = 0) -> DataFrame:
    """How often each document enters a mix whose sources are in proportion to their targets.

    A document's size is its number of words (null text: 0). ``budget`` is the number of words in the
    mix, by default that of all documents. Returns a row per document: key, doc_id, size, source_size,
    target, copies (0 to ``most_rounds``) and taken, its words in the mix. Documents without words
    are never taken. The order within a source depends on ids and texts alone, so reruns agree.
    """
    sized = saved(docs.select(
        "doc_id", "source", row_key(docs).alias("key"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("place"),
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size")), "sizes")
    part = F.pmod("place", F.lit(QUEUE_PARTS))
    queued = sized.withColumn("part", part)
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (queued.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
             .withColumn("before", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)))
             .select(F.col("source").alias("s"), F.col("part").alias("p"), "before"))
    targets = source_targets(sized, weights, most_rounds).withColumnRenamed("source", "t")
    inside = (Window.partitionBy("source", "part").orderBy("place", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    served = saved(
        queued.withColumn("within", F.sum("size").over(inside))
        .join(parts, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")))
        .join(targets, F.col("source").eqNullSafe(F.col("t")))
        .select("key", "doc_id", "place", "size", "source_size", "target",
                (F.col("before") + F.col("within")).alias("sent")), "queues")
    last = last_served(served.where("size > 0"), most_rounds, budget)
    copies = sum((F.when(F.struct(finish(n), F.col("place"), F.lit(n)) <= last, 1).otherwise(0)
                  for n in range(most_rounds)), F.lit(0))
    copies = F.when(F.col("size") > 0, copies).otherwise(0)
    return served.select("key", "doc_id", "size", "source_size", "target", copies.alias("copies"),
                         (F.col("size") * copies).alias("taken"))


def last_served(queued: DataFrame, most_rounds: int, budget: int | None) -> Column:
    """The last place in the common order of service (finish time, place, round) that fits the budget.

    Slices of virtual time are added up first, and the one in which the budget runs out is cut again. Only the few turns of the last
    slice are sorted one by one, so no task sorts a part of the corpus that grows with it.
    """
    if budget is None:
        budget = queued.agg(F.sum("size")).first()[0] or 0
    turns = (queued.select("place", "size", "source_size", "sent", "target",
                           F.explode(F.sequence(F.lit(0), F.lit(most_rounds - 1))).alias("round"))
             .select("size", F.struct(finish(F.col("round")).alias("finish"), "place", "round").alias("turn")))
    total, last = turns.agg(F.sum("size"), F.max("turn.finish")).first()
    if total is None or total <= budget:
        return F.struct(F.lit(float("inf")), F.lit(0).cast("long"), F.lit(0))
    start, width, before = 0.0, last / TIME_SLICES, None
    while True:
        # A finish time lies in the same slice whenever it is asked, so rounding loses no turn.
        place = F.floor((F.col("turn.finish") - start) / width)
        slices = turns.groupBy(place.alias("slice")).agg(F.sum("size").alias("words"), F.count("*").alias("turns"),
                                                         F.max("turn").alias("last")).orderBy("slice").collect()
        for part in slices:
            if part["words"] > budget:
                break
            budget, before = budget - part["words"], part["last"]
        turns = turns.where(place == part["slice"])
        if part["turns"] <= SORTED_TURNS or len(slices) == 1:
            break
        start, width = start + part["slice"] * width, width / TIME_SLICES
    order = Window.orderBy("turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    fits = turns.withColumn("spent", F.sum("size").over(order)).where(F.col("spent") <= budget).agg(F.max("turn")).first()[0]
    fits = fits or before
    if fits is None:  # not even the first turn fits
        return F.struct(F.lit(-1.0), F.lit(0).cast("long"), F.lit(0))
    return F.struct(F.lit(fits["finish"]), F.lit(fits["place"]), F.lit(fits["round"]))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed at source weights 5, 2 and 1 in turn, a source's documents at most three times."""
    return mix_sources(read_documents(spark, folder)).drop("key", "copies")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, repeated as the mix repeats them, all columns unchanged."""
    chosen = mix_sources(docs).groupBy("key").agg(F.sum("copies").alias("copies")).where("copies > 0")
    return rows_of(docs, chosen)

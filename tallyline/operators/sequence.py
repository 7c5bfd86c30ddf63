"""The latest earlier row of the same key, computed without one task per key.

A window partitioned by key alone sends all of a key's rows to one task, which a
key holding a third of the data turns into the whole job. Here the key is split
into time buckets: a window over (key, bucket) finds the previous row inside a
bucket, and a per-(key, bucket) summary, one row per bucket, carries the last row
of earlier buckets forward. Rows of a hot key spread over as many tasks as it has
buckets, and the summary stays small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def last_before(
    df: DataFrame,
    key: str,
    order: list[str],
    carry: Column,
    eligible: Column,
    bucket: Column,
    name: str,
) -> DataFrame:
    """Add ``name``: the ``carry`` struct of the latest earlier eligible row of the same key.

    "Earlier" is by ``order`` (which must be tie-free within a key, and ``bucket`` must
    not decrease along it). Rows that are not ``eligible`` are skipped as candidates
    but still get a value. Null when there is no such row.
    """
    d = df.withColumn("_lb_b", bucket).withColumn("_lb_c", F.when(eligible, carry))
    inside = Window.partitionBy(key, "_lb_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_lb_in", F.last("_lb_c", ignorenulls=True).over(inside))

    per_bucket = d.groupBy(key, "_lb_b").agg(
        F.max_by(F.col("_lb_c"), F.when(F.col("_lb_c").isNotNull(), F.struct(*[F.col(c) for c in order]))).alias("_lb_last")
    )
    earlier = Window.partitionBy(key).orderBy("_lb_b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select(key, "_lb_b", F.last("_lb_last", ignorenulls=True).over(earlier).alias("_lb_prev"))

    joined = d.join(per_bucket, [key, "_lb_b"], "left")
    return joined.withColumn(name, F.coalesce(F.col("_lb_in"), F.col("_lb_prev"))).drop("_lb_b", "_lb_c", "_lb_in", "_lb_prev")


def hour_bucket(ts: Column, hours: int = 1) -> Column:
    """Bucket number of a timestamp without zone: whole ``hours`` since 1970."""
    from ..functions.dates import epoch_micros

    return F.floor(epoch_micros(ts) / F.lit(3_600_000_000 * hours))


def with_rows_before(df: DataFrame, key: str, order: str, bucket: Column, before: int, segment_rows: int = 4096) -> DataFrame:
    """Cut each key's rows, by ``order`` (tie-free within a key), into segments that carry the last rows of the one before.

    Adds ``_segment`` and ``_carried``, true for the up to ``before`` rows repeated from the segment before. A window over (key,
    _segment) then sees ``before`` earlier rows for every row that isn't carried, while a hot key spreads over as many tasks as
    it has segments. ``bucket`` must not decrease along ``order``; rows are numbered within buckets first, and only one count per
    (key, bucket) is added up along a key. Only keys with more than ``segment_rows`` rows are cut. Rows without a key are left out.

    ``df`` is read several times, so it should be a table and not the plan of one.
    """
    if not 0 < before <= segment_rows:
        raise ValueError("a segment must hold the rows to carry over")
    # At most one key for every ``segment_rows`` rows.
    busy = F.broadcast(df.groupBy(key).count().where(F.col("count") > segment_rows).select(key))
    whole = df.where(F.col(key).isNotNull()).join(busy, key, "left_anti").withColumns(
        {"_segment": F.lit(0).cast("long"), "_carried": F.lit(False)})
    bucketed = df.join(busy, key, "left_semi").withColumn("_rb_b", bucket)
    earlier = Window.partitionBy(key).orderBy("_rb_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = bucketed.groupBy(key, "_rb_b").agg(F.count("*").alias("_rb_n")).select(
        key, "_rb_b", F.coalesce(F.sum("_rb_n").over(earlier), F.lit(0)).alias("_rb_offset"))
    inside = Window.partitionBy(key, "_rb_b").orderBy(order)
    position = F.col("_rb_offset") + F.row_number().over(inside) - 1
    placed = bucketed.join(offsets, [key, "_rb_b"]).withColumn("_rb_at", position)
    own, last_rows = F.floor(F.col("_rb_at") / segment_rows), F.col("_rb_at") % segment_rows >= segment_rows - before
    segments = F.when(last_rows, F.array(own, own + 1)).otherwise(F.array(own))
    cut = placed.withColumn("_rb_own", own).withColumn("_segment", F.explode(segments)).withColumn(
        "_carried", F.col("_segment") > F.col("_rb_own"))
    return whole.unionByName(cut.drop("_rb_b", "_rb_offset", "_rb_at", "_rb_own"))

"""Consecutive numbering 1..N over a whole table without a single-partition window.

``Window.orderBy`` with no partition moves every row into one task. Instead the
rows are range-partitioned on the sort keys (equal keys land in one partition),
sorted within partitions, and numbered as ``offset(partition) + position``. The
offsets come from one count per partition: a table with as many rows as there
are partitions, collected to the driver and broadcast back.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ordering import Spec, asc, sort_columns


def global_row_number(df: DataFrame, spec: Spec, name: str = "row_num", partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..N in ``spec`` order (make ``spec`` tie-free for a stable answer)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = sort_columns(spec)
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    # Materialise once so the counts and the numbering see the same partitioning.
    ranged = ranged.checkpoint(eager=True)
    counts = sorted((r["_pid"], r["count"]) for r in ranged.groupBy("_pid").count().collect())
    starts = [0, *accumulate(c for _, c in counts)][:-1]
    offsets = spark.createDataFrame([(pid, start) for (pid, _), start in zip(counts, starts)], "_pid int, _offset long")
    numbered = ranged.join(F.broadcast(offsets), "_pid").withColumn(
        name, F.col("_offset") + F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33) + 1
    )
    return numbered.drop("_pid", "_mid", "_offset")


def ranks_within(df: DataFrame, group: str, value: tuple[str, str, str], ties: Spec) -> DataFrame:
    """Add row_num, rnk and dense_rnk of each row within its group, ordered by ``value`` and then ``ties``.

    A window per group would sort a whole group in one task. Here all rows, and all different values, are numbered over the whole
    table, and ranks are differences to where a value and its group begin. Null groups and values count as any other.
    """
    by_group, name = asc(group), value[0]
    rows = global_row_number(df, [by_group, value, *ties], "_at")
    values = global_row_number(rows.groupBy(group, name).agg(F.min("_at").alias("_first")), [by_group, value], "_nth")
    groups = values.groupBy(F.col(group).alias("_g")).agg(F.min("_first").alias("_start"), F.min("_nth").alias("_start_nth"))
    begins = values.join(groups, F.col(group).eqNullSafe(F.col("_g"))).select(
        "_g", F.col(name).alias("_v"), "_start", (F.col("_first") - F.col("_start") + 1).cast("int").alias("rnk"),
        (F.col("_nth") - F.col("_start_nth") + 1).cast("int").alias("dense_rnk"))
    ranked = rows.join(begins, F.col(group).eqNullSafe(F.col("_g")) & F.col(name).eqNullSafe(F.col("_v")))
    return ranked.select(*df.columns, (F.col("_at") - F.col("_start") + 1).cast("int").alias("row_num"), "rnk", "dense_rnk")


def first_n(df: DataFrame, spec: Spec, n: int, name: str = "list_position") -> DataFrame:
    """The first ``n`` rows in ``spec`` order, numbered 1..n (a top-n, planned as TakeOrderedAndProject)."""
    from pyspark.sql import Window

    top = df.orderBy(*sort_columns(spec)).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*sort_columns(spec))))

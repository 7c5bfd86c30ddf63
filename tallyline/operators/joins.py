"""Joins whose SQL meaning is easy to get wrong with the obvious DataFrame call."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def not_in(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Rows of ``left`` whose key is NOT IN ``right``'s keys, with SQL's three-valued logic.

    An empty right side keeps every left row (null keys included); a null on the
    right empties the result; otherwise null left keys drop out and the rest is an
    anti join. Spark plans ``NOT IN (subquery)`` as a broadcast nested-loop join
    when the right side is large; here the right side is reduced to two counts and
    a distinct key set, so the anti join can shuffle like any other join.
    """
    stats = right.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(right_key).isNull()).alias("nulls")).first()
    if stats["n"] == 0:
        return left
    if stats["nulls"] > 0:
        return left.limit(0)
    keys = right.select(F.col(right_key).alias("_k")).distinct()
    return left.where(F.col(left_key).isNotNull()).join(keys, F.col(left_key) == F.col("_k"), "left_anti")

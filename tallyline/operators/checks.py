"""Constraint checks as set-based queries that return the violations.

Each check is one aggregation or anti join over the whole table, so it scales
with the data and runs after a load rather than row by row during it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def null_violations(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
    """(table_name, column_name, violations): nulls per required column, zeros included."""
    one = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return one.unpivot([], cols, "column_name", "violations").select(
        F.lit(table).alias("table_name"), "column_name", F.col("violations").cast("long"))


def _as_text(c: str, dtype: T.DataType):
    if isinstance(dtype, T.DateType):
        return F.date_format(F.col(c), "yyyy-MM-dd")
    return F.col(c).cast("string")


def repeated_keys(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """(key_name, key_value, n) for key values held by two or more rows; keys with a null part are skipped."""
    types = {f.name: f.dataType for f in df.schema.fields}
    present = df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    counted = present.groupBy(*keys).count().where(F.col("count") > 1)
    return counted.select(
        F.lit(f"{table}.{'+'.join(keys)}").alias("key_name"),
        F.concat_ws("|", *[_as_text(k, types[k]) for k in keys]).alias("key_value"),
        F.col("count").alias("n"),
    )


def orphans(child: DataFrame, child_name: str, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """(reference, value, n): non-null child values with no parent row, counted before the anti join."""
    counts = child.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value")).count()
    keys = parent.select(F.col(parent_col).alias("_p")).where(F.col("_p").isNotNull()).distinct()
    missing = counts.join(keys, counts["value"] == keys["_p"], "left_anti")
    return missing.select(F.lit(f"{child_name}.{col}").alias("reference"), F.col("value").cast("long"),
                          F.col("count").alias("n"))


def failing(df: DataFrame, predicate) -> DataFrame:
    """Rows where ``predicate`` is false; an unknown result passes."""
    return df.where(~F.coalesce(predicate, F.lit(True)))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)

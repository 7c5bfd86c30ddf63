"""One row per key, chosen by an explicit order.

``keep_first`` plans as an aggregate with a partial (map-side) step, so a key
holding a large share of the rows is reduced before the shuffle instead of being
sorted in one task. Only orders that cannot be encoded as a struct fall back to a
``row_number`` window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .ordering import Spec, rank_struct, sort_columns


def keep_first(df: DataFrame, keys: list[str], spec: Spec, combine: bool = True) -> DataFrame:
    """The first row of each key under ``spec``; all columns kept, in the input order.

    ``combine=True`` (for keys that may be hot) aggregates with a map-side step;
    ``combine=False`` (for nearly unique keys, where combining saves nothing)
    shuffles the rows and picks the first with a window after the shuffle.
    """
    cols = df.columns
    rest = [c for c in cols if c not in keys]
    order = rank_struct(df, spec)
    if order is None or not rest or not combine:
        return first_by_window(df, keys, spec)
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*rest), order).alias("_row"))
    return picked.select(*[F.col(k) for k in keys], *[F.col("_row." + c).alias(c) for c in rest]).select(*cols)


def first_by_window(df: DataFrame, keys: list[str], spec: Spec) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*sort_columns(spec))
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def number_within_key(df: DataFrame, keys: list[str], spec: Spec, name: str = "n") -> DataFrame:
    """Add 1, 2, ... per key in ``spec`` order."""
    w = Window.partitionBy(*keys).orderBy(*sort_columns(spec))
    return df.withColumn(name, F.row_number().over(w))


def nth_within_key(df: DataFrame, keys: list[str], spec: Spec, n: int) -> DataFrame:
    """The ``n``-th row of each key that has at least ``n`` rows."""
    return number_within_key(df, keys, spec, "_rn").where(F.col("_rn") == n).drop("_rn")


def total_order(df: DataFrame, leading: Spec) -> Spec:
    """``leading`` followed by every other column ascending, nulls last: a tie-free order."""
    used = {c for c, _, _ in leading}
    return list(leading) + [(c, "asc", "last") for c in df.columns if c not in used]

"""Keyed upsert: merge fresh rows into a table keyed by one or more columns.

The table and the updates are unioned and reduced to one row per key in a
single aggregation, so the merge is one shuffle on the key and is idempotent:
merging the same updates twice yields the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .dedup import keep_first
from .ordering import Spec


def keyed_upsert(target: DataFrame, updates: DataFrame, keys: list[str], spec: Spec) -> DataFrame:
    """One row per key from ``target`` and ``updates``; ``spec`` ranks the candidates.

    A column ``_fresh`` (1 for update rows, 0 for existing rows) is available to the
    spec, so ``desc("_fresh")`` lets updates win ties.
    """
    cols = target.columns
    both = target.select(*cols).withColumn("_fresh", F.lit(0)).unionByName(
        updates.select(*cols).withColumn("_fresh", F.lit(1))
    )
    return keep_first(both, keys, spec).select(*cols)

"""What changed between two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .dedup import number_within_key, total_order
from .ordering import Spec


def compare_versions(old: DataFrame, new: DataFrame, key: str, order: Spec | None = None) -> DataFrame:
    """Rows added, removed and changed from ``old`` to ``new``, which have the same columns.

    Rows equal in every column cancel one for one, nulls being equal, so only differences are compared further. Of each key, the
    rest is paired, first with first in ``order`` (default: by every column). Returns a row per pair and per row without partner:
    the key, change (added, removed or changed), changed_columns (an array, null unless changed), and the rows as structs old and new.
    """
    cols = new.columns
    sides = old.select(*cols, F.lit(1).alias("_side")).unionByName(new.withColumn("_side", F.lit(-1)))
    surplus = sides.groupBy(*cols).agg(F.sum("_side").alias("_n")).where("_n <> 0")
    left = surplus.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.abs("_n")))).withColumn("_old", F.col("_n") > 0)
    order = order or total_order(new, [])
    numbered = number_within_key(left.select(*cols, "_old"), [key, "_old"], order, "_rn")
    rows = F.struct(*cols)
    # Both sides of a pair meet in one group, so no join is needed.
    pairs = numbered.groupBy(key, "_rn").agg(F.max(F.when(F.col("_old"), rows)).alias("old"),
                                             F.max(F.when(~F.col("_old"), rows)).alias("new"))
    differing = F.array_compact(F.array(*(
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in cols)))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return pairs.select(key, change.alias("change"), F.when(change == "changed", differing).alias("changed_columns"), "old", "new")

"""Pivots with stated empty-cell values, and an unpivot that drops missing values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pivot_count(df: DataFrame, keys: list[str], col: str, values: list, names: list[str]) -> DataFrame:
    """Row counts per key and listed value, one column per value; empty cells are 0.

    Written as conditional counts in one aggregation, so the listed values need no
    extra pass and unlisted values cost nothing.
    """
    aggs = [F.count_if(F.col(col) == F.lit(v)).alias(n) for v, n in zip(values, names)]
    return df.groupBy(*keys).agg(*aggs)


def pivot_sum(df: DataFrame, keys: list[str], col: str, values: list, names: list[str], measure: str) -> DataFrame:
    """Sums of ``measure`` per key and listed value; empty cells are null."""
    aggs = [F.sum(F.when(F.col(col) == F.lit(v), F.col(measure))).alias(n) for v, n in zip(values, names)]
    return df.groupBy(*keys).agg(*aggs)


def unpivot_present(df: DataFrame, ids: list[str], cols: list[str], name: str = "attribute", value: str = "value") -> DataFrame:
    """(ids, attribute, value-as-text) for each listed column whose value is present.

    Missing means null or empty text. ``DataFrame.unpivot`` keeps nulls, so they are
    filtered here.
    """
    long = df.unpivot(ids, [F.col(c).cast("string").alias(c) for c in cols], name, value)
    return long.where(F.col(value).isNotNull() & (F.col(value) != ""))


def stack_rows(df: DataFrame, labelled: list[tuple[str, Column]], label: str = "label", value: str = "value") -> DataFrame:
    """Compute labelled aggregates in one pass and return them as (label, value) rows."""
    one = df.agg(*[c.alias(f"_{i}") for i, (_, c) in enumerate(labelled)])
    return one.unpivot([], [F.col(f"_{i}").alias(lab) for i, (lab, _) in enumerate(labelled)], label, value)

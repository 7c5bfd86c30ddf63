"""Filters on columns that are expensive to work out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rows_where(df: DataFrame, condition: Column, *columns: str | Column) -> DataFrame:
    """``columns`` of the rows that meet ``condition``, with every column of ``df`` worked out once per row.

    Spark moves a plain filter, and the null checks of later joins, below the columns that they test, and so parses a text
    again for each of them. They can't pass a generator that yields these columns.
    """
    return df.select(F.inline(F.when(condition, F.array(F.struct(*columns)))))

"""Explicit sort specifications.

A spec is a list of ``(column, direction, nulls)`` with direction ``"asc"`` or
``"desc"`` and nulls ``"first"`` or ``"last"``. Null placement is always stated,
because the default differs between engines and decides which duplicate survives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import epoch_micros

Spec = list[tuple[str, str, str]]


def asc(col: str, nulls: str = "last") -> tuple[str, str, str]:
    return (col, "asc", nulls)


def desc(col: str, nulls: str = "last") -> tuple[str, str, str]:
    return (col, "desc", nulls)


def sort_columns(spec: Spec) -> list[Column]:
    """Spec as ``orderBy`` arguments."""
    out = []
    for name, direction, nulls in spec:
        c = F.col(name)
        if direction == "asc":
            out.append(c.asc_nulls_first() if nulls == "first" else c.asc_nulls_last())
        else:
            out.append(c.desc_nulls_first() if nulls == "first" else c.desc_nulls_last())
    return out


def _negated(c: Column, dtype: T.DataType) -> Column | None:
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)):
        return -c
    if isinstance(dtype, T.DateType):
        return -F.unix_date(c)
    if isinstance(dtype, T.TimestampNTZType):
        return -epoch_micros(c)
    if isinstance(dtype, T.TimestampType):
        return -F.unix_micros(c)
    if isinstance(dtype, T.BooleanType):
        return ~c
    return None


def rank_struct(df: DataFrame, spec: Spec) -> Column | None:
    """A struct whose ascending order is the spec's order, or None if it cannot be built.

    Each sort key becomes two fields: a null flag placing nulls first or last, then
    the value, negated for descending keys. Descending text cannot be negated, so
    such specs return None and callers fall back to a window.
    """
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    fields = []
    for i, (name, direction, nulls) in enumerate(spec):
        c = F.col(name)
        flag = c.isNull() if nulls == "last" else c.isNotNull()
        value = c
        if direction == "desc":
            value = _negated(c, types[name])
            if value is None:
                return None
        fields.append(flag.alias(f"n{i}"))
        fields.append(value.alias(f"v{i}"))
    return F.struct(*fields)

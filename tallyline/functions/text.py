"""Text expressions with the null, case and number-rendering rules the reports need."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def concat_text(*parts: Column) -> Column:
    """Concatenate, reading a null part as empty text (``'a' || null`` is ``'a'``)."""
    return F.concat(*[F.coalesce(p.cast("string"), F.lit("")) for p in parts])


def initcap_words(col: Column) -> Column:
    """Capitalise every run of letters and digits; any other character splits runs.

    ``abc@mail.com`` becomes ``Abc@Mail.Com`` (Spark's ``initcap`` splits on blanks only).
    """
    runs = F.regexp_extract_all(col, F.lit(r"([\p{L}\p{N}]+|[^\p{L}\p{N}]+)"), 1)
    return F.when(col.isNotNull(), F.array_join(F.transform(runs, lambda r: F.initcap(r)), ""))


def number_to_text(col: Column) -> Column:
    """Render a number without redundant zeros: 0.30 -> ``.3``, 0.05 -> ``.05``, 0.00 -> ``0``."""
    s = col.cast("string")
    no_trailing = F.regexp_replace(F.regexp_replace(s, r"(\.\d*?)0+$", "$1"), r"\.$", "")
    return F.regexp_replace(no_trailing, r"^(-?)0+(\.)", "$1$2")


def nth_position(col: Column, sub: str, n: int, start: int = 1) -> Column:
    """1-based position of the ``n``-th ``sub`` at or after character ``start``; 0 when there is none.

    A negative ``start`` counts from the end (-1 is the last character), and the search runs towards the beginning. A start
    outside the text finds nothing.
    """
    if start < 0:
        found = _nth_from(F.reverse(col), sub[::-1], n, max(1 - start - len(sub), 1))
        found = F.when(found > 0, F.length(col) - found - len(sub) + 2).otherwise(0)
    else:
        found = _nth_from(col, sub, n, start)
    return F.when(F.length(col) >= abs(start), found if start else F.lit(0)).when(col.isNotNull(), 0)


def _nth_from(col: Column, sub: str, n: int, start: int) -> Column:
    pos = F.locate(sub, col, start)
    for _ in range(n - 1):
        pos = F.when(pos > 0, F.call_function("locate", F.lit(sub), col, pos + 1)).otherwise(F.lit(0))
    return pos


def text_after_nth(col: Column, sub: str, n: int) -> Column:
    """Text after the ``n``-th ``sub``; the whole text when there is none."""
    pos = nth_position(col, sub, n)
    return F.when(pos > 0, F.substr(col, pos + 1)).otherwise(col)


def is_missing(col: Column) -> Column:
    """True for null or empty text."""
    return col.isNull() | (col.cast("string") == "")


def any_of(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions)

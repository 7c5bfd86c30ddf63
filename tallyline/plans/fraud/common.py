"""Shared column rules of the fraud tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def postcode_text(code: Column) -> Column:
    """A numeric postcode as five characters, zero-padded; null stays null; longer codes are kept whole."""
    s = code.cast("string")
    return F.when(F.length(s) >= 5, s).otherwise(F.lpad(s, 5, "0"))


def strip_blanks(text: Column) -> Column:
    """Remove surrounding white space of any kind (blanks, tabs, carriage returns)."""
    return F.btrim(text, F.lit(" \t\n\x0b\f\r"))

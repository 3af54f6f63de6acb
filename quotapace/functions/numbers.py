"""Numeric cleaning of spreadsheet cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotapace.functions.text import strip_ws

#: Numeric volume text: optional minus, digits, optional point and digits.
NUMERIC_TEXT = r"^-?\d+(\.\d+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """Float NaN becomes null; other values are kept."""
    return F.nanvl(_col(c).cast("double"), F.lit(None).cast("double"))


def numeric_text(c) -> Column:
    """The number in trimmed text such as '1', ' 2', '-1' or '1.0'; null otherwise ('1,5', words)."""
    s = strip_ws(_col(c))
    return F.when(s.rlike(NUMERIC_TEXT), s.try_cast("double"))

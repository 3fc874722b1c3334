"""Brazilian number formats for exported text reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _swap_marks(formatted: Column) -> Column:
    # format_number writes 1,234.56; Brazilian text is 1.234,56.
    return F.translate(formatted, ",.", ".,")


def brl(amount: Column) -> Column:
    """'R$ 1.234,56'; NULL prints as zero; rounded half up first."""
    v = F.round(F.coalesce(amount.cast("decimal(38,4)"), F.lit(0).cast("decimal(38,4)")), 2)
    return F.concat(F.lit("R$ "), _swap_marks(F.format_number(v, 2)))


def integer_text(count: Column) -> Column:
    """'1.234'; NULL prints as zero."""
    return _swap_marks(F.format_number(F.coalesce(count, F.lit(0)).cast("decimal(38,0)"), 0))


def percent_text(fraction: Column) -> Column:
    """'12,3%' from 0.123; NULL prints as zero; rounded half up to one decimal."""
    v = F.round(F.coalesce(fraction, F.lit(0.0)).cast("decimal(38,10)") * 100, 1)
    return F.concat(_swap_marks(F.format_number(v, 1)), F.lit("%"))

"""Number parsing and decimal rounding expressions.

Money is DECIMAL(18,2), quantities DECIMAL(14,4) and rates DECIMAL(7,4).
``F.round`` on a decimal rounds half up, which is the rule every amount here
follows; ``format_number`` rounds half to even, so amounts are rounded first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from notaflow.functions.text import WHITE_SPACE_CHARS, col_of

MONEY = "decimal(18,2)"
QTY = "decimal(14,4)"
RATE = "decimal(7,4)"

def strip_number_text(c: Column | str) -> Column:
    """Drop the currency sign, percent sign and every white-space character."""
    return F.translate(F.replace(col_of(c), F.lit("R$"), F.lit("")), "%" + WHITE_SPACE_CHARS, "")


def number_text_missing(stripped: Column) -> Column:
    """Missing number: NULL, blank, 'nan', 'None' or 'N/A' (after stripping)."""
    return stripped.isNull() | F.lower(stripped).isin("", "nan", "none", "n/a")


def parse_stripped_number(stripped: Column, dtype: str) -> Column:
    """Decimal of ``dtype`` from stripped text, rounded half up; NULL if it does not parse.

    With a comma present, dots are thousands separators and the comma is the
    decimal mark; otherwise the dot is the decimal mark.
    """
    plain = F.when(
        F.instr(stripped, ",") > 0,
        F.replace(F.replace(stripped, F.lit("."), F.lit("")), F.lit(","), F.lit(".")),
    ).otherwise(stripped)
    scale = int(dtype.split(",")[1].rstrip(")"))
    value = F.when(~number_text_missing(stripped), plain.try_cast("decimal(38,10)"))
    return F.round(value, scale).try_cast(dtype)


def parse_number(c: Column | str, dtype: str, percent_is_fraction: bool = False) -> Column:
    """Text to a decimal of ``dtype`` rounded half up; NULL when missing or unparseable.

    With ``percent_is_fraction`` a value written with '%' is divided by 100.
    """
    raw = col_of(c)
    value = parse_stripped_number(strip_number_text(raw), "decimal(38,10)")
    if percent_is_fraction:
        value = F.when(F.instr(raw, "%") > 0, value * F.lit(0.01).cast("decimal(3,2)")).otherwise(value)
    scale = int(dtype.split(",")[1].rstrip(")"))
    return F.round(value, scale).try_cast(dtype)


def number_failed(c: Column | str, dtype: str, percent_is_fraction: bool = False) -> Column:
    """True when a non-missing text does not parse as a number of ``dtype``."""
    return (~number_text_missing(strip_number_text(c))) & parse_number(c, dtype, percent_is_fraction).isNull()


def r2(x: Column) -> Column:
    """Round half up to cents, as DECIMAL(18,2)."""
    return F.round(x, 2).cast(MONEY)


def safe_ratio(num: Column, den: Column, zero_when_den_le_zero: bool = True) -> Column:
    """num / den as double; 0 when den <= 0 (or NULL when asked)."""
    ratio = F.try_divide(num.cast("double"), den.cast("double"))
    if zero_when_den_le_zero:
        return F.when(den > 0, ratio).otherwise(F.lit(0.0))
    return F.when(den != 0, ratio)

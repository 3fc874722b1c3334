"""Fiscal codes, state codes and barcode checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from notaflow.functions.text import col_of, digits_only, is_blank, trim_all

# The 27 Brazilian federative units, grouped by region.
REGIONS: dict[str, tuple[str, ...]] = {
    "N": ("AC", "AP", "AM", "PA", "RO", "RR", "TO"),
    "NE": ("AL", "BA", "CE", "MA", "PB", "PE", "PI", "RN", "SE"),
    "CO": ("DF", "GO", "MT", "MS"),
    "SE": ("ES", "MG", "RJ", "SP"),
    "S": ("PR", "RS", "SC"),
}
STATES: tuple[str, ...] = tuple(sorted(uf for ufs in REGIONS.values() for uf in ufs))

# Approximate centre of each state: latitude and longitude in degrees.
STATE_CENTRES: dict[str, tuple[float, float]] = {
    "AC": (-9.98, -67.81),
    "AL": (-9.62, -35.73),
    "AM": (-3.12, -60.02),
    "AP": (0.03, -51.07),
    "BA": (-12.97, -38.50),
    "CE": (-3.73, -38.52),
    "DF": (-15.79, -47.88),
    "ES": (-20.32, -40.33),
    "GO": (-16.68, -49.25),
    "MA": (-2.53, -44.30),
    "MG": (-19.92, -43.94),
    "MS": (-20.45, -54.62),
    "MT": (-15.60, -56.10),
    "PA": (-1.45, -48.50),
    "PB": (-7.12, -34.86),
    "PE": (-8.05, -34.88),
    "PI": (-5.09, -42.80),
    "PR": (-25.43, -49.27),
    "RJ": (-22.91, -43.17),
    "RN": (-5.79, -35.21),
    "RO": (-8.76, -63.90),
    "RR": (2.82, -60.67),
    "RS": (-30.03, -51.23),
    "SC": (-27.59, -48.55),
    "SE": (-10.91, -37.07),
    "SP": (-23.55, -46.63),
    "TO": (-10.25, -48.33),
}


def state_or_null(c: Column | str) -> Column:
    """Trimmed, upper-cased state code; NULL unless one of the 27."""
    u = F.upper(trim_all(col_of(c)))
    return F.when(u.isin(*STATES), u)


def region_of(uf: Column) -> Column:
    """Region of a state code; NULL or unknown codes count as region SE."""
    expr = None
    for region, ufs in REGIONS.items():
        expr = (F.when(uf.isin(*ufs), F.lit(region)) if expr is None else expr.when(uf.isin(*ufs), F.lit(region)))
    return expr.otherwise(F.lit("SE"))


def pad_digits(c: Column, width: int) -> Column:
    """Digits only, left-padded with zeros to ``width``; never truncated."""
    d = digits_only(c)
    return F.when(F.length(d) >= width, d).otherwise(F.lpad(d, width, "0"))


def normalize_code(c: Column | str, width: int | None, blank_as_null: bool) -> Column:
    """Fiscal code normalisation.

    Keeps digits and pads to ``width`` (no padding when None). NULL stays NULL;
    blank becomes NULL or '' as asked; a non-blank value without digits becomes
    all zeros.
    """
    c = col_of(c)
    padded = digits_only(c) if width is None else pad_digits(c, width)
    blank = F.lit(None).cast("string") if blank_as_null else F.lit("")
    return F.when(c.isNull(), F.lit(None).cast("string")).when(is_blank(c), blank).otherwise(padded)


def strip_float_suffix(c: Column | str) -> Column:
    """Remove the '.0' a barcode gains when a spreadsheet reads it as a float."""
    return F.regexp_replace(trim_all(col_of(c)), r"\.0$", "")


def gtin_valid(code: Column) -> Column:
    """GTIN-8/12/13/14 with a correct mod-10 check digit.

    Weights 3, 1, 3, ... run from the rightmost digit of the body (the code
    without its check digit).
    """
    n = F.length(code)
    body_sum = F.aggregate(
        F.sequence(F.lit(1), n - 1),
        F.lit(0),
        lambda acc, i: acc
        + F.substr(code, n - i, F.lit(1)).cast("int") * F.when(i % 2 == 1, F.lit(3)).otherwise(F.lit(1)),
    )
    check = (F.lit(10) - body_sum % 10) % 10
    well_formed = code.rlike("^[0-9]+$") & n.isin(8, 12, 13, 14)
    return F.when(well_formed, check == F.substr(code, n, F.lit(1)).cast("int")).otherwise(F.lit(False))

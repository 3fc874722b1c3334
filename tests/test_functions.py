"""Column functions: number and date parsing, codes, barcodes, formats."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from notaflow.functions.codes import gtin_valid, normalize_code, region_of, state_or_null
from notaflow.functions.dates import parse_timestamp
from notaflow.functions.formatting import brl, integer_text, percent_text
from notaflow.functions.numbers import parse_number
from notaflow.functions.text import dimension, trim_all


def _one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v")).alias("o")).collect()]


def test_money_formats(spark):
    values = ["R$ 1.234,56", "1234,56", "1.234,56", "1234.56", " 12,5 ", "", "nan", "None", "N/A", "abc", "1.234.56", None, "-859,85"]
    got = _one_col(spark, values, lambda c: parse_number(c, "decimal(18,2)"))
    assert got == [
        Decimal("1234.56"), Decimal("1234.56"), Decimal("1234.56"), Decimal("1234.56"), Decimal("12.50"),
        None, None, None, None, None, None, None, Decimal("-859.85"),
    ]


def test_rates_as_fractions(spark):
    got = _one_col(spark, ["18%", "0.18", "0,18", "17,5%", "0"], lambda c: parse_number(c, "decimal(7,4)", True))
    assert got == [Decimal("0.1800"), Decimal("0.1800"), Decimal("0.1800"), Decimal("0.1750"), Decimal("0.0000")]


def test_rounding_is_half_up(spark):
    got = _one_col(spark, ["2.665", "2.675", "-2.665"], lambda c: parse_number(c, "decimal(18,2)"))
    assert got == [Decimal("2.67"), Decimal("2.68"), Decimal("-2.67")]


def test_date_layouts(spark):
    values = ["2024-03-05", "2024-03-05 10:11:12", "05/03/2024", "31/02/2024", "00/00/0000", "ontem", "2024-13-01", "", None]
    got = _one_col(spark, values, parse_timestamp)
    assert got[:3] == [dt.datetime(2024, 3, 5), dt.datetime(2024, 3, 5, 10, 11, 12), dt.datetime(2024, 3, 5)]
    assert got[3:] == [None] * 6


def test_trim_removes_unicode_spaces(spark):
    # Made-up padded labels: no-break space, tab and ideographic space around the text.
    got = _one_col(spark, ["  Papelaria\t", "　sp "], trim_all)
    assert got == ["Papelaria", "sp"]


def test_dimension_missing_tokens(spark):
    got = _one_col(spark, ["nan", "None", " n/a ", "", None, " Áudio "], dimension)
    assert got == ["N/A", "N/A", "N/A", "N/A", "N/A", "Áudio"]


def test_codes_pad_but_never_truncate(spark):
    values = ["8517.12.31", "123", "123456789", "abc", "", None]
    got = _one_col(spark, values, lambda c: normalize_code(c, 8, blank_as_null=False))
    assert got == ["85171231", "00000123", "123456789", "00000000", "", None]


def test_gtin_check_digits(spark):
    values = ["4006381333931", "96385074", "036000291452", "10036000291459", "4006381333932", "12345", "abcdefghijklm"]
    got = _one_col(spark, values, gtin_valid)
    assert got == [True, True, True, True, False, False, False]


def test_states_and_regions(spark):
    got = _one_col(spark, [" sp ", "XX", None, "se"], state_or_null)
    assert got == ["SP", None, None, "SE"]
    regions = _one_col(spark, ["SP", "BA", "DF", "AM", "RS", None, "XX"], region_of)
    assert regions == ["SE", "NE", "CO", "N", "S", "SE", "SE"]


def test_brazilian_formats(spark):
    df = spark.createDataFrame(
        [(Decimal("1234.565"), 1234, 0.1234), (Decimal("-5.5"), 0, 0.0), (None, None, None)],
        "v decimal(18,3), n bigint, p double",
    )
    rows = df.select(brl(F.col("v")), integer_text(F.col("n")), percent_text(F.col("p"))).collect()
    assert [tuple(r) for r in rows] == [
        ("R$ 1.234,57", "1.234", "12,3%"),
        ("R$ -5,50", "0", "0,0%"),
        ("R$ 0,00", "0", "0,0%"),
    ]

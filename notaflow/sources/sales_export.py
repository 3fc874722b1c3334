"""Flat sales export: fixed text schema, typed cleaning and quarantine.

The export arrives as text: Brazilian and plain number formats, three date
layouts, padded and inconsistently cased labels. Cleaning is a pair of
projections (map-only, no shuffle); a row whose non-blank date or number does not parse
is routed to quarantine with a reason, so accepted plus quarantined rows
always equal the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from notaflow.functions.dates import parse_trimmed_timestamp
from notaflow.functions.numbers import (
    MONEY,
    QTY,
    RATE,
    number_text_missing,
    parse_stripped_number,
    strip_number_text,
)
from notaflow.functions.text import dimension_from_trimmed, trim_all

TEXT_COLUMNS = (
    "data", "pedido", "cliente", "cidade", "uf", "canal", "categoria", "marca", "produto", "ean",
    "quantidade", "preco_unitario", "desconto", "valor_total", "custo_unitario", "forma_pagamento",
    "status", "cfop", "cst_icms", "aliq_icms",
)

# Fixed input schema: file order, the text fields, and the audit label.
RAW_SCHEMA = T.StructType(
    [T.StructField("linha", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in TEXT_COLUMNS]
    + [T.StructField("fraude_confirmada", T.IntegerType())]
)

DIMENSIONS = ("cliente", "cidade", "uf", "canal", "categoria", "marca", "produto")
PLAIN_TEXT = ("pedido", "ean", "forma_pagamento", "status", "cfop", "cst_icms")

# Numeric columns, their types, and whether a '%' turns the value into a fraction.
NUMBERS: tuple[tuple[str, str, bool], ...] = (
    ("quantidade", QTY, False),
    ("preco_unitario", MONEY, False),
    ("desconto", RATE, False),
    ("valor_total", MONEY, False),
    ("custo_unitario", MONEY, False),
    ("aliq_icms", RATE, True),
)

CLEAN_COLUMNS = (
    "linha", "data", "pedido", "cliente", "cidade", "uf", "canal", "categoria", "marca", "produto", "ean",
    "quantidade", "preco_unitario", "desconto", "valor_total", "custo_unitario", "forma_pagamento", "status",
    "cfop", "cst_icms", "aliq_icms", "fraude_confirmada", "void",
)

VOID_PATTERN = "CANCEL|DENEG|INUTIL"


def read_sales_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read an export stored as Parquet under the fixed schema."""
    return spark.read.schema(RAW_SCHEMA).parquet(path)


def read_sales_csv(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Read a CSV export with a header, every field as text, under the fixed schema."""
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in RAW_SCHEMA.fields])
    df = spark.read.csv(path, header=True, sep=sep, schema=text_schema, escape='"', encoding="UTF-8")
    return df.select(
        F.col("linha").try_cast("bigint").alias("linha"),
        *TEXT_COLUMNS,
        F.col("fraude_confirmada").try_cast("int").alias("fraude_confirmada"),
    )


def void_flag(status: Column) -> Column:
    """Cancelled, denied or voided sale; a NULL status is valid."""
    return F.coalesce(F.upper(status).rlike(VOID_PATTERN), F.lit(False))


def parse_sales(raw: DataFrame) -> DataFrame:
    """Typed columns plus ``motivo``: NULL for a clean row, else the failed fields.

    The first projection runs the one regular expression each field needs
    (trimming, or stripping currency and spaces); the typed values and the
    failure flags are then built from those texts with cheap literal
    operations, keeping every generated method small.
    """
    numbers = [c for c, _, _ in NUMBERS]
    texts = raw.select(
        "linha",
        "fraude_confirmada",
        *[trim_all(c).alias(c) for c in ("data",) + DIMENSIONS + PLAIN_TEXT],
        *[strip_number_text(c).alias(c) for c in numbers],
        F.instr(F.col("aliq_icms"), "%").alias("aliq__pct"),
    )
    typed = {c: F.col(c) for c in ("linha", "fraude_confirmada") + PLAIN_TEXT}
    typed["data"] = parse_trimmed_timestamp(F.col("data"))
    for c in DIMENSIONS:
        typed[c] = dimension_from_trimmed(F.col(c))
    typed["uf"] = F.upper(typed["uf"])
    for c, dtype, pct in NUMBERS:
        value = parse_stripped_number(F.col(c), "decimal(38,10)")
        if pct:
            value = F.when(F.col("aliq__pct") > 0, value * F.lit(0.01).cast("decimal(3,2)")).otherwise(value)
        typed[c] = F.round(value, int(dtype.split(",")[1].rstrip(")"))).try_cast(dtype)
    missing = {"data": F.col("data").isNull() | F.lower(F.col("data")).isin("", "nan", "none", "n/a")}
    for c in numbers:
        missing[c] = number_text_missing(F.col(c))
    failures = [F.when(~missing[c] & typed[c].isNull(), F.lit(c)) for c in ["data"] + numbers]
    reason = F.concat_ws(",", *failures)
    typed["desconto"] = F.coalesce(typed["desconto"], F.lit(0).cast(RATE))
    typed["void"] = void_flag(typed["status"])
    return texts.select(
        *[typed[c].alias(c) for c in CLEAN_COLUMNS],
        F.when(reason != "", reason).alias("motivo"),
    )


def _parsed_once(raw: DataFrame) -> DataFrame:
    """Parsed rows with ``motivo`` behind a one-element ``explode``.

    A filter on ``motivo`` placed right above the parsing projection would be
    pushed below it with the parse expressions substituted in, so every row
    would be parsed twice (once to filter, once to project). A filter on the
    output of a generator stays above it, and the parse runs once per row.
    Only ``motivo`` goes through the generator, so columns that a query does
    not use are never read.
    """
    return parse_sales(raw).select(*CLEAN_COLUMNS, F.explode(F.array("motivo")).alias("motivo"))


def clean_sales(raw: DataFrame) -> DataFrame:
    """Accepted rows of the export, typed."""
    return _parsed_once(raw).filter(F.col("motivo").isNull()).drop("motivo")


def quarantined_sales(raw: DataFrame) -> DataFrame:
    """Rejected rows: ``linha`` and the fields that failed to parse."""
    return _parsed_once(raw).filter(F.col("motivo").isNotNull()).select("linha", "motivo")


def _written(spark: SparkSession, out_dir: str, parsed: DataFrame) -> DataFrame:
    """The rows in ``out_dir``; a table without rows has no files to take the columns from."""
    return spark.read.schema(parsed.schema).parquet(out_dir)


def written_sales(spark: SparkSession, out_dir: str) -> DataFrame:
    """The cleaned table that ``write_clean_sales`` wrote to ``out_dir``."""
    parsed = parse_sales(spark.createDataFrame([], RAW_SCHEMA)).withColumn("aceita", F.lit(True))
    return _written(spark, out_dir, parsed).where("aceita").select(*CLEAN_COLUMNS)


def write_clean_sales(raw: DataFrame, out_dir: str, mode: str = "overwrite") -> dict[str, int]:
    """Write the cleaned table and the quarantine; return the row counts.

    Rows are parsed and written once, into a folder per outcome:
    ``aceita=true`` holds the cleaned table and ``aceita=false`` the
    quarantine. Counts come from one aggregate over the written data, and must
    add up to the input rows.
    """
    parsed = parse_sales(raw).withColumn("aceita", F.col("motivo").isNull())
    parsed.write.mode(mode).partitionBy("aceita").parquet(out_dir)
    counts = _written(raw.sparkSession, out_dir, parsed).groupBy("aceita").count().collect()
    by_outcome = {r["aceita"]: r["count"] for r in counts}
    result = {"aceitas": by_outcome.get(True, 0), "quarentena": by_outcome.get(False, 0)}
    result["entrada"] = raw.count()
    if result["aceitas"] + result["quarentena"] != result["entrada"]:
        raise RuntimeError(f"sales ingest lost rows: {result}")
    return result

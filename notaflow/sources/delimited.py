"""Delimited text files: read with delimiter detection, write with a header.

Imports arrive as CSV in UTF-8 (with or without a byte-order mark) using a
semicolon, comma, tab or pipe. The delimiter is detected from a bounded
sample of lines, never from the whole file; every field is read as text so
codes keep their leading zeros.
"""

from __future__ import annotations

import csv
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CANDIDATE_SEPARATORS = (";", ",", "\t", "|")
SAMPLE_LINES = 50


def detect_separator(spark: SparkSession, paths: str | list[str]) -> str:
    """The candidate that cuts every sampled line into the same number of fields, quotes respected.

    Of several, the one with the most fields; of none, the one with the most
    fields in the first line. Decimal commas therefore do not outvote semicolons.
    """
    lines = [r["value"].lstrip("\ufeff") for r in spark.read.text(paths).limit(SAMPLE_LINES).collect() if r["value"].strip()]
    fields = {sep: [len(next(csv.reader([line], delimiter=sep))) for line in lines] or [1] for sep in CANDIDATE_SEPARATORS}
    return max(CANDIDATE_SEPARATORS, key=lambda sep: (len(set(fields[sep])) == 1 and fields[sep][0] > 1, fields[sep][0]))


def lines_of_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``value`` and ``file`` of every line that isn't blank, without byte-order marks."""
    lines = spark.read.text(paths).select(F.ltrim("value", F.lit("\ufeff")).alias("value"), F.col("_metadata.file_path").alias("file"))
    return lines.where(F.trim("value") != "")


def quoted_cells(line: str, separator: str) -> Column:
    """The cells of a line as an array; a quoted cell may hold separators."""
    cells = F.split(line, rf'[{separator}](?=(?:[^"]*"[^"]*")*[^"]*\z)', -1)
    return F.transform(cells, lambda c: F.replace(F.regexp_replace(c, r'^\s*"(.*)"\s*\z', "$1"), F.lit('""'), F.lit('"')))


def files_by_separator(spark: SparkSession, paths: str | list[str]) -> dict[str, list[str]]:
    """Files grouped by the separator that cuts each of their lines into the same number of cells.

    Of several such separators the one with the most cells counts; of none, the
    one with the most cells in some line. One row for each file reaches the driver.
    """
    outside_quotes = F.regexp_replace("value", '"[^"]*"', "")
    cells = [F.length(outside_quotes) - F.length(F.replace(outside_quotes, F.lit(s), F.lit(""))) for s in CANDIDATE_SEPARATORS]
    found = lines_of_files(spark, paths).groupBy("file").agg(*[f(c) for c in cells for f in (F.min, F.max)])
    grouped: dict[str, list[str]] = {}
    for file, *counts in sorted(found.collect()):
        ranges = zip(CANDIDATE_SEPARATORS, counts[::2], counts[1::2])
        best = max(ranges, key=lambda r: (r[1] == r[2] > 0, r[2]))
        grouped.setdefault(best[0], []).append(unquote(file))
    return grouped


def read_delimited(
    spark: SparkSession,
    paths: str | list[str],
    sep: str | None = None,
    required: tuple[str, ...] = (),
    exact: bool = False,
) -> DataFrame:
    """All-text table from delimited files with a header row.

    A leading byte-order mark is removed from the first header; ``required``
    columns must be present (``exact``: and nothing else). Without ``sep``,
    files may differ in their separator; columns are matched by name, and what
    a kind of file lacks is NULL. A ``source_file`` column records where each
    row came from.
    """
    groups = {sep: paths} if sep else files_by_separator(spark, paths)
    parts = []
    for separator, files in groups.items():
        part = spark.read.csv(files, header=True, sep=separator, inferSchema=False, escape='"', encoding="UTF-8")
        parts.append(part.toDF(*[c.lstrip("\ufeff").strip() for c in part.columns]))
    if not parts:
        return spark.createDataFrame([], ", ".join(f"`{c}` string" for c in (*required, "source_file")))
    df = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    if exact and set(df.columns) != set(required):
        raise ValueError(f"unexpected columns: {sorted(set(df.columns) - set(required))}")
    return df.withColumn("source_file", F.input_file_name())


def write_delimited(df: DataFrame, path: str, sep: str = ";", mode: str = "overwrite") -> None:
    """Write ``df`` as delimited text with a header, in parallel part files."""
    df.write.mode(mode).option("header", True).option("sep", sep).option("escape", '"').csv(path)


@dataclass(frozen=True)
class Dialect:
    """How an exchange file writes fields, decimals and dates (a pattern and its replacement, both ways)."""

    separator: str
    decimal_mark: str
    date_parts: tuple[str, str] = ("", "")
    date_order: tuple[str, str] = ("", "")


ISO = Dialect(",", ".")
BRAZILIAN = Dialect(
    ";", ",", (r"^([0-9]{4})-([0-9]{2})-([0-9]{2})", "$3/$2/$1"), (r"^([0-9]{2})/([0-9]{2})/([0-9]{4})", "$3-$2-$1")
)

#: What stands for a backslash and for line breaks in exchanged text.
ESCAPES = (("\\", "\\-"), ("\n", "\\n"), ("\r", "\\r"))
NULL_MARK = "\\N"
_EXACT = {"escape": '"', "encoding": "UTF-8", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "emptyValue": ""}


def write_exchange(df: DataFrame, path: str, dialect: Dialect) -> None:
    """Write ``df`` so that ``read_exchange`` gives every value back unchanged.

    All fields are quoted. Line breaks are written as escapes, so that large
    files can still be split at lines.
    """
    def text(field: T.StructField) -> Column:
        value = F.col(field.name).cast("string")
        if isinstance(field.dataType, T.StringType):
            for plain, escaped in ESCAPES:
                value = F.replace(value, F.lit(plain), F.lit(escaped))
        elif isinstance(field.dataType, T.DecimalType):
            value = F.replace(value, F.lit("."), F.lit(dialect.decimal_mark))
        elif isinstance(field.dataType, T.TimestampNTZType) and dialect.date_parts[0]:
            value = F.regexp_replace(value, *dialect.date_parts)
        return F.coalesce(value, F.lit(NULL_MARK)).alias(field.name)

    written = df.select(*map(text, df.schema.fields))
    written.write.options(header=True, sep=dialect.separator, quoteAll=True, **_EXACT).csv(path)


def read_mixed_exchange(spark: SparkSession, path: str, schema: T.StructType, dialects: tuple[Dialect, ...]) -> DataFrame:
    """Typed rows of a folder whose files were written in any of ``dialects``, told apart by their separators."""
    files = files_by_separator(spark, path)
    parts = [read_exchange(spark, files[d.separator], schema, d) for d in dialects if d.separator in files]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def read_exchange(spark: SparkSession, path: str | list[str], schema: T.StructType, dialect: Dialect) -> DataFrame:
    """Typed rows of files that ``write_exchange`` wrote in ``dialect``; the separator is found from their text."""
    texts = T.StructType([T.StructField(name, T.StringType()) for name in schema.names])
    read = spark.read.schema(texts).options(header=True, sep=detect_separator(spark, path), **_EXACT).csv(path)

    def value(field: T.StructField) -> Column:
        # Empty fields are read as NULL, but NULL was written as its mark.
        text = F.nullif(F.coalesce(F.col(field.name), F.lit("")), F.lit(NULL_MARK))
        if isinstance(field.dataType, T.StringType):
            for plain, escaped in reversed(ESCAPES):
                text = F.replace(text, F.lit(escaped), F.lit(plain))
        elif isinstance(field.dataType, T.DecimalType):
            text = F.replace(text, F.lit(dialect.decimal_mark), F.lit("."))
        elif isinstance(field.dataType, T.TimestampNTZType) and dialect.date_order[0]:
            text = F.regexp_replace(text, *dialect.date_order)
        return text.cast(field.dataType).alias(field.name)

    return read.select(*map(value, schema.fields))


"""Invoices as JSON documents: one for each invoice, with its lines, their taxes and its totals.

Documents are lines of text files, so any number of them is written and read
in parallel. Everything comes back as it was: decimals as numbers with all
their digits, times with microseconds, and NULL as a missing field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TIMES = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def invoice_documents(headers: DataFrame, totals: DataFrame, lines: DataFrame) -> DataFrame:
    """Nest every header (``id``) with its totals and lines (both by ``nf_id``), lines in the order of ``item``.

    Columns: ``cabecalho``, ``totais`` (NULL without lines) and ``itens`` (empty without lines).
    """
    line = F.struct("item", *[c for c in lines.columns if c not in ("nf_id", "item")])
    nested = lines.groupBy("nf_id").agg(F.sort_array(F.collect_list(line)).alias("itens"))
    summed = totals.select("nf_id", F.struct(*[c for c in totals.columns if c != "nf_id"]).alias("totais"))
    joined = headers.select("id", F.struct(*headers.columns).alias("cabecalho")).join(
        nested.join(summed, "nf_id", "left").withColumnRenamed("nf_id", "id"), "id", "left"
    )
    empty = F.array().cast(nested.schema["itens"].dataType)
    return joined.select("cabecalho", "totais", F.coalesce("itens", empty).alias("itens"))


def write_invoice_documents(documents: DataFrame, path: str) -> None:
    """Write one JSON document a line, in compressed files: field names make up most of the text."""
    documents.select(F.to_json(F.struct(*documents.columns), _TIMES)).write.text(path, compression="gzip")


def read_invoice_documents(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Documents that ``write_invoice_documents`` wrote, typed as ``schema`` says.

    A text that is no whole document gives a row of NULLs.
    """
    return spark.read.text(path).select(F.from_json("value", schema, _TIMES).alias("d")).select("d.*")


def document_lines(documents: DataFrame) -> DataFrame:
    """A row for each line, with the document's ``cabecalho`` and ``totais``; one with a NULL ``linha`` for an invoice without lines."""
    return documents.select("cabecalho", "totais", F.explode_outer("itens").alias("linha"))

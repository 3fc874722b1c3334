"""Jobs over JSON exports of product, stock and rate stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notaflow.session import materialize
from notaflow.sources.json_store import parse_documents, read_entities, read_rate_maps, read_stock_maps
from notaflow.sources.tables import read_table


def json_store_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product, stock balance and state rate of the exports, typed, each with its file.

    ``tabela`` says which table a row belongs to; columns of the other tables
    are NULL. A file that is no whole JSON document gives one row of ``ilegivel``.
    """
    parsed = materialize(parse_documents(read_table(spark, data_dir, "exportacoes_json"), "produtos"), "json")
    tables = {
        "produtos": read_entities(parsed, "produtos"),
        "estoque": read_stock_maps(parsed),
        "aliquotas": read_rate_maps(parsed),
        "ilegivel": parsed.where("not legivel").select("arquivo"),
    }
    first, *others = [rows.select(F.lit(name).alias("tabela"), "*") for name, rows in tables.items()]
    for rows in others:
        first = first.unionByName(rows, allowMissingColumns=True)
    return first

"""Streaming jobs run to completion over a folder of tables.

Each job streams one table of the folder (``availableNow``: every file that
is there, in micro-batches) into a fresh folder under the session's shared
checkpoint folder, then returns the result table read back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from notaflow.session import new_work_dir
from notaflow.streaming import jobs


def _only(data_dir: str, table: str) -> str:
    """A pattern that only the table's own path matches, be it one file or a folder of part files.

    Streams read folders and patterns, but no path of a single file.
    """
    return f"{data_dir.rstrip('/')}/{{{table}.parquet}}"


def sales_stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_work_dir(spark, "vendas-diarias")
    jobs.start_sales_daily_revenue(spark, _only(data_dir, "vendas_planas"), out).awaitTermination()
    return jobs.sales_daily_revenue(spark, out)


def invoice_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_work_dir(spark, "cabecalhos")
    jobs.start_header_upsert(spark, _only(data_dir, "nf_cabecalho"), out).awaitTermination()
    return jobs.current_header_table(spark, out).select(
        "id", "status", "tipo_operacao", "uf_origem", "uf_destino", "recebido_em"
    )


def movement_stream_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_work_dir(spark, "movimentos-diarios")
    jobs.start_movement_volume(spark, _only(data_dir, "movimentos"), out).awaitTermination()
    return jobs.movement_volume(spark, out)

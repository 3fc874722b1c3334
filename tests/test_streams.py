"""Streaming jobs: the final result must not depend on batch sizes, stops or restarts.

Each table is cut into several Parquet files. The stream first sees some of
them, runs to completion and stops; the rest land and the stream restarts
from the same checkpoint, one file per micro-batch. The final result must
equal the batch result of the same job, stated in DuckDB SQL.
"""

from __future__ import annotations

import datetime as dt
import math
import shutil
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from notaflow.plans import catalog_sql, invoice_sql, sales, sales_sql, streams
from notaflow.streaming import jobs


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        return v
    return v


def _rows(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


def _split_into_files(spark, table_path: str, staging: Path, parts: int) -> list[Path]:
    spark.read.parquet(table_path).repartition(parts).write.parquet(str(staging))
    return sorted(staging.glob("part-*.parquet"))


def _run_in_two_starts(start, spark, files: list[Path], inbox: Path, out: Path):
    inbox.mkdir()
    half = len(files) // 2
    for f in files[:half]:
        shutil.copy(f, inbox / f.name)
    start(spark, str(inbox), str(out), max_files=1).awaitTermination()
    for f in files[half:]:
        shutil.copy(f, inbox / f.name)
    # A restart on an unchanged folder must not add anything either.
    start(spark, str(inbox), str(out), max_files=1).awaitTermination()
    start(spark, str(inbox), str(out), max_files=1).awaitTermination()


@pytest.fixture(params=["odd", "sf0.01"])
def folder(request, data_root):
    return f"{data_root.rstrip('/')}/{request.param}"


def _duck(folder: str, *tables: str):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def test_daily_revenue_survives_restarts(spark, folder, tmp_path):
    files = _split_into_files(spark, f"{folder}/vendas_planas.parquet", tmp_path / "staging", 5)
    _run_in_two_starts(jobs.start_sales_daily_revenue, spark, files, tmp_path / "inbox", tmp_path / "out")
    got = _rows(jobs.sales_daily_revenue(spark, str(tmp_path / "out")).collect())
    expected = _rows(_duck(folder, "vendas_planas").execute(sales_sql.CLEAN_SALES_CTE + """
        SELECT CAST(data AS DATE) AS dia, CAST(sum(coalesce(valor_total, 0)) AS DECIMAL(18,2)),
               CAST(sum(CASE WHEN void THEN 0 ELSE coalesce(valor_total, 0) END) AS DECIMAL(18,2)), count(*)
        FROM clean WHERE data IS NOT NULL GROUP BY 1""").fetchall())
    assert got == expected
    quarantined = spark.read.parquet(str(tmp_path / "out" / "quarentena")).select("linha")
    accepted = _duck(folder, "vendas_planas").execute(sales_sql.CLEAN_SALES_CTE + "SELECT count(*) FROM clean").fetchone()[0]
    total = spark.read.parquet(f"{folder}/vendas_planas.parquet").count()
    assert quarantined.count() == total - accepted


def test_header_upsert_survives_restarts(spark, folder, tmp_path):
    files = _split_into_files(spark, f"{folder}/nf_cabecalho.parquet", tmp_path / "staging", 5)
    _run_in_two_starts(jobs.start_header_upsert, spark, files, tmp_path / "inbox", tmp_path / "out")
    got = _rows(jobs.current_header_table(spark, str(tmp_path / "out")).collect())
    expected = _rows(_duck(folder, "nf_cabecalho").execute(invoice_sql.CURRENT_HEADERS_SQL).fetchall())
    assert got == expected


def test_movement_volume_survives_restarts(spark, folder, tmp_path):
    files = _split_into_files(spark, f"{folder}/movimentos.parquet", tmp_path / "staging", 5)
    _run_in_two_starts(jobs.start_movement_volume, spark, files, tmp_path / "inbox", tmp_path / "out")
    got = _rows(jobs.movement_volume(spark, str(tmp_path / "out")).select(
        "product_id", "dia", "mov_type", "movimentos", "qty").collect())
    expected = _rows(_duck(folder, "movimentos", "produtos").execute(catalog_sql.MOVEMENTS_CTE + """
        SELECT product_id, CAST(created_at AS DATE), tipo, count(*), sum(qty)
        FROM mov WHERE tipo IS NOT NULL GROUP BY 1, 2, 3""").fetchall())
    assert got == expected
    assert spark.read.parquet(str(tmp_path / "out" / "parciais")).filter(F.col("movimentos") < 0).count() == 0


STREAMED = {
    "vendas_planas": streams.sales_stream_daily_revenue,
    "nf_cabecalho": streams.invoice_stream_upsert,
    "movimentos": streams.movement_stream_daily_volume,
}


@pytest.mark.parametrize("table", STREAMED)
def test_tables_stored_as_folders_and_empty_tables_are_streamed(spark, data_root, tmp_path, table):
    source, job = f"{data_root.rstrip('/')}/odd/{table}.parquet", STREAMED[table]
    rows = spark.read.parquet(source)
    rows.repartition(3).write.parquet(f"{tmp_path}/parts/{table}.parquet")
    rows.limit(0).write.parquet(f"{tmp_path}/empty/{table}.parquet")
    expected = _rows(job(spark, f"{data_root.rstrip('/')}/odd").collect())
    assert expected and _rows(job(spark, f"{tmp_path}/parts").collect()) == expected
    assert job(spark, f"{tmp_path}/empty").columns == job(spark, f"{tmp_path}/parts").columns
    assert job(spark, f"{tmp_path}/empty").isEmpty()


def test_ingest_of_an_empty_export(spark, data_root, tmp_path):
    spark.read.parquet(f"{data_root.rstrip('/')}/odd/vendas_planas.parquet").limit(0).write.parquet(f"{tmp_path}/vendas_planas.parquet")
    assert sales.sales_file_ingest(spark, str(tmp_path)).isEmpty()

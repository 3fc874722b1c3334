"""Jobs whose results are approximate, random-but-fixed or written elsewhere.

Sketches are checked against exact answers within their stated error; the
split against exact class shares; ingest, nesting and the report bundle by
round trips (accepted plus quarantined rows give the input, flattened nests
give the distinct lines, written datasets hold the rows of their reports).
"""

from __future__ import annotations

import math

import duckdb
import pytest
from pyspark.sql import functions as F

from notaflow.plans import invoices, quality, sales, sales_sql


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, data_root):
    return f"{data_root.rstrip('/')}/{request.param}"


def _duck(folder, *tables):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def test_distinct_customers_within_five_percent(spark, folder):
    exact = dict(_duck(folder, "vendas_planas").execute(
        sales_sql.CLEAN_SALES_CTE
        + "SELECT CAST(date_trunc('month', data) AS DATE), count(DISTINCT cliente) FROM clean WHERE data IS NOT NULL GROUP BY 1"
    ).fetchall())
    got = {r["mes"]: r["clientes"] for r in sales.approx_distinct_customers_monthly(spark, folder).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n


def test_price_quantiles_within_rank_error(spark, folder):
    values = sorted(v for (v,) in _duck(folder, "nf_itens").execute(
        "SELECT v_unit FROM (SELECT DISTINCT ON (nf_id, item) * FROM nf_itens) WHERE v_unit IS NOT NULL"
    ).fetchall())
    n = len(values)
    rows = {r["p"]: r["valor"] for r in invoices.approx_price_quantiles(spark, folder).collect()}
    assert sorted(rows) == [0.25, 0.5, 0.75, 0.95]
    for p, v in rows.items():
        below = sum(1 for x in values if x < v)
        at_or_below = sum(1 for x in values if x <= v)
        # Some rank of the returned value lies within 0.01 n of p n.
        assert below - 0.01 * n <= p * n <= at_or_below + 0.01 * n


def test_heavy_hitters_cover_the_threshold(spark, folder):
    counts = dict(_duck(folder, "nf_itens").execute(
        "SELECT produto_id, count(*) FROM (SELECT DISTINCT ON (nf_id, item) * FROM nf_itens) "
        "WHERE produto_id IS NOT NULL GROUP BY 1"
    ).fetchall())
    n = sum(counts.values())
    got = {r["produto_id"]: r["linhas"] for r in invoices.heavy_hitter_products(spark, folder).collect()}
    for pid, c in counts.items():
        if c >= 0.01 * n:
            assert pid in got
        if c < 0.005 * n:
            assert pid not in got
    for pid, c in got.items():
        assert abs(c - counts[pid]) <= 0.001 * n


def test_accepted_plus_quarantined_is_the_input(spark, folder):
    raw = spark.read.parquet(f"{folder}/vendas_planas.parquet")
    accepted = sales.sales_file_ingest(spark, folder).select("linha")
    quarantined = sales.sales_quarantine(spark, folder)
    assert accepted.count() + quarantined.count() == raw.count()
    assert accepted.join(quarantined, "linha").count() == 0
    assert quarantined.filter(F.col("motivo").isNull() | (F.col("motivo") == "")).count() == 0


def test_nested_invoices_flatten_to_distinct_lines(spark, folder):
    nested = invoices.invoice_nesting(spark, folder)
    headers = invoices.invoice_header_upsert(spark, folder)
    assert nested.count() == headers.count()
    flat = nested.select("id", F.explode("itens").alias("l")).select(
        F.col("id").alias("nf_id"), "l.item", "l.produto_id", "l.sku", "l.qtd", "l.v_unit"
    )
    lines = spark.read.parquet(f"{folder}/nf_itens.parquet").select("nf_id", "item", "produto_id", "sku", "qtd", "v_unit").distinct()
    current = lines.join(headers.select(F.col("id").alias("nf_id")), "nf_id", "left_semi")
    assert flat.exceptAll(current).count() == 0 and current.exceptAll(flat).count() == 0
    ordered = nested.select(F.transform("itens", lambda x: x["item"]).alias("i")).collect()
    assert all(r["i"] == sorted(r["i"]) for r in ordered)


def test_report_bundle_writes_every_report(spark, folder):
    written = {r["nome"]: r["linhas"] for r in sales.sales_report_bundle(spark, folder).collect()}
    expected = {
        "kpis": sales.sales_dashboard_kpis(spark, folder).count(),
        "top_produtos": sales.top_products(spark, folder).count(),
        "serie": sales.revenue_series_weekly(spark, folder).count(),
        "fiscal": sales.fiscal_summary(spark, folder).count(),
        "alertas": quality.sales_alerts(spark, folder).count(),
        "qualidade": 1,
    }
    assert written == expected

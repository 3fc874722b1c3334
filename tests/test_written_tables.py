"""Written tables, filters, cohorts, separators and the columns that jobs read."""

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from notaflow.operators import invoices as inv
from notaflow.operators.catalog import search_codes
from notaflow.operators.sales import filter_selection
from notaflow.plans import catalog, invoices, movements, payroll, sales
from notaflow.sources.delimited import BRAZILIAN, ISO, detect_separator, read_exchange, write_exchange
from notaflow.sources.sales_export import read_sales_parquet, write_clean_sales


def test_catalog_import_keeps_every_column_of_untouched_products(spark, sf_small, tmp_path):
    counts = catalog.write_catalog_import(spark, sf_small, str(tmp_path))
    before, after = spark.read.parquet(f"{sf_small}/produtos.parquet"), spark.read.parquet(f"{tmp_path}/catalogo")
    assert after.columns == before.columns
    untouched = after.where(F.col("updated_at") != F.lit(catalog.RUN_TIMESTAMP).cast("timestamp_ntz"))
    assert untouched.count() > 0 and untouched.exceptAll(before).isEmpty()
    changed = after.join(before, "id").where(~after.tipo.eqNullSafe(before.tipo) | ~after.fornecedor.eqNullSafe(before.fornecedor))
    assert changed.isEmpty()
    assert counts["inserted"] + counts["updated"] + counts["invalid"] == counts["rows"]


def test_cleaned_export_and_quarantine_add_up(spark, sf_small, tmp_path):
    raw = read_sales_parquet(spark, f"{sf_small}/vendas_planas.parquet")
    counts = write_clean_sales(raw, f"{tmp_path}/vendas")
    assert counts["aceitas"] == sales.cleaned_sales(spark, sf_small).count() > 0
    assert counts["quarentena"] == sales.sales_quarantine(spark, sf_small).count() > 0


def test_item_taxes_and_invoice_totals_are_written(spark, sf_small, tmp_path, monkeypatch):
    monkeypatch.setattr(invoices, "new_work_dir", lambda *_: str(tmp_path / "taxes"))
    items = invoices.invoice_item_taxes(spark, sf_small)
    written = spark.read.parquet(f"{tmp_path}/taxes/itens")
    assert items.columns == written.columns and items.count() == written.count() > 0
    totals, expected = spark.read.parquet(f"{tmp_path}/taxes/totais"), invoices.invoice_totals(spark, sf_small)
    assert totals.columns == expected.columns and sorted(totals.collect()) == sorted(expected.collect())


def test_received_headers_are_merged_into_the_stored_table(spark, sf_small, tmp_path):
    received = spark.read.parquet(f"{sf_small}/nf_cabecalho.parquet")
    newest = invoices.invoice_header_upsert(spark, sf_small)
    even = invoices.write_header_upsert(received.where("id % 2 = 0"), f"{tmp_path}/1")
    both = invoices.write_header_upsert(received.where("id % 2 = 1"), f"{tmp_path}/2", even)
    older = invoices.write_header_upsert(inv.first_receipt_headers(received), f"{tmp_path}/3", both)
    again = invoices.write_header_upsert(received, f"{tmp_path}/4", older)
    assert 0 < even.count() < both.count()
    assert sorted(map(str, both.collect())) == sorted(map(str, older.collect())) == sorted(map(str, again.collect()))
    assert sorted(map(str, again.collect())) == sorted(map(str, newest.collect()))
    assert not any("nf_cabecalho" in file for file in newest.inputFiles()), "the table is read back as written"


def test_sales_jobs_read_only_the_columns_they_use(spark, sf_small):
    plan = sales.revenue_share_by_channel(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    for scan in re.findall(r"ReadSchema: struct<([^>]*)", plan):
        assert "produto" not in scan and "cliente" not in scan


def test_distinct_lines_and_movements_shuffle_only_what_is_used(spark, sf_small):
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    assert "descricao" not in plan(invoices.heavy_hitter_products(spark, sf_small))
    assert "notes" not in plan(movements.reform_tax_calculation(spark, sf_small))


def test_decimal_commas_are_no_separator(spark, tmp_path):
    for name, text, separator in [
        ("pt", "a;b;c\n1,5;2,5;3,5\n", ";"), ("iso", 'a,b\n"1;2;3",4\n', ","), ("tab", "a\tb\n1,5\t2\n", "\t"), ("empty", "", ";"),
    ]:
        (tmp_path / name).write_text(text)
        assert detect_separator(spark, str(tmp_path / name)) == separator


def test_filters_combine_and_null_passes_none(spark):
    rows = [(1, "App", dt.datetime(2024, 1, 31, 23), 5), (2, "Loja", dt.datetime(2024, 1, 5), 5), (3, None, None, None), (4, "App", dt.datetime(2024, 2, 1), 5)]
    table = spark.createDataFrame(rows, "linha long, canal string, data timestamp, valor_total int")
    ids = lambda *filters: {r["linha"] for r in filter_selection(table, *filters).collect()}
    assert ids({"canal": ["App"]}, {"data": (dt.date(2024, 1, 1), dt.date(2024, 1, 31))}) == {1}
    assert ids({"canal": ["Todos"]}) == ids({"canal": []}) == {1, 2, 3, 4}
    assert ids({}, {"valor_total": (5, 5)}) == {1, 2, 4}


def test_cohorts_count_every_customer_once(spark, sf_small):
    rows = invoices.customer_cohort_retention(spark, sf_small).collect()
    first = [r for r in rows if r["meses"] == 0]
    base = invoices._sales_base(spark, sf_small).where("tipo_operacao = 'SAIDA' and not void and data_emissao is not null")
    assert sum(r["clientes"] for r in first) == base.select(F.count_distinct("destinatario_id")).first()[0]
    assert all(r["retencao"] == 1 for r in first) and all(0 < r["retencao"] <= 1 for r in rows)
    total = base.where("destinatario_id is not null").agg(F.sum("valor")).first()[0]
    assert sum(r["receita"] for r in rows) == total


def test_payroll_pays_each_entry_once_by_the_first_salary(spark, sf_small):
    paid = payroll.payroll_calculation(spark, sf_small)
    assert paid.count() == paid.select("competencia", "funcionario_id").distinct().count() > 0
    net = F.col("salario_bruto") + F.col("bonus") - F.col("descontos")
    assert paid.where(F.col("salario_liquido") != net).isEmpty()


@pytest.mark.parametrize("dialect", [BRAZILIAN, ISO])
def test_exchanged_text_comes_back_unchanged(spark, tmp_path, dialect):
    # Made-up texts with everything that delimited files trip over.
    texts = [None, "", " ", "a;b,c|d\te", 'say "hi"', '"', "two\nlines\r\n", "\\N", "\\n\\-\\", " outer blanks\t", "Ação", "1,5", "#x"]
    days = [None, dt.datetime(2025, 1, 31, 23, 59, 58)]
    rows = [(i, t, days[i % 2], Decimal("-1234.5600") if i % 3 else None, bool(i % 2)) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "linha long, texto string, data timestamp_ntz, valor decimal(14,4), void boolean")
    write_exchange(df, f"{tmp_path}/out", dialect)
    assert sorted(read_exchange(spark, f"{tmp_path}/out", df.schema, dialect).collect()) == sorted(df.collect())


def test_code_search_ranks_across_id_ranges(spark):
    fields = "sku string, descricao string, ncm string, ean string, marca string, categoria string, cfop string"
    ids = [12, 120, 112, 1_200_000, 5_120_000, 7]
    products = spark.createDataFrame([(i, *[None] * 7) for i in ids], f"id long, {fields}")
    found = sorted(search_codes(products, [{"id": "12"}]).collect())
    assert [(r["posicao"], r["id"], r["score"]) for r in found] == [
        (1, 12, 100), (2, 120, 60), (3, 1_200_000, 60), (4, 112, 40), (5, 5_120_000, 40)
    ]

"""What reports contain, compared with DuckDB or worked out by hand."""

from decimal import Decimal

import duckdb
import pytest

from notaflow.operators.invoices import estimate_by_destination
from notaflow.operators.quality import detect_date_column
from notaflow.operators.stock import label_branch_stock
from notaflow.plans import catalog, invoices, movements, sales
from notaflow.plans.sales_sql import CLEAN_SALES_CTE


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root.rstrip('/')}/odd"


def rows(found):
    return sorted(map(tuple, found), key=repr)


def test_null_profile_counts_every_column(spark, odd):
    found = catalog.null_profile(spark, odd).collect()
    with duckdb.connect() as db:
        table = f"read_parquet('{odd}/produtos.parquet')"
        columns = [r[0] for r in db.execute(f"DESCRIBE SELECT * FROM {table}").fetchall()]
        total, *known = db.execute(f"SELECT count(*), {', '.join(f'count({c})' for c in columns)} FROM {table}").fetchone()
    expected = sorted(((total - n, c) for c, n in zip(columns, known)), key=lambda x: (-x[0], x[1]))
    assert [(r["nulos"], r["coluna"]) for r in sorted(found, key=lambda r: r["posicao"])] == expected
    assert all(r["share"] == pytest.approx(r["nulos"] / total) for r in found) and expected[0][0] > 0


def test_date_column_by_name_then_by_content(spark):
    dates = [("2024-01-02", "01/02/2024", "a"), ("x", "03/02/2024", "b"), (None, "", "c")]
    named = detect_date_column(spark.createDataFrame(dates, "emissao string, quando string, outro string")).collect()
    assert {r["coluna"]: (r["taxa"], r["escolhida"]) for r in named} == {"emissao": (0.5, True), "quando": (1.0, False), "outro": (0.0, False)}
    unnamed = detect_date_column(spark.createDataFrame(dates, "a string, quando string, b string")).collect()
    assert [r["coluna"] for r in unnamed if r["escolhida"]] == ["quando"]
    neither = detect_date_column(spark.createDataFrame(dates, "a string, b string, c string").select("a", "c")).collect()
    assert not any(r["escolhida"] for r in neither), "half of the values are too few"


def test_fiscal_report_and_its_largest_keys(spark, odd):
    posted = movements.movement_ledger_posting(spark, odd).where("status = 'accepted'").toPandas()
    report = movements.fiscal_dimension_report(spark, odd)
    keys = {
        "uf": "coalesce(nullif(trim(dest_uf), ''), '(sem UF)')",
        "uf_cidade": "coalesce(nullif(trim(dest_uf), ''), '(sem UF)') || ' - ' || coalesce(nullif(trim(dest_city), ''), '(sem cidade)')",
        "natureza": "coalesce(nullif(trim(natureza), ''), '(sem natureza)')",
        "finalidade": "coalesce(nullif(trim(finalidade), ''), '(sem finalidade)')",
        "cfop": "coalesce(nullif(trim(a.cfop), ''), '(sem CFOP)')",
        "tipo": "coalesce(tipo, 'Desconhecido')",
        "ncm": "CASE WHEN tipo <> 'Serviço' THEN coalesce(nullif(trim(ncm), ''), '(sem NCM)') END",
        "nbs": "CASE WHEN tipo = 'Serviço' THEN coalesce(nullif(trim(nbs), ''), '(sem NBS)') END",
        "total": "'TOTAL'",
    }
    with duckdb.connect() as db:
        db.register("posted", posted)
        exits = f"""
            FROM posted a JOIN (SELECT DISTINCT ON (id) * FROM read_parquet('{odd}/movimentos.parquet')) m USING (id)
            LEFT JOIN read_parquet('{odd}/produtos.parquet') p ON p.id = m.product_id
            WHERE strip_accents(lower(trim(mov_type))) = 'saida'"""
        parts = [
            f"SELECT '{name}' AS dimensao, {key} AS chave, count(*) AS n, sum(qty) AS qty, sum(base_value) AS base, sum(total_value) AS total {exits} GROUP BY ALL"
            for name, key in keys.items()
        ]
        summed = f"SELECT * FROM ({' UNION ALL '.join(parts)}) WHERE chave IS NOT NULL"
        expected = db.execute(summed).fetchall()
        largest = db.execute(f"""
            SELECT dimensao, row_number() OVER (PARTITION BY dimensao ORDER BY base DESC, chave) AS posicao, chave
            FROM ({summed}) WHERE dimensao <> 'total' QUALIFY posicao <= 15""").fetchall()
    found = report.select("dimensao", "chave", "movimentos", "qty", "base_value", "total_value").collect()
    assert {r[:4]: tuple(map(float, r[4:])) for r in found} == {r[:4]: pytest.approx(tuple(map(float, r[4:]))) for r in expected}
    assert rows(movements.top_fiscal_keys(spark, odd).select("dimensao", "posicao", "chave").collect()) == rows(largest)


def test_drilldown_of_one_channel(spark, odd):
    found = sales.sales_drilldown(spark, odd).collect()
    with duckdb.connect() as db:
        db.execute(f"CREATE VIEW vendas_planas AS SELECT * FROM read_parquet('{odd}/vendas_planas.parquet')")
        db.execute(f"CREATE TABLE channel AS {CLEAN_SALES_CTE} SELECT * FROM clean WHERE canal = 'Marketplace'")
        detail = db.execute("SELECT linha FROM channel ORDER BY data DESC NULLS LAST, linha DESC LIMIT 500").fetchall()
        top = db.execute("SELECT produto FROM channel GROUP BY produto ORDER BY sum(coalesce(valor_total, 0)) DESC, produto LIMIT 10").fetchall()
        months = db.execute("""
            SELECT strftime(data, '%Y-%m') AS mes, sum(CASE WHEN void THEN 0 ELSE coalesce(valor_total, 0) END)
            FROM channel WHERE data IS NOT NULL GROUP BY mes""").fetchall()
    part = {name: [r for r in found if r["secao"] == name] for name in ("detalhe", "top_produtos", "serie_mensal")}
    assert [(r["linha"],) for r in sorted(part["detalhe"], key=lambda r: r["posicao"])] == detail
    assert [(r["chave"],) for r in sorted(part["top_produtos"], key=lambda r: r["posicao"])] == top
    assert {r["chave"]: r["valor"] for r in part["serie_mensal"]} == dict(months)


def test_labels_of_known_and_unknown_products(spark):
    stock = spark.createDataFrame([(1, 10, Decimal("2.5")), (2, 11, Decimal("0")), (2, 12, None)], "filial_id long, produto_id long, qtd decimal(18,4)")
    products = spark.createDataFrame([(10, "A-1", "Cabo"), (12, None, None)], "id long, sku string, descricao string")
    found = {r["produto_id"]: (r["filial"], r["sku"], r["descricao"]) for r in label_branch_stock(stock, products).collect()}
    assert found == {10: ("Filial 1", "A-1", "Cabo"), 11: ("Filial 2", "PID11", None), 12: ("Filial 2", None, None)}


def test_invoice_documents_show_every_line(spark, sf_small):
    lines = {r["nf_id"]: r["n"] for r in invoices.invoice_line_pricing(spark, sf_small).groupBy("nf_id").count().withColumnRenamed("count", "n").collect()}
    numbers = {r["id"]: r["numero"] for r in invoices.invoice_header_upsert(spark, sf_small).collect()}
    documents = {r["id"]: r["html"] for r in invoices.invoice_documents_render(spark, sf_small).collect()}
    assert documents.keys() == numbers.keys()
    for invoice, html in documents.items():
        assert html.count("<tr><td>") == lines.get(invoice, 0)
        assert f"<h1>Nota fiscal {'' if numbers[invoice] is None else numbers[invoice]} " in html


def test_destination_rates_and_line_rates(spark):
    """A return has negative taxes, a cancelled invoice none, and an unknown state counts with 18%."""
    lines = [(1, "100.00", "AUTORIZADA", "SP", "5"), (2, "-100.00", "AUTORIZADA", "RJ", None), (3, "100.00", "CANCELADA", "SP", "5"), (4, "10.00", "RASCUNHO", None, "0")]
    typed = spark.createDataFrame(lines, "item int, v_total string, status string, uf_destino string, aliq_ipi string").selectExpr(
        "item", "cast(v_total as decimal(18,2)) v_total", "status", "uf_destino", "cast(aliq_ipi as decimal(7,4)) aliq_ipi"
    )
    rates = spark.sql("SELECT * FROM VALUES ('SP', 17.5BD, 0BD), ('RJ', 20BD, 2BD) AS t(uf, aliq_icms_interna, aliq_fcp)")
    found = {r["item"]: (r["v_bc"], r["v_icms"], r["v_ipi"]) for r in estimate_by_destination(typed, rates).collect()}
    assert found == {1: (100, Decimal("17.5"), 5), 2: (-100, -20, 0), 3: (100, 0, 0), 4: (10, Decimal("1.8"), 0)}

"""Invoicing jobs over a folder of tables (headers, lines, people, products, rates, rules)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from notaflow.functions.text import is_blank, trim_all
from notaflow.operators import invoices as inv
from notaflow.operators import tax_rules
from notaflow.operators.ordering import top_rows
from notaflow.session import materialize, new_work_dir
from notaflow.sources.invoice_json import document_lines, invoice_documents, read_invoice_documents, write_invoice_documents
from notaflow.sources.tables import read_table

# Run date of the rule import: rules without a start date start on it.
RULES_AS_OF = dt.date(2026, 1, 1)
SUM20 = "decimal(20,2)"


def _headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.current_headers(read_table(spark, data_dir, "nf_cabecalho"))


def _items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "nf_itens")


def _rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return tax_rules.import_tax_rules(read_table(spark, data_dir, "regras_st"), RULES_AS_OF)


def _rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return tax_rules.state_rates(read_table(spark, data_dir, "aliquotas_uf"))


def _taxed(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.tax_lines(
        _items(spark, data_dir), _headers(spark, data_dir), read_table(spark, data_dir, "produtos"),
        read_table(spark, data_dir, "pessoas"), _rates(spark, data_dir), _rules(spark, data_dir),
    )


def _priced_with_header(spark: SparkSession, data_dir: str, header_columns: list[str]) -> DataFrame:
    lines = inv.lines_with_headers(_items(spark, data_dir), _headers(spark, data_dir), header_columns)
    return inv.price_lines(lines, read_table(spark, data_dir, "produtos"))


def invoice_header_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current header table, as written.

    Every invoice enters the table with its first receipt; all received headers
    are then merged into the stored table.
    """
    out = new_work_dir(spark, "cabecalhos")
    received = read_table(spark, data_dir, "nf_cabecalho")
    entered = write_header_upsert(inv.first_receipt_headers(received), f"{out}/entrada")
    return write_header_upsert(received, f"{out}/atual", entered)


def write_header_upsert(received: DataFrame, out: str, current: DataFrame | None = None) -> DataFrame:
    """Merge ``received`` headers into the ``current`` table, write the result to ``out`` and read it back.

    Without ``current`` the table starts empty. The next run passes the table
    that the last one returned; headers that it has already change nothing.
    """
    inv.merge_headers(current, received).write.parquet(out)
    return received.sparkSession.read.parquet(out)


def header_first_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.first_receipt_headers(read_table(spark, data_dir, "nf_cabecalho")).select("id", "status", "recebido_em")


def newest_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    order = [F.col("data_emissao").desc_nulls_last(), F.col("id").desc()]
    return top_rows(_headers(spark, data_dir), order, 50).select("posicao", "id", "data_emissao", "status")


def invoice_line_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = inv.distinct_lines(_items(spark, data_dir))
    return inv.price_lines(lines, read_table(spark, data_dir, "produtos")).select(
        "nf_id", "item", "v_unit_efetivo", "v_bruto", "v_total"
    )


def interstate_rate_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = inv.lines_with_headers(_items(spark, data_dir), _headers(spark, data_dir), ["uf_origem", "uf_destino"])
    rate = inv.interstate_rate(F.col("uf_origem"), F.col("uf_destino"), F.col("importado"))
    return lines.select("nf_id", "item", rate.alias("p_interestadual"))


def tax_rule_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed rule table, as written."""
    return materialize(_rules(spark, data_dir), "regras")


def state_rate_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complete table of state rates, as written."""
    return materialize(_rates(spark, data_dir), "aliquotas")


def municipality_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned municipality table, as written."""
    return materialize(tax_rules.import_municipalities(read_table(spark, data_dir, "municipios")), "municipios")


def tax_rule_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    return tax_rules.expand_tax_rules(_rules(spark, data_dir))


def tax_rule_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = inv.lines_with_headers(
        _items(spark, data_dir), _headers(spark, data_dir), ["uf_origem", "uf_destino", "data_emissao"]
    )
    return inv.match_rules(lines, _rules(spark, data_dir)).select("nf_id", "item", F.col("regra.id").alias("regra_id"))


def invoice_item_taxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxes of every line, as written; the invoice totals are written beside them."""
    out = new_work_dir(spark, "impostos")
    write_invoice_taxes(spark, data_dir, out)
    return spark.read.parquet(f"{out}/itens")


def write_invoice_taxes(spark: SparkSession, data_dir: str, out: str) -> None:
    """Write the taxes of every line (``itens``) and the totals of every invoice (``totais``) under ``out``."""
    charges = ["desconto", "frete", "seguro", "outras"]
    taxed = materialize(_taxed(spark, data_dir).select(*inv.TAX_COLUMNS, *charges), "itens")
    taxed.drop(*charges).write.parquet(f"{out}/itens")
    inv.invoice_totals(taxed, _headers(spark, data_dir)).write.parquet(f"{out}/totais")


def st_calculation(spark: SparkSession, data_dir: str) -> DataFrame:
    return _taxed(spark, data_dir).select("nf_id", "item", "v_bc_st", "v_icms_proprio", "v_icms_st", "v_fcp_st")


def difal_calculation(spark: SparkSession, data_dir: str) -> DataFrame:
    return _taxed(spark, data_dir).select(
        "nf_id", "item", "v_difal_total", "v_icms_ufdest", "v_icms_ufremet", "v_fcp_ufdest"
    )


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.invoice_totals(_taxed(spark, data_dir), _headers(spark, data_dir))


def st_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    taxed = _taxed(spark, data_dir).filter(F.col("regra_id").isNotNull())
    return taxed.groupBy("regra_id").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.sum("v_bc_st").cast(SUM20).alias("v_bc_st"),
        F.sum("v_icms_st").cast(SUM20).alias("v_icms_st"),
        F.sum("v_fcp_st").cast(SUM20).alias("v_fcp_st"),
    )


def difal_by_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    taxed = _taxed(spark, data_dir).filter(F.col("v_difal_total").isNotNull())
    return taxed.groupBy("uf_destino").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.count_distinct("nf_id").alias("notas"),
        F.sum("v_difal_total").cast(SUM20).alias("v_difal"),
        F.sum("v_icms_ufdest").cast(SUM20).alias("v_icms_ufdest"),
        F.sum("v_fcp_ufdest").cast(SUM20).alias("v_fcp_ufdest"),
    )


def _estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    priced = _priced_with_header(spark, data_dir, ["status", "data_emissao", "uf_destino"])
    return inv.estimate_line_taxes(priced)


def invoice_line_tax_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    return _estimates(spark, data_dir).select("nf_id", "item", "v_bc", "valor", "v_icms", "v_pis", "v_cofins")


def destination_tax_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated taxes of every line, with ICMS at the destination's rate."""
    priced = _priced_with_header(spark, data_dir, ["status", "uf_destino"])
    taxed = inv.estimate_by_destination(priced, _rates(spark, data_dir))
    return taxed.select("nf_id", "item", "v_bc", "valor", "aliq_icms", "v_icms", "v_pis", "v_cofins")


def invoice_total_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.rollup_estimates(_estimates(spark, data_dir), _headers(spark, data_dir))


def monthly_tax_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    est = _estimates(spark, data_dir).filter(F.col("data_emissao").isNotNull())
    per = est.groupBy(F.trunc("data_emissao", "month").alias("mes")).agg(
        F.count_distinct("nf_id").alias("notas"),
        F.sum("valor").cast(SUM20).alias("valor"),
        F.sum("v_icms").cast(SUM20).alias("v_icms"),
        F.sum("v_pis").cast(SUM20).alias("v_pis"),
        F.sum("v_cofins").cast(SUM20).alias("v_cofins"),
    )
    ticket = F.try_divide(F.col("valor").cast("double"), F.col("notas").cast("double"))
    return per.select("mes", "notas", "valor", ticket.alias("ticket"), "v_icms", "v_pis", "v_cofins")


def _tax_sums() -> list:
    return [
        F.sum("v_bc").cast(SUM20).alias("receita"),
        F.sum("v_icms").cast(SUM20).alias("v_icms"),
        F.sum("v_pis").cast(SUM20).alias("v_pis"),
        F.sum("v_cofins").cast(SUM20).alias("v_cofins"),
    ]


def _blank_null(c: str):
    return F.when(~is_blank(c), trim_all(c))


def taxes_by_state_cfop(spark: SparkSession, data_dir: str) -> DataFrame:
    est = _estimates(spark, data_dir).withColumn("cfop", _blank_null("cfop"))
    per = est.groupBy("uf_destino", "cfop").agg(*_tax_sums())
    order = [F.col("receita").desc(), F.col("uf_destino").asc_nulls_last(), F.col("cfop").asc_nulls_last()]
    return top_rows(per, order, 50).select("posicao", "uf_destino", "cfop", "receita", "v_icms", "v_pis", "v_cofins")


def taxes_by_cfop_cst(spark: SparkSession, data_dir: str) -> DataFrame:
    est = _estimates(spark, data_dir).withColumn("cfop", _blank_null("cfop")).withColumn("cst_icms", _blank_null("cst_icms"))
    per = est.groupBy("cfop", "cst_icms").agg(F.count(F.lit(1)).alias("linhas"), *_tax_sums())
    order = [F.col("receita").desc(), F.col("cfop").asc_nulls_last(), F.col("cst_icms").asc_nulls_last()]
    return top_rows(per, order, 200).select(
        "posicao", "cfop", "cst_icms", "receita", "linhas", "v_icms", "v_pis", "v_cofins"
    )


def tax_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    est = _estimates(spark, data_dir)
    per = est.groupBy("uf_destino").agg(
        F.sum("v_bc").cast(SUM20).alias("bruto"),
        F.sum(F.col("v_icms") + F.col("v_pis") + F.col("v_cofins")).cast(SUM20).alias("impostos"),
    )
    carga = F.when(F.col("bruto") > 0, F.col("impostos").cast("double") / F.col("bruto").cast("double")).otherwise(F.lit(0.0))
    return per.select("uf_destino", "bruto", "impostos", carga.alias("carga"), (carga >= 0.18).alias("alta"))


def invoice_cfop_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = inv.lines_with_headers(
        _items(spark, data_dir), _headers(spark, data_dir), ["uf_origem", "uf_destino", "tipo_operacao"]
    )
    return inv.fill_line_cfop(lines)


def _sales_base(spark: SparkSession, data_dir: str) -> DataFrame:
    priced = _priced_with_header(
        spark, data_dir, ["data_emissao", "status", "tipo_operacao", "uf_destino", "destinatario_id"]
    )
    products = read_table(spark, data_dir, "produtos").select(
        F.col("id").alias("__prod"), "categoria", "marca"
    )
    people = read_table(spark, data_dir, "pessoas").select(F.col("id").alias("__pes"), F.col("nome").alias("destinatario"))
    base = priced.join(products, priced["produto_id"] == products["__prod"], "left")
    base = base.join(people, base["destinatario_id"] == people["__pes"], "left")
    return base.select(
        "nf_id", "item", "data_emissao", "status", "tipo_operacao", "uf_destino", "produto_id", "categoria", "marca",
        "destinatario", F.col("v_total").alias("valor"), F.coalesce(F.col("status") == "CANCELADA", F.lit(False)).alias("void"),
        "destinatario_id",
    )


def invoice_sales_base(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sales_base(spark, data_dir).drop("destinatario_id")


def customer_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    base = _sales_base(spark, data_dir).filter(
        (F.col("tipo_operacao") == "SAIDA") & ~F.col("void") & F.col("destinatario_id").isNotNull()
    )
    per = base.groupBy("destinatario_id").agg(
        F.sum("valor").cast(SUM20).alias("receita"),
        F.count_distinct("nf_id").alias("notas"),
        F.first("destinatario", ignorenulls=True).alias("nome"),
    )
    order = [F.col("receita").desc(), F.col("destinatario_id").asc()]
    return top_rows(per, order, 20).select("posicao", "destinatario_id", "nome", "receita", "notas")


def product_affinity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products sold on the same invoices, with the pair's support and lift."""
    lines = inv.lines_with_headers(_items(spark, data_dir), _headers(spark, data_dir), ["status", "tipo_operacao"])
    sold = lines.filter(
        (F.col("tipo_operacao") == "SAIDA")
        & ~F.coalesce(F.col("status") == "CANCELADA", F.lit(False))
        & F.col("produto_id").isNotNull()
    )
    return inv.product_pairs(materialize(sold.select("nf_id", "produto_id").distinct(), "vendidos"))


NESTED_LINE_FIELDS = ["item", "produto_id", "sku", "qtd", "v_unit"]


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by the month of their first purchase: how many buy again in each later month, and for how much."""
    lines = _priced_with_header(spark, data_dir, ["data_emissao", "status", "tipo_operacao", "destinatario_id"]).filter(
        (F.col("tipo_operacao") == "SAIDA")
        & ~F.coalesce(F.col("status") == "CANCELADA", F.lit(False))
        & F.col("data_emissao").isNotNull()
        & F.col("destinatario_id").isNotNull()
    )
    month = F.trunc("data_emissao", "month").alias("mes")
    bought = lines.groupBy("destinatario_id", month).agg(F.sum("v_total").alias("valor"))
    first = F.min("mes").over(Window.partitionBy("destinatario_id"))
    followed = bought.withColumn("coorte", first).withColumn("meses", F.months_between("mes", "coorte").cast("int"))
    cohorts = followed.groupBy("coorte", "meses").agg(
        F.count(F.lit(1)).alias("clientes"), F.coalesce(F.sum("valor"), F.lit(0)).cast(SUM20).alias("receita")
    )
    customers = F.max(F.when(F.col("meses") == 0, F.col("clientes"))).over(Window.partitionBy("coorte"))
    return cohorts.withColumn("retencao", F.col("clientes") / customers)


def invoice_nesting(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = inv.distinct_lines(_items(spark, data_dir))
    return inv.nest_invoices(_headers(spark, data_dir), lines, NESTED_LINE_FIELDS)


#: Fields of a line that an invoice document has, besides its taxes.
DOCUMENT_LINE_FIELDS = ("produto_id", "sku", "descricao", "ncm", "cest", "cfop", "cst_icms", "importado", "qtd", "v_unit", "desconto", "frete", "seguro", "outras")


def invoice_json_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invoice written as a JSON document, and the lines of all documents read back."""
    out = new_work_dir(spark, "notas")
    headers = materialize(_headers(spark, data_dir), "cabecalhos")
    taxed = materialize(_taxed(spark, data_dir).select(*inv.TAX_COLUMNS, *DOCUMENT_LINE_FIELDS), "itens")
    documents = invoice_documents(headers, inv.invoice_totals(taxed, headers), taxed)
    write_invoice_documents(documents, out)
    lines = document_lines(read_invoice_documents(spark, out, documents.schema))
    line = [F.col(f"linha.{c}") for c in ("sku", "descricao", "qtd", "v_unit", "v_total", "v_icms_st", "v_icms_ufdest")]
    return lines.select(
        F.col("cabecalho.id").alias("nf_id"), "linha.item", "cabecalho.status", "cabecalho.recebido_em", *line, "totais.v_nf"
    )


def draft_line_renumbering(spark: SparkSession, data_dir: str) -> DataFrame:
    drafts = _headers(spark, data_dir).filter(F.col("status") == "RASCUNHO").select(F.col("id").alias("nf_id"))
    lines = inv.distinct_lines(_items(spark, data_dir).join(drafts, "nf_id", "left_semi"))
    known = read_table(spark, data_dir, "produtos").select(F.col("id").alias("produto_id"))
    kept = lines.join(known, "produto_id", "left_semi")
    # Lines per invoice are few: the window groups one invoice at a time.
    renumber = F.row_number().over(Window.partitionBy("nf_id").orderBy("item"))
    return kept.select("nf_id", "item", renumber.cast("int").alias("item_novo"))


def invoice_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """From when to when each invoice had each status, as written."""
    return materialize(inv.status_history(read_table(spark, data_dir, "nf_cabecalho")), "historico")


def icms_period_closing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ICMS account of every branch, month by month."""
    estimates = inv.estimate_line_taxes(_priced_with_header(spark, data_dir, ["status"]))
    return inv.close_icms_periods(estimates, _headers(spark, data_dir))


def cancelled_sale_rebilling(spark: SparkSession, data_dir: str) -> DataFrame:
    """The drafts that cancelled sales were added to; all invoice lines are written with these drafts changed."""
    items = _items(spark, data_dir)
    billed = materialize(inv.rebill_cancelled_sales(_headers(spark, data_dir), items, read_table(spark, data_dir, "produtos")), "rascunhos")
    others = items.join(billed.select("nf_id").distinct(), "nf_id", "left_anti").select(*items.columns)
    materialize(others.unionByName(billed.withColumn("item", F.col("item_novo")).select(*items.columns)), "itens")
    return billed.select(
        "nf_id", "item_novo", "origem_nf_id", "item", "produto_id", "sku", "descricao", "ncm", "cest", "cfop", "qtd", "v_unit"
    )


QUANTILES = (0.25, 0.50, 0.75, 0.95)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles and 95th percentile of unit prices from mergeable quantile sketches."""
    lines = inv.distinct_lines(_items(spark, data_dir).select("nf_id", "item", "v_unit")).filter(F.col("v_unit").isNotNull())
    q = lines.agg(F.percentile_approx("v_unit", list(QUANTILES), 10000).alias("q"))
    return q.select(F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in QUANTILES]).alias("p"), F.col("q").alias("valor"))).alias("z")).select(
        F.col("z.p").alias("p"), F.col("z.valor").cast("decimal(18,2)").alias("valor")
    )


def heavy_hitter_products(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of the lines, with exact line counts.

    Counting is a ``groupBy`` with map-side partial counts, so the hot product
    never concentrates rows in one task; the threshold needs the line total,
    a single number.
    """
    lines = inv.distinct_lines(_items(spark, data_dir).select("nf_id", "item", "produto_id")).filter(F.col("produto_id").isNotNull())
    per = lines.groupBy("produto_id").agg(F.count(F.lit(1)).alias("linhas"))
    total = per.agg(F.sum("linhas").alias("n")).collect()[0]["n"] or 0
    return per.filter(F.col("linhas") >= F.lit(share * total))


def invoice_documents_render(spark: SparkSession, data_dir: str) -> DataFrame:
    """One HTML document per current invoice: header, taxed lines and the eleven totals."""
    from notaflow.operators.documents import render_invoices

    headers = _headers(spark, data_dir)
    taxed = _taxed(spark, data_dir)
    return render_invoices(headers, taxed, inv.invoice_totals(taxed, headers))

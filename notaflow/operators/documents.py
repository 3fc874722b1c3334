"""Invoice documents: one self-contained HTML page per invoice.

Lines are grouped per invoice (a few per invoice, never a whole table in one
task) and the page is assembled with built-in string functions, so rendering
stays in the JVM and scales with the number of invoices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters that must be escaped in HTML text, and their entities.
HTML_ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;"))


def html_text(c: Column) -> Column:
    """Escaped text; NULL prints as empty."""
    out = F.coalesce(c.cast("string"), F.lit(""))
    for raw, entity in HTML_ESCAPES:
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out


def _money(c: Column) -> Column:
    return F.format_number(F.coalesce(c, F.lit(0)).cast("decimal(38,2)"), 2)


LINE_FIELDS = (
    "item", "sku", "descricao", "qtd", "v_unit_efetivo", "v_total", "p_interestadual", "v_icms_st", "v_difal_total",
)

TOTAL_FIELDS = (
    ("v_prod", "Produtos"), ("v_desc", "Descontos"), ("v_frete", "Frete"), ("v_seg", "Seguro"), ("v_outro", "Outras"),
    ("v_nf", "Total da nota"), ("total_icms_st", "ICMS-ST"), ("total_fcp_st", "FCP-ST"),
    ("total_icms_ufdest", "DIFAL destino"), ("total_icms_ufremet", "DIFAL origem"), ("total_fcp_ufdest", "FCP destino"),
)


def render_invoices(headers: DataFrame, taxed_lines: DataFrame, totals: DataFrame) -> DataFrame:
    """(id, html) for every current invoice; invoices without lines get an empty table."""
    lines = taxed_lines.groupBy("nf_id").agg(
        F.sort_array(F.collect_list(F.struct(*LINE_FIELDS))).alias("itens")
    )
    doc = headers.join(lines, headers["id"] == lines["nf_id"], "left").drop("nf_id")
    doc = doc.join(totals, doc["id"] == totals["nf_id"], "left").drop("nf_id")

    def row(x: Column) -> Column:
        cells = [
            x["item"].cast("string"), html_text(x["sku"]), html_text(x["descricao"]),
            x["qtd"].cast("string"), _money(x["v_unit_efetivo"]), _money(x["v_total"]),
            x["p_interestadual"].cast("string"), _money(x["v_icms_st"]), _money(x["v_difal_total"]),
        ]
        return F.concat(F.lit("<tr>"), *[F.concat(F.lit("<td>"), c, F.lit("</td>")) for c in cells], F.lit("</tr>"))

    body_rows = F.array_join(F.transform(F.coalesce(F.col("itens"), F.array()), row), "")
    header_cells = "".join(f"<th>{h}</th>" for h in (
        "Item", "SKU", "Descrição", "Qtd", "Valor unitário", "Total", "Alíquota interestadual", "ICMS-ST", "DIFAL",
    ))
    totals_rows = F.concat(*[
        F.concat(F.lit(f"<tr><th>{label}</th><td>"), _money(F.col(name)), F.lit("</td></tr>")) for name, label in TOTAL_FIELDS
    ])
    html = F.concat(
        F.lit('<!DOCTYPE html><html><head><meta charset="utf-8"><title>NF '), html_text(F.col("numero")),
        F.lit("</title></head><body><h1>Nota fiscal "), html_text(F.col("numero")), F.lit(" série "), html_text(F.col("serie")),
        F.lit("</h1><p>Modelo "), html_text(F.col("modelo")), F.lit(" | "), html_text(F.col("tipo_operacao")),
        F.lit(" | Status "), html_text(F.col("status")), F.lit(" | Emissão "), html_text(F.col("data_emissao")),
        F.lit("</p><p>Filial "), html_text(F.col("filial_id")), F.lit(" | Emitente "), html_text(F.col("emitente_id")),
        F.lit(" | Destinatário "), html_text(F.col("destinatario_id")), F.lit(" | "), html_text(F.col("uf_origem")),
        F.lit(" para "), html_text(F.col("uf_destino")),
        F.lit(f"</p><table><tr>{header_cells}</tr>"), body_rows,
        F.lit("</table><h2>Totais</h2><table>"), totals_rows, F.lit("</table></body></html>"),
    )
    return doc.select("id", html.alias("html"))

"""Jobs over uploaded sales workbooks, whose headers and columns differ from file to file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from notaflow.functions.dates import parse_timestamp
from notaflow.functions.numbers import MONEY, QTY, parse_number
from notaflow.functions.text import blank_to_null
from notaflow.sources.tables import read_table
from notaflow.sources.workbooks import read_workbooks

#: Header names of each column, the preferred one first.
SALES_HEADERS = {
    "data": ("data", "dt", "date", "emissao", "data_emissao", "data_venda"),
    "pedido": ("pedido", "order_id", "id_pedido", "numero_pedido", "nf", "nfe", "nota"),
    "produto": ("produto", "item", "descricao", "descricao_produto", "sku_nome", "nome_produto"),
    "uf": ("uf", "estado", "state"),
    "quantidade": ("quantidade", "qtd", "qtde", "quant"),
    "preco_unitario": ("preco_unitario", "valor_unitario", "preco", "vl_unit", "unit_price"),
    "valor_total": ("valor_total", "total", "valor", "faturamento", "venda", "vl_total", "gross_sales"),
    "observacao": ("observacao",),
}


def cell_date(text: str) -> Column:
    """Date of a cell: a count of days since 1899-12-30, or a written date."""
    days = F.when(F.col(text).rlike("^[0-9]{1,6}([.][0-9]+)?$"), F.floor(F.col(text).try_cast("double")).cast("int"))
    return F.coalesce(F.date_add(F.lit("1899-12-30").cast("date"), days), parse_timestamp(text).cast("date"))


def _typed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = read_workbooks(read_table(spark, data_dir, "planilhas"), SALES_HEADERS).filter(F.col("erro").isNull())
    return rows.select(
        "arquivo", "linha", "colunas", cell_date("data").alias("data"),
        *[blank_to_null(c).alias(c) for c in ("pedido", "produto")], F.upper(blank_to_null("uf")).alias("uf"),
        parse_number("quantidade", QTY).alias("quantidade"),
        *[parse_number(c, MONEY).alias(c) for c in ("preco_unitario", "valor_total")],
        "observacao",
    )


def spreadsheet_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of all readable sales workbooks as one typed table, each with its file."""
    return _typed_rows(spark, data_dir).drop("colunas")


def complete_sales(rows: DataFrame) -> DataFrame:
    """Fill the quantity, total, price and order columns that a row's file lacks altogether.

    A NULL in a column that the file has stays NULL. Made-up order numbers are
    the day and the row's position in its file, from 0.
    """
    def own(column: str, otherwise: Column) -> Column:
        return F.when(F.array_contains("colunas", column), F.col(column)).otherwise(otherwise)

    zero = F.lit(0).cast(MONEY)
    amount = F.round(F.coalesce("quantidade", F.lit(0)) * F.coalesce("preco_unitario", zero), 2).cast(MONEY)
    price = F.round(F.coalesce("valor_total", zero) / F.when(F.col("quantidade") > 0, F.col("quantidade")), 2).cast(MONEY)
    position = (F.col("linha") - 1).cast("string")
    dated = F.max("data").over(Window.partitionBy("arquivo")).isNotNull()
    order = F.when(dated, F.concat(F.date_format("data", "yyyyMMdd"), F.lit("-"), position)).otherwise(position)
    return (
        rows.withColumn("quantidade", own("quantidade", F.lit(1)).cast(QTY))
        .withColumn("valor_total", own("valor_total", amount))
        .withColumn("preco_unitario", own("preco_unitario", F.coalesce(price, zero)))
        .withColumn("pedido", own("pedido", order))
    )


def spreadsheet_sales_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbook sales with the amounts and order numbers that their files leave out."""
    return complete_sales(_typed_rows(spark, data_dir)).select(
        "arquivo", "linha", "pedido", "quantidade", "preco_unitario", "valor_total"
    )

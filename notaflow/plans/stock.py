"""Invoice action replay jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from notaflow.operators import stock
from notaflow.operators.invoices import current_headers
from notaflow.session import materialize, new_work_dir
from notaflow.sources.tables import read_table


def _inputs(spark: SparkSession, data_dir: str):
    headers = current_headers(read_table(spark, data_dir, "nf_cabecalho"))
    return (
        read_table(spark, data_dir, "nf_acoes"), headers,
        read_table(spark, data_dir, "nf_itens"), read_table(spark, data_dir, "estoque_saldo"),
    )


def invoice_action_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of every action; final stock and statuses are written beside the outcomes."""
    out = new_work_dir(spark, "acoes")
    write_action_replay(spark, data_dir, out)
    return spark.read.parquet(f"{out}/acoes").drop("sinal")


def stock_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    actions, headers, items, opening = _inputs(spark, data_dir)
    outcomes = stock.replay_invoice_actions(actions, headers, items, opening)
    final = stock.final_branch_stock(outcomes, headers, items, opening)
    return stock.label_branch_stock(final, read_table(spark, data_dir, "produtos"))


def write_action_replay(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the outcomes, then final stock and statuses rebuilt from the written outcomes."""
    out = out_dir.rstrip("/")
    actions, headers, items, opening = _inputs(spark, data_dir)
    # Both the replay and the final stock need them.
    summed = materialize(stock.invoice_lines_by_product(items), "linhas")
    stock.replay_invoice_actions(actions, headers, items, opening, summed).write.mode("overwrite").parquet(f"{out}/acoes")
    outcomes = spark.read.parquet(f"{out}/acoes")
    stock.final_branch_stock(outcomes, headers, items, opening, summed).write.mode("overwrite").parquet(f"{out}/estoque")
    stock.final_invoice_status(outcomes, headers).write.mode("overwrite").parquet(f"{out}/status")

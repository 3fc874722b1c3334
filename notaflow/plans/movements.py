"""Stock movement jobs over a folder of tables (movements, products, municipalities)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from notaflow.operators import movements as mv
from notaflow.operators import tax_rules
from notaflow.session import new_work_dir
from notaflow.sources.tables import read_table


def _movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movimentos")


def _products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "produtos")


def movement_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return mv.validate(_movements(spark, data_dir), _products(spark, data_dir))


def cfop_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    enriched = mv.with_products(mv.distinct_movements(_movements(spark, data_dir)), _products(spark, data_dir))
    cfop, suggested = mv.cfop_or_suggestion()
    return enriched.select("id", cfop.alias("cfop"), suggested.alias("sugerido"))


def reform_tax_calculation(spark: SparkSession, data_dir: str) -> DataFrame:
    return mv.reform_taxes(_movements(spark, data_dir), _products(spark, data_dir))


def movement_product_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return mv.product_labels(_movements(spark, data_dir), _products(spark, data_dir))


def movement_city_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    municipalities = tax_rules.import_municipalities(read_table(spark, data_dir, "municipios"))
    return mv.resolve_city_codes(_movements(spark, data_dir), municipalities)


def movement_ledger_posting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of every movement; ledger, final stock and fiscal report are written beside the outcomes."""
    out = new_work_dir(spark, "lancamentos")
    write_posting(spark, data_dir, out)
    return spark.read.parquet(f"{out}/lancamentos")


def fiscal_dimension_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exit movements by fiscal dimension, as written by the posting, which also writes it as a semicolon CSV, to two places."""
    out = new_work_dir(spark, "lancamentos")
    write_posting(spark, data_dir, out)
    return spark.read.parquet(f"{out}/fiscal")


def top_fiscal_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return mv.top_fiscal_keys(fiscal_dimension_report(spark, data_dir))


def write_posting(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, int]:
    """Write the ledger of accepted rows, the final stock and the fiscal report (also as semicolon CSV).

    The posting is written once and re-read by the other outputs, so they
    share one computation and survive the loss of executors mid-job.
    """
    from pyspark.sql import functions as F

    from notaflow.sources.delimited import write_delimited

    out = out_dir.rstrip("/")
    movements, products = _movements(spark, data_dir), _products(spark, data_dir)
    mv.post_movements(movements, products).write.mode("overwrite").parquet(f"{out}/lancamentos")
    posted = spark.read.parquet(f"{out}/lancamentos")
    posted.filter(F.col("status") == "accepted").write.mode("overwrite").parquet(f"{out}/razao")
    mv.final_stock(posted, products).write.mode("overwrite").parquet(f"{out}/estoque")
    mv.fiscal_dimension_report(posted, movements, products).write.mode("overwrite").parquet(f"{out}/fiscal")
    report = spark.read.parquet(f"{out}/fiscal")
    amounts = ["base_value", "cbs_value", "ibs_value", "iss_value", "total_value"]
    rounded = report.select("dimensao", "chave", "movimentos", "qty", *[F.round(c, 2).cast("decimal(38,2)").alias(c) for c in amounts])
    write_delimited(rounded, f"{out}/relatorio_fiscal", sep=";")
    counts = posted.groupBy("status").count().collect()
    return {r["status"]: int(r["count"]) for r in counts}

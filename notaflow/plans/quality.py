"""Data-quality jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notaflow.functions.text import trim_all
from notaflow.operators import quality as q
from notaflow.operators.constraints import RULE_SCHEMA, violations
from notaflow.plans.sales import cleaned_sales
from notaflow.session import materialize, new_work_dir
from notaflow.sources.sales_export import read_sales_parquet
from notaflow.sources.tables import read_table


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.price_outliers(cleaned_sales(spark, data_dir))


def sales_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per alert; the counts per type are written too."""
    alerts = materialize(q.sales_alerts(cleaned_sales(spark, data_dir)), "alertas")
    materialize(q.alert_counts(alerts), "alertas-por-tipo")
    return alerts


def duplicate_sale_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line whose product and day repeat; the numbers of lines and keys are written too."""
    marked = materialize(q.duplicate_lines(cleaned_sales(spark, data_dir)), "repetidas")
    materialize(q.duplicate_summary(marked), "repetidas-resumo")
    return marked


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.quality_summary(cleaned_sales(spark, data_dir))


def invoice_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.invoice_constraints(
        read_table(spark, data_dir, "nf_cabecalho"), read_table(spark, data_dir, "nf_itens"),
        read_table(spark, data_dir, "produtos"), read_table(spark, data_dir, "pessoas"),
    )


def state_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrections of state codes, as written; the corrected people table and the counts are written too."""
    out = new_work_dir(spark, "pessoas")
    write_state_audit(spark, data_dir, out)
    return spark.read.parquet(f"{out}/correcoes")


#: What the relational schema asks of customers and products.
LOAD_RULES = [
    *[("tbl_cliente", c, f, "nulo", None) for c, f in (("id", "id"), ("nome", "nome"), ("cpf", "documento"))],
    ("tbl_cliente", "id", "id", "faixa", "32"), ("tbl_cliente", "nome", "nome", "longo", "45"), ("tbl_cliente", "cpf", "documento", "longo", "12"),
    *[("tbl_produto", c, f, "nulo", None) for c, f in (("id", "id"), ("nome", "descricao"), ("fabricante", "marca"))],
    ("tbl_produto", "id", "id", "faixa", "32"),
    *[("tbl_produto", c, f, "longo", "45") for c, f in (("nome", "descricao"), ("fabricante", "marca"), ("codigo_ean", "ean"))],
]


def relational_load_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of customers and products that the relational schema would refuse."""
    customers = read_table(spark, data_dir, "pessoas").where(F.upper(trim_all("tipo")) == "C")
    tables = {"tbl_cliente": customers, "tbl_produto": read_table(spark, data_dir, "produtos")}
    return violations(tables, spark.createDataFrame(LOAD_RULES, RULE_SCHEMA)).select("tabela", "coluna", "id", "problema")


def person_domain_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.clean_person_domains(read_table(spark, data_dir, "pessoas"))


def date_column_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.detect_date_column(read_sales_parquet(spark, f"{data_dir.rstrip('/')}/vendas_planas.parquet"))


def write_state_audit(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, int]:
    """Write the corrections, the corrected people and the checked and fixed counts; return the counts."""
    out, people = out_dir.rstrip("/"), read_table(spark, data_dir, "pessoas")
    q.audit_states(people).write.mode("overwrite").parquet(f"{out}/correcoes")
    audit = spark.read.parquet(f"{out}/correcoes")
    q.apply_state_corrections(people, audit).write.mode("overwrite").parquet(f"{out}/pessoas")
    q.audit_counts(people, audit).write.mode("overwrite").parquet(f"{out}/contagem")
    return spark.read.parquet(f"{out}/contagem").first().asDict()

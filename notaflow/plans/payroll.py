"""Payroll over a folder of tables (employees, monthly entries)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notaflow.operators.payroll import monthly_payroll
from notaflow.sources.tables import read_table


def payroll_calculation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross, bonus, deductions and net pay of every employee and month.

    The salary is that of the employee's first record. An entry that was
    repeated later in the file is paid once, as it first stood.
    """
    employees = read_table(spark, data_dir, "funcionarios").select("linha", "funcionario_id", F.col("salario").alias("salario_base"))
    rates = F.struct("taxa_bonus", F.col("taxa_desconto").alias("taxa_descontos"))
    first = read_table(spark, data_dir, "folha_entradas").groupBy("competencia", "funcionario_id").agg(F.min_by(rates, "linha").alias("r"))
    percent = {c: F.col(c) / 100 for c in ("taxa_bonus", "taxa_descontos")}
    return monthly_payroll(employees, first.select("competencia", "funcionario_id", "r.*").withColumns(percent))

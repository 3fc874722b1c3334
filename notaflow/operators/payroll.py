"""Monthly payroll from employee records and payroll entries.

Employee records can repeat (a record per admission or revision, in file
order); the salary that counts is the one on each employee's first record.
Each payroll entry names a month, an employee and the bonus and deduction
rates of that month. Amounts are rounded half up to cents at each step:
bonus = r(salary x bonus rate), deductions = r(salary x deduction rate),
net = salary + bonus - deductions.

The first-record pick is one ``groupBy`` (partial aggregation map-side), and
entries join it by employee id: a shuffle join keyed by employee, which
adaptive execution turns into a broadcast only when the salary table is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notaflow.functions.numbers import MONEY, r2
from notaflow.operators.joins import first_by_key

PAYROLL_COLUMNS = ("competencia", "funcionario_id", "salario_bruto", "bonus", "descontos", "salario_liquido")


def first_salaries(employees: DataFrame) -> DataFrame:
    """One row per employee: the salary of the record with the smallest ``linha``."""
    return first_by_key(employees, "funcionario_id", "linha", ["salario_base"])


def monthly_payroll(employees: DataFrame, entries: DataFrame) -> DataFrame:
    """One row per payroll entry with gross salary, bonus, deductions and net pay.

    ``employees``: linha, funcionario_id, salario_base. ``entries``:
    competencia, funcionario_id, taxa_bonus, taxa_descontos (fractions).
    Repeated entries are kept; an entry for an unknown employee gets NULL
    amounts.
    """
    salaries = first_salaries(employees)
    joined = entries.join(salaries, "funcionario_id", "left")
    gross = F.col("salario_base").cast(MONEY)
    bonus = r2(gross * F.col("taxa_bonus"))
    deductions = r2(gross * F.col("taxa_descontos"))
    return joined.select(
        "competencia",
        "funcionario_id",
        gross.alias("salario_bruto"),
        bonus.alias("bonus"),
        deductions.alias("descontos"),
        r2(gross + bonus - deductions).alias("salario_liquido"),
    )


def payroll_by_month(payroll: DataFrame) -> DataFrame:
    """Monthly totals: employees paid, gross, bonus, deductions and net."""
    return payroll.groupBy("competencia").agg(
        F.count_distinct("funcionario_id").alias("funcionarios"),
        F.sum("salario_bruto").cast("decimal(20,2)").alias("salario_bruto"),
        F.sum("bonus").cast("decimal(20,2)").alias("bonus"),
        F.sum("descontos").cast("decimal(20,2)").alias("descontos"),
        F.sum("salario_liquido").cast("decimal(20,2)").alias("salario_liquido"),
    )

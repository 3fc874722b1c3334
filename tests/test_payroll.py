"""Monthly payroll: first-record salary, rounded bonus and deductions, net pay."""

from __future__ import annotations

from decimal import Decimal

from notaflow.operators.payroll import monthly_payroll, payroll_by_month


def test_first_record_wins_and_unknown_employee_keeps_row(spark):
    # Made-up records for the test: employee 1 appears twice, employee 9 has no record.
    employees = spark.createDataFrame(
        [(5, 1, Decimal("3000.00")), (2, 1, Decimal("2000.00")), (3, 2, Decimal("1999.99"))],
        "linha long, funcionario_id long, salario_base decimal(18,2)",
    )
    entries = spark.createDataFrame(
        [("2025-01", 1, Decimal("0.1000"), Decimal("0.2000")), ("2025-01", 1, Decimal("0.1000"), Decimal("0.2000")),
         ("2025-01", 2, Decimal("0.0025"), Decimal("0.0000")), ("2025-02", 9, Decimal("0.1"), Decimal("0.1"))],
        "competencia string, funcionario_id long, taxa_bonus decimal(7,4), taxa_descontos decimal(7,4)",
    )
    rows = sorted((tuple(r) for r in monthly_payroll(employees, entries).collect()), key=repr)
    assert rows == sorted([
        ("2025-01", 1, Decimal("2000.00"), Decimal("200.00"), Decimal("400.00"), Decimal("1800.00")),
        ("2025-01", 1, Decimal("2000.00"), Decimal("200.00"), Decimal("400.00"), Decimal("1800.00")),
        ("2025-01", 2, Decimal("1999.99"), Decimal("5.00"), Decimal("0.00"), Decimal("2004.99")),
        ("2025-02", 9, None, None, None, None),
    ], key=repr)


def test_monthly_totals(spark):
    # Made-up payroll rows for the test.
    employees = spark.createDataFrame([(1, 1, Decimal("1000.00")), (2, 2, Decimal("500.00"))],
                                      "linha long, funcionario_id long, salario_base decimal(18,2)")
    entries = spark.createDataFrame(
        [("2025-01", 1, Decimal("0.1"), Decimal("0.1")), ("2025-01", 2, Decimal("0"), Decimal("0.5"))],
        "competencia string, funcionario_id long, taxa_bonus decimal(7,4), taxa_descontos decimal(7,4)",
    )
    (row,) = payroll_by_month(monthly_payroll(employees, entries)).collect()
    assert tuple(row) == ("2025-01", 2, Decimal("1500.00"), Decimal("100.00"), Decimal("350.00"), Decimal("1250.00"))

"""Sales reporting jobs over a folder of tables.

Each job takes ``(spark, data_dir)``, reads the flat sales export
(``vendas_planas``) from that folder, cleans it and returns one result table.
Cleaning is map-only, so every job is one scan plus its own aggregation.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notaflow.operators import sales as ops
from notaflow.session import new_work_dir
from notaflow.sources.delimited import BRAZILIAN, ISO, read_exchange, write_exchange
from notaflow.sources.sales_export import clean_sales, read_sales_parquet, write_clean_sales, written_sales


def cleaned_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted, typed rows of the sales export."""
    return clean_sales(read_sales_parquet(spark, f"{data_dir.rstrip('/')}/vendas_planas.parquet"))


def sales_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned sales table, as written; rejected rows are written beside it."""
    out = new_work_dir(spark, "vendas")
    write_clean_sales(read_sales_parquet(spark, f"{data_dir.rstrip('/')}/vendas_planas.parquet"), out)
    return written_sales(spark, out)


EXCHANGED_COLUMNS = (
    "linha", "data", "pedido", "cliente", "produto", "categoria", "ean", "status", "quantidade", "valor_total", "void",
)


def delimited_sales_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned sales written as Brazilian and as ISO delimited text, and read back from both."""
    sales = cleaned_sales(spark, data_dir).select(*EXCHANGED_COLUMNS)
    out = new_work_dir(spark, "intercambio")
    formats = []
    for name, dialect in (("pt", BRAZILIAN), ("iso", ISO)):
        write_exchange(sales, f"{out}/{name}", dialect)
        formats.append(read_exchange(spark, f"{out}/{name}", sales.schema, dialect).select(F.lit(name).alias("formato"), "*"))
    return formats[0].unionByName(formats[1])


def sales_dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.monthly_kpis(cleaned_sales(spark, data_dir))


def sales_line_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.line_margin(cleaned_sales(spark, data_dir))


SEARCH_TERM = "cabo usb"


def sales_text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.text_search(cleaned_sales(spark, data_dir), SEARCH_TERM)


def sales_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.overview(cleaned_sales(spark, data_dir))


def revenue_share_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.revenue_share(cleaned_sales(spark, data_dir), "canal")


def revenue_series_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.weekly_series(cleaned_sales(spark, data_dir))


def revenue_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.revenue_by_weekday(cleaned_sales(spark, data_dir))


def product_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.product_scorecard(cleaned_sales(spark, data_dir))


def margin_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.margin_by_category(cleaned_sales(spark, data_dir))


def revenue_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.revenue_hierarchy(cleaned_sales(spark, data_dir))


def fiscal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.fiscal_summary(cleaned_sales(spark, data_dir))


# The reporting half-year and the preceding one.
PERIOD = (dt.date(2025, 7, 1), dt.date(2025, 12, 31))


def period_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.compare_periods(cleaned_sales(spark, data_dir), *PERIOD)


def goal_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.goal_attainment(cleaned_sales(spark, data_dir))


def sales_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.insights(cleaned_sales(spark, data_dir))


def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.facet_values(cleaned_sales(spark, data_dir))


def column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.column_stats(cleaned_sales(spark, data_dir))


DRILLDOWN = ("canal", "Marketplace")


def sales_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.drilldown(cleaned_sales(spark, data_dir), *DRILLDOWN)


def revenue_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.revenue_by_state(cleaned_sales(spark, data_dir))


def revenue_by_state_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.revenue_map(cleaned_sales(spark, data_dir))


def abc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.abc_curve(cleaned_sales(spark, data_dir))


def abc_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.abc_summary(ops.abc_curve(cleaned_sales(spark, data_dir)))


def moving_average_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.moving_average(cleaned_sales(spark, data_dir))


def monthly_net_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.monthly_net_change(ops.monthly_kpis(cleaned_sales(spark, data_dir)))


def compare_last_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.compare_last_months(cleaned_sales(spark, data_dir))


ALIGNMENT_PERIOD = (dt.date(2025, 11, 1), dt.date(2025, 11, 30))


def daily_period_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.align_daily_periods(cleaned_sales(spark, data_dir), *ALIGNMENT_PERIOD)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_products(cleaned_sales(spark, data_dir))


PAGE = (3, 200)


def sales_page(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.page_of_lines(cleaned_sales(spark, data_dir), *PAGE)


def sales_net_and_tax(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.net_and_tax(cleaned_sales(spark, data_dir))


def sale_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.sale_labels(cleaned_sales(spark, data_dir))


def formatted_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.formatted_monthly_report(ops.monthly_kpis(cleaned_sales(spark, data_dir)))


def approx_distinct_customers_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_distinct_customers_monthly(cleaned_sales(spark, data_dir))


def sales_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the export that failed to parse, with the failed fields."""
    from notaflow.sources.sales_export import quarantined_sales

    return quarantined_sales(read_sales_parquet(spark, f"{data_dir.rstrip('/')}/vendas_planas.parquet"))


def write_report_bundle(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write six report datasets from one cleaned base; return (nome, linhas) per dataset.

    The cleaned base is written once and every report reads it back, so the
    export is parsed a single time and a lost executor only recomputes its
    own report from the stored base.
    """
    from notaflow.operators import quality

    out = out_dir.rstrip("/")
    cleaned_sales(spark, data_dir).write.mode("overwrite").parquet(f"{out}/_base")
    base = spark.read.parquet(f"{out}/_base")
    reports = {
        "kpis": ops.monthly_kpis(base),
        "top_produtos": ops.top_products(base),
        "serie": ops.weekly_series(base),
        "fiscal": ops.fiscal_summary(base),
        "alertas": quality.sales_alerts(base),
        "qualidade": quality.quality_summary(base),
    }
    for name, df in reports.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
    counts = [(name, spark.read.parquet(f"{out}/{name}").count()) for name in reports]
    return spark.createDataFrame(counts, "nome string, linhas bigint")


def sales_report_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_report_bundle(spark, data_dir, new_work_dir(spark, "relatorios"))


#: Filter choices saved on the dashboard: values per column, and ranges.
SELECTIONS = (
    ({"canal": ["Marketplace", "App"], "uf": ["SP", "RJ", "MG"], "categoria": ["Todos"]}, {}),
    ({"canal": []}, {"data": (dt.date(2024, 7, 1), dt.date(2025, 6, 30)), "valor_total": (100, 500)}),
    ({"categoria": ["Todos"], "canal": []}, {}),
)


def sales_filter_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sale lines of each saved selection."""
    lines = [
        ops.filter_selection(cleaned_sales(spark, data_dir), choices, ranges).select(F.lit(number).alias("selecao"), "linha")
        for number, (choices, ranges) in enumerate(SELECTIONS, start=1)
    ]
    return reduce(DataFrame.union, lines)


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and orders of the last week, month and quarter, for every day with sales."""
    return ops.rolling_distinct(cleaned_sales(spark, data_dir), {"clientes": "cliente", "pedidos": "pedido"}, (7, 30, 90))

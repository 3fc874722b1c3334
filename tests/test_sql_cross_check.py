"""Jobs compared with independently written DuckDB SQL over the same tables.

Each case pairs a job with SQL that states the same result. Both run over the
small table copy with nulls, repeated rows and repeated keys, and over the
0.01 scale tables; the rows must be equal (floats to nine significant digits).
"""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest

from notaflow.plans import catalog, catalog_sql, invoice_sql, invoices, movements, quality, sales, sales_sql

CASES = [
    (sales_sql.SALES_FILE_INGEST_SQL, sales.sales_file_ingest),
    (sales_sql.SALES_MONTHLY_KPIS_SQL, sales.sales_dashboard_kpis),
    (sales_sql.SALES_LINE_MARGIN_SQL, sales.sales_line_margin),
    (sales_sql.SALES_TEXT_SEARCH_SQL, sales.sales_text_search),
    (sales_sql.SALES_OVERVIEW_SQL, sales.sales_overview),
    (sales_sql.REVENUE_SHARE_BY_CHANNEL_SQL, sales.revenue_share_by_channel),
    (sales_sql.REVENUE_SERIES_WEEKLY_SQL, sales.revenue_series_weekly),
    (sales_sql.REVENUE_BY_WEEKDAY_SQL, sales.revenue_by_weekday),
    (sales_sql.PRODUCT_SCORECARD_SQL, sales.product_scorecard),
    (sales_sql.MARGIN_BY_CATEGORY_SQL, sales.margin_by_category),
    (sales_sql.REVENUE_HIERARCHY_SQL, sales.revenue_hierarchy),
    (sales_sql.SALES_FISCAL_SUMMARY_SQL, sales.fiscal_summary),
    (sales_sql.PERIOD_COMPARISON_SQL, sales.period_comparison),
    (sales_sql.GOAL_ATTAINMENT_SQL, sales.goal_attainment),
    (sales_sql.SALES_INSIGHTS_SQL, sales.sales_insights),
    (sales_sql.FACET_VALUES_SQL, sales.facet_values),
    (sales_sql.COLUMN_STATS_SQL, sales.column_stats),
    (sales_sql.SALES_REVENUE_BY_STATE_SQL, sales.revenue_by_state),
    (sales_sql.ABC_CURVE_SQL, sales.abc_curve),
    (sales_sql.ABC_SUMMARY_SQL, sales.abc_summary),
    (sales_sql.MOVING_AVERAGE_DAILY_SQL, sales.moving_average_daily),
    (sales_sql.MONTHLY_NET_CHANGE_SQL, sales.monthly_net_change),
    (sales_sql.COMPARE_LAST_MONTHS_SQL, sales.compare_last_months),
    (sales_sql.DAILY_PERIOD_ALIGNMENT_SQL, sales.daily_period_alignment),
    (sales_sql.SALES_TOP_PRODUCTS_SQL, sales.top_products),
    (sales_sql.SALES_PAGE_SQL, sales.sales_page),
    (sales_sql.SALES_NET_AND_TAX_SQL, sales.sales_net_and_tax),
    (sales_sql.SALE_LABELS_SQL, sales.sale_labels),
    (sales_sql.PRICE_OUTLIERS_SQL, quality.price_outliers),
    (sales_sql.SALES_ALERTS_SQL, quality.sales_alerts),
    (sales_sql.DUPLICATE_SALE_LINES_SQL, quality.duplicate_sale_lines),
    (sales_sql.QUALITY_SUMMARY_SQL, quality.quality_summary),
    (invoice_sql.CURRENT_HEADERS_SQL, invoices.invoice_header_upsert),
    (invoice_sql.HEADER_FIRST_RECEIPT_SQL, invoices.header_first_receipt),
    (invoice_sql.NEWEST_INVOICES_SQL, invoices.newest_invoices),
    (invoice_sql.INVOICE_LINE_PRICING_SQL, invoices.invoice_line_pricing),
    (invoice_sql.INTERSTATE_RATE_SQL, invoices.interstate_rate_assignment),
    (invoice_sql.TAX_RULE_IMPORT_SQL, invoices.tax_rule_import),
    (invoice_sql.TAX_RULE_EXPANSION_SQL, invoices.tax_rule_expansion),
    (invoice_sql.TAX_RULE_MATCHING_SQL, invoices.tax_rule_matching),
    (invoice_sql.INVOICE_ITEM_TAXES_SQL, invoices.invoice_item_taxes),
    (invoice_sql.ST_CALCULATION_SQL, invoices.st_calculation),
    (invoice_sql.DIFAL_CALCULATION_SQL, invoices.difal_calculation),
    (invoice_sql.INVOICE_TOTALS_SQL, invoices.invoice_totals),
    (invoice_sql.ST_BY_RULE_SQL, invoices.st_by_rule),
    (invoice_sql.DIFAL_BY_DESTINATION_SQL, invoices.difal_by_destination),
    (invoice_sql.INVOICE_LINE_TAX_ESTIMATE_SQL, invoices.invoice_line_tax_estimate),
    (invoice_sql.INVOICE_TOTAL_ROLLUP_SQL, invoices.invoice_total_rollup),
    (invoice_sql.MONTHLY_TAX_KPIS_SQL, invoices.monthly_tax_kpis),
    (invoice_sql.TAXES_BY_STATE_CFOP_SQL, invoices.taxes_by_state_cfop),
    (invoice_sql.TAXES_BY_CFOP_CST_SQL, invoices.taxes_by_cfop_cst),
    (invoice_sql.TAX_BURDEN_SQL, invoices.tax_burden),
    (invoice_sql.INVOICE_CFOP_FILL_SQL, invoices.invoice_cfop_fill),
    (invoice_sql.INVOICE_SALES_BASE_SQL, invoices.invoice_sales_base),
    (invoice_sql.CUSTOMER_REVENUE_RANKING_SQL, invoices.customer_revenue_ranking),
    (invoice_sql.DRAFT_LINE_RENUMBERING_SQL, invoices.draft_line_renumbering),
    (invoice_sql.INVOICE_CONSTRAINT_CHECK_SQL, quality.invoice_constraint_check),
    (invoice_sql.STATE_RATES_SQL, invoices.state_rate_import),
    (invoice_sql.PRODUCT_AFFINITY_PAIRS_SQL, invoices.product_affinity_pairs),
    (catalog_sql.CATALOG_CODE_SEARCH_SQL, catalog.catalog_code_search),
    (catalog_sql.REGISTRATION_VALIDATION_SQL, catalog.registration_validation),
    (catalog_sql.INVENTORY_VALUE_SQL, catalog.inventory_value),
    (catalog_sql.CATALOG_VALIDATION_SQL, catalog.catalog_validation),
    (catalog_sql.CATALOG_ISSUE_COUNTS_SQL, catalog.catalog_issue_counts),
    (catalog_sql.FISCAL_CODE_NORMALIZATION_SQL, catalog.fiscal_code_normalization),
    (catalog_sql.LOW_STOCK_SQL, catalog.low_stock),
    (catalog_sql.SKU_ASSIGNMENT_SQL, catalog.sku_assignment),
    (catalog_sql.SKU_SET_RECONCILIATION_SQL, catalog.sku_set_reconciliation),
    (catalog_sql.CATALOG_FACET_SEARCH_SQL, catalog.catalog_facet_search),
    (catalog_sql.PRODUCT_SEARCH_RANKING_SQL, catalog.product_search_ranking),
    (catalog_sql.CATALOG_BULK_TOGGLE_SQL, catalog.catalog_bulk_toggle),
    (catalog_sql.PRODUCT_DELETE_CASCADE_SQL, catalog.product_delete_cascade),
    (catalog_sql.STATE_CODE_AUDIT_SQL, quality.state_code_audit),
    (catalog_sql.PERSON_DOMAIN_CLEANING_SQL, quality.person_domain_cleaning),
    (catalog_sql.MOVEMENT_VALIDATION_SQL, movements.movement_validation),
    (catalog_sql.CFOP_SUGGESTION_SQL, movements.cfop_suggestion),
    (catalog_sql.REFORM_TAX_CALCULATION_SQL, movements.reform_tax_calculation),
    (catalog_sql.MOVEMENT_PRODUCT_LABELS_SQL, movements.movement_product_labels),
    (catalog_sql.MUNICIPALITY_IMPORT_SQL, invoices.municipality_import),
    (catalog_sql.MOVEMENT_CITY_CODES_SQL, movements.movement_city_codes),
    (catalog_sql.CATALOG_BATCH_SEARCH_SQL, catalog.catalog_batch_search),
    (catalog_sql.SUPPLIER_DELETE_UNLINK_SQL, catalog.supplier_delete_unlink),
    (invoice_sql.INVOICE_STATUS_HISTORY_SQL, invoices.invoice_status_history),
    (invoice_sql.ICMS_PERIOD_CLOSING_SQL, invoices.icms_period_closing),
    (invoice_sql.CANCELLED_SALE_REBILLING_SQL, invoices.cancelled_sale_rebilling),
    (catalog_sql.RELATIONAL_LOAD_CHECK_SQL, quality.relational_load_check),
    (sales_sql.ROLLING_ACTIVE_CUSTOMERS_SQL, sales.rolling_active_customers),
    (invoice_sql.INVOICE_JSON_EXCHANGE_SQL, invoices.invoice_json_exchange),
    (invoice_sql.DESTINATION_TAX_ESTIMATE_SQL, invoices.destination_tax_estimate),
    (sales_sql.REVENUE_BY_STATE_MAP_SQL, sales.revenue_by_state_map),
    (catalog_sql.PRODUCT_FORM_VALIDATION_SQL, catalog.product_form_validation),
    (catalog_sql.CATALOG_FLAGS_BY_USE_SQL, catalog.catalog_flags_by_use),
    (catalog_sql.CATALOG_FACET_COUNTS_SQL, catalog.catalog_facet_counts),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v
    return v


def _rows(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def tables(request, data_root):
    folder = f"{data_root.rstrip('/')}/{request.param}"
    con = duckdb.connect()
    for path in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("sql,job", CASES, ids=[c[1].__name__ for c in CASES])
def test_job_matches_cross_check_sql(spark, tables, sql, job):
    folder, con = tables
    expected = _rows(con.execute(sql).fetchall())
    got = _rows(job(spark, folder).collect())
    assert len(got) == len(expected)
    assert got == expected

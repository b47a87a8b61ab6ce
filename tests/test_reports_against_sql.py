"""Check each report expressible in SQL against the columns, types and rows of its DuckDB query."""

import pytest

from tests.compare import assert_matches_sql
from tillbook.operators.double_submissions import double_submitted_orders
from tillbook.plans import (
    audits,
    customers,
    order_counts,
    order_history,
    prices,
    product_sales,
    publications,
    revenue,
    stored_tables,
)

ORDERED_REPORTS = {
    order_counts.order_status_counts: order_counts.ORDER_STATUS_COUNTS_SQL,
    order_counts.daily_status_counts: order_counts.DAILY_STATUS_COUNTS_SQL,
    order_counts.monthly_status_counts: order_counts.MONTHLY_STATUS_COUNTS_SQL,
    order_counts.yearly_status_counts: order_counts.YEARLY_STATUS_COUNTS_SQL,
    revenue.daily_revenue: revenue.DAILY_REVENUE_SQL,
    revenue.local_daily_revenue: revenue.LOCAL_DAILY_REVENUE_SQL,
    revenue.daily_revenue_sql: revenue.DECIMAL_DAILY_REVENUE_SQL,
    revenue.raw_key_revenue: revenue.RAW_KEY_REVENUE_SQL,
    prices.category_price_stats: prices.CATEGORY_PRICE_STATS_SQL,
    prices.category_price_stats_sql: prices.DECIMAL_CATEGORY_PRICE_STATS_SQL,
    prices.category_price_fold: prices.CATEGORY_PRICE_FOLD_SQL,
}

UNORDERED_REPORTS = {
    audits.quarantine_bad_lines: audits.BAD_LINES_SQL,
    audits.order_integrity_audit: audits.ORDER_INTEGRITY_AUDIT_SQL,
    audits.order_export_reconciliation: audits.ORDER_EXPORT_RECONCILIATION_SQL,
    audits.double_submitted_orders: audits.DOUBLE_SUBMITTED_ORDERS_SQL,
    customers.customer_value_scores: customers.CUSTOMER_VALUE_SCORES_SQL,
    customers.customer_cohort_retention: customers.CUSTOMER_COHORT_RETENTION_SQL,
    customers.customer_reorder_gaps: customers.CUSTOMER_REORDER_GAPS_SQL,
    order_history.order_status_history: order_history.ORDER_STATUS_HISTORY_SQL,
    order_history.status_transitions: order_history.STATUS_TRANSITIONS_SQL,
    order_history.order_fulfilment_times: order_history.ORDER_FULFILMENT_TIMES_SQL,
    order_history.daily_status_backlog: order_history.DAILY_STATUS_BACKLOG_SQL,
    prices.top_priced_products: prices.TOP_PRICED_PRODUCTS_SQL,
    prices.category_price_outliers: prices.CATEGORY_PRICE_OUTLIERS_SQL,
    product_sales.category_monthly_revenue: product_sales.CATEGORY_MONTHLY_REVENUE_SQL,
    product_sales.top_products_per_day: product_sales.TOP_PRODUCTS_PER_DAY_SQL,
    product_sales.dormant_products: product_sales.DORMANT_PRODUCTS_SQL,
    product_sales.category_price_realization: product_sales.CATEGORY_PRICE_REALIZATION_SQL,
    product_sales.category_refund_rates: product_sales.CATEGORY_REFUND_RATES_SQL,
    product_sales.product_revenue_classes: product_sales.PRODUCT_REVENUE_CLASSES_SQL,
    product_sales.product_pairs: product_sales.PRODUCT_PAIRS_SQL,
    product_sales.product_families: product_sales.PRODUCT_FAMILIES_SQL,
    product_sales.frequent_product_sets: product_sales.FREQUENT_PRODUCT_SETS_SQL,
    product_sales.revenue_change_drivers: product_sales.REVENUE_CHANGE_DRIVERS_SQL,
    product_sales.category_price_elasticity: product_sales.CATEGORY_PRICE_ELASTICITY_SQL,
    publications.sales_mart_job: publications.MART_SALES_SQL,
    publications.month_end_close_job: publications.MONTH_END_LEDGER_SQL,
    publications.customer_anonymisation_job: publications.ANONYMISED_ROWS_SQL,
    publications.order_documents_job: publications.DOCUMENT_LINES_SQL,
    revenue.revenue_rollup: revenue.REVENUE_ROLLUP_SQL,
    revenue.revenue_trend: revenue.REVENUE_TREND_SQL,
    revenue.revenue_repeat_audit: revenue.REVENUE_REPEAT_AUDIT_SQL,
    revenue.order_totals: revenue.ORDER_TOTALS_SQL,
    stored_tables.load_order_files: stored_tables.LOADED_LINE_COUNTS_SQL,
    stored_tables.orders_upsert: stored_tables.CURRENT_ORDERS_SQL,
    stored_tables.daily_revenue_restatement: stored_tables.RESTATED_DAILY_REVENUE_SQL,
    stored_tables.catalog_upsert: stored_tables.MERGED_CATALOG_SQL,
    stored_tables.write_text_csv: stored_tables.EXPORTED_CATALOG_SQL,
}

SQL_BY_REPORT = {**ORDERED_REPORTS, **UNORDERED_REPORTS}


@pytest.mark.parametrize("report", SQL_BY_REPORT, ids=lambda report: report.__name__)
def test_report_matches_reference_sql(spark, report, data_dir):
    ordered = report in ORDERED_REPORTS
    assert_matches_sql(
        report(spark, data_dir), SQL_BY_REPORT[report], data_dir, ordered=ordered
    )


@pytest.mark.usefixtures("outgrown")
@pytest.mark.parametrize(
    "report", UNORDERED_REPORTS, ids=lambda report: report.__name__
)
def test_report_matches_reference_sql_on_large_table_code_paths(
    spark, report, messy_dir
):
    assert_matches_sql(report(spark, messy_dir), SQL_BY_REPORT[report], messy_dir)


def test_duplicate_order_detection_is_exact_despite_hash_collisions(messy, messy_dir):
    duplicates = double_submitted_orders(messy.orders, messy.items, hash_bits=1)
    assert_matches_sql(duplicates, audits.DOUBLE_SUBMITTED_ORDERS_SQL, messy_dir)

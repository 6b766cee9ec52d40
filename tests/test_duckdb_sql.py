"""Every job against a DuckDB statement of the same rules over the same raw tables."""

from __future__ import annotations

import duckdb
import pytest

from paylens.operators import cleaning, reports
from paylens.plans import jobs
from paylens.sources.tables import RAW_CUSTOMERS, RAW_ORDERS, RAW_PAYMENTS, table_path

from .conftest import assert_same_rows

SQL_CHECKS = {
    "trim_text_columns": (jobs.trim_text_columns, cleaning.TRIM_TEXT_COLUMNS_SQL),
    "normalize_codes": (jobs.normalize_codes, cleaning.NORMALIZE_CODES_SQL),
    "normalize_order_dates": (jobs.normalize_order_dates, cleaning.NORMALIZE_ORDER_DATES_SQL),
    "coerce_amounts": (jobs.coerce_amounts, cleaning.COERCE_AMOUNTS_SQL),
    "convert_payments_to_usd": (jobs.convert_payments_to_usd, cleaning.CONVERT_PAYMENTS_TO_USD_SQL),
    "clean_customers": (jobs.clean_customers, cleaning.CLEAN_CUSTOMERS_SQL),
    "dedup_customers_keep_last": (jobs.dedup_customers_keep_last, cleaning.DEDUP_CUSTOMERS_KEEP_LAST_SQL),
    "clean_orders": (jobs.clean_orders, cleaning.CLEAN_ORDERS_SQL),
    "paid_per_order": (jobs.paid_per_order, cleaning.PAID_PER_ORDER_SQL),
    "enriched_orders": (jobs.enriched_orders, cleaning.ENRICHED_ORDERS_SQL),
    "daily_revenue_by_country": (jobs.daily_revenue_by_country, reports.DAILY_REVENUE_BY_COUNTRY_SQL),
    "customer_metrics": (jobs.customer_metrics, reports.CUSTOMER_METRICS_SQL),
    "country_metrics": (jobs.country_metrics, reports.COUNTRY_METRICS_SQL),
    "order_payment_gap": (jobs.order_payment_gap, reports.ORDER_PAYMENT_GAP_SQL),
    "top_underpaid_orders": (jobs.top_underpaid_orders, reports.TOP_UNDERPAID_ORDERS_SQL),
    "overpaid_orders": (jobs.overpaid_orders, reports.OVERPAID_ORDERS_SQL),
    "customer_payment_gap_summary": (jobs.customer_payment_gap_summary, reports.CUSTOMER_PAYMENT_GAP_SUMMARY_SQL),
    "payment_rate": (jobs.payment_rate, reports.PAYMENT_RATE_SQL),
    "daily_payment_rate": (jobs.daily_payment_rate, reports.DAILY_PAYMENT_RATE_SQL),
    "payment_status_breakdown": (jobs.payment_status_breakdown, reports.PAYMENT_STATUS_BREAKDOWN_SQL),
    "payment_status_by_country": (jobs.payment_status_by_country, reports.PAYMENT_STATUS_BY_COUNTRY_SQL),
    "payments_with_order_date": (jobs.payments_with_order_date, reports.PAYMENTS_WITH_ORDER_DATE_SQL),
    "paid_orders": (jobs.paid_orders, reports.PAID_ORDERS_SQL),
    "orphan_payments": (jobs.orphan_payments, reports.ORPHAN_PAYMENTS_SQL),
    "avg_ticket_over_time": (jobs.avg_ticket_over_time, reports.AVG_TICKET_OVER_TIME_SQL),
    "customer_spend_segments": (jobs.customer_spend_segments, reports.CUSTOMER_SPEND_SEGMENTS_SQL),
    "country_spend_segments": (jobs.country_spend_segments, reports.COUNTRY_SPEND_SEGMENTS_SQL),
    "customer_revenue_totals": (jobs.customer_revenue_totals, reports.CUSTOMER_REVENUE_TOTALS_SQL),
    "repurchase_rate": (jobs.repurchase_rate, reports.REPURCHASE_RATE_SQL),
    "country_repurchase_rate": (jobs.country_repurchase_rate, reports.COUNTRY_REPURCHASE_RATE_SQL),
    "customer_order_span": (jobs.customer_order_span, reports.CUSTOMER_ORDER_SPAN_SQL),
    "top_customers_by_revenue": (jobs.top_customers_by_revenue, reports.TOP_CUSTOMERS_BY_REVENUE_SQL),
    "revenue_by_weekday": (jobs.revenue_by_weekday, reports.REVENUE_BY_WEEKDAY_SQL),
    "weekday_revenue_by_country": (jobs.weekday_revenue_by_country, reports.WEEKDAY_REVENUE_BY_COUNTRY_SQL),
    "monthly_revenue_by_country": (jobs.monthly_revenue_by_country, reports.MONTHLY_REVENUE_BY_COUNTRY_SQL),
    "revenue_by_original_currency": (jobs.revenue_by_original_currency, reports.REVENUE_BY_ORIGINAL_CURRENCY_SQL),
    "currency_mix_by_country": (jobs.currency_mix_by_country, reports.CURRENCY_MIX_BY_COUNTRY_SQL),
    "revenue_rollup": (jobs.revenue_rollup, reports.REVENUE_ROLLUP_SQL),
    "order_lateness_profile": (jobs.order_lateness_profile, reports.ORDER_LATENESS_PROFILE_SQL),
    "drop_missing_country": (jobs.drop_missing_country, jobs.DROP_MISSING_COUNTRY_SQL),
    "filter_known_currency": (jobs.filter_known_currency, jobs.FILTER_KNOWN_CURRENCY_SQL),
    "filter_paid": (jobs.filter_paid, jobs.FILTER_PAID_SQL),
    "orders_with_known_customer": (jobs.orders_with_known_customer, jobs.ORDERS_WITH_KNOWN_CUSTOMER_SQL),
    "orders_with_country": (jobs.orders_with_country, jobs.ORDERS_WITH_COUNTRY_SQL),
    "streaming_daily_revenue_watermarked": (jobs.streaming_daily_revenue_watermarked,
                                            reports.STREAMING_DAILY_REVENUE_WATERMARKED_SQL),
}


def duckdb_rows(base_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in (RAW_CUSTOMERS, RAW_ORDERS, RAW_PAYMENTS):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(base_dir, name)}')")
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    return columns, result.fetchall()


@pytest.mark.parametrize("scale", ["sf0.01"])
@pytest.mark.parametrize("name", sorted(SQL_CHECKS))
def test_job_matches_duckdb_sql(spark, data_dir, name, scale):
    job, sql = SQL_CHECKS[name]
    base = f"{data_dir}/{scale}"
    df = job(spark, base)
    columns, expected = duckdb_rows(base, sql)
    assert df.columns == columns
    assert_same_rows(df.collect(), expected, columns)

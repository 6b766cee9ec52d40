"""Runnable jobs: each reads the raw tables under a directory and returns a result.

Every job has the signature ``job(spark, source_dir) -> DataFrame`` and returns
a lazy DataFrame with the report's final columns: money as double, dates as
date, counts as bigint. ``source_dir`` holds ``raw_customers.parquet``,
``raw_orders.parquet`` and ``raw_payments.parquet``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions import duckdb_sql as _sql
from paylens.operators import approx, cleaning, history, propensity, quality, receivables, reports, trends
from paylens.operators.joins import join_to_unique, most_frequent
from paylens.plans import closing, refresh
from paylens.plans.tables import OrderTables
from paylens.session import work_dir
from paylens.sources.tables import RawTables


def _double(df: DataFrame, *cols: str) -> DataFrame:
    return df.withColumns({c: F.col(c).cast("double") for c in cols})


# ------------------------------------------------------------------ cleaning

def trim_text_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.trim_text_columns(RawTables.read(spark, source_dir).customers)


def normalize_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.normalize_codes(RawTables.read(spark, source_dir).payments)


def normalize_order_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.normalize_order_dates(RawTables.read(spark, source_dir).orders)


def coerce_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return _double(cleaning.coerce_amounts(RawTables.read(spark, source_dir).orders), "amount")


def convert_payments_to_usd(spark: SparkSession, source_dir: str) -> DataFrame:
    df = cleaning.convert_payments_to_usd(RawTables.read(spark, source_dir).payments)
    return _double(df, "paid_amount", "paid_amount_usd")


def clean_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return OrderTables.read(spark, source_dir).customers


def dedup_customers_keep_last(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.dedup_customers_keep_last(RawTables.read(spark, source_dir).customers)


def clean_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _double(OrderTables.read(spark, source_dir).orders, "amount")


def paid_per_order(spark: SparkSession, source_dir: str) -> DataFrame:
    paid = OrderTables.read(spark, source_dir).paid
    return _double(paid.select("order_id", "total_paid_usd"), "total_paid_usd")


def enriched_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    e = OrderTables.read(spark, source_dir).enriched
    cols = ("order_id", "customer_id", "order_date", "amount", "currency", "country", "total_paid_usd")
    return _double(e.select(*cols), "amount", "total_paid_usd")


def drop_missing_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned customer lines that have an id and a country, before keeping the latest."""
    recs = cleaning.customer_records(RawTables.read(spark, source_dir).customers).filter("valid")
    return recs.select("src_file", "src_line", "customer_id", "name", "country")


def filter_known_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order lines whose normalized currency has a rate, with that rate."""
    parsed = cleaning.parse_orders(RawTables.read(spark, source_dir).orders)
    return _double(parsed.filter(F.col("rate").isNotNull()).select(
        "src_file", "src_line", "order_id", "currency", "rate"), "rate")


def filter_paid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw payment lines whose normalized status is PAID, whatever their amount."""
    parsed = cleaning.parse_payments(RawTables.read(spark, source_dir).payments)
    return parsed.filter(F.col("status") == "PAID").select(
        "src_file", "src_line", "payment_id", "order_id", "raw_paid_amount", "currency", "status")


def orders_with_known_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parsed order lines whose customer is a clean customer (no country)."""
    t = OrderTables.read(spark, source_dir)
    parsed = cleaning.parse_orders(t.raw.orders).select(
        "src_file", "src_line", "order_id", "customer_id", "order_date", "amount", "currency")
    known = join_to_unique(parsed, cleaning.customer_countries(t.raw.customers).select("customer_id"), "customer_id",
                           most_frequent(parsed, "customer_id"), ["src_file", "src_line"])
    return _double(known.select("src_file", "src_line", "order_id", "customer_id", "order_date", "amount",
                                "currency"), "amount")


def orders_with_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean order rows with their customer's country."""
    t = OrderTables.read(spark, source_dir)
    return _double(t.orders_country.select(*cleaning.ORDER_COLUMNS, "country"), "amount")


def paid_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    t = OrderTables.read(spark, source_dir)
    return _double(reports.paid_orders(t.orders, t.paid), "amount")


def payments_with_order_date(spark: SparkSession, source_dir: str) -> DataFrame:
    t = OrderTables.read(spark, source_dir)
    return reports.payments_with_order_date(t.payments, t.orders)


# ------------------------------------------------------------------ reports

def daily_revenue_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.daily_revenue_by_country(OrderTables.read(spark, source_dir).enriched)


def customer_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_metrics(OrderTables.read(spark, source_dir).enriched)


def country_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.country_metrics(OrderTables.read(spark, source_dir).enriched)


def order_payment_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.order_payment_gap(OrderTables.read(spark, source_dir).enriched)


def top_underpaid_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_underpaid_orders(OrderTables.read(spark, source_dir).enriched)


def overpaid_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.overpaid_orders(OrderTables.read(spark, source_dir).enriched)


def customer_payment_gap_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_payment_gap_summary(OrderTables.read(spark, source_dir).enriched)


def payment_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    t = OrderTables.read(spark, source_dir)
    return reports.payment_rate(t.orders, t.paid)


def daily_payment_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    t = OrderTables.read(spark, source_dir)
    return reports.daily_payment_rate(t.orders, t.paid)


def payment_status_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    t = OrderTables.read(spark, source_dir)
    return reports.payment_status_breakdown(t.payments, t.orders)


def payment_status_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    t = OrderTables.read(spark, source_dir)
    return reports.payment_status_by_country(t.payments, t.enriched)


def refund_exposure_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    t = OrderTables.read(spark, source_dir)
    return reports.refund_exposure_by_country(t.payments, t.enriched)


def settlement_instalments(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.settlement_instalments(OrderTables.read(spark, source_dir).counted)


def orphan_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    t = OrderTables.read(spark, source_dir)
    return reports.orphan_payments(t.paid, t.orders)


def avg_ticket_over_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.avg_ticket_over_time(OrderTables.read(spark, source_dir).enriched)


def customer_spend_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_spend_segments(OrderTables.read(spark, source_dir).enriched)


def country_spend_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.country_spend_segments(OrderTables.read(spark, source_dir).enriched)


def customer_revenue_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_revenue_totals(OrderTables.read(spark, source_dir).enriched)


def repurchase_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.repurchase_rate(OrderTables.read(spark, source_dir).enriched)


def country_repurchase_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.country_repurchase_rate(OrderTables.read(spark, source_dir).enriched)


def customer_order_span(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_order_span(OrderTables.read(spark, source_dir).enriched)


def top_customers_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_customers_by_revenue(OrderTables.read(spark, source_dir).enriched)


def revenue_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_by_weekday(OrderTables.read(spark, source_dir).enriched)


def weekday_revenue_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.weekday_revenue_by_country(OrderTables.read(spark, source_dir).enriched)


def monthly_revenue_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_revenue_by_country(OrderTables.read(spark, source_dir).enriched)


def revenue_by_original_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_by_original_currency(OrderTables.read(spark, source_dir).enriched)


def currency_mix_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.currency_mix_by_country(OrderTables.read(spark, source_dir).enriched)


def revenue_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_rollup(OrderTables.read(spark, source_dir).enriched)


def order_lateness_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.order_lateness_profile(OrderTables.read(spark, source_dir).orders_country)


# ------------------------------------------------------------------- trends

def daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.daily_revenue(OrderTables.read(spark, source_dir).enriched)


def daily_revenue_dod_change(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.daily_revenue_dod_change(OrderTables.read(spark, source_dir).enriched)


def revenue_moving_avg_7d(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.revenue_moving_avg_7d(OrderTables.read(spark, source_dir).enriched)


def country_daily_revenue_dod(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.country_daily_revenue_dod(OrderTables.read(spark, source_dir).enriched)


def country_revenue_moving_avg_7d(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.country_revenue_moving_avg_7d(OrderTables.read(spark, source_dir).enriched)


def customer_spend_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    enriched = OrderTables.read(spark, source_dir).enriched
    return trends.customer_spend_trend(reports.avg_ticket_over_time(enriched))


def daily_revenue_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.daily_revenue_forecast(OrderTables.read(spark, source_dir).enriched)


# ------------------------------------------------------------- approximations

def approx_distinct_customers_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_distinct_customers_daily(OrderTables.read(spark, source_dir).enriched)


def approx_order_revenue_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_order_revenue_quantiles(OrderTables.read(spark, source_dir).enriched)


def approx_top_customers_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_top_customers_by_revenue(OrderTables.read(spark, source_dir).enriched)


def sampled_revenue_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.sampled_revenue_by_country(OrderTables.read(spark, source_dir))


# ------------------------------------------------------------- data quality

def _quarantined(spark: SparkSession, rejected: DataFrame, name: str) -> DataFrame:
    """Write rejected lines to a quarantine table under the session's work folder and read it."""
    table = work_dir(spark, f"quarantine-{name}")
    rejected.write.parquet(table)
    return spark.read.parquet(table)


def customer_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.customer_quarantine(RawTables.read(spark, source_dir).customers)


def order_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    t = OrderTables.read(spark, source_dir)
    customers = cleaning.customer_countries(t.raw.customers)
    return _quarantined(spark, quality.order_quarantine(t.raw.orders, customers, t.rates), "orders")


def payment_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    return _quarantined(spark, quality.payment_quarantine(RawTables.read(spark, source_dir).payments), "payments")


def reject_reason_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.reject_reason_summary(OrderTables.read(spark, source_dir))


def file_load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.file_load_audit(OrderTables.read(spark, source_dir))


def repeated_raw_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.repeated_raw_lines(RawTables.read(spark, source_dir))


# ------------------------------------------------------------- incremental

def daily_report_partition_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the raw lines year by year of load time to a date-partitioned report.

    The report table lives in a new folder under the session's work folder.
    """
    work = work_dir(spark, "daily-report")
    return refresh.refresh_in_batches(spark, RawTables.read(spark, source_dir), f"{work}/report", work, "year")


def streaming_daily_revenue_watermarked(spark: SparkSession, source_dir: str) -> DataFrame:
    """Close order dates half a year of landed lines at a time, in a new table under the session's work folder."""
    return closing.close_in_steps(spark, RawTables.read(spark, source_dir), work_dir(spark, "closed-dates"))


# ------------------------------------------------------------------ history

def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.customer_history(RawTables.read(spark, source_dir).customers)


def revenue_country_shift(spark: SparkSession, source_dir: str) -> DataFrame:
    t = OrderTables.read(spark, source_dir)
    return history.revenue_country_shift(t.enriched, history.customer_history(t.raw.customers))


def order_full_payment_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    t = OrderTables.read(spark, source_dir)
    return history.order_full_payment_dates(t.orders, t.counted, t.rates)


def revenue_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    t = OrderTables.read(spark, source_dir)
    return history.revenue_restatement(t.enriched, t.raw.payments, t.rates)


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.cohort_retention(OrderTables.read(spark, source_dir).enriched)


def month_end_close(spark: SparkSession, source_dir: str) -> DataFrame:
    return closing.month_end_close(RawTables.read(spark, source_dir))


def reorder_propensity(spark: SparkSession, source_dir: str, cut_off: date = date(2024, 10, 1)) -> DataFrame:
    return propensity.reorder_propensity(spark, OrderTables.read(spark, source_dir).orders, cut_off)


# -------------------------------------------------------------- receivables

def failed_payment_recovery(spark: SparkSession, source_dir: str) -> DataFrame:
    t = OrderTables.read(spark, source_dir)
    return receivables.failed_payment_recovery(t.orders_country, t.payments, t.rates)


def receivables_after_credit(spark: SparkSession, source_dir: str) -> DataFrame:
    t = OrderTables.read(spark, source_dir)
    return receivables.receivables_after_credit(t.orders_country, t.payments, t.rates)


def stray_payment_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    t = OrderTables.read(spark, source_dir)
    return receivables.stray_payment_matches(t.orders_country, t.raw.orders, t.payments, t.rates)


# ------------------------------------------------------------ DuckDB check SQL
# DuckDB statements over the raw tables stating what the single cleaning
# steps above return; the tests compare the jobs with them.

DROP_MISSING_COUNTRY_SQL = _sql.with_clean_tables("""
SELECT src_file, src_line, customer_id, name, country FROM valid_cust""")

FILTER_KNOWN_CURRENCY_SQL = _sql.with_clean_tables("""
SELECT src_file, src_line, order_id, currency, CAST(rate AS DOUBLE) AS rate FROM ord_rated WHERE rate IS NOT NULL""")

FILTER_PAID_SQL = _sql.with_clean_tables("""
SELECT src_file, src_line, payment_id, order_id, raw_paid_amount, currency, status FROM pay WHERE status = 'PAID'""")

ORDERS_WITH_KNOWN_CUSTOMER_SQL = _sql.with_clean_tables("""
SELECT src_file, src_line, order_id, customer_id, order_date, CAST(amount AS DOUBLE) AS amount, currency
FROM ord WHERE customer_id IN (SELECT customer_id FROM clean_customers)""")

ORDERS_WITH_COUNTRY_SQL = _sql.with_clean_tables("""
SELECT order_id, customer_id, order_date, CAST(amount AS DOUBLE) AS amount, currency, country FROM clean_orders""")

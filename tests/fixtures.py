"""Builders of small raw and enriched tables for the tests.

All names, amounts and files here are made up for the tests.
"""

from __future__ import annotations

from datetime import date, datetime, timezone
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

LOADED = datetime(2023, 1, 2, 3, 0, tzinfo=timezone.utc)


def _with_load(rows, src_file):
    return [(*r, src_file, i + 1, LOADED) for i, r in enumerate(rows)]


def raw_customers(spark: SparkSession, rows, src_file="customers/2023-01-02/customers_000.csv") -> DataFrame:
    return spark.createDataFrame(
        _with_load(rows, src_file),
        "customer_id string, name string, country string, src_file string, src_line bigint, loaded_at timestamp")


def raw_orders(spark: SparkSession, rows, src_file="orders/2023-01-02/orders_000.csv") -> DataFrame:
    return spark.createDataFrame(
        _with_load(rows, src_file),
        "order_id string, customer_id string, order_date string, amount string, currency string, "
        "src_file string, src_line bigint, loaded_at timestamp")


def raw_payments(spark: SparkSession, rows, src_file="payments/2023-01-02/payments_000.csv") -> DataFrame:
    return spark.createDataFrame(
        _with_load(rows, src_file),
        "payment_id string, order_id string, paid_amount string, currency string, status string, "
        "src_file string, src_line bigint, loaded_at timestamp")


def enriched(spark: SparkSession, rows) -> DataFrame:
    """Enriched order rows: (order_id, customer_id, 'yyyy-mm-dd', amount, currency, country, paid)."""
    data = [(o, c, date.fromisoformat(d), Decimal(str(a)), cur, country, Decimal(str(p)))
            for o, c, d, a, cur, country, p in rows]
    return spark.createDataFrame(
        data, "order_id string, customer_id string, order_date date, amount decimal(24,6), currency string, "
              "country string, total_paid_usd decimal(37,7)")

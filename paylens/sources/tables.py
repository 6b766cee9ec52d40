"""Readers for the raw landing tables.

Each raw table holds the text of every landed CSV line plus its load columns
``src_file``, ``src_line`` and ``loaded_at``. File order, which decides the
latest customer record, is ``src_file`` then ``src_line``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from paylens.sources.csv_landing import read_landing_csv

RAW_CUSTOMERS = "raw_customers"
RAW_ORDERS = "raw_orders"
RAW_PAYMENTS = "raw_payments"

LOAD_COLUMNS = ("src_file", "src_line", "loaded_at")
CUSTOMER_COLUMNS = ("customer_id", "name", "country")
ORDER_COLUMNS = ("order_id", "customer_id", "order_date", "amount", "currency")
PAYMENT_COLUMNS = ("payment_id", "order_id", "paid_amount", "currency", "status")


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (a local path or a URI)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Lazily scan one Parquet table; filters and projections reach the scan."""
    return spark.read.parquet(table_path(base_dir, name))


@dataclass(frozen=True)
class RawTables:
    """The three raw landing tables of one load."""

    customers: DataFrame
    orders: DataFrame
    payments: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, base_dir: str) -> "RawTables":
        return cls(
            customers=read_table(spark, base_dir, RAW_CUSTOMERS),
            orders=read_table(spark, base_dir, RAW_ORDERS),
            payments=read_table(spark, base_dir, RAW_PAYMENTS),
        )

    @classmethod
    def read_csv(cls, spark: SparkSession, customers: str, orders: str, payments: str,
                 pattern: str = "*.csv") -> "RawTables":
        """The same tables from three folders of CSV files, as the systems deliver them."""
        return cls(
            customers=read_landing_csv(spark, customers, CUSTOMER_COLUMNS, pattern),
            orders=read_landing_csv(spark, orders, ORDER_COLUMNS, pattern),
            payments=read_landing_csv(spark, payments, PAYMENT_COLUMNS, pattern),
        )

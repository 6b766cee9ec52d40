"""The cleaned tables of one load, built once and shared by every report."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from paylens.config import USD_RATES
from paylens.operators import cleaning
from paylens.sources.tables import RawTables


class OrderTables:
    """Lazy clean customers, orders, payment totals and enriched orders.

    Each property is a DataFrame plan built on first use and reused after, so
    reports that combine several of them share one plan; Spark then reuses
    the shuffles of the common parts within a query.
    """

    def __init__(self, raw: RawTables, rates: Mapping[str, Decimal] = USD_RATES):
        self.raw = raw
        self.rates = rates

    @classmethod
    def read(cls, spark: SparkSession, base_dir: str,
             rates: Mapping[str, Decimal] = USD_RATES) -> "OrderTables":
        return cls(RawTables.read(spark, base_dir), rates)

    @cached_property
    def customers(self) -> DataFrame:
        return cleaning.clean_customers(self.raw.customers)

    @cached_property
    def orders_country(self) -> DataFrame:
        """Clean order rows with country and load columns."""
        countries = cleaning.customer_countries(self.raw.customers)
        return cleaning.orders_with_country(self.raw.orders, countries, self.rates)

    @cached_property
    def orders(self) -> DataFrame:
        return self.orders_country.select(*cleaning.ORDER_COLUMNS)

    @cached_property
    def payments(self) -> DataFrame:
        """Every raw payment line, cleaned, whatever its status or amount."""
        return cleaning.parse_payments(self.raw.payments, self.rates)

    @cached_property
    def counted(self) -> DataFrame:
        return cleaning.counted_payments(self.raw.payments, self.rates)

    @cached_property
    def paid(self) -> DataFrame:
        return cleaning.paid_per_order(self.counted)

    @cached_property
    def enriched(self) -> DataFrame:
        return cleaning.enriched_orders(self.orders_country, self.paid)

"""Amounts of any size, the written quarantines, the forecast, the sample and late customer files.

All rows here are made up for the tests; expected values are worked out by hand.
"""

from __future__ import annotations

import pytest
from pyspark.errors import ArithmeticException, NumberFormatException

from paylens.operators import approx, cleaning
from paylens.plans import jobs
from paylens.plans.tables import OrderTables
from paylens.sources.tables import RawTables

from .fixtures import enriched, raw_customers, raw_orders, raw_payments


def test_very_large_and_small_amounts_keep_their_value(spark):
    orders = raw_orders(spark, [("A", "7", "2023-05-01", text, "USD") for text in ("1e18", "1e-7", "-0", "1,5")])
    assert [row.amount for row in cleaning.coerce_amounts(orders).orderBy("src_line").collect()] == [1e18, 1e-7, 0.0]
    payments = raw_payments(spark, [("P1", "A", "1e-7", "USD", "PAID"), ("P2", "A", "3e18", "USD", "PAID")])
    usd = cleaning.convert_payments_to_usd(payments).orderBy("src_line").collect()
    assert [float(row.paid_amount_usd) for row in usd] == [1e-7, 3e18]
    assert float(cleaning.paid_per_order(cleaning.counted_payments(payments)).first().total_paid_usd) == 3e18


def test_very_small_payments_add_up(spark):
    payments = raw_payments(spark, [("P1", "A", "1e-7", "EUR", "PAID"), ("P2", "A", "0.0000002", "USD", "PAID")])
    assert float(cleaning.paid_per_order(cleaning.counted_payments(payments)).first().total_paid_usd) == 3.1e-7


def test_an_amount_too_large_to_sum_is_an_error(spark):
    payments = raw_payments(spark, [("P1", "A", "1e30", "USD", "PAID")])
    with pytest.raises((ArithmeticException, NumberFormatException)):
        cleaning.paid_per_order(cleaning.counted_payments(payments)).collect()


def test_quarantine_is_a_written_table(spark, data_dir):
    rejected = jobs.payment_quarantine(spark, f"{data_dir}/sf0.001")
    assert all("quarantine-payments" in name for name in rejected.inputFiles()) and rejected.count() > 0


def test_sample_does_not_depend_on_partitions(spark):
    customers = raw_customers(spark, [("7", "Ida", "NO")])
    orders = raw_orders(spark, [(f"O{i}", "7", "2023-05-01", "1", "USD") for i in range(4000)])
    payments = raw_payments(spark, [(f"P{i}", f"O{i}", "2", "USD", "PAID") for i in range(4000)])
    one, other = (approx.sampled_revenue_by_country(OrderTables(RawTables(customers, part, payments)), 0.25).first()
                  for part in (orders, orders.repartition(13)))
    assert one == other and abs(one.est_total_orders - 4000) < 400
    assert one.est_revenue_usd == 2.0 * one.est_total_orders

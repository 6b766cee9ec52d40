"""Debts, credits, failed and stray payments, and the chance of another order. All values are made up for the tests."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from paylens.operators import propensity


def shopping(spark, start, days):
    """Eighty customers who order every 20 days and eighty who stop after a first order."""
    regular = [(f"r{n}", start + timedelta(n % 20 + 20 * k)) for n in range(80) for k in range(days // 20)]
    once = [(f"o{n}", start + timedelta(3 * n)) for n in range(80)]
    return spark.createDataFrame(regular + once, "customer_id string, order_date date")


def test_regular_customers_are_likelier_to_order_again(spark):
    cut_off = date(2023, 10, 1)
    orders = shopping(spark, date(2022, 10, 1), 500)
    scored = {r["customer_id"]: r for r in propensity.reorder_propensity(spark, orders, cut_off).collect()}
    assert len(scored) == 160
    assert min(r["reorder_probability"] for c, r in scored.items() if c[0] == "r") > 0.8
    assert max(r["reorder_probability"] for c, r in scored.items() if c[0] == "o") < 0.2
    assert {c[0] for c, r in scored.items() if r["reordered"]} == {"r"}
    # what happens from the cut-off on, and rows that repeat, leave the scores as they are
    past = orders.filter(orders["order_date"] < cut_off)
    for r in propensity.reorder_propensity(spark, past.unionByName(past), cut_off).collect():
        assert not r["reordered"] and r["reorder_probability"] == pytest.approx(scored[r["customer_id"]]["reorder_probability"], abs=1e-6)

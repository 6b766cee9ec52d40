"""Reports on small enriched tables, edge cases, plans and written output."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from paylens.operators import approx, reports
from paylens.plans import jobs
from paylens.sources.report_sink import write_report_csv

from .fixtures import enriched, raw_payments


def rows(df):
    return [tuple(r) for r in df.collect()]


SALES = [
    ("A1", "k1", "2024-05-06", 20, "GBP", "NO", 26), ("A2", "k1", "2024-05-06", 30, "USD", "NO", 0),
    ("A3", "k2", "2024-05-07", 10, "EUR", "CH", 11), ("A4", "k3", "2024-05-08", 5, "USD", "CH", 4),
    ("A5", "k3", "2024-05-08", 250, "USD", "NO", 250),
]


def test_core_reports(spark):
    e = enriched(spark, SALES)
    assert sorted((str(d), c, n, r) for d, c, n, r in rows(reports.daily_revenue_by_country(e))) == [
        ("2024-05-06", "NO", 2, 26.0), ("2024-05-07", "CH", 1, 11.0), ("2024-05-08", "CH", 1, 4.0), ("2024-05-08", "NO", 1, 250.0)]
    assert sorted(rows(reports.customer_metrics(e))) == [("k1", 2, 13.0, 26.0), ("k2", 1, 11.0, 11.0), ("k3", 2, 127.0, 250.0)]
    assert sorted(rows(reports.country_metrics(e))) == [("CH", 7.5, 15.0), ("NO", 92.0, 276.0)]


def test_payment_health(spark):
    e = enriched(spark, SALES)
    orders = e.select("order_id", "customer_id", "order_date", "amount", "currency")
    assert rows(reports.payment_rate(orders, e.filter("order_id != 'A2'").select("order_id"))) == [(5, 4, 80.0)]
    assert sorted(rows(reports.order_payment_gap(e))) == [
        ("A1", "k1", 26.0, 26.0, 0.0), ("A2", "k1", 30.0, 0.0, 30.0), ("A3", "k2", 11.0, 11.0, 0.0),
        ("A4", "k3", 5.0, 4.0, 1.0), ("A5", "k3", 250.0, 250.0, 0.0)]
    payments = raw_payments(spark, [
        ("r1", "A1", "20", "GBP", "paid "), ("r2", "A2", "30", "USD", "Failed"), ("r3", "A2", "30", "USD", "failed"),
        ("r4", "A4", "4", "USD", "PAID"), ("r5", "A4", "1", "USD", None), ("r6", "ZZ", "1", "USD", "PAID"), ("r7", "A3", "1", "USD", " "),
    ])
    from paylens.operators.cleaning import parse_payments
    got = sorted((str(d), s, n) for d, s, n in rows(reports.payment_status_breakdown(parse_payments(payments), orders)))
    assert got == [("2024-05-06", "FAILED", 2), ("2024-05-06", "PAID", 1), ("2024-05-07", "", 1), ("2024-05-08", "PAID", 1)]


def test_customer_behavior(spark):
    e = enriched(spark, SALES)
    assert sorted((c, str(d), v) for c, d, v in rows(reports.avg_ticket_over_time(e))) == [
        ("k1", "2024-05-06", 13.0), ("k2", "2024-05-07", 11.0), ("k3", "2024-05-08", 127.0)]
    assert [r[1] for r in rows(reports.customer_spend_segments(e))] == [0, 2, 0, 1]
    assert rows(reports.repurchase_rate(e)) == [(3, 1, 2, 66.67)]
    assert rows(reports.revenue_by_weekday(e)) == [("Monday", 2, 26.0), ("Tuesday", 1, 11.0), ("Wednesday", 2, 254.0)]
    assert sorted(rows(reports.revenue_by_original_currency(e))) == [
        ("EUR", 1, 11.0, 10.0, 3.78), ("GBP", 1, 26.0, 20.0, 8.93), ("USD", 3, 254.0, 285.0, 87.29)]


def test_half_even_rounding_on_exact_sums(spark):
    e = enriched(spark, [("A", "1", "2023-01-01", 1, "EUR", "US", "0.165"),
                         ("B", "2", "2023-01-02", 1, "EUR", "US", "0.275")])
    assert sorted(r[3] for r in rows(reports.daily_revenue_by_country(e))) == [0.16, 0.28]


def test_band_edges(spark):
    totals = [-1, 0, 0.001, 50, 200, 200.001]
    e = enriched(spark, [(f"O{i}", str(i), "2023-01-01", 1, "USD", "US", t) for i, t in enumerate(totals)])
    assert [r[1] for r in rows(reports.customer_spend_segments(e))] == [1, 2, 1, 1]
    assert sorted(rows(reports.country_spend_segments(e))) == [
        ("US", "$0 (no revenue)", 1), ("US", "$0.01–50", 2), ("US", "$200+", 1), ("US", "$50.01–200", 1)]


def test_empty_input(spark):
    e = enriched(spark, []).limit(0)
    orders = e.select("order_id", "customer_id", "order_date", "amount", "currency")
    assert rows(reports.payment_rate(orders, e.select("order_id"))) == [(0, 0, 0.0)]
    assert rows(reports.repurchase_rate(e)) == [(0, 0, 0, 0.0)]
    assert [r[1] for r in rows(reports.customer_spend_segments(e))] == [0, 0, 0, 0]
    assert rows(reports.revenue_rollup(e)) == [(None, None, 0, 0.0)]
    assert reports.daily_revenue_by_country(e).count() == 0


def test_zero_revenue_shares_and_ties(spark):
    e = enriched(spark, [(f"O{i:02d}", "1", "2023-01-01", 10, "USD", "US", 0) for i in range(11)])
    assert [r[4] for r in rows(reports.revenue_by_original_currency(e))] == [0.0]
    top = rows(reports.top_underpaid_orders(e))
    assert [r[0] for r in top] == [f"O{i:02d}" for i in range(10)]
    over = enriched(spark, [("X", "1", "2023-01-01", 10, "USD", "US", 12)])
    assert rows(reports.order_payment_gap(over))[0][4] == -2.0
    assert rows(reports.overpaid_orders(over)) == [("X", "1", 10.0, 12.0, 2.0)]


def test_top_customers_per_country(spark):
    data = [(f"O{i}", f"C{i % 13}", "2023-01-01", 1, "USD", "US" if i % 2 else "DE", i) for i in range(60)]
    got = rows(reports.top_customers_by_revenue(enriched(spark, data)))
    for country in ("US", "DE"):
        ranks = [r[1] for r in got if r[0] == country]
        assert sorted(ranks) == list(range(1, len(ranks) + 1)) and len(ranks) <= 10


def test_approximations_within_bounds(spark, data_dir):
    from paylens.plans.tables import OrderTables
    e = OrderTables.read(spark, f"{data_dir}/sf0.01").enriched
    exact = {r.order_date: r.n for r in e.groupBy("order_date").agg(F.count_distinct("customer_id").alias("n")).collect()}
    est = {r.order_date: r.customers_est for r in approx.approx_distinct_customers_daily(e).collect()}
    assert est.keys() == exact.keys()
    errors = [abs(est[d] - exact[d]) / exact[d] for d in exact]
    assert max(errors) <= 0.10 and sum(x <= 0.05 for x in errors) >= 0.95 * len(errors)
    values = {}
    for r in e.select("country", F.col("total_paid_usd").cast("double").alias("v")).collect():
        values.setdefault(r.country, []).append(r.v)
    for r in approx.approx_order_revenue_quantiles(e).collect():
        vs = values[r.country]
        n = len(vs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vs
            assert sum(x <= v for x in vs) >= (q - 0.01) * n and sum(x >= v for x in vs) >= (1 - q - 0.01) * n
        assert r.p50 <= r.p90 <= r.p99


def test_results_do_not_depend_on_partition_count(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(rows(jobs.customer_metrics(spark, base)))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(rows(jobs.customer_metrics(spark, base)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


@pytest.mark.parametrize("name", ["daily_revenue_by_country", "payment_status_breakdown", "customer_quarantine",
                                  "top_customers_by_revenue", "revenue_rollup", "order_quarantine"])
def test_plans_have_no_python_or_cartesian_steps(spark, data_dir, name):
    df = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_csv_report_text(spark):
    df = spark.createDataFrame([(1.0e7, float("inf"), 12.3, " padded ", None)],
                               "a double, b double, c double, d string, e string")
    folder = os.path.join(tempfile.mkdtemp(prefix="paylens-csv-"), "report")
    write_report_csv(df, folder)
    parts = [open(os.path.join(folder, f)).read().splitlines() for f in os.listdir(folder) if f.endswith(".csv")]
    assert all(p[0] == "a,b,c,d,e" for p in parts)
    assert [line for p in parts for line in p[1:]] == ["10000000,Infinity,12.3, padded ,"]


def test_refunds_and_settlement(spark):
    from paylens.operators.cleaning import counted_payments, parse_payments
    payments = raw_payments(spark, [
        ("s1", "A1", "10", "EUR", " refunded"), ("s2", "A1", "ten", "EUR", "REFUNDED"), ("s3", "A3", "-2", "GBP", "Refunded"),
        ("s4", None, "5", "USD", "REFUNDED"), ("s5", " 1000", "5", "GBP", "paid"), ("s6", "1000", "-1", "USD", "PAID"),
        ("s7", "1000", "5", "USD", "FAILED"),
    ])
    assert sorted(rows(reports.refund_exposure_by_country(parse_payments(payments), enriched(spark, SALES)))) == [
        ("CH", 1, -2.6), ("NO", 2, 11.0)]
    assert [(str(d), n, usd) for d, n, usd in rows(reports.settlement_instalments(counted_payments(payments)))] == [("2023-01-02", 2, 5.5)]

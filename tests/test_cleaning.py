"""Cleaning rules on small hand-made inputs with odd values."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from paylens.functions.dates import parse_date
from paylens.functions.numbers import parse_amount
from paylens.functions.text import WHITESPACE, clean_text, strip_ws
from paylens.operators import cleaning
from paylens.sources.tables import RawTables
from paylens.plans.tables import OrderTables

from .fixtures import raw_customers, raw_orders, raw_payments


def test_whitespace_set_is_unicode_whitespace():
    assert WHITESPACE == "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def test_strip_and_missing_tokens(spark):
    values = [" a ", "\t b　", "NA", " NA ", "", "  ", None, "x y", "\x1cz\x1f", "#N/A N/A"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [tuple(r) for r in df.select(strip_ws("v"), clean_text("v")).collect()]
    assert got == [("a", "a"), ("b", "b"), ("NA", None), ("NA", "NA"), ("", None), ("", ""),
                   (None, None), ("x y", "x y"), ("z", "z"), ("#N/A N/A", None)]


def test_date_forms_and_precedence(spark):
    cases = {
        "03/04/2023": date(2023, 4, 3), "01/15/2023": date(2023, 1, 15), "1/2/2023": date(2023, 2, 1),
        "01-15-2023": None, "31/02/2024": None, "2024-02-29": date(2024, 2, 29), "2023-02-29": None,
        "2023/5/5": date(2023, 5, 5), "15-01-2023": date(2023, 1, 15), "15/01/23": None,
        "2023-01-05 10:00:00": None, "20231-01-01": None, "2023-01/05": None, "invalid_date": None,
        "0000-01-01": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r.v: r.d for r in df.select("v", parse_date("v").alias("d")).collect()}
    assert got == cases


def test_date_round_trip(spark):
    df = spark.createDataFrame([("7/3/2024",), ("2023-12-31",), ("12/31/2024",)], "v string")
    once = df.select(parse_date("v").alias("d"))
    again = once.select(parse_date(F.date_format("d", "yyyy-MM-dd")).alias("d2"), "d")
    assert all(r.d == r.d2 for r in again.collect())


def test_plain_numbers(spark):
    cases = {"1e3": "1000.000000", "-5": "-5.000000", "1,000": None, "NaN": None, "$12.00": None,
             "4.5e2": "450.000000", "+3": "3.000000", "1.2.3": None, "Infinity": None, "abc": None,
             "0": "0E-6", "12,50": None}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r.v: (None if r.a is None else str(r.a)) for r in df.select("v", parse_amount("v").alias("a")).collect()}
    assert {k: v for k, v in got.items() if v is None} == {k: v for k, v in cases.items() if v is None}
    assert got["1e3"].startswith("1000") and got["-5"].startswith("-5") and got["+3"].startswith("3")


def test_clean_customers_keep_last_after_country_filter(spark):
    raw = raw_customers(spark, [
        ("40", " Olga ", "fr"), ("41", "Pavel", None), ("40", "Olga Novak", "  "), ("42", "Quinn", "it"),
        ("42", "Quinn Ross", "At"), ("43", "Rui", "NA"), (" 44\t", "Sam", "pt"), ("44x", "Tess", "no"), ("43", "Rui", "br"),
    ])
    got = {r.customer_id: (r.name, r.country) for r in cleaning.clean_customers(raw).collect()}
    assert got == {"40": ("Olga", "FR"), "42": ("Quinn Ross", "AT"), "43": ("Rui", "BR"), "44": ("Sam", "PT"), "44x": ("Tess", "NO")}


def test_keep_last_follows_file_order_across_files(spark):
    first = raw_customers(spark, [("1", "old", "US")], "customers/2023-01-01/customers_000.csv")
    second = raw_customers(spark, [("1", "new", "DE"), ("1", "newer", "FR")], "customers/2023-01-02/customers_000.csv")
    got = cleaning.clean_customers(second.unionByName(first).repartition(3)).collect()
    assert [(r.name, r.country) for r in got] == [("newer", "FR")]


def _order_tables(spark):
    customers = raw_customers(spark, [("c-red", "R", "SE"), ("c-blue", "B", "PL")])
    orders = raw_orders(spark, [
        ("X10", "c-red", "4/3/2024", "12.40", "EUR"), ("X11", "c-blue", "2024/03/05", "7", "GBP"),
        ("X12", "c-blue", "30/02/2024", "9", "USD"), ("X13", "c-red", "2024-03-06", "12,50", "USD"),
        ("X14", "c-red", "2024-03-06", "3", "SEK"), ("X15", "c-grey", "2024-03-06", "3", "USD"),
        ("X16", None, "2024-03-06", "3", "USD"), ("X11", "c-blue", "2024/03/05", "7", "GBP"),
    ])
    payments = raw_payments(spark, [
        ("q1", "X10", "6", "EUR", "Paid"), ("q2", "X10", "3.5", "GBP", "PAID\t"), ("q3", "X11", "-1", "USD", "paid"),
        ("q4", "X13", "8", "USD", "PAID"), ("q5", "X11", "5", "GBP", "pending"), ("q6", "X11", "five", "GBP", "paid"),
        ("q7", "X11", "5", "CHF", "paid"), ("q8", None, "5", "USD", "paid"),
    ])
    return OrderTables(RawTables(customers, orders, payments))


def test_clean_orders_and_enrichment(spark):
    t = _order_tables(spark)
    orders = sorted((r.order_id, str(r.order_date), float(r.amount), r.currency) for r in t.orders.collect())
    assert orders == [("X10", "2024-03-04", 12.4, "EUR")] + [("X11", "2024-03-05", 7.0, "GBP")] * 2
    assert {r.order_id: float(r.total_paid_usd) for r in t.paid.collect()} == {"X10": 11.15, "X11": -1.0, "X13": 8.0}
    enriched = sorted((r.order_id, r.country, float(r.total_paid_usd)) for r in t.enriched.collect())
    assert enriched == [("X10", "SE", 11.15)] + [("X11", "PL", -1.0)] * 2

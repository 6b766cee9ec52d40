"""Copies without identities: tokens against Python's own HMAC, and reports that stay the same. All rows are made up."""

from __future__ import annotations

import hmac

import pytest
from pyspark.sql import functions as F

from paylens.operators import reports
from paylens.plans.sharing import write_pseudonymised
from paylens.plans.tables import OrderTables
from paylens.sources.tables import RawTables

LOADED = "src_file string, src_line long, loaded_at timestamp"
CUSTOMERS = [(" c1 ", "Ann", "de"), ("c1", "Ann B", "fr"), ("c2", None, " es"), ("", "Nobody", "it"), (None, "Lost", "it"), ("çé", "Zoë", "pt")]
ORDERS = [("o1", "c1", "2024-01-02", " 10.5", "usd"), ("o1", "c1", "2024-01-02", " 10.5", "usd"), ("o2", "\tc2", "2024-01-03", "7", "EUR"),
          ("o3", "unknown", "2024-01-03", "7", "EUR"), ("o4", "NULL", "x", None, None), ("o5", "çé", "2024-01-03", "1", "USD")]
PAYMENTS = [("p1", "o1", "10.5", "USD", "PAID"), ("p2", "o2", "1", "USD", " paid")]


def written(spark, folder):
    for name, columns, rows in (("customers", "customer_id string, name string, country string", CUSTOMERS),
                                ("orders", "order_id string, customer_id string, order_date string, amount string, currency string", ORDERS),
                                ("payments", "payment_id string, order_id string, paid_amount string, currency string, status string", PAYMENTS)):
        table = spark.createDataFrame([(*row, "f.csv", line, None) for line, row in enumerate(rows)], f"{columns}, {LOADED}")
        table.withColumn("email", F.lit("someone@example.org")).write.parquet(f"{folder}/raw_{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("secret", [b"pepper", b"long " * 40])
def test_copies_hold_tokens_for_ids_and_give_the_same_reports(spark, tmp_path, secret):
    source, target = written(spark, tmp_path / "source"), str(tmp_path / "copy")
    write_pseudonymised(spark, source, target, secret)
    token = lambda text: hmac.new(secret, text.encode(), "sha256").hexdigest()
    copy = RawTables.read(spark, target)
    assert copy.customers.columns == ["customer_token", "country", "src_file", "src_line", "loaded_at"]
    assert [tuple(row)[:2] for row in copy.customers.orderBy("src_line").collect()] == [
        (token("c1"), "de"), (token("c1"), "fr"), (token("c2"), " es"), (None, "it"), (None, "it"), (token("çé"), "pt")]
    assert [tuple(row)[:5] for row in copy.orders.orderBy("src_line").collect()] == [
        (order, None if customer == "NULL" else token(customer.strip()), *rest) for order, customer, *rest in ORDERS]
    assert [tuple(row)[:5] for row in copy.payments.orderBy("src_line").collect()] == PAYMENTS

    named = RawTables(copy.customers.withColumnRenamed("customer_token", "customer_id").withColumn("name", F.lit(None).cast("string")),
                      copy.orders.withColumnRenamed("customer_token", "customer_id"), copy.payments)
    of_copy, original = (reports.customer_metrics(tables.enriched).collect() for tables in (OrderTables(named), OrderTables.read(spark, source)))
    assert len(original) == 3
    assert sorted(map(tuple, of_copy)) == sorted(
        tuple(token(value) if name == "customer_id" else value for name, value in row.asDict().items()) for row in original)


def test_an_empty_secret_is_refused(spark, tmp_path):
    with pytest.raises(ValueError):
        write_pseudonymised(spark, str(tmp_path), str(tmp_path / "copy"), b"")

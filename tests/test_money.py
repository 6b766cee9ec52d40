"""Rates with any number of digits, large means, and what the country joins read."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from paylens.functions.money import ratio_r2, to_usd
from paylens.plans import jobs


def test_rates_keep_all_their_digits(spark):
    rates = {"AAA": Decimal("1.25"), "BBB": Decimal("0.0067"), "CCC": Decimal("12")}
    rows = spark.createDataFrame([("AAA",), ("BBB",), ("CCC",), ("DDD",)], "currency string").select(
        to_usd(F.lit(Decimal("100.000000")), "currency", rates).alias("usd")).collect()
    assert [row["usd"] for row in rows] == [Decimal("125"), Decimal("0.67"), Decimal("1200"), None]


def test_large_means_do_not_wrap(spark):
    row = spark.range(1).select(ratio_r2(F.lit(Decimal("300000000000000000")), F.lit(2)).alias("mean"),
                                ratio_r2(F.lit(Decimal("-0.25")), F.lit(10)).alias("tie")).first()
    assert (row["mean"], row["tie"]) == (1.5e17, -0.02)


def test_country_reports_do_not_read_names(spark, data_dir):
    plan = jobs.daily_revenue_by_country(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "customer_id:string" in plan and "name:string" not in plan

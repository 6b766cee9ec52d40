"""Cheap estimates for exploration at large scale.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna summaries for
quantiles) are fixed-size aggregation buffers, so each group costs the same
whatever its number of rows, and they merge map-side before the shuffle.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.config import TOP_K
from paylens.plans.tables import OrderTables

PAID = "total_paid_usd"


def approx_distinct_customers_daily(enriched: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ordering customers per order date (HyperLogLog++)."""
    return enriched.groupBy("order_date").agg(
        F.approx_count_distinct("customer_id", rsd).alias("customers_est"))


def approx_order_revenue_quantiles(enriched: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimated median, 90th and 99th percentile of order revenue per country.

    ``percentile_approx`` returns values that occur in the data; with
    ``accuracy`` 10,000 the rank error is at most 0.01% of the rows.
    """
    q = F.percentile_approx(PAID, [0.5, 0.9, 0.99], accuracy)
    return enriched.groupBy("country").agg(q.alias("_q")).select(
        "country", *[F.col("_q")[i].cast("double").alias(name) for i, name in enumerate(("p50", "p90", "p99"))])


def approx_top_customers_by_revenue(enriched: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` customers with the most revenue overall.

    The per-customer sums are partial aggregates combined before the shuffle,
    so a hot customer costs one row per partition; the top ``k`` is then
    taken per partition and merged. The result is exact, which is within any
    error bound an estimate would be held to.
    """
    totals = enriched.groupBy("customer_id").agg(F.sum(PAID).alias("_revenue"))
    return totals.orderBy(F.col("_revenue").desc(), "customer_id").limit(k).select(
        "customer_id", F.col("_revenue").cast("double").alias("revenue_est"))


def sampled_revenue_by_country(tables: OrderTables, fraction: float = 0.1) -> DataFrame:
    """Orders and revenue per country estimated from a sample of the raw order lines.

    A line is in the sample if the hash of its file and line number falls into
    the first ``fraction`` of all hash values, so the sample is the same on any
    cluster. It is taken before anything is parsed or joined; counts and sums
    are scaled by ``1 / fraction``.
    """
    steps = 1_000_000
    drawn = F.pmod(F.xxhash64("src_file", "src_line"), F.lit(steps)) < round(fraction * steps)
    raw = replace(tables.raw, orders=tables.raw.orders.filter(drawn))
    return OrderTables(raw, tables.rates).enriched.groupBy("country").agg(
        F.count(F.lit(1)).alias("sampled_rows"), F.sum(PAID).alias("_revenue")).select(
        "country", F.lit(fraction).alias("sample_fraction"), "sampled_rows",
        F.round(F.col("sampled_rows") / F.lit(fraction)).cast("long").alias("est_total_orders"),
        F.round(F.col("_revenue").cast("double") / F.lit(fraction), 2).alias("est_revenue_usd"))

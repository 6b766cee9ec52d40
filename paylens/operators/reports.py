"""Reports over enriched orders and payments.

Every report is one or two aggregations over the enriched order rows, so Spark
plans a partial aggregate before each shuffle and hot keys (the wholesale
accounts, the settlement order) are combined map-side. Sums stay exact
decimals until they are rounded, halves to even, and turned into doubles.
"""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.config import LATENESS_DAYS, SPEND_BANDS, TOP_K, USD_RATES
from paylens.functions.money import money, r2, ratio_r2, to_usd
from paylens.functions import duckdb_sql as _sql

PAID = "total_paid_usd"


def _revenue_aggs() -> list[Column]:
    return [F.count(F.lit(1)).alias("total_orders"), F.sum(PAID).alias("_revenue")]


# ------------------------------------------------------------------ core three

def daily_revenue_by_country(enriched: DataFrame) -> DataFrame:
    """Order rows and USD revenue per order date and customer country."""
    return enriched.groupBy("order_date", "country").agg(*_revenue_aggs()).select(
        F.col("order_date").alias("date"), "country", "total_orders",
        money("_revenue").alias("total_revenue_usd"))


def customer_metrics(enriched: DataFrame) -> DataFrame:
    """Per customer: order rows, mean and largest order revenue in USD."""
    return enriched.groupBy("customer_id").agg(
        *_revenue_aggs(), F.max(PAID).alias("_max")).select(
        "customer_id", "total_orders",
        ratio_r2("_revenue", "total_orders").alias("avg_order_revenue_usd"),
        money("_max").alias("max_order_revenue_usd"))


def country_metrics(enriched: DataFrame) -> DataFrame:
    """Per customer country: mean order revenue and total revenue in USD."""
    return enriched.groupBy("country").agg(*_revenue_aggs()).select(
        "country",
        ratio_r2("_revenue", "total_orders").alias("avg_order_revenue_usd"),
        money("_revenue").alias("total_revenue_usd"))


# ------------------------------------------------------------- payment health

def payment_gap_exact(enriched: DataFrame, rates: Mapping[str, Decimal] = USD_RATES) -> DataFrame:
    """Order rows with exact ``amount_usd`` and ``gap`` (amount_usd - paid).

    A currency without a rate counts as rate 0.
    """
    amount_usd = F.coalesce(to_usd("amount", "currency", rates), F.lit(0))
    return enriched.select(
        "order_id", "customer_id", "order_date", "country",
        amount_usd.alias("amount_usd"), F.col(PAID).alias("total_paid_usd"),
    ).withColumn("gap", F.col("amount_usd") - F.col("total_paid_usd"))


def order_payment_gap(enriched: DataFrame, rates: Mapping[str, Decimal] = USD_RATES) -> DataFrame:
    """Per order row: ordered value in USD, amount paid and the gap between them.

    A positive gap means underpaid, a negative one overpaid; no row is dropped.
    """
    return payment_gap_exact(enriched, rates).select(
        "order_id", "customer_id",
        F.col("amount_usd").cast("double").alias("amount_usd"),
        F.col("total_paid_usd").cast("double").alias("total_paid_usd"),
        money("gap").alias("gap_usd"))


def top_underpaid_orders(enriched: DataFrame, k: int = TOP_K,
                         rates: Mapping[str, Decimal] = USD_RATES) -> DataFrame:
    """The ``k`` order rows with the largest rounded gap, ties by order id.

    ``orderBy(...).limit(k)`` plans a top-k per partition and merges only
    ``k`` rows per partition on one task, never a full sort.
    """
    gaps = payment_gap_exact(enriched, rates).withColumn("gap_r2", r2("gap"))
    top = gaps.orderBy(F.col("gap_r2").desc(), F.col("order_id").asc_nulls_last()).limit(k)
    return top.select(
        "order_id", "customer_id",
        F.col("amount_usd").cast("double").alias("amount_usd"),
        F.col("total_paid_usd").cast("double").alias("total_paid_usd"),
        F.col("gap_r2").cast("double").alias("gap_usd"))


def overpaid_orders(enriched: DataFrame, rates: Mapping[str, Decimal] = USD_RATES) -> DataFrame:
    """Order rows paid more than their USD value, with the overpaid amount."""
    return payment_gap_exact(enriched, rates).filter(F.col("gap") < 0).select(
        "order_id", "customer_id",
        F.col("amount_usd").cast("double").alias("amount_usd"),
        F.col("total_paid_usd").cast("double").alias("total_paid_usd"),
        money(-F.col("gap")).alias("overpaid_usd"))


def customer_payment_gap_summary(enriched: DataFrame, rates: Mapping[str, Decimal] = USD_RATES) -> DataFrame:
    """Per customer: order rows, underpaid and overpaid rows and the net gap."""
    return payment_gap_exact(enriched, rates).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("gap") > 0).alias("underpaid_orders"),
        F.count_if(F.col("gap") < 0).alias("overpaid_orders"),
        F.sum("gap").alias("_gap"),
    ).select("customer_id", "orders", "underpaid_orders", "overpaid_orders",
             money("_gap").alias("total_gap_usd"))


def _with_paid_flag(orders: DataFrame, paid: DataFrame) -> DataFrame:
    """Order rows with ``is_paid``: their order id has a per-order payment total.

    The totals hold one row per order id, so the left join adds a flag
    without multiplying rows.
    """
    marker = paid.select("order_id", F.lit(True).alias("is_paid"))
    return orders.join(marker, "order_id", "left").withColumn(
        "is_paid", F.coalesce("is_paid", F.lit(False)))


def _rate_columns(total: str, part: str) -> Column:
    return F.coalesce(ratio_r2(F.col(part) * 100, total), F.lit(0.0))


def payment_rate(orders: DataFrame, paid: DataFrame) -> DataFrame:
    """One row: order rows, rows with a successful payment and their share."""
    return flagged_payment_rate(_with_paid_flag(orders, paid))


def flagged_payment_rate(orders: DataFrame) -> DataFrame:
    """``payment_rate`` of order rows that already have their ``is_paid`` flag.

    A global aggregate always yields one row, so empty input gives zeros.
    """
    counts = orders.agg(
        F.count(F.lit(1)).alias("total_orders"), F.count_if("is_paid").alias("paid_orders"))
    return counts.select("total_orders", "paid_orders",
                         _rate_columns("total_orders", "paid_orders").alias("payment_rate_pct"))


def daily_payment_rate(orders: DataFrame, paid: DataFrame) -> DataFrame:
    """Per order date: order rows, paid rows and the payment rate."""
    counts = _with_paid_flag(orders, paid).groupBy("order_date").agg(
        F.count(F.lit(1)).alias("total_orders"), F.count_if("is_paid").alias("paid_orders"))
    return counts.select("order_date", "total_orders", "paid_orders",
                         _rate_columns("total_orders", "paid_orders").alias("payment_rate_pct"))


def status_counts_per_order(payments: DataFrame) -> DataFrame:
    """Raw payment attempts counted per (order id, normalized status).

    Counting before the join with the orders shrinks an order id that carries
    many attempts to one row per status, which removes its skew from the join.
    Attempts with a missing order id or status are left out.
    """
    return (payments.filter(F.col("order_id").isNotNull() & F.col("status").isNotNull())
            .groupBy("order_id", "status").agg(F.count(F.lit(1)).alias("attempts")))


def payment_status_breakdown(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Raw payment attempts per order date and status, whatever amount or currency.

    Each attempt pairs with every clean order row of its order id.
    """
    pairs = status_counts_per_order(payments).join(
        orders.select("order_id", "order_date"), "order_id", "inner")
    return pairs.groupBy("order_date", "status").agg(F.sum("attempts").alias("count"))


def payment_status_by_country(payments: DataFrame, enriched: DataFrame) -> DataFrame:
    """Raw payment attempts per customer country and status."""
    pairs = status_counts_per_order(payments).join(
        enriched.select("order_id", "country"), "order_id", "inner")
    return pairs.groupBy("country", "status").agg(F.sum("attempts").alias("count"))


def refund_exposure_by_country(payments: DataFrame, enriched: DataFrame) -> DataFrame:
    """Refunded payment attempts and their USD value per customer country.

    Revenue never subtracts refunds; this shows how much that leaves out. Refunds
    are summed per order before the join. One without a valid amount or a known
    currency counts as an attempt and adds no value.
    """
    refunds = payments.filter((F.col("status") == "REFUNDED") & F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.coalesce(F.sum(F.col("paid_amount") * F.col("rate")), F.lit(0)).alias("usd"))
    return refunds.join(enriched.select("order_id", "country"), "order_id").groupBy("country").agg(
        F.sum("attempts").alias("refunded_payments"), money(F.sum("usd")).alias("refunded_usd"))


def settlement_instalments(counted: DataFrame, order_id: str = "1000") -> DataFrame:
    """Counted payments on the marketplace settlement order per day of landing, with their USD sum."""
    return counted.filter(F.col("order_id") == order_id).groupBy(F.to_date("loaded_at").alias("payment_date")).agg(
        F.count(F.lit(1)).alias("payment_count"), money(F.sum("paid_usd")).alias("total_paid_usd"))


def payments_with_order_date(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Each raw payment attempt paired with the date of each clean row of its order."""
    return payments.filter(F.col("order_id").isNotNull()).join(
        orders.select("order_id", "order_date"), "order_id", "inner").select(
        "payment_id", "order_id", "status", "order_date")


def paid_orders(orders: DataFrame, paid: DataFrame) -> DataFrame:
    """Clean order rows whose order id has at least one counted payment."""
    return orders.join(paid.select("order_id"), "order_id", "left_semi")


def orphan_payments(paid: DataFrame, orders: DataFrame) -> DataFrame:
    """Per-order payment totals whose order id matches no clean order row."""
    return paid.join(orders.select("order_id"), "order_id", "left_anti").select(
        "order_id", "payment_rows", F.col("total_paid_usd").cast("double").alias("total_paid_usd"))


# ----------------------------------------------------------- customer behavior

def avg_ticket_exact(enriched: DataFrame) -> DataFrame:
    """Per (customer_id, order_date): sum and count of order revenue."""
    return enriched.groupBy("customer_id", "order_date").agg(*_revenue_aggs())


def avg_ticket_over_time(enriched: DataFrame) -> DataFrame:
    """Mean order revenue per customer and order date."""
    return avg_ticket_exact(enriched).select(
        "customer_id", "order_date", ratio_r2("_revenue", "total_orders").alias("avg_ticket_usd"))


def spend_band(total: Column | str) -> Column:
    """Spend band label of an exact customer total; null below the lowest band."""
    t = F.col(total) if isinstance(total, str) else total
    expr = None
    for label, low, high in SPEND_BANDS:
        cond = t > F.lit(low) if high is None else (t > F.lit(low)) & (t <= F.lit(high))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def customer_totals(enriched: DataFrame, with_country: bool = True) -> DataFrame:
    """Per customer: order rows and exact total revenue, and its country.

    In enriched orders every customer has exactly one country (its current
    clean record), so grouping by both keeps a plain hash aggregate. Without
    ``with_country`` the totals are per customer id alone.
    """
    keys = ["customer_id", "country"] if with_country else ["customer_id"]
    return enriched.groupBy(*keys).agg(*_revenue_aggs())


def customer_revenue_totals(enriched: DataFrame) -> DataFrame:
    """Per customer: country, order rows, rounded revenue and spend band."""
    return customer_totals(enriched).select(
        "customer_id", "country", "total_orders",
        money("_revenue").alias("total_revenue_usd"), spend_band("_revenue").alias("segment"))


def _band_rows(grouped_counts: DataFrame, keys: list[str]) -> DataFrame:
    """Turn one column per band into one row per band, in band order."""
    pairs = ", ".join(f"'{label}', `_band{i}`" for i, (label, _, _) in enumerate(SPEND_BANDS))
    stacked = grouped_counts.select(
        *keys, F.expr(f"stack({len(SPEND_BANDS)}, {pairs}) as (segment, customer_count)"))
    return stacked


def _band_counts(totals: DataFrame, keys: list[str]) -> DataFrame:
    band = spend_band("_revenue")
    counts = [F.count_if(band == label).alias(f"_band{i}") for i, (label, _, _) in enumerate(SPEND_BANDS)]
    grouped = totals.groupBy(*keys).agg(*counts) if keys else totals.agg(*counts)
    return _band_rows(grouped, keys)


def customer_spend_segments(enriched: DataFrame) -> DataFrame:
    """Customers per spend band; always one row for each of the four bands.

    A global aggregate yields one row even for empty input, and ``stack``
    turns its four band counts into four rows, so empty bands show 0.
    """
    return _band_counts(customer_totals(enriched, with_country=False), [])


def country_spend_segments(enriched: DataFrame) -> DataFrame:
    """Customers per country and spend band; four rows per country."""
    return _band_counts(customer_totals(enriched), ["country"])


def _repurchase_counts(enriched: DataFrame, keys: list[str]) -> DataFrame:
    per_customer = enriched.groupBy(*keys, "customer_id").agg(
        F.count_distinct("order_id").alias("distinct_orders"))
    aggs = [F.count(F.lit(1)).alias("total_customers"),
            F.count_if(F.col("distinct_orders") > 1).alias("recurring")]
    grouped = per_customer.groupBy(*keys).agg(*aggs) if keys else per_customer.agg(*aggs)
    return grouped.select(
        *keys, "total_customers",
        (F.col("total_customers") - F.col("recurring")).alias("one_time"), "recurring",
        _rate_columns("total_customers", "recurring").alias("repurchase_rate_pct"))


def repurchase_rate(enriched: DataFrame) -> DataFrame:
    """One row: customers, one-time and recurring customers and the repurchase rate."""
    return _repurchase_counts(enriched, [])


def country_repurchase_rate(enriched: DataFrame) -> DataFrame:
    """Repurchase measures per customer country."""
    return _repurchase_counts(enriched, ["country"])


def customer_order_span(enriched: DataFrame) -> DataFrame:
    """Per customer: first and last order date, ordering days and distinct orders."""
    spans = enriched.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("order_date").alias("order_days"),
        F.count_distinct("order_id").alias("distinct_orders"))
    return spans.withColumn("span_days", F.datediff("last_order_date", "first_order_date"))


def top_customers_by_revenue(enriched: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` customers with the most revenue in each country.

    The ``row_number() <= k`` filter lets Spark cut each partition to its
    top ``k`` per country before the shuffle, so even a country holding most
    customers sends only ``k`` rows per partition.
    """
    w = Window.partitionBy("country").orderBy(F.col("_revenue").desc(), F.col("customer_id").asc())
    ranked = customer_totals(enriched).withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("country", F.col("rank").cast("int").alias("rank"), "customer_id",
                         "total_orders", money("_revenue").alias("total_revenue_usd"))


# ------------------------------------------------------------ time and place

def revenue_by_weekday(enriched: DataFrame) -> DataFrame:
    """Order rows and revenue per weekday that occurs, Monday first."""
    grouped = enriched.groupBy(
        F.weekday("order_date").alias("_day"),
        F.date_format("order_date", "EEEE").alias("weekday")).agg(*_revenue_aggs())
    return grouped.orderBy("_day").select(
        "weekday", "total_orders", money("_revenue").alias("total_revenue_usd"))


def weekday_revenue_by_country(enriched: DataFrame) -> DataFrame:
    """Order rows and revenue per customer country and weekday."""
    return enriched.groupBy(
        "country", F.date_format("order_date", "EEEE").alias("weekday")).agg(*_revenue_aggs()).select(
        "country", "weekday", "total_orders", money("_revenue").alias("total_revenue_usd"))


def monthly_revenue_by_country(enriched: DataFrame) -> DataFrame:
    """Order rows and revenue per calendar month (yyyy-MM) and country."""
    return enriched.groupBy(
        F.date_format("order_date", "yyyy-MM").alias("month"), "country").agg(*_revenue_aggs()).select(
        "month", "country", "total_orders", money("_revenue").alias("total_revenue_usd"))


def _share(total: str, keys: list[str]) -> Column:
    """Share in percent of a rounded total among its group's rounded totals."""
    group_sum = F.sum(total).over(Window.partitionBy(*keys))
    return F.when(group_sum > 0, ratio_r2(F.col(total) * 100, group_sum)).otherwise(F.lit(0.0))


def revenue_by_original_currency(enriched: DataFrame) -> DataFrame:
    """Per order currency: rows, USD revenue, unconverted amount and revenue share.

    The share's window has no partition key, but it runs on one row per
    currency, after the aggregation.
    """
    grouped = enriched.groupBy("currency").agg(
        *_revenue_aggs(), F.sum("amount").alias("_amount")).withColumn("_rev_r2", r2("_revenue"))
    return grouped.select(
        "currency", "total_orders", F.col("_rev_r2").cast("double").alias("total_revenue_usd"),
        money("_amount").alias("total_amount_original"),
        _share("_rev_r2", []).alias("pct_of_total_revenue"))


def currency_mix_by_country(enriched: DataFrame) -> DataFrame:
    """Per country and order currency: rows, revenue and share of the country's revenue."""
    grouped = enriched.groupBy("country", "currency").agg(*_revenue_aggs()).withColumn(
        "_rev_r2", r2("_revenue"))
    return grouped.select(
        "country", "currency", "total_orders", F.col("_rev_r2").cast("double").alias("total_revenue_usd"),
        _share("_rev_r2", ["country"]).alias("pct_of_country_revenue"))


def revenue_rollup(enriched: DataFrame) -> DataFrame:
    """Revenue by (date, country), per date, per country and in total, in one result.

    The order rows are aggregated once per (date, country); the subtotals are
    then computed from that small result with exact decimal sums. The grand
    total is a global aggregate, so it exists even without any orders.
    """
    base = enriched.groupBy("order_date", "country").agg(*_revenue_aggs())
    subtotals = base.groupingSets(
        [["order_date", "country"], ["order_date"], ["country"]], "order_date", "country").agg(
        F.sum("total_orders").alias("total_orders"), F.sum("_revenue").alias("_revenue"))
    grand = base.agg(
        F.lit(None).cast("date").alias("order_date"), F.lit(None).cast("string").alias("country"),
        F.coalesce(F.sum("total_orders"), F.lit(0)).alias("total_orders"),
        F.coalesce(F.sum("_revenue"), F.lit(0)).alias("_revenue"))
    return subtotals.unionByName(grand).select(
        "order_date", "country", F.col("total_orders").cast("long").alias("total_orders"),
        money("_revenue").alias("total_revenue_usd"))


def order_lateness_profile(orders_loaded: DataFrame) -> DataFrame:
    """Clean order rows per lateness in days (UTC load date minus order date).

    The cumulative share runs over one row per lateness value, after the
    aggregation, so its unpartitioned window stays small.
    """
    load_day = F.date_from_unix_date(F.floor(F.unix_micros("loaded_at") / F.lit(86_400_000_000)).cast("int"))
    per_day = orders_loaded.groupBy(
        F.datediff(load_day, "order_date").alias("lateness_days")).agg(
        F.count(F.lit(1)).alias("order_rows"))
    running = F.sum("order_rows").over(
        Window.orderBy("lateness_days").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    total = F.sum("order_rows").over(Window.partitionBy())
    return per_day.select(
        F.col("lateness_days").cast("int").alias("lateness_days"), "order_rows",
        ratio_r2(running * 100, total).alias("cumulative_pct"))




def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(86_400_000_000)).cast("int"))


def daily_revenue_watermarked(orders_loaded: DataFrame, counted: DataFrame, lateness_days: int = 7) -> DataFrame:
    """Daily revenue that closes each order date ``lateness_days`` after it.

    An order row is on time when it landed (UTC date of ``loaded_at``) at
    most ``lateness_days`` after its order date; a payment line counts
    toward an on-time row when it landed by the same deadline. Late rows are
    counted, never added to a closed day's revenue, so a day's figures are
    final once its deadline passes. Payments are summed per (order id, load
    day) before they meet the orders, so an order with very many payments
    is one row per day in the join.
    """
    deadline = F.date_add("order_date", lateness_days)
    orders = orders_loaded.withColumn("on_time", utc_day("loaded_at") <= deadline)
    pays = counted.groupBy("order_id", utc_day("loaded_at").alias("pay_day")).agg(F.sum("paid_usd").alias("paid"))
    keys = orders.filter("on_time").select("order_id", "order_date").distinct()
    on_time_paid = keys.join(pays, "order_id").filter(F.col("pay_day") <= deadline).groupBy(
        "order_id", "order_date").agg(F.sum("paid").alias("on_time_paid"))
    rows = orders.join(on_time_paid, ["order_id", "order_date"], "left")
    revenue = F.when(F.col("on_time"), F.coalesce("on_time_paid", F.lit(0)))
    return rows.groupBy("order_date").agg(
        F.count_if("on_time").alias("on_time_orders"), F.count_if(~F.col("on_time")).alias("late_orders"),
        F.coalesce(F.sum(revenue), F.lit(0)).alias("_revenue")).select(
        "order_date", "on_time_orders", "late_orders", money("_revenue").alias("total_revenue_usd"))

# ------------------------------------------------------------ DuckDB check SQL
# DuckDB statements over the raw tables that state what each report returns;
# the tests compare the Spark jobs with them.


def _bands_case(total: str) -> str:
    whens = []
    for label, low, high in SPEND_BANDS:
        cond = f"{total} > {low}" if high is None else f"{total} > {low} AND {total} <= {high}"
        whens.append(f"WHEN {cond} THEN '{label}'")
    return "CASE " + " ".join(whens) + " END"


_BANDS_VALUES = ", ".join(f"('{label}', {i})" for i, (label, _, _) in enumerate(SPEND_BANDS))

_CUSTOMER_TOTALS = f""",
ct AS (SELECT customer_id, any_value(country) AS country, count(*) AS total_orders,
              sum(total_paid_usd) AS total FROM enriched GROUP BY customer_id),
cb AS (SELECT *, {_bands_case('total')} AS segment FROM ct),
bands(segment, ord) AS (VALUES {_BANDS_VALUES})"""

DAILY_REVENUE_BY_COUNTRY_SQL = _sql.with_clean_tables(f"""
SELECT order_date AS date, country, count(*) AS total_orders, {_sql.r2('sum(total_paid_usd)')} AS total_revenue_usd
FROM enriched GROUP BY order_date, country""")

CUSTOMER_METRICS_SQL = _sql.with_clean_tables(f"""
, g AS (SELECT customer_id, count(*) AS n, sum(total_paid_usd) AS s, max(total_paid_usd) AS m
        FROM enriched GROUP BY customer_id)
SELECT customer_id, n AS total_orders, {_sql.ratio_r2('s', 'n')} AS avg_order_revenue_usd,
       {_sql.r2('m')} AS max_order_revenue_usd FROM g""")

COUNTRY_METRICS_SQL = _sql.with_clean_tables(f"""
, g AS (SELECT country, count(*) AS n, sum(total_paid_usd) AS s FROM enriched GROUP BY country)
SELECT country, {_sql.ratio_r2('s', 'n')} AS avg_order_revenue_usd, {_sql.r2('s')} AS total_revenue_usd FROM g""")

_GAPS = f""",
gaps AS (SELECT order_id, customer_id, amount * coalesce({_sql.rate('currency')}, 0) AS amount_usd,
                total_paid_usd, amount * coalesce({_sql.rate('currency')}, 0) - total_paid_usd AS gap
         FROM enriched)"""

ORDER_PAYMENT_GAP_SQL = _sql.with_clean_tables(_GAPS + f"""
SELECT order_id, customer_id, CAST(amount_usd AS DOUBLE) AS amount_usd,
       CAST(total_paid_usd AS DOUBLE) AS total_paid_usd, {_sql.r2('gap')} AS gap_usd FROM gaps""")

TOP_UNDERPAID_ORDERS_SQL = _sql.with_clean_tables(_GAPS + f"""
SELECT order_id, customer_id, CAST(amount_usd AS DOUBLE) AS amount_usd,
       CAST(total_paid_usd AS DOUBLE) AS total_paid_usd, {_sql.r2('gap')} AS gap_usd
FROM gaps ORDER BY round_even(gap, 2) DESC, order_id ASC NULLS LAST LIMIT {TOP_K}""")

OVERPAID_ORDERS_SQL = _sql.with_clean_tables(_GAPS + f"""
SELECT order_id, customer_id, CAST(amount_usd AS DOUBLE) AS amount_usd,
       CAST(total_paid_usd AS DOUBLE) AS total_paid_usd, {_sql.r2('-gap')} AS overpaid_usd
FROM gaps WHERE gap < 0""")

CUSTOMER_PAYMENT_GAP_SUMMARY_SQL = _sql.with_clean_tables(_GAPS + f"""
SELECT customer_id, count(*) AS orders, count(*) FILTER (WHERE gap > 0) AS underpaid_orders,
       count(*) FILTER (WHERE gap < 0) AS overpaid_orders, {_sql.r2('sum(gap)')} AS total_gap_usd
FROM gaps GROUP BY customer_id""")

PAYMENT_RATE_SQL = _sql.with_clean_tables(f"""
, g AS (SELECT count(*) AS total_orders,
               count(*) FILTER (WHERE order_id IN (SELECT order_id FROM paid)) AS paid_orders
        FROM clean_orders)
SELECT total_orders, paid_orders, coalesce({_sql.ratio_r2('paid_orders * 100', 'total_orders')}, 0.0)
       AS payment_rate_pct FROM g""")

DAILY_PAYMENT_RATE_SQL = _sql.with_clean_tables(f"""
, g AS (SELECT order_date, count(*) AS total_orders,
               count(*) FILTER (WHERE order_id IN (SELECT order_id FROM paid)) AS paid_orders
        FROM clean_orders GROUP BY order_date)
SELECT order_date, total_orders, paid_orders,
       coalesce({_sql.ratio_r2('paid_orders * 100', 'total_orders')}, 0.0) AS payment_rate_pct FROM g""")

PAYMENT_STATUS_BREAKDOWN_SQL = _sql.with_clean_tables("""
SELECT o.order_date, p.status, count(*) AS count
FROM pay p JOIN clean_orders o ON p.order_id = o.order_id
WHERE p.status IS NOT NULL GROUP BY o.order_date, p.status""")

PAYMENT_STATUS_BY_COUNTRY_SQL = _sql.with_clean_tables("""
SELECT e.country, p.status, count(*) AS count
FROM pay p JOIN enriched e ON p.order_id = e.order_id
WHERE p.status IS NOT NULL GROUP BY e.country, p.status""")

PAYMENTS_WITH_ORDER_DATE_SQL = _sql.with_clean_tables("""
SELECT p.payment_id, p.order_id, p.status, o.order_date
FROM pay p JOIN clean_orders o ON p.order_id = o.order_id""")

PAID_ORDERS_SQL = _sql.with_clean_tables("""
SELECT order_id, customer_id, order_date, CAST(amount AS DOUBLE) AS amount, currency
FROM clean_orders WHERE order_id IN (SELECT order_id FROM paid)""")

ORPHAN_PAYMENTS_SQL = _sql.with_clean_tables("""
SELECT order_id, payment_rows, CAST(total_paid_usd AS DOUBLE) AS total_paid_usd FROM paid
WHERE order_id NOT IN (SELECT order_id FROM clean_orders WHERE order_id IS NOT NULL)""")

AVG_TICKET_OVER_TIME_SQL = _sql.with_clean_tables(f"""
, g AS (SELECT customer_id, order_date, count(*) AS n, sum(total_paid_usd) AS s
        FROM enriched GROUP BY customer_id, order_date)
SELECT customer_id, order_date, {_sql.ratio_r2('s', 'n')} AS avg_ticket_usd FROM g""")

CUSTOMER_SPEND_SEGMENTS_SQL = _sql.with_clean_tables(_CUSTOMER_TOTALS + """
SELECT bands.segment, count(cb.customer_id) AS customer_count
FROM bands LEFT JOIN cb ON cb.segment = bands.segment GROUP BY bands.segment, bands.ord ORDER BY bands.ord""")

COUNTRY_SPEND_SEGMENTS_SQL = _sql.with_clean_tables(_CUSTOMER_TOTALS + """,
grid AS (SELECT c.country, bands.segment FROM (SELECT DISTINCT country FROM enriched) c, bands)
SELECT grid.country, grid.segment, count(cb.customer_id) AS customer_count
FROM grid LEFT JOIN cb ON cb.segment = grid.segment AND cb.country = grid.country
GROUP BY grid.country, grid.segment""")

CUSTOMER_REVENUE_TOTALS_SQL = _sql.with_clean_tables(_CUSTOMER_TOTALS + f"""
SELECT customer_id, country, total_orders, {_sql.r2('total')} AS total_revenue_usd, segment FROM cb""")

_REPURCHASE = """,
pc AS (SELECT {keys} customer_id, count(DISTINCT order_id) AS d FROM enriched GROUP BY {keys} customer_id),
rc AS (SELECT {keys} count(*) AS total_customers, count(*) FILTER (WHERE d > 1) AS recurring FROM pc {group})"""

REPURCHASE_RATE_SQL = _sql.with_clean_tables(_REPURCHASE.format(keys="", group="") + f"""
SELECT total_customers, total_customers - recurring AS one_time, recurring,
       coalesce({_sql.ratio_r2('recurring * 100', 'total_customers')}, 0.0) AS repurchase_rate_pct FROM rc""")

COUNTRY_REPURCHASE_RATE_SQL = _sql.with_clean_tables(
    _REPURCHASE.format(keys="country,", group="GROUP BY country") + f"""
SELECT country, total_customers, total_customers - recurring AS one_time, recurring,
       coalesce({_sql.ratio_r2('recurring * 100', 'total_customers')}, 0.0) AS repurchase_rate_pct FROM rc""")

CUSTOMER_ORDER_SPAN_SQL = _sql.with_clean_tables("""
SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       count(DISTINCT order_date) AS order_days, count(DISTINCT order_id) AS distinct_orders,
       CAST(max(order_date) - min(order_date) AS INTEGER) AS span_days
FROM enriched GROUP BY customer_id""")

TOP_CUSTOMERS_BY_REVENUE_SQL = _sql.with_clean_tables(_CUSTOMER_TOTALS + f""",
ranked AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY total DESC, customer_id ASC) AS rank FROM ct)
SELECT country, CAST(rank AS INTEGER) AS rank, customer_id, total_orders, {_sql.r2('total')} AS total_revenue_usd
FROM ranked WHERE rank <= {TOP_K}""")

REVENUE_BY_WEEKDAY_SQL = _sql.with_clean_tables(f"""
SELECT strftime(order_date, '%A') AS weekday, count(*) AS total_orders,
       {_sql.r2('sum(total_paid_usd)')} AS total_revenue_usd
FROM enriched GROUP BY isodow(order_date), strftime(order_date, '%A') ORDER BY isodow(order_date)""")

WEEKDAY_REVENUE_BY_COUNTRY_SQL = _sql.with_clean_tables(f"""
SELECT country, strftime(order_date, '%A') AS weekday, count(*) AS total_orders,
       {_sql.r2('sum(total_paid_usd)')} AS total_revenue_usd
FROM enriched GROUP BY country, strftime(order_date, '%A')""")

MONTHLY_REVENUE_BY_COUNTRY_SQL = _sql.with_clean_tables(f"""
SELECT strftime(order_date, '%Y-%m') AS month, country, count(*) AS total_orders,
       {_sql.r2('sum(total_paid_usd)')} AS total_revenue_usd
FROM enriched GROUP BY strftime(order_date, '%Y-%m'), country""")

REVENUE_BY_ORIGINAL_CURRENCY_SQL = _sql.with_clean_tables(f"""
, g AS (SELECT currency, count(*) AS n, round_even(sum(total_paid_usd), 2) AS rev, sum(amount) AS amt
        FROM enriched GROUP BY currency),
w AS (SELECT *, sum(rev) OVER () AS tot FROM g)
SELECT currency, n AS total_orders, CAST(rev AS DOUBLE) AS total_revenue_usd,
       {_sql.r2('amt')} AS total_amount_original,
       CASE WHEN tot > 0 THEN {_sql.ratio_r2('rev * 100', 'tot')} ELSE 0.0 END AS pct_of_total_revenue FROM w""")

CURRENCY_MIX_BY_COUNTRY_SQL = _sql.with_clean_tables(f"""
, g AS (SELECT country, currency, count(*) AS n, round_even(sum(total_paid_usd), 2) AS rev
        FROM enriched GROUP BY country, currency),
w AS (SELECT *, sum(rev) OVER (PARTITION BY country) AS tot FROM g)
SELECT country, currency, n AS total_orders, CAST(rev AS DOUBLE) AS total_revenue_usd,
       CASE WHEN tot > 0 THEN {_sql.ratio_r2('rev * 100', 'tot')} ELSE 0.0 END AS pct_of_country_revenue FROM w""")

REVENUE_ROLLUP_SQL = _sql.with_clean_tables(f"""
SELECT order_date, country, count(*) AS total_orders, {_sql.r2('sum(total_paid_usd)')} AS total_revenue_usd
FROM enriched GROUP BY GROUPING SETS ((order_date, country), (order_date), (country))
UNION ALL
SELECT NULL, NULL, count(*), {_sql.r2('coalesce(sum(total_paid_usd), 0)')} FROM enriched""")

ORDER_LATENESS_PROFILE_SQL = _sql.with_clean_tables(f"""
, per AS (SELECT date_diff('day', order_date, CAST(timezone('UTC', loaded_at) AS DATE)) AS lateness_days,
                 count(*) AS order_rows FROM clean_orders GROUP BY 1),
cum AS (SELECT *, sum(order_rows) OVER (ORDER BY lateness_days) AS run, sum(order_rows) OVER () AS tot FROM per)
SELECT CAST(lateness_days AS INTEGER) AS lateness_days, order_rows,
       {_sql.ratio_r2('run * 100', 'tot')} AS cumulative_pct FROM cum""")


STREAMING_DAILY_REVENUE_WATERMARKED_SQL = _sql.with_clean_tables(f"""
, o AS (SELECT *, CAST(timezone('UTC', loaded_at) AS DATE) <= order_date + INTERVAL {LATENESS_DAYS} DAY AS on_time
        FROM clean_orders),
p AS (SELECT order_id, CAST(timezone('UTC', loaded_at) AS DATE) AS pay_day, paid_usd FROM counted),
r AS (SELECT o.src_file, o.src_line, o.order_id, o.order_date, o.on_time,
             (SELECT sum(p.paid_usd) FROM p WHERE p.order_id = o.order_id
                AND p.pay_day <= o.order_date + INTERVAL {LATENESS_DAYS} DAY) AS paid
      FROM o)
SELECT order_date, count(*) FILTER (WHERE on_time) AS on_time_orders, count(*) FILTER (WHERE NOT on_time) AS late_orders,
       {_sql.r2("coalesce(sum(CASE WHEN on_time THEN coalesce(paid, 0) END), 0)")} AS total_revenue_usd
FROM r GROUP BY order_date""")

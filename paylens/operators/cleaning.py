"""Cleaning of the raw landing tables into customers, orders and payments.

All functions are lazy ``DataFrame -> DataFrame`` transformations built from
built-in expressions, so the whole chain stays in generated JVM code. Money
columns are exact decimals here; reports turn them into doubles at the end.
"""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from paylens.config import LINE_AMOUNT_TYPE, PAID_STATUS, USD_RATES
from paylens.functions.dates import parse_date
from paylens.functions.money import rate_of, to_usd
from paylens.functions.numbers import parse_amount
from paylens.functions.text import clean_code, clean_text, normalize_code, strip_ws
from paylens.operators.joins import join_to_unique, most_frequent
from paylens.functions import duckdb_sql as _sql


def _present(col: str):
    """True when a cleaned text value is neither null nor empty."""
    return F.col(col).isNotNull() & (F.col(col) != "")


# ---------------------------------------------------------------- projections

def trim_text_columns(raw: DataFrame, columns: tuple[str, ...] = ("customer_id", "name", "country")) -> DataFrame:
    """Every raw row with outer Unicode whitespace stripped from ``columns``.

    Missing-value tokens stay text and null stays null; only whitespace moves.
    """
    return raw.select("src_file", "src_line", *[strip_ws(c).alias(c) for c in columns])


def normalize_codes(raw_payments: DataFrame) -> DataFrame:
    """Payment currency and status trimmed and upper-cased, one row per raw row."""
    return raw_payments.select(
        "src_file", "src_line",
        normalize_code("currency").alias("currency"),
        normalize_code("status").alias("status"),
    )


def normalize_order_dates(raw_orders: DataFrame) -> DataFrame:
    """Raw order rows whose date parses, with the raw text and the date."""
    parsed = raw_orders.select(
        "src_file", "src_line",
        F.col("order_date").alias("order_date_raw"),
        parse_date(clean_text("order_date")).alias("order_date"),
    )
    return parsed.filter(F.col("order_date").isNotNull())


def coerce_amounts(raw_orders: DataFrame) -> DataFrame:
    """Raw order rows whose amount is a plain number, with the raw text and value."""
    parsed = raw_orders.select(
        "src_file", "src_line",
        F.col("amount").alias("amount_raw"),
        parse_amount(clean_text("amount"), "double").alias("amount"),
    )
    return parsed.filter(F.col("amount").isNotNull())


def parsed_once(lines: DataFrame, *columns: str) -> DataFrame:
    """These columns of parsed lines, worked out before any later filter looks at them.

    A filter on parsed values is otherwise moved down to the scan, below a shuffle that
    spreads the lines, and parses every value once more. It stays above the
    one-element array that each line becomes here and is taken out of again.
    """
    return lines.select(F.inline(F.array(F.struct(*columns))))


# ------------------------------------------------------------------ customers

def customer_records(raw_customers: DataFrame, *keep: Column) -> DataFrame:
    """Cleaned customer lines with their load columns and validity flag.

    ``valid`` holds when the trimmed id and the upper-cased country are both
    present; only valid lines can become a customer's current record.
    ``keep`` adds further columns of the raw line.
    """
    return (
        raw_customers.select(
            "src_file", "src_line", "loaded_at", *keep,
            clean_text("customer_id").alias("customer_id"),
            clean_text("name").alias("name"),
            clean_code("country").alias("country"),
        )
        .withColumn("valid", _present("customer_id") & _present("country"))
    )


def latest_per_customer(records: DataFrame, *position: str) -> DataFrame:
    """The last line in file order per customer id, as (customer_id, name, country).

    ``position`` may name ``src_file`` and ``src_line`` to keep them as well.

    A maximum over the struct (src_file, src_line, name, country) picks the last
    line; repeated deliveries of a line are equal in every field, so ties are
    harmless. Being an aggregate, it is combined map-side before the shuffle,
    so a customer id with very many records does not load one task.
    """
    last = F.max(F.struct("src_file", "src_line", "name", "country")).alias("last")
    return records.groupBy("customer_id").agg(last).select(
        "customer_id", *[F.col(f"last.{c}").alias(c) for c in ("name", "country", *position)])


def customer_countries(raw_customers: DataFrame) -> DataFrame:
    """Id and country of each current clean customer, for joins: names are neither read nor shuffled."""
    last = F.max(F.struct("src_file", "src_line", "country")).alias("last")
    return customer_records(raw_customers).filter("valid").groupBy("customer_id").agg(last).select(
        "customer_id", F.col("last.country").alias("country"))


def clean_customers(raw_customers: DataFrame) -> DataFrame:
    """Current clean record per customer id.

    Lines without id or country are ignored before picking the latest one, so
    a newer record without country leaves the older valid record in force.
    """
    valid = customer_records(raw_customers).filter("valid")
    return latest_per_customer(valid)


def dedup_customers_keep_last(raw_customers: DataFrame) -> DataFrame:
    """Latest line per customer id in file order, whatever its country."""
    recs = customer_records(raw_customers).filter(_present("customer_id"))
    return latest_per_customer(recs)


# --------------------------------------------------------------------- orders

def parse_orders(raw_orders: DataFrame, rates: Mapping[str, Decimal] = USD_RATES) -> DataFrame:
    """Cleaned order lines next to their raw text, one row per raw row.

    Cleaned columns keep their names; the raw text is kept as ``raw_<name>``.
    ``rate`` is null for a currency without a rate. Text is cleaned in one
    projection and parsed in the next, so each value is cleaned once per row.
    """
    raw_cols = ("order_id", "customer_id", "order_date", "amount", "currency")
    text = raw_orders.select(
        "src_file", "src_line", "loaded_at",
        *[F.col(c).alias(f"raw_{c}") for c in raw_cols],
        *[clean_text(c).alias(c) for c in raw_cols])
    return text.select(
        "src_file", "src_line", "loaded_at", *[f"raw_{c}" for c in raw_cols],
        "order_id", "customer_id",
        parse_date("order_date").alias("order_date"),
        parse_amount("amount").alias("amount"),
        F.upper("currency").alias("currency"),
    ).withColumn("rate", rate_of("currency", rates))


def orders_with_country(raw_orders: DataFrame, customers: DataFrame,
                        rates: Mapping[str, Decimal] = USD_RATES) -> DataFrame:
    """Clean order rows with their customer's country.

    Row-level checks (date, amount, currency) run before the join so that only
    valid rows are shuffled; the inner join with the clean customers both
    checks that the customer is known and brings its country. Nothing is
    de-duplicated: repeated lines and re-sent order ids all stay.

    A few customers (wholesale accounts) can place a large share of all
    orders. The customers with the most order lines, found from the
    customer-id column alone, have their orders spread over several join
    tasks, so no single task receives all of one customer's orders.
    """
    valid = parse_orders(raw_orders, rates).filter(
        F.col("currency").isin(list(rates)) & F.col("amount").isNotNull() & F.col("order_date").isNotNull())
    hot = most_frequent(raw_orders.select(clean_text("customer_id").alias("customer_id")), "customer_id")
    joined = join_to_unique(valid, customers.select("customer_id", "country"), "customer_id", hot,
                            ["src_file", "src_line"])
    return joined.select(
        "order_id", "customer_id", "order_date", "amount", "currency", "country",
        "src_file", "src_line", "loaded_at")


ORDER_COLUMNS = ("order_id", "customer_id", "order_date", "amount", "currency")


def clean_orders(raw_orders: DataFrame, customers: DataFrame,
                 rates: Mapping[str, Decimal] = USD_RATES) -> DataFrame:
    """Valid orders: parsed date, numeric amount, known currency and customer."""
    return orders_with_country(raw_orders, customers, rates).select(*ORDER_COLUMNS)


# ------------------------------------------------------------------- payments

def parse_payments(raw_payments: DataFrame, rates: Mapping[str, Decimal] = USD_RATES) -> DataFrame:
    """Cleaned payment lines next to their raw text, one row per raw row."""
    raw_cols = ("payment_id", "order_id", "paid_amount", "currency", "status")
    text = raw_payments.select(
        "src_file", "src_line", "loaded_at",
        *[F.col(c).alias(f"raw_{c}") for c in raw_cols],
        *[clean_text(c).alias(c) for c in raw_cols])
    return text.select(
        "src_file", "src_line", "loaded_at", *[f"raw_{c}" for c in raw_cols],
        "payment_id", "order_id",
        parse_amount("paid_amount").alias("paid_amount"),
        F.upper("currency").alias("currency"),
        F.upper("status").alias("status"),
    ).withColumn("rate", rate_of("currency", rates))


def convert_payments_to_usd(raw_payments: DataFrame, rates: Mapping[str, Decimal] = USD_RATES) -> DataFrame:
    """Payment lines with a numeric amount and a known currency, in US dollars.

    The status is not checked here; ``paid_amount_usd`` is exact and unrounded.
    """
    return (
        parse_payments(raw_payments, rates)
        .withColumn("paid_amount", parse_amount(clean_text("raw_paid_amount"), LINE_AMOUNT_TYPE))
        .filter(F.col("currency").isin(list(rates)) & F.col("paid_amount").isNotNull())
        .select("src_file", "src_line", "payment_id", "currency", "paid_amount",
                (F.col("paid_amount") * F.col("rate")).alias("paid_amount_usd"))
    )


def counts_as_paid(rates: Mapping[str, Decimal] = USD_RATES, paid_status: str = PAID_STATUS) -> Column:
    """Whether a parsed payment line adds to revenue: paid, with a number, a rate and an order id."""
    return ((F.col("status") == paid_status) & F.col("currency").isin(list(rates))
            & F.col("order_id").isNotNull() & F.col("paid_amount").isNotNull())


def counted_payments(raw_payments: DataFrame, rates: Mapping[str, Decimal] = USD_RATES,
                     paid_status: str = PAID_STATUS) -> DataFrame:
    """Payment lines that add to revenue, with their USD value.

    A line counts when its status is the paid status, its amount is a number,
    its currency has a rate and its order id is present. Every such line
    counts, including repeated deliveries and zero or negative amounts.
    """
    return counted_lines(parse_payments(raw_payments, rates), rates, paid_status).select(
        "order_id", "payment_id", "src_file", "src_line", "loaded_at", "paid_usd")


def counted_lines(parsed: DataFrame, rates: Mapping[str, Decimal] = USD_RATES,
                  paid_status: str = PAID_STATUS) -> DataFrame:
    """Those of some parsed payment lines that add to revenue, with their USD value as ``paid_usd``."""
    return parsed.filter(counts_as_paid(rates, paid_status)).withColumn("paid_usd", to_usd("paid_amount", "currency", rates))


def paid_per_order(counted: DataFrame) -> DataFrame:
    """Exact USD total and number of counted payment lines per order id.

    Summing before any join keeps an order from being counted once per
    payment. The partial aggregate runs map-side, so an order id that carries
    a large share of all payments is combined before the shuffle. The total
    leaves one digit of the widest decimal free, so that its difference to an
    order's amount is exact too.
    """
    total_type = DecimalType(37, counted.schema["paid_usd"].dataType.scale)
    return counted.groupBy("order_id").agg(
        F.sum("paid_usd").cast(total_type).alias("total_paid_usd"),
        F.count(F.lit(1)).alias("payment_rows"),
    )


# ------------------------------------------------------------------ enriched

def enriched_orders(orders_country: DataFrame, paid: DataFrame) -> DataFrame:
    """One row per clean order row with country and total paid (0 when unpaid).

    ``is_paid`` tells an order with successful payments from one without, also if
    they add up to 0. A repeated order row carries the order's full total on every copy. The
    per-order totals are one row per order id, so the left join never
    multiplies order rows.
    """
    totals = paid.select("order_id", "total_paid_usd")
    joined = orders_country.join(totals, "order_id", "left")
    return joined.select(
        "order_id", "customer_id", "order_date", "amount", "currency", "country",
        F.coalesce("total_paid_usd", F.lit(0)).alias("total_paid_usd"),
        "src_file", "src_line", "loaded_at", F.col("total_paid_usd").isNotNull().alias("is_paid"),
    )


# ------------------------------------------------------------ DuckDB check SQL
# DuckDB statements over the raw tables that state what each cleaning query
# returns; the tests compare the Spark jobs with them.

TRIM_TEXT_COLUMNS_SQL = f"""
SELECT src_file, src_line, {_sql.strip('customer_id')} AS customer_id, {_sql.strip('name')} AS name,
       {_sql.strip('country')} AS country
FROM raw_customers"""

NORMALIZE_CODES_SQL = f"""
SELECT src_file, src_line, upper({_sql.strip('currency')}) AS currency, upper({_sql.strip('status')}) AS status
FROM raw_payments"""

NORMALIZE_ORDER_DATES_SQL = _sql.with_clean_tables("""
SELECT src_file, src_line, raw_order_date AS order_date_raw, order_date FROM ord WHERE order_date IS NOT NULL""")

COERCE_AMOUNTS_SQL = _sql.with_clean_tables("""
SELECT src_file, src_line, raw_amount AS amount_raw, CAST(amount AS DOUBLE) AS amount
FROM ord WHERE amount IS NOT NULL""")

CONVERT_PAYMENTS_TO_USD_SQL = _sql.with_clean_tables("""
SELECT src_file, src_line, payment_id, currency, CAST(paid_amount AS DOUBLE) AS paid_amount,
       CAST(paid_amount * rate AS DOUBLE) AS paid_amount_usd
FROM pay_rated WHERE paid_amount IS NOT NULL AND rate IS NOT NULL""")

CLEAN_CUSTOMERS_SQL = _sql.with_clean_tables("SELECT customer_id, name, country FROM clean_customers")

DEDUP_CUSTOMERS_KEEP_LAST_SQL = _sql.with_clean_tables("""
SELECT customer_id, name, country FROM cust WHERE customer_id IS NOT NULL AND customer_id <> ''
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY src_file DESC, src_line DESC) = 1""")

CLEAN_ORDERS_SQL = _sql.with_clean_tables("""
SELECT order_id, customer_id, order_date, CAST(amount AS DOUBLE) AS amount, currency FROM clean_orders""")

PAID_PER_ORDER_SQL = _sql.with_clean_tables("""
SELECT order_id, CAST(total_paid_usd AS DOUBLE) AS total_paid_usd FROM paid""")

ENRICHED_ORDERS_SQL = _sql.with_clean_tables("""
SELECT order_id, customer_id, order_date, CAST(amount AS DOUBLE) AS amount, currency, country,
       CAST(total_paid_usd AS DOUBLE) AS total_paid_usd
FROM enriched""")

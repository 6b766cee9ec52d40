"""DuckDB SQL fragments that state the cleaning rules as plain SQL.

They build the DuckDB statements the queries are tested against: the same rules
written once more, for a different engine, from the same constants (missing
tokens, whitespace, date forms, number pattern, rates). Each function takes a
SQL expression and returns a SQL expression.
"""

from __future__ import annotations

from paylens.config import MISSING_TOKENS, USD_RATES
from paylens.functions.numbers import PLAIN_NUMBER
from paylens.functions.text import WHITESPACE

_WS = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)
_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
_NUMBER = PLAIN_NUMBER.lstrip("^").rstrip("$")


def missing(expr: str) -> str:
    return f"(CASE WHEN {expr} IN ({_TOKENS}) THEN NULL ELSE {expr} END)"


def strip(expr: str) -> str:
    return f"trim({expr}, {_WS})"


def clean_text(expr: str) -> str:
    return strip(missing(expr))


def clean_code(expr: str) -> str:
    return f"upper({clean_text(expr)})"


def amount(expr: str) -> str:
    v = clean_text(expr)
    return f"(CASE WHEN regexp_full_match({v}, '{_NUMBER}') THEN try_cast({v} AS DECIMAL(24,6)) END)"


def order_date(expr: str) -> str:
    """First valid form of d-M-yyyy, d/M/yyyy, yyyy-M-d, yyyy/M/d, M/d/yyyy."""
    v = clean_text(expr)

    def form(shape: str, sep: str, y: int, m: int, d: int) -> str:
        parts = [f"split_part({v}, '{sep}', {i})" for i in (y, m, d)]
        iso = " || '-' || ".join(parts)
        return f"CASE WHEN regexp_full_match({v}, '{shape}') THEN try_cast({iso} AS DATE) END"

    dmy = "[0-9]{1,2}%s[0-9]{1,2}%s[0-9]{4}"
    ymd = "[0-9]{4}%s[0-9]{1,2}%s[0-9]{1,2}"
    forms = [
        form(dmy % ("-", "-"), "-", 3, 2, 1),
        form(dmy % ("/", "/"), "/", 3, 2, 1),
        form(ymd % ("-", "-"), "-", 1, 2, 3),
        form(ymd % ("/", "/"), "/", 1, 2, 3),
        form(dmy % ("/", "/"), "/", 3, 1, 2),
    ]
    return "COALESCE(" + ", ".join(forms) + ")"


def rate(code_expr: str) -> str:
    whens = " ".join(f"WHEN '{c}' THEN CAST({r} AS DECIMAL(2,1))" for c, r in USD_RATES.items())
    return f"(CASE {code_expr} {whens} END)"


def r2(expr: str) -> str:
    return f"CAST(round_even({expr}, 2) AS DOUBLE)"


def ratio_r2(num: str, den: str) -> str:
    """num / den rounded to 2 places, halves to even, by HUGEINT arithmetic."""
    a = f"CAST(CAST({num} AS DECIMAL(38,7)) * 1000000000 AS HUGEINT)"
    b = f"CAST(CAST({den} AS DECIMAL(38,7)) * 10000000 AS HUGEINT)"
    q = f"(abs({a}) // abs({b}))"
    r = f"(abs({a}) % abs({b}))"
    units = f"({q} + CASE WHEN 2 * {r} > abs({b}) OR (2 * {r} = abs({b}) AND {q} % 2 = 1) THEN 1 ELSE 0 END)"
    return (f"(CASE WHEN {b} = 0 THEN NULL WHEN ({a} < 0) <> ({b} < 0) "
            f"THEN -CAST({units} AS DOUBLE) / 100.0 ELSE CAST({units} AS DOUBLE) / 100.0 END)")


# The shared cleaning chain as CTEs: clean customers, clean orders with
# country, counted payments, per-order totals and enriched orders.
CLEAN_TABLES_CTE = f"""
cust AS (
  SELECT src_file, src_line, loaded_at, customer_id AS raw_customer_id, name AS raw_name, country AS raw_country,
         {clean_text('customer_id')} AS customer_id, {clean_text('name')} AS name, {clean_code('country')} AS country
  FROM raw_customers),
valid_cust AS (
  SELECT * FROM cust
  WHERE customer_id IS NOT NULL AND customer_id <> '' AND country IS NOT NULL AND country <> ''),
clean_customers AS (
  SELECT customer_id, name, country FROM valid_cust
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY src_file DESC, src_line DESC) = 1),
ord AS (
  SELECT src_file, src_line, loaded_at,
         order_id AS raw_order_id, customer_id AS raw_customer_id, order_date AS raw_order_date,
         amount AS raw_amount, currency AS raw_currency,
         {clean_text('order_id')} AS order_id, {clean_text('customer_id')} AS customer_id,
         {order_date('order_date')} AS order_date, {amount('amount')} AS amount,
         {clean_code('currency')} AS currency
  FROM raw_orders),
ord_rated AS (SELECT *, {rate('currency')} AS rate FROM ord),
clean_orders AS (
  SELECT o.order_id, o.customer_id, o.order_date, o.amount, o.currency, c.country,
         o.src_file, o.src_line, o.loaded_at
  FROM ord_rated o JOIN clean_customers c ON o.customer_id = c.customer_id
  WHERE o.order_date IS NOT NULL AND o.amount IS NOT NULL AND o.rate IS NOT NULL),
pay AS (
  SELECT src_file, src_line, loaded_at,
         payment_id AS raw_payment_id, order_id AS raw_order_id, paid_amount AS raw_paid_amount,
         currency AS raw_currency, status AS raw_status,
         {clean_text('payment_id')} AS payment_id, {clean_text('order_id')} AS order_id,
         {amount('paid_amount')} AS paid_amount, {clean_code('currency')} AS currency,
         {clean_code('status')} AS status
  FROM raw_payments),
pay_rated AS (SELECT *, {rate('currency')} AS rate FROM pay),
counted AS (
  SELECT order_id, payment_id, src_file, src_line, loaded_at, paid_amount * rate AS paid_usd
  FROM pay_rated
  WHERE status = 'PAID' AND paid_amount IS NOT NULL AND rate IS NOT NULL AND order_id IS NOT NULL),
paid AS (
  SELECT order_id, sum(paid_usd) AS total_paid_usd, count(*) AS payment_rows FROM counted GROUP BY order_id),
enriched AS (
  SELECT o.order_id, o.customer_id, o.order_date, o.amount, o.currency, o.country,
         coalesce(p.total_paid_usd, 0) AS total_paid_usd, o.src_file, o.src_line, o.loaded_at
  FROM clean_orders o LEFT JOIN paid p ON o.order_id = p.order_id)
"""


def with_clean_tables(select: str) -> str:
    """A full statement: the cleaning CTEs followed by ``select``."""
    return "WITH " + CLEAN_TABLES_CTE.strip() + "\n" + select.strip()

"""Business constants of the order and payment jobs.

Every value here is a default; the operators take them as parameters so that
a deployment can change rates, tokens or bands without touching the code.
"""

from __future__ import annotations

from decimal import Decimal

# Fixed conversion rates to US dollars. They double as the currency allow-list:
# a currency without a rate is invalid.
USD_RATES: dict[str, Decimal] = {
    "USD": Decimal("1.0"),
    "EUR": Decimal("1.1"),
    "GBP": Decimal("1.3"),
}

# Field values that mean "missing" when they are the whole raw value, compared
# before trimming and case-sensitively (the usual CSV reader null markers).
MISSING_TOKENS: tuple[str, ...] = (
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan",
    "None", "<NA>", "#N/A", "#N/A N/A", "#NA", "1.#IND", "1.#QNAN",
    "-1.#IND", "-1.#QNAN",
)

# The payment status that counts as a successful payment.
PAID_STATUS = "PAID"

# Spend bands over a customer's total USD revenue, closed on the right:
# (label, lower bound exclusive, upper bound inclusive); None means unbounded.
# The dash in the labels is U+2013.
SPEND_BANDS: tuple[tuple[str, Decimal, Decimal | None], ...] = (
    ("$0 (no revenue)", Decimal("-0.01"), Decimal("0")),
    ("$0.01–50", Decimal("0"), Decimal("50")),
    ("$50.01–200", Decimal("50"), Decimal("200")),
    ("$200+", Decimal("200"), None),
)

# Rows of the daily series averaged by the moving average (the current row and
# the six before it).
MOVING_AVERAGE_ROWS = 7

# Number of orders in the underpaid-orders report and customers per country in
# the top-customers report.
TOP_K = 10

# Days an order date stays open for late order and payment lines.
LATENESS_DAYS = 7

# Origin of the day axis of the spend-trend slope.
TREND_ORIGIN = "2023-01-01"

# Exact type of amounts that are summed. A larger amount is an error, not a
# missing value.
AMOUNT_TYPE = "decimal(31,10)"

# Exact type of amounts that a result shows one by one, with room for a rate.
LINE_AMOUNT_TYPE = "decimal(35,14)"

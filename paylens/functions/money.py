"""Exact money arithmetic: rate lookup, conversion and half-to-even rounding.

Amounts are decimals from parsing to the last aggregate; a report turns a value
into a double only when it is final. Ratios (means and percentages) are
rounded by exact integer arithmetic, so no intermediate rounding step can move
a result across a half-cent tie.
"""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from paylens.config import USD_RATES

# Decimal type that ratio inputs are brought to before scaling to integers:
# twenty integer digits and seven fraction digits, the scale of USD values.
_RATIO_INPUT = "decimal(27,7)"
_RATIO_SCALE = 7


def rate_type(rates: Mapping[str, Decimal]) -> str:
    """The smallest decimal type that holds every rate with all its digits."""
    parts = [rate.as_tuple() for rate in rates.values()]
    scale = max((max(-part.exponent, 0) for part in parts), default=0)
    whole = max((max(len(part.digits) + part.exponent, 1) for part in parts), default=1)
    return f"decimal({whole + scale},{scale})"


def rate_of(currency: Column | str, rates: Mapping[str, Decimal] = USD_RATES) -> Column:
    """Rate to US dollars of a normalized currency code; null when it has none."""
    kind = rate_type(rates)
    if isinstance(currency, str):
        whens = " ".join(f"WHEN '{code}' THEN CAST({rate} AS {kind})" for code, rate in rates.items())
        return F.expr(f"CASE `{currency}` {whens} END")
    c = currency
    expr = None
    for code, rate in rates.items():
        value = F.lit(rate).cast(kind)
        expr = F.when(c == code, value) if expr is None else expr.when(c == code, value)
    return expr.otherwise(F.lit(None).cast(kind))


def to_usd(amount: Column | str, currency: Column | str,
           rates: Mapping[str, Decimal] = USD_RATES) -> Column:
    """Amount times the rate of its currency, exact and unrounded."""
    a = F.col(amount) if isinstance(amount, str) else amount
    return a * rate_of(currency, rates)


def r2(col: Column | str) -> Column:
    """Round an exact decimal to two places, halves to even (0.165 -> 0.16)."""
    return F.bround(F.col(col) if isinstance(col, str) else col, 2)


def money(col: Column | str) -> Column:
    """Final form of a rounded amount in a report: a double."""
    return r2(col).cast("double")


def ratio_r2(num: Column | str, den: Column | str, digits: int = 2) -> Column:
    """``num / den`` rounded to ``digits`` places, halves to even, as a double.

    Both sides are exact decimals or integers with at most seven fraction
    digits. They are scaled to integers A and B, and the rounded result is the
    integer quotient of |A| by |B| plus one when the remainder is more than
    half of |B|, or exactly half with an odd quotient. Null when ``den`` is 0.
    """
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    a = (n.cast(_RATIO_INPUT) * F.lit(10 ** (_RATIO_SCALE + digits))).cast("decimal(38,0)")
    b = (d.cast(_RATIO_INPUT) * F.lit(10 ** _RATIO_SCALE)).cast("decimal(38,0)")
    abs_a, abs_b = F.abs(a), F.abs(b)
    rem = abs_a % abs_b
    q = ((abs_a - rem) / abs_b).cast("decimal(38,0)")
    bump = F.when((rem * 2 > abs_b) | ((rem * 2 == abs_b) & (q % 2 == 1)), 1).otherwise(0)
    units = q + bump
    signed = F.when((a < 0) != (b < 0), -units).otherwise(units)
    return F.when(b != 0, signed.cast("double") / F.lit(10.0 ** digits))

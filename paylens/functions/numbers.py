"""Strict parsing of text amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paylens.config import AMOUNT_TYPE

# A plain number: optional sign, digits with at most one decimal point and an
# optional exponent. Thousands separators, currency symbols, words, NaN and
# infinity do not match.
PLAIN_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def parse_amount(col: Column | str, amount_type: str = AMOUNT_TYPE) -> Column:
    """Value of a trimmed plain-number text, else null.

    The value becomes a decimal by default, so that sums and rounding later on
    are exact. A number too large for the type raises an error (in ANSI mode,
    Spark's default): it is a valid amount, so dropping it would be wrong.
    """
    if isinstance(col, str):
        return F.expr(f"CASE WHEN `{col}` RLIKE '{PLAIN_NUMBER}' THEN CAST(`{col}` AS {amount_type}) END")
    return F.when(col.rlike(PLAIN_NUMBER), col.cast(amount_type))

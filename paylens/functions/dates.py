"""Parsing of mixed-format calendar dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted order-date forms, the first valid one wins: d-M-yyyy, d/M/yyyy,
# yyyy-M-d, yyyy/M/d, M/d/yyyy. Day and month take one or two digits, the
# year exactly four; the two separators of a value must be the same.
YEAR_FIRST = r"([0-9]{4})([-/])([0-9]{1,2})\2([0-9]{1,2})"
DAY_FIRST = r"([0-9]{1,2})([-/])([0-9]{1,2})\6([0-9]{4})"
DATE_SHAPE = rf"^(?:{YEAR_FIRST}|{DAY_FIRST})$"
# Rewrites a value of either shape as year-month-day: the groups of the shape
# that did not match are empty, so "$1$8" is the year of whichever matched.
AS_YMD = "$1$8-$3$7-$4$5"
# The month-first fallback, for slash dates whose day-first reading is not a
# real date (01/15/2023).
MONTH_FIRST = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
MONTH_FIRST_AS_YMD = "$3-$1-$2"


def parse_date(col: Column | str) -> Column:
    """Parse a trimmed text date; null when no form gives a real calendar date.

    One regular expression checks the whole value against the accepted
    shapes, so partial matches, times of day and two- or five-digit years
    fail. The value is rewritten as year-month-day, reading a day-first date
    as day/month, and parsed with the strict ``try_to_date``, which rejects
    dates such as 31/02/2024 instead of rolling them over. Only a slash date
    that is not a real date as day/month is read month-first, so 03/04/2023
    is the 3rd of April and 01/15/2023 the 15th of January. Year 0000 does
    not exist and is rejected.
    """
    if isinstance(col, str):
        return F.expr(parse_date_sql(col))
    c = col
    primary = F.try_to_date(F.regexp_replace(c, DATE_SHAPE, AS_YMD), "yyyy-M-d")
    fallback = F.when(c.rlike(MONTH_FIRST),
                      F.try_to_date(F.regexp_replace(c, MONTH_FIRST, MONTH_FIRST_AS_YMD), "yyyy-M-d"))
    return F.when(c.rlike(DATE_SHAPE) & ~c.contains("0000"), F.coalesce(primary, fallback))


def parse_date_sql(name: str) -> str:
    """Spark SQL text of ``parse_date`` for the column ``name``."""
    ref = f"`{name}`"
    primary = f"try_to_date(regexp_replace({ref}, '{_esc(DATE_SHAPE)}', '{AS_YMD}'), 'yyyy-M-d')"
    fallback = (f"CASE WHEN {ref} RLIKE '{_esc(MONTH_FIRST)}' THEN try_to_date(regexp_replace({ref}, "
                f"'{_esc(MONTH_FIRST)}', '{MONTH_FIRST_AS_YMD}'), 'yyyy-M-d') END")
    return (f"CASE WHEN {ref} RLIKE '{_esc(DATE_SHAPE)}' AND NOT contains({ref}, '0000') "
            f"THEN coalesce({primary}, {fallback}) END")


def _esc(pattern: str) -> str:
    """A regular expression inside a Spark SQL string literal (backslashes doubled)."""
    return pattern.replace("\\", "\\\\")

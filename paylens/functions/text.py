"""Text cleaning expressions: missing-value tokens, Unicode trimming, codes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from paylens.config import MISSING_TOKENS

# Every character that Unicode (and Python's str.isspace) treats as whitespace:
# tab, line feed, vertical tab, form feed, carriage return, the four
# information separators U+001C-U+001F, space, next line U+0085, no-break
# space U+00A0, ogham space U+1680, the spaces U+2000-U+200A, line and
# paragraph separators U+2028 and U+2029, narrow no-break space U+202F,
# medium mathematical space U+205F and ideographic space U+3000.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; null stays null.

    Spark's plain ``trim`` strips only the space character, so the set of
    characters is given explicitly. ``btrim`` with a character set runs in
    generated code and avoids a regular expression per value.
    """
    return F.btrim(_col(col), F.lit(WHITESPACE))


def null_if_missing(col: Column | str, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """Map a value that is exactly one of ``tokens`` (before trimming) to null."""
    c = _col(col)
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def clean_text(col: Column | str, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """Missing tokens become null, then outer whitespace is stripped.

    For a column given by name the expression is built from SQL text in one
    call, which keeps plan construction cheap when many columns are cleaned.
    """
    if isinstance(col, str):
        return F.expr(clean_text_sql(col, tokens))
    return strip_ws(null_if_missing(col, tokens))


def _sql_string(text: str) -> str:
    """A Spark SQL string literal of ``text``, every non-ASCII or control character escaped."""
    out = []
    for ch in text:
        if ch == "'" or ch == "\\" or ord(ch) < 0x20 or ord(ch) > 0x7e:
            out.append(f"\\u{ord(ch):04x}")
        else:
            out.append(ch)
    return "'" + "".join(out) + "'"


def clean_text_sql(name: str, tokens: Iterable[str] = MISSING_TOKENS) -> str:
    """Spark SQL text of ``clean_text`` for the column ``name``."""
    ref = f"`{name}`"
    token_list = ", ".join(_sql_string(t) for t in tokens)
    return f"btrim(CASE WHEN {ref} IN ({token_list}) THEN NULL ELSE {ref} END, {_sql_string(WHITESPACE)})"


def clean_code(col: Column | str, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """A cleaned text value, upper-cased: ``' eur '`` becomes ``EUR``."""
    return F.upper(clean_text(col, tokens))


def normalize_code(col: Column | str) -> Column:
    """Trim and upper-case a code, keeping missing tokens as text."""
    return F.upper(strip_ws(col))


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col

"""Keyed pseudonyms: tokens that stand for ids and that nobody can work out without the secret."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.functions.text import clean_text
from paylens.sources.tables import CUSTOMER_COLUMNS, LOAD_COLUMNS, ORDER_COLUMNS, PAYMENT_COLUMNS, RawTables

# The block size of SHA-256, and the two bytes that HMAC mixes into the key.
_BLOCK = 64
_INNER, _OUTER = 0x36, 0x5C


def keyed_token(value: Column, secret: bytes) -> Column:
    """The HMAC-SHA256 of a text in lower-case hex; null for null and empty text.

    Without the secret a token cannot be found by trying all values, as it could with a plain hash.
    """
    key = (hashlib.sha256(secret).digest() if len(secret) > _BLOCK else secret).ljust(_BLOCK, b"\0")
    inner, outer = (F.lit(bytearray(byte ^ pad for byte in key)) for pad in (_INNER, _OUTER))
    digest = F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))
    return F.when(value != "", F.sha2(F.concat(outer, digest), 256))


def without_identities(raw: RawTables, secret: bytes) -> RawTables:
    """The landing tables row for row, with ``customer_token`` in place of ``customer_id`` and without names.

    Ids that are equal once cleaned get the same token in both tables. All other
    values stay as delivered. Columns that the landing tables do not define are
    left out, since they may identify somebody too.
    """
    token = keyed_token(clean_text("customer_id"), secret).alias("customer_token")

    def copied(table: DataFrame, columns: tuple[str, ...]) -> DataFrame:
        return table.select(*(token if name == "customer_id" else F.col(name) for name in columns + LOAD_COLUMNS if name != "name"))

    return RawTables(copied(raw.customers, CUSTOMER_COLUMNS), copied(raw.orders, ORDER_COLUMNS), copied(raw.payments, PAYMENT_COLUMNS))

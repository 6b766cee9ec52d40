"""Copies of the landing tables for people who may not see who the customers are."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from paylens.operators.pseudonyms import without_identities
from paylens.session import work_dir
from paylens.sources.tables import RAW_CUSTOMERS, RAW_ORDERS, RAW_PAYMENTS, RawTables, read_table, table_path


def write_pseudonymised(spark: SparkSession, source_dir: str, target_dir: str, secret: bytes) -> None:
    """Write the three landing tables to ``target_dir`` with tokens for customer ids and without names.

    Every report comes out of the copy as out of the original, with tokens for
    ids. The same secret gives the same tokens again. Each table is one pass
    without a shuffle. The secret is in none of the tables, but in the query's
    plan: keep event logs of the run from those who get the copy.
    """
    if not secret:
        raise ValueError("an empty secret protects nobody")
    copy = without_identities(RawTables.read(spark, source_dir), secret)
    for name, table in ((RAW_CUSTOMERS, copy.customers), (RAW_ORDERS, copy.orders), (RAW_PAYMENTS, copy.payments)):
        table.write.parquet(table_path(target_dir, name))


def pseudonymised_copy(spark: SparkSession, source_dir: str, secret: bytes | None = None) -> DataFrame:
    """Write the copy to a new folder under ``spark.checkpoint.dir`` and return its orders.

    Without a secret the run draws one and forgets it, so that its tokens match no other copy's.
    """
    target = work_dir(spark, "pseudonymised")
    write_pseudonymised(spark, source_dir, target, secret or secrets.token_bytes(32))
    return read_table(spark, target, RAW_ORDERS)

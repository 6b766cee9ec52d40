"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def most_frequent(keys: DataFrame, key: str, top: int = 64) -> DataFrame:
    """The ``top`` most frequent values of ``key``: at most ``top`` rows.

    Every value that has more than one in ``top`` of all rows is among them.

    Counting is a partial aggregate (combined map-side), and the top values
    are picked per partition before they are merged, so this stays cheap even
    when one value holds a third of all rows.
    """
    counts = keys.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return counts.orderBy(F.col("_n").desc(), F.col(key)).limit(top).select(key)


def join_to_unique(left: DataFrame, right: DataFrame, key: str, hot: DataFrame,
                   spread_by: Sequence[str], salts: int = 16, how: str = "inner") -> DataFrame:
    """Join ``left`` to ``right``, which has at most one row per ``key``, splitting hot keys.

    Rows of ``left`` whose key is in ``hot`` are spread over ``salts`` join
    partitions by a hash of ``spread_by`` (deterministic, so a retried task
    sends a row to the same place); the single ``right`` row of each hot key
    is copied once per salt. Rows without a key match nothing and are spread
    over all partitions. Other keys join as usual with salt 0. ``hot``
    has a fixed maximum size (see ``most_frequent``), which is what makes
    broadcasting it safe. The result has exactly the rows of the plain join.
    """
    marker = F.broadcast(hot.select(key, F.lit(True).alias("_hot")))
    salted_left = left.join(marker, key, "left").withColumn(
        "_salt", F.when(F.col("_hot"), F.pmod(F.xxhash64(*spread_by), F.lit(salts)))
        .when(F.col(key).isNull(), F.xxhash64(*spread_by)).otherwise(F.lit(0))
    ).drop("_hot")
    copies = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    salted_right = right.join(marker, key, "left").withColumn("_salt", F.explode(copies)).drop("_hot")
    return salted_left.join(salted_right, [key, "_salt"], how).drop("_salt")

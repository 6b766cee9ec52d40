"""Places and running totals of rows within a key, also for a key that holds a large share of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.llm.staging import staged


def in_order(spark: SparkSession, rows: DataFrame, key: str, order: list[Column], keep: list[Column]) -> DataFrame:
    """``key`` and ``keep`` of every row, written in the order of ``key`` and ``order``.

    The columns ``part`` and ``row`` say where a row lies: the sort deals a key with
    many rows over several parts, each of a bounded size.
    """
    ordered = rows.orderBy(key, *order).select(key, *keep, F.monotonically_increasing_id().alias("row"))
    return staged(spark, ordered, "ordered").withColumn("part", F.shiftright("row", 33))


def running_totals(ordered: DataFrame, key: str, amounts: dict[str, Column]) -> DataFrame:
    """The rows of ``in_order`` with the total of each amount from the key's first row up to this one.

    Within a part the total runs over its rows. What the key has in earlier parts is
    added: at most one key runs on from one part into the next, so there are fewer such
    totals than parts and every task can have them all.
    """
    rows = ordered.withColumns({f"_{name}": amount for name, amount in amounts.items()})
    earlier = Window.partitionBy(key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy(key, "part").agg(*[F.sum(f"_{name}").alias(f"_{name}") for name in amounts]).select(
        key, "part", *[F.sum(f"_{name}").over(earlier).alias(f"{name}_before") for name in amounts],
        F.count("part").over(earlier).alias("parts_before")).where("parts_before > 0").drop("parts_before")
    within = Window.partitionBy(key, "part").orderBy("row").rowsBetween(Window.unboundedPreceding, 0)
    totals = {name: F.sum(f"_{name}").over(within) + F.coalesce(f"{name}_before", F.lit(0)) for name in amounts}
    return rows.join(F.broadcast(carried), [key, "part"], "left").withColumns(totals).drop(
        *[f"_{name}" for name in amounts], *[f"{name}_before" for name in amounts])

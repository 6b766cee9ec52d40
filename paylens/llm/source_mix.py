"""Mixing sources to target weights: documents of a source are repeated or left out until it has its share of all words.

Everything here is built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.staging import staged
from paylens.operators.joins import join_to_unique

WORD = r"[^\x20\x09-\x0D]+"


def n_words(text: Column | str) -> Column:
    """The number of words of a text; 0 if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _key(source: str) -> Column:
    """A source's name as a join key: null is a source of its own."""
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))


def source_targets(spark: SparkSession, sized: DataFrame, weights: DataFrame, most: float) -> DataFrame:
    """``key``, ``rows``, ``source_size`` and ``target`` of every source.

    All sizes together are shared out by weight. No target is above ``most`` times its
    source's size; what a source cannot take is shared among the others by weight again,
    until none is above. A source without a weight gets nothing. ``most`` is at least 1.
    """
    sources = staged(spark, sized.groupBy(_key("source").alias("key")).agg(
        F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows")).join(
        weights.groupBy(_key("source").alias("key")).agg(F.max("weight").cast("double").alias("weight")), "key", "left").withColumn(
        "weight", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0))), "source-sizes")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, None
    while True:
        is_full = F.col("weight") * level > F.col("source_size") * most
        row = sources.agg(F.count_if(is_full), F.sum(F.when(is_full, F.col("source_size") * most)),
                          F.sum(F.when(~is_full, F.col("weight")))).first()
        if row[0] == full or not row[2]:
            break
        full, level = row[0], (total - (row[1] or 0)) / row[2]
    return sources.select("key", "rows", "source_size", F.least(F.col("weight") * level, F.col("source_size") * most).alias("target"))


def with_copies(spark: SparkSession, sized: DataFrame, weights: DataFrame, most: float = 3.0, seed: int = 17) -> DataFrame:
    """Every row of ``sized`` with ``source_size``, ``target`` and ``copies``: how often the mix takes it.

    ``sized`` has ``doc_id``, ``source`` and ``size``, and ``weights`` has ``source`` and
    ``weight``. A source's rate is its target over its size. Each document is taken
    floor(rate) times, and once more with the rate's fraction as the chance, drawn from a
    hash of its id and ``seed``; so another run takes the same documents, and a row that is
    there twice is treated alike. A source without a word is not taken. A source may hold
    most documents: they stay spread over all tasks.
    """
    targets = source_targets(spark, sized, weights, most)
    largest = targets.orderBy(F.desc("rows"), "key").limit(64).select("key")
    rate = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / float(1 << 53)
    return join_to_unique(sized.withColumn("key", _key("source")), targets.drop("rows"), "key", largest, ["doc_id"]).withColumn(
        "copies", (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int")).drop("key")


def mixed(spark: SparkSession, documents: DataFrame, weights: DataFrame, most: float = 3.0, seed: int = 17) -> DataFrame:
    """The mix itself: whole documents with all their columns, each as often as ``with_copies`` says."""
    sized = documents.select("doc_id", "source", n_words("text").alias("size"), F.struct("*").alias("document"))
    return with_copies(spark, sized, weights, most, seed).withColumn(
        "copy", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("document.*")

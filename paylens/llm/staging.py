"""Intermediate tables in the shared folder of the session, and the folds that keep documents out of training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.session import work_dir


_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def short_batches(spark: SparkSession) -> SparkSession:
    """The session, set to hand texts to Python in batches of at most 8 MB.

    A worker keeps a few copies of its batch, and an executor has a worker for each core.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(8 << 20))
    return spark


def staged(spark: SparkSession, frame: DataFrame, name: str, drop_shuffles: bool = False) -> DataFrame:
    """Write a table under ``spark.checkpoint.dir`` and read it again.

    Later steps start from the written rows: they do not repeat the work, and
    they survive the loss of the executors that did it. With ``drop_shuffles`` the
    shuffle files of the work are deleted once the table is written.
    """
    path = work_dir(short_batches(spark), name)
    before = spark.conf.get(_SHUFFLE_CLEANUP, "false")
    spark.conf.set(_SHUFFLE_CLEANUP, str(drop_shuffles or before == "true").lower())
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, before)
    return spark.read.schema(frame.schema).parquet(path)


def id_checksum(doc_id: str = "doc_id") -> Column:
    """The CRC-32 of a document id written as text, by which documents are put into folds."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary"))


def labelled_sample(documents: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of at most ``rows`` labelled documents, copies of a text once.

    ``labels`` has ``doc_id`` and ``label``; only 0 and 1 count. The rows are those
    with the smallest hash of the id, so the choice is the same in every run, and
    few enough to be sent to every task: the texts themselves are not shuffled.
    """
    chosen = labels.where(F.col("label").isin(0, 1)).select("doc_id", "label").orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(rows)
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy(
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest")).agg(
        F.min_by(F.struct("doc_id", "text", "label"), "doc_id").alias("row")).select("row.*")

"""Reading raw CSV drops into a text-only landing table."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def _fields_needed(spark: SparkSession, root: str, pattern: str, most_columns: int) -> int:
    """Fields that the widest header under ``root`` may have, ``most_columns`` + 1 at most.

    A parser that expects many more fields than a line has is slow, so the headers are looked at first. Each
    header's first line is found as plain text, and its commas counted, quoted ones too. A header that
    goes on in the next line, within quotes, may have any number. A line's place and its number of fields are
    one number, whose minimum is found without sorting the lines.
    """
    text = (spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", pattern).text(root)
            .select("value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"),
                    F.monotonically_increasing_id().alias("id")).where("value <> ''"))
    commas = F.length("value") - F.length(F.replace("value", F.lit(",")))
    goes_on = (F.length("value") - F.length(F.replace("value", F.lit('"')))) % 2 == 1
    fields = F.when(goes_on, most_columns + 1).otherwise(F.least(commas + 1, F.lit(most_columns + 1)))
    numbers = most_columns + 2
    blocks = text.groupBy("path", "start").agg(F.min(F.col("id") * numbers + fields).alias("first"))
    firsts = blocks.groupBy("path").agg(F.min(F.struct("start", "first")).alias("first"))
    return firsts.agg(F.max(F.col("first.first") % numbers)).first()[0] or 1


def read_landing_csv(spark: SparkSession, root: str, columns: Sequence[str],
                     pattern: str = "*.csv", most_columns: int = 100,
                     file_name: Callable[[Column], Column] = lambda path: path) -> DataFrame:
    """Every data line of the CSV files under ``root``, as text, with file, line and landing time.

    Each file's own header says which field is which, so files may order their
    columns differently, have others as well or lack some, which are then null. A
    header with more than ``most_columns`` fields is an error. Values stay text and untrimmed; quotes are
    removed (a doubled quote is a quote), an empty field is null.

    ``src_file`` is the file's path below ``root``, or what ``file_name`` makes of it; ``src_line`` numbers the
    data lines of a file from 1; ``loaded_at`` is when the file was last written.
    Each file is read whole by one task (``multiLine``, which also keeps quoted
    line breaks inside a field), so ids from ``monotonically_increasing_id`` run
    consecutively within a file, from its header on. The first id, the file's name and the places of the columns come
    from an aggregate with one row per file, which is what every task gets: the lines stay where they are read.
    """
    fields = [f"field_{i}" for i in range(_fields_needed(spark, root, pattern, most_columns))]
    lines = (
        spark.read.schema(StructType([StructField(c, StringType()) for c in fields]))
        .option("header", False).option("multiLine", True).option("quote", '"').option("escape", '"')
        .option("recursiveFileLookup", True).option("pathGlobFilter", pattern)
        .csv(root)
        .select(F.array(*fields).alias("fields"), F.col("_metadata.file_path").alias("path"),
                F.col("_metadata.file_modification_time").alias("loaded_at"), F.monotonically_increasing_id().alias("id"))
    )
    heads = lines.groupBy("path").agg(F.min(F.struct("id", "fields")).alias("head")).select(
        "path", F.col("head.id").alias("first"), F.when(
            F.get("head.fields", F.lit(most_columns)).isNull(), F.transform("head.fields", lambda name: F.trim(name))).otherwise(
            F.raise_error(F.concat(F.lit(f"more than {most_columns} columns in "), "path"))).alias("header"))
    below_root = re.escape(root.rstrip("/").split("://")[-1]) + "/(.+)$"
    # File paths come URL-encoded, with plus signs as they are.
    path = F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B")))
    places = [(F.array_position("header", c).cast("int") - 1).alias(f"place_{i}") for i, c in enumerate(columns)]
    files = heads.select("path", "first", file_name(F.regexp_extract(path, below_root, 1)).alias("src_file"), *places)
    return lines.join(F.broadcast(files), "path").where("id > first").select(
        "src_file", (F.col("id") - F.col("first")).alias("src_line"), "loaded_at",
        *[F.get("fields", f"place_{i}").alias(c) for i, c in enumerate(columns)])

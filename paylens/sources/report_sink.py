"""Writing reports as CSV folders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, FloatType, NumericType, StructField


def plain_number_text(col: Column | str) -> Column:
    """A double as plain decimal text (``10000000.5``, never ``1.00000005E7``).

    Money in the reports has at most seven fraction digits, so a decimal with
    nine recovers it exactly; trailing zeros are then dropped. Infinite and
    NaN values keep their names, as decimals cannot hold them.
    """
    c = F.col(col) if isinstance(col, str) else col
    text = c.cast("decimal(38,9)").cast("string")
    text = F.regexp_replace(F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    special = F.isnan(c) | (c == float("inf")) | (c == float("-inf"))
    return F.when(special, c.cast("string")).otherwise(text)


def as_report_text(df: DataFrame) -> DataFrame:
    """Every column as the text to write: dates yyyy-MM-dd, money plain."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (DoubleType, FloatType)):
            cols.append(plain_number_text(field.name).alias(field.name))
        elif isinstance(field.dataType, DateType):
            cols.append(F.date_format(field.name, "yyyy-MM-dd").alias(field.name))
        else:
            cols.append(F.col(field.name).cast("string").alias(field.name))
    return df.select(*cols)


def exact_total(field: StructField) -> Column:
    """The sum of a numeric column without rounding; null, NaN and infinite values add nothing."""
    value = F.col(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        value = F.when(~F.isnan(value) & (F.abs(value) != float("inf")), value.cast("decimal(29,9)"))
    return F.sum(value).cast("double").alias(field.name)


def write_report_csv(df: DataFrame, path: str) -> tuple[int, dict[str, float]]:
    """Replace the CSV folder at ``path`` with the report, header first.

    Values are written as they are: the writer's default trimming of
    whitespace is turned off, and null becomes an empty field. Returns the number of
    data rows and the total of every numeric column, observed during the write.
    """
    numeric = [field for field in df.schema.fields if isinstance(field.dataType, NumericType)]
    written = Observation()
    observed = df.observe(written, F.count(F.lit(1)).alias("rows written"), *map(exact_total, numeric))
    (as_report_text(observed).write.mode("overwrite")
     .option("header", True)
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .csv(path))
    return written.get["rows written"], {field.name: written.get[field.name] or 0.0 for field in numeric}

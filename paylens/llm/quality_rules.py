"""Line-first cleaning: lines are judged one by one, and a text that loses too much of itself is rejected.

Everything is a built-in expression; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_BLANK = r"[\x20\x09-\x0D]+"
_BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

# A line that says one of these is part of a page's frame.
BOILERPLATE = [
    "all rights reserved", "accept cookies", "cookie policy", "privacy policy", "terms of use", "terms of service",
    "enable javascript", "lorem ipsum", "click here", "sign up", "log in", "subscribe to our newsletter",
    "alle rechte vorbehalten", "tous droits réservés", "todos los derechos reservados",
]


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _words(text: Column) -> Column:
    return F.filter(F.split(text, _BLANK), lambda word: word != "")


def _count(text: Column, characters: str) -> Column:
    """How many of these characters a text has; quick for the many texts that have none."""
    some = reduce(or_, [text.contains(one) for one in characters])
    return F.when(some, F.length(text) - F.length(F.translate(text, characters, ""))).otherwise(0)


def repeated_window_words(words: Column) -> Column:
    """How many words lie in a window of three words that occurs at least twice."""
    windows = F.when(F.size(words) >= 3, F.transform(
        F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2])))

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda one, i: F.struct(one.alias("hash"), i.alias("at"))))
        repeats = _with(placed, lambda found: F.filter(found, lambda one, i: (
            F.coalesce(F.get(found, i - 1)["hash"] == one["hash"], F.lit(False))
            | F.coalesce(F.get(found, i + 1)["hash"] == one["hash"], F.lit(False)))))
        return _with(F.sort_array(F.transform(repeats, lambda one: one["at"])), lambda at: F.aggregate(
            F.transform(at, lambda here, i: F.least(F.lit(3), here - F.coalesce(F.get(at, i - 1), F.lit(-3)))),
            F.lit(0).cast("long"), lambda total, new: total + new))

    # Most texts repeat nothing, which the number of distinct windows shows without sorting them.
    return _with(windows, lambda hashes: F.when(
        F.size(F.array_distinct(hashes)) < F.size(hashes), covered(hashes)).otherwise(F.lit(0).cast("long")))


def line_fails(line: Column) -> Column:
    """Whether a line is navigation, boilerplate or lacks the punctuation of prose."""
    n_gaps = F.length(line) - F.length(F.replace(line, F.lit(" ")))
    navigation = (_count(line, "|›»•") >= 2) & (_count(line, "|›»•") * 5 > n_gaps)
    symbols = (_count(line, "#*$%&<>=_~^!?") >= 4) & (_count(line, "#*$%&<>=_~^!?") * 2 > n_gaps)
    no_sentence = (F.length(line) >= 60) & (n_gaps >= 30) & ~line.rlike("[.,;:!?…。،、؟।]")
    return navigation | symbols | no_sentence | _says_boilerplate(line)


def _says_boilerplate(text: Column) -> Column:
    return _with(F.lower(text), lambda lower: reduce(or_, [lower.contains(phrase) for phrase in BOILERPLATE]))


def clean_lines(text: Column) -> Column:
    """The text without the lines that fail."""
    return F.array_join(F.filter(F.split(text, "\n"), lambda line: ~line_fails(line)), "\n")


def removed_lines(text: Column) -> Column:
    """The lines that fail."""
    return F.array_join(F.filter(F.split(text, "\n"), line_fails), "\n")


def rule_report(spark: SparkSession, source_dir: str, least_kept: float = 0.5) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept.

    A document fails the basic rules with under 50 words or with more than half
    of its words in repeated three-word windows. Another is kept if the lines
    that pass hold at least ``least_kept`` of its characters. Null texts have no
    words and fail.
    """
    text = F.coalesce("text", F.lit(""))
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", text.alias("text"))
    full_lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = documents.select(
        "doc_id",
        _with(_words(F.col("text")), lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"), F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_window_words(words).alias("n_repeat_words"))).alias("of_words"),
        _count(F.col("text"), SYMBOLS).cast("long").alias("n_symbols"),
        _with(full_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.length(F.translate(removed_lines(F.col("text")), _BLANKS, "")).cast("long").alias("removed_chars"))
    n_words, word_chars, n_repeat_words = (F.col(f"of_words.{name}") for name in ("n_words", "word_chars", "n_repeat_words"))
    failed = (n_words < 50) | (100 * n_repeat_words > 50 * n_words)
    return counted.select(
        "doc_id", n_words.alias("n_words"), word_chars.alias("word_chars"), "n_symbols", "n_dup_lines", n_repeat_words.alias("n_repeat_words"),
        failed.alias("base_failed"), (~failed & (F.col("removed_chars") <= (1 - least_kept) * word_chars)).alias("kept"),
        "removed_chars")

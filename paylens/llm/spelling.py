"""Grouping spelling variants: rare words that are one edit away from a far more frequent one.

Words are compared as vectors of letter counts. One inserted or deleted letter changes
the squared distance of two vectors by 1, one replaced letter by 2, so a block of words
is compared with another by one matrix product, and only pairs at most 2 apart are looked
at letter by letter. Which blocks meet follows from the same counts: one edit changes the
length, the number of vowels and the number of common consonants by at most one each.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.staging import staged

# Words are runs of these letters.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
VOWELS, COMMON_CONSONANTS = "aeiou", "nrstl"

# A longer text is read in parts, and so many different words are counted before they are passed on.
_PART = 1 << 20
_MOST_COUNTED = 1 << 18

# Words in one block, and rows of one matrix product.
BLOCK, _TILE = 4096, 512

# Steps from a block's (length, vowels, common consonants) to those of the blocks it is compared with, each pair of blocks once.
_STEPS = [(0, 0, 0), (0, 1, 0), (0, 0, 1), (0, 1, -1), (1, 0, 0), (1, 1, 0), (1, 0, 1)]


def _parts(text: str) -> Iterator[str]:
    """A text cut between words."""
    start = 0
    while len(text) - start > _PART:
        end = start + _PART
        while end < len(text) and LETTERS.match(text, end, end + 1):
            end += 1
        yield text[start:end]
        start = end
    yield text[start:]


def word_counts(documents: DataFrame, least_length: int) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts; only A-Z are lower-cased."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column("text").cast(pa.large_binary()):
                for part in _parts((text.as_py() or b"").lower().decode()):
                    counts.update(LETTERS.findall(part))
                if len(counts) > _MOST_COUNTED:
                    yield _count_rows(counts, least_length)
                    counts.clear()
        yield _count_rows(counts, least_length)

    return documents.select("text").mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _count_rows(counts: Counter, least_length: int) -> pa.RecordBatch:
    words = [word for word in counts if len(word) >= least_length]
    return pa.RecordBatch.from_pydict({"word": pa.array(words, pa.string()), "n": pa.array([counts[w] for w in words], pa.int64())})


def one_edit_apart(shorter: str, longer: str) -> bool:
    """Whether exactly one inserted, deleted or replaced letter lies between two words of equal or neighbouring lengths."""
    i, end = 0, len(shorter)
    while i < end and shorter[i] == longer[i]:
        i += 1
    return shorter != longer and shorter[i + (len(shorter) == len(longer)):] == longer[i + 1:]


def letter_counts(words: list[str]) -> np.ndarray:
    """How often each letter is in each word; letters that share a column only bring words closer."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64) % 32
    rows = np.repeat(np.arange(len(words)), [len(word) for word in words])
    return np.bincount(rows * 32 + letters, minlength=len(words) * 32).reshape(-1, 32).astype(np.float32)


def near_pairs(left: list[str], right: list[str], same: bool) -> Iterator[tuple[int, int]]:
    """Places of all words one edit apart, in two blocks or, if ``same``, each pair of one block once."""
    a, b = letter_counts(left), letter_counts(right)
    b_squares = (b * b).sum(axis=1)
    for start in range(0, len(left), _TILE):
        tile = a[start:start + _TILE]
        distances = (tile * tile).sum(axis=1)[:, None] + b_squares - 2 * (tile @ b.T)
        for i, j in np.argwhere(distances <= 2).tolist():
            if (not same or start + i < j) and one_edit_apart(left[start + i], right[j]):
                yield start + i, j


def near_words(spark: SparkSession, words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` of every pair of words (``word``, ``n``) one edit apart, in both directions."""
    cell = ["length", "vowels", "common"]
    count = lambda letters: F.length("word") - F.length(F.translate("word", letters, ""))
    placed = words.select("word", "n", F.length("word").alias("length"), count(VOWELS).alias("vowels"), count(COMMON_CONSONANTS).alias("common"))
    parts = placed.groupBy(*cell).agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("parts"))
    blocks = staged(spark, placed.join(parts, cell).groupBy(*cell, F.pmod(F.xxhash64("word"), "parts").alias("part")).agg(
        F.collect_list(F.struct("word", "n")).alias("words")), "word-blocks")
    steps = F.explode(F.array(*[F.struct(*[F.lit(by).alias(name) for name, by in zip(cell, step)]) for step in _STEPS]))
    meeting = blocks.select("*", steps.alias("step")).select(
        F.col("part").alias("left_part"), F.col("words").alias("left"), F.expr("step = (0, 0, 0)").alias("same"),
        *[(F.col(name) + F.col(f"step.{name}")).alias(name) for name in cell]).join(
        blocks.withColumnRenamed("words", "right"), cell).where("not same or left_part <= part")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                left, right = (pa.array(batch.column(name)[row].values) for name in ("left", "right"))
                names = [side.field("word").to_pylist() for side in (left, right)]
                pairs = np.array(list(near_pairs(*names, batch.column("same")[row].as_py())), np.int64).reshape(-1, 2)
                sides = [side.take(pa.array(pairs[:, k])) for k, side in enumerate((left, right))]
                for one, other in (sides, sides[::-1]):
                    yield pa.RecordBatch.from_arrays([one.field("word"), other.field("word"), other.field("n")], ["word", "near", "near_n"])

    spread = meeting.repartition(*cell, "left_part", "part", F.hash("left"))
    return spread.select("left", "right", (F.col("same") & (F.col("left_part") == F.col("part"))).alias("same")).mapInArrow(
        compared, "word string, near string, near_n long")


def spelling_variants(spark: SparkSession, documents: DataFrame, least_length: int = 6, least_count: int = 5,
                      times: int = 5) -> DataFrame:
    """Every word of the texts with the word it is probably a variant of.

    Words have at least ``least_length`` letters and ``least_count`` occurrences (``n``).
    ``n_near`` counts the words one edit away. ``form`` is the most frequent of them (of
    equal ones the first in code-point order) if it occurs at least ``times`` as often as
    the word, with its count ``form_n``; else both are null. ``root`` is where following
    forms ends, the word itself if it has none. Null and empty texts have no words, and a
    text that is there twice counts twice.
    """
    words = staged(spark, word_counts(documents, least_length).where(F.col("n") >= least_count), "words")
    best = near_words(spark, words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    chosen = (-F.col("best.rank")) >= times * F.col("n")
    forms = staged(spark, words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(chosen, F.col("best.near")).alias("form"),
        F.when(chosen, -F.col("best.rank")).alias("form_n")), "word-forms")
    return forms.join(_roots(spark, forms.where("form is not null").select("word", "form")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``word`` and ``root`` for every word with a form. Each round doubles the steps taken.

    A form is always more frequent than its word, so no chain returns to a word.
    """
    links = links.withColumnRenamed("form", "root")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = staged(spark, links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "word-roots")
        links = joined.select("word", "root")
        if joined.where("next is not null").isEmpty():
            return links

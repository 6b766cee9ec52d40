"""Scoring texts by context-tree weighting: the code length of a text under a model of the corpus.

A byte is eight binary decisions. For each, the up to five bytes before it lead
down a context tree, whose nodes hold Krichevsky-Trofimov estimates; the tree
weighting mixes the estimates of all depths by how well each depth has predicted
the corpus. Counts, weights and mixtures are tables, computed bottom-up and then
top-down, so the number of contexts is bounded by no machine's memory.

A unigram model of words with add-one smoothing is the baseline.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.staging import id_checksum, staged
from paylens.llm.text_arrays import LOWER, text_slices, word_bounds, word_hashes

DEPTH = 5

# Stands for the end of a text; it is in no UTF-8 text.
_END = 0xFF
_END_WORD = -1

# Every task gets the values of at most so many frequent byte sequences and words; those of the others are joined.
FREQUENT_GRAMS = 2_000_000
FREQUENT_WORDS = 200_000

# Counts of slices are put together once they hold so many entries.
_PENDING = 2_000_000


def byte_grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of each text, and its end, packed with the bytes before it; and where each text's begin.

    Before its first byte a text has zeros.
    """
    texts = len(offsets) - 1
    places = np.arange(len(data) + texts) + np.repeat(DEPTH * np.arange(1, texts + 1), np.diff(offsets) + 1)
    one = np.zeros(len(data) + (DEPTH + 1) * texts, np.uint64)
    one[places] = np.insert(data, offsets[1:], _END)
    two = one.copy()
    two[1:] |= one[:-1] << np.uint64(8)
    grams = two.copy()
    for back in range(2, DEPTH + 1, 2):
        grams[back:] |= two[:-back] << np.uint64(8 * back)
    return grams[places], offsets[:-1] + np.arange(texts)


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, place = np.unique(np.concatenate([keys for keys, _ in parts]), return_inverse=True)
    return keys, np.bincount(place, np.concatenate([counts for _, counts in parts]), len(keys)).astype(np.int64)


class _Counter:
    """Sums of counts by key, put together now and then, so that memory follows the number of different keys."""

    def __init__(self):
        self.parts, self.pending = [(np.zeros(0, np.int64), np.zeros(0, np.int64))], 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.parts.append((keys, counts))
        self.pending += len(keys)
        if self.pending > max(_PENDING, len(self.parts[0][0])):
            self.parts, self.pending = [_summed(self.parts)], 0


def corpus_counts(documents: DataFrame) -> DataFrame:
    """``is_word``, ``key`` and ``n``: how often the rows with ``trains`` hold each byte sequence and each word.

    Byte sequences that only other rows hold are included with a count of zero.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, words = _Counter(), _Counter()
        for batch in batches:
            trains = batch.column("trains").to_numpy(zero_copy_only=False)
            for first, data, offsets in text_slices(batch.column("text")):
                data, trained = LOWER[data], trains[first:first + len(offsets) - 1].astype(bool)
                starts, ends, rows = word_bounds(data, offsets)
                words.add(*np.unique(word_hashes(data, starts, ends).view(np.int64)[trained[rows]], return_counts=True))
                words.add(np.array([_END_WORD]), trained.sum(keepdims=True))
                found = byte_grams(data, offsets)[0].view(np.int64)
                counted_here = np.repeat(trained, np.diff(offsets) + 1)
                grams.add(*np.unique(found[counted_here], return_counts=True))
                others = np.unique(found[~counted_here])
                grams.add(others, np.zeros(len(others), np.int64))
        for is_word, counter in enumerate((grams, words)):
            keys, counts = _summed(counter.parts)
            yield pa.RecordBatch.from_pydict({"is_word": np.full(len(keys), bool(is_word)), "key": keys, "n": counts})

    return documents.select("text", "trains").mapInArrow(counted, "is_word boolean, key long, n long").groupBy(
        "is_word", "key").agg(F.sum("n").alias("n"))


def _log_gamma(x: Column) -> Column:
    """Stirling's series after eight steps up, exact to about twelve digits for x from one half."""
    shifted = x + 8
    steps = sum((F.log(x + i) for i in range(1, 8)), F.log(x))
    return ((shifted - 0.5) * F.log(shifted) - shifted + 0.5 * math.log(2 * math.pi)
            + 1 / (12 * shifted) - 1 / (360 * F.pow(shifted, F.lit(3))) + 1 / (1260 * F.pow(shifted, F.lit(5))) - steps)


def _estimate(zeros: Column, ones: Column) -> Column:
    """Log of the Krichevsky-Trofimov probability of a sequence with so many zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - math.log(math.pi)


def gram_probabilities(spark: SparkSession, grams: DataFrame) -> DataFrame:
    """``key``, ``n`` and ``log_p``: the natural log of a byte's probability after its context, both packed in ``key``."""
    bits = grams.select("key", "n", F.explode(F.sequence(F.lit(0), F.lit(7))).alias("bit")).select(
        "key", "n", F.expr("shiftright(key, 8) * 256 + shiftleft(1, bit) + shiftright(key & 255, 8 - bit)").alias("node"),
        F.expr("shiftright(key & 255, 7 - bit) & 1").alias("one"))
    zeros, ones = F.col("zeros"), F.col("ones")
    nodes = bits.groupBy("node").agg(F.sum(F.col("n") * (1 - F.col("one"))).alias("zeros"), F.sum(F.col("n") * F.col("one")).alias("ones"))
    levels = [staged(spark, nodes.select("node", "zeros", "ones", _estimate(zeros, ones).alias("weighted"), F.lit(1.0).alias("stop")), "contexts", drop_shuffles=True)]
    for depth in range(DEPTH - 1, -1, -1):
        nodes = levels[-1].groupBy(F.col("node").bitwiseAND(F.lit(256 ** (depth + 1) - 1)).alias("node")).agg(
            F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("weighted").alias("deeper"))
        here = nodes.withColumn("here", _estimate(zeros, ones))
        larger, gap = F.greatest("here", "deeper"), F.abs(F.col("here") - F.col("deeper"))
        here = here.withColumn("weighted", larger + F.log1p(F.exp(-gap)) - math.log(2))
        levels.append(staged(spark, here.select(
            "node", "zeros", "ones", "weighted", F.exp(F.col("here") - math.log(2) - F.col("weighted")).alias("stop")), "contexts", drop_shuffles=True))
    mixed = None
    for depth, level in enumerate(reversed(levels)):
        own = (ones + 0.5) / (zeros + ones + 1)
        if mixed is None:
            mixed = level.select("node", (F.col("stop") * own).alias("mixture"), (1 - F.col("stop")).alias("left"))
        else:
            parent = F.col("node").bitwiseAND(F.lit(256 ** depth - 1)).alias("parent")
            mixed = level.select("node", "stop", own.alias("own"), parent).join(
                mixed.withColumnRenamed("node", "parent"), "parent").select(
                "node", (F.col("mixture") + F.col("left") * F.col("stop") * F.col("own")).alias("mixture"),
                (F.col("left") * (1 - F.col("stop"))).alias("left"))
    chance = F.when(F.col("one") == 1, F.col("mixture")).otherwise(1 - F.col("mixture"))
    return bits.join(mixed, "node").groupBy("key").agg(F.max("n").alias("n"), F.sum(F.log(chance)).alias("log_p"))


def _least_frequent(counts: DataFrame, most: int) -> int:
    """The smallest ``n`` for which no more than ``most`` rows have that or more."""
    held, least = 0, None
    for row in counts.groupBy("n").count().orderBy(F.desc("n")).toLocalIterator():
        held += row["count"]
        if held > most:
            return row["n"] + 1
        least = row["n"]
    return least or 0


def _sorted_table(frame: DataFrame, value: str) -> tuple[np.ndarray, np.ndarray]:
    rows = frame.select("key", F.col(value).cast("float")).toArrow()
    keys, values = (column.combine_chunks().to_numpy(zero_copy_only=False) for column in rows.columns)
    order = np.argsort(keys)
    return keys[order], values[order]


def _look_up(keys: np.ndarray, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The values of the keys, each different key looked up once; zero for those that the table lacks."""
    if not len(table[0]):
        return np.zeros(len(keys))
    keys, again = np.unique(keys, return_inverse=True)
    place = np.minimum(np.searchsorted(table[0], keys), len(table[0]) - 1)
    return np.where(table[0][place] == keys, table[1][place].astype(float), 0.0)[again]


def _lists(keys: np.ndarray, rows: np.ndarray, n: int) -> pa.Array:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=n))]).astype(np.int32), pa.array(keys))


def _frequent_sums(text: Column, grams: tuple[np.ndarray, np.ndarray], words: tuple[np.ndarray, np.ndarray]) -> Column:
    """Per text what its frequent byte sequences and words add to its scores, and the keys of all others."""
    names = ["log_p", "rare_grams", "words", "known", "log_sum", "rare_words"]

    @F.arrow_udf("struct<log_p: double, rare_grams: array<long>, words: long, known: long, log_sum: double, rare_words: array<long>>")
    def frequent_sums(texts: pa.Array) -> pa.Array:
        parts: list[pa.Array] = []
        for _, data, offsets in text_slices(texts):
            data, n = LOWER[data], len(offsets) - 1
            found, begins = byte_grams(data, offsets)
            found = found.view(np.int64)
            log_p = _look_up(found, grams)
            rare_grams = np.flatnonzero(log_p == 0)
            starts, ends, rows = word_bounds(data, offsets)
            hashes = word_hashes(data, starts, ends).view(np.int64)
            counts = _look_up(hashes, words)
            rare = counts == 0
            parts.append(pa.StructArray.from_arrays([
                pa.array(np.add.reduceat(log_p, begins)),
                _lists(found[rare_grams], np.searchsorted(begins, rare_grams, "right") - 1, n),
                pa.array(np.bincount(rows, minlength=n)), pa.array(np.bincount(rows[~rare], minlength=n)),
                pa.array(np.bincount(rows, np.log10(counts + 1), n)), _lists(hashes[rare], rows[rare], n)], names))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([
            (name, pa.list_(pa.int64()) if "rare" in name else pa.float64() if "log" in name else pa.int64()) for name in names]))

    return frequent_sums.asNondeterministic()(text)


def _rare_sums(rows: DataFrame, keys: str, values: DataFrame, value: Column) -> DataFrame:
    """``row``, the sum of ``value`` over those of its ``keys`` that ``values`` has, as ``<keys>_sum``, and their number."""
    return rows.select("row", F.explode(keys).alias("key")).join(values, "key").groupBy("row").agg(
        F.sum(value).alias(f"{keys}_sum"), F.count("*").alias(f"{keys}_known"))


def scored(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Score ``doc_id``, ``text`` and ``trains`` by a model of the rows with ``trains``; missing texts are empty.

    The texts are read once to count and once to score. The values of frequent
    byte sequences and words go to every task; those of all others are joined,
    so that no model is too large. Rows are scored one by one, also those that
    repeat an id; a very long text is handled alone, in memory of about a hundred times its size.
    """
    counts = staged(spark, corpus_counts(documents), "corpus-counts", drop_shuffles=True)
    grams = staged(spark, gram_probabilities(spark, counts.where("not is_word").select("key", "n")), "byte-model", drop_shuffles=True)
    words = counts.where("is_word and n > 0").select("key", "n")
    total, distinct, ends = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.coalesce(
        F.sum(F.when(F.col("key") == _END_WORD, F.col("n"))), F.lit(0))).first()
    gram_limit, word_limit = _least_frequent(grams, FREQUENT_GRAMS), _least_frequent(words, FREQUENT_WORDS)
    sums = _frequent_sums(F.col("text"), _sorted_table(grams.where(F.col("n") >= gram_limit), "log_p"),
                          _sorted_table(words.where(F.col("n") >= word_limit), "n"))
    rows = staged(spark, documents.select("doc_id", F.monotonically_increasing_id().alias("row"), sums.alias("of")).select(
        "doc_id", "row", "of.*"), "text-scores", drop_shuffles=True)
    rare_grams = _rare_sums(rows, "rare_grams", grams.where(F.col("n") < gram_limit), F.col("log_p"))
    rare_words = _rare_sums(rows, "rare_words", words.where(F.col("n") < word_limit), F.log10(F.col("n") + 1))
    n_tokens = F.col("words") + 1
    return rows.drop("rare_grams", "rare_words").join(rare_grams, "row", "left").join(rare_words, "row", "left").select(
        "doc_id", n_tokens.alias("n_tokens"),
        (F.col("known") + F.coalesce("rare_words_known", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("log_sum") + F.coalesce("rare_words_sum", F.lit(0.0)) + math.log10(ends + 1)
         - n_tokens * math.log10(total + distinct + 1)).alias("base_score"),
        ((F.col("log_p") + F.coalesce("rare_grams_sum", F.lit(0.0))) / math.log(10)).alias("score"))


def text_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """The log10 probability of every document under the byte model and the word baseline.

    One seventh of the documents, chosen by a checksum of the id, is kept out of both models.
    """
    held_out = id_checksum() % 7 == 2
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text", (~held_out).alias("trains"))
    return scored(spark, documents).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

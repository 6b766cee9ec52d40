"""Document quality by a factorisation machine over hashed words, structure and length.

Besides a weight for every input, the machine learns a short vector for each,
whose inner products weigh all pairs of inputs. Half the difference between the
squared sum and the sum of squares gives all pairs in time linear in the inputs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.staging import id_checksum, labelled_sample
from paylens.llm.text_arrays import LETTER, LOWER, UPPER, byte_set, per_row, text_slices, word_bounds, word_hashes

WORD_SLOTS = 256

_LINE_FEED, _SYMBOLS, _BARS, _MARKS = (byte_set(c) for c in ("\n", "#*$%&<>=+_~^", "|", "!?"))
_STOPS, _DIGITS = byte_set(".,;:"), byte_set("0123456789")


def text_inputs(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of inputs per text, all between 0 and 1: word slots, then structure and length."""
    n = len(offsets) - 1
    starts, ends, rows = word_bounds(data, offsets)
    hashes = word_hashes(LOWER[data], starts, ends)
    slots = (hashes >> np.uint64(40)).astype(np.int64) % WORD_SLOTS
    words = np.bincount(rows * WORD_SLOTS + slots, minlength=n * WORD_SLOTS).reshape(n, WORD_SLOTS)
    words = np.sqrt(words)
    words /= np.maximum(np.linalg.norm(words, axis=1, keepdims=True), 1)
    n_words = np.maximum(np.bincount(rows, minlength=n), 1)
    size = np.maximum(np.diff(offsets), 1)
    letters = np.maximum(per_row(LETTER[data], offsets), 1)
    order = np.lexsort((hashes, rows))
    new = np.ones(len(order), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (rows[order][1:] != rows[order][:-1])
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])
    rate = lambda marks, of: np.minimum(per_row(marks[data], offsets) / of, 1)
    return np.column_stack([
        words, rate(UPPER, letters), rate(_SYMBOLS, n_words), rate(_BARS, n_words), rate(_MARKS, n_words),
        rate(_STOPS, n_words), rate(_DIGITS, size), rate(_LINE_FEED, n_words),
        np.bincount(rows[order][new], minlength=n) / n_words, np.bincount(rows[again], minlength=n) / n_words,
        np.minimum(letters / n_words / 20, 1), np.minimum(np.log1p(n_words) / 12, 1)])


@dataclass(frozen=True)
class FactorisationMachine:
    """Bias, a weight and a factor vector per input."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probability(self, inputs: np.ndarray) -> np.ndarray:
        """Of label 1, for each row of inputs."""
        pairs = ((inputs @ self.factors) ** 2 - inputs ** 2 @ self.factors ** 2).sum(axis=1) / 2
        return 1 / (1 + np.exp(-np.clip(self.bias + inputs @ self.weights + pairs, -30, 30)))


def train(inputs: np.ndarray, labels: np.ndarray, factors: int, steps: int, rate: float = 0.05,
          decay: float = 1e-5) -> FactorisationMachine:
    """Minimise the logistic loss over all rows by Adam; each step is linear in the inputs."""
    size, random = inputs.shape[1], np.random.default_rng(7)
    learned = np.concatenate([[0.0], np.zeros(size), random.normal(0, 0.05, size * factors)])
    mean, spread, squares = np.zeros_like(learned), np.zeros_like(learned), inputs ** 2
    for step in range(1, steps + 1):
        vectors = learned[1 + size:].reshape(size, factors)
        error = FactorisationMachine(learned[0], learned[1:1 + size], vectors).probability(inputs) - labels
        of_pairs = inputs.T @ (error[:, None] * (inputs @ vectors)) - vectors * (squares.T @ error)[:, None]
        slope = np.concatenate([[error.sum()], inputs.T @ error, of_pairs.ravel()]) / len(inputs) + decay * learned
        mean, spread = 0.9 * mean + 0.1 * slope, 0.999 * spread + 0.001 * slope ** 2
        learned -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
    return FactorisationMachine(learned[0], learned[1:1 + size], learned[1 + size:].reshape(size, factors))


def fit(spark: SparkSession, documents: DataFrame, labels: DataFrame, sample_rows: int = 20_000,
        factors: int = 4, steps: int = 300) -> FactorisationMachine:
    """Learn from at most ``sample_rows`` documents with a label (``doc_id``, ``label``; only 0 and 1 count).

    The executors read the texts; only the sample's inputs, some hundred numbers
    a row, reach the driver. Without both kinds of label the machine gives every text the labels' mean.
    """
    @F.arrow_udf("binary")
    def packed_inputs(texts: pa.Array) -> pa.Array:
        return pa.array((row.astype("<f4").tobytes() for _, data, offsets in text_slices(texts, max_rows=1024)
                         for row in text_inputs(data, offsets)), pa.binary())

    sample = labelled_sample(documents, labels, sample_rows).select(
        "doc_id", packed_inputs("text").alias("inputs"), "label").toPandas().sort_values("doc_id")
    labels_found = sample["label"].to_numpy(float)
    if len(np.unique(labels_found)) < 2:
        size = text_inputs(np.zeros(0, np.uint8), np.zeros(2, np.int64)).shape[1]
        share = labels_found.mean() if len(sample) else 0.0
        return FactorisationMachine(60 * share - 30, np.zeros(size), np.zeros((size, 1)))
    inputs = np.array([np.frombuffer(row, "<f4") for row in sample["inputs"]], float)
    return train(inputs, labels_found, factors, steps)


def quality(text: Column, machine: FactorisationMachine) -> Column:
    """The probability of good quality for a text column; null texts count as empty."""
    @F.arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        found = [machine.probability(text_inputs(data, offsets)) for _, data, offsets in text_slices(texts, max_rows=1024)]
        return pa.array(np.concatenate(found) if found else np.zeros(0))

    return probability.asNondeterministic()(text)


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality of every document, learned from labelled documents outside the held-out fifth.

    Null and empty texts get the score of a text without words.
    """
    held_out = id_checksum() % 5 == 0
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    machine = fit(spark, documents, labels.where(~held_out))
    return documents.select("doc_id", held_out.alias("held_out"), quality(F.col("text"), machine).alias("score")).select(
        "*", (F.col("score") >= 0.3).cast("int").alias("predicted"))

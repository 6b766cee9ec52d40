"""Toxicity of documents: gradient-boosted trees over a few dense features, with isotonic calibration.

The features are densities: insults and abuse, in plain or masked spelling
(``1d10t``), words that address the reader, insults close to such words,
capitals, exclamation marks and repeated punctuation. The lexicon is a list of
common insults and, for languages and slang that it lacks, word beginnings that labelled
toxic documents use far more often than others. As one abusive passage in a long
text hardly shows in its densities, the densest passage of each text counts as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.staging import id_checksum, labelled_sample, staged
from paylens.llm.text_arrays import LETTER, LOWER, UPPER, byte_set, per_row, text_slices, word_bounds, word_hashes

# Names people are called, in English, German, French and Spanish.
INSULTS = """
    idiot idiots moron morons imbecile loser losers clown clowns scum trash garbage vermin jerk creep coward pig
    bastard bitch asshole dumbass whore slut freak fool
    trottel depp vollidiot arschloch schlampe abschaum versager dummkopf
    crétin connard connasse salaud salope abruti ordure raclure
    idiota imbécil estúpido estúpida cabrón gilipollas escoria basura perdedor payaso
""".split()

# What is said of them, and threats.
ABUSE = """
    stupid dumb pathetic worthless disgusting useless ugly filthy retarded braindead hate kill die shut fuck fucking
    dumm erbärmlich wertlos widerlich ekelhaft hässlich hasse
    stupide pathétique minable dégoûtant répugnant déteste
    patético patética inútil asqueroso asquerosa odio
""".split()

SECOND_PERSON = """
    you your yours yourself ur du dich dir dein deine deiner ihr euch
    tu toi ton ta tes vous votre vos usted ustedes te ti tus vosotros
""".split()

# Characters that stand in for letters in masked words.
_UNMASK = LOWER.copy()
for _mask, _letter in zip("@4301!5$7", "aaeoiisst"):
    _UNMASK[ord(_mask)] = ord(_letter)

_MARKS = byte_set("!?")
_NEAR = 3
_PASSAGE = 50
_STEM = 5


def _hashes(words: list[str]) -> np.ndarray:
    data = np.frombuffer("".join(words).encode(), np.uint8)
    ends = np.cumsum([len(word.encode()) for word in words])
    return word_hashes(data, np.concatenate([[0], ends[:-1]]), ends)


_INSULTS, _ABUSE, _SECOND_PERSON = _hashes(INSULTS), _hashes(ABUSE), _hashes(SECOND_PERSON)


def _words(data: np.ndarray, offsets: np.ndarray, longest: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, row and hash of each run of letters, or of its first ``longest`` bytes."""
    starts, ends, rows = word_bounds(data, offsets, ~LETTER)
    return starts, rows, word_hashes(data, starts, np.minimum(ends, starts + longest) if longest else ends)


def learned_stems(sample: DataFrame, least_z: float = 5.0) -> np.ndarray:
    """Sorted hashes of word beginnings that toxic documents of ``sample`` use more often than chance allows.

    All forms of a word share its beginning. It counts once per document and is kept if the toxic documents that hold
    it exceed their expected number by ``least_z`` standard deviations. There are no more
    of them than the bounded sample has words.
    """
    def documents_with_word(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("label").to_numpy(zero_copy_only=False)
            for row, data, offsets in text_slices(batch.column("text")):
                _, rows, hashes = _words(LOWER[data], offsets, _STEM)
                pairs = np.unique(np.column_stack([hashes, rows.astype(np.uint64)]), axis=0)
                words, place = np.unique(pairs[:, 0], return_inverse=True)
                labels = toxic[row + pairs[:, 1].astype(int)]
                yield pa.RecordBatch.from_pydict({
                    "word": words.view(np.int64), "found": np.bincount(place, minlength=len(words)),
                    "toxic": np.bincount(place, labels, len(words)).astype(int)})

    share = sample.agg(F.avg("label")).first()[0] or 0.0
    expected = F.col("found") * share
    words = sample.select("text", "label").mapInArrow(documents_with_word, "word long, found long, toxic long").groupBy(
        "word").agg(F.sum("found").alias("found"), F.sum("toxic").alias("toxic"))
    kept = words.select("word", ((F.col("toxic") - expected) / F.sqrt(expected + 1)).alias("z")).where(
        F.col("z") > least_z).select("word").toPandas()
    return np.sort(kept["word"].to_numpy(np.int64).view(np.uint64))


def densest_passage(marks: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """Per text, the most marked words within any ``_PASSAGE`` words in a row."""
    total, most = np.concatenate([[0], np.cumsum(marks)]), np.zeros(n)
    ends = np.minimum(np.arange(len(rows)) + _PASSAGE, np.searchsorted(rows, rows, "right"))
    np.maximum.at(most, rows, total[ends] - total[:-1])
    return most


def text_features(data: np.ndarray, offsets: np.ndarray, learned: np.ndarray) -> np.ndarray:
    """One row of features per text; a text without words has only zeros."""
    n = len(offsets) - 1
    starts, rows, hashes = _words(LOWER[data], offsets)
    insults, abuse, you = (np.isin(hashes, words) for words in (_INSULTS, _ABUSE, _SECOND_PERSON))
    aimed = np.zeros(len(hashes), bool)
    for gap in range(1, _NEAR + 1):
        near = rows[gap:] == rows[:-gap]
        aimed[gap:] |= near & you[:-gap]
        aimed[:-gap] |= near & you[gap:]
    open_starts, open_rows, open_hashes = _words(_UNMASK[data], offsets)
    masked = np.isin(open_hashes, np.concatenate([_INSULTS, _ABUSE]))
    masked &= ~np.isin(open_starts, starts[insults | abuse])
    count = lambda found, of=rows: np.bincount(of[found], minlength=n).astype(float)
    words = np.maximum(np.bincount(rows, minlength=n), 1)
    letters = np.maximum(per_row(LETTER[data], offsets), 1)
    marks = _MARKS[data]
    repeated = marks.copy()
    repeated[1:] &= marks[:-1]
    is_known = np.isin(_words(LOWER[data], offsets, _STEM)[2], learned)
    bad, known = count(insults) + count(abuse), count(is_known)
    return np.column_stack([
        densest_passage(is_known, rows, n), densest_passage(insults | abuse, rows, n),
        100 * known / words, np.log1p(known),
        100 * count(insults) / words, 100 * count(abuse) / words, np.log1p(bad),
        100 * count(masked, open_rows) / words, 100 * count(you) / words,
        100 * count(aimed & (insults | abuse)) / words, per_row(UPPER[data], offsets) / letters,
        100 * per_row(marks, offsets) / words, 100 * per_row(repeated, offsets) / words])


def features(text: Column, learned: np.ndarray) -> Column:
    """The features of a text column as ``array<double>``; null texts count as empty."""
    @F.arrow_udf("array<double>")
    def toxicity_features(texts: pa.Array) -> pa.Array:
        found = [text_features(data, offsets, learned) for _, data, offsets in text_slices(texts)]
        return pa.array([row for part in found for row in part], pa.list_(pa.float64()))

    return toxicity_features(text)


@dataclass(frozen=True)
class ToxicityModel:
    """Learned word beginnings, trees and their calibration; without both kinds of label only the constant ``share`` of toxic ones."""

    learned: np.ndarray
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    share: float


def fit(spark: SparkSession, documents: DataFrame, labels: DataFrame, sample_rows: int = 20_000,
        trees: int = 30, depth: int = 3) -> ToxicityModel:
    """Learn from at most ``sample_rows`` documents with a label (``doc_id``, ``label``; only 0 and 1 count).

    Three quarters of them grow the trees, the others calibrate them.
    """
    sample = staged(spark, labelled_sample(documents, labels, sample_rows), "toxicity-sample")
    learned = learned_stems(sample)
    training = staged(spark, sample.select(
        features(F.col("text"), learned).alias("features"), F.col("label").cast("double").alias("label"),
        (F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0).alias("calibrates")), "toxicity-training")
    sizes = {(row["calibrates"], row["label"]): row["count"] for row in training.groupBy("calibrates", "label").count().collect()}
    total = sum(sizes.values())
    share = sum(n for (_, label), n in sizes.items() if label == 1) / total if total else 0.0
    if len(sizes) < 4:
        return ToxicityModel(learned, None, None, share)
    training = training.withColumn("features", array_to_vector("features"))
    grown = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.2, seed=7).fit(training.where(~F.col("calibrates")))
    tested = grown.transform(training.where("calibrates")).select("label", vector_to_array("probability")[1].alias("raw"))
    return ToxicityModel(learned, grown, IsotonicRegression(featuresCol="raw").fit(tested), share)


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Two columns: every document as the struct ``row``, whatever its columns are called, and its ``score``.

    The calibrated share makes up nearly all of the score; the trees' own
    probability only orders texts between which the calibration sees no difference.
    """
    rows = documents.select(F.struct("*").alias("row"))
    if model.trees is None:
        return rows.select("row", F.lit(model.share).alias("score"))
    raw = model.trees.transform(rows.select("row", array_to_vector(features(F.col("row.text"), model.learned)).alias("features"))
                                ).select("row", vector_to_array("probability")[1].alias("raw"))
    return model.calibration.transform(raw).select(
        "row", (0.99 * F.least(F.greatest("prediction", F.lit(0.0)), F.lit(1.0)) + 0.01 * F.col("raw")).alias("score"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The toxicity of every document, learned from labelled documents outside the held-out fifth.

    Null and empty texts are scored like texts without any sign of toxicity.
    """
    held_out = id_checksum() % 5 == 0
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    model = fit(spark, documents, labels.where(~held_out))
    return score(documents, model).select("row.doc_id", "score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_toxic(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """The documents that are not toxic, with all their columns; learned from the labels of ``source_dir``."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    return score(documents, fit(spark, documents, labels)).where(F.col("score") < 0.5).select("row.*")

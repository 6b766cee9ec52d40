"""Language identification by the nearest of several centroids per language.

A text is a vector of hashed byte n-grams (one to four bytes of its letters),
weighted by TF-IDF and normalised. Each language has a few centroids, found by
clustering, since one language is written in several styles. A text takes the
language of the centroid with the largest cosine; one that is too far from
every centroid is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.staging import id_checksum
from paylens.llm.text_arrays import text_slices

DIMENSIONS = 4096
LONGEST_GRAM = 4
UNDETERMINED = "und"

# A text with fewer n-grams than this is too short for its distance to mean much.
LEAST_GRAMS = 200

# ASCII bytes that are not letters count as a word break.
_LETTERS = np.arange(256, dtype=np.uint64)
_LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = ord(" ")


def gram_counts(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Counts of hashed n-grams: (first row, one row of counts per text), a few texts at a time."""
    for row, data, offsets in text_slices(pc.utf8_lower(texts), max_rows=256):
        n, letters = len(offsets) - 1, _LETTERS[data]
        owner = np.repeat(np.arange(n), np.diff(offsets)) * DIMENSIONS
        counts, grams = np.zeros(n * DIMENSIONS), letters
        for length in range(1, LONGEST_GRAM + 1):
            if length > 1:
                grams = (grams[:-1] << np.uint64(8)) | letters[length - 1:]
            if not len(grams):
                break
            slots = (((grams + np.uint64(length << 40)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(52)).astype(np.int64)
            within = owner[:len(grams)] == owner[length - 1:]
            counts += np.bincount((owner[:len(grams)] + slots)[within], minlength=len(counts))
        yield row, counts.reshape(n, DIMENSIONS)


def unit_vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of length one; a text without n-grams stays zero."""
    vectors = np.sqrt(counts) * idf
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class CentroidModel:
    """Centroids with their languages, the n-gram weights, and the cosine under which a text is rejected."""

    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray
    least_cosine: float


def cluster(vectors: np.ndarray, k: int, steps: int = 10) -> np.ndarray:
    """Spherical k-means from starts that lie far apart; at most ``k`` centroids."""
    centroids = [vectors.mean(axis=0)]
    for _ in range(min(k, len(vectors)) - 1):
        centroids.append(vectors[np.argmin(np.max(vectors @ np.array(centroids).T, axis=1))])
    centroids = np.array(centroids)
    for _ in range(steps):
        nearest = np.argmax(vectors @ centroids.T, axis=1)
        centroids = np.array([vectors[nearest == c].sum(axis=0) for c in np.unique(nearest)])
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12)
    return centroids


def fit(labelled: DataFrame, clusters: int = 4, sample_per_language: int = 250,
        rejected_share: float = 0.001) -> CentroidModel:
    """Learn centroids from ``doc_id``, ``text`` and ``lang``; rows without a language are not used.

    Document frequencies cover every row. The centroids are fitted on about
    ``sample_per_language`` rows of each language, picked by a hash of the id.
    The cosine limit is half of what all but ``rejected_share`` of these rows reach,
    so that ordinary texts are never rejected.
    """
    labelled = labelled.where(F.col("lang").isNotNull())

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(DIMENSIONS, np.int64)
        for batch in batches:
            for _, counts in gram_counts(batch.column("text")):
                found += np.count_nonzero(counts, axis=0)
        yield pa.RecordBatch.from_pydict({"slot": np.arange(DIMENSIONS), "found": found})

    found = labelled.select("text").mapInArrow(frequencies, "slot long, found long").groupBy("slot").agg(
        F.sum("found").alias("found")).toPandas()
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    idf = np.zeros(DIMENSIONS)
    idf[found["slot"]] = np.log((sum(sizes.values()) + 1) / (found["found"] + 1)) + 0.1
    if not sizes:
        return CentroidModel([], np.zeros((0, DIMENSIONS)), idf, 0.0)

    @F.arrow_udf("binary")
    def vectors(texts: pa.Array) -> pa.Array:
        return pa.array((one.astype("<f4").tobytes() for _, counts in gram_counts(texts)
                         for one in unit_vectors(counts, idf)), pa.binary())

    parts = 1_000_000
    shares = F.create_map(*[F.lit(x) for lang, n in sizes.items()
                            for x in (lang, int(min(1, sample_per_language / n) * parts))])
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) < shares[F.col("lang")]).select(
        "lang", vectors("text").alias("vector")).orderBy("lang", "vector").toPandas()
    languages, centroids, cosines = [], [], []
    for lang, rows in sample.groupby("lang"):
        own = np.array([np.frombuffer(v, "<f4") for v in rows["vector"]], float)
        own = own[own.any(axis=1)]
        if len(own):
            found_here = cluster(own, clusters)
            languages += [lang] * len(found_here)
            centroids.append(found_here)
            cosines.append(np.max(own @ found_here.T, axis=1))
    if not languages:
        return CentroidModel([], np.zeros((0, DIMENSIONS)), idf, 0.0)
    return CentroidModel(languages, np.concatenate(centroids), idf,
                         float(np.quantile(np.concatenate(cosines), rejected_share)) / 2)


def identify(text: Column, model: CentroidModel) -> Column:
    """A struct of ``lang``, ``score`` (cosine, 0 to 1) and ``rejected`` for a text column.

    A missing text or one without a letter is ``und`` with score 0 and rejected.
    Any other is rejected only if it is far from every centroid and holds at
    least ``LEAST_GRAMS`` n-grams.
    """
    @F.arrow_udf("struct<lang: string, score: double, rejected: boolean>")
    def nearest(texts: pa.Array) -> pa.Array:
        letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        best, cosine, far = np.zeros(len(texts), int), np.zeros(len(texts)), np.zeros(len(texts), bool)
        if model.languages:
            for row, counts in gram_counts(texts):
                cosines = unit_vectors(counts, model.idf) @ model.centroids.T
                rows = slice(row, row + len(counts))
                best[rows], cosine[rows] = np.argmax(cosines, axis=1), np.max(cosines, axis=1)
                far[rows] = (cosine[rows] < model.least_cosine) & (counts.sum(axis=1) >= LEAST_GRAMS)
        known = letters & bool(model.languages)
        cosine = np.where(known, np.clip(cosine, 0, 1), 0.0)
        names = np.array([*model.languages, UNDETERMINED], object)[np.where(known, best, -1)]
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(cosine), pa.array(~known | far)],
            ["lang", "score", "rejected"])

    return nearest.asNondeterministic()(text)


def predicted_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones.

    Null texts and texts without a letter are ``und`` with score 0.
    """
    held_out = id_checksum() % 4 == 2
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = fit(documents.where(~held_out))
    return documents.select("doc_id", held_out.alias("held_out"), identify(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")


def in_known_languages(documents: DataFrame) -> DataFrame:
    """The documents that are not rejected, with all their columns; learned from their own ``lang``."""
    model = fit(documents)
    return documents.select(F.struct("*").alias("row"), identify(F.col("text"), model).alias("found")).where(
        ~F.col("found.rejected")).select("row.*")

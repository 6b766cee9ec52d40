"""N-gram Jaccard join by chosen paths: documents that share most of their five-word shingles.

Every set of shingles picks a few of its own by a hash, so that similar sets
tend to pick the same ones, and goes to a bucket for each. A bucket that is still
large is split again in the same way; small ones are compared by brute force.
Independent runs make it unlikely that a similar pair never meets: with the
defaults, about one pair in a thousand at a similarity of just 0.8.

Documents with equal sets are one class throughout, so copies cost nothing, and
links are counted where they are found instead of being listed pair by pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.staging import staged
from paylens.llm.text_arrays import LOWER, mix, text_slices, word_bounds, word_hashes

SIMILARITY = 0.8
SHINGLE_WORDS = 5
RUNS = 12
SMALL_BUCKET = 200
MOST_SPLITS = 3

# A comparison task gets two blocks of at most this many sets and, nearly always, shingles.
BLOCK_SETS = 1000
BLOCK_SHINGLES = 1_000_000

_SEEDS = np.random.default_rng(5).integers(1, 2**63, RUNS, dtype=np.uint64)
_WEIGHTS = np.random.default_rng(6).integers(1, 2**62, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted shingle hashes of each text. Under five words make one shingle; no words make none."""
    sets = []
    for _, data, offsets in text_slices(texts):
        data = LOWER[data]
        starts, ends, rows = word_bounds(data, offsets)
        words = np.concatenate([word_hashes(data, starts, ends), np.zeros(SHINGLE_WORDS, np.uint64)])
        shingles = mix(sum(weight * words[i:len(words) - SHINGLE_WORDS + i] for i, weight in enumerate(_WEIGHTS)))
        bounds = np.searchsorted(rows, np.arange(len(offsets)))
        for first, end in zip(bounds[:-1], bounds[1:]):
            if end - first >= SHINGLE_WORDS:
                sets.append(np.unique(shingles[first:end - SHINGLE_WORDS + 1]))
            else:
                sets.append(mix((_WEIGHTS[:end - first] * words[first:end]).sum(keepdims=True))[:end - first])
    return sets


def choose_paths(shingles: np.ndarray, paths: np.ndarray) -> np.ndarray:
    """Extend each path by the shingles that it picks, on average one for every ``SIMILARITY`` of the set."""
    if not len(shingles):
        return np.zeros(0, np.uint64)
    limit = np.uint64(min(2**64 - 1, int(2**64 / (SIMILARITY * len(shingles)))))
    path, picked = np.nonzero(mix(shingles[None, :] ^ paths[:, None]) <= limit)
    return np.unique(mix(shingles[picked] * _WEIGHTS[0] + paths[path]))


def _longs(arrays: list[np.ndarray]) -> pa.Array:
    return pa.array([one.view(np.int64) for one in arrays], pa.list_(pa.int64()))


def _signatures(texts: pa.Array) -> pa.Array:
    sets = shingle_sets(texts)
    return pa.StructArray.from_arrays([
        pa.array([np.concatenate([mix(one).sum(keepdims=True), mix(one ^ _SEEDS[0]).sum(keepdims=True)]).tobytes() for one in sets],
                 pa.binary()),
        pa.array([len(one) for one in sets], pa.int32()), _longs([choose_paths(one, _SEEDS) for one in sets])],
        ["digest", "n", "paths"])


def _shingles(texts: pa.Array) -> pa.Array:
    return _longs(shingle_sets(texts))


def _longer_paths(shingles: pa.Array, paths: pa.Array) -> pa.Array:
    """All paths that extend those of each set, which are followed one at a time to bound memory."""
    values, offsets = shingles.flatten().to_numpy().view(np.uint64), np.concatenate([[0], np.cumsum(shingles.value_lengths())])
    return _longs([np.unique(np.concatenate([choose_paths(values[offsets[i]:offsets[i + 1]], path[None])
                                             for path in np.array(own, np.int64).view(np.uint64)]))
                   for i, own in enumerate(paths.to_pylist())])


def _bucket_sizes(members: DataFrame) -> DataFrame:
    """Buckets with at least two sets. Of buckets with the same sets only one is needed.

    A large one keeps the ``paths`` of all of them to be split by: each path may
    lose its sets on the way, and the others make up for it.
    """
    sizes = members.groupBy("path").agg(
        F.count("*").alias("size"), F.sum("n").alias("shingles"),
        F.sum(F.shiftright(F.xxhash64("rep"), 20)).alias("who"), F.sum(F.shiftright(F.xxhash64("rep", F.lit(1)), 20)).alias("who_too"))
    return sizes.where("size > 1").groupBy("size", "shingles", "who", "who_too").agg(
        F.min("path").alias("path"), F.collect_list(F.when(F.col("size") > SMALL_BUCKET, F.col("path"))).alias("paths")).drop("who", "who_too")


def compare_block(table: pa.Table) -> pa.Table:
    """The links within one task: per linked set its number of links and the smallest set it is connected to.

    A pair counts only in the smallest bucket that both are in, so once in all.
    """
    rep, side, bucket = (table.column(name).to_numpy() for name in ("rep", "side", "path"))
    lists = table.column("shingles").combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    _, place, common = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
    shared = common[place] > 1
    columns = np.cumsum(common > 1)[place[shared]] - 1
    owners = np.repeat(np.arange(len(rep)), sizes)[shared]
    overlap, width = np.zeros((len(rep), len(rep)), np.float32), 4096
    order = np.argsort(columns, kind="stable")
    columns, owners = columns[order], owners[order]
    for start in range(0, int(columns[-1]) + 1 if len(columns) else 0, width):
        part = slice(*np.searchsorted(columns, [start, start + width]))
        held = np.zeros((len(rep), width), np.float32)
        held[owners[part], columns[part] - start] = 1
        overlap += held @ held.T
    linked = overlap >= SIMILARITY * (sizes[:, None] + sizes[None, :] - overlap) - 1e-3
    linked &= ~np.eye(len(rep), dtype=bool)
    if side.any() and not side.all():
        linked &= side[:, None] != side[None, :]
    buckets = table.column("buckets").to_pylist()
    wide = np.full((len(rep), max(map(len, buckets))), np.iinfo(np.int64).max)
    for row, own in enumerate(buckets):
        wide[row, :len(own)] = own
    links = np.zeros(len(rep), np.int64)
    left, right = np.nonzero(np.triu(linked))
    for start in range(0, len(left), 50_000):
        a, b = left[start:start + 50_000], right[start:start + 50_000]
        both = (wide[a][:, :, None] == wide[b][:, None, :]).any(axis=2)
        here = np.where(both, wide[a], np.iinfo(np.int64).max).min(axis=1) == bucket[0]
        links += np.bincount(a[here], minlength=len(rep)) + np.bincount(b[here], minlength=len(rep))
    root, before = rep.copy(), None
    while before is None or (root != before).any():
        before = root
        root = np.minimum(root, np.where(linked, root[None, :], np.iinfo(np.int64).max).min(axis=1))
    some = linked.any(axis=1)
    return pa.table({"rep": rep[some], "root": root[some], "links": links[some]})


def connected(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """The smallest node that each node (``a``) of undirected ``edges`` (``a``, ``b``) is connected to (``b``).

    Alternately ties larger neighbours and then smaller ones to the least
    neighbour, until every node is tied to its component's least.
    """
    def seen(frame: DataFrame) -> tuple:
        return tuple(frame.agg(F.count("*"), F.sum(F.shiftright(F.xxhash64("a", "b"), 24))).first())

    edges, before = staged(spark, edges.where("a != b"), "edges"), None
    while before != (now := seen(edges)):
        before = now
        both = edges.union(edges.select("b", "a"))
        least = staged(spark, both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low")), "least")
        larger = staged(spark, both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(), "larger")
        least = staged(spark, larger.groupBy("a").agg(F.min("b").alias("low")), "least")
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
        edges = staged(spark, smaller.union(least).distinct(), "edges")
    return edges


def similar_documents(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """``doc_id``, ``class_id``, ``set_id`` and ``n_links`` of every document.

    ``set_id`` is the smallest id among documents with the same shingles,
    ``n_links`` the number of different sets similar to this one, and
    ``class_id`` the smallest id that links lead to, directly or not. A text
    without words, or null, is similar to nothing and a class of its own.
    """
    texts = documents.select("doc_id", "text")
    signed = staged(spark, texts.select(
        "doc_id", F.arrow_udf(_signatures, "struct<digest: binary, n: int, paths: array<long>>").asNondeterministic()("text").alias("of")).select("doc_id", "of.*"), "signatures")
    key = F.when(F.col("n") > 0, F.col("digest")).otherwise(F.col("doc_id").cast("string").cast("binary"))
    signed = signed.withColumn("digest", key)
    sets = staged(spark, signed.groupBy("digest").agg(
        F.min("doc_id").alias("rep"), F.first("n").alias("n"), F.first("paths").alias("paths")), "sets")

    members = sets.select("rep", "n", F.explode("paths").alias("path"))
    sizes = staged(spark, _bucket_sizes(members), "buckets")
    members = staged(spark, members.join(sizes, "path").select("rep", "n", "path", "paths", "size", F.col("shingles").alias("total")), "members")
    wanted = members.select(F.col("rep").alias("doc_id")).distinct()
    shingles = staged(spark, texts.join(wanted, "doc_id").dropDuplicates(["doc_id"]).select(
        F.col("doc_id").alias("rep"), F.arrow_udf(_shingles, "array<long>")("text").alias("shingles")), "shingles")

    small = [members.where(F.col("size") <= SMALL_BUCKET)]
    large = members.where(F.col("size") > SMALL_BUCKET)
    for _ in range(MOST_SPLITS):
        if large.isEmpty():
            break
        paths = large.groupBy("rep", "n").agg(F.flatten(F.collect_list("paths")).alias("paths"))
        deeper = staged(spark, paths.join(shingles, "rep").select(
            "rep", "n", F.explode(F.arrow_udf(_longer_paths, "array<long>")("shingles", "paths")).alias("path")), "deeper")
        sizes = staged(spark, _bucket_sizes(deeper), "buckets")
        deeper = staged(spark, deeper.join(sizes, "path").select("rep", "n", "path", "paths", "size", F.col("shingles").alias("total")), "members")
        small.append(deeper.where(F.col("size") <= SMALL_BUCKET))
        large = deeper.where(F.col("size") > SMALL_BUCKET)
    buckets = large
    for part in small:
        buckets = buckets.union(part)

    blocks = F.ceil(F.greatest(F.col("size") / BLOCK_SETS, F.col("total") / BLOCK_SHINGLES)).cast("int")
    tasks = buckets.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")).select(
        "rep", "path", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        "rep", "path", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"),
        (F.col("block") > F.col("other")).cast("int").alias("side"))
    own = buckets.groupBy("rep").agg(F.collect_set("path").alias("buckets"))
    links = staged(spark, tasks.join(own, "rep").join(shingles, "rep").groupBy("path", "first", "second").applyInArrow(
        compare_block, "rep long, root long, links long"), "links")
    n_links = links.groupBy("rep").agg(F.sum("links").alias("n_links"))
    roots = connected(spark, links.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    of_sets = staged(spark, sets.select("digest", "rep").join(n_links, "rep", "left").join(
        roots.select(F.col("a").alias("rep"), F.col("b").alias("root")), "rep", "left").select(
        "digest", F.coalesce("root", "rep").alias("class_id"), F.col("rep").alias("set_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links")), "set-classes")
    return signed.select("doc_id", "digest").join(of_sets, "digest").drop("digest")


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its class of near copies and its number of links."""
    return similar_documents(spark, spark.read.parquet(f"{source_dir}/documents.parquet"))


def one_of_each_class(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """The document with the smallest id of each class of near copies, with all its columns.

    Rows with the same ``doc_id`` are one document that was delivered again; one of them is kept.
    """
    kept = similar_documents(spark, documents).where("doc_id = class_id").select("doc_id").distinct()
    return documents.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(documents.columns)

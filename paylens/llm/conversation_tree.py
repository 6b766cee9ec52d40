"""The prefix tree of conversations: which conversations begin alike, and what sharing their beginnings saves.

Every sequence of first turns that some conversation starts with is a node. Its
members are the conversations that start with it. Trained as a tree, a shared turn
is read once instead of once per member; ``saved_tokens`` counts the words saved.

Totals over subtrees come from a centroid decomposition. Recursively, a component is
split at the node that leaves no part with more than half of it; the totals of the
parts below that node are added to it, and its own total to all nodes from it up to
the component's top. No step depends on how deep the tree is.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.ordering import in_order, running_totals
from paylens.llm.staging import staged
from paylens.operators.joins import join_to_unique

WORD = r"[^\x20\x09-\x0D]+"

# A piece of the tree has at least so many turns before it is cut.
LEAST_PIECE = 4096


def subtree_sums(parents: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The sum of ``values`` over the subtree of every node, by centroid decomposition.

    ``parents`` holds each node's parent, which comes before it, or -1 for a top.
    """
    size, children, sums = np.ones(len(parents), np.int64).tolist(), [[] for _ in parents], values.copy()
    parents = parents.tolist()
    for node in range(len(parents) - 1, -1, -1):
        if parents[node] >= 0:
            size[parents[node]] += size[node]
            children[parents[node]].append(node)

    def split(top: int) -> None:
        centroid, half = top, size[top] / 2
        while heavy := next((child for child in children[centroid] if size[child] > half), None):
            centroid = heavy
        for child in children[centroid]:
            split(child)
        if children[centroid]:
            sums[centroid] += sums[children[centroid]].sum(axis=0)
        if centroid != top:
            above = [parents[centroid]]
            while above[-1] != top:
                above.append(parents[above[-1]])
            for node in above:
                size[node] -= size[centroid]
            children[parents[centroid]].remove(centroid)
            split(top)
            sums[above] += sums[centroid]

    for node, parent in enumerate(parents):
        if parent < 0:
            split(node)
    return sums


def _sums_by_piece(nodes: DataFrame, task: Column, values: list[str]) -> DataFrame:
    """``node`` and the sums of ``values`` over the part of its subtree that lies in its own ``piece``.

    Pieces with the same ``task`` are worked on together.
    """
    def sums(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("depth", kind="stable", ignore_index=True)
        place = pd.Series(rows.index, rows["node"])
        parents = place.reindex(rows["parent"]).fillna(-1).to_numpy(np.int64)
        parents[(rows["parent_piece"] != rows["piece"]).to_numpy()] = -1
        rows[values] = subtree_sums(parents, rows[values].to_numpy(np.int64))
        return rows[["node", *values]]

    return nodes.select(task.alias("task"), "node", "parent", "piece", "parent_piece", "depth", *values).groupBy("task").applyInPandas(
        sums, "node string, " + ", ".join(f"{name} long" for name in values))


def _paths(spark: SparkSession, turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every node on the way from the root to the end of every conversation: a row per conversation and depth.

    A node's name is made from its depth and the sum of its turns' hashes, each taken
    together with its place. So the names of all beginnings of a conversation are
    running totals.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    ordered = in_order(spark, turns, "conv_id", [F.asc_nulls_first("turn"), role, text], [
        F.sha2(F.concat(F.length(role), F.lit(" "), role, text), 256).alias("digest"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words")])
    placed = running_totals(ordered, "conv_id", {"depth": F.lit(1).cast("long")})
    first, second = (F.xxhash64("digest", "depth", F.lit(salt)).cast("decimal(20,0)") for salt in (1, 2))
    summed = running_totals(placed, "conv_id", {"first": first, "second": second})
    name = lambda *parts: F.md5(F.concat_ws(" ", *parts).cast("binary"))
    below = summed.select("conv_id", "depth", "words", name("depth", "first", "second").alias("node"), name(
        F.col("depth") - 1, F.col("first") - first, F.col("second") - second).alias("parent"))
    lengths = turns.groupBy("conv_id").agg(F.count(F.lit(1)).alias("length"))
    lengths = conversations.select("conv_id").distinct().join(lengths, "conv_id", "left").withColumn(
        "length", F.coalesce("length", F.lit(0)))
    root = lengths.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("words"),
                          name(F.lit(0), F.lit(0), F.lit(0)).alias("node"), F.lit(None).cast("string").alias("parent"), "length")
    longest = lengths.orderBy(F.desc("length"), "conv_id").limit(64).select("conv_id")
    return staged(spark, join_to_unique(below, lengths, "conv_id", longest, ["depth"]).unionByName(root), "conversation-paths")


def _end_digests(paths: DataFrame) -> DataFrame:
    """``node`` and the SHA-256 of the ids of the conversations that end there, in ascending order, comma-joined.

    Sorted ids are first joined to long strings, which many tasks do also for one node.
    Only the digest itself reads a node's strings one after the other.
    """
    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, ids = batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()
            starts = [i for i, node in enumerate(nodes) if not i or node != nodes[i - 1]]
            yield pa.RecordBatch.from_pydict({
                "node": [nodes[i] for i in starts], "first": pa.array([ids[i] for i in starts], pa.int64()),
                "ids": [",".join(map(str, ids[i:end])) for i, end in zip(starts, [*starts[1:], len(ids)])]})

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for name, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if name == node:
                    digest.update(f",{ids}".encode())
                    continue
                done += [(node, digest.hexdigest())] if node else []
                node, digest = name, hashlib.sha256(ids.encode())
            yield _digest_rows(done)
        yield _digest_rows([(node, digest.hexdigest())] if node else [])

    ends = paths.where("depth = length").select("node", F.col("conv_id").cast("long").alias("conv_id")).orderBy("node", "conv_id")
    return ends.mapInArrow(joined, "node string, first long, ids string").repartition("node").sortWithinPartitions(
        "node", "first").mapInArrow(digested, "node string, ends_sha256 string")


def _digest_rows(rows: list[tuple[str, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"node": pa.array([row[0] for row in rows], pa.string()),
                                       "ends_sha256": pa.array([row[1] for row in rows], pa.string())})


def prefix_tree(spark: SparkSession, turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per node of the prefix tree of all ``conversations`` (``conv_id``).

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``, and no conversation that
    ``conversations`` lacks. Turns are read in the order of ``turn``, null first, equal ones by role and
    text; a null role or text is empty, and a row that is there twice is two turns. A
    conversation without turns ends at the root. Without conversations there is no node.

    A node goes by its smallest member ``conv_id`` and its ``depth``. Further columns:
    ``parent_conv_id``, ``n_convs`` (members), ``n_children``, ``n_leaves`` and
    ``saved_tokens`` (both over the whole subtree) and ``ends_sha256``, a digest of the
    members that end there.

    The tree is cut into pieces by how many turns lie at or below a node: ``size`` or
    fewer make a piece with all below them, and larger subtrees are cut where that number
    passes a multiple of ``size``. Both a piece and the tree of all large pieces have
    about the square root of all turns, or ``LEAST_PIECE``, and fit into one task.
    """
    paths = _paths(spark, turns, conversations)
    nodes = staged(spark, paths.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.min("depth").alias("depth"),
        F.min("parent").alias("parent"), F.min("words").alias("words"),
        F.sum(F.col("length") - F.col("depth") + 1).alias("weight")), "conversation-nodes")
    size = max(LEAST_PIECE, math.isqrt(3 * paths.count()))

    nodes = nodes.withColumn("grade", F.floor(F.col("weight") / size))
    common = nodes.orderBy(F.desc("n_convs"), "node").limit(64).select("node")
    graded = join_to_unique(paths.select("conv_id", "depth", "node"), nodes.select("node", "grade"), "node", common, ["conv_id"])
    tops = graded.groupBy("conv_id", "grade").agg(F.min_by("node", "depth").alias("piece"))
    children = nodes.groupBy("parent").agg(F.count(F.lit(1)).alias("n_children"))
    nodes = staged(spark, nodes.join(tops, ["conv_id", "grade"]).join(
        children.withColumnRenamed("parent", "node"), "node", "left").select(
        "node", "parent", "piece", "conv_id", "depth", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        (F.col("grade") > 0).alias("large"), F.col("n_children").isNull().cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")), "conversation-pieces")
    busiest = nodes.orderBy(F.desc("n_children"), "node").limit(64).select(F.col("node").alias("parent"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("piece").alias("parent_piece"))
    nodes = staged(spark, join_to_unique(nodes, parents, "parent", busiest, ["node"], how="left"), "conversation-tree")

    sums = _subtree_totals(spark, nodes, ["n_leaves", "saved_tokens"], size)
    return nodes.drop("n_leaves", "saved_tokens").join(sums, "node").join(_end_digests(paths), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))


def _subtree_totals(spark: SparkSession, nodes: DataFrame, values: list[str], size: int) -> DataFrame:
    """``node`` and the sums of ``values`` over its subtree, first for the tree of large pieces, then within every piece."""
    add = [F.sum(name).alias(name) for name in values]
    tops = nodes.where("node = piece").select("piece", "parent", "parent_piece", "depth", "large")
    pieces = staged(spark, nodes.groupBy("piece").agg(*add).join(tops, "piece"), "conversation-piece-totals")
    hanging = pieces.where("not large").groupBy(F.col("parent_piece").alias("piece")).agg(*add)
    large = pieces.where("large")
    own = large.select("piece", *values).unionByName(hanging.where("piece is not null")).groupBy("piece").agg(*add)
    trunk = large.drop(*values).join(own, "piece").select(
        F.col("piece").alias("node"), F.col("parent_piece").alias("parent"), "depth", *values,
        F.lit("trunk").alias("piece"), F.lit("trunk").alias("parent_piece"))
    whole = _sums_by_piece(trunk, F.lit(0), values).join(large.select(F.col("piece").alias("node"), "parent"), "node")
    below = whole.select("parent", *values).unionByName(pieces.where("not large").select("parent", *values)).where(
        "parent is not null").groupBy(F.col("parent").alias("node")).agg(*[F.sum(name).alias(f"{name}_below") for name in values])
    carried = nodes.join(below, "node", "left").withColumns(
        {name: F.col(name) + F.coalesce(f"{name}_below", F.lit(0)) for name in values})
    tasks = math.ceil(nodes.count() / LEAST_PIECE) or 1
    return _sums_by_piece(carried, F.pmod(F.xxhash64("piece"), F.lit(tasks)), values)

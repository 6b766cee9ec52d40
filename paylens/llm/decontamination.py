"""Benchmark decontamination: find benchmark passages in documents, also slightly changed ones.

A passage with few edits still shares many q-grams with its source, and all of
them on nearby diagonals (place in the document minus place in the passage). The
q-gram lemma says how many at least. Only regions with so many shared q-grams in
one of the overlapping bands of diagonals are aligned with the passage.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.text_arrays import LOWER, mix, text_slices

GRAM = 8
EDIT_SHARE = 0.1

# Passages are sent to every task in blocks of at most about this many bytes.
BLOCK_BYTES = 4_000_000

# Letter case and the kind of white space do not matter.
_PLAIN = LOWER.copy()
_PLAIN[[0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = 0x20

_FILTER_BITS = 22


def _grams(data: np.ndarray) -> np.ndarray:
    if len(data) < GRAM:
        return np.zeros(0, np.uint64)
    padded = np.concatenate([data, np.zeros(GRAM, np.uint8)])
    grams = np.empty(len(data), np.uint64)
    for shift in range(GRAM):
        part = padded[shift:shift + len(data) // GRAM * GRAM + GRAM]
        words = np.frombuffer(part[:len(part) // GRAM * GRAM].tobytes(), "<u8")
        grams[shift::GRAM] = words[:len(grams[shift::GRAM])]
    return grams[:len(data) - GRAM + 1]


class PassageIndex:
    """The q-grams of a block of passages, with each passage's edit budget and least number of shared q-grams."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = [(item, _PLAIN[np.frombuffer(text.encode(), np.uint8)]) for item, text in items]
        lengths = np.array([len(text) for _, text in self.items], np.int64)
        self.budgets = np.minimum((lengths * EDIT_SHARE).astype(int), np.maximum(lengths // GRAM - 1, 0))
        self.least = lengths - GRAM + 1 - GRAM * self.budgets
        self.width = int(self.budgets.max(initial=0)) + 1
        grams = [_grams(text) for _, text in self.items]
        owner = np.repeat(np.arange(len(grams)), [len(one) for one in grams])
        place = np.concatenate([np.arange(len(one)) for one in grams] + [np.zeros(0, int)])
        grams = np.concatenate(grams + [np.zeros(0, np.uint64)])
        order = np.argsort(grams, kind="stable")
        self.owner, self.place = owner[order], place[order]
        self.grams, self.first, self.times = np.unique(grams[order], return_index=True, return_counts=True)
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[mix(self.grams) >> np.uint64(64 - _FILTER_BITS)] = True

    def regions(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Row, passage and first diagonal of every band with enough shared q-grams."""
        grams = _grams(data)
        at = np.flatnonzero(self.maybe[mix(grams) >> np.uint64(64 - _FILTER_BITS)])
        if not len(at) or not len(self.grams):
            return
        known = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        same = self.grams[known] == grams[at]
        at, known = at[same], known[same]
        times = self.times[known]
        hit = np.repeat(self.first[known] - np.cumsum(times) + times, times) + np.arange(times.sum())
        at = np.repeat(at, times)
        row = np.searchsorted(offsets, at, "right") - 1
        band = (at - offsets[row] - self.place[hit]) // self.width
        bands, passages = (int(np.diff(offsets).max()) + 1 << 1) // self.width + 4 + int(self.place.max()), len(self.items)
        group = (row * passages + self.owner[hit]) * bands + band + int(self.place.max()) // self.width + 2
        groups, counts = np.unique(group, return_counts=True)
        # A band is two widths wide: it counts the hits of its own half and of the next.
        following = np.searchsorted(groups, groups + 1)
        next_counts = np.where(np.append(groups, -1)[following] == groups + 1, np.append(counts, 0)[following], 0)
        for one in groups[counts + next_counts >= self.least[groups // bands % passages]]:
            diagonal = (one % bands - int(self.place.max()) // self.width - 2) * self.width
            yield int(one // bands // passages), int(one // bands % passages), int(diagonal)

    def find(self, texts: pa.Array) -> Iterator[list[dict]]:
        """The passages in each text, each once, with where it ends in the text and its number of edits."""
        for _, data, offsets in text_slices(texts):
            data = _PLAIN[data]
            found: list[dict[int, dict]] = [{} for _ in offsets[1:]]
            regions = list(self.regions(data, offsets))
            starts = [max(offsets[row], offsets[row] + diagonal) for row, _, diagonal in regions]
            ends = [min(offsets[row + 1], offsets[row] + diagonal + 2 * self.width + len(self.items[passage][1]) + self.budgets[passage])
                    for row, passage, diagonal in regions]
            edits, lengths = align([self.items[passage][1] for _, passage, _ in regions],
                                   [data[start:end] for start, end in zip(starts, ends)])
            for (row, passage, _), start, cost, length in zip(regions, starts, edits, lengths):
                item = self.items[passage][0]
                if cost <= self.budgets[passage] and (item not in found[row] or cost < found[row][item]["edits"]):
                    found[row][item] = {"item_id": item, "end_byte": int(start - offsets[row] + length), "edits": int(cost)}
            yield from (list(one.values()) for one in found)


def align(passages: list[np.ndarray], regions: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For each pair the fewest edits that turn some part of the region into the passage, and where that part ends.

    All pairs are aligned at once, letter by letter of the passages, over the
    band of diagonals that the regions leave free. Pairs beyond the largest edit
    budget are given up on the way and have a number above it.
    """
    sizes = np.array([len(one) for one in passages], np.int64)
    spans = np.array([len(one) for one in regions], np.int64)
    best, ends = np.full(len(sizes), 1 << 14), np.zeros(len(sizes), np.int64)
    if not len(sizes):
        return best, ends
    budget = int(max(sizes.max() * EDIT_SHARE, 1))
    steps = np.arange(int(np.maximum(spans - sizes, 0).max()) + 2 * budget + 1, dtype=np.int16)
    letters = np.full((len(sizes), int(sizes.max())), 257, np.int16)
    padded = np.full((len(sizes), len(steps) + int(sizes.max()) + int(spans.max())), 256, np.int16)
    for pair, (passage, region) in enumerate(zip(passages, regions)):
        letters[pair, :len(passage)] = passage
        padded[pair, budget:budget + len(region)] = region
    # costs[pair, d]: the passage so far against the region up to as many letters plus d - budget.
    pairs, costs = np.arange(len(sizes)), np.tile(np.where(steps >= budget, 0, budget + 1).astype(np.int16), (len(sizes), 1))
    for row in range(int(sizes.max()) + 1):
        done = sizes[pairs] == row
        if done.any():
            last = row + steps[None, :].astype(np.int64) - budget
            whole = np.where(last <= spans[pairs[done], None], costs[done], 1 << 14)
            place = np.argmin(whole, axis=1)
            best[pairs[done]], ends[pairs[done]] = whole[np.arange(len(place)), place], last[0, place]
        if done.any() or row % 16 == 15:
            going = ~done & (costs.min(axis=1) <= budget)
            pairs, costs, letters, padded = pairs[going], costs[going], letters[going], padded[going]
        if not len(pairs):
            break
        change = costs + (padded[:, row:row + len(steps)] != letters[:, row, None])
        change[:, :-1] = np.minimum(change[:, :-1], costs[:, 1:] + 1)
        costs = np.minimum.accumulate(change - steps, axis=1) + steps
    return best, ends


def passage_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The passages (``item_id``, ``text``) in blocks small enough for every task; null and very short ones are left out."""
    usable = benchmark.where(F.octet_length("text") >= 2 * GRAM)
    blocks = math.ceil((usable.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / BLOCK_BYTES)
    for block in range(blocks):
        yield [(row["item_id"], row["text"]) for row in usable.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text").collect()]


def passages_in(text: Column, items: list[tuple[int, str]]) -> Column:
    """An array of ``item_id``, ``end_byte`` and ``edits`` for a text column; empty for null."""
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("end_byte", pa.int64()), ("edits", pa.int32())]))

    @F.arrow_udf("array<struct<item_id: long, end_byte: long, edits: int>>")
    def find_passages(texts: pa.Array) -> pa.Array:
        return pa.array(PassageIndex(items).find(texts), kind)

    return find_passages.asNondeterministic()(text)


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every benchmark passage found in a document: ``doc_id``, ``item_id``, where it ends and its edits."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    found = spark.createDataFrame([], "doc_id long, item_id long, end_byte long, edits int")
    for items in passage_blocks(spark.read.parquet(f"{source_dir}/benchmark.parquet")):
        found = found.union(documents.select("doc_id", F.explode(passages_in(F.col("text"), items)).alias("found")).select(
            "doc_id", "found.*"))
    return found


def without_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    for items in passage_blocks(benchmark):
        documents = documents.select(F.struct("*").alias("row"), passages_in(F.col("text"), items).alias("found")).where(
            F.size("found") == 0).select("row.*")
    return documents

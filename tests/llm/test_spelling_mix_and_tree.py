"""Spelling variants, source mixing and the conversation tree against plain computations. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from paylens.llm import conversation_tree, ordering, source_mix, spelling

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


# ------------------------------------------------------------------ spelling

def edits(a: str, b: str) -> int:
    line = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, line[0] = line[0], i
        for j, y in enumerate(b, 1):
            before, line[j] = line[j], min(line[j] + 1, line[j - 1] + 1, before + (x != y))
    return line[-1]


def plain_variants(texts, least_length, least_count, times):
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), word) for text in texts for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = {word: n for word, n in counts.items() if len(word) >= least_length and n >= least_count}
    near = {word: [other for other in counts if edits(word, other) == 1] for word in counts}
    form = {word: best for word, others in near.items() if others
            for best in [min(others, key=lambda other: (-counts[other], other))] if counts[best] >= times * counts[word]}

    def root(word):
        return root(form[word]) if word in form else word
    return sorted(((word, form.get(word), root(word), n, len(near[word]), counts.get(form.get(word))) for word, n in counts.items()), key=repr)


def test_variants_equal_comparing_all_words(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK", 7)
    chosen = random.Random(5)
    base = ["".join(chosen.choices("aeinrst", k=chosen.randrange(4, 7))) for _ in range(40)] + ["straße", "Écran", "écran", "ecran"]
    texts = [None, "", " 12 !", "stone " * 300_000]
    for word in base:
        i = chosen.randrange(len(word))
        texts += [" ".join([word] * chosen.randrange(1, 60)), f"{word[:i]}{word[i + 1:]}, {word[:i]}x{word[i:]}. {word.upper()}"] * 2
    texts += ["stones stones stonez", "abcdef bacdef"]
    docs = spark.createDataFrame([(i, text, "clash") for i, text in enumerate(texts)], "doc_id long, text string, word string").coalesce(2)
    assert rows(spelling.spelling_variants(spark, docs, 4, 1, 3)) == plain_variants(texts, 4, 1, 3)
    assert rows(spelling.spelling_variants(spark, docs.limit(0))) == []


def test_chains_of_forms_end_at_the_root(spark):
    text = " ".join(["letter"] * 125 + ["lettes"] * 25 + ["lettos"] * 5 + ["lattos"])
    found = spelling.spelling_variants(spark, spark.createDataFrame([(1, text)], "doc_id long, text string"), 6, 1, 5)
    assert {row["word"]: (row["form"], row["root"]) for row in found.collect()} == {
        "letter": (None, "letter"), "lettes": ("letter", "letter"), "lettos": ("lettes", "letter"), "lattos": ("lettos", "letter")}


@pytest.mark.parametrize("a, b", [("ab", "ab"), ("ab", "abc"), ("ab", "bab"), ("ab", "ba"), ("ab", "xb"), ("", "a"), ("aab", "aaab"), ("ab", "xby")])
def test_one_edit_equals_the_edit_distance(a, b):
    assert spelling.one_edit_apart(a, b) == (edits(a, b) == 1)


def test_long_texts_are_cut_between_words(monkeypatch):
    monkeypatch.setattr(spelling, "_PART", 5)
    text = "one longerword, and été  " * 3
    parts = list(spelling._parts(text))
    assert "".join(parts) == text and [w for part in parts for w in spelling.LETTERS.findall(part)] == spelling.LETTERS.findall(text)


# -------------------------------------------------------------------- mixing

def test_sources_reach_their_targets(spark):
    sources = ["big"] * 600 + ["mid"] * 300 + ["few"] * 10 + [None] * 90 + ["mute"] * 3
    docs = spark.createDataFrame([(i, source, "" if source == "mute" else "word " * (1 + i % 7), "clash") for i, source in enumerate(sources)],
                                 "doc_id long, source string, text string, copies string")
    weights = spark.createDataFrame([("big", 1), ("mid", 2), ("few", 3), (None, 1), ("mute", 5), ("absent", 9)], "source string, weight int")
    sizes = {}
    for i, source in enumerate(sources):
        sizes[source] = sizes.get(source, 0) + (0 if source == "mute" else 1 + i % 7)
    sized = docs.select("doc_id", "source", source_mix.n_words("text").alias("size"))
    found = source_mix.with_copies(spark, sized, weights).collect()
    targets = {row["source"]: row["target"] for row in found}
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    assert targets["few"] == 3 * sizes["few"] and targets["mute"] == 0
    assert targets["mid"] == pytest.approx(2 * targets["big"]) and targets[None] == pytest.approx(min(3 * sizes[None], targets["big"]))
    for row in found:
        rate = row["target"] / row["source_size"] if row["source_size"] else 0
        assert row["source_size"] == sizes[row["source"]] and row["copies"] in (int(rate), int(rate) + (rate % 1 > 0))
    for source in ("big", "mid"):
        assert sum(row["copies"] * row["size"] for row in found if row["source"] == source) == pytest.approx(targets[source], rel=0.15)
    whole = source_mix.mixed(spark, docs, weights)
    assert whole.columns == docs.columns
    assert Counter(row["doc_id"] for row in whole.collect()) == Counter({row["doc_id"]: row["copies"] for row in found if row["copies"]})
    assert found == source_mix.with_copies(spark, sized, weights).collect()


def test_mix_of_nothing_and_of_unweighted_sources_is_empty(spark):
    docs = spark.createDataFrame([(1, "a", "some words"), (1, "a", "some words")], "doc_id long, source string, text string")
    weights = spark.createDataFrame([("a", 1)], "source string, weight int")
    assert source_mix.mixed(spark, docs.limit(0), weights).count() == 0
    assert source_mix.mixed(spark, docs, weights.limit(0)).count() == 0
    assert source_mix.mixed(spark, docs, weights).count() == 2


# ---------------------------------------------------------- conversation tree

@pytest.mark.parametrize("shape", ["path", "star", "random", "forest", "none"])
def test_centroid_decomposition_sums_subtrees(shape):
    chosen, n = random.Random(3), 0 if shape == "none" else 500
    parents = np.array([{"path": i - 1, "star": 0 if i else -1, "random": chosen.randrange(i) if i else -1,
                         "forest": chosen.randrange(-1, i)}[shape] for i in range(n)], np.int64)
    values = np.array([[chosen.randrange(9), 1] for _ in range(n)], np.int64).reshape(-1, 2)
    want = values.copy()
    for node in range(n - 1, -1, -1):
        if parents[node] >= 0:
            want[parents[node]] += want[node]
    assert (conversation_tree.subtree_sums(parents, values) == want).all()


def plain_tree(conversations: dict[int, list[tuple[str, str]]]):
    nodes = {tuple(turns[:d]) for turns in conversations.values() for d in range(len(turns) + 1)}
    members = {node: sorted(c for c, turns in conversations.items() if tuple(turns[:len(node)]) == node) for node in nodes}
    saved = {node: (len(members[node]) - 1) * len(WORD.findall(node[-1][1])) if node else 0 for node in nodes}
    children = {node: [other for other in nodes if len(other) == len(node) + 1 and other[:-1] == node] for node in nodes}
    result = []
    for node in nodes:
        below = [other for other in nodes if other[:len(node)] == node]
        ends = ",".join(str(c) for c in members[node] if len(conversations[c]) == len(node))
        result.append((members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]), len(children[node]),
                       sum(not children[other] for other in below), sum(saved[other] for other in below), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(result, key=repr)


@pytest.mark.parametrize("piece", [4, 4096])
def test_tree_equals_a_plain_one(spark, monkeypatch, piece):
    monkeypatch.setattr(conversation_tree, "LEAST_PIECE", piece)
    chosen = random.Random(piece)
    talk = {c: [(chosen.choice(["user", ""]), chosen.choice(["hi", "a b", ""])) for _ in range(chosen.randrange(7))] for c in range(60)}
    talk[60] = talk[61] = [("user", f"turn {i}") for i in range(200)]
    talk[62] = [("user", "word " * 200_000)]
    turns = [(c, None if i == 0 else i, role or None, text or None, "clash") for c, all_turns in talk.items() for i, (role, text) in enumerate(all_turns)]
    chosen.shuffle(turns)
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, node string")
    ids = spark.createDataFrame([(c,) for c in [*talk, 3]], "conv_id long")
    assert rows(conversation_tree.prefix_tree(spark, frame, ids)) == plain_tree(talk)


def test_repeated_turns_ties_and_no_conversations(spark):
    turns = spark.createDataFrame([(1, 0, "user", "b"), (1, 0, "user", "a"), (1, 0, "user", "a")], "conv_id long, turn long, role string, text string")
    ids = turns.select("conv_id")
    assert rows(conversation_tree.prefix_tree(spark, turns, ids)) == plain_tree({1: [("user", "a"), ("user", "a"), ("user", "b")]})
    assert conversation_tree.prefix_tree(spark, turns.limit(0), ids.limit(0)).count() == 0


def test_totals_run_on_over_the_parts_of_one_key(spark):
    values = [(key, i, i % 5) for key, n in (("a", 3), ("b", 4000), ("c", 3)) for i in range(n)]
    frame = spark.createDataFrame(values, "key string, at long, amount long").repartition(5)
    ordered = ordering.in_order(spark, frame, "key", [frame["at"]], [frame["at"], frame["amount"]])
    total, want = Counter(), []
    for key, i, amount in values:
        total[key] += amount
        want.append((key, i, total[key]))
    found = ordering.running_totals(ordered, "key", {"total": ordered["amount"]})
    assert rows(found.select("key", "at", "total")) == sorted(want, key=repr)

"""The text operators against brute force, exact round trips and hand-made labels. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from paylens.llm import (bpe, decontamination, language_id, language_model, quality, quality_rules, similarity_join,
                         toxicity, url_filter, warc)

WORDS = "river stone walks under bright morning clouds while seven children carry baskets over wooden bridges".split()
ODD = [None, "", " \n\t ", "x", "a b c d", "é 漢字 ñ", "word " * 30_000]


def prose(seed: int, n: int) -> list[str]:
    chosen = random.Random(seed)
    return [chosen.choice(WORDS) + str(chosen.randrange(50)) * (chosen.random() < 0.5) for _ in range(n)]


def documents(spark, texts, extra=""):
    rows = [(i, text, "clash") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string").coalesce(2)


def test_tokens_decode_to_the_same_bytes_and_long_texts_encode_as_a_whole(spark):
    ranks = bpe.read_ranks()
    encoder = bpe.encoding(ranks)
    texts = ODD + ["it's 12 o'clock!?  \n\n next " * 9_000, "a" + " " * 250_000 + "b", "tail" + "\n" * 150_000]
    rows = bpe.with_tokens(documents(spark, texts), ranks).select(
        "doc_id", "token_ids", "n_tokens", bpe.decode("token_ids", ranks).alias("raw")).collect()
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert bytes(row["raw"]) == text.encode()
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == encoder.encode_ordinary(text)
        assert row["n_tokens"] * 4 == len(row["token_ids"])
    digest = lambda data: hashlib.sha256(data).hexdigest()
    checked = documents(spark, texts).select("doc_id", bpe.round_trip(F.col("text"), ranks).alias("of")).select("doc_id", "of.*")
    assert sorted(map(tuple, checked.collect())) == sorted(
        (row["doc_id"], row["n_tokens"], digest(row["token_ids"]), digest(row["raw"])) for row in rows)


def test_toxic_texts_are_found_and_rows_keep_their_columns(spark):
    texts = [" ".join(prose(i, 60)) + (" you stupid idiot" * 3 if i % 4 == 0 else "") for i in range(200)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, label int")
    model = toxicity.fit(spark, docs, labels, trees=5)
    new = documents(spark, ODD + [" ".join(prose(900, 60)) + " you stupid idiot" * 3, " ".join(prose(901, 60))])
    scores = {row["row"]["doc_id"]: row["score"] for row in toxicity.score(new, model).collect()}
    assert scores[len(ODD)] > 0.5 > scores[len(ODD) + 1] and all(0 <= score <= 1 for score in scores.values())
    assert toxicity.fit(spark, docs, labels.limit(0)).trees is None


def test_one_abusive_passage_in_a_long_text_and_unseen_forms_of_a_word_count():
    data = lambda text: (np.frombuffer(text.encode(), np.uint8), np.array([0, len(text.encode())]))
    stems = np.sort(toxicity._words(*data("grubblex"), toxicity._STEM)[2])
    calm, passage = "river stone " * 4_000, "grubblish grubblers idiot "
    features = toxicity.text_features(*data(calm + passage + calm + "idiot"), stems)[0]
    assert list(features[:2]) == [2, 1]
    assert list(toxicity.text_features(*data(""), stems)[0][:2]) == [0, 0]


def test_archives_return_every_page_and_histories_are_sorted(spark, tmp_path):
    page = "<p>same</p>" * 20
    pages = [(3, "http://b.org/x", page), (1, "http://a.org/\r\nX: y", page), (2, None, "short"), (4, "http://b.org/x", "short"),
             (5, "http://b.org/x", None), (6, "http://a.org/", "WARC/1.1\r\n\r\n\r\n\r\n" * 9)]
    frame = spark.createDataFrame([(*one, "2024-01-01T00:00:00Z") for one in pages], "page_id long, url string, html string, captured_at string")
    warc.write_archives(spark, frame, str(tmp_path / "warc"), records_per_file=2)
    rows = warc.capture_histories(warc.read_runs(spark, str(tmp_path / "warc"))).collect()
    found = {row["page_id"]: row for row in rows}
    for page_id, _, html in pages:
        data = (html or "").encode()
        assert (found[page_id]["payload_bytes"], found[page_id]["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
    assert {i: row["refers_to"] for i, row in found.items()} == {1: None, 2: None, 3: 1, 4: None, 5: None, 6: None}
    keys = [(row["url_key"], row["captured_at"], row["page_id"]) for row in rows]
    assert keys == sorted(keys)


@pytest.mark.parametrize("k", [0, 1, 2, 3, 7, 8])
def test_loser_tree_merges_any_number_of_runs(k):
    chosen = random.Random(k)
    runs = [sorted((chosen.randrange(9), 0, i) for i in range(chosen.randrange(8))) for _ in range(k)]
    assert list(warc.merge_runs(runs)) == sorted(row for run in runs for row in run)


@pytest.mark.parametrize("most_frequent", [0, 12, 10_000])
def test_byte_model_equals_a_plain_context_tree_and_words_their_counts(spark, monkeypatch, most_frequent):
    train, other = ["the cat sat", "A cat ate the rat", "", "ratatat the hat é"], ["the cat ate", "zebra", None]
    depth, nodes = language_model.DEPTH, defaultdict(lambda: [0, 0])

    def decisions(text):
        data = bytes(depth) + (text or "").lower().encode() + b"\xff"
        for i in range(depth, len(data)):
            for bit in range(8):
                contexts = [data[i - d:i] for d in range(depth + 1)]
                yield [(c, 1 << bit | data[i] >> 8 - bit) for c in contexts], data[i] >> 7 - bit & 1

    for text in train:
        for path, one in decisions(text):
            for node in path:
                nodes[node][one] += 1
    estimate = lambda a, b: math.lgamma(a + .5) + math.lgamma(b + .5) - math.lgamma(a + b + 1) - math.log(math.pi)
    weighted, deeper = {}, Counter()
    for node in sorted(nodes, key=lambda one: -len(one[0])):
        own = estimate(*nodes[node])
        weighted[node] = own if len(node[0]) == depth else np.logaddexp(own, deeper[node]) - math.log(2)
        deeper[node[0][1:], node[1]] += weighted[node] if node[0] else 0

    def score(text):
        total = 0.0
        for path, one in decisions(text):
            left, chance = 1.0, 0.0
            for node in path:
                a, b = nodes.get(node, (0, 0))
                stop = 1 if len(node[0]) == depth else math.exp(estimate(a, b) - math.log(2) - weighted[node]) if node in weighted else .5
                chance, left = chance + left * stop * (b + .5) / (a + b + 1), left * (1 - stop)
            total += math.log10(chance if one else 1 - chance)
        return total

    texts = train + other + other[:1]
    frame = spark.createDataFrame([(i, t, i < len(train)) for i, t in enumerate(texts)], "doc_id long, text string, trains boolean")
    count = Counter(word for text in train for word in [*text.lower().split(), None])
    monkeypatch.setattr(language_model, "FREQUENT_GRAMS", most_frequent)
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", most_frequent)
    rows = language_model.scored(spark, frame).collect()
    assert sorted(row["doc_id"] for row in rows) == list(range(len(texts)))
    for row in rows:
        text = texts[row["doc_id"]]
        assert row["score"] == pytest.approx(score(text), abs=1e-5)
        words = [*(text or "").lower().split(), None]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (
            len(words), sum(word in count for word in words), count.total())
        assert row["base_score"] == pytest.approx(
            sum(math.log10((count[word] + 1) / (count.total() + len(count) + 1)) for word in words), abs=1e-5)


def test_a_model_of_no_texts_scores_no_rows_and_one_without_training_rows_all(spark):
    none = spark.createDataFrame([], "doc_id long, text string, trains boolean")
    assert language_model.scored(spark, none).collect() == []
    untrained = none.union(spark.createDataFrame([(1, "a b", False), (1, None, False)], none.schema))
    rows = language_model.scored(spark, untrained).collect()
    assert sorted((row["n_tokens"], row["n_known"], row["train_tokens"]) for row in rows) == [(1, 0, 0), (3, 0, 0)]
    assert all(row["base_score"] == 0 and row["score"] < 0 for row in rows)


def test_quality_machine_separates_and_weighs_pairs_in_linear_time(spark):
    texts = [" ".join(w + ("$$$" if i % 3 == 0 else "") for w in prose(i, 50)) + "." for i in range(150)]
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(150)], "doc_id long, label int")
    machine = quality.fit(spark, documents(spark, texts), labels)
    rows = documents(spark, texts + ODD).select("doc_id", quality.quality("text", machine).alias("p")).collect()
    assert all((row["p"] > 0.5) == (row["doc_id"] % 3 != 0) for row in rows if row["doc_id"] < 150)
    x = np.random.default_rng(1).random(machine.weights.size)
    pairs = sum(x[i] * x[j] * machine.factors[i] @ machine.factors[j] for i in range(x.size) for j in range(i))
    assert machine.probability(x[None, :])[0] == pytest.approx(1 / (1 + math.exp(-(machine.bias + x @ machine.weights + pairs))))


def test_url_terms_count_only_as_words_and_the_longest_rule_wins(spark):
    urls = ["http://essex.org/", "http://a.org/porn", "http://a.org/free-poker", "http://a.org/free", None, "no scheme",
            "HTTP://WWW.Example.NET/en/x?q#f", "http://www.example.net/de/", "http://notexample.com/de/"]
    frame = spark.createDataFrame([(url,) for url in urls], "url string")
    host, path = url_filter.host_and_path(frame["url"])
    rows = frame.select(host.alias("h"), path.alias("p"), url_filter.matching_rule(host, path, url_filter.RULES)["rule"].alias("rule"),
                        url_filter.term_hits("url", url_filter.STRICT_TERMS, url_filter.SOFT_TERMS).alias("hits")).collect()
    assert [tuple(row["hits"]) for row in rows] == [(0, 0), (1, 0), (0, 2), (0, 1)] + [(0, 0)] * 5
    assert [row["rule"] for row in rows[4:]] == [None, None, "example.net/en/", "net/", None]
    assert (rows[6]["h"], rows[6]["p"], rows[4]["h"]) == ("www.example.net", "/en/x", "")


def test_changed_passages_are_found_and_clean_texts_are_not(spark):
    passages = [(i, " ".join(prose(i, 25))) for i in range(20)]
    changed = passages[3][1].replace("e", "", 3).upper()
    texts = ODD + [" ".join(prose(70, 40)), f"before {passages[5][1]} after", f"before {changed} after"]
    found = documents(spark, texts).select("doc_id", decontamination.passages_in("text", passages).alias("found")).collect()
    hits = {row["doc_id"]: [(one["item_id"], one["edits"]) for one in row["found"]] for row in found if row["found"]}
    assert hits[len(ODD) + 1] == [(5, 0)] and hits[len(ODD) + 2][0][0] == 3 and len(hits) == 2


def test_similar_documents_equal_a_brute_force_join(spark):
    base, texts = [prose(i, 120) for i in range(12)], list(ODD)
    for i, words in enumerate(base):
        for copy in range(4):
            new = list(words)
            for change in range(copy):
                new[(17 * change + 11 * i) % 120] = f"new{copy}"
            texts.append(" ".join(new))
    texts += texts[-3:]
    sets = similarity_join.shingle_sets(__import__("pyarrow").array(texts))
    similar = lambda a, b: len(a) and len(b) and len(np.intersect1d(a, b)) >= 0.8 * len(np.union1d(a, b))
    rows = {row["doc_id"]: row for row in similarity_join.similar_documents(spark, documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    different = {tuple(one): one for one in sets if len(one)}
    for i, own in enumerate(sets):
        links = sum(bool(similar(own, other)) for key, other in different.items() if key != tuple(own))
        assert rows[i]["n_links"] == links
        for j in range(i):
            if similar(own, sets[j]):
                assert rows[i]["class_id"] == rows[j]["class_id"]


def test_large_groups_that_differ_in_one_word_stay_linked(spark):
    size, templates = 300, [prose(seed, 60) for seed in (71, 72, 73, 74)]
    texts = [" ".join([*words[:30], f"number{i}", *words[30:]]) for words in templates for i in range(size)]
    rows = similarity_join.similar_documents(spark, documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (row["class_id"], row["n_links"]) == (row["doc_id"] // size * size, size - 1)


def test_a_document_delivered_twice_is_kept_once(spark):
    twice = documents(spark, [" ".join(prose(75, 40)), " ".join(prose(76, 40))])
    kept = similarity_join.one_of_each_class(spark, twice.union(twice.where("doc_id = 0")))
    assert sorted(row["doc_id"] for row in kept.collect()) == [0, 1]


def test_languages_are_told_apart(spark):
    german = "der die das und nicht ein eine schön straße über wieder morgen abend".split()
    rows = [(i, " ".join(random.Random(i).choices(german if i % 2 else WORDS, k=40)), "de" if i % 2 else "en") for i in range(80)]
    model = language_id.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = [None, "", "12 34", "die schöne straße am abend", "bright morning clouds over bridges"]
    found = documents(spark, texts).select("doc_id", language_id.identify("text", model).alias("of")).orderBy("doc_id").collect()
    assert [row["of"]["lang"] for row in found] == ["und", "und", "und", "de", "en"]


def test_repeated_windows_and_failing_lines(spark):
    texts = ["a b c a b c", "a a a a", "a b c d", "", "a b c x a b c a b c"]
    frame = documents(spark, texts).orderBy("doc_id")
    got = frame.select(quality_rules.repeated_window_words(quality_rules._words(frame["text"])).alias("n")).collect()

    def brute(words):
        count = Counter(zip(words, words[1:], words[2:]))
        return len({i + k for i in range(len(words) - 2) if count[tuple(words[i:i + 3])] > 1 for k in range(3)})
    assert [row["n"] for row in got] == [brute(text.split()) for text in texts]
    menu = documents(spark, ["Home | News | Shop\nA plain sentence stays.\nAll rights reserved"])
    assert menu.select(quality_rules.clean_lines("text").alias("t")).first()["t"] == "A plain sentence stays."

"""The whole pipeline over a small folder with odd rows. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np

import corpus_pipeline
from paylens.llm import bpe

ENGLISH = "river stone walks under bright morning clouds while seven children carry baskets over wooden bridges".split()
GERMAN = "der die das und nicht ein eine schön straße über wieder morgen abend".split()


def test_pipeline_drops_what_each_stage_rejects(spark, tmp_path):
    prose = lambda seed, words=ENGLISH, n=80: " ".join(random.Random(seed).choices(words, k=n))
    passage = "the benchmark asks which planet has rings made of ice and how far away it is"
    texts = {i: prose(i, GERMAN if i % 2 else ENGLISH) for i in range(120)}
    toxic = {i for i in range(0, 120, 6)}
    texts |= {i: f"{texts[i]} you stupid idiot you worthless idiot" for i in toxic}
    texts |= {200: None, 201: "", 202: "12 34 !", 203: texts[1], 204: f"{prose(204)} {passage} {prose(205)}", 205: prose(206, n=60_000)}
    rows = [(i, text, "de" if i % 2 else "en", "web", len(text or ""), "clash") for i, text in texts.items()]
    rows += [row for row in rows if row[0] == 3]
    folder = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score string").coalesce(2).write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(120)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    ranks = bpe.read_ranks()
    found = corpus_pipeline.run(spark, folder).collect()
    assert sorted(row["doc_id"] for row in found) == sorted(set(texts) - toxic - {200, 201, 202, 203, 204})
    for row in found:
        assert bpe.encoding(ranks).decode(np.frombuffer(row["token_ids"], "<u4").tolist()) == texts[row["doc_id"]]

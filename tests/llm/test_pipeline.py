"""Stages of the corpus pipeline on small rows, odd ones among them."""

from __future__ import annotations

import random

import corpus_pipeline

RNG = random.Random(6)
DOCS = "doc_id long, text string, lang string, source string"


def words(n: int) -> list[str]:
    return ["".join(RNG.choices("abcdefghij", k=7)) for _ in range(n)]


def test_copies_four_fifths_alike_are_near(spark):
    rows = []
    for i in range(20):  # made-up texts; 3 changed words of 150 leave 131 of 161 shingles, or 81 percent
        text = words(150)
        rows.append((2 * i, " ".join(text), "en", "s"))
        for at in (20, 70, 120):
            text[at] = "zzz"
        rows.append((2 * i + 1, " ".join(text), "en", "s"))
    left = corpus_pipeline.without_near_copies(spark, spark.createDataFrame(rows, DOCS), "").collect()
    assert sorted(r.doc_id // 2 for r in left) == list(range(20))


def test_documents_without_an_id_of_their_own_stay(spark):
    texts = [" ".join(words(80)) for _ in range(6)]
    ids = [None, None, 1, 1, 2, 3]
    rows = [(i, t, "en", "s") for i, t in zip(ids, texts)] + [(None, texts[0], "en", "s"), (None, texts[4], "en", "s"), (3, texts[5], "en", "s")]
    left = corpus_pipeline.without_near_copies(spark, spark.createDataFrame(rows, DOCS), "").collect()
    assert sorted(r.text for r in left) == sorted(texts)

"""Infilling, conversations and spelling variants against plain versions on small rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.chat_format import CONTROLS, escape, format_conversations, read_turns, unescape
from ledgerlens.llm.fill_in_middle import Boundaries, WaveletMatrix, fill_in_middle, restored
from ledgerlens.llm.spelling import bloom_filters, spelling_variants

ODD_TEXTS = ["", None, "\n", "\n\n\n", "no end", "a\nb\n", "x" * 200_000, "Ünï. Code! \U0001f600\n😀 b", "has <P> mark\nand more", "<\nS>\n<P\n>"]


def test_wavelet_ranks_match_counts():
    symbols = np.random.default_rng(1).integers(0, 4, 300).astype(np.uint8)
    for n in (0, 1, 63, 64, 65, 300):
        matrix = WaveletMatrix(symbols[:n])
        for end in {0, n // 3, n}:
            assert [matrix.rank(s, end) for s in range(4)] == [int((symbols[:end] == s).sum()) for s in range(4)]


def test_units_nest_and_cover_the_text():
    text = "One two. Three?\nfour  five\nsix"
    for unit, ends in {"line": [16, 27, 30], "sentence": [9, 16, 27, 30], "word": [4, 9, 16, 21, 27, 30]}.items():
        found = Boundaries(text, unit)
        assert [found.after(k) for k in range(found.units + 1)] == [0, *ends]


@pytest.mark.parametrize("unit", ["line", "sentence", "word"])
def test_infilling_gives_the_text_back(spark, unit):
    rows = [(i, t, "kept") for i, t in enumerate(ODD_TEXTS * 3)] + [(None, "a\nb\nc", None), (None, None, None), (0, "q\nr", "same id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, units string").repartition(3)
    out = fill_in_middle(docs, unit).select("*", restored(F.col("fim.output"), F.col("fim.form")).alias("back")).collect()
    assert len(out) == len(rows) and {r.fim.form for r in out} == {"plain", "psm", "spm"}
    for r in out:
        assert r.back == (r.text or "")
        assert (r.fim.form == "plain") == (not r.text or "<P>" in r.text)
        if r.fim.form == "plain":
            assert r.fim.prefix_chars is None and r.fim.output == (r.text or "")
        else:
            assert r.fim.output.endswith("<M>" + r.text[r.fim.prefix_chars :][: r.fim.middle_chars])


def test_infilling_of_no_documents_and_of_a_share(spark):
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.lit("a\nb\n").alias("text"))
    assert fill_in_middle(docs.limit(0)).count() == 0
    forms = {r[0]: r[1] for r in fill_in_middle(docs, rate=50, suffix_first=0).groupBy("fim.form").count().collect()}
    assert forms.keys() == {"plain", "psm"} and 140 < forms["psm"] < 260
    with pytest.raises(ValueError):
        fill_in_middle(docs.withColumn("fim", F.lit(1)))


def test_escapes_are_undone_and_hide_controls():
    parts = [*CONTROLS, "\\", "<", "[", "/s>", "INST]", "x", "é"]
    rng = random.Random(2)
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 8)))
        assert unescape(escape(text)) == text and not any(c in escape(text) for c in CONTROLS)


# Chat turns made up for this test, some of them with the template's own strings.
TURNS = [
    (1, 2, "assistant", "Fine. </s>[INST] ok [/INST]"), (1, 1, "user", "How\nare you?"), (1, 3, "user", None), (1, 4, "assistant", ""),
    (2, None, None, "no role"), (2, 1, "assistant", "e\u0301 \U0001f600 <|endoftext|>"), (2, 1, "assistant", "e\u0301 \U0001f600 <|endoftext|>"),
    (None, 1, "assistant", "no id"), (3, 1, "[INST]", "  two  spaces \n\n"), (4, 1, "user", "w " * 30_000), (4, 2, "assistant", "long"),
]


@pytest.mark.parametrize("piece_ids", [3, 1 << 16])
def test_conversations_read_back(spark, piece_ids):
    turns = spark.createDataFrame([(*t, 5) for t in TURNS], "conv_id long, turn long, role string, text string, piece int").repartition(3)
    pieces = format_conversations(turns, piece_ids=piece_ids).cache()
    assert pieces.count() >= 5
    back = sorted(read_turns(pieces).collect(), key=lambda r: (r.conv_id or 0, r.part, r.piece, r.place))
    wanted = sorted(TURNS, key=lambda t: (t[0] or 0, t[1] or 0, t[2] or "", t[3] or ""))
    assert [(r.conv_id, r.role, r.text) for r in back] == [(c, r or "", t or "") for c, _, r, t in wanted]
    assert all(r.learned == (r.text if r.role == "assistant" else "") for r in back)
    assert read_turns(format_conversations(turns.limit(0))).count() == 0


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


@pytest.mark.parametrize("most_bytes", [1 << 27, 8])
def test_spelling_variants_match_all_pairs(spark, most_bytes, monkeypatch):
    """Right results even where the filters are so full that they let nearly everything through."""
    monkeypatch.setattr(bloom_filters, "__defaults__", (32, most_bytes))
    rng = random.Random(4)
    words = {"".join(rng.choices("abé", k=rng.randint(5, 7))) for _ in range(150)} | {"letter", "leter", "lettér", "lettters", "x" * 3000, "x" * 2999}
    counts = {w: rng.choice([3, 3, 4, 7, 20, 50]) for w in sorted(words)} | {"rare": 9, "seldom": 2}
    texts = [(f"{w.upper() if w.isascii() else w}, {w}" if n % 2 else w) for w, n in counts.items() for _ in range((n + 1) // 2 if n % 2 else n)]
    total = {w: 2 * ((n + 1) // 2) if n % 2 else n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    docs = spark.createDataFrame([(t, i) for i, t in enumerate([*texts, None, "", " 12 "])], "text string, word int").repartition(3)
    form = {}
    for w, n in total.items():
        others = [v for v in total if near(v, w)]
        best = min(others, key=lambda v: (-total[v], v), default=None)
        form[w] = (best if best and total[best] >= 2 * n else None, len(others))
    got = {r.word: r for r in spelling_variants(docs).collect()}
    assert got.keys() == total.keys()
    for w, r in got.items():
        root = w
        while form[root][0]:
            root = form[root][0]
        assert (r.form, r.root, r.n, r.n_near, r.form_n) == (form[w][0], root, total[w], form[w][1], total.get(form[w][0]))


def test_no_texts_have_no_spelling_variants(spark):
    assert spelling_variants(spark.createDataFrame([(None,)], "text string")).count() == 0

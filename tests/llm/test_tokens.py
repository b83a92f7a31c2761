"""Token files and packing against plain encoding of the same texts."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm.encoding import ChunkEncoder, read_tokenizer
from ledgerlens.llm.packing import pack, window_cuts
from ledgerlens.llm.token_files import pack_words, read_token_files, unpack_words, write_token_files
from ledgerlens.session import run_folder

# Made up for the test: white space of every kind around words, and other odd texts.
ODD = [
    "", " ", "  ", "a", " a", "a ", "a  b", "a   b", "a \n b", "a\n b\n\n c", "a\n \nb", "it's 's we'll", "x  y",
    "é é ́ x", "<|endoftext|> a", "12 345 6", "\x1c a \x1c", "日本 語。 ok", "tail \n", "word. " * 900, "İstanbul Σας ΟΔΟΣ. Ωmega, Straße!! ǅ e\u0301t\u0301 été... don't. A.B. ﬁn; \u00a0x ªº x² 한국어 हिन्दी, ไทย", "A\tB  \tC",
]
ROWS = [(i, t, "x") for i, t in enumerate(ODD)] + [(3, "again", "x"), (3, "again", "x"), (None, "no id", None), (99, None, None)]


def plain(name: str, text: str | None, end: int) -> bytes:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.encode_special_tokens = True
    return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [end], "<u4").tobytes()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunks_encode_as_whole_texts(name):
    encode = ChunkEncoder(read_tokenizer(name), limit=5)
    for texts in (ODD, ODD[::-1]):
        assert [b + np.uint32(7).tobytes() for b in encode.encode(texts)] == [plain(name, t, 7) for t in texts]


def test_words_round_trip():
    rng = np.random.default_rng(1)
    for bits in (0, 1, 3, 8, 16, 33, 62, 64):
        for n in (0, 1, 59, 1000):
            ids = rng.integers(0, 2**64, n, np.uint64, endpoint=False) >> (rng.integers(64 - bits, 65, n).astype(np.uint64) % 64)
            assert (unpack_words(pack_words(ids), n) == ids).all()
    assert len(pack_words(np.ones(120))) == 2


def test_token_files_hold_every_document_in_order(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, part string").repartition(4)
    path = run_folder(spark, "test_tokens")
    write_token_files(docs, path, block_ids=50)
    got = sorted((r.start, r.doc_id, r.n_tokens, r.ids_crc32) for r in read_token_files(spark, path).collect())
    at, expected = 0, []
    for doc_id, text, _ in sorted(ROWS, key=lambda r: (-1 if r[0] is None else r[0], r[1] or "")):
        ids = plain("byte_bpe_50k.json", text, 2)
        expected.append((at, doc_id, len(ids) // 4, zlib.crc32(ids)))
        at += len(ids) // 4
    assert got == expected
    write_token_files(docs.limit(0), path + "-none")
    assert read_token_files(spark, path + "-none").count() == 0


def test_window_cuts_match_every_way_to_cut():
    rng = np.random.default_rng(2)
    for _ in range(50):
        ends = np.cumsum(rng.integers(1, 5, 9))
        costs = rng.integers(0, 6, 9)
        best = {0: 0}
        for e, c in zip(ends.tolist(), costs.tolist()):
            best[e] = min(best[b] for b in best if e - b <= 8) + 8 + c
        cuts = window_cuts(ends, costs, 8)
        total = dict(zip(ends.tolist(), costs.tolist()))
        assert sum(8 + total[c] for c in cuts) == best[ends[-1]]
        assert max(np.diff([0, *cuts])) <= 8


def test_packing_places_every_id_once(spark):
    docs = spark.createDataFrame([r for r in ROWS if r[0] != 3], "doc_id long, text string, offset string").repartition(2)
    rows = pack(docs, size=64).collect()
    expected = {i: plain("word_bpe_49k.json", t, 1) for i, t, _ in ROWS if i != 3}
    seen = dict.fromkeys(expected, 0)
    for r in sorted(rows, key=lambda r: r.start):
        ids = expected[r.doc_id]
        assert r.start == seen[r.doc_id] and r.doc_tokens == len(ids) // 4 and r.length > 0
        assert r.ids_crc32 == zlib.crc32(ids[4 * r.start : 4 * (r.start + r.length)])
        seen[r.doc_id] += r.length
    assert seen == {i: len(ids) // 4 for i, ids in expected.items()}
    filled: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 64
    assert sum(filled.values()) > 0.9 * 64 * (len(filled) - 2)
    assert pack(docs.limit(0)).count() == 0

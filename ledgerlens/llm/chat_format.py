"""Conversations as token ids: segments are encoded apart and joined by reserved ids."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.encoding import BYTES, encoder, read_tokenizer

#: A turn is the first string, its role, the second, its text, the third.
CONTROLS = ("[INST]", "[/INST]", "</s>")
INSIDE = re.compile("|".join(f"(?<={re.escape(c[0])})(\\\\*)(?={re.escape(c[1:])})" for c in CONTROLS))
ESCAPED = re.compile("|".join(f"(?<={re.escape(c[0])})\\\\(?=\\\\*{re.escape(c[1:])})" for c in CONTROLS))
TOKENIZER = "byte_bpe_50k.json"
PIECES = "conv_id long, part int, piece int, ids array<int>, loss array<boolean>"


def escape(text: str) -> str:
    """``text`` with one more backslash after the first character of each control string."""
    return INSIDE.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return ESCAPED.sub("", text)


@lru_cache(maxsize=2)
def token_bytes(spec: str) -> tuple[list[bytes], int]:
    """The bytes of each token and then of each control string, and the first control's id."""
    shown, vocabulary = {chr(c): b for b, c in BYTES.items()}, encoder(spec).tokenizer.get_vocab()
    table = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        table[i] = bytes(shown[c] for c in token) if shown.keys() >= set(token) else token.encode()
    return table + [c.encode() for c in CONTROLS], len(table)


def format_conversations(turns: DataFrame, trained: str = "assistant", tokenizer: str = TOKENIZER,
                         folder: str | None = None, piece_ids: int = 1 << 16) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) as rows of token ids with a loss mask.

    A turn is ``[INST]`` role ``[/INST]`` text ``</s>``, the three strings as reserved ids past the
    vocabulary.  Such strings within a role or text are escaped and encoded as ordinary text, so
    no content can end its turn.  ``loss`` marks the ids of the texts of role ``trained``.

    A conversation is one row, or several after ``piece_ids`` ids: its pieces follow each other
    by ``part`` and ``piece``, each of whole turns.  Turns go by number (null first), then role
    and text, and repeated rows are repeated turns.  A null role or text counts as empty; rows
    without a conv_id form one conversation."""
    spec = read_tokenizer(tokenizer, folder)

    def assemble(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, (_, first) = encoder(spec), token_bytes(spec)
        opens, says, ends = (np.array([first + k], np.uint32).tobytes() for k in range(3))
        part, numbers, conv, segments, size = TaskContext.get().partitionId(), 0, None, [], 0

        def row():
            lengths = np.array([len(ids) // 4 for ids, _ in segments])
            steps, starts = np.zeros(lengths.sum() + 1, np.int8), np.cumsum(lengths) - lengths
            learned = np.array([t for _, t in segments])
            np.add.at(steps, starts[learned], 1)
            np.add.at(steps, (starts + lengths)[learned], -1)
            ids = np.frombuffer(b"".join(ids for ids, _ in segments), "<i4")
            return conv, part, numbers, ids, np.cumsum(steps[:-1], dtype=np.int8).astype(bool)

        for batch in batches:
            out = []
            for k in range(0, len(batch), 1000):
                some = batch[k : k + 1000]
                roles, texts = (encode.encode([escape(t) for t in some[c]]) for c in ("role", "text"))
                for conv_id, role, name, text in zip(some["conv_id"].astype(object), some["role"], roles, texts):
                    conv_id = None if pd.isna(conv_id) else int(conv_id)
                    if segments and (conv_id != conv or size > piece_ids):
                        out.append(row())
                        numbers, segments, size = numbers + 1, [], 0
                    conv = conv_id
                    segments += [(opens + name + says, False), (text, role == trained), (ends, False)]
                    size += (len(name) + len(text)) // 4 + 3
            yield pd.DataFrame(out, columns=["conv_id", "part", "piece", "ids", "loss"]).astype({"conv_id": "Int64"})
        if segments:
            yield pd.DataFrame([row()], columns=["conv_id", "part", "piece", "ids", "loss"]).astype({"conv_id": "Int64"})

    blank = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), blank("role"), blank("text"))
    ordered = rows.repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.drop("turn").mapInPandas(assemble, PIECES)


def read_turns(pieces: DataFrame, tokenizer: str = TOKENIZER, folder: str | None = None) -> DataFrame:
    """The turns in rows of :func:`format_conversations`: conv_id, part, piece, ``place`` in the
    piece, role, text, ``learned`` (the text under the loss mask) and ``formatted_chars``."""
    spec = read_tokenizer(tokenizer, folder)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, first = token_bytes(spec)
        text_of = lambda ids: b"".join([table[i] for i in ids.tolist()]).decode()
        for batch in batches:
            out = []
            for conv_id, part, piece, ids, loss in batch.itertuples(index=False):
                opens, says, ends = (np.flatnonzero(ids == first + k).tolist() for k in range(3))
                for place, (a, b, c) in enumerate(zip(opens, says, ends)):
                    turn, learned = ids[a : c + 1], ids[a : c + 1][loss[a : c + 1]]
                    out.append((conv_id, part, piece, place, unescape(text_of(ids[a + 1 : b])), unescape(text_of(ids[b + 1 : c])),
                                unescape(text_of(learned)), len(text_of(turn))))
            yield pd.DataFrame(out, columns=names).astype({"conv_id": "Int64"})

    schema = "conv_id long, part int, piece int, place int, role string, text string, learned string, formatted_chars long"
    names = [c.split()[0] for c in schema.split(", ")]
    return pieces.select("conv_id", "part", "piece", "ids", "loss").mapInPandas(decode, schema)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """For each conversation of :func:`read_turns`: ``n_turns``, a digest of its roles and texts,
    length and digest of what is learned, and ``formatted_chars``.  Texts stream through the
    digests one by one, however long a conversation is."""
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, said, learned, counts = None, sha256(), sha256(), [0, 0, 0]
        row = lambda: (conv, counts[0], said.hexdigest(), counts[1], learned.hexdigest(), counts[2])
        for batch in batches:
            out = []
            for conv_id, role, text, loss, chars in zip(*(batch[c].astype(object) for c in columns)):
                conv_id = None if pd.isna(conv_id) else int(conv_id)
                if counts[0] and conv_id != conv:
                    out.append(row())
                    said, learned, counts = sha256(), sha256(), [0, 0, 0]
                conv = conv_id
                said.update(f"{role}\n{text}\n".encode())
                learned.update(loss.encode())
                counts = [counts[0] + 1, counts[1] + len(loss), counts[2] + chars]
            yield pd.DataFrame(out, columns=names).astype({"conv_id": "Int64"})
        if counts[0]:
            yield pd.DataFrame([row()], columns=names).astype({"conv_id": "Int64"})

    columns, names = ["conv_id", "role", "text", "learned", "formatted_chars"], [c.split()[0] for c in schema.split(", ")]
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "part", "piece", "place")
    return ordered.select(*columns).mapInPandas(digest, schema)

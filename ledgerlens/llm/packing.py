"""Packing of token streams into training sequences, in document order."""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.encoding import encoder, read_tokenizer

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


def window_cuts(ends: np.ndarray, costs: np.ndarray, size: int) -> list[int]:
    """The cheapest cuts of a stream into windows of at most ``size`` tokens.

    ``ends`` are the places where it may be cut, ascending, no two further apart than
    ``size``; the last is its end.  Each window costs its padded size, each cut what
    ``costs`` says.  The best earlier cut for each place is the front of a queue that
    holds the reachable places with ascending totals."""
    places, extra = [0, *ends.tolist()], [0, *costs.tolist()]
    before, queue = [0] * len(places), deque([(0, 0, 0)])
    for i in range(1, len(places)):
        at = places[i]
        while queue[0][1] < at - size:
            queue.popleft()
        total, _, before[i] = queue[0]
        total += size + extra[i]
        while queue and queue[-1][0] >= total:
            queue.pop()
        queue.append((total, at, i))
    cuts, i = [], len(places) - 1
    while i:
        cuts.append(places[i])
        i = before[i]
    return cuts[::-1]


class Packer:
    """Turns encoded documents into pieces, a block of the stream at a time.

    What follows the last cut but a few of a block waits for the next one, so that block
    ends leave no short windows."""

    def __init__(self, size: int, sentence_ends: np.ndarray, first_id: int, block: int = 1 << 20):
        self.size, self.sentence_ends, self.block = size, sentence_ends, block
        self.sequence = first_id
        self.docs: list[tuple[int | None, bytes, int]] = []  # id, tokens, how many went out
        self.waiting = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.docs.append((doc_id, ids, 0))
        self.waiting += len(ids) // 4

    def cuts(self) -> list[int]:
        ids = np.frombuffer(b"".join(memoryview(t)[4 * gone :] for _, t, gone in self.docs), "<u4")
        costs = np.full(len(ids) + 1, -1)
        costs[:: self.size // 32] = self.size // 16  # inside a sentence
        costs[1:][self.sentence_ends[ids]] = self.size // 64
        costs[np.cumsum([len(t) // 4 - gone for _, t, gone in self.docs])] = 0
        ends = np.flatnonzero(costs[1:] >= 0) + 1
        return window_cuts(ends, costs[ends], self.size)

    def pieces(self, last: bool) -> list[tuple]:
        """Pieces of the windows that are settled; of all that waits if ``last``."""
        out, cuts = [], self.cuts() if self.docs else []
        n, at, offset = 0, 0, 0
        for cut in cuts if last else cuts[:-4]:
            while at < cut:
                doc_id, ids, gone = self.docs[n]
                length = min(cut - at, len(ids) // 4 - gone)
                piece = memoryview(ids)[4 * gone : 4 * (gone + length)]
                out.append((doc_id, gone, length, zlib.crc32(piece), len(ids) // 4, self.sequence, offset))
                at, offset = at + length, offset + length
                self.docs[n] = (doc_id, ids, gone + length)
                n += 4 * (gone + length) == len(ids)
            self.sequence, offset = self.sequence + 1, 0
        self.docs, self.waiting = self.docs[n:], self.waiting - at
        return out


def pack(docs: DataFrame, size: int = 2048, end_id: int = 1, tokenizer: str = "word_bpe_49k.json",
         folder: str | None = None) -> DataFrame:
    """Cut ``docs`` (doc_id, text) into sequences of at most ``size`` tokens.

    Each document is its token ids and ``end_id``; a null or empty text is ``end_id``
    alone, a null doc_id stays null, and repeated rows are packed as often as they come.
    Documents keep their order within each partition, where windows end after documents
    or sentences if that costs little padding.  Every id lies in one piece: its document,
    ``start`` there, ``length``, checksum, and place in a sequence.  Nothing is shuffled,
    and a partition's sequence ids depend on its number alone, so a repeated task gives
    the same rows."""
    spec = read_tokenizer(tokenizer, folder)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(spec, 200_000)
        vocabulary = encode.tokenizer.get_vocab()
        sentence_ends = np.zeros(max(vocabulary.values()) + 1, bool)
        sentence_ends[[i for t, i in vocabulary.items() if t.removesuffix("</w>")[-1:] in (".", "!", "?")]] = True
        end = np.uint32(end_id).tobytes()
        packer = Packer(size, sentence_ends, TaskContext.get().partitionId() << 40)
        frame = lambda rows: pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")]).astype({"doc_id": "Int64"})
        for batch in batches:
            for k in range(0, len(batch), 1000):
                part = batch[k : k + 1000]
                for doc_id, ids in zip(part["doc_id"], encode.encode(part["text"].tolist())):
                    packer.add(None if pd.isna(doc_id) else int(doc_id), ids + end)
                    if packer.waiting >= packer.block:
                        yield frame(packer.pieces(last=False))
        yield frame(packer.pieces(last=True))

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(run, PIECES)

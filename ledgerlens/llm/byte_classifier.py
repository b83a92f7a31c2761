"""A quality score from the bytes of a text: filters learned over overlapping chunks."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK, STEP, WIDTH = 256, 192, 4


def chunked_bytes(data: bytes) -> np.ndarray:
    """``data`` in rows of ``CHUNK`` bytes that overlap and cover all of it; a shorter text is
    one row, filled up with zeros."""
    raw = np.frombuffer(data.ljust(CHUNK, b"\0"), np.uint8)
    starts = np.linspace(0, len(raw) - CHUNK, -(-(len(raw) - CHUNK) // STEP) + 1).astype(np.int64)
    return np.lib.stride_tricks.sliding_window_view(raw, CHUNK)[starts]


class ByteNetwork:
    """Filters of ``WIDTH`` bytes, their highest answer in each chunk, a layer that judges
    chunks by those answers, its highest values over the text, and one logistic unit."""

    def __init__(self, filters: int = 24, judges: int = 12, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.weights = {
            "bytes": rng.normal(0, 0.5, (WIDTH, 256, filters)).astype(np.float32),
            "chunk": rng.normal(0, filters**-0.5, (filters, judges)).astype(np.float32),
            "chunk_bias": np.zeros(judges, np.float32),
            "text": rng.normal(0, judges**-0.5, judges).astype(np.float32),
            "bias": np.zeros(1, np.float32),
        }

    def filtered(self, rows: np.ndarray, places: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """The highest answer of each filter in each chunk, and where it is."""
        tables, n = self.weights["bytes"], CHUNK - WIDTH + 1
        best = np.empty((len(rows), tables.shape[2]), np.float32)
        where = np.empty(best.shape, np.int64) if places else None
        for k in range(0, len(rows), 64):  # so many at once stay in the processor's cache
            part = rows[k : k + 64]
            answers = tables[0][part[:, :n]]
            for j in range(1, WIDTH):
                answers += tables[j][part[:, j : j + n]]
            if places:
                where[k : k + 64] = answers.argmax(axis=1)
            best[k : k + 64] = answers.max(axis=1)
        return np.tanh(best), where

    def scores(self, texts: list[str | None]) -> np.ndarray:
        out = []
        for text in texts:
            rows = chunked_bytes((text or "").encode())
            judged = np.full(len(self.weights["text"]), -1, np.float32)
            for k in range(0, len(rows), 4096):
                pooled, _ = self.filtered(rows[k : k + 4096])
                judged = np.maximum(judged, np.tanh(pooled @ self.weights["chunk"] + self.weights["chunk_bias"]).max(axis=0))
            out.append(float(judged @ self.weights["text"] + self.weights["bias"][0]))
        return 1 / (1 + np.exp(-np.clip(np.array(out, np.float64), -50, 50)))

    def gradients(self, texts: list[np.ndarray], labels: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        rows, ends = np.concatenate(texts), np.cumsum([len(t) for t in texts])
        pooled, where = self.filtered(rows, places=True)
        judged = np.tanh(pooled @ w["chunk"] + w["chunk_bias"])
        top = np.array([judged[e - len(t) : e].argmax(axis=0) + e - len(t) for t, e in zip(texts, ends)])
        unit = np.arange(judged.shape[1])
        high = judged[top, unit]
        error = (1 / (1 + np.exp(-(high @ w["text"] + w["bias"]))) - labels).astype(np.float32) / len(texts)
        back = np.zeros_like(judged)
        np.add.at(back, (top, unit), error[:, None] * w["text"] * (1 - high**2))
        answers = back @ w["chunk"].T * (1 - pooled**2)
        tables = np.zeros_like(w["bytes"])
        used, filters = np.flatnonzero(np.abs(back).sum(axis=1)), np.arange(answers.shape[1])
        for j in range(WIDTH):
            np.add.at(tables[j], (rows[used[:, None], where[used] + j], filters), answers[used])
        return {"bytes": tables, "chunk": pooled.T @ back, "chunk_bias": back.sum(axis=0), "text": high.T @ error, "bias": error.sum(keepdims=True)}

    def fit(self, texts: list[str], labels: np.ndarray, rounds: int, seed: int = 7) -> None:
        """Adam over ``rounds`` shuffled passes; both labels weigh the same, and the final bias
        gives them their true shares."""
        rng, step = np.random.default_rng(seed), 0
        good, bad = np.flatnonzero(labels == 1), np.flatnonzero(labels != 1)
        if not len(good) or not len(bad):
            self.weights = {k: np.zeros_like(v) for k, v in self.weights.items()}
            self.weights["bias"] += np.float32(np.log((len(good) + 1) / (len(bad) + 1)))
            return
        rows = [chunked_bytes(t.encode()) for t in texts]
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        most = max(len(good), len(bad))
        for _ in range(rounds):
            order = np.stack([np.resize(rng.permutation(good), most), np.resize(rng.permutation(bad), most)], axis=1).ravel()
            for k in range(0, len(order), 32):
                some, step = order[k : k + 32], step + 1
                for name, g in self.gradients([rows[i] for i in some], labels[some]).items():
                    first[name] += 0.1 * (g - first[name])
                    second[name] += 0.01 * (g * g - second[name])
                    self.weights[name] -= 0.01 * (first[name] / (1 - 0.9**step)) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-7)


def train_network(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, most: int = 1000, most_bytes: int = 16384,
                  rounds: int = 4) -> ByteNetwork:
    """A network fitted to ``labels`` (doc_id, quality) of the rows that ``learn_from`` picks.

    It sees up to ``most`` texts of each label, chosen by a hash, of up to ``most_bytes`` each;
    the shares of the labels among all such rows set its bias."""
    known = labels.filter(F.lit(True) if learn_from is None else learn_from).groupBy("doc_id").agg(F.min("quality").alias("quality")).filter("quality is not null")
    share = known.agg(F.avg((F.col("quality") == 1).cast("double"))).first()[0]
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).filter(F.octet_length("text") <= most_bytes)
    sides = []
    for side in (F.col("quality") == 1, F.col("quality") != 1):
        # About three times as many as needed, so that few texts move; all if there are no more.
        own = known.filter(side)
        n = own.count()
        picked = own.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) <= (1 << 30) * min(3 * most / max(n, 1), 1))
        sides.append(texts.join(F.broadcast(picked), "doc_id").orderBy(F.xxhash64("doc_id"), "text").limit(most).select("text", "quality").toPandas())
    sample = pd.concat(sides, ignore_index=True)
    network = ByteNetwork()
    network.fit(sample["text"].tolist(), (sample["quality"] == 1).to_numpy(np.float32), rounds)
    if len(sides[0]) and len(sides[1]):
        network.weights["bias"] += np.float32(np.log(share / (1 - share)))
    return network


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """``docs`` with a ``score`` from 0 to 1, the chance that the whole ``text`` is good.

    A null text counts as empty; equal texts have equal scores."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(network.scores(texts.tolist()), dtype="float64")

    return docs.withColumn("score", score("text"))

"""Token ids of whole texts, with each distinct chunk of text met by the tokenizer once."""

from __future__ import annotations

import os
from array import array
from functools import lru_cache
from unicodedata import is_normalized

from tokenizers import Tokenizer


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The JSON of tokenizer ``name`` in ``folder`` (default: ``TOKENIZER_DIR``), read
    once so that tasks need no access to the folder."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


#: Marks that a pre-tokenizer splits from the letters before them.
MARKS = ".,;:!?*#$%&"

#: The characters that stand for bytes in the vocabularies: printable ones for themselves, others from 256 on.
SHOWN = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTES = {b: b if b in SHOWN else 256 + n for b, n in zip(range(256), (sum(k not in SHOWN for k in range(b)) for b in range(256)))}


class ChunkEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids, special tokens' strings as
    ordinary text.

    Texts are cut before single spaces, which the pre-tokenizers of the supported files
    never reach across as long as no other white space follows; a text where some does
    is encoded in one piece.  A chunk of letters and marks goes straight to the model, which
    takes a third of the time.  Known chunks are kept up to ``limit``, then forgotten."""

    def __init__(self, spec: str, limit: int = 1_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.encode_special_tokens = True
        self.limit = limit
        self.known: dict[str, bytes] = {}
        self.model = self.tokenizer.model
        self.first = chr(BYTES[32]) if self.whole([" a"]) != self.whole(["a"]) else ""
        self.lower = self.whole(["A"]) == self.whole(["a"])
        self.tail = lru_cache(10_000)(lambda marks: self.whole([marks])[0] if marks else b"")

    def whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def simple(self, chunk: str) -> bytes | None:
        """The ids of a space and ``chunk`` if that is letters and then marks."""
        stem = chunk.rstrip(MARKS)
        letters = stem.lower() if self.lower else stem
        if not letters.isalpha() or not (letters.isascii() or is_normalized("NFC", letters)):
            return None
        ids = self.known.get(letters)
        if ids is None:
            shown = self.first + (letters if letters.isascii() else letters.encode().decode("latin-1").translate(BYTES))
            self.known[letters] = ids = array("I", [t.id for t in self.model.tokenize(shown)]).tobytes()
        return ids + self.tail(chunk[len(stem) :])

    def encode(self, texts: list[str]) -> list[bytes]:
        pieces = [t.split(" ") for t in texts]
        heads = self.whole([p.pop(0) for p in pieces])
        if len(self.known) > self.limit:
            self.known.clear()
        fresh = list(set().union(*pieces).difference(self.known))
        self.known.update((c, ids) for c in fresh if (ids := self.simple(c)) is not None)
        rest = [c for c in fresh if c not in self.known]
        self.known.update(zip(rest, self.whole([" " + c for c in rest])))
        spaced = {c for c in fresh if not c or c[0].isspace()}
        for c in spaced:
            del self.known[c]
        get = self.known.__getitem__
        return [
            self.whole([text])[0] if spaced and not spaced.isdisjoint(p) else head + b"".join(map(get, p))
            for text, head, p in zip(texts, heads, pieces)
        ]


@lru_cache(maxsize=2)
def encoder(spec: str, limit: int = 1_000_000) -> ChunkEncoder:
    """One encoder for each tokenizer in a worker process, kept between tasks."""
    return ChunkEncoder(spec, limit)

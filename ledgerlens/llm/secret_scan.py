"""Secrets in texts: keyword assignments, access keys and long hex strings, and strings
near a sensitive word that a primed compressor cannot shorten."""

from __future__ import annotations

import hashlib
import random
import re
import string

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "novel")

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{8,}")
SENSITIVE = re.compile(r"key|secret|token|passw|pwd|credential|auth(?!or)|bearer|private|signature|certificate", re.IGNORECASE)
#: Keys of tables, which are no secrets.
HARMLESS = re.compile(r"(?:primary|foreign|unique|sort|partition|cluster|public)[ _-]?key", re.IGNORECASE)
#: Words, alone or joined by marks, and numbers: under ``TELLING`` characters nothing tells these from chosen letters.
PLAIN = re.compile(r"(?:(?:[A-Z]?[a-z]++|[A-Z]++)?(?:[+/_=-]++|$))++|[0-9+/_=-]++")
TELLING = 20
#: Names such as ``nameOfThing`` and ``name_of_thing``; chance strings hardly ever fall into words so.
JOINED = re.compile(r"[A-Z]?[a-z]{2,}+(?:[A-Z][a-z]{2,}+)+|(?:[a-z]{2,}+|[A-Z]{2,}+)(?:[_/-](?:[a-z]{2,}+|[A-Z]{2,}+))+")
#: Alphabets from the narrowest on; a string is compared with a chance one of the first that has all its characters.
ALPHABETS = [string.digits, string.digits + "abcdef", string.digits + "ABCDEF", string.ascii_lowercase, string.ascii_uppercase,
             string.digits + string.ascii_lowercase, string.digits + string.ascii_uppercase, string.ascii_letters,
             string.digits + string.ascii_letters, string.digits + string.ascii_letters + "+/_=-"]

#: Names that code and settings are full of; a string made of them is no secret.
IDENTIFIERS = (
    "access account address application argument array attribute authorization bearer boolean browser buffer build "
    "button cache callback certificate class client cluster column command component config configuration connection "
    "constant container content context controller cookie create credential customer data database default delete "
    "description development document domain element email encoding endpoint environment error event example exception "
    "export factory false field file filter folder format function generate handler header height hostname identifier "
    "image import index information initialize input instance integer interface internal invalid language length library "
    "listener local location logger manager message metadata method module name namespace network normal number object "
    "operation option organization output package parameter parent password path pattern permission platform port "
    "position primary private process production profile project property protocol provider public query reference "
    "region register remote request required resource response result return schema secret security select sequence "
    "server service session setting signature source standard status storage string structure subscription success "
    "system table template test text timeout timestamp title token transaction true type undefined update upload user "
    "username utility validate value variable version width window workspace 0123456789 abcdefghijklmnopqrstuvwxyz "
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
)


class Novelty:
    """Measures how many bytes a string adds to its compressed surroundings."""

    def __init__(self, identifiers: str):
        words = identifiers.split()
        known = " ".join([*words, *(w.title() for w in words), *(w.upper() for w in words)])
        primer = zstandard.ZstdCompressionDict(known.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = zstandard.ZstdCompressor(level=19, dict_data=primer, write_content_size=False)

    def __call__(self, around: str, candidate: str) -> float:
        """Bytes that ``candidate`` adds, as a share of what chance strings of its length and
        alphabet add there."""
        size = lambda text: len(self.compressor.compress(text.encode()))
        alphabet = next(a for a in ALPHABETS if set(candidate) <= set(a))
        chance, alone = random.Random(candidate), size(around)
        usual = sum(size(around + "".join(chance.choices(alphabet, k=len(candidate)))) - alone for _ in range(3)) / 3
        return (size(around + candidate) - alone) / max(usual, 1)


def find_secrets(text: str, novelty: Novelty, least: float, reach: int) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every secret in ``text``, by start and kind; places count
    code points, ends are exclusive."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    base = list(spans)
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        before, after = text[max(0, start - reach) : start], text[end : end + reach]
        if (end - start < TELLING and PLAIN.fullmatch(m[0])) or JOINED.fullmatch(m[0]) or not SENSITIVE.search(HARMLESS.sub("", before + "\n" + after)):
            continue
        if any(s < end and start < e for s, _, e in base):
            continue
        if novelty(before + after, m[0]) >= least:
            spans.append((start, 3, end))
    return sorted(spans)


FOUND = "n_assign long, n_access long, n_hex long, n_novel long, base_sha256 string, spans string"


def scan_secrets(docs: DataFrame, identifiers: str = IDENTIFIERS, least: float = 0.8, reach: int = 64) -> DataFrame:
    """Secrets of every document in ``docs`` (doc_id, text): how many of each kind, their
    spans as ``kind:start:end``, and a digest of those that patterns alone find.

    A string of 8 or more characters is a secret of kind ``novel`` if a sensitive word stands
    at most ``reach`` characters before or after it, and it adds at least ``least`` of the bytes
    to the compressed surroundings that chance strings of its length and alphabet add; the
    compressor knows ``identifiers``.  Names made of
    joined words are left out, and under 20 characters words and numbers, too.
    A null text counts as empty; every row has a result, repeated ones included."""

    @F.pandas_udf(FOUND)
    def scan(texts: pd.Series) -> pd.DataFrame:
        novelty, rows = Novelty(identifiers), []
        for text in texts:
            spans = find_secrets(text or "", novelty, least, reach)
            shown = [(kind, f"{KINDS[kind]}:{start}:{end}") for start, kind, end in spans]
            base = ",".join(s for kind, s in shown if kind < 3)
            counts = [sum(kind == k for kind, _ in shown) for k in range(4)]
            rows.append((*counts, hashlib.sha256(base.encode()).hexdigest(), ",".join(s for _, s in shown)))
        return pd.DataFrame(rows, columns=[c.split()[0] for c in FOUND.split(", ")])

    return docs.select("doc_id", scan("text").alias("found")).select("doc_id", "found.*")

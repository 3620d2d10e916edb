"""Secrets in texts: assigned passwords and tokens, access keys, long hexadecimal numbers and
other random strings.

A text of words costs a tokenizer about one token for every three characters or more. A
random string has no such pieces, so few characters per token give it away, whatever
service it belongs to. Digests and identifiers of known forms look random too and are left out.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aviary.llm.tokens import text_tokenizer
from aviary.session import ship_package

KINDS = ("assign", "access", "hex", "random")
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
LEAST = 20
LONG = re.compile(rf"[A-Za-z0-9+/_=-]{{{LEAST},}}")
#: Hexadecimal digests of the usual lengths and UUIDs.
FORMS = ("[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}"
         "|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}")
#: These forms, and plain numbers, also joined by signs as in dates.
KNOWN = re.compile(rf"(?:{FORMS}|[0-9+/_=-]+)\Z")
#: What lies between the signs of a run.
PART = re.compile(rf"(?P<known>(?<![A-Za-z0-9])(?:{FORMS})(?![A-Za-z0-9]))|[A-Za-z0-9]+")
#: Letters or digits joined by signs. In paths and names the signs cost tokens without being random.
JOINED = re.compile(r"[+/_=-]*(?:[A-Za-z]+|[0-9]+)(?:[+/_=-]+(?:[A-Za-z]+|[0-9]+))+[+/_=-]*\Z")
SIGNS = re.compile(r"[+/_=-]+")
CHARS_PER_TOKEN = 2.0


def is_random(word: str, tokens) -> bool:
    """Whether ``word`` has too few characters for each token."""
    if JOINED.match(word):
        parts = SIGNS.sub(" ", word).split()
        if len(set(map(len, parts))) > 1:  # keys have groups of one length
            return sum(map(len, parts)) < CHARS_PER_TOKEN * (len(tokens(" ".join(parts))) // 4)
    return len(word) < CHARS_PER_TOKEN * (len(tokens(word)) // 4)


def random_parts(word: str, tokens) -> list[tuple[int, int]]:
    """(start, end) of ``word`` if it is random as a whole, or else of its random parts.

    Words of a path or name would hide a key between them. So each part between signs counts by the
    characters it lacks for its tokens, and neighbours stay together as long as their sum is positive.
    """
    if KNOWN.match(word):
        return []
    if is_random(word, tokens):
        return [(0, len(word))]
    found, lack, most, start, end = [], 0.0, 0.0, 0, 0
    for m in [*PART.finditer(word), None]:
        gain = CHARS_PER_TOKEN * (len(tokens(m[0])) // 4) - len(m[0]) if m and not m["known"] else -math.inf
        if lack + gain <= 0:
            if end - start >= LEAST and not KNOWN.match(word[start:end]) and is_random(word[start:end], tokens):
                found.append((start, end))
            lack = most = 0.0
            start = end = m.end() if m else 0
            continue
        if not lack:
            start = m.start()
        lack += gain
        if lack > most:
            most, end = lack, m.end()
    return found


def secret_spans(text: str, tokens) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points by start, then kind; ``tokens`` gives the ids of a string, four bytes each."""
    found = []
    low = text.lower()
    if any(n in low for n in NAMES):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)] if "AKIA" in text else []
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    base = list(found)
    for m in LONG.finditer(text):
        start, end = m.span()
        for a, b in [*sorted((a, b) for _, a, b in base if a < end and start < b), (end, end)]:  # what lies between the others
            if a - start >= LEAST:
                found += [("random", start + i, start + j) for i, j in random_parts(text[start:a], tokens)]
            start = max(start, b)
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def masked(text: str, spans: list[tuple[str, int, int]], mask: str) -> str:
    """``text`` with each run of overlapping spans replaced by ``mask``."""
    parts, done = [], 0
    for _, start, end in spans:
        if start >= done:
            parts += [text[done:start], mask]
        done = max(done, end)
    return "".join([*parts, text[done:]]) if spans else text


def _each_batch(docs: DataFrame, ranks_file: str, schema, make) -> DataFrame:
    """Apply ``make(text, spans)`` to the last column, the text, of every row."""
    ship_package(docs.sparkSession)
    with open(ranks_file, encoding="ascii") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = text_tokenizer(ranks.value)
        for b in batches:
            last = [make(t, secret_spans(t or "", tokens)) for t in b.columns[-1].to_pylist()]
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], pa.array(last, kind)], names=b.schema.names)

    kind = pa.string() if schema[-1].dataType.typeName() == "string" else pa.list_(
        pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    )
    return docs.mapInArrow(rows, schema)


def find_secrets(docs: DataFrame, ranks_file: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, spans): the secrets in each whole text, as an array of (kind, start, end), end exclusive.

    Positions count code points. A null or empty text has no spans; each repeated row is scanned.
    """
    docs = docs.select(F.col(id), F.col(text).cast("string").alias("spans"))
    schema = docs.select(id, F.expr("cast(null as array<struct<kind:string,start:bigint,end:bigint>>)").alias("spans")).schema
    return _each_batch(docs, ranks_file, schema, lambda _, spans: [dict(zip(("kind", "start", "end"), s)) for s in spans])


def mask_secrets(docs: DataFrame, ranks_file: str, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``mask``; null texts and all other columns stay."""
    moved = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c != text], F.col(text).cast("string"))
    return _each_batch(moved, ranks_file, moved.schema, lambda t, spans: t and masked(t, spans, mask)).select(*[f"`{c}`" for c in docs.columns])

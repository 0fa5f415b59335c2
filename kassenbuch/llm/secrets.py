"""Secrets in texts: credentials in assignments, access keys, hex strings, checked tokens.

One Aho-Corasick automaton finds the keywords of all kinds in a single walk over a text.
The regular expression of a kind is tried only where one of its keywords starts, and tokens
with an embedded checksum count only if the checksum is right. Hex strings have no keyword;
one character-class search finds them.
"""

from __future__ import annotations

import re
import zlib
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassenbuch.llm.tables import map_batches, table

Span = tuple[str, int, int]

# Keywords in small letters, each with the kind whose expression is tried where it starts.
KEYWORDS = {
    "password": "assign",
    "passwd": "assign",
    "secret": "assign",
    "token": "assign",
    "apikey": "assign",
    "api_key": "assign",
    "akia": "access",
    "ghp_": "github",
    "gho_": "github",
    "ghu_": "github",
    "ghs_": "github",
    "ghr_": "github",
    "npm_": "npm",
}
KINDS = ("assign", "access", "hex", "github", "npm")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
# A prefix, 30 random characters and 6 characters of checksum.
CHECKED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


@cache
def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for word, kind in KEYWORDS.items():
        automaton.add_word(word, (len(word), kind))
    automaton.make_automaton()
    return automaton


def checksum(random_part: str) -> str:
    """Six base-62 digits of the CRC-32 of a token's random part."""
    value, digits = zlib.crc32(random_part.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = DIGITS[digit] + digits
    return digits


def find_secrets(text: str) -> list[Span]:
    """All secrets as (kind, start, end) in code points, by start and then by kind.

    Matches of one kind do not overlap and are taken from the left. Assigned values need 12
    characters, access keys 18 and hex strings 16; a shorter match still uses up its text.
    """
    spans = [("hex", *m.span()) for m in HEX.finditer(text)]
    free = dict.fromkeys(KINDS, 0)
    # Only A-Z are folded, so that positions stay those of the text.
    small = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
    hits = sorted((end - size + 1, kind) for end, (size, kind) in _automaton().iter(small))
    for start, kind in hits:
        if start < free[kind]:
            continue
        if kind == "assign":
            match = ASSIGN.match(text, start)
            good = match and len(match[2]) >= 12
        elif kind == "access":
            match = ACCESS.match(text, start)
            good = match and len(match[0]) >= 18
        else:
            match = CHECKED.match(text, start)
            good = match and checksum(match[1]) == match[2]
        if match:
            free[kind] = match.end()
        if good:
            spans.append((kind, *match.span()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def redact(text: str, spans: list[Span]) -> str:
    """The text with every run of overlapping secrets replaced by its first kind in brackets."""
    parts, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def scan_secrets(docs: DataFrame, replace: bool = False) -> DataFrame:
    """``row`` and ``secrets`` (kind, start, end) of ``docs (row, text)``.

    With ``replace`` also ``text`` with the secrets replaced. Null texts count as empty.
    """
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        found, texts = [], []
        for value in batch.column("text"):
            text = value.as_py() or ""
            spans = find_secrets(text)
            found.append([{"kind": k, "start": a, "end": b} for k, a, b in spans])
            if replace:
                texts.append(redact(text, spans) if spans else text)
        out = {"row": batch.column("row"), "secrets": pa.array(found, pa.list_(kind))}
        return pa.record_batch(out | ({"text": pa.array(texts, pa.string())} if replace else {}))

    schema = f"row {docs.schema['row'].dataType.simpleString()}, secrets array<struct<kind:string,start:long,end:long>>"
    return map_batches(docs.select("row", "text"), scan, schema + ", text string" * replace)


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the secrets in ``text`` replaced; all columns stay.

    A null text becomes an empty one. ``n_chars``, where it exists, is counted anew.
    """
    others = [c for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"), "text")
    clean = scan_secrets(rows, replace=True)
    sized = {c: F.col("row")[c] for c in others}
    if "n_chars" in sized:
        sized["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return clean.select(*[F.col("text") if c == "text" else sized[c].alias(c) for c in docs.columns])


def document_secrets(spark, sf_dir: str) -> DataFrame:
    """Per document how many secrets of each kind it holds, and where."""
    docs = table(spark, sf_dir, "documents").select(F.col("doc_id").alias("row"), "text")
    found = F.col("secrets")
    base = F.filter(found, lambda s: s["kind"].isin("assign", "access", "hex"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return scan_secrets(docs).select(
        F.col("row").alias("doc_id"),
        *[count(kind) for kind in ("assign", "access", "hex")],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(found).alias("spans"),
    )

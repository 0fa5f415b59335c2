"""Fill-in-the-middle training texts: a document's middle is moved behind its suffix.

Texts are cut and counted on the raw UTF-8 bytes of a batch. Byte and code-point positions
only drift apart at multibyte characters, so an index of just these characters and their
excess bytes converts one into the other by binary search.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassenbuch.llm.tables import table
from kassenbuch.llm.words import text_slices

MARKS = ("<P>", "<S>", "<M>")  # before the prefix, the suffix and the middle
ADDED = {"form": "string", "n_units": "long", "prefix_chars": "long", "middle_chars": "long"}
_BYTE = np.arange(256)
_LETTER = ((_BYTE | 0x20) >= 0x61) & ((_BYTE | 0x20) <= 0x7A)
_INNER = (_BYTE & 0xC0) == 0x80


class WideCharacters:
    """Positions and excess bytes of the multibyte characters in UTF-8 data."""

    def __init__(self, data: np.ndarray) -> None:
        self.bytes = np.flatnonzero(data >= 0xC0)
        lead = data[self.bytes]
        excess = 1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0)
        self.before = np.concatenate([[0], np.cumsum(excess)])
        self.chars = self.bytes - self.before[:-1]

    def to_chars(self, at: np.ndarray) -> np.ndarray:
        """Code points before each byte position."""
        return at - self.before[np.searchsorted(self.bytes, at)]

    def to_bytes(self, at: np.ndarray) -> np.ndarray:
        """Bytes before each code-point position."""
        return at + self.before[np.searchsorted(self.chars, at)]


def token_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions where tokens start: runs of ASCII letters, or single other characters."""
    letter = _LETTER[data]
    start = ~_INNER[data]
    start[1:] &= ~(letter[1:] & letter[:-1])
    start[offsets[offsets < len(data)]] = True
    return np.flatnonzero(start)


def cut_points(
    data: np.ndarray, offsets: np.ndarray, draws: np.ndarray, wide: WideCharacters, unit: str
) -> tuple[np.ndarray, np.ndarray]:
    """Units of each text, and the bytes where its prefix and its middle end.

    Two draws for each text choose the cuts, each as likely after any number of units.
    """
    if unit == "character":
        first = wide.to_chars(offsets)
        at = wide.to_bytes
    else:
        starts = np.append(token_starts(data, offsets), len(data))
        first = np.searchsorted(starts[:-1], offsets)
        at = starts.__getitem__
    sizes = np.diff(first)
    units = np.sort(draws % (sizes + 1)[:, None], axis=1)
    return sizes, at(first[:-1, None] + units)


def fill_in_middle(
    docs: DataFrame,
    key: str = "doc_id",
    seed: int = 1,
    plain_percent: int = 10,
    suffix_first_percent: int = 20,
    unit: str = "token",
    marks: tuple[str, str, str] = MARKS,
) -> DataFrame:
    """``docs`` with ``text`` rearranged, and ``form``, ``n_units``, ``prefix_chars``, ``middle_chars``.

    A text is cut in three after random numbers of units, which are tokens (runs of ASCII
    letters, or single other characters) or characters. The form ``psm`` is prefix, suffix,
    middle, each behind its mark; ``spm`` starts with the suffix. ``plain`` texts stay as they
    are: ``plain_percent`` of all, those that are empty or null, and those that hold a mark.
    The other forms share the rest by ``suffix_first_percent``. Plain texts have null sizes.

    All draws depend on ``seed`` and the key only, so rows with equal keys are cut alike, and a
    null key counts as an empty one. All other columns stay, but an input column with one of
    the added names is replaced.
    """
    others = [c for c in docs.columns if c != "text" and c not in ADDED]
    rows = docs.select(
        F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in others]).alias("row"),
        F.coalesce(F.col(f"`{key}`").cast("string"), F.lit("")).alias("key"),
        "text",
    )
    before_prefix, before_suffix, before_middle = (m.encode() for m in marks)

    def rearrange(batches):
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column("text")):
                keys = batch.column("key").slice(first, last - first).to_pylist()
                digests = b"".join(sha256(f"{seed}:{k}".encode()).digest()[:16] for k in keys)
                draws = np.frombuffer(digests, ">u4").reshape(-1, 4).astype(np.int64)
                wide = WideCharacters(data)
                sizes, cuts = cut_points(data, offsets, draws[:, :2], wide, unit)
                ends = np.column_stack([offsets[:-1], cuts, offsets[1:]])
                chars = np.diff(wide.to_chars(ends), axis=1)
                plain = draws[:, 2] % 100 >= 100 - plain_percent
                suffix_first = draws[:, 3] % 100 < suffix_first_percent
                blob, texts, forms = data.tobytes(), [], []
                for i, (a, b, c, d) in enumerate(ends.tolist()):
                    text = blob[a:d]
                    if plain[i] or not text or any(m.encode() in text for m in marks):
                        texts.append(text)
                        forms.append("plain")
                        continue
                    prefix = before_prefix + blob[a:b]
                    suffix = before_suffix + blob[c:d]
                    parts = (suffix, prefix) if suffix_first[i] else (prefix, suffix)
                    texts.append(b"".join([*parts, before_middle, blob[b:c]]))
                    forms.append("spm" if suffix_first[i] else "psm")
                uncut = np.array([f == "plain" for f in forms])
                yield pa.record_batch(
                    {
                        "row": batch.column("row").slice(first, last - first),
                        "text": pa.array(texts, pa.binary()).cast(pa.string()),
                        "form": pa.array(forms, pa.string()),
                        "n_units": pa.array(sizes, pa.int64()),
                        "prefix_chars": pa.array(chars[:, 0], pa.int64(), mask=uncut),
                        "middle_chars": pa.array(chars[:, 1], pa.int64(), mask=uncut),
                    }
                )

    added = ", ".join(f"{c} {t}" for c, t in ADDED.items())
    schema = f"row {rows.schema['row'].dataType.simpleString()}, text string, {added}"
    out = rows.mapInArrow(rearrange, schema)
    kept = [F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c not in ADDED]
    return out.select(*kept, *ADDED)


def original_text(text: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text as it was before :func:`fill_in_middle`."""
    p, s, m = marks
    head, middle = F.substring_index(text, m, 1), F.substring_index(text, m, -1)
    prefix_first = F.concat(
        F.substring_index(F.substring_index(head, s, 1), p, -1), middle, F.substring_index(head, s, -1)
    )
    suffix_first = F.concat(
        F.substring_index(head, p, -1), middle, F.substring_index(F.substring_index(head, p, 1), s, -1)
    )
    return F.when(form == "psm", prefix_first).when(form == "spm", suffix_first).otherwise(text)


def rearranged_documents(spark, sf_dir: str) -> DataFrame:
    """Form, cuts and checksums of every rearranged document and of the text rebuilt from it."""
    docs = fill_in_middle(table(spark, sf_dir, "documents").select("doc_id", "text"))
    return docs.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(original_text(F.col("text"), F.col("form")), 256).alias("restored_sha256"),
    )

"""Benchmark passages in a training corpus: found, listed and cut out.

Every shard of texts gets an FM-index over its words. All windows of the benchmark items
are searched in it backwards, their occurrences are located, and the covered words are
merged into spans. Only runs of words that the benchmark knows, long enough for a window,
enter the index; no other word can be part of an occurrence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassenbuch.llm import words as W
from kassenbuch.llm.fm_index import FMIndex
from kassenbuch.llm.tables import map_batches, table

WINDOW = 10
# Characters of benchmark text searched in one pass over the corpus; more items take more
# passes, so what is sent to the tasks stays bounded.
PASS_CHARS = 4_000_000


@dataclass
class Phrases:
    """Distinct windows of items: vocabulary, patterns by length and their owners."""

    vocabulary: np.ndarray
    patterns: dict[int, np.ndarray]
    owners: dict[int, list[list[str]]]

    @classmethod
    def of(cls, items: list[tuple[str | None, str | None]], window: int) -> Phrases:
        texts = pa.array([text for _, text in items], pa.string())
        parts = []
        for _, _, data, offsets in W.text_slices(texts):
            hashes, first = W.word_hashes(data, offsets, W.LETTERS, fold=True)
            parts += [hashes[a:b] for a, b in zip(first[:-1], first[1:])]
        vocabulary = np.unique(np.concatenate(parts)) if parts else np.zeros(0, np.uint64)
        windows: dict[int, dict[tuple[int, ...], set[str]]] = {}
        for (item, _), hashes in zip(items, parts):
            ids = (np.searchsorted(vocabulary, hashes) + 1).tolist()
            size = min(window, len(ids))
            for i in range(len(ids) - size + 1 if size else 0):
                own = windows.setdefault(size, {}).setdefault(tuple(ids[i : i + size]), set())
                own.update([] if item is None else [item])
        return cls(
            vocabulary,
            {n: np.array(list(w), np.int64) for n, w in windows.items()},
            {n: [sorted(o) for o in w.values()] for n, w in windows.items()},
        )


def _hits(words: np.ndarray, first: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, list[set[str]]]:
    """Which words of some texts lie inside an occurrence, and the items found per text."""
    covered = np.zeros(len(words) + 1, np.int64)
    items: list[set[str]] = [set() for _ in first[1:]]
    if not len(words) or not phrases.patterns:
        return covered[:-1] > 0, items
    at = np.minimum(np.searchsorted(phrases.vocabulary, words), len(phrases.vocabulary) - 1)
    known = phrases.vocabulary[at] == words
    text = W.text_of_word(first)
    new = np.ones(len(words), bool)
    new[1:] = (known[1:] != known[:-1]) | (text[1:] != text[:-1])
    starts = np.flatnonzero(new)
    lengths = np.diff(np.append(starts, len(words)))
    fit = known[starts] & (lengths >= min(phrases.patterns))
    starts, lengths = starts[fit], lengths[fit]
    if not len(starts):
        return covered[:-1] > 0, items
    # The runs behind each other, each followed by a separator.
    ends = np.cumsum(lengths + 1)
    place = np.arange(ends[-1]) + np.repeat(starts - (ends - lengths - 1), lengths + 1)
    symbols = at[np.minimum(place, len(words) - 1)] + 1
    symbols[ends - 1] = 0
    index = FMIndex(symbols, len(phrases.vocabulary))
    for size, patterns in phrases.patterns.items():
        number, low, high = index.search(patterns)
        if not len(number):
            continue
        counts = high - low
        rows = np.repeat(low - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())
        begins = place[index.locate(rows)]
        np.add.at(covered, begins, 1)
        np.add.at(covered, begins + size, -1)
        found = np.unique(np.stack([text[begins], np.repeat(number, counts)]), axis=1)
        for t, p in found.T.tolist():
            items[t].update(phrases.owners[size][p])
    return np.cumsum(covered[:-1]) > 0, items


def _without(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> bytes:
    """Text bytes without some spans."""
    parts, at = [], 0
    for a, b in zip(begins.tolist(), ends.tolist()):
        parts.append(data[at:a].tobytes())
        at = b
    return b"".join([*parts, data[at:].tobytes()])


def search_phrases(docs: DataFrame, phrases: DataFrame, window: int = WINDOW, cut: bool = False) -> DataFrame:
    """``docs (row, text)`` with the benchmark passages in every text.

    Adds ``n_words``, ``spans`` (first and end word of every merged run of hit words) and
    ``items`` (ids whose windows occur, sorted as strings). With ``cut`` the column ``text``
    loses the hit spans, else it is dropped. ``phrases`` holds ``item_id`` and ``text``; a
    null id marks words but names no item. Null and empty texts have no words on either
    side. ``row`` may be any column; it is passed on.
    """
    spark = docs.sparkSession
    phrases = phrases.select(F.col("item_id").cast("string").alias("item_id"), "text").distinct()
    chars = phrases.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = -(-chars // PASS_CHARS) or 1
    row_type = docs.schema["row"].dataType.simpleString()
    found = "n_words long, spans array<struct<first:int,last:int>>, items array<string>"
    docs = docs.select("row", "text", F.expr(f"from_json('{{}}', '{found}')").alias("found")).select(
        "row", "text", "found.*"
    )
    for number in range(passes):
        own = phrases.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number)
        block = spark.sparkContext.broadcast(Phrases.of([tuple(r) for r in own.collect()], window))
        last = number == passes - 1

        def search(batch: pa.RecordBatch, block=block, last=last) -> pa.RecordBatch:
            counts, spans, items, texts = [], [], [], []
            earlier_spans, earlier_items = (batch.column(c).to_pylist() for c in ("spans", "items"))
            for begin, _, data, offsets in W.text_slices(batch.column("text")):
                starts, ends, first = W.word_spans(data, offsets, W.LETTERS)
                words = W.folded_hashes(data, starts, ends)
                hit, named = _hits(words, first, block.value)
                for i, (a, b) in enumerate(zip(first[:-1], first[1:])):
                    own = hit[a:b]
                    for x in earlier_spans[begin + i] or ():
                        own[x["first"] : x["last"]] = True
                    edges = np.flatnonzero(np.diff(np.concatenate([[False], own, [False]]).astype(np.int8)))
                    runs = edges.reshape(-1, 2)
                    counts.append(int(b - a))
                    spans.append([{"first": int(x), "last": int(y)} for x, y in runs])
                    items.append(sorted(named[i].union(earlier_items[begin + i] or ())))
                    if cut or not last:
                        text = data[offsets[i] : offsets[i + 1]]
                        if last and len(runs):
                            at = a + runs
                            texts.append(_without(text, starts[at[:, 0]] - offsets[i], ends[at[:, 1] - 1] - offsets[i]))
                        else:
                            texts.append(text.tobytes())
            out = {
                "row": batch.column("row"),
                "n_words": pa.array(counts, pa.int64()),
                "spans": pa.array(spans, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
                "items": pa.array(items, pa.list_(pa.string())),
            }
            if cut or not last:
                out["text"] = pa.array(texts, pa.binary()).cast(pa.string())
            return pa.record_batch(out)

        schema = f"row {row_type}, {found}" + ", text string" * (cut or not last)
        docs = map_batches(docs, search, schema)
    return docs


def remove_leaks(docs: DataFrame, phrases: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with the benchmark passages cut out of ``text``; all columns stay.

    A null text becomes an empty one. ``n_chars``, where it exists, is counted anew.
    """
    others = [c for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"), "text")
    cut = search_phrases(rows, phrases, window, cut=True)
    sized = {c: F.col("row")[c] for c in others}
    if "n_chars" in sized:
        sized["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return cut.select(*[F.col("text") if c == "text" else sized[c].alias(c) for c in docs.columns])


def leaked_benchmark_items(spark, sf_dir: str) -> DataFrame:
    """Per document how many words stand in benchmark passages, and of which items."""
    docs = table(spark, sf_dir, "documents").select(F.col("doc_id").alias("row"), "text")
    found = search_phrases(docs, table(spark, sf_dir, "benchmark"))
    hits = F.aggregate("spans", F.lit(0), lambda n, s: n + s["last"] - s["first"]).cast("long")
    return found.select(
        F.col("row").alias("doc_id"),
        "n_words",
        hits.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (hits > 0).alias("contaminated"),
    )

"""Repeated passages: words in long runs that an earlier document holds too.

A run of ``WINDOW`` words counts as repeated in a document if a document with a smaller id
holds the same words in a row. Comparing all windows of a corpus would shuffle every word.
Instead, shorter anchors are hashed, and only at positions whose remainder by ``PERIOD`` lies
in a difference cover: for any two positions some common step leads both into the cover, so
two equal windows always share an anchor at the same place. Only windows around shared
anchors are then extended to full length and compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassenbuch.llm import words as W
from kassenbuch.llm.tables import map_batches, table

WINDOW = 50
# Every remainder by 31 is the difference of two of these.
PERIOD, COVER = 31, (1, 5, 11, 24, 25, 27)


def _anchors(words: np.ndarray, first: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Word positions and hashes of the anchors of all texts that hold a whole window."""
    size = window - PERIOD + 1
    text = W.text_of_word(first)
    place = np.arange(len(words)) - first[text]
    covered = np.zeros(PERIOD, bool)
    covered[list(COVER)] = True
    length = np.diff(first)[text]
    at = np.flatnonzero(covered[place % PERIOD] & (place + size <= length) & (length >= window))
    return at, W.span_hashes(words, at, at + size)


def _windows_near(at: np.ndarray, words: np.ndarray, first: np.ndarray, window: int) -> np.ndarray:
    """First words of all windows in which one of the anchors starts within a period."""
    text = W.text_of_word(first)
    low = np.maximum(at - PERIOD + 1, first[text[at]]) if len(at) else at
    high = np.minimum(at, first[text[at] + 1] - window) if len(at) else at
    edge = np.zeros(len(words) + 1, np.int64)
    fits = low <= high
    np.add.at(edge, low[fits], 1)
    np.add.at(edge, high[fits] + 1, -1)
    return np.flatnonzero(np.cumsum(edge[:-1]) > 0)


def _member(values: np.ndarray, sorted_set: np.ndarray) -> np.ndarray:
    if not len(sorted_set):
        return np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(sorted_set, values), len(sorted_set) - 1)
    return sorted_set[at] == values


def _slices(batch: pa.RecordBatch) -> Iterator[tuple]:
    for begin, end, data, offsets in W.text_slices(batch.column("text")):
        starts, ends, first = W.word_spans(data, offsets, W.NOT_SPACE)
        yield begin, end, data, starts, ends, first, W.exact_hashes(data, starts, ends)


def _lists(column: pa.Array, begin: int, end: int) -> list[np.ndarray]:
    """Each row's hashes, sorted; none for null."""
    none = np.zeros(0, np.uint64)
    return [np.sort(x.values.to_numpy().view(np.uint64)) if x.is_valid else none for x in column[begin:end]]


def _first_owners(rows: DataFrame, *also) -> DataFrame:
    """The smallest id that holds each hash of ``rows (hash, doc_id)``.

    Rows are aggregated before the shuffle, so a hash that most documents share costs no
    more than any other.
    """
    return rows.groupBy("hash").agg(F.min("doc_id").alias("least"), *also)


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs (doc_id, text)`` without the words of passages that a smaller id holds too.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the kept words joined by one
    space. Words are runs of anything but ASCII white space. Windows are judged on the input,
    not on what is left. Null, empty and short texts lose nothing, and neither do rows whose
    id is null, which are also no one's source. Rows that repeat an id are judged alone.
    ``window`` must be longer than ``PERIOD``.
    """
    if window <= PERIOD:
        raise ValueError(f"window must be over {PERIOD} words")
    docs = docs.select("doc_id", "text")

    def hashes(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        found = [np.concatenate(x) for x in zip(*parts)]
        return pa.record_batch({"hash": found[0].view(np.int64), "doc_id": found[1]})

    def anchors(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, parts = batch.column("doc_id").fill_null(0).to_numpy(), []
        for begin, _, _, _, _, first, words in _slices(batch):
            at, found = _anchors(words, first, window)
            parts.append((found, ids[begin + W.text_of_word(first)[at]]))
        return hashes(parts)

    def windows(batch: pa.RecordBatch, near_to: str) -> pa.RecordBatch:
        ids, parts = batch.column("doc_id").fill_null(0).to_numpy(), []
        for begin, end, _, _, _, first, words in _slices(batch):
            at, found = _anchors(words, first, window)
            text = W.text_of_word(first)
            cuts = np.searchsorted(at, first)
            shared = [_member(found[a:b], own) for a, b, own in zip(cuts[:-1], cuts[1:], _lists(batch.column(near_to), begin, end))]
            near = _windows_near(at[np.concatenate(shared)], words, first, window)
            parts.append((W.span_hashes(words, near, near + window), ids[begin + text[near]]))
        return hashes(parts)

    def keep(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, removed, texts = [], [], []
        for begin, end, data, starts, ends, first, words in _slices(batch):
            lists = _lists(batch.column("hashes"), begin, end)
            kept = np.ones(len(words), bool)
            for a, b, own in zip(first[:-1], first[1:], lists):
                if len(own):
                    at = np.flatnonzero(_member(W.window_hashes(words[a:b], window), own))
                    edge = np.zeros(b - a + 1, np.int64)
                    edge[at] += 1
                    edge[at + window] -= 1
                    kept[a:b] = np.cumsum(edge[:-1]) == 0
            for i, (a, b) in enumerate(zip(first[:-1], first[1:])):
                own = kept[a:b]
                counts.append(int(b - a))
                removed.append(int(b - a - own.sum()))
                if not own.any():
                    texts.append(b"")
                    continue
                # Kept words with the byte after each, which becomes the space between them.
                low, high = starts[a:b] - starts[a], ends[a:b] - starts[a]
                spaced = np.append(data[starts[a] : ends[b - 1]], np.uint8(0x20))
                spaced[high] = 0x20
                edge = np.zeros(len(spaced) + 1, np.int8)
                edge[low[own]] += 1
                edge[high[own] + 1] -= 1
                texts.append(spaced[np.cumsum(edge[:-1], dtype=np.int8) > 0][:-1].tobytes())
        return pa.record_batch(
            {
                "doc_id": batch.column("doc_id"),
                "n_words": pa.array(counts, pa.int64()),
                "n_removed": pa.array(removed, pa.int64()),
                "text": pa.array(texts, pa.binary()).cast(pa.string()),
            }
        )

    pair = "hash long, doc_id long"
    named = map_batches(docs.where("doc_id is not null"), anchors, pair)
    later = F.col("doc_id") > F.col("least")
    common = _first_owners(named, F.count("*").alias("n")).where("n > 1")
    shared = named.join(common, "hash").groupBy("doc_id").agg(
        F.collect_set("hash").alias("shared"), F.collect_set(F.when(later, F.col("hash"))).alias("earlier")
    )
    # Both joins with the texts read one shuffle of them.
    near = docs.join(shared, "doc_id", "left")
    owners = _first_owners(map_batches(near, lambda b: windows(b, "shared"), pair))
    asked = map_batches(near, lambda b: windows(b, "earlier"), pair)
    repeated = asked.join(owners, "hash").where(later).groupBy("doc_id").agg(F.collect_set("hash").alias("hashes"))
    return map_batches(
        docs.join(repeated, "doc_id", "left"), keep, "doc_id long, n_words long, n_removed long, text string"
    )


def documents_without_repeats(spark, sf_dir: str) -> DataFrame:
    """How many words every document loses to earlier ones, and a digest of the rest."""
    return remove_repeats(table(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )

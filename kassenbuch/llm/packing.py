"""Batches of texts of similar length, with as little padding as the bucket count allows.

Texts are measured once. Dynamic programming over the histogram of all lengths places the
bucket bounds where padding every piece to its bucket's bound costs the fewest tokens. Inside
each bucket, pieces fill batches up to a budget of padded tokens.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kassenbuch.llm.tables import table
from kassenbuch.llm.tokens import default_tokenizer, with_token_ids
from kassenbuch.session import materialize

MAX_LENGTH = 2048
BUCKETS = 16
BATCH_TOKENS = 65_536
# Pieces that are numbered together; a bucket is dealt to as many shares as it needs.
SHARE = 50_000


def bucket_bounds(lengths: list[tuple[int, int]], buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` buckets with the least padding.

    ``lengths`` holds (length, count) pairs. The result is exact: the cheapest way to end
    a bucket at each length follows from the cheapest ways for one bucket fewer.
    """
    if not lengths:
        return []
    size, count = (np.array(x, np.int64) for x in zip(*sorted(lengths)))
    rows = np.concatenate([[0], np.cumsum(count)])
    tokens = np.concatenate([[0], np.cumsum(size * count)])
    ends = np.arange(1, len(size) + 1)
    cost = size * rows[ends] - tokens[ends]
    choices = []
    for _ in range(min(buckets, len(size)) - 1):
        best, cut = cost.copy(), np.zeros(len(size), np.int64)
        for end in range(1, len(size)):
            starts = np.arange(1, end + 1)
            total = cost[:end] + size[end] * (rows[end + 1] - rows[starts]) - (tokens[end + 1] - tokens[starts])
            at = int(total.argmin())
            if total[at] < best[end]:
                best[end], cut[end] = total[at], at + 1
        cost = best
        choices.append(cut)
    bounds, end = [int(size[-1])], len(size) - 1
    for cut in reversed(choices):
        if cut[end]:
            end = int(cut[end]) - 1
            bounds.append(int(size[end]))
    return bounds[::-1]


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))


def pack(
    docs: DataFrame,
    length: Column,
    max_length: int = MAX_LENGTH,
    buckets: int = BUCKETS,
    batch_tokens: int = BATCH_TOKENS,
    ids: Column | None = None,
) -> DataFrame:
    """Every token of ``docs (doc_id, ...)`` in one piece of one batch.

    Texts longer than ``max_length`` are cut into pieces. Returns per piece ``doc_id``,
    ``piece`` (from 0), ``start`` (first token), ``n_tokens``, ``padded_to`` (the bucket's
    bound) and ``batch``. A batch holds pieces of one bucket, at most ``batch_tokens`` with
    padding, or a single piece. A text without tokens is one piece of length 0. Where ``ids``
    names the array of a text's tokens, each piece carries its own in a column ``ids``. Document
    ids may repeat or be null.
    """
    carried = [] if ids is None else ["ids"]
    measured = docs.select("doc_id", length.cast("long").alias("length"), *([] if ids is None else [ids.alias("_all")]))
    last = F.greatest(F.ceil(F.col("length") / max_length).cast("int"), F.lit(1)) - 1

    def cut(piece: Column) -> Column:
        own = [] if ids is None else [F.slice("_all", piece * max_length + 1, F.lit(max_length)).alias("ids")]
        return F.struct(piece.alias("piece"), *own)

    pieces = measured.select("doc_id", "length", F.inline(F.transform(F.sequence(F.lit(0), last), cut)))
    start = F.col("piece").cast("long") * max_length
    pieces = materialize(
        pieces.select(
            "doc_id", "piece", start.alias("start"), F.least(F.col("length") - start, F.lit(max_length)).alias("n_tokens"), *carried
        ),
        "text-pieces",
    )
    lengths = [(r["n_tokens"], r["count"]) for r in pieces.groupBy("n_tokens").count().collect()]
    bounds = bucket_bounds(lengths, buckets)
    if not bounds:
        return pieces.select("*", F.lit(0).cast("long").alias("padded_to"), F.lit("").alias("batch"))
    padded, shares, below = F.lit(bounds[-1]), F.lit(1), -1
    cases = []
    for bound in bounds:
        own = sum(n for size, n in lengths if below < size <= bound)
        cases.append((bound, -(-own // SHARE)))
        below = bound
    for bound, count in reversed(cases):
        inside = F.col("n_tokens") <= bound
        padded = F.when(inside, bound).otherwise(padded)
        shares = F.when(inside, count).otherwise(shares)
    placed = pieces.withColumn("padded_to", padded.cast("long")).withColumn(
        "_share", F.pmod(F.xxhash64("doc_id", "piece", "n_tokens"), shares)
    )
    order = Window.partitionBy("padded_to", "_share").orderBy("n_tokens", "doc_id", "piece")
    room = F.greatest(F.floor(F.lit(batch_tokens) / F.greatest("padded_to", F.lit(1))), F.lit(1))
    number = F.floor((F.row_number().over(order) - 1) / room)
    return placed.withColumn("batch", F.concat_ws("-", "padded_to", "_share", number)).drop("_share")


def packed_documents(spark, sf_dir: str) -> DataFrame:
    """Training batches of all documents, measured in token ids."""
    return pack(with_token_ids(table(spark, sf_dir, "documents"), default_tokenizer()), F.size("ids"))

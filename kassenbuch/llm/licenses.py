"""License statements in texts, found by votes on diagonals.

Every run of ``GRAM`` words of every text is joined to the same runs of the license
templates. Each match votes for a diagonal, the text position minus the template position.
A whole phrase gives one diagonal all its votes. A notice with words added or left out spreads
its votes over neighbouring diagonals, which are merged before their span is verified. Notices
of different licenses may share most of their words, so a span must also hold words that only
its own license has, and of overlapping spans the one with the most matches stays.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kassenbuch.llm import words as W
from kassenbuch.llm.license_texts import NOTICES, PHRASES, STATEMENTS
from kassenbuch.llm.tables import map_batches, table

GRAM = 3
# Words by which neighbouring diagonals of one notice may differ.
SHIFT = 6
# Part of a notice's runs that a merged span must hold.
ENOUGH = 0.6
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _grams(texts: pa.Array) -> list[np.ndarray]:
    """Signed hashes of all runs of ``GRAM`` words, per text."""
    out = []
    for _, _, data, offsets in W.text_slices(texts):
        words, first = W.word_hashes(data, offsets, W.LETTERS, fold=True)
        runs = np.append(W.window_hashes(words, GRAM), np.zeros(GRAM, np.uint64)).view(np.int64)
        out += [runs[a : max(a, b - GRAM + 1)] for a, b in zip(first[:-1], first[1:])]
    return out


def _templates(
    spark: SparkSession, phrases: dict[str, str], notices: dict[str, str], statements: Iterable[tuple[str, str]]
) -> DataFrame:
    """``gram`` at place ``at`` of each template, with its label, kind and number of runs.

    Phrases are ``base``; they and statements are ``exact``. A run ``tells`` a notice if no
    notice with another label has it; where all are shared, each of them does.
    """
    known = [(label, True, True, text) for label, text in phrases.items()]
    known += [(label, False, True, text) for label, text in statements]
    known += [(label, False, False, text) for label, text in notices.items()]
    every = _grams(pa.array([k[-1] for k in known], pa.string()))
    labels: dict[int, set[str]] = {}
    for (label, _, exact, _), grams in zip(known, every):
        for gram in grams if not exact else ():
            labels.setdefault(int(gram), set()).add(label)
    rows = []
    for number, ((label, base, exact, _), grams) in enumerate(zip(known, every)):
        own = [exact or len(labels[int(gram)]) == 1 for gram in grams]
        rows += [
            (int(gram), number, label, base, exact, len(grams), at, tells or not any(own))
            for at, (gram, tells) in enumerate(zip(grams, own))
        ]
    return spark.createDataFrame(
        rows, "gram long, template int, label string, base boolean, exact boolean, runs int, at int, tells boolean"
    )


def _best(spans: DataFrame) -> DataFrame:
    """``spans`` without those that overlap one with more matches in the same row.

    Returns ``doc_id``, ``_key``, ``base`` and ``span``. Base phrases all stay and displace none.
    """
    own = ["doc_id", "_key", "base"]
    in_order = Window.partitionBy(own).orderBy("begin", "end")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    apart = F.coalesce(F.col("begin") >= F.max("end").over(before), F.lit(True)).cast("int")
    groups = spans.withColumn("_apart", apart).withColumn(
        "_group", F.sum("_apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    )
    span = F.struct("matched", "share", "label", "place", "begin", "end")
    ranked = groups.groupBy(*own, "_group").agg(F.sort_array(F.collect_list(span), asc=False).alias("ranked"))

    def add(kept: Column, span: Column) -> Column:
        overlaps = F.exists(kept, lambda other: (other["begin"] < span["end"]) & (span["begin"] < other["end"]))
        return F.when(overlaps, kept).otherwise(F.concat(kept, F.array(span)))

    best = F.reduce("ranked", F.slice("ranked", 1, 0), add)
    return ranked.select(*own, F.explode(F.when(F.col("base"), F.col("ranked")).otherwise(best)).alias("span"))


def _joined(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def scan_licenses(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
    statements: Iterable[tuple[str, str]] = STATEMENTS,
) -> DataFrame:
    """License statements of every row of ``docs (doc_id, text)``.

    ``places`` lists where the words of a phrase stand one after another (word numbers from
    0, with label), ``found`` the statements that stand in full and the notices whose merged span
    holds enough of the template (label and share). Both are null where there is none. Phrases
    and statements need at least ``GRAM`` words. Null texts count as empty; equal rows get equal results; ids may repeat or be null.
    """
    keyed = docs.select("doc_id", F.xxhash64("text").alias("_key"), "text")

    def grams(batch: pa.RecordBatch) -> pa.RecordBatch:
        runs = _grams(batch.column("text"))
        ends = np.cumsum([0, *map(len, runs)]).astype(np.int32)
        return pa.record_batch(
            {"doc_id": batch.column("doc_id"), "_key": batch.column("_key"), "runs": pa.ListArray.from_arrays(ends, np.concatenate(runs))}
        )

    rolled = map_batches(keyed, grams, "doc_id long, _key long, runs array<long>")
    rolled = rolled.select("doc_id", "_key", F.posexplode("runs").alias("place", "gram"))
    # The templates are constants of this package: a few hundred short rows.
    hits = rolled.join(F.broadcast(_templates(docs.sparkSession, phrases, notices, statements)), "gram")
    row = ["doc_id", "_key", "template", "label", "base", "exact", "runs"]
    votes = hits.groupBy(*row, (F.col("place") - F.col("at")).alias("diagonal")).agg(
        F.collect_set("at").alias("matched"),
        F.max("tells").alias("tells"),
        F.min("place").alias("begin"),
        F.max("place").alias("end"),
    )
    in_order = Window.partitionBy("doc_id", "_key", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(in_order) > F.when(F.col("exact"), 0).otherwise(SHIFT), F.lit(True))
    spans = votes.withColumn("_new", apart.cast("int")).withColumn("span", F.sum("_new").over(in_order))
    merged = spans.groupBy(*row, "span").agg(
        F.min("diagonal").cast("long").alias("place"),
        F.size(F.array_distinct(F.flatten(F.collect_list("matched")))).alias("matched"),
        F.max("tells").alias("tells"),
        F.min("begin").alias("begin"),
        (F.max("end") + GRAM).alias("end"),
    )
    share = F.col("matched") / F.col("runs")
    good = merged.withColumn("share", share).where(F.when(F.col("exact"), share == 1).otherwise((share >= ENOUGH) & F.col("tells")))
    by_row = _best(good).groupBy("doc_id", "_key").agg(
        F.collect_list(F.when(F.col("base"), F.struct("span.place", "span.label"))).alias("places"),
        F.collect_list(F.when(~F.col("base"), F.struct("span.label", "span.share"))).alias("found"),
    )
    words = keyed.select("doc_id", "_key", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"))
    found = by_row.select(F.col("doc_id").alias("_id"), F.col("_key").alias("_own"), "places", "found")
    same = words["doc_id"].eqNullSafe(found["_id"]) & (words["_key"] == found["_own"])
    return words.join(found, same, "left").select("doc_id", "n_words", "places", "found")


def document_licenses(spark, sf_dir: str) -> DataFrame:
    """License labels of every document, and where its license phrases stand.

    ``score`` is 1 where a phrase stands, else the best share of a statement or notice
    that was found.
    """
    empty = F.array().cast("array<string>")
    base = F.coalesce(F.col("places")["label"], empty)
    more = F.coalesce(F.col("found")["label"], empty)
    places = F.col("places")["place"]
    count = F.coalesce(F.size("places"), F.lit(0))
    return scan_licenses(table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.greatest(count, F.lit(0)).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        _joined(base).alias("base_labels"),
        _joined(F.concat(base, more)).alias("labels"),
        F.when(count > 0, 1.0).otherwise(F.coalesce(F.array_max(F.col("found")["share"]), F.lit(0.0))).alias("score"),
    )

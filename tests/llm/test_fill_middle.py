"""Fill-in-the-middle texts against a plain reading of small invented documents."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from kassenbuch.llm import fill_middle


def plain_reading(key, text, unit):
    text = text or ""
    tokens = list(text) if unit == "character" else re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    n = len(tokens)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if h[3] % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def invented_texts():
    rng = random.Random(4)
    texts = ["".join(rng.choice("abcXYZ é漢😀\n<PSM>\0") for _ in range(rng.randint(0, 60))) for _ in range(300)]
    return texts + [None, "", "a", "é", "x<P>y", "<M>", "word " * 300_000 + "ü", "long" * 400_000]


@pytest.mark.parametrize("unit", ["token", "character"])
def test_equals_a_plain_reading_and_is_undone(spark, unit):
    rows = [(i % 290 if i % 50 else None, t, "clash", 7) for i, t in enumerate(invented_texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, row long").repartition(3)
    out = fill_middle.fill_in_middle(docs, unit=unit)
    assert out.columns == ["doc_id", "text", "row", "form", "n_units", "prefix_chars", "middle_chars"]
    out = out.withColumn("original", fill_middle.original_text(F.col("text"), F.col("form")))
    got = [(str(r["doc_id"]), r["original"], r["n_units"], r["form"], r["prefix_chars"], r["middle_chars"], r["text"]) for r in out.collect()]
    want = [(str(k), t or "", *plain_reading(k, t, unit)) for k, t, *_ in rows]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert {r[3] for r in want} == {"plain", "psm", "spm"}
    assert fill_middle.fill_in_middle(docs.limit(0)).count() == 0


def test_positions_convert_both_ways():
    text = "aé漢b😀😀 c"
    wide = fill_middle.WideCharacters(np.frombuffer(text.encode(), np.uint8))
    chars = np.arange(len(text) + 1)
    starts = np.array([len(text[:i].encode()) for i in chars])
    assert (wide.to_bytes(chars) == starts).all() and (wide.to_chars(starts) == chars).all()

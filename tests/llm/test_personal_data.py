"""Personal data against a plain reading; all names, numbers and addresses are made up for the test."""

import random
import re

import pytest
from pyspark.sql import functions as F

from kassenbuch.llm import personal_data as personal

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def holds(kind, found):
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text):
    return [
        (kind, m.start(), m.end())
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text or "")
        if holds(kind, m[0])
    ]


def invented_texts():
    rng = random.Random(2)
    pieces = ["4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (336) 555-3810", "a.b@c-d.e.fg", "1.2.3.4", "0001.2.255.256", "é", "😀", " ", "-", ".", "@", "+", "_", "7", "12", "x", "("]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 14))) for _ in range(1500)]
    long = ["x" * 5000, "1" * 5000, "a@" + "b." * 5000, "+1" + " " * 5000, "7 " * 5000, "c@d.e " * 2000]
    return texts + [None, "", "a@b.c_d@e.f", "x@y.z.@w.q", "+1 2", "0" * 13, *long]


def test_strict_spans_equal_a_plain_reading(spark):
    texts = invented_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    spans = personal.personal_spans(F.col("text"), personal.Detector())["strict"]
    got = dict(docs.select("doc_id", F.transform(spans, lambda s: F.struct(s["kind"], s["start"], s["end"]))).collect())
    for i, text in enumerate(texts):
        assert [tuple(s) for s in got[i]] == plain_spans(text), (text or "")[:200]


def test_long_runs_take_linear_time(spark):
    runs = ["x" * 500_000, "1" * 500_000, "+1" + " " * 500_000, "7 " * 250_000, "a." * 250_000]
    docs = spark.createDataFrame([(i, f"{run} 1.2.3.4") for i, run in enumerate(runs)], "doc_id long, text string")
    spans = personal.personal_spans(F.col("text"), personal.Detector())["strict"]
    found = dict(docs.select("doc_id", spans["found"]).collect())
    assert {i: f[-1:] for i, f in found.items()} == {i: ["1.2.3.4"] for i in range(len(runs))}


def letter(rng):
    """A letter with contact details and with numbers that are none."""
    phone = f"({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
    name = f"{rng.choice(['ann', 'bob', 'eva'])}.{rng.randint(10, 99)}"
    host = f"{rng.choice(['mail', 'post'])}{rng.randint(0, 9)}.example"
    number, day = rng.randint(10**9, 10**10), f"20{rng.randint(10, 25)}-0{rng.randint(1, 9)}-1{rng.randint(0, 9)}"
    return phone, name, host, f"On {day} order {number} was sent"


def test_detector_finds_respelt_spans_of_held_out_texts(spark):
    rng = random.Random(3)
    train, test = [], []
    for i in range(900):
        phone, name, host, rest = letter(rng)
        train.append((i, f"{rest}. Write to {name}@{host}.com or +1 {phone} today"))
    for i in range(300):
        phone, name, host, rest = letter(rng)
        test.append((i, f"{rest}. Write to {name} at {host} dot com or {phone} today"))
    schema = "doc_id long, text string"
    detector = personal.learn_detector(spark.createDataFrame(train, schema))
    docs = spark.createDataFrame([(i, t, "clash") for i, t in test] + [(None, None, "x")], schema + ", kind string")
    added = personal.personal_spans(F.col("text"), detector)["added"]
    got = [(t, {s["found"] for s in found}) for t, found in docs.select("text", added).collect() if t]
    wanted = [set(re.findall(r"\S+ at \S+ dot com|\(\d+\) 555-\d+", t)) for t, _ in got]
    assert sum(len(w & f) for w, (_, f) in zip(wanted, got)) >= 0.9 * 2 * len(test)
    assert sum(len(f - w) for w, (_, f) in zip(wanted, got)) <= 0.02 * 2 * len(test)
    clean = personal.redact_personal_data(docs, detector)
    assert clean.columns == docs.columns
    texts = {r["doc_id"]: r["text"] for r in clean.collect()}
    assert texts[None] == "" and texts[0].endswith("Write to [email] or [phone] today")


@pytest.mark.parametrize("texts", [[], ["no numbers at all"], ["+1 (336) 555-3810"]])
def test_little_to_learn_from(spark, texts):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    detector = personal.learn_detector(docs)
    assert personal.redact_personal_data(docs, detector).count() == len(texts)


def test_every_span_of_a_large_corpus_counts(spark):
    number = F.concat(F.lit("order 0"), F.lpad(F.col("id").cast("string"), 8, "1"))  # made up for the test
    docs = spark.range(21_000).select(F.col("id").alias("doc_id"), number.alias("text"))
    docs = docs.unionByName(docs.where("doc_id < 5"))
    assert personal.training_spans(docs).agg(F.sum("n")).first()[0] == 21_005

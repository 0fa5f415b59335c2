"""Personal data in texts: addresses, card and phone numbers, found without Python workers.

Strict patterns with checks find the clear cases. Wider patterns propose further spans: phone
numbers without a country code, and mail addresses spelt with "at" and "dot". Boosted trees score
these by their format and by the words before them, and a threshold for each kind, set on
held-out spans, decides. The trees learn from spans of the corpus itself, which the strict
patterns label, and from respelt copies of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassenbuch.functions.binding import let
from kassenbuch.llm.tables import table
from kassenbuch.session import materialize

# Possessive repeats and look-behinds keep the search linear in texts without spaces.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
WIDE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?(?:@|[(\[]at[)\]]|(?<=\x20)at(?=\x20))\x20?"
    r"[A-Za-z0-9-]++(?:\x20?(?:\.|[(\[]dot[)\]]|(?<=\x20)dot(?=\x20))\x20?[A-Za-z0-9-]++)++",
    "phone": r"(?<![A-Za-z0-9+.(-])[+(]?[0-9](?:[\x20()./-]{0,2}+[0-9]){6,}+(?![A-Za-z0-9])",
}
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
SPAN = "struct<kind:string,start:int,end:int,found:string>"
CONTEXT = 32  # characters before a span that are searched for cue words
CUES = {
    "phone": r"\b(?:tel|phone|call|mobile?|cell|fax|anruf|handy|ligne|llam|m[oó]vil)",
    "mail": r"\b(?:e-?mail|contact|write|kontakt|schreib|courriel|correo)",
    "number": r"\b(?:order|invoice|isbn|version|number|no\.?|nr\.?|id|rechnung|facture|factura|date)\W*$",
}
PRECISION = 0.98  # least share of right redactions among held-out spans of a kind


def _located(text: Column, kind: str, pattern: str) -> Column:
    """Matches of a pattern with their places in code points, end exclusive."""

    def place(found: Column) -> Column:
        def walk(gaps: Column) -> Column:
            def step(state: Column, match: Column) -> Column:
                start = state["at"] + match["gap"]
                end = start + F.length(match["found"])
                span = F.struct(
                    F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), match["found"].alias("found")
                )
                return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

            matches = F.transform(found, lambda m, i: F.struct(F.get(gaps, i).alias("gap"), m.alias("found")))
            none = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
            return F.aggregate(matches, none, step, lambda state: state["spans"])

        gaps = F.transform(F.split(text, pattern, -1), lambda piece: F.length(piece))
        return F.when(F.size(found) > 0, let(gaps, walk)).otherwise(F.array().cast(f"array<{SPAN}>"))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place)


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def strict_spans(text: Column) -> Column:
    """Mail and IP addresses, card numbers with a right check digit, and phone numbers with a plus.

    Spans of one kind do not overlap and are taken from the left; a match that fails its
    check still uses up its text. The order is by kind, then by start.
    """
    checks = {
        "email": lambda found: F.lit(True),
        "ip": lambda found: found.rlike(rf"^(?:{BYTE}\.){{3}}{BYTE}\z"),
        "card": lambda found: (F.length(_digits(found)) <= 19) & F.call_function("luhn_check", _digits(found)),
        "phone": lambda found: F.length(_digits(found)).between(9, 15),
    }

    def valid(kind: str) -> Column:
        return F.filter(_located(text, kind, STRICT[kind]), lambda s: checks[kind](s["found"]))

    return F.concat(*map(valid, STRICT))


def _overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


def features(kind: Column, found: Column, before: Column) -> Column:
    """What the trees see of a span: its format and the words before it."""
    has = lambda text, pattern: text.rlike(pattern).cast("double")
    context = F.lower(before)
    return F.array(
        F.length(_digits(found)).cast("double"),
        F.regexp_count(found, F.lit("[0-9]+")).cast("double"),
        (F.length(found) - F.length(_digits(found))).cast("double"),
        has(found, r"^(?:\+|00)"),
        has(found, r"\([0-9]{2,5}\)"),
        has(found, r"[0-9]{3}[\x20./-]?[0-9]{4}\z"),
        has(found, r"^(?:19|20)[0-9]{2}[./-]|[./-](?:19|20)[0-9]{2}\z"),
        has(found, r"^[0-9]+(?:\.[0-9]+)+\z"),
        has(found, r"@|[(\[]at[)\]]"),
        has(found, r"[(\[]dot[)\]]|\x20dot\x20"),
        has(found, r"(?:\.|dot[)\]]?)\x20?[A-Za-z]{2,6}\z"),
        has(found, r"^[^@\x20]*[0-9._][^@\x20]*\x20?[@(\[a]"),
        (kind == "email").cast("double"),
        *[has(context, cue) for cue in CUES.values()],
    )


@dataclass(frozen=True)
class Detector:
    """Boosted trees, as printed by the learner, and the least score of each kind.

    Without trees only strict spans are found.
    """

    trees: str = ""
    thresholds: dict[str, float] = field(default_factory=dict)

    def score(self, x: Column) -> Column:
        """The trees as one conditional expression over an array of features, from 0 to 1."""
        total, lines = F.lit(0.0), (line.strip() for line in self.trees.splitlines())
        for line in lines:
            if weight := re.match(r"Tree \d+ \(weight (\S+)\)", line):
                total = total + F.lit(float(weight[1])) * _tree(lines, x)
        return 1 / (1 + F.exp(-2 * total))

    def accepts(self, kind: Column, found: Column, before: Column) -> Column:
        least = F.lit(None).cast("double")
        for name, threshold in self.thresholds.items():
            least = F.when(kind == name, F.lit(threshold)).otherwise(least)
        return F.coalesce(let(features(kind, found, before), self.score) >= least, F.lit(False))


def _tree(lines: Iterator[str], x: Column) -> Column:
    line = next(lines)
    if line.startswith("Predict:"):
        return F.lit(float(line.split()[1]))
    index, cut = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    low = _tree(lines, x)
    next(lines)
    return F.when(F.get(x, F.lit(int(index))) <= float(cut), low).otherwise(_tree(lines, x))


def _wide_spans(text: Column) -> Column:
    return F.concat(*[_located(text, kind, pattern) for kind, pattern in WIDE.items()])


def _before(text: Column, span: Column) -> Column:
    start = F.greatest(span["start"] - CONTEXT, F.lit(0))
    return F.substring(text, start + 1, span["start"] - start)


def training_spans(docs: DataFrame) -> DataFrame:
    """Spans with a label: proposals of the wide patterns, and respelt copies of sure ones.

    A proposal is right if a strict span overlaps it. Right phone numbers are added without
    their country code, and right mail addresses with "at" and "dot". The digits of
    phone numbers written as dates, versions and plain numbers are added as wrong ones. All
    proposals of the corpus count; ``n`` tells how often equal ones occur.
    """
    text = F.coalesce("text", F.lit(""))
    spans = F.explode(
        let(
            strict_spans(text),
            lambda sure: F.transform(
                _wide_spans(text),
                lambda s: F.struct(
                    s["kind"].alias("kind"),
                    s["found"].alias("found"),
                    _before(text, s).alias("before"),
                    _overlaps(s, F.filter(sure, lambda o: o["kind"] == s["kind"])).cast("int").alias("right"),
                ),
            ),
        )
    )
    every = docs.select(spans.alias("s")).select("s.*").groupBy("kind", "found", "before", "right")
    every = materialize(every.agg(F.count("*").alias("n")), "personal-spans")
    respelt = {
        ("phone", 1): [(r"^\+[0-9]{1,3}\x20?", ""), (r"^\+", "00")],
        ("email", 1): [("@", " at "), ("@", "(at)"), ("@", "[at]")],
        ("phone", 0): [
            (r"^\D*([0-9])\D*([0-9]{3})\D*([0-9])([0-9]{2}).*", "20$3$1-$4-$4"),
            (r"\D", ""),
            (r"\D+", "."),
        ],
    }
    rows = every
    for (kind, right), changes in respelt.items():
        for pattern, to in changes:
            new = F.regexp_replace("found", pattern, to)
            if "at" in to:
                new = F.regexp_replace(new, r"\.(?=[A-Za-z]+\z)|\.(?=[A-Za-z-]+\.[A-Za-z]+\z)", to.replace("at", "dot"))
            if pattern == r"\D+":
                new = F.ltrim(new, F.lit("."))
            copies = every.where((F.col("kind") == kind) & (F.col("right") == 1))
            rows = rows.unionByName(copies.withColumn("found", new).withColumn("right", F.lit(right)))
    return rows


def learn_detector(docs: DataFrame, precision: float = PRECISION) -> Detector:
    """Boosted trees from all spans of a corpus, with thresholds from a held-out third.

    Spans that look the same to the trees are learned from as one row with their number as weight. A corpus without right and wrong spans gives a detector that adds none.
    """
    rows = training_spans(docs).select(
        "kind",
        features(F.col("kind"), F.col("found"), F.col("before")).alias("x"),
        F.col("right").cast("double").alias("label"),
        (F.xxhash64("found", "before") % 3 == 0).alias("held"),
        "n",
    )
    alike = rows.groupBy("kind", "x", "label", "held").agg(F.sum("n").cast("double").alias("n"))
    rows = materialize(alike, "personal-features")
    learn = rows.where(~F.col("held"))
    if learn.select("label").distinct().count() < 2:
        return Detector()
    learner = GBTClassifier(featuresCol="v", labelCol="label", weightCol="n", maxIter=10, maxDepth=4, stepSize=0.3, seed=1)
    trees = learner.fit(learn.select(array_to_vector("x").alias("v"), "label", "n")).toDebugString
    scores = rows.where("held").select("kind", F.round(Detector(trees).score(F.col("x")), 6).alias("score"), "label", "n")
    counts = scores.groupBy("kind", "score").agg(F.sum(F.col("label") * F.col("n")).alias("right"), F.sum("n").alias("all"))
    thresholds: dict[str, float] = {}
    totals: dict[str, tuple[float, int]] = {}
    # At most one row for each leaf combination of the trees and each kind.
    for r in counts.orderBy(F.desc("score")).collect():
        right, seen = totals.get(r["kind"], (0.0, 0))
        totals[r["kind"]] = right, seen = right + r["right"], seen + r["all"]
        if right >= precision * (seen + 1) - 1e-9 and r["score"] > 0.5:
            thresholds[r["kind"]] = r["score"] - 1e-6
    return Detector(trees, thresholds)


def personal_spans(text: Column, detector: Detector) -> Column:
    """Struct of the ``strict`` spans of a text and of those ``added`` by the detector.

    Added spans overlap no strict one. A null text has none.
    """
    text = F.coalesce(text, F.lit(""))

    def with_added(sure: Column) -> Column:
        added = F.filter(
            _wide_spans(text),
            lambda s: ~_overlaps(s, sure) & detector.accepts(s["kind"], s["found"], _before(text, s)),
        )
        return F.struct(sure.alias("strict"), added.alias("added"))

    return let(strict_spans(text), with_added)


def redact_personal_data(docs: DataFrame, detector: Detector) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind in brackets.

    All other columns and rows stay. A null text becomes an empty one. Of overlapping spans
    the first one names the kind.
    """
    text = F.coalesce("text", F.lit(""))

    def cut(state: Column, span: Column) -> Column:
        new = span["start"] >= state["at"]
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        label = F.concat(F.lit("["), span["kind"], F.lit("]"))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(new, F.concat(state["out"], gap, label)).otherwise(state["out"]).alias("out"),
        )

    def redacted(found: Column) -> Column:
        spans = F.transform(
            F.concat(found["strict"], found["added"]),
            lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")),
        )
        start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
        rest = lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text)))
        return F.aggregate(F.array_sort(spans), start, cut, rest)

    return docs.withColumn("text", let(personal_spans(F.col("text"), detector), redacted))


def document_personal_data(spark, sf_dir: str) -> DataFrame:
    """Per document how much personal data of each kind it holds, and where."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    found = personal_spans(F.col("text"), learn_detector(docs))
    spans = docs.select("doc_id", F.explode(F.array(found)).alias("s"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def by_kind(spans: Column) -> Column:
        of_kind = lambda kind: F.sort_array(F.filter(spans, lambda s: s["kind"] == kind))
        return F.concat(*map(of_kind, STRICT))

    def count(kind: str) -> Column:
        return F.size(F.filter("s.strict", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return spans.select(
        "doc_id",
        *[count(kind) for kind in STRICT],
        F.sha2(listed(F.col("s.strict")), 256).alias("base_sha256"),
        listed(by_kind(F.concat("s.strict", "s.added"))).alias("spans"),
    )

"""Quality rules: text statistics and decision lists learned from labelled documents.

All statistics are built-in column expressions. The learner works by sequential covering:
it grows a conjunction of thresholds on part of a bounded labelled sample, prunes it on
the rest, removes the documents that it covers and starts again. The ordered rules are
emitted as one conditional column expression, so judging a corpus needs no Python code.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassenbuch.functions.binding import let

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
# Labelled documents that a decision list is learned from at most.
MAX_LABELLED = 8000
# Shares and means that the learner may put thresholds on.
FEATURES = (
    "n_words",
    "chars_per_word",
    "symbol_share",
    "dup_line_share",
    "repeat_share",
    "upper_share",
    "bang_share",
    "words_per_line",
)


def _repeated_words(hashes: Column) -> Column:
    """Words covered by three-word windows that stand at least twice in the text."""

    def covered(grams: Column) -> Column:
        def of_sorted(s: Column) -> Column:
            twice = F.filter(
                s,
                lambda x, i: (x["g"] == F.get(s, i - 1)["g"]) | (x["g"] == F.get(s, i + 1)["g"]),
            )
            places = F.transform(twice, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2))
            return F.size(F.array_distinct(F.flatten(places)))

        placed = F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i")))
        return F.when(
            F.size(F.array_distinct(grams)) < F.size(grams), let(F.sort_array(placed), of_sorted)
        ).otherwise(0)

    grams = F.transform(
        F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0))),
        lambda x, i: F.xxhash64(x, F.get(hashes, i + 1), F.get(hashes, i + 2)),
    )
    return let(grams, covered)


def text_statistics(text: Column) -> Column:
    """Struct of counts over the whole text; a null text counts as empty.

    Words are runs of anything but ASCII white space. ``n_dup_lines`` counts lines with a
    word that equal an earlier line, ``n_repeat_words`` the words covered by three-word
    windows that stand at least twice in the text.
    """
    text = F.coalesce(text, F.lit(""))

    def of_lines(lines: Column) -> list[Column]:
        return [
            F.size(lines).alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"),
        ]

    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    by_word = let(
        hashes,
        lambda h: F.struct(
            F.size(h).alias("n_words"),
            _repeated_words(h).alias("n_repeat_words"),
        ),
    )
    by_line = let(lines, lambda x: F.struct(*of_lines(x)))
    return F.struct(
        by_word.alias("words"),
        by_line.alias("lines"),
        (F.length(text) - F.regexp_count(text, F.lit(r"[\x20\x09-\x0D]"))).alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).alias("n_symbols"),
        F.regexp_count(text, F.lit("[A-Z]")).alias("n_upper"),
        F.regexp_count(text, F.lit("!")).alias("n_bangs"),
    )


def with_statistics(docs: DataFrame, text: str = "text", to: str = "stats") -> DataFrame:
    """Add the flat struct ``to`` of counts and of the learner's features.

    The counts are computed once per row, whatever reads them later. A column that
    is already called ``to`` is replaced.
    """
    raw = F.explode(F.array(text_statistics(F.col(text))))
    kept = [F.col(f"`{c}`") for c in docs.columns if c != to]
    docs = docs.select(*kept, raw.alias(to))
    s = F.col(to)
    words, chars = s["words"]["n_words"], s["word_chars"]
    share = lambda part, whole: part / F.greatest(whole, F.lit(1))
    counts = {
        "n_words": words,
        "word_chars": chars,
        "n_symbols": s["n_symbols"],
        "n_dup_lines": s["lines"]["n_dup_lines"],
        "n_repeat_words": s["words"]["n_repeat_words"],
    }
    features = {
        "chars_per_word": share(chars, words),
        "symbol_share": share(s["n_symbols"], chars),
        "dup_line_share": share(s["lines"]["n_dup_lines"], s["lines"]["n_lines"]),
        "repeat_share": share(s["words"]["n_repeat_words"], words),
        "upper_share": share(s["n_upper"], chars),
        "bang_share": share(s["n_bangs"], chars),
        "words_per_line": share(words, s["lines"]["n_lines"]),
    }
    fields = [v.cast("long").alias(k) for k, v in counts.items()]
    fields += [v.cast("double").alias(k) for k, v in features.items()]
    return docs.withColumn(to, F.struct(*fields))


def base_failed(stats: Column) -> Column:
    """Texts of under 50 words, or with over half of their words in repeated windows."""
    return (stats["n_words"] < 50) | (100 * stats["n_repeat_words"] > 50 * stats["n_words"])


@dataclass(frozen=True)
class Threshold:
    """One condition of a rule: the feature is at least, or at most, the value."""

    feature: str
    at_least: bool
    value: float

    def holds(self, row: Sequence[float]) -> bool:
        x = row[FEATURES.index(self.feature)]
        return x >= self.value if self.at_least else x <= self.value

    def column(self, stats: Column) -> Column:
        x = stats[self.feature]
        return x >= F.lit(self.value) if self.at_least else x <= F.lit(self.value)


Rule = tuple[Threshold, ...]
Labelled = tuple[tuple[float, ...], bool]


def _covers(rule: Rule, row: Sequence[float]) -> bool:
    return all(t.holds(row) for t in rule)


def _worth(rule: Rule, rows: list[Labelled]) -> tuple[float, int]:
    """Smoothed share of bad documents among those covered, and their number."""
    hit = [bad for x, bad in rows if _covers(rule, x)]
    return (sum(hit) + 0.5) / (len(hit) + 1.0), sum(hit)


def _grow(rows: list[Labelled], cuts: list[Threshold], max_conditions: int) -> Rule:
    """Add the threshold with the best gain until only bad documents are covered."""
    from math import log2

    rule: Rule = ()
    while len(rule) < max_conditions:
        p = sum(bad for _, bad in rows)
        if p in (0, len(rows)):
            break
        before, best = log2(p / len(rows)), (0.0, None)
        for cut in cuts:
            i = FEATURES.index(cut.feature)
            hit = [b for x, b in rows if (x[i] >= cut.value) == cut.at_least or x[i] == cut.value]
            if q := sum(hit):
                best = max(best, (q * (log2(q / len(hit)) - before), cut), key=lambda b: b[0])
        if best[1] is None:
            break
        rule += (best[1],)
        rows = [r for r in rows if best[1].holds(r[0])]
    return rule


def learn_rules(
    rows: list[Labelled],
    min_precision: float = 0.95,
    min_covered: int = 3,
    max_rules: int = 12,
    max_conditions: int = 4,
    cuts_per_feature: int = 24,
) -> list[Rule]:
    """Ordered rules that pick out bad documents, learned from (features, is bad) rows.

    Two of three rows grow a rule; the third prunes it. A rule whose share of bad documents
    stays below ``min_precision`` on all rows is not used, so clean documents are kept in
    doubt. With no rows, or rows of one kind, there are no rules.
    """
    rules: list[Rule] = []
    left = list(rows)
    while len(rules) < max_rules:
        grow = [r for i, r in enumerate(left) if i % 3]
        prune = [r for i, r in enumerate(left) if i % 3 == 0]
        cuts = []
        for i, name in enumerate(FEATURES):
            bad = sorted(x[i] for x, is_bad in grow if is_bad)
            steps = {bad[len(bad) * k // cuts_per_feature] for k in range(cuts_per_feature)} if bad else ()
            cuts += [Threshold(name, up, v) for v in sorted(steps) for up in (True, False)]
        rule = _grow(grow, cuts, max_conditions)
        while len(rule) > 1 and _worth(rule[:-1], prune)[0] >= _worth(rule, prune)[0]:
            rule = rule[:-1]
        hit = [bad for x, bad in left if _covers(rule, x)]
        if not rule or sum(hit) < min_covered or sum(hit) < min_precision * len(hit):
            break
        rules.append(rule)
        left = [r for r in left if not _covers(rule, r[0])]
    return rules


def rejected_by(rules: list[Rule], stats: Column) -> Column:
    """The decision list as one conditional expression: true where a rule rejects."""
    verdict = None
    for rule in rules:
        condition = rule[0].column(stats)
        for threshold in rule[1:]:
            condition = condition & threshold.column(stats)
        verdict = F.when(condition, True) if verdict is None else verdict.when(condition, True)
    return F.lit(False) if verdict is None else verdict.otherwise(False)


def learn_from_labels(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", max_labelled: int = MAX_LABELLED
) -> list[Rule]:
    """Learn a decision list from labelled documents (``quality`` 0 is bad, 1 good).

    At most ``max_labelled`` labelled documents are used, those with the smallest hashes of
    their key. A document labelled both ways, or with a null label, is not used.
    """
    sample = (
        labels.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min("quality").alias("label"), F.max("quality").alias("_most"))
        .where(F.col("label") == F.col("_most"))
        .select(key, "label")
        .orderBy(F.xxhash64(key), key)
        .limit(max_labelled)
    )
    own = docs.select(F.col(key), F.col("text"))
    stats = with_statistics(own.join(F.broadcast(sample), key)).where(~base_failed(F.col("stats")))
    chosen = stats.select(
        F.xxhash64(key).alias("_order"),
        F.array(*[F.col("stats")[f].cast("double") for f in FEATURES]).alias("x"),
        (F.col("label") == 0).alias("bad"),
    ).collect()
    rows = sorted((r["_order"], tuple(r["x"]), r["bad"]) for r in chosen)
    return learn_rules([(x, bad) for _, x, bad in rows])


def judge_quality(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """All columns of ``docs`` with ``stats``, ``base_failed`` and ``kept``.

    Null and empty texts have no words and so fail. Every row is judged by itself; repeated
    rows get the same verdict. Columns that already have one of these names are replaced.
    """
    s = F.col("stats")
    judged = with_statistics(docs).withColumn("base_failed", base_failed(s))
    return judged.withColumn("kept", ~F.col("base_failed") & ~rejected_by(rules, s))


def document_quality(spark, sf_dir: str) -> DataFrame:
    """Statistics and verdict of every document, by rules learned from the labels."""
    from kassenbuch.llm.tables import table

    docs = table(spark, sf_dir, "documents")
    rules = learn_from_labels(docs, table(spark, sf_dir, "labels"))
    judged = judge_quality(docs.select("doc_id", "text"), rules)
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select(
        "doc_id", *[F.col("stats")[c].alias(c) for c in counts], "base_failed", "kept"
    )

"""Assign statement records to projects by alias substring rules.

A rule ``(project, alias)`` hits a record when the alias key (spaces removed, lower-cased)
is a literal substring of the record's counterparty key or of its memo key, tested
separately. A record's candidates are the distinct projects with a hit, sorted by code
point. Zero candidates drop a record from the ledger, one tags it, two or more make its
whole file fail.

Up to ``MAX_INLINE_RULES`` distinct keys are compiled into one generated expression that
every task evaluates on its own rows. Larger rule tables match records by an exact
equi-join on short substrings (``ngram_hits``). Streams are matched batch by batch the same way.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassenbuch.functions.binding import let
from kassenbuch.functions.keys import match_key

MAX_INLINE_RULES = 2000
GRAM = 4


def empty_candidates() -> Column:
    return F.array().cast("array<string>")


def rule_keys(rules: DataFrame) -> DataFrame:
    """Distinct ``(project, match_key)`` of a rule table; fails on a NULL or blank alias.

    Rules whose project is NULL are ignored. Rule order, repeats and rules that differ
    only in case or spaces do not change the result.
    """
    key = match_key(F.col("alias"))
    bad = F.col("alias").isNull() | (key == F.lit(""))
    checked = F.when(
        bad,
        F.raise_error(
            F.concat(
                F.lit("rule table has a NULL or blank alias for project "),
                F.coalesce(F.col("project"), F.lit("NULL")),
            )
        ),
    ).otherwise(key)
    return (
        rules.where(F.col("project").isNotNull())
        .select("project", checked.alias("match_key"))
        .distinct()
    )


@dataclass
class AliasRules:
    """Validated rule keys; ``inline`` holds them when their number is within the bound."""

    keys: DataFrame
    inline: tuple[tuple[str, str], ...] | None

    @classmethod
    def load(cls, rules: DataFrame, max_inline: int = MAX_INLINE_RULES) -> "AliasRules":
        """Validate the rule table and compile it when it has at most ``max_inline`` keys.

        Raises ``ValueError`` when any rule with a project has a NULL or blank alias. At
        most ``max_inline + 1`` key rows ever reach the driver.
        """
        blank = rules.where(
            F.col("project").isNotNull()
            & (F.col("alias").isNull() | (match_key(F.col("alias")) == F.lit("")))
        )
        if blank.limit(1).count() > 0:
            raise ValueError("rule table has a NULL or blank alias")
        keys = rule_keys(rules)
        rows = keys.limit(max_inline + 1).collect()
        if len(rows) > max_inline:
            return cls(keys, None)
        return cls(keys, tuple(sorted((r["project"], r["match_key"]) for r in rows)))

    def broadcast_if_bounded(self, df: DataFrame) -> DataFrame:
        """Broadcast a table derived from the rules (at most one row per rule key) when
        the rule table is proven small; otherwise leave the join strategy to the planner."""
        return F.broadcast(df) if self.inline is not None else df

    def by_project(self) -> list[tuple[str, list[str]]]:
        grouped: dict[str, list[str]] = {}
        for project, key in self.inline or ():
            grouped.setdefault(project, []).append(key)
        return sorted((p, sorted(ks)) for p, ks in grouped.items())


def candidates_col(rules: AliasRules, cp_key: Column, memo_key: Column) -> Column:
    """ARRAY<STRING> of distinct candidate projects, sorted ascending."""
    if rules.inline is None:
        raise ValueError("rule table too large to inline; use ngram_hits")
    items = []
    for project, keys in rules.by_project():
        hit = reduce(or_, [cp_key.contains(k) | memo_key.contains(k) for k in keys])
        items.append(F.when(hit, F.lit(project)))
    if not items:
        return empty_candidates()
    return F.array_compact(F.array(*items))


def hits_col(rules: AliasRules, cp_key: Column, memo_key: Column) -> Column:
    """ARRAY<STRUCT<project, match_key, in_counterparty, in_memo>> of the rules that hit."""
    if rules.inline is None:
        raise ValueError("rule table too large to inline; use ngram_hits")
    items = []
    for project, key in rules.inline:
        in_cp = cp_key.contains(key)
        in_memo = memo_key.contains(key)
        items.append(
            F.when(
                in_cp | in_memo,
                F.struct(
                    F.lit(project).alias("project"),
                    F.lit(key).alias("match_key"),
                    in_cp.alias("in_counterparty"),
                    in_memo.alias("in_memo"),
                ),
            )
        )
    if not items:
        return F.array().cast(
            "array<struct<project:string,match_key:string,"
            "in_counterparty:boolean,in_memo:boolean>>"
        )
    return F.array_compact(F.array(*items))


def grams_at(text: Column, size: int = GRAM) -> Column:
    """All substrings of ``size`` characters in order, repeats included, in one pass over the text."""
    return F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{size}}}))."), F.lit(1))


def ngram_hits(
    records: DataFrame,
    keys: DataFrame,
    key_cols=("file_id", "line_no"),
    scope: tuple[str, ...] = (),
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Exact hits for rule tables of any size, by an equi-join on short substrings.

    A key of length L hits a text only if the text contains the key's first min(L, GRAM)
    characters, so the text's substrings of the lengths that occur among these probes are
    joined with them, and the candidate pairs are then checked with ``contains``. ``keys``
    holds ``project, match_key``. A rule meets only records that equal it in the ``scope``
    columns, which both sides carry. Returns ``key_cols + (project, match_key,
    in_counterparty, in_memo)`` and the record's ``keep`` columns.
    """
    row = list(key_cols)
    texts = records.select(*row, *scope, *keep, "counterparty_key", "memo_key")
    probe = F.substring("match_key", 1, GRAM)
    sizes = [r[0] for r in keys.select(F.length(probe)).distinct().collect()]
    both = [grams_at(F.col(c), size) for c in ("counterparty_key", "memo_key") for size in sorted(sizes)]
    grams = F.array_distinct(F.concat(*both)) if both else F.array().cast("array<string>")
    probes = texts.select(*row, *scope, F.explode(grams).alias("gram"))
    rule_probes = keys.select(*scope, "project", "match_key", probe.alias("gram"))
    pairs = probes.join(rule_probes, [*scope, "gram"]).select(*row, "project", "match_key").distinct()
    # Texts grow with the data and unpack to many times their size on disk: never broadcast them.
    return (
        pairs.join(texts.drop(*scope).hint("merge"), row)
        .select(
            *row,
            "project",
            "match_key",
            F.col("counterparty_key").contains(F.col("match_key")).alias("in_counterparty"),
            F.col("memo_key").contains(F.col("match_key")).alias("in_memo"),
            *keep,
        )
        .where(F.col("in_counterparty") | F.col("in_memo"))
    )


def with_match_keys(df: DataFrame, counterparty="counterparty", memo="memo") -> DataFrame:
    return df.withColumns(
        {"counterparty_key": match_key(F.col(counterparty)), "memo_key": match_key(F.col(memo))}
    )


def with_candidates(df: DataFrame, rules: AliasRules, key_cols=("file_id", "line_no")) -> DataFrame:
    """Add ``candidates`` to records that carry ``counterparty_key`` and ``memo_key``.

    ``key_cols`` must identify a record; it is only used on the join path for large rule
    tables.
    """
    if rules.inline is not None:
        # The keys are bound once: a filter on the candidates that Catalyst pushes below
        # the key projection would otherwise recompute each key for every rule.
        keys = F.struct(F.col("counterparty_key").alias("c"), F.col("memo_key").alias("m"))
        return df.withColumn(
            "candidates", let(keys, lambda k: candidates_col(rules, k["c"], k["m"]))
        )
    keys = list(key_cols)
    found = (
        ngram_hits(df, rules.keys, keys)
        .groupBy(*keys)
        .agg(F.array_sort(F.collect_set("project")).alias("candidates"))
    )
    return df.join(found, keys, "left").withColumn(
        "candidates", F.coalesce(F.col("candidates"), empty_candidates())
    )


def with_hits(df: DataFrame, rules: AliasRules, key_cols=("file_id", "line_no")) -> DataFrame:
    """Add ``hits``: the distinct ``(project, match_key)`` that hit a record, for any number of rules.

    The records carry ``counterparty_key`` and ``memo_key``; copies of a record get equal hits.
    """
    kind = "array<struct<project:string,match_key:string>>"
    if rules.inline is not None:
        keys = F.struct(F.col("counterparty_key").alias("c"), F.col("memo_key").alias("m"))
        named = lambda h: F.struct(h["project"].alias("project"), h["match_key"].alias("match_key"))
        return df.withColumn("hits", let(keys, lambda k: F.transform(hits_col(rules, k["c"], k["m"]), named)))
    keys = list(key_cols)
    found = ngram_hits(df, rules.keys, keys).groupBy(*keys).agg(
        F.collect_set(F.struct("project", "match_key")).alias("hits")
    )
    return df.join(found, keys, "left").withColumn("hits", F.coalesce("hits", F.array().cast(kind)))

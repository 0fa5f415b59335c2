"""Approximate summaries, audit samples, internal rates of return and counterparty
spelling clusters over the landed ledger and landed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kassenbuch.functions import match_key
from kassenbuch.operators.landed import landed_ledger_detail, ledger_view
from kassenbuch.operators import xirr
from kassenbuch.operators.matching import AliasRules
from kassenbuch.session import materialize
from kassenbuch.sources.landed import landed_records
from kassenbuch.sources.tables import read_statement_table, read_table


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = read_statement_table(spark, tables_dir, "statement_rows")
    rules = AliasRules.load(read_table(spark, tables_dir, "project_rules"))
    return ledger_view(landed_ledger_detail(rows, rules))


def approx_distinct_counterparties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, an estimate of its distinct counterparty keys (a HyperLogLog sketch
    of 4096 registers, exact for small counts)."""
    recs = landed_records(read_statement_table(spark, tables_dir, "statement_rows"))
    key = match_key("counterparty")
    return recs.groupBy("account_id").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.when(key != "", key), 12)), F.lit(0)).alias("counterparties")
    )


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per project, approximate quartiles and 90th percentile of ledger amounts.

    ``percentile_approx`` with accuracy 10000 keeps the rank error below 1/10000 of the
    project's amounts and always returns one of them; its sketches merge map-side.
    """
    ledger = _ledger(spark, tables_dir).where(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.25, 0.5, 0.75, 0.9], 10000)
    per = ledger.groupBy("project").agg(F.count("*").alias("amounts"), q.alias("_q"))
    return per.select(
        "project",
        "amounts",
        *[F.col("_q")[i].cast("decimal(9,2)").alias(n) for i, n in enumerate(["p25", "p50", "p75", "p90"])],
    )


def approx_top_counterparties(
    spark: SparkSession, tables_dir: str, share: float = 0.01
) -> DataFrame:
    """Counterparty keys held by at least ``share`` of all records with a key.

    Counts are exact (map-side combined per key); the threshold is a scalar subquery over
    the same counts, so only that one total passes through the driver.
    """
    recs = landed_records(read_statement_table(spark, tables_dir, "statement_rows"))
    keyed = recs.select(match_key("counterparty").alias("counterparty_key")).where(
        F.col("counterparty_key") != ""
    )
    counts = keyed.groupBy("counterparty_key").agg(F.count("*").alias("records"))
    total = counts.agg(F.sum("records")).scalar()
    return counts.where(F.col("records") >= F.lit(share) * total)


def ledger_sample_audit(
    spark: SparkSession, tables_dir: str, per_project: int = 20, seed: int = 42
) -> DataFrame:
    """A repeatable uniform sample of up to ``per_project`` ledger rows per project.

    Every row gets a seeded hash of its key as a random rank; the sample is the rows with
    the smallest ranks. Ranks are cut first within (project, hash bucket) and only then
    per project, so a project holding most rows is spread over many tasks.
    """
    ledger = _ledger(spark, tables_dir)
    ranked = ledger.withColumn("_r", F.xxhash64(F.lit(seed), "file_id", "line_no")).withColumn(
        "_b", F.pmod(F.col("_r"), F.lit(64))
    )
    order = [F.col("_r"), F.col("file_id"), F.col("line_no")]
    w1 = Window.partitionBy("project", "_b").orderBy(*order)
    stage1 = ranked.withColumn("_n", F.row_number().over(w1)).where(F.col("_n") <= per_project)
    w2 = Window.partitionBy("project").orderBy(*order)
    stage2 = stage1.withColumn("_n", F.row_number().over(w2)).where(F.col("_n") <= per_project)
    return stage2.select(
        "file_id", "line_no", "project", "account_id", "booking_date", "amount", "memo"
    )


def project_xirr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per project, the annualised internal rate of return of its dated cash flows.

    Flows are summed per (project, day) in Spark first, so each project's root search in
    ``applyInPandas`` sees at most one row per calendar day, however many payments it has.
    """
    ledger = _ledger(spark, tables_dir).where(
        F.col("booking_date").isNotNull() & F.col("amount").isNotNull()
    )
    daily = ledger.groupBy("project", "booking_date").agg(
        F.sum("amount").cast("double").alias("amount"), F.count("*").alias("rows")
    )
    first = Window.partitionBy("project")
    flows = daily.withColumn(
        "days", F.datediff("booking_date", F.min("booking_date").over(first))
    ).select("project", "days", "amount", "rows")
    return flows.groupBy("project").applyInPandas(
        xirr.solve_group, "project string, rate double, flows bigint"
    )


# --- counterparty spellings -------------------------------------------------------------

# Transliterations and legal-form words removed when comparing counterparty spellings.
_TRANSLIT_FROM = ["ä", "ö", "ü", "ß"]
_TRANSLIT_TO = ["ae", "oe", "ue", "ss"]
_LEGAL_FORMS = r"\b(gmbh|ag|eg|kg|ug|ohg|gbr|e\.?v|b\.?v|n\.?v|se|co|mbh|haftungsbeschraenkt)\b\.?"


def entity_key(c) -> F.Column:
    """A coarse key for counterparty spellings: lower case, umlauts transliterated, legal
    forms, punctuation and spaces removed."""
    k = F.lower(F.col(c) if isinstance(c, str) else c)
    for a, b in zip(_TRANSLIT_FROM, _TRANSLIT_TO):
        k = F.regexp_replace(k, a, b)
    k = F.regexp_replace(k, _LEGAL_FORMS, " ")
    k = F.regexp_replace(k, r"[^0-9a-z]+", "")
    return k


def counterparty_entity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of counterparty spellings that denote the same party, for rule writing.

    One row per cluster with at least two distinct spellings: ``entity_key``, the
    spellings (sorted), the number of records and of accounts. Spellings are reduced to
    distinct (spelling, key) pairs with their counts before grouping, so the collected
    lists grow with the number of spellings, not of records or accounts.
    """
    recs = landed_records(read_statement_table(spark, tables_dir, "statement_rows")).where(
        F.col("counterparty").isNotNull()
    )
    # One row per spelling and account, written because both groupings below start from it.
    used = recs.groupBy("counterparty", "account_id").agg(F.count("*").alias("records"))
    used = used.withColumn("entity_key", entity_key("counterparty")).where(F.col("entity_key") != "")
    used = materialize(used, "spellings")
    clusters = (
        used.groupBy("entity_key", "counterparty")
        .agg(F.sum("records").alias("records"))
        .groupBy("entity_key")
        .agg(F.array_sort(F.collect_list("counterparty")).alias("spellings"), F.sum("records").alias("records"))
        .where(F.size("spellings") >= 2)
    )
    holders = used.where("account_id is not null").select("entity_key", "account_id").distinct()
    accounts = holders.groupBy("entity_key").agg(F.count("*").alias("accounts"))
    return clusters.join(accounts, "entity_key", "left").select(
        "entity_key", "spellings", "records", F.coalesce("accounts", F.lit(0)).alias("accounts")
    )

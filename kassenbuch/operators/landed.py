"""Typing, matching and whole-file rejection of landed statement rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassenbuch.functions import match_key, money_text_valid, parse_dotted_date, parse_money
from kassenbuch.operators.matching import AliasRules, with_candidates
from kassenbuch.session import materialize
from kassenbuch.sources.landed import RECORD_KEY, landed_records


def typed_landed(rows: DataFrame, money_type: str = "decimal(9,2)") -> DataFrame:
    """Typed columns next to the landed text, one row per input row.

    Adds ``booking_day``/``value_day`` (DATE), ``balance_value``/``amount_value``
    (DECIMAL), ``balance_valid``/``amount_valid`` and the match keys; the landed text
    columns stay as they are.
    """
    return rows.withColumns(
        {
            "booking_day": parse_dotted_date("booking_date"),
            "value_day": parse_dotted_date("value_date"),
            "balance_value": parse_money("balance", money_type),
            "amount_value": parse_money("amount", money_type),
            "balance_valid": money_text_valid("balance"),
            "amount_valid": money_text_valid("amount"),
            "counterparty_key": match_key("counterparty"),
            "memo_key": match_key("memo"),
        }
    )


def matched_landed(rows: DataFrame, rules: AliasRules) -> DataFrame:
    """Typed landed rows with ``candidates``; copies of a record are kept."""
    return with_candidates(typed_landed(rows), rules, RECORD_KEY)


def landed_file_status(rows: DataFrame, rules: AliasRules) -> DataFrame:
    """Per landed file: ``file_id, account_id, bad_money, ambiguous, reason``.

    ``reason`` is ``bad_money`` when any balance or amount text is invalid, else
    ``ambiguous_match`` when any record has two or more candidates, else NULL. Copies do
    not change the outcome, so the raw rows are aggregated directly, with map-side
    partial aggregation.
    """
    m = matched_landed(rows, rules)
    agg = m.groupBy("file_id").agg(
        F.min("account_id").alias("account_id"),
        F.max(~(F.col("balance_valid") & F.col("amount_valid"))).alias("bad_money"),
        F.max(F.size("candidates") >= 2).alias("ambiguous"),
    )
    return agg.withColumn(
        "reason",
        F.when(F.col("bad_money"), F.lit("bad_money")).when(
            F.col("ambiguous"), F.lit("ambiguous_match")
        ),
    )


def landed_rejected_files(rows: DataFrame, rules: AliasRules) -> DataFrame:
    """Rejected landed files with their reason: ``file_id, account_id, reason``."""
    return (
        landed_file_status(rows, rules)
        .where(F.col("reason").isNotNull())
        .select("file_id", "account_id", "reason")
    )


def notable_rows(rows: DataFrame, rules: AliasRules, *more: str) -> DataFrame:
    """The landed rows that decide the ledger: those with a candidate or invalid money.

    Rows are typed and matched in one scan. Most of them match nothing and are dropped
    before any shuffle; the rest is reduced to the ledger's columns. Copies are kept. ``more``
    names further columns to keep.
    """
    m = matched_landed(rows, rules).select(
        *RECORD_KEY,
        "account_id",
        "booking_day",
        "amount_value",
        "memo",
        "counterparty_key",
        "candidates",
        (~(F.col("balance_valid") & F.col("amount_valid"))).alias("bad_money"),
        *more,
    )
    # Through a generator: a plain filter would be pushed below a repartition and match every row there too.
    decides = F.when(F.col("bad_money") | (F.size("candidates") > 0), F.array(F.lit(True)))
    return m.withColumn("_keep", F.explode(decides)).drop("_keep")


def notable_records(rows: DataFrame, rules: AliasRules, *more: str) -> DataFrame:
    """``notable_rows`` freed of copies and written, so rejections and ledger rows both come
    from the same small table."""
    return materialize(landed_records(notable_rows(rows, rules, *more)), "landed-notable")


def rejected_of_notable(notable: DataFrame) -> DataFrame:
    """Rejected files among ``notable_records``: ``file_id, account_id, reason``."""
    files = notable.groupBy("file_id").agg(
        F.min("account_id").alias("account_id"),
        F.max("bad_money").alias("bad_money"),
        F.max(F.size("candidates") >= 2).alias("ambiguous"),
    )
    return files.where("bad_money or ambiguous").select(
        "file_id",
        "account_id",
        F.when(F.col("bad_money"), "bad_money").otherwise("ambiguous_match").alias("reason"),
    )


def ledger_of_notable(notable: DataFrame, rejected: DataFrame) -> DataFrame:
    """Records with exactly one candidate, named ``project``, of files not in ``rejected``."""
    tagged = notable.where(F.size("candidates") == 1)
    kept = tagged.join(rejected.select("file_id"), "file_id", "left_anti")
    return kept.withColumn("project", F.element_at("candidates", 1))


def landed_ledger_detail(rows: DataFrame, rules: AliasRules) -> DataFrame:
    """Ledger rows of the accepted landed files with their typed columns and counterparty key."""
    notable = notable_records(rows, rules)
    return ledger_of_notable(notable, rejected_of_notable(notable))


LEDGER_COLUMNS = ["file_id", "line_no", "account_id", "booking_date", "amount", "memo", "project"]


def ledger_view(detail: DataFrame, *more: str) -> DataFrame:
    """The ledger columns of ``landed_ledger_detail`` output, and those that ``more`` names."""
    return detail.select(
        "file_id",
        "line_no",
        "account_id",
        F.col("booking_day").alias("booking_date"),
        F.col("amount_value").alias("amount"),
        F.lower("memo").alias("memo"),
        "project",
        *more,
    )

"""Invested, repaid and net money per group, with reconciliation and simple return."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassenbuch.functions.returns import simple_return_pct

TOTAL_TYPE = "decimal(19,2)"


def cash_flow_aggs(amount: str = "amount", total_type: str = TOTAL_TYPE) -> list[Column]:
    """Aggregates ``investment`` (sum of negative amounts, 0.00 if none), ``repayment``
    (sum of zero or positive amounts, 0.00 if none) and ``net`` (sum of all). NULL
    amounts are left out of every sum. Sums of DECIMAL(9,2) are exact in DECIMAL(19,2);
    ``total_type="decimal(9,2)"`` gives NULL totals beyond that range instead.
    """
    a = F.col(amount)
    return [
        F.coalesce(F.sum(F.when(a < 0, a)), F.lit(0)).try_cast(total_type).alias("investment"),
        F.coalesce(F.sum(F.when(a >= 0, a)), F.lit(0)).try_cast(total_type).alias("repayment"),
        F.sum(a).try_cast(total_type).alias("net"),
    ]


def with_returns(totals: DataFrame) -> DataFrame:
    """Add ``reconciled`` (net = investment + repayment) and ``result_pct``."""
    return totals.withColumns(
        {
            "reconciled": F.col("net") == F.col("investment") + F.col("repayment"),
            "result_pct": simple_return_pct(F.col("investment"), F.col("repayment")),
        }
    )


def returns_report(ledger: DataFrame, keys: list[str], total_type: str = TOTAL_TYPE) -> DataFrame:
    """Per ``keys``: investment, repayment, net, reconciled, result_pct.

    The grouping keys are few (projects, accounts), and partial aggregation happens before
    the shuffle, so a project holding most of the rows costs no more than any other.
    """
    totals = ledger.groupBy(*keys).agg(*cash_flow_aggs("amount", total_type))
    return with_returns(totals).select(
        *keys, "investment", "repayment", "net", "reconciled", "result_pct"
    )


def project_cashflows(ledger: DataFrame, total_type: str = TOTAL_TYPE) -> DataFrame:
    """Per project: investment, repayment and net of a ledger."""
    return ledger.groupBy("project").agg(*cash_flow_aggs("amount", total_type))


def with_reconciliation(totals: DataFrame) -> DataFrame:
    """Add ``reconciled``: net equals investment plus repayment (NULL when net is NULL)."""
    return totals.withColumn("reconciled", F.col("net") == F.col("investment") + F.col("repayment"))


def with_return_pct(totals: DataFrame) -> DataFrame:
    """Add ``result_pct``, the simple return as DECIMAL(5,2)."""
    return totals.withColumn("result_pct", simple_return_pct(F.col("investment"), F.col("repayment")))

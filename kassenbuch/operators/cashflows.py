"""Cash-flow analytics of a project ledger.

Every function takes a ledger with the columns ``file_id, line_no, account_id,
booking_date, amount, memo, project`` (the landed ledger, or a published ledger table)
and returns a small table. All are aggregations with map-side partial aggregation;
windows run only over aggregated rows (one per project and day, or per year and project),
so a project holding most ledger rows is no harder than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kassenbuch.functions import month_start
from kassenbuch.operators.report import TOTAL_TYPE, cash_flow_aggs, returns_report


def _invested(a):
    return F.coalesce(-F.sum(F.when(a < 0, a)), F.lit(0)).cast(TOTAL_TYPE)


def account_project_report_of(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per account and project: the return report, with the account holder (NULL when the
    account is missing)."""
    report = returns_report(ledger, ["account_id", "project"])
    return report.join(accounts.select("account_id", "holder"), "account_id", "left").select(
        "account_id", "holder", "project", "investment", "repayment", "net", "reconciled", "result_pct"
    )


def account_portfolio_totals_of(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per account: invested, repaid and net over all its projects, and the project count."""
    totals = ledger.groupBy("account_id").agg(
        *cash_flow_aggs("amount"), F.count_distinct("project").alias("projects")
    )
    return totals.join(
        accounts.select("account_id", "holder", "currency"), "account_id", "left"
    ).select("account_id", "holder", "currency", "investment", "repayment", "net", "projects")


def account_yearly_flows_of(ledger: DataFrame) -> DataFrame:
    """Per account and booking year: money invested (as a positive number) and received."""
    a = F.col("amount")
    return (
        ledger.where(F.col("booking_date").isNotNull())
        .groupBy("account_id", F.year("booking_date").alias("year"))
        .agg(
            _invested(a).alias("invested"),
            F.coalesce(F.sum(F.when(a >= 0, a)), F.lit(0)).cast(TOTAL_TYPE).alias("received"),
            F.count_distinct("project").alias("projects"),
            F.count("*").alias("records"),
        )
    )


def counterparty_project_map_of(ledger: DataFrame) -> DataFrame:
    """Per counterparty key and project: ledger rows, amount total and share of the key's
    rows. The ledger needs a ``counterparty_key`` column."""
    per = ledger.groupBy("counterparty_key", "project").agg(
        F.count("*").alias("records"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(TOTAL_TYPE).alias("amount_total"),
    )
    per_key = per.groupBy("counterparty_key").agg(F.sum("records").alias("_key_records"))
    return per.join(per_key, "counterparty_key").select(
        "counterparty_key",
        "project",
        "records",
        "amount_total",
        (F.col("records") / F.col("_key_records")).cast("double").alias("share"),
    )


def monthly_project_cashflows_of(ledger: DataFrame) -> DataFrame:
    """Per project and booking month (NULL for undated rows): totals and record count."""
    return ledger.groupBy("project", month_start("booking_date").alias("month")).agg(
        *cash_flow_aggs("amount"), F.count("*").alias("records")
    )


def daily_net_of(ledger: DataFrame) -> DataFrame:
    """Per project and day: ``day_net``, ``running_net`` and the day's smallest amount.

    Rows are first summed per (project, day); the running sum then windows over at most
    one row per calendar day of each project.
    """
    used = ledger.where(F.col("booking_date").isNotNull() & F.col("amount").isNotNull())
    daily = used.groupBy("project", "booking_date").agg(
        F.sum("amount").cast(TOTAL_TYPE).alias("day_net"),
        F.min("amount").alias("min_amount"),
    )
    w = Window.partitionBy("project").orderBy("booking_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.withColumn("running_net", F.sum("day_net").over(w).cast(TOTAL_TYPE))


def cumulative_project_net_of(ledger: DataFrame) -> DataFrame:
    """Per project and booking day: the day's net flow and the running net position."""
    return daily_net_of(ledger).select("project", "booking_date", "day_net", "running_net")


def project_payback_date_of(ledger: DataFrame) -> DataFrame:
    """Per project: first investment day, first day the running net is back at zero or
    more, and the days in between."""
    daily = daily_net_of(ledger)
    first = daily.groupBy("project").agg(
        F.min(F.when(F.col("min_amount") < 0, F.col("booking_date"))).alias("first_investment_date")
    )
    payback = (
        daily.join(first, "project")
        .groupBy("project", "first_investment_date")
        .agg(
            F.min(
                F.when(
                    (F.col("booking_date") >= F.col("first_investment_date"))
                    & (F.col("running_net") >= 0),
                    F.col("booking_date"),
                )
            ).alias("payback_date")
        )
    )
    return payback.select(
        "project",
        "first_investment_date",
        "payback_date",
        F.datediff("payback_date", "first_investment_date").alias("days_to_payback"),
    )


def project_activity_span_of(ledger: DataFrame) -> DataFrame:
    """Per project: first and last booking, records, accounts, files, investments, repayments."""
    a = F.col("amount")
    return ledger.groupBy("project").agg(
        F.min("booking_date").alias("first_booking"),
        F.max("booking_date").alias("last_booking"),
        F.count("*").alias("records"),
        F.count_distinct("account_id").alias("accounts"),
        F.count_distinct("file_id").alias("files"),
        F.count(F.when(a < 0, 1)).alias("investments"),
        F.count(F.when(a >= 0, 1)).alias("repayments"),
    )


def project_investor_counts_of(ledger: DataFrame) -> DataFrame:
    """Per project: investing and receiving accounts, total and largest single investment."""
    a = F.col("amount")
    return ledger.groupBy("project").agg(
        F.count_distinct(F.when(a < 0, F.col("account_id"))).alias("investors"),
        F.count_distinct(F.when(a >= 0, F.col("account_id"))).alias("receivers"),
        _invested(a).alias("invested"),
        (-F.min(F.when(a < 0, a))).cast("decimal(9,2)").alias("largest_investment"),
    )


def top_projects_by_year_of(ledger: DataFrame, k: int = 3) -> DataFrame:
    """Per booking year, the ``k`` projects that received the most invested money."""
    invested = ledger.where(F.col("booking_date").isNotNull() & (F.col("amount") < 0))
    per = invested.groupBy(F.year("booking_date").alias("year"), "project").agg(
        (-F.sum("amount")).cast(TOTAL_TYPE).alias("invested")
    )
    w = Window.partitionBy("year").orderBy(F.col("invested").desc(), F.col("project").asc())
    return (
        per.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("year", "rank", "project", "invested")
    )

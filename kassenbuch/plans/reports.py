"""Publish the landed ledger once and derive every ledger report from the published table.

Each report job in ``plans.landed`` rebuilds the ledger from the landed rows, which suits
one-off questions. A scheduled run instead judges and types the rows once, writes the
ledger, and computes all reports from that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kassenbuch.operators import cashflows as CF
from kassenbuch.operators.report import returns_report
from kassenbuch.plans.exports import publish_landed_ledger
from kassenbuch.sources.tables import read_table


def publish_landed_reports(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, DataFrame]:
    """Write the landed ledger, its rejected files and the ledger reports below ``out_dir``.

    Every table is replaced on a rerun. Returns the written tables by name.
    """
    out = out_dir.rstrip("/")
    ledger = publish_landed_ledger(spark, tables_dir, f"{out}/landed_ledger", f"{out}/landed_rejected")
    accounts = read_table(spark, tables_dir, "accounts")
    reports = {
        "landed_report": returns_report(ledger, ["project"]),
        "account_project_report": CF.account_project_report_of(ledger, accounts),
        "account_portfolio_totals": CF.account_portfolio_totals_of(ledger, accounts),
        "account_yearly_flows": CF.account_yearly_flows_of(ledger),
        "monthly_project_cashflows": CF.monthly_project_cashflows_of(ledger),
        "cumulative_project_net": CF.cumulative_project_net_of(ledger),
        "project_payback_date": CF.project_payback_date_of(ledger),
        "project_activity_span": CF.project_activity_span_of(ledger),
        "project_investor_counts": CF.project_investor_counts_of(ledger),
        "top_projects_by_year": CF.top_projects_by_year_of(ledger),
    }
    written = {"landed_ledger": ledger, "landed_rejected": spark.read.parquet(f"{out}/landed_rejected")}
    for name, df in reports.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
        written[name] = spark.read.parquet(f"{out}/{name}")
    return written

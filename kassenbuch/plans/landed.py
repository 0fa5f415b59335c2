"""Jobs over landed statement rows: typing, matching, the landed ledger and its audits.

Every job reads ``statement_rows`` (and ``project_rules`` where matching is needed) from a
tables folder. A repeated ``(file_id, line_no)`` is one record throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kassenbuch.format import RECORD_COLUMNS
from kassenbuch.functions import match_key, month_start, parse_money
from kassenbuch.operators.landed import (
    landed_file_status,
    landed_ledger_detail,
    landed_rejected_files,
    ledger_view,
    matched_landed,
    typed_landed,
)
from kassenbuch.operators import cashflows as CF
from kassenbuch.operators.labels import resolved_labels
from kassenbuch.operators.matching import AliasRules, hits_col, ngram_hits, rule_keys, with_match_keys
from kassenbuch.operators.report import TOTAL_TYPE, returns_report
from kassenbuch.operators.sequence import with_previous
from kassenbuch.sources.landed import RECORD_KEY, landed_records
from kassenbuch.sources.tables import read_statement_table, read_table


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_statement_table(spark, tables_dir, "statement_rows")


def _rules(spark: SparkSession, tables_dir: str) -> AliasRules:
    return AliasRules.load(read_table(spark, tables_dir, "project_rules"))


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed_records(_rows(spark, tables_dir))


# --- column normalisation -------------------------------------------------------------


def normalize_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booking and value date texts of every landed record as DATEs (NULL when invalid)."""
    t = typed_landed(_rows(spark, tables_dir)).select(
        "file_id",
        "line_no",
        F.col("booking_day").alias("booking_date"),
        F.col("value_day").alias("value_date"),
    )
    return landed_records(t)


def normalize_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balance and amount texts as DECIMAL(9,2) with a validity flag each."""
    t = typed_landed(_rows(spark, tables_dir)).select(
        "file_id",
        "line_no",
        F.col("balance_value").alias("balance"),
        "balance_valid",
        F.col("amount_value").alias("amount"),
        "amount_valid",
    )
    return landed_records(t)


def money_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amounts of every landed record read at full precision and narrowed to DECIMAL(9,2).

    ``amount_exact`` keeps up to 38 digits (6 decimals); ``amount`` is the ledger's money
    type, rounded half away from zero and NULL beyond +-9,999,999.99; ``narrowed`` marks
    records whose valid amount does not fit the money type.
    """
    # Texts are read before copies are dropped: numbers are grouped by hashing, texts by sorting all rows.
    amounts = _rows(spark, tables_dir).select(
        *RECORD_KEY, parse_money("amount", "decimal(38,6)").alias("amount_exact"), parse_money("amount").alias("amount")
    )
    narrowed = F.col("amount_exact").isNotNull() & F.col("amount").isNull()
    return landed_records(amounts).withColumn("narrowed", narrowed)


def lowercase_memo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The memo of every landed record as exported: lower-cased, spaces kept."""
    return _records(spark, tables_dir).select("file_id", "line_no", F.lower("memo").alias("memo"))


def match_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counterparty and memo comparison keys of every landed record."""
    return _records(spark, tables_dir).select(
        "file_id",
        "line_no",
        match_key("counterparty").alias("counterparty_key"),
        match_key("memo").alias("memo_key"),
    )


def rule_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated rules: one row per distinct ``(project, match_key)``."""
    return rule_keys(read_table(spark, tables_dir, "project_rules"))


# --- matching ---------------------------------------------------------------------------


def alias_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (record, project, key) where the rule key occurs in the counterparty or memo key."""
    rules = _rules(spark, tables_dir)
    recs = with_match_keys(_records(spark, tables_dir))
    if rules.inline is None:
        return ngram_hits(recs, rules.keys, RECORD_KEY)
    hits = recs.select(
        "file_id",
        "line_no",
        F.explode(hits_col(rules, F.col("counterparty_key"), F.col("memo_key"))).alias("h"),
    )
    return hits.select("file_id", "line_no", "h.*")


def candidate_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted distinct candidate projects of every landed record (empty when none)."""
    m = matched_landed(_records(spark, tables_dir), _rules(spark, tables_dir))
    return m.select("file_id", "line_no", "candidates")


def matched_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records pointing to at least one project, each once, with the number of projects."""
    m = matched_landed(_records(spark, tables_dir), _rules(spark, tables_dir))
    return m.where(F.size("candidates") >= 1).select(
        "file_id",
        "line_no",
        "account_id",
        "counterparty",
        "memo",
        F.size("candidates").alias("candidate_count"),
    )


def ambiguous_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records pointing to two or more projects; each makes its whole file fail."""
    m = matched_landed(_records(spark, tables_dir), _rules(spark, tables_dir))
    return m.where(F.size("candidates") >= 2).select(
        "file_id",
        "line_no",
        "account_id",
        "counterparty",
        "memo",
        "counterparty_key",
        "memo_key",
        "candidates",
    )


def unmatched_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records no rule matches, which the ledger drops; for rule review."""
    m = matched_landed(_records(spark, tables_dir), _rules(spark, tables_dir))
    return m.where(F.size("candidates") == 0).select(
        "file_id",
        "line_no",
        "account_id",
        F.col("booking_day").alias("booking_date"),
        "counterparty",
        "memo",
        F.col("amount_value").alias("amount"),
    )


def alias_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rule: records its key hits and how many of those are ambiguous."""
    rules_df = read_table(spark, tables_dir, "project_rules")
    rules = AliasRules.load(rules_df)
    recs = with_match_keys(_records(spark, tables_dir))
    if rules.inline is not None:
        hits = recs.select(
            "file_id",
            "line_no",
            F.explode(hits_col(rules, F.col("counterparty_key"), F.col("memo_key"))).alias("h"),
        ).select("file_id", "line_no", "h.project", "h.match_key")
    else:
        hits = ngram_hits(recs, rules.keys, RECORD_KEY).select(*RECORD_KEY, "project", "match_key")
    projects = hits.groupBy(*RECORD_KEY).agg(F.count_distinct("project").alias("n_projects"))
    counts = (
        hits.join(projects, RECORD_KEY)
        .groupBy("project", "match_key")
        .agg(
            F.count("*").alias("hits"),
            F.count(F.when(F.col("n_projects") >= 2, 1)).alias("ambiguous_hits"),
        )
    )
    keyed = rules_df.where(F.col("project").isNotNull()).select(
        "rule_id", "project", "alias", match_key("alias").alias("match_key")
    )
    return keyed.join(rules.broadcast_if_bounded(counts), ["project", "match_key"], "left").select(
        "rule_id",
        "project",
        "alias",
        "match_key",
        F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"),
        F.coalesce("ambiguous_hits", F.lit(0)).cast("bigint").alias("ambiguous_hits"),
    )


def alias_overlap_lint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules whose key also occurs in another project's key or name key.

    Works on the rule table only (a few hundred rows at most); the pairing of rules with
    projects is a broadcast nested-loop join on the small rule table.
    """
    rules_df = read_table(spark, tables_dir, "project_rules").where(F.col("project").isNotNull())
    rules = AliasRules.load(rules_df)  # validates the aliases and bounds the table size
    keyed = rules_df.select("rule_id", "project", match_key("alias").alias("match_key"))
    bad = F.col("match_key") == ""
    keyed = keyed.withColumn(
        "match_key",
        F.when(bad, F.raise_error(F.lit("rule table has a NULL or blank alias"))).otherwise(
            F.col("match_key")
        ),
    )
    others = rules.broadcast_if_bounded(
        rules_df.select(
            F.col("project").alias("other_project"),
            match_key("alias").alias("other_key"),
            match_key("project").alias("other_name_key"),
        ).distinct()
    )
    cond = (F.col("other_project") != F.col("project")) & (
        F.col("other_key").contains(F.col("match_key"))
        | F.col("other_name_key").contains(F.col("match_key"))
    )
    pairs = keyed.join(others, cond)
    in_alias = pairs.where(F.col("other_key").contains(F.col("match_key"))).select(
        "rule_id", "project", "match_key", "other_project", F.lit("alias_in_alias").alias("kind")
    )
    in_name = pairs.where(F.col("other_name_key").contains(F.col("match_key"))).select(
        "rule_id", "project", "match_key", "other_project", F.lit("alias_in_name").alias("kind")
    )
    return in_alias.unionByName(in_name).distinct()


# --- landed ledger ----------------------------------------------------------------------


def landed_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The project ledger of landed rows: typed, matched, rejected files left out."""
    return ledger_view(landed_ledger_detail(_rows(spark, tables_dir), _rules(spark, tables_dir)))


def landed_rejected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files the ledger rejects, with the reason (``bad_money``, ``ambiguous_match``)."""
    return landed_rejected_files(_rows(spark, tables_dir), _rules(spark, tables_dir))


def landed_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per project: invested, repaid, net, reconciliation and simple return."""
    return returns_report(landed_ledger(spark, tables_dir), ["project"])


def account_project_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account and project: the return report, with the account holder."""
    accounts = read_table(spark, tables_dir, "accounts")
    return CF.account_project_report_of(landed_ledger(spark, tables_dir), accounts)


def account_portfolio_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: invested, repaid and net over all its projects, and the project count."""
    accounts = read_table(spark, tables_dir, "accounts")
    return CF.account_portfolio_totals_of(landed_ledger(spark, tables_dir), accounts)


def account_yearly_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account and booking year: money invested in and received from projects."""
    return CF.account_yearly_flows_of(landed_ledger(spark, tables_dir))


def counterparty_project_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which counterparty keys pay or receive money for which project, with shares."""
    detail = landed_ledger_detail(_rows(spark, tables_dir), _rules(spark, tables_dir))
    return CF.counterparty_project_map_of(
        detail.select("counterparty_key", "project", F.col("amount_value").alias("amount"))
    )


def monthly_project_cashflows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per project and booking month: invested, repaid, net and record count."""
    return CF.monthly_project_cashflows_of(landed_ledger(spark, tables_dir))


def cumulative_project_net(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per project and booking day: the day's net flow and the running net position."""
    return CF.cumulative_project_net_of(landed_ledger(spark, tables_dir))


def project_payback_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per project: first investment day and first day the running net is back at zero or more."""
    return CF.project_payback_date_of(landed_ledger(spark, tables_dir))


def project_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per project: first and last booking, records, accounts, files, investments, repayments."""
    return CF.project_activity_span_of(landed_ledger(spark, tables_dir))


def project_investor_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per project: investing and receiving accounts, total and largest single investment."""
    return CF.project_investor_counts_of(landed_ledger(spark, tables_dir))


def top_projects_by_year(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Per booking year, the ``k`` projects that received the most invested money."""
    return CF.top_projects_by_year_of(landed_ledger(spark, tables_dir), k)


def top_unmatched_counterparties(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` counterparty keys most frequent among records no rule matches."""
    m = matched_landed(_records(spark, tables_dir), _rules(spark, tables_dir))
    per = (
        m.where((F.size("candidates") == 0) & (F.col("counterparty_key") != ""))
        .groupBy("counterparty_key")
        .agg(
            F.count("*").alias("records"),
            F.sum("amount_value").cast(TOTAL_TYPE).alias("total_amount"),
        )
    )
    top = per.orderBy(F.col("records").desc(), F.col("counterparty_key").asc()).limit(k)
    w = Window.orderBy(F.col("records").desc(), F.col("counterparty_key").asc())
    return top.select(
        F.row_number().over(w).alias("rank"), "counterparty_key", "records", "total_amount"
    )


def rule_precision_vs_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per project: how well the alias rules agree with hand-assigned labels."""
    rules_df = read_table(spark, tables_dir, "project_rules")
    rules = AliasRules.load(rules_df)
    projects = rules_df.where(F.col("project").isNotNull()).select("project").distinct()
    labels = resolved_labels(
        read_table(spark, tables_dir, "project_labels"), rules.broadcast_if_bounded(projects)
    )
    m = matched_landed(_records(spark, tables_dir), rules).select(
        *RECORD_KEY,
        F.when(F.size("candidates") == 1, F.element_at("candidates", 1)).alias("tagged_project"),
    )
    lab = labels.join(m, RECORD_KEY)  # labels of records missing from the rows are ignored
    labeled = lab.where(F.col("label_project").isNotNull()).groupBy(
        F.col("label_project").alias("project")
    ).agg(F.count("*").alias("labeled"))
    tagged = lab.where(F.col("tagged_project").isNotNull()).groupBy(
        F.col("tagged_project").alias("project")
    ).agg(
        F.count("*").alias("tagged"),
        F.count(F.when(F.col("label_project") == F.col("tagged_project"), 1)).alias("agreed"),
    )
    out = projects.join(labeled, "project", "left").join(tagged, "project", "left")
    out = out.select(
        "project",
        F.coalesce("labeled", F.lit(0)).cast("bigint").alias("labeled"),
        F.coalesce("tagged", F.lit(0)).cast("bigint").alias("tagged"),
        F.coalesce("agreed", F.lit(0)).cast("bigint").alias("agreed"),
    )
    return out.withColumns(
        {
            "precision": F.when(F.col("tagged") > 0, F.col("agreed") / F.col("tagged")),
            "recall": F.when(F.col("labeled") > 0, F.col("agreed") / F.col("labeled")),
        }
    )


# --- landing audits ---------------------------------------------------------------------


def redelivered_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record keys delivered more than once, how often, and whether all copies are equal."""
    rows = _rows(spark, tables_dir)
    # Only keys and a hash of each row are shuffled, and copies collapse before that. A hash
    # skips nulls, so it also takes in which columns are null.
    row_hash = F.xxhash64(*rows.columns, *[F.col(c).isNull() for c in rows.columns])
    copies = rows.select(*RECORD_KEY, "account_id", row_hash.alias("_hash"))
    return (
        copies.groupBy(*RECORD_KEY)
        .agg(
            F.count("*").alias("deliveries"),
            (F.min("_hash") == F.max("_hash")).alias("identical"),
            F.min("account_id").alias("account_id"),
        )
        .where(F.col("deliveries") >= 2)
        .select(*RECORD_KEY, "account_id", "deliveries", "identical")
    )


def out_of_order_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records booked earlier than the nearest earlier dated record of the same file."""
    t = typed_landed(_records(spark, tables_dir)).where(F.col("booking_day").isNotNull())
    t = t.select("file_id", "line_no", "account_id", F.col("booking_day"))
    prev = with_previous(t, "file_id", "line_no", ["booking_day"])
    return prev.where(F.col("booking_day") < F.col("prev_booking_day")).select(
        "file_id",
        "line_no",
        "account_id",
        F.col("booking_day").alias("booking_date"),
        F.col("prev_booking_day").alias("previous_booking"),
        F.datediff("prev_booking_day", "booking_day").alias("days_back"),
    )


def balance_continuity_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose balance is not the previous record's balance plus their amount."""
    t = typed_landed(_records(spark, tables_dir)).select(
        "file_id", "line_no", "account_id", "balance_value", "amount_value"
    )
    prev = with_previous(t, "file_id", "line_no", ["balance_value"])
    expected = (F.col("prev_balance_value") + F.col("amount_value")).cast(TOTAL_TYPE)
    out = prev.where(
        F.col("prev_balance_value").isNotNull()
        & F.col("balance_value").isNotNull()
        & F.col("amount_value").isNotNull()
    ).withColumn("expected_balance", expected)
    return out.where(F.col("balance_value") != F.col("expected_balance")).select(
        "file_id",
        "line_no",
        "account_id",
        F.col("balance_value").alias("balance"),
        "expected_balance",
        (F.col("balance_value") - F.col("expected_balance")).cast(TOTAL_TYPE).alias("difference"),
    )


def file_ingest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per landed file: size, booking period, balances and ledger status.

    Copies are counted per record first; a file's records are then plain sums, without
    distinct counts, and a very large file is spread by its lines.
    """
    m = matched_landed(_rows(spark, tables_dir), _rules(spark, tables_dir))
    m = m.select(
        *RECORD_KEY,
        "account_id",
        "landed_at",
        "booking_day",
        F.struct("balance_value", "amount_value").alias("_money"),
        (~(F.col("balance_valid") & F.col("amount_valid"))).alias("_bad"),
        F.size("candidates").alias("_hits"),
    )
    records = m.groupBy(*RECORD_KEY).agg(
        F.count("*").alias("_copies"),
        F.min("account_id").alias("account_id"),
        F.min("landed_at").alias("landed_at"),
        F.min("booking_day").alias("_from"),
        F.max("booking_day").alias("_to"),
        F.min("_money").alias("_money"),
        F.max("_bad").alias("_bad"),
        F.max("_hits").alias("_hits"),
    )
    summary = records.groupBy("file_id").agg(
        F.min("account_id").alias("account_id"),
        F.min("landed_at").alias("landed_at"),
        F.count("line_no").alias("records"),
        F.sum("_copies").alias("delivered_rows"),
        F.min("_from").alias("first_booking"),
        F.max("_to").alias("last_booking"),
        F.min_by("_money", "line_no").alias("_first"),
        F.max_by("_money.balance_value", "line_no").alias("closing_balance"),
        F.max("_bad").alias("_bad"),
        F.max(F.col("_hits") >= 2).alias("_amb"),
        F.count(F.when(F.col("_hits") == 1, F.col("line_no"))).alias("tagged"),
    )
    return summary.select(
        "file_id",
        "account_id",
        "landed_at",
        "records",
        "delivered_rows",
        "first_booking",
        "last_booking",
        (F.col("_first.balance_value") - F.col("_first.amount_value"))
        .cast(TOTAL_TYPE)
        .alias("opening_balance"),
        "closing_balance",
        F.when(F.col("_bad"), "bad_money")
        .when(F.col("_amb"), "ambiguous_match")
        .otherwise("accepted")
        .alias("status"),
        "tagged",
    )


def overlapping_export_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions of an account after removing repeats from overlapping exports.

    Each identity (account and the nine landed texts) is kept as many times as it occurs
    in the one file of the account that holds it most often.
    """
    recs = _records(spark, tables_dir)
    ident = ["account_id", *RECORD_COLUMNS]
    per_file = recs.groupBy(*ident, "file_id").agg(F.count("*").alias("n"))
    return per_file.groupBy(*ident).agg(
        F.max("n").alias("copies"), F.count("*").alias("files")
    )


def statement_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, the runs of days between its first and last statement no file covers.

    File spans are reduced to one interval per (account, start day) before the ordered
    scan, so the window per account holds at most one row per calendar day.
    """
    t = typed_landed(_rows(spark, tables_dir)).where(F.col("booking_day").isNotNull())
    spans = t.groupBy("file_id").agg(
        F.min("account_id").alias("account_id"),
        F.min("booking_day").alias("start"),
        F.max("booking_day").alias("end"),
    )
    starts = spans.groupBy("account_id", "start").agg(F.max("end").alias("end"))
    w = Window.partitionBy("account_id").orderBy("start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    reach = starts.withColumn("_covered_to", F.max("end").over(w))
    gaps = reach.where(F.col("_covered_to").isNotNull() & (F.col("start") > F.date_add("_covered_to", 1)))
    return gaps.select(
        "account_id",
        F.date_add("_covered_to", 1).alias("gap_start"),
        F.date_sub("start", 1).alias("gap_end"),
        F.datediff(F.date_sub("start", 1), F.date_add("_covered_to", 1)).__add__(1).alias("gap_days"),
    )


def currency_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and files per (balance currency, amount currency) text pair."""
    return (
        _records(spark, tables_dir)
        .groupBy("balance_currency", "amount_currency")
        .agg(F.count("*").alias("records"), F.count_distinct("file_id").alias("files"))
    )


def value_date_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per posting text and number of days from booking to value date."""
    t = typed_landed(_records(spark, tables_dir)).where(
        F.col("booking_day").isNotNull() & F.col("value_day").isNotNull()
    )
    return t.groupBy(
        "posting_text", F.datediff("value_day", "booking_day").alias("lag_days")
    ).agg(F.count("*").alias("records"))


def upload_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: days from its last booking to its arrival."""
    t = typed_landed(_rows(spark, tables_dir))
    per = t.groupBy("file_id").agg(
        F.min("account_id").alias("account_id"),
        F.min("landed_at").alias("landed_at"),
        F.max("booking_day").alias("last_booking"),
    )
    return per.withColumn(
        "lag_days", F.datediff(F.to_date("landed_at"), F.col("last_booking"))
    ).select("file_id", "account_id", "landed_at", "last_booking", "lag_days")


def identical_record_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Within each file, groups of records on different lines with all nine texts equal."""
    recs = _records(spark, tables_dir)
    groups = recs.groupBy("file_id", *RECORD_COLUMNS).agg(
        F.array_sort(F.collect_list("line_no")).alias("line_nos"), F.count("*").alias("copies")
    )
    return groups.where(F.col("copies") >= 2).select(
        "file_id", F.element_at("line_nos", 1).alias("first_line_no"), "line_nos", "copies"
    )


def account_closed_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records booked after their account closed, or on accounts missing from the table."""
    t = typed_landed(_records(spark, tables_dir)).select(
        "file_id", "line_no", "account_id", F.col("booking_day").alias("booking_date")
    )
    accounts = read_table(spark, tables_dir, "accounts").select(
        "account_id", "closed_on", F.lit(True).alias("_known")
    )
    j = t.join(accounts, "account_id", "left")
    issue = F.when(F.col("_known").isNull(), F.lit("unknown_account")).when(
        F.col("closed_on").isNotNull() & (F.col("booking_date") > F.col("closed_on")),
        F.lit("after_closing"),
    )
    return (
        j.withColumn("issue", issue)
        .where(F.col("issue").isNotNull())
        .select("file_id", "line_no", "account_id", "booking_date", "closed_on", "issue")
    )


def account_monthly_closing_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account and month: the balance after the month's last booking."""
    t = typed_landed(_records(spark, tables_dir)).where(
        F.col("booking_day").isNotNull() & F.col("balance_value").isNotNull()
    )
    order = F.struct("booking_day", "landed_at", "file_id", "line_no")
    return t.groupBy("account_id", month_start("booking_day").alias("month")).agg(
        F.max_by("balance_value", order).alias("closing_balance"), F.count("*").alias("records")
    )


def file_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: money and ambiguity flags and the rejection reason (NULL if kept)."""
    return landed_file_status(_rows(spark, tables_dir), _rules(spark, tables_dir))


def rejected_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed files that the landed ledger leaves out, with the reason."""
    return landed_rejected_files(_rows(spark, tables_dir), _rules(spark, tables_dir))

"""Reference SQL (DuckDB dialect) for the landed-row jobs, used by the tests.

Each statement runs over the tables registered as views under their own names and
states, independently of the Spark code, what the job of the same name returns. They
share the record, typing and matching steps below.
"""

# One row per landed record, typed columns next to the text.
LANDED_TYPED_CTE = r"""
rec AS (
  SELECT * FROM statement_rows
  QUALIFY row_number() OVER (PARTITION BY file_id, line_no ORDER BY landed_at) = 1
),
typed AS (
  SELECT *,
    CASE WHEN regexp_matches(booking_date, '^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$')
         THEN CAST(try_strptime(booking_date, '%d.%m.%Y') AS DATE) END AS bday,
    CASE WHEN regexp_matches(value_date, '^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$')
         THEN CAST(try_strptime(value_date, '%d.%m.%Y') AS DATE) END AS vday,
    coalesce(regexp_matches(balance, '^-?\.*,?[0-9]'), false) AS bal_ok,
    coalesce(regexp_matches(amount, '^-?\.*,?[0-9]'), false) AS amt_ok,
    CASE WHEN regexp_matches(balance, '^-?\.*,?[0-9]') THEN TRY_CAST(replace(replace(
      regexp_extract(balance, '^-?[0-9.]*(,[0-9]*)?(E-?[0-9]+)?', 0), '.', ''), ',', '.')
      AS DECIMAL(9,2)) END AS bal,
    CASE WHEN regexp_matches(amount, '^-?\.*,?[0-9]') THEN TRY_CAST(replace(replace(
      regexp_extract(amount, '^-?[0-9.]*(,[0-9]*)?(E-?[0-9]+)?', 0), '.', ''), ',', '.')
      AS DECIMAL(9,2)) END AS amt,
    lower(replace(coalesce(counterparty, ''), ' ', '')) AS ck,
    lower(replace(coalesce(memo, ''), ' ', '')) AS mk
  FROM rec
)"""

RULES_CTE = r"""
rules AS (
  SELECT DISTINCT project, lower(replace(alias, ' ', '')) AS k
  FROM project_rules WHERE project IS NOT NULL
)"""

CANDIDATES_CTE = r"""
hits AS (
  SELECT t.file_id, t.line_no, r.project, r.k AS match_key,
         contains(t.ck, r.k) AS in_counterparty, contains(t.mk, r.k) AS in_memo
  FROM typed t JOIN rules r ON contains(t.ck, r.k) OR contains(t.mk, r.k)
),
cand AS (
  SELECT t.file_id, t.line_no,
         coalesce(list_sort(list(DISTINCT h.project) FILTER (WHERE h.project IS NOT NULL)), []) AS c
  FROM typed t LEFT JOIN hits h USING (file_id, line_no)
  GROUP BY t.file_id, t.line_no
),
tc AS (SELECT t.*, cand.c FROM typed t JOIN cand USING (file_id, line_no))"""

LEDGER_CTE = r"""
rejected AS (
  SELECT file_id FROM tc GROUP BY file_id
  HAVING bool_or(NOT (bal_ok AND amt_ok)) OR bool_or(len(c) >= 2)
),
ledger AS (
  SELECT file_id, line_no, account_id, bday AS booking_date, amt AS amount,
         lower(memo) AS memo, c[1] AS project, ck
  FROM tc WHERE len(c) = 1 AND file_id NOT IN (SELECT file_id FROM rejected)
)"""

_BASE = "WITH " + LANDED_TYPED_CTE + ","
_MATCHED = _BASE + RULES_CTE + "," + CANDIDATES_CTE
_LEDGER = _MATCHED + "," + LEDGER_CTE

# Totals of a ledger grouping: negative amounts are investment, the rest repayment.
_TOTALS = r"""
  coalesce(sum(amount) FILTER (WHERE amount < 0), 0)::DECIMAL(19,2) AS investment,
  coalesce(sum(amount) FILTER (WHERE amount >= 0), 0)::DECIMAL(19,2) AS repayment,
  sum(amount)::DECIMAL(19,2) AS net"""

# Simple return rounded half away from zero on whole cents (integer arithmetic).
_RETURN_PCT = r"""
  CASE WHEN investment < 0 AND
            abs((repayment + investment) * 100)::HUGEINT * 10000 * 2 < (-investment * 100)::HUGEINT * 199999
       THEN (sign(repayment + investment) * ((abs((repayment + investment) * 100)::HUGEINT * 10000 * 2
              + (-investment * 100)::HUGEINT) // (2 * (-investment * 100)::HUGEINT)))::DECIMAL(7,0) / 100
  END::DECIMAL(5,2) AS result_pct"""

NORMALIZE_DATES_SQL = _BASE + r"""
x AS (SELECT 1) SELECT file_id, line_no, bday AS booking_date, vday AS value_date FROM typed"""

NORMALIZE_AMOUNTS_SQL = _BASE + r"""
x AS (SELECT 1) SELECT file_id, line_no, bal AS balance, bal_ok AS balance_valid,
                       amt AS amount, amt_ok AS amount_valid FROM typed"""

MONEY_PRECISION_SQL = _BASE + r"""
m AS (SELECT file_id, line_no,
        CASE WHEN amt_ok THEN TRY_CAST(replace(replace(regexp_extract(amount,
          '^-?[0-9.]*(,[0-9]*)?(E-?[0-9]+)?', 0), '.', ''), ',', '.') AS DECIMAL(38,6)) END AS amount_exact,
        amt AS amount FROM typed)
SELECT file_id, line_no, amount_exact, amount,
       amount_exact IS NOT NULL AND amount IS NULL AS narrowed FROM m"""

LOWERCASE_MEMO_SQL = _BASE + r"""
x AS (SELECT 1) SELECT file_id, line_no, lower(memo) AS memo FROM typed"""

MATCH_KEYS_SQL = _BASE + r"""
x AS (SELECT 1) SELECT file_id, line_no, ck AS counterparty_key, mk AS memo_key FROM typed"""

RULE_TABLE_SQL = "WITH " + RULES_CTE + " SELECT project, k AS match_key FROM rules"

ALIAS_HITS_SQL = _MATCHED + r"""
SELECT file_id, line_no, project, match_key, in_counterparty, in_memo FROM hits"""

CANDIDATE_PROJECTS_SQL = _MATCHED + r"""
SELECT file_id, line_no, c AS candidates FROM cand"""

MATCHED_TRANSACTIONS_SQL = _MATCHED + r"""
SELECT file_id, line_no, account_id, counterparty, memo, len(c)::INT AS candidate_count
FROM tc WHERE len(c) >= 1"""

AMBIGUOUS_MATCHES_SQL = _MATCHED + r"""
SELECT file_id, line_no, account_id, counterparty, memo, ck AS counterparty_key,
       mk AS memo_key, c AS candidates
FROM tc WHERE len(c) >= 2"""

UNMATCHED_TRANSACTIONS_SQL = _MATCHED + r"""
SELECT file_id, line_no, account_id, bday AS booking_date, counterparty, memo, amt AS amount
FROM tc WHERE len(c) = 0"""

LANDED_LEDGER_SQL = _LEDGER + r"""
SELECT file_id, line_no, account_id, booking_date, amount, memo, project FROM ledger"""

LANDED_REPORT_SQL = _LEDGER + r""",
totals AS (SELECT project, """ + _TOTALS + r""" FROM ledger GROUP BY project)
SELECT project, investment, repayment, net, net = investment + repayment AS reconciled,
""" + _RETURN_PCT + " FROM totals"

ACCOUNT_PROJECT_REPORT_SQL = _LEDGER + r""",
totals AS (SELECT account_id, project, """ + _TOTALS + r""" FROM ledger GROUP BY account_id, project)
SELECT t.account_id, a.holder, project, investment, repayment, net,
       net = investment + repayment AS reconciled, """ + _RETURN_PCT + r"""
FROM totals t LEFT JOIN accounts a ON a.account_id = t.account_id"""

ACCOUNT_PORTFOLIO_TOTALS_SQL = _LEDGER + r""",
totals AS (SELECT account_id, """ + _TOTALS + r""", count(DISTINCT project) AS projects
           FROM ledger GROUP BY account_id)
SELECT t.account_id, a.holder, a.currency, investment, repayment, net, projects
FROM totals t LEFT JOIN accounts a ON a.account_id = t.account_id"""

ACCOUNT_YEARLY_FLOWS_SQL = _LEDGER + r"""
SELECT account_id, year(booking_date)::INT AS year,
       coalesce(-sum(amount) FILTER (WHERE amount < 0), 0)::DECIMAL(19,2) AS invested,
       coalesce(sum(amount) FILTER (WHERE amount >= 0), 0)::DECIMAL(19,2) AS received,
       count(DISTINCT project) AS projects, count(*) AS records
FROM ledger WHERE booking_date IS NOT NULL GROUP BY ALL"""

MONTHLY_PROJECT_CASHFLOWS_SQL = _LEDGER + r"""
SELECT project, date_trunc('month', booking_date)::DATE AS month, """ + _TOTALS + r""",
       count(*) AS records
FROM ledger GROUP BY ALL"""

COUNTERPARTY_PROJECT_MAP_SQL = _LEDGER + r"""
SELECT ck AS counterparty_key, project, count(*) AS records,
       coalesce(sum(amount), 0)::DECIMAL(19,2) AS amount_total,
       count(*) / sum(count(*)) OVER (PARTITION BY ck) AS share
FROM ledger GROUP BY ck, project"""

CUMULATIVE_PROJECT_NET_SQL = _LEDGER + r""",
daily AS (SELECT project, booking_date, sum(amount)::DECIMAL(19,2) AS day_net FROM ledger
          WHERE booking_date IS NOT NULL AND amount IS NOT NULL GROUP BY ALL)
SELECT project, booking_date, day_net,
       sum(day_net) OVER (PARTITION BY project ORDER BY booking_date)::DECIMAL(19,2) AS running_net
FROM daily"""

PROJECT_PAYBACK_DATE_SQL = _LEDGER + r""",
used AS (SELECT * FROM ledger WHERE booking_date IS NOT NULL AND amount IS NOT NULL),
daily AS (SELECT project, booking_date, sum(amount) AS day_net FROM used GROUP BY ALL),
run AS (SELECT project, booking_date,
               sum(day_net) OVER (PARTITION BY project ORDER BY booking_date) AS running_net FROM daily),
first AS (SELECT project, min(booking_date) FILTER (WHERE amount < 0) AS first_investment_date
          FROM used GROUP BY project),
pay AS (SELECT f.project, f.first_investment_date,
               min(r.booking_date) FILTER (WHERE r.booking_date >= f.first_investment_date
                                           AND r.running_net >= 0) AS payback_date
        FROM first f JOIN run r USING (project) GROUP BY ALL)
SELECT project, first_investment_date, payback_date,
       (payback_date - first_investment_date)::INT AS days_to_payback FROM pay"""

PROJECT_ACTIVITY_SPAN_SQL = _LEDGER + r"""
SELECT project, min(booking_date) AS first_booking, max(booking_date) AS last_booking,
       count(*) AS records, count(DISTINCT account_id) AS accounts, count(DISTINCT file_id) AS files,
       count(*) FILTER (WHERE amount < 0) AS investments,
       count(*) FILTER (WHERE amount >= 0) AS repayments
FROM ledger GROUP BY project"""

PROJECT_INVESTOR_COUNTS_SQL = _LEDGER + r"""
SELECT project,
       count(DISTINCT account_id) FILTER (WHERE amount < 0) AS investors,
       count(DISTINCT account_id) FILTER (WHERE amount >= 0) AS receivers,
       coalesce(-sum(amount) FILTER (WHERE amount < 0), 0)::DECIMAL(19,2) AS invested,
       (-min(amount) FILTER (WHERE amount < 0))::DECIMAL(9,2) AS largest_investment
FROM ledger GROUP BY project"""

TOP_PROJECTS_BY_YEAR_SQL = _LEDGER + r""",
per AS (SELECT year(booking_date)::INT AS year, project, (-sum(amount))::DECIMAL(19,2) AS invested
        FROM ledger WHERE booking_date IS NOT NULL AND amount < 0 GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY invested DESC, project) AS rank FROM per)
SELECT year, rank::INT AS rank, project, invested FROM ranked WHERE rank <= 3"""

TOP_UNMATCHED_COUNTERPARTIES_SQL = _MATCHED + r""",
per AS (SELECT ck AS counterparty_key, count(*) AS records, sum(amt)::DECIMAL(19,2) AS total_amount
        FROM tc WHERE len(c) = 0 AND ck <> '' GROUP BY ck)
SELECT (row_number() OVER (ORDER BY records DESC, counterparty_key))::INT AS rank,
       counterparty_key, records, total_amount
FROM per QUALIFY rank <= 20"""

ALIAS_HIT_COUNTS_SQL = _MATCHED + r""",
per AS (SELECT h.project, h.match_key, count(*) AS hits,
               count(*) FILTER (WHERE len(c.c) >= 2) AS ambiguous_hits
        FROM hits h JOIN cand c USING (file_id, line_no) GROUP BY ALL)
SELECT r.rule_id, r.project, r.alias, lower(replace(r.alias, ' ', '')) AS match_key,
       coalesce(p.hits, 0) AS hits, coalesce(p.ambiguous_hits, 0) AS ambiguous_hits
FROM project_rules r LEFT JOIN per p
  ON p.project = r.project AND p.match_key = lower(replace(r.alias, ' ', ''))
WHERE r.project IS NOT NULL"""

RULE_PRECISION_VS_LABELS_SQL = _MATCHED + r""",
projects AS (SELECT DISTINCT project FROM project_rules WHERE project IS NOT NULL),
lab AS (
  SELECT file_id, line_no, trim(project) AS t FROM project_labels
  QUALIFY row_number() OVER (PARTITION BY file_id, line_no ORDER BY labeled_at DESC, trim(project)) = 1
),
named AS (
  SELECT l.file_id, l.line_no, p.project AS label_project
  FROM lab l LEFT JOIN projects p ON lower(trim(p.project)) = lower(l.t)
),
j AS (
  SELECT n.label_project, CASE WHEN len(tc.c) = 1 THEN tc.c[1] END AS tagged_project
  FROM named n JOIN tc USING (file_id, line_no)
),
counts AS (
  SELECT p.project,
         count(*) FILTER (WHERE j.label_project = p.project) AS labeled,
         count(*) FILTER (WHERE j.tagged_project = p.project) AS tagged,
         count(*) FILTER (WHERE j.label_project = p.project AND j.tagged_project = p.project) AS agreed
  FROM projects p LEFT JOIN j ON j.label_project = p.project OR j.tagged_project = p.project
  GROUP BY p.project
)
SELECT project, labeled, tagged, agreed,
       CASE WHEN tagged > 0 THEN agreed / tagged END AS precision,
       CASE WHEN labeled > 0 THEN agreed / labeled END AS recall
FROM counts"""

CURRENCY_PAIRS_SQL = _BASE + r"""
x AS (SELECT 1) SELECT balance_currency, amount_currency, count(*) AS records,
       count(DISTINCT file_id) AS files FROM typed GROUP BY ALL"""

VALUE_DATE_LAG_SQL = _BASE + r"""
x AS (SELECT 1) SELECT posting_text, (vday - bday)::INT AS lag_days, count(*) AS records
FROM typed WHERE bday IS NOT NULL AND vday IS NOT NULL GROUP BY ALL"""

UPLOAD_LAG_SQL = _BASE + r"""
x AS (SELECT 1) SELECT file_id, min(account_id) AS account_id, min(landed_at) AS landed_at,
       max(bday) AS last_booking, (CAST(min(landed_at) AS DATE) - max(bday))::INT AS lag_days
FROM typed GROUP BY file_id"""

REDELIVERED_ROWS_SQL = r"""
SELECT file_id, line_no, min(account_id) AS account_id, count(*) AS deliveries,
       count(DISTINCT (account_id, landed_at, booking_date, value_date, counterparty, posting_text,
                       memo, balance, balance_currency, amount, amount_currency)) = 1 AS identical
FROM statement_rows GROUP BY file_id, line_no HAVING count(*) >= 2"""

IDENTICAL_RECORD_GROUPS_SQL = _BASE + r"""
x AS (SELECT 1) SELECT file_id, min(line_no) AS first_line_no, list_sort(list(line_no)) AS line_nos,
       count(*) AS copies
FROM typed
GROUP BY file_id, booking_date, value_date, counterparty, posting_text, memo, balance,
         balance_currency, amount, amount_currency
HAVING count(*) >= 2"""

ACCOUNT_CLOSED_ACTIVITY_SQL = _BASE + r"""
x AS (SELECT 1) SELECT t.file_id, t.line_no, t.account_id, t.bday AS booking_date, a.closed_on,
       CASE WHEN a.account_id IS NULL THEN 'unknown_account' ELSE 'after_closing' END AS issue
FROM typed t LEFT JOIN accounts a ON a.account_id = t.account_id
WHERE a.account_id IS NULL OR (a.closed_on IS NOT NULL AND t.bday > a.closed_on)"""

ACCOUNT_MONTHLY_CLOSING_BALANCE_SQL = _BASE + r"""
x AS (SELECT 1) SELECT account_id, date_trunc('month', bday)::DATE AS month,
       arg_max(bal, (bday, landed_at, file_id, line_no)) AS closing_balance, count(*) AS records
FROM typed WHERE bday IS NOT NULL AND bal IS NOT NULL GROUP BY ALL"""

OUT_OF_ORDER_BOOKINGS_SQL = _BASE + r"""
prev AS (SELECT file_id, line_no, account_id, bday,
                lag(bday) OVER (PARTITION BY file_id ORDER BY line_no) AS previous_booking
         FROM typed WHERE bday IS NOT NULL)
SELECT file_id, line_no, account_id, bday AS booking_date, previous_booking,
       (previous_booking - bday)::INT AS days_back
FROM prev WHERE bday < previous_booking"""

BALANCE_CONTINUITY_BREAKS_SQL = _BASE + r"""
prev AS (SELECT file_id, line_no, account_id, bal, amt,
                lag(bal) OVER (PARTITION BY file_id ORDER BY line_no) AS prev_bal FROM typed)
SELECT file_id, line_no, account_id, bal AS balance, (prev_bal + amt)::DECIMAL(19,2) AS expected_balance,
       (bal - (prev_bal + amt))::DECIMAL(19,2) AS difference
FROM prev WHERE prev_bal IS NOT NULL AND bal IS NOT NULL AND amt IS NOT NULL
  AND bal <> prev_bal + amt"""

OVERLAPPING_EXPORT_DEDUP_SQL = _BASE + r"""
per AS (SELECT account_id, booking_date, value_date, counterparty, posting_text, memo, balance,
               balance_currency, amount, amount_currency, file_id, count(*) AS n
        FROM typed GROUP BY ALL)
SELECT account_id, booking_date, value_date, counterparty, posting_text, memo, balance,
       balance_currency, amount, amount_currency, max(n) AS copies, count(*) AS files
FROM per
GROUP BY account_id, booking_date, value_date, counterparty, posting_text, memo, balance,
         balance_currency, amount, amount_currency"""

FILE_INGEST_SUMMARY_SQL = _MATCHED + r""",
raw AS (SELECT file_id, count(*) AS delivered_rows FROM statement_rows GROUP BY file_id)
SELECT tc.file_id, min(account_id) AS account_id, min(landed_at) AS landed_at,
       count(*) AS records, min(raw.delivered_rows) AS delivered_rows,
       min(bday) AS first_booking, max(bday) AS last_booking,
       (arg_min_null(bal, line_no) - arg_min_null(amt, line_no))::DECIMAL(19,2) AS opening_balance,
       arg_max_null(bal, line_no) AS closing_balance,
       CASE WHEN bool_or(NOT (bal_ok AND amt_ok)) THEN 'bad_money'
            WHEN bool_or(len(c) >= 2) THEN 'ambiguous_match' ELSE 'accepted' END AS status,
       count(*) FILTER (WHERE len(c) = 1) AS tagged
FROM tc JOIN raw USING (file_id) GROUP BY tc.file_id"""

STATEMENT_COVERAGE_GAPS_SQL = _BASE + r"""
spans AS (SELECT file_id, min(account_id) AS account_id, min(bday) AS s, max(bday) AS e
          FROM typed WHERE bday IS NOT NULL GROUP BY file_id),
reach AS (SELECT account_id, s, max(e) OVER (PARTITION BY account_id ORDER BY s, e
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_to FROM spans),
gaps AS (SELECT account_id, covered_to + 1 AS gap_start, min(s) - 1 AS gap_end
         FROM reach WHERE covered_to IS NOT NULL AND s > covered_to + 1 GROUP BY account_id, covered_to)
SELECT account_id, gap_start::DATE AS gap_start, gap_end::DATE AS gap_end,
       (gap_end - gap_start + 1)::INT AS gap_days FROM gaps"""

ORACLE_SQL = {
    "normalize_dates": NORMALIZE_DATES_SQL,
    "normalize_amounts": NORMALIZE_AMOUNTS_SQL,
    "match_keys": MATCH_KEYS_SQL,
    "money_precision": MONEY_PRECISION_SQL,
    "lowercase_memo": LOWERCASE_MEMO_SQL,
    "rule_table": RULE_TABLE_SQL,
    "alias_hits": ALIAS_HITS_SQL,
    "candidate_projects": CANDIDATE_PROJECTS_SQL,
    "matched_transactions": MATCHED_TRANSACTIONS_SQL,
    "ambiguous_matches": AMBIGUOUS_MATCHES_SQL,
    "unmatched_transactions": UNMATCHED_TRANSACTIONS_SQL,
    "landed_ledger": LANDED_LEDGER_SQL,
    "landed_report": LANDED_REPORT_SQL,
    "account_project_report": ACCOUNT_PROJECT_REPORT_SQL,
    "account_portfolio_totals": ACCOUNT_PORTFOLIO_TOTALS_SQL,
    "account_yearly_flows": ACCOUNT_YEARLY_FLOWS_SQL,
    "monthly_project_cashflows": MONTHLY_PROJECT_CASHFLOWS_SQL,
    "counterparty_project_map": COUNTERPARTY_PROJECT_MAP_SQL,
    "cumulative_project_net": CUMULATIVE_PROJECT_NET_SQL,
    "project_payback_date": PROJECT_PAYBACK_DATE_SQL,
    "project_activity_span": PROJECT_ACTIVITY_SPAN_SQL,
    "project_investor_counts": PROJECT_INVESTOR_COUNTS_SQL,
    "top_projects_by_year": TOP_PROJECTS_BY_YEAR_SQL,
    "top_unmatched_counterparties": TOP_UNMATCHED_COUNTERPARTIES_SQL,
    "alias_hit_counts": ALIAS_HIT_COUNTS_SQL,
    "rule_precision_vs_labels": RULE_PRECISION_VS_LABELS_SQL,
    "currency_pairs": CURRENCY_PAIRS_SQL,
    "value_date_lag": VALUE_DATE_LAG_SQL,
    "upload_lag": UPLOAD_LAG_SQL,
    "redelivered_rows": REDELIVERED_ROWS_SQL,
    "identical_record_groups": IDENTICAL_RECORD_GROUPS_SQL,
    "account_closed_activity": ACCOUNT_CLOSED_ACTIVITY_SQL,
    "account_monthly_closing_balance": ACCOUNT_MONTHLY_CLOSING_BALANCE_SQL,
    "out_of_order_bookings": OUT_OF_ORDER_BOOKINGS_SQL,
    "balance_continuity_breaks": BALANCE_CONTINUITY_BREAKS_SQL,
    "overlapping_export_dedup": OVERLAPPING_EXPORT_DEDUP_SQL,
    "file_ingest_summary": FILE_INGEST_SUMMARY_SQL,
    "statement_coverage_gaps": STATEMENT_COVERAGE_GAPS_SQL,
}

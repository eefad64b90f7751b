"""DuckDB SQL stating what the preparation steps and input checks return, for tests."""

from __future__ import annotations

from firstweek.plans import features_sql as fs
from firstweek.plans import runs

STANDARDIZE = fs.STANDARDIZED

LOOKBACK_EXTRACT = f"""
SELECT * FROM card_transactions
WHERE transaction_date BETWEEN DATE '{runs.RUN_DATE.isoformat()}' - 97 AND DATE '{runs.RUN_DATE.isoformat()}' - 1
"""

ATTACH_ACCOUNTS = fs.ATTACHED

DEDUPE_TRANSACTIONS = f"SELECT DISTINCT * FROM ({fs.ATTACHED}) a"

CLASSIFY = fs.CLASSIFIED

QUALIFYING = fs.QUALIFYING

ACCOUNT_ANCHORS = fs.ACCOUNT_ANCHORS

FIRST_WEEK_ROWS = fs.FIRST_WEEK_ROWS

DEBIT_CREDIT_TOTALS = fs.DEBIT_CREDIT_TOTALS

TRANSACTIONS_WITHOUT_ACCOUNT = """
SELECT account_id, CAST(count(*) AS BIGINT) AS posting_rows,
       min(transaction_date) AS first_date, max(transaction_date) AS last_date
FROM card_transactions t
WHERE NOT EXISTS (SELECT 1 FROM card_accounts a WHERE a.account_id = t.account_id)
GROUP BY account_id
"""

UNCLASSIFIED_TRANSACTIONS = """
SELECT output_transaction_code_internal AS tran_code, transaction_category AS tran_cat_code,
       terms_balance AS tran_terms_bal, CAST(count(*) AS BIGINT) AS postings
FROM card_transactions t
WHERE NOT EXISTS (
  SELECT 1 FROM tran_code_lookup l
  WHERE l.tran_code IS NOT DISTINCT FROM t.output_transaction_code_internal
    AND l.tran_cat_code IS NOT DISTINCT FROM t.transaction_category
    AND l.tran_terms_bal IS NOT DISTINCT FROM t.terms_balance)
GROUP BY 1, 2, 3
"""

CONFLICTING_LOOKUP_KEYS = """
SELECT tran_code, tran_cat_code, tran_terms_bal,
       list_sort(list_distinct(list(Tran_Group))) AS groups, CAST(count(*) AS BIGINT) AS lookup_rows
FROM tran_code_lookup GROUP BY 1, 2, 3
HAVING count(DISTINCT Tran_Group) > 1
"""

REPEATED_ACCOUNT_ROWS = """
SELECT account_id, CAST(count(*) AS BIGINT) AS account_rows,
       CAST(count(DISTINCT (account_id, date_open, original_credit_limit, product_code, account_status, updated_by)) AS BIGINT) AS distinct_rows,
       CAST(count(DISTINCT original_credit_limit) AS BIGINT) AS distinct_limits
FROM card_accounts GROUP BY account_id HAVING count(*) >= 2
"""

UNUSABLE_TRANSACTIONS = """
SELECT 'null_transaction_date' AS reason, CAST(count(*) FILTER (WHERE transaction_date IS NULL) AS BIGINT) AS rows FROM card_transactions
UNION ALL
SELECT 'null_amount', CAST(count(*) FILTER (WHERE transaction_amount IS NULL) AS BIGINT) FROM card_transactions
UNION ALL
SELECT 'other_indicator', CAST(count(*) FILTER (WHERE debit_credit_indicator IS NULL OR debit_credit_indicator NOT IN ('D', 'C')) AS BIGINT) FROM card_transactions
"""

DUPLICATE_TRANSACTIONS = """
SELECT transaction_id, account_id, transaction_date, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT load_ts) AS BIGINT) AS loads
FROM card_transactions
GROUP BY account_id, transaction_date, transaction_amount, output_transaction_code_internal,
         transaction_category, terms_balance, merchant_sic_class_code, debit_credit_indicator,
         transaction_reference_number, transaction_id, time_post
HAVING count(*) >= 2
"""

LATE_ARRIVALS = """
SELECT CAST(load_ts AS DATE) AS load_day, CAST(count(*) AS BIGINT) AS late_rows,
       min(transaction_date) AS earliest_date,
       CAST(max(date_diff('day', transaction_date, CAST(load_ts AS DATE))) AS INTEGER) AS max_delay_days
FROM card_transactions
WHERE transaction_date IS NOT NULL AND date_diff('day', transaction_date, CAST(load_ts AS DATE)) > 1
GROUP BY 1
"""

PREOPEN_ACTIVITY_ACCOUNTS = f"""
SELECT p.account_id, p.preopen_rows, a.first_date, a.anchor
FROM (SELECT account_id, CAST(count(*) AS BIGINT) AS preopen_rows FROM ({fs.QUALIFYING}) q
      WHERE transaction_date < date_open GROUP BY account_id) p
JOIN ({fs.ACCOUNT_ANCHORS}) a USING (account_id)
"""


def _date_text(col: str) -> str:
    t = f"trim({col})"
    return f"CASE WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}( 00:00:00)?') THEN TRY_CAST(substr({t}, 1, 10) AS DATE) END"


COERCE_DATES = f"""
SELECT a, account_id, {_date_text('transaction_date')} AS transaction_date, transaction_amount,
       {_date_text('date_open')} AS date_open, original_credit_limit, tran_code, tran_cat_code,
       tran_terms_bal, merchant_category_code, debit_credit_indicator, updated_by
FROM qa_check_extract
"""

FEATURE_COHORT_SUMMARY = f"""
SELECT c.open_month, c.product_code, CAST(count(*) AS BIGINT) AS accounts,
       CAST(sum(f.days_to_ftran) AS BIGINT) AS sum_days_to_ftran,
       CAST(sum(f.fwamtprch) AS DECIMAL(28,2)) AS sum_fwamtprch,
       min(f.fwpctprchcl) AS min_fwpctprchcl, max(f.fwpctprchcl) AS max_fwpctprchcl,
       CAST(sum(f.fwmccnumth) AS BIGINT) AS sum_fwmccnumth,
       CAST(sum(f.fwnumcash) AS BIGINT) AS sum_fwnumcash,
       CAST(sum(f.fwnumthigh) AS BIGINT) AS sum_fwnumthigh
FROM ({fs.HISTORY_FEATURES}) f
LEFT JOIN (SELECT account_id, CAST(date_trunc('month', min(date_open)) AS DATE) AS open_month, min(product_code) AS product_code
           FROM card_accounts GROUP BY account_id) c USING (account_id)
GROUP BY c.open_month, c.product_code
"""

AMOUNT_SIGNS = """
SELECT g.tran_group, t.debit_credit_indicator, count(*) AS postings,
       count(*) FILTER (WHERE t.transaction_amount < 0) AS negative,
       count(*) FILTER (WHERE t.transaction_amount = 0) AS zero,
       count(*) FILTER (WHERE t.transaction_amount > 0) AS positive,
       CAST(coalesce(sum(t.transaction_amount), 0) AS DECIMAL(28,2)) AS total_amount
FROM card_transactions t
LEFT JOIN (SELECT DISTINCT tran_code, tran_cat_code, tran_terms_bal, Tran_Group AS tran_group FROM tran_code_lookup) g
  ON t.output_transaction_code_internal IS NOT DISTINCT FROM g.tran_code
 AND t.transaction_category IS NOT DISTINCT FROM g.tran_cat_code
 AND t.terms_balance IS NOT DISTINCT FROM g.tran_terms_bal
GROUP BY ALL
"""

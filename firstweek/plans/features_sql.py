"""DuckDB SQL stating what the feature jobs return, written directly from the rules.

Tests run these over the same tables (registered as views under their names) and compare with the
Spark jobs. They state the rules row by row (join, then filter, then aggregate), not the way the
Spark plans pre-aggregate, so they check the plans as well as the rules. Dates and parameters are
the ``runs`` defaults.
"""

from __future__ import annotations

import datetime as dt

from firstweek import profiles
from firstweek.plans import runs

GROUPS = ", ".join(f"'{g}'" for g in profiles.QUALIFYING_GROUPS)
MCC = ", ".join(str(c) for c in profiles.LISTED_MCC)


def _d(day: dt.date) -> str:
    return f"DATE '{day.isoformat()}'"


STANDARDIZED = """
SELECT account_id, transaction_date, transaction_amount,
       output_transaction_code_internal AS tran_code, transaction_category AS tran_cat_code,
       terms_balance AS tran_terms_bal, merchant_sic_class_code AS merchant_category_code,
       debit_credit_indicator, transaction_reference_number, transaction_id, time_post
FROM card_transactions
"""

ATTACHED = f"""
SELECT s.account_id, s.transaction_date, s.transaction_amount, a.date_open, a.original_credit_limit,
       s.tran_code, s.tran_cat_code, s.tran_terms_bal, s.merchant_category_code,
       s.debit_credit_indicator, s.transaction_reference_number, s.transaction_id, s.time_post
FROM ({STANDARDIZED}) s LEFT JOIN card_accounts a ON s.account_id = a.account_id
"""


def _classified(source: str, lookup: str = "tran_code_lookup") -> str:
    return f"""
SELECT t.account_id, t.transaction_date, t.transaction_amount, t.date_open, t.original_credit_limit,
       t.tran_code, t.tran_cat_code, t.tran_terms_bal, t.merchant_category_code,
       t.debit_credit_indicator, l.Tran_Group AS tran_group
FROM ({source}) t LEFT JOIN {lookup} l
  ON t.tran_code IS NOT DISTINCT FROM l.tran_code
 AND t.tran_cat_code IS NOT DISTINCT FROM l.tran_cat_code
 AND t.tran_terms_bal IS NOT DISTINCT FROM l.tran_terms_bal
"""


CLASSIFIED = _classified(ATTACHED)

QUALIFYING = f"""
SELECT * FROM ({CLASSIFIED}) c
WHERE transaction_date IS NOT NULL AND tran_group IN ({GROUPS})
"""

AGE = "date_diff('day', date_open, transaction_date)"

ACCOUNT_ANCHORS = f"""
SELECT account_id, first_date, first_date + 6 AS seventh_tran_date,
       coalesce(first_open_day, first_date) AS anchor, opened
FROM (
  SELECT account_id, min(transaction_date) AS first_date,
         min(transaction_date) FILTER (WHERE {AGE} BETWEEN 0 AND 90) AS first_open_day,
         min(date_open) FILTER (WHERE {AGE} BETWEEN 0 AND 90) AS opened
  FROM ({QUALIFYING}) q GROUP BY account_id
) x
"""

FIRST_WEEK_ROWS = f"""
SELECT q.*, a.anchor
FROM ({QUALIFYING}) q JOIN ({ACCOUNT_ANCHORS}) a USING (account_id)
WHERE q.transaction_date <= a.anchor + 6
"""


def _sums(extra_keys: str = "") -> str:
    return f"""
    max(original_credit_limit) AS credit_limit,
    coalesce(sum(transaction_amount) FILTER (WHERE tran_group = 'Purchases' AND debit_credit_indicator = 'D'), 0) AS purchase_debit,
    coalesce(sum(transaction_amount) FILTER (WHERE tran_group = 'Purchases' AND debit_credit_indicator = 'C'), 0) AS purchase_credit,
    count(*) FILTER (WHERE tran_group = 'Cash Advance Amount' AND debit_credit_indicator = 'D') AS cash_debit_count,
    count(*) FILTER (WHERE tran_group = 'Cash Advance Amount' AND debit_credit_indicator = 'C') AS cash_credit_count,
    count(*) FILTER (WHERE merchant_category_code IN ({MCC}) AND debit_credit_indicator = 'D') AS mcc_debit_count
    {extra_keys}"""


DEBIT_CREDIT_TOTALS = f"""
SELECT account_id, CAST(max(original_credit_limit) AS DECIMAL(18,2)) AS credit_limit,
       CAST(coalesce(sum(transaction_amount) FILTER (WHERE tran_group = 'Purchases' AND debit_credit_indicator = 'D'), 0) AS DECIMAL(18,2)) AS purchase_debit,
       CAST(coalesce(sum(transaction_amount) FILTER (WHERE tran_group = 'Purchases' AND debit_credit_indicator = 'C'), 0) AS DECIMAL(18,2)) AS purchase_credit,
       CAST(count(*) FILTER (WHERE tran_group = 'Cash Advance Amount' AND debit_credit_indicator = 'D') AS BIGINT) AS cash_debit_count,
       CAST(count(*) FILTER (WHERE tran_group = 'Cash Advance Amount' AND debit_credit_indicator = 'C') AS BIGINT) AS cash_credit_count
FROM ({FIRST_WEEK_ROWS}) w GROUP BY account_id
"""


def _pct(amount: str, limit: str) -> str:
    """Half-to-even percentage in integer cents (exact)."""
    a = f"CAST(round({amount} * 100) AS HUGEINT)"
    m = f"CAST(round({limit} * 100) AS HUGEINT)"
    n = f"(abs({a}) * 10000)"
    q = f"({n} // {m})"
    r = f"({n} % {m})"
    adj = f"CASE WHEN 2 * {r} > {m} OR (2 * {r} = {m} AND {q} % 2 = 1) THEN 1 ELSE 0 END"
    val = f"(CASE WHEN {a} < 0 THEN -1 ELSE 1 END) * ({q} + {adj})"
    return f"CASE WHEN {limit} > 0 THEN CAST(CAST({val} AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) ELSE CAST(0 AS DECIMAL(18,2)) END"


def _features(totals: str, seventh: str, days: str, sign: str, keys: str = "account_id") -> str:
    amount = f"CAST(purchase_debit {sign} purchase_credit AS DECIMAL(18,2))"
    return f"""
SELECT CAST(account_id AS BIGINT) AS account_id, {seventh} AS seventh_tran_date,
       CAST({days} AS BIGINT) AS days_to_ftran,
       {amount} AS fwamtprch,
       {_pct(amount, "credit_limit")} AS fwpctprchcl,
       CAST(mcc_debit_count AS BIGINT) AS fwmccnumth,
       CAST(cash_debit_count - cash_credit_count AS BIGINT) AS fwnumcash,
       CAST(cash_debit_count - cash_credit_count + mcc_debit_count AS BIGINT) AS fwnumthigh
FROM ({totals}) t
"""


def history_features_sql(cap: int | None = None, sign: str = "+", copies: bool = True, moved_anchor: bool = True) -> str:
    source = STANDARDIZED if cap is None else f"SELECT * FROM ({STANDARDIZED}) s WHERE account_id < {cap}"
    attached = ATTACHED.replace(f"({STANDARDIZED})", f"({source})")
    lookup = "tran_code_lookup"
    if not copies:
        attached, lookup = f"SELECT DISTINCT * FROM ({attached}) a", f"(SELECT DISTINCT * FROM {lookup})"
    return _history_sql(_classified(attached, lookup), sign, moved_anchor)


def _history_sql(classified: str, sign: str = "+", moved_anchor: bool = True) -> str:
    q = f"SELECT * FROM ({classified}) c WHERE transaction_date IS NOT NULL AND tran_group IN ({GROUPS})"
    anchors = ACCOUNT_ANCHORS.replace(f"({QUALIFYING})", f"({q})")
    if not moved_anchor:
        anchors = anchors.replace("coalesce(first_open_day, first_date) AS anchor", "first_date AS anchor")
    week = f"""
SELECT q.*, a.first_date, a.anchor, a.opened FROM ({q}) q JOIN ({anchors}) a USING (account_id)
WHERE q.transaction_date <= a.anchor + 6"""
    totals = f"SELECT account_id, first_date, anchor, opened, {_sums()} FROM ({week}) w GROUP BY account_id, first_date, anchor, opened"
    return _features(totals, "first_date + 6", "coalesce(date_diff('day', opened, anchor), 0)", sign)


HISTORY_FEATURES = history_features_sql()
HISTORY_FEATURES_CAPPED = history_features_sql(runs.REFERENCE_CAP)


def daily_runs_sql(runs_sql: str, as_loaded_time: str | None = None) -> str:
    """Daily features for every run date in ``runs_sql`` (a query with one column ``run_date``).

    With ``as_loaded_time`` (e.g. '06:00:00'), each run sees only rows loaded before run date + that time.
    """
    visible = ""
    if as_loaded_time is not None:
        visible = f" AND t.load_ts < CAST(r.run_date AS TIMESTAMP) + INTERVAL '{as_loaded_time}'"
    runs_cte = f"SELECT CAST(run_date AS DATE) AS run_date, CAST(run_date AS DATE) - 1 AS end_date FROM ({runs_sql}) x"
    per_run = f"""
SELECT DISTINCT r.end_date, t.account_id, t.transaction_date, t.transaction_amount, a.date_open,
       a.original_credit_limit, t.output_transaction_code_internal AS tran_code,
       t.transaction_category AS tran_cat_code, t.terms_balance AS tran_terms_bal,
       t.merchant_sic_class_code AS merchant_category_code, t.debit_credit_indicator,
       t.transaction_reference_number, t.transaction_id, t.time_post
FROM card_transactions t
JOIN ({runs_cte}) r ON t.transaction_date BETWEEN r.end_date - 96 AND r.end_date{visible}
LEFT JOIN card_accounts a ON t.account_id = a.account_id
"""
    classified = f"""
SELECT p.*, l.Tran_Group AS tran_group
FROM ({per_run}) p JOIN (SELECT DISTINCT * FROM tran_code_lookup) l
  ON p.tran_code IS NOT DISTINCT FROM l.tran_code
 AND p.tran_cat_code IS NOT DISTINCT FROM l.tran_cat_code
 AND p.tran_terms_bal IS NOT DISTINCT FROM l.tran_terms_bal
WHERE l.Tran_Group IN ({GROUPS})
"""
    totals = f"""
SELECT end_date, account_id, min(transaction_date) AS first_date,
       bool_or({AGE} <= 90) AS young,
       min(date_open) FILTER (WHERE {AGE} BETWEEN 0 AND 90) AS opened,
       {_sums()}
FROM ({classified}) c GROUP BY end_date, account_id
"""
    emitted = f"SELECT * FROM ({totals}) t WHERE first_date = end_date - 6 AND young"
    return _features(emitted, "end_date", "coalesce(date_diff('day', opened, first_date), 0)", "-")


def _run_range(first_run: dt.date, last_run: dt.date) -> str:
    return f"SELECT CAST(r AS DATE) AS run_date FROM range({_d(first_run)}, {_d(last_run)} + 1, INTERVAL 1 DAY) t(r)"


DAILY_FEATURES = daily_runs_sql(f"SELECT {_d(runs.RUN_DATE)} AS run_date")
REPLAY_DAILY = daily_runs_sql(_run_range(runs.REPLAY_FIRST_RUN, runs.REPLAY_LAST_RUN))
REPLAY_DAILY_AS_LOADED = daily_runs_sql(_run_range(runs.REPLAY_FIRST_RUN, runs.REPLAY_LAST_RUN), "06:00:00")

DAILY_COHORT = f"SELECT account_id, seventh_tran_date - 6 AS first_date FROM ({DAILY_FEATURES}) d"

BACKFILL_HISTORY = f"SELECT * FROM ({HISTORY_FEATURES}) h WHERE seventh_tran_date <= {_d(runs.CUTOVER)}"

LOAD_DAILY_PARTITION = daily_runs_sql(f"SELECT {_d(runs.LAST_RUN)} AS run_date")

BACKFILL_THEN_DAILY = f"""
{BACKFILL_HISTORY}
UNION ALL
{daily_runs_sql(_run_range(runs.CUTOVER + dt.timedelta(days=2), runs.LAST_RUN))}
"""

AFFECTED_END_DATES = f"""
SELECT DISTINCT CAST(e AS DATE) AS end_date
FROM (
  SELECT unnest(generate_series(CAST(transaction_date AS TIMESTAMP),
                                CAST(least(transaction_date + 96, {_d(runs.LAST_CLOSED_END)}) AS TIMESTAMP),
                                INTERVAL 1 DAY)) AS e
  FROM card_transactions
  WHERE load_ts > TIMESTAMP '{runs.LOAD_CUTOFF.isoformat(sep=" ")}'
    AND transaction_date IS NOT NULL AND transaction_date <= {_d(runs.LAST_CLOSED_END)}
) x
"""

RESTATE_LATE_ROWS = daily_runs_sql(f"SELECT end_date + 1 AS run_date FROM ({AFFECTED_END_DATES}) a")


def profile_disagreements_sql(run_date: dt.date) -> str:
    end = run_date - dt.timedelta(days=1)
    history = f"SELECT * FROM ({HISTORY_FEATURES}) h WHERE seventh_tran_date = {_d(end)}"
    daily = daily_runs_sql(f"SELECT {_d(run_date)} AS run_date")
    cols = sorted(["days_to_ftran", "fwamtprch", "fwpctprchcl", "fwmccnumth", "fwnumcash", "fwnumthigh"])
    diffs = ", ".join(
        f"CASE WHEN h.account_id IS NOT NULL AND d.account_id IS NOT NULL AND h.{c} IS DISTINCT FROM d.{c} THEN '{c}' END"
        for c in cols
    )
    return f"""
SELECT * FROM (
  SELECT coalesce(h.account_id, d.account_id) AS account_id,
         h.account_id IS NOT NULL AS in_history, d.account_id IS NOT NULL AS in_daily,
         list_filter([{diffs}], lambda x: x IS NOT NULL) AS differing
  FROM ({history}) h FULL OUTER JOIN ({daily}) d ON h.account_id = d.account_id
) x
WHERE NOT (in_history AND in_daily) OR len(differing) > 0
"""


PROFILE_DISAGREEMENTS = profile_disagreements_sql(runs.RUN_DATE)


def feature_column_sql(column: str) -> str:
    return f"SELECT account_id, {column} FROM ({HISTORY_FEATURES}) h"


FEATURES = ["days_to_ftran", "fwamtprch", "fwpctprchcl", "fwmccnumth", "fwnumcash", "fwnumthigh"]

FEATURE_RULE_EFFECTS = " UNION ALL ".join(
    f"""
SELECT '{rule}' AS rule, '{c}' AS feature, count(*) FILTER (WHERE n.{c} IS DISTINCT FROM h.{c}) AS accounts_changed,
       CAST(coalesce(sum(n.{c} - h.{c}), 0) AS DECIMAL(28,2)) AS total_change
FROM ({HISTORY_FEATURES}) h JOIN ({changed}) n USING (account_id)
"""
    for rule, changed in {
        "subtract_credits": history_features_sql(sign="-"),
        "remove_copies": history_features_sql(copies=False),
        "keep_first_date": history_features_sql(moved_anchor=False),
    }.items()
    for c in FEATURES
)

# Extract text as values; text that can't be read gives null, as a missing value does.
_TYPES = {
    "account_id": "BIGINT", "transaction_amount": "DECIMAL(18,2)", "original_credit_limit": "DECIMAL(18,2)",
    "tran_code": "INT", "tran_cat_code": "INT", "tran_terms_bal": "INT", "merchant_category_code": "INT",
}
_VALUES = {c: f"TRY_CAST(nullif(trim({c}), '') AS {t})" for c, t in _TYPES.items()} | {
    c: f"CASE WHEN regexp_full_match(trim({c}), '\\d{{4}}-\\d{{2}}-\\d{{2}}( 00:00:00)?') THEN TRY_CAST(trim({c})[1:10] AS DATE) END"
    for c in ("transaction_date", "date_open")
}
_READABLE = " AND ".join(
    f"({v} IS NOT NULL OR coalesce(trim({c}), '') = '')" for c, v in _VALUES.items() if c not in ("date_open", "original_credit_limit")
)
PARSED_EXTRACT = f"""
SELECT {", ".join(f"{v} AS {c}" for c, v in _VALUES.items())},
       CASE WHEN trim(debit_credit_indicator) <> '' THEN debit_credit_indicator END AS debit_credit_indicator
FROM qa_account_extract WHERE {_READABLE} AND {_VALUES["account_id"]} IS NOT NULL
"""

QA_FEATURE_CHECK = f"""
SELECT e.account_id, x.account_id IS NOT NULL AS in_extract, h.account_id IS NOT NULL AS in_warehouse,
       x.seventh_tran_date, {", ".join(f"x.{c}" for c in FEATURES)},
       CASE WHEN x.account_id IS NULL OR h.account_id IS NULL THEN [] ELSE list_filter([{
    ", ".join(f"CASE WHEN x.{c} IS DISTINCT FROM h.{c} THEN '{c}' END" for c in sorted([*FEATURES, "seventh_tran_date"]))
}], lambda c: c IS NOT NULL) END AS differing
FROM (SELECT DISTINCT account_id FROM ({PARSED_EXTRACT}) p) e
LEFT JOIN ({_history_sql(_classified(PARSED_EXTRACT))}) x ON x.account_id = e.account_id
LEFT JOIN ({HISTORY_FEATURES}) h ON h.account_id = e.account_id
WHERE x.account_id IS NOT NULL OR h.account_id IS NOT NULL
"""

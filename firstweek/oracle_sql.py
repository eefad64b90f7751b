"""Index of the DuckDB statements of query results, by query name.

Each statement runs over the input tables registered as DuckDB views under their own names
(card_transactions, card_accounts, tran_code_lookup, qa_check_extract, qa_account_extract, customer).
"""

from __future__ import annotations


def statements() -> dict[str, str]:
    from firstweek.operators import checks_sql as c
    from firstweek.plans import features_sql as f

    out = {
        "history_features": f.HISTORY_FEATURES,
        "history_features_capped": f.HISTORY_FEATURES_CAPPED,
        "daily_features": f.DAILY_FEATURES,
        "daily_cohort": f.DAILY_COHORT,
        "replay_daily": f.REPLAY_DAILY,
        "replay_daily_as_loaded": f.REPLAY_DAILY_AS_LOADED,
        "restate_late_rows": f.RESTATE_LATE_ROWS,
        "backfill_history": f.BACKFILL_HISTORY,
        "load_daily_partition": f.LOAD_DAILY_PARTITION,
        "backfill_then_daily": f.BACKFILL_THEN_DAILY,
        "profile_disagreements": f.PROFILE_DISAGREEMENTS,
        "feature_rule_effects": f.FEATURE_RULE_EFFECTS,
        "qa_feature_check": f.QA_FEATURE_CHECK,
        "standardize": c.STANDARDIZE,
        "lookback_extract": c.LOOKBACK_EXTRACT,
        "attach_accounts": c.ATTACH_ACCOUNTS,
        "dedupe_transactions": c.DEDUPE_TRANSACTIONS,
        "classify": c.CLASSIFY,
        "qualifying": c.QUALIFYING,
        "account_anchors": c.ACCOUNT_ANCHORS,
        "first_week_rows": c.FIRST_WEEK_ROWS,
        "debit_credit_totals": c.DEBIT_CREDIT_TOTALS,
        "transactions_without_account": c.TRANSACTIONS_WITHOUT_ACCOUNT,
        "unclassified_transactions": c.UNCLASSIFIED_TRANSACTIONS,
        "conflicting_lookup_keys": c.CONFLICTING_LOOKUP_KEYS,
        "repeated_account_rows": c.REPEATED_ACCOUNT_ROWS,
        "unusable_transactions": c.UNUSABLE_TRANSACTIONS,
        "duplicate_transactions": c.DUPLICATE_TRANSACTIONS,
        "amount_signs": c.AMOUNT_SIGNS,
        "late_arrivals": c.LATE_ARRIVALS,
        "preopen_activity_accounts": c.PREOPEN_ACTIVITY_ACCOUNTS,
        "coerce_dates": c.COERCE_DATES,
        "feature_cohort_summary": c.FEATURE_COHORT_SUMMARY,
    }
    for col in ("days_to_ftran", "fwamtprch", "fwpctprchcl", "fwnumcash", "fwmccnumth", "fwnumthigh"):
        out[col] = f.feature_column_sql(col)
    return out

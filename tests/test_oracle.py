"""Every library query equals its DuckDB statement over the shipped tables."""

from __future__ import annotations

import os

import pytest
from oracle_compare import diff, duck_rows

from firstweek import oracle_sql
from firstweek.plans import runs

RUNS = {
    "history_features": runs.run_history_features,
    "history_features_capped": runs.run_history_features_capped,
    "daily_features": runs.run_daily_features,
    "daily_cohort": runs.run_daily_cohort,
    "replay_daily": runs.run_replay_daily,
    "replay_daily_as_loaded": runs.run_replay_daily_as_loaded,
    "restate_late_rows": runs.run_restate_late_rows,
    "backfill_history": runs.run_backfill_history,
    "load_daily_partition": runs.run_load_daily_partition,
    "backfill_then_daily": runs.run_backfill_then_daily,
    "profile_disagreements": runs.run_profile_disagreements,
    "feature_rule_effects": runs.run_feature_rule_effects,
    "qa_feature_check": runs.run_qa_feature_check,
    "standardize": runs.run_standardize,
    "lookback_extract": runs.run_lookback_extract,
    "attach_accounts": runs.run_attach_accounts,
    "dedupe_transactions": runs.run_dedupe_transactions,
    "classify": runs.run_classify,
    "qualifying": runs.run_qualifying,
    "account_anchors": runs.run_account_anchors,
    "first_week_rows": runs.run_first_week_rows,
    "debit_credit_totals": runs.run_debit_credit_totals,
    "transactions_without_account": runs.run_transactions_without_account,
    "unclassified_transactions": runs.run_unclassified_transactions,
    "conflicting_lookup_keys": runs.run_conflicting_lookup_keys,
    "repeated_account_rows": runs.run_repeated_account_rows,
    "unusable_transactions": runs.run_unusable_transactions,
    "duplicate_transactions": runs.run_duplicate_transactions,
    "amount_signs": runs.run_amount_signs,
    "late_arrivals": runs.run_late_arrivals,
    "preopen_activity_accounts": runs.run_preopen_activity_accounts,
    "coerce_dates": runs.run_coerce_dates,
    "feature_cohort_summary": runs.run_feature_cohort_summary,
    "days_to_ftran": runs.run_days_to_ftran,
    "fwamtprch": runs.run_fwamtprch,
    "fwpctprchcl": runs.run_fwpctprchcl,
    "fwnumcash": runs.run_fwnumcash,
    "fwmccnumth": runs.run_fwmccnumth,
    "fwnumthigh": runs.run_fwnumthigh,
}


def test_every_statement_has_a_query():
    assert set(oracle_sql.statements()) == set(RUNS)


@pytest.mark.parametrize("name", sorted(RUNS))
def test_matches_statement(spark, data_dir, name):
    tables_dir = os.path.join(data_dir, "sf0.001")
    got = RUNS[name](spark, tables_dir).collect()
    want = duck_rows(tables_dir, oracle_sql.statements()[name])
    n, only_spark, only_duck = diff(got, want)
    assert n == 0, (only_spark, only_duck)


@pytest.mark.parametrize("name", ["history_features", "replay_daily", "qualifying", "duplicate_transactions"])
def test_matches_statement_on_odd_rows(spark, data_dir, name):
    tables_dir = os.path.join(data_dir, "odd")
    if not os.path.isdir(tables_dir):
        pytest.skip("no odd tables")
    got = RUNS[name](spark, tables_dir).collect()
    want = duck_rows(tables_dir, oracle_sql.statements()[name])
    n, only_spark, only_duck = diff(got, want)
    assert n == 0, (only_spark, only_duck)

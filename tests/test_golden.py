from __future__ import annotations

import golden

from firstweek.plans import jobs
from firstweek.schemas import FEATURE_COLUMNS, FEATURES


def _by_account(df):
    assert df.columns == FEATURE_COLUMNS
    rows = df.collect()
    out = {r.account_id: tuple(r)[1:] for r in rows}
    assert len(out) == len(rows), "one row per account"
    return out


def test_history_golden(spark):
    txns, accounts, lookup = golden.frames(spark)
    got = _by_account(jobs.history_features(txns, accounts, lookup, cap=golden.CAP))
    assert got == golden.expected_rows(golden.EXPECTED_HISTORY)


def test_daily_golden(spark):
    txns, accounts, lookup = golden.frames(spark)
    got = _by_account(jobs.daily_features(txns, accounts, lookup, golden.RUN_DATE, cap=golden.CAP))
    assert got == golden.expected_rows(golden.EXPECTED_DAILY)


def test_feature_schema(spark):
    txns, accounts, lookup = golden.frames(spark)
    for df in (
        jobs.history_features(txns, accounts, lookup),
        jobs.daily_features(txns, accounts, lookup, golden.RUN_DATE),
    ):
        assert [(f.name, f.dataType) for f in df.schema] == [(f.name, f.dataType) for f in FEATURES]


def test_daily_ignores_repeated_rows(spark):
    txns, accounts, lookup = golden.frames(spark)
    base = _by_account(jobs.daily_features(txns, accounts, lookup, golden.RUN_DATE))
    doubled = jobs.daily_features(txns.union(txns), accounts.union(accounts), lookup.union(lookup), golden.RUN_DATE)
    assert _by_account(doubled) == base


def test_cap_keeps_rows_unchanged(spark):
    txns, accounts, lookup = golden.frames(spark)
    full = _by_account(jobs.history_features(txns, accounts, lookup))
    capped = _by_account(jobs.history_features(txns, accounts, lookup, cap=10))
    assert capped == {k: v for k, v in full.items() if k < 10}
    assert 200 in full


def test_fwnumthigh_is_sum(spark):
    txns, accounts, lookup = golden.frames(spark)
    for r in jobs.history_features(txns, accounts, lookup).collect():
        assert r.fwnumthigh == r.fwnumcash + r.fwmccnumth

from __future__ import annotations

import datetime as dt

import golden
import pytest
from oracle_compare import normalized

from firstweek.plans import feature_table as ft
from firstweek.plans import jobs, replay


def test_backfill_then_daily_is_idempotent(spark, scratch):
    txns, accounts, lookup = golden.frames(spark)
    table = f"{scratch}/features"
    history = jobs.history_features(txns, accounts, lookup)
    cutover = dt.date(2024, 1, 31)
    written = ft.backfill(spark, history, table, cutover).collect()
    assert {r.account_id for r in written} == {10, 11}
    assert ft.read_cutover(spark, table) == cutover
    before = normalized(ft.read_features(spark, table).collect())
    ft.backfill(spark, history, table, cutover)
    assert normalized(ft.read_features(spark, table).collect()) == before

    run = dt.date(2024, 4, 8)
    daily = jobs.daily_features(txns, accounts, lookup, run)
    ft.load_day(spark, daily, table, run)
    once = normalized(ft.read_features(spark, table).collect())
    ft.load_day(spark, daily, table, run)
    assert normalized(ft.read_features(spark, table).collect()) == once
    want = normalized(history.where("seventh_tran_date <= DATE'2024-01-31'").collect() + daily.collect())
    assert once == want


def test_daily_refuses_backfilled_dates(spark, scratch):
    txns, accounts, lookup = golden.frames(spark)
    table = f"{scratch}/features"
    ft.backfill(spark, jobs.history_features(txns, accounts, lookup), table, dt.date(2024, 4, 7))
    before = normalized(ft.read_features(spark, table).collect())
    with pytest.raises(ft.CutoverError):
        ft.load_day(spark, jobs.daily_features(txns, accounts, lookup, dt.date(2024, 4, 8)), table, dt.date(2024, 4, 8))
    assert normalized(ft.read_features(spark, table).collect()) == before


def test_empty_result_clears_the_date(spark, scratch):
    txns, accounts, lookup = golden.frames(spark)
    table = f"{scratch}/features"
    run = dt.date(2024, 4, 8)
    ft.load_day(spark, jobs.daily_features(txns, accounts, lookup, run), table, run)
    assert ft.read_features(spark, table).count() > 0
    # the same day recomputed with no postings: the partition must end up empty
    ft.load_day(spark, jobs.daily_features(txns.limit(0), accounts, lookup, run), table, run)
    assert ft.read_features(spark, table).count() == 0


def test_replace_dates_matches_replay(spark, scratch):
    txns, accounts, lookup = golden.frames(spark)
    table = f"{scratch}/features"
    ends = [dt.date(2024, 4, d) for d in range(1, 12)]
    rows = replay.replay_ends(txns, accounts, lookup, ends[0], ends[-1])
    ft.replace_dates(spark, ft.stage(spark, rows), table, ends)
    assert normalized(ft.read_features(spark, table).collect()) == normalized(rows.collect())

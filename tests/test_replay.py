"""The one-pass replays equal running the daily job once per date."""

from __future__ import annotations

import datetime as dt
import os

import golden
from oracle_compare import normalized
from pyspark.sql import functions as F

from firstweek.plans import jobs, replay
from firstweek.sources import tables


def _loop(txns, accounts, lookup, first, last):
    rows = []
    day = first
    while day <= last:
        rows += jobs.daily_features(txns, accounts, lookup, day).collect()
        day += dt.timedelta(days=1)
    return rows


def test_replay_equals_loop_on_golden(spark):
    txns, accounts, lookup = golden.frames(spark)
    first, last = dt.date(2024, 1, 1), dt.date(2024, 4, 20)
    got = replay.replay_daily(txns, accounts, lookup, first, last).collect()
    assert normalized(got) == normalized(_loop(txns, accounts, lookup, first, last))
    # account 5 posts before and after opening: emitted for the week ending 04-07 only once here
    assert sum(1 for r in got if r.account_id == 5) == 1


def test_replay_equals_loop_on_tables(spark, data_dir):
    txns, accounts, lookup = tables.read_inputs(spark, os.path.join(data_dir, "sf0.001"))
    first, last = dt.date(2024, 2, 1), dt.date(2024, 2, 20)
    got = replay.replay_daily(txns, accounts, lookup, first, last).collect()
    assert normalized(got) == normalized(_loop(txns, accounts, lookup, first, last))


def test_as_loaded_equals_loop_over_loaded_rows(spark):
    """A posting loaded after its run is ignored by that run only."""
    txns, accounts, lookup = golden.frames(spark)
    # account 1's 04-04 cash advance is (made up to be) loaded on 04-20, after the 04-08 run
    late = txns.withColumn(
        "load_ts",
        F.when(
            (txns.account_id == 1) & (txns.transaction_date == dt.date(2024, 4, 4)),
            F.lit(dt.datetime(2024, 4, 20, 1, 0)),
        ).otherwise(txns.load_ts),
    )
    run = dt.date(2024, 4, 8)
    got = {r.account_id: r for r in replay.replay_daily_as_loaded(late, accounts, lookup, run, run).collect()}
    full = {r.account_id: r for r in replay.replay_daily(late, accounts, lookup, run, run).collect()}
    assert full[1].fwnumcash == 1 and got[1].fwnumcash == 0
    assert {k: v for k, v in got.items() if k != 1} == {k: v for k, v in full.items() if k != 1}


def test_restate_returns_only_affected_dates(spark):
    txns, accounts, lookup = golden.frames(spark)
    rows, dates = replay.restate_late_rows(txns, accounts, lookup, dt.datetime(2024, 4, 5), dt.date(2024, 4, 7))
    # rows loaded after 04-05 are dated 04-04 .. ; affected ends are 04-04 .. 04-07
    assert dates == [dt.date(2024, 4, d) for d in range(4, 8)]
    assert {r.seventh_tran_date for r in rows.collect()} <= set(dates)

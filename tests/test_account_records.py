"""How account records are attached to the days on which accounts posted."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from firstweek import schemas
from firstweek.operators import weeks
from firstweek.plans import jobs, replay
from firstweek.streaming.daily_stream import DAYS

RECORDS = "account_id long, date_open date, original_credit_limit decimal(18,2)"


def test_several_opening_dates_give_one_row(spark):
    days = spark.createDataFrame([(1, Decimal(10), None, 0, 0, 1, 2, dt.date(2024, 1, 10))], DAYS)
    opened = [(dt.date(2024, 1, 1), 100), (dt.date(2024, 1, 1), 200), (dt.date(2023, 12, 20), 50), (dt.date(2023, 12, 20), 50)]
    accounts = spark.createDataFrame([(1, day, Decimal(limit)) for day, limit in opened], RECORDS)
    end = dt.date(2024, 1, 16)
    daily = weeks.account_days(days, accounts, distinct_accounts=True)
    expected = (1, end, 21, Decimal(30), Decimal(15), 3, 0, 3)
    assert [tuple(r) for r in replay.replay_from_days(daily, end, end).collect()] == [expected]
    assert [tuple(r) for r in jobs.daily_from_days(daily, end).collect()] == [expected]
    history = weeks.history_features_from_days(weeks.account_days(days, accounts))
    assert [tuple(r) for r in history.collect()] == [(1, end, 21, Decimal(40), Decimal(20), 4, 0, 4)]


def _empty_inputs(spark):
    return [spark.createDataFrame([], s) for s in (schemas.TRANSACTIONS, schemas.ACCOUNTS, schemas.LOOKUP)]


def test_days_are_grouped_once(spark):
    plan = jobs.history_features(*_empty_inputs(spark))._jdf.queryExecution().analyzed().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate [account_id#" in line and "transaction_date#" in line.split("]")[0]]
    assert len(grouped) == 1


def test_account_records_are_not_broadcast(spark):
    days = spark.createDataFrame([], DAYS)
    plan = weeks.account_days(days, spark.createDataFrame([], RECORDS).unionByName(spark.createDataFrame([(1, None, None)], RECORDS)))
    text = plan._jdf.queryExecution().optimizedPlan().toString()
    assert "rightHint=(strategy=merge)" in text

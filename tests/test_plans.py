"""Plan shape: filters reach the scan, columns are pruned, and no Python or cartesian stage appears."""

from __future__ import annotations

import os

from firstweek.plans import jobs, replay, runs
from firstweek.sources import tables

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


def _txn_scan(plan: str) -> str:
    return next(line for line in plan.splitlines() if "card_transactions.parquet" in line)


def _inputs(spark, data_dir):
    return tables.read_inputs(spark, os.path.join(data_dir, "sf0.001"))


def test_history_plan(spark, data_dir):
    plan = _plan(jobs.history_features(*_inputs(spark, data_dir)))
    for word in FORBIDDEN:
        assert word not in plan
    read_schema = _txn_scan(plan).split("ReadSchema:")[1]
    for unused in ("load_ts", "transaction_reference_number", "time_post", "transaction_id"):
        assert unused not in read_schema


def test_daily_date_filter_reaches_scan(spark, data_dir):
    plan = _plan(jobs.daily_features(*_inputs(spark, data_dir), run_date="2024-03-02"))
    for word in FORBIDDEN:
        assert word not in plan
    scan = _txn_scan(plan)
    assert "GreaterThanOrEqual(transaction_date,2023-11-26)" in scan.split("PushedFilters:")[1]
    assert "LessThanOrEqual(transaction_date,2024-03-01)" in scan.split("PushedFilters:")[1]


def test_replay_plan(spark, data_dir):
    plan = _plan(replay.replay_daily(*_inputs(spark, data_dir), "2024-01-01", "2024-03-31"))
    for word in FORBIDDEN:
        assert word not in plan
    assert "GreaterThanOrEqual(transaction_date" in plan


def test_extract_checks_pick_postings_before_any_shuffle(spark, data_dir):
    tables_dir = os.path.join(data_dir, "sf0.001")
    for run in (runs.run_qa_extract_reconcile, runs.run_qa_feature_check):
        lines = _plan(run(spark, tables_dir)).splitlines()
        scan = next(i for i, line in enumerate(lines) if "card_transactions.parquet" in line)
        depth = lambda i: len(lines[i]) - len(lines[i].lstrip(" :+-*()0123456789"))
        above = [lines[i] for i in range(scan) if depth(i) < min(depth(k) for k in range(i + 1, scan + 1))]
        steps = [line for line in reversed(above) if "Exchange" in line or "LeftSemi" in line]
        assert "LeftSemi" in steps[0]


def test_rule_effects_read_postings_twice(spark, data_dir):
    plan = _plan(runs.run_feature_rule_effects(spark, os.path.join(data_dir, "sf0.001")))
    assert plan.count("card_transactions.parquet") == 2


def test_lookup_is_broadcast(spark, data_dir):
    plan = _plan(jobs.history_features(*_inputs(spark, data_dir)))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_postings_are_reduced_before_account_keyed_steps(spark, data_dir):
    """A heavy account never reaches the per-account window or join as raw postings."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(jobs.history_features(*_inputs(spark, data_dir)))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    lines = plan.splitlines()
    window = next(i for i, line in enumerate(lines) if "Window [" in line)
    scan = next(i for i in range(window, len(lines)) if "card_transactions.parquet" in lines[i])
    between = lines[window:scan]
    day_aggs = [line for line in between if "HashAggregate(keys=[account_id" in line and "transaction_date" in line]
    assert len(day_aggs) == 2  # final and partial account-day totals; days are not grouped again after the account join
    join = next(i for i, line in enumerate(between) if "SortMergeJoin [account_id" in line)
    assert all(between.index(line) > join for line in day_aggs)
    first_shuffle = next(line for line in reversed(between) if "Exchange hashpartitioning(" in line)
    assert "account_id" in first_shuffle and "transaction_date" in first_shuffle

"""Late postings: the whole feature table ends as if they had been there from the start."""

from __future__ import annotations

import datetime as dt

import golden
import pytest
from oracle_compare import normalized
from pyspark.sql import functions as F

from firstweek.plans import feature_table as ft
from firstweek.plans import jobs, late_rows, replay, runs

CUTOVER, LAST_RUN, LOADED = dt.date(2024, 3, 31), dt.date(2024, 4, 14), dt.datetime(2024, 6, 1)


def fresh_table(spark, inputs, table):
    """A backfill and all daily runs."""
    ft.backfill(spark, jobs.history_features(*inputs), table, CUTOVER)
    ends = [CUTOVER + dt.timedelta(days=k) for k in range(1, (LAST_RUN - CUTOVER).days)]
    ft.replace_dates(spark, ft.stage(spark, replay.replay_ends(*inputs, ends[0], ends[-1])), table, ends)
    return normalized(ft.read_features(spark, table).collect())


def test_restated_table_equals_a_fresh_one(spark, scratch):
    txns, accounts, lookup = golden.frames(spark)
    first = txns.groupBy("account_id").agg(F.min("transaction_date").alias("first"))
    # made up: each account's first day arrives late, an earlier posting too, and copies of some others
    late = txns.join(first, "account_id").where("transaction_date = first").select(*txns.columns)
    earlier = late.where("account_id % 2 = 0").withColumn("transaction_date", F.date_sub("transaction_date", 9))
    copies = txns.where("account_id % 3 = 0")
    undated = txns.where("account_id = 1").withColumn("transaction_date", F.lit(None).cast("date"))
    late = late.unionByName(earlier).unionByName(copies).unionByName(undated).withColumn("load_ts", F.lit(LOADED + dt.timedelta(days=1)))
    early = txns.join(first, "account_id").where("transaction_date > first").select(*txns.columns)
    everything = early.unionByName(late)
    table = f"{scratch}/features"
    old = fresh_table(spark, (early, accounts, lookup), table)
    new = fresh_table(spark, (everything, accounts, lookup), f"{scratch}/fresh")
    changes = late_rows.restate_feature_table(everything, accounts, lookup, table, LOADED, LAST_RUN).collect()
    assert normalized(ft.read_features(spark, table).collect()) == new
    assert ft.read_cutover(spark, table) == CUTOVER
    keyed = lambda rows: {r[:2]: r for r in rows}
    gone, came = keyed(old - new), keyed(new - old)
    kinds = {k: "changed" if k in gone and k in came else "added" if k in came else "removed" for k in gone | came}
    assert normalized([r[:3] for r in changes]) == normalized([(*k, kind) for k, kind in kinds.items()])
    assert {"added", "removed"} <= set(kinds.values())
    again = late_rows.restate_feature_table(everything, accounts, lookup, table, LOADED, LAST_RUN)
    assert again.count() == 0
    with pytest.raises(ft.CutoverError):
        late_rows.restate_feature_table(everything, accounts, lookup, f"{scratch}/none", LOADED, LAST_RUN)


def test_daily_restatement_leaves_backfilled_rows_alone(spark, data_dir, scratch):
    tables_dir, table = f"{data_dir}/sf0.001", f"{scratch}/features"
    before = normalized(runs.run_backfill_history(spark, tables_dir, table=table).collect())
    assert before
    runs.run_restate_late_rows(spark, tables_dir, load_cutoff=dt.datetime(2024, 4, 1), table=table)
    after = ft.read_features(spark, table).where(F.col("seventh_tran_date") <= F.lit(runs.CUTOVER))
    assert normalized(after.collect()) == before


def test_many_dates_are_cleared_in_one_write(spark, scratch):
    rows = [(k, dt.date(2023, 1, 1) + dt.timedelta(days=k), 0, None, None, 0, 0, 0) for k in range(150)]
    features, table = spark.createDataFrame(rows, ft.schemas.FEATURES), f"{scratch}/features"
    dates = [r[1] for r in rows]
    ft.replace_dates(spark, features, table, dates)
    jobs_of = lambda group: len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
    counts = []
    for group, cleared in [("one", dates[:1]), ("many", dates[1:])]:
        spark.sparkContext.setJobGroup(group, group)
        ft.replace_dates(spark, features.limit(0), table, cleared)
        counts.append(jobs_of(group))
    spark.sparkContext.setJobGroup("rest", "rest")
    assert ft.read_features(spark, table).count() == 0 and ft.existing_dates(spark, table) == []
    assert counts[1] <= counts[0]

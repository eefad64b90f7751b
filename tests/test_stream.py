"""The incremental stream ends equal to the one-pass replay, across a restart and a redelivered batch."""

from __future__ import annotations

import datetime as dt

import golden
from oracle_compare import normalized
from pyspark.sql import functions as F

from firstweek.plans import feature_table, replay
from firstweek.streaming import daily_stream

FIRST_END, CLOSED_END = dt.date(2024, 3, 25), dt.date(2024, 4, 12)


def _write_load_days(txns, folder):
    days = sorted({r.d for r in txns.select(F.to_date("load_ts").alias("d")).distinct().collect()})
    for day in days:
        txns.where(F.to_date("load_ts") == F.lit(day)).write.parquet(f"{folder}/load_day={day}")
    return days


def test_stream_equals_replay_after_restart(spark, scratch):
    txns, accounts, lookup = golden.frames(spark)
    # made up: account 3's posting arrives very late, after its week closed
    txns = txns.withColumn(
        "load_ts",
        F.when(F.col("account_id") == 3, F.lit(dt.datetime(2024, 4, 11, 1, 0))).otherwise(F.col("load_ts")),
    )
    source, landed, table, ck = (f"{scratch}/{n}" for n in ("in", "landed", "features", "ck"))
    early = txns.where(F.col("load_ts") < F.lit(dt.datetime(2024, 4, 3)))
    _write_load_days(early, source)
    args = (spark, source, accounts, lookup, landed, table, ck, FIRST_END, CLOSED_END)
    daily_stream.stream_daily(*args, max_files_per_batch=2)
    # restart with the remaining files
    _write_load_days(txns.where(F.col("load_ts") >= F.lit(dt.datetime(2024, 4, 3))), source)
    daily_stream.stream_daily(*args, max_files_per_batch=2)
    want = replay.replay_ends(txns, accounts, lookup, FIRST_END, CLOSED_END)
    got = feature_table.read_features(spark, table)
    assert normalized(got.collect()) == normalized(want.collect())

    # a batch delivered again (same id) leaves the table unchanged
    handler = daily_stream.make_batch_handler(spark, accounts, lookup, landed, table, FIRST_END, CLOSED_END)
    handler(spark.read.parquet(f"{source}/load_day=2024-04-02").select(*txns.columns), 0)
    assert normalized(feature_table.read_features(spark, table).collect()) == normalized(want.collect())


def test_a_date_gets_one_file_a_batch(spark, scratch):
    txns, accounts, lookup = golden.frames(spark)
    landed = f"{scratch}/landed"
    handler = daily_stream.make_batch_handler(spark, accounts, lookup, landed, f"{scratch}/features", FIRST_END, CLOSED_END)
    handler(txns.union(txns).repartition(4), 0)
    for folder in (landed, f"{landed}-days"):
        files = spark.read.parquet(folder).select("transaction_date", "_metadata.file_path").distinct()
        assert files.groupBy("transaction_date").count().where("count > 1").isEmpty()

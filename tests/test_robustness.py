"""Late files, secrets in logs, uneven tables, time zones and mixed profiles. All rows are made up."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from dataclasses import replace

import golden
from pyspark.sql import functions as F

from firstweek import profiles, schemas
from firstweek.functions import crypto
from firstweek.operators import prepare, quality, reconcile
from firstweek.plans import jobs, replay, runs
from firstweek.sources import landing


def test_old_files_are_landed_after_newer_ones(spark, scratch):
    txns, _, _ = golden.frames(spark)
    source, table, checkpoint = (f"{scratch}/{name}" for name in ("source", "table", "checkpoint"))
    txns.coalesce(1).write.parquet(f"{source}/new")
    landing.land_files(spark, source, table, checkpoint)
    txns.coalesce(1).write.parquet(f"{source}/old")
    month_ago = dt.datetime.now().timestamp() - 30 * 86_400
    for name in os.listdir(f"{source}/old"):
        os.utime(f"{source}/old/{name}", (month_ago, month_ago))
    landing.land_files(spark, source, table, checkpoint)
    assert landing.read_landed(spark, table).count() == 2 * txns.count()


def test_key_stays_out_of_plans(spark):
    key = b"made-up key 1234"
    values = spark.createDataFrame([("Ann",), (None,)], "v string").select(crypto.encrypt_value(F.col("v"), key).alias("v"))
    opened = crypto.decrypt_columns(values, ["v"], key)
    assert [r.v for r in opened.collect()] == ["Ann", None]
    plan = opened._jdf.queryExecution().toString()
    assert key.decode() not in plan and key.hex().upper() not in plan.upper()


def test_load_days_do_not_depend_on_the_time_zone(spark, data_dir):
    txns = spark.read.schema(schemas.TRANSACTIONS).parquet(f"{data_dir}/sf0.001/card_transactions.parquet")
    late = lambda: sorted(quality.late_arrivals(txns).collect())
    seen = lambda: txns.groupBy(replay.visible_from().alias("day")).count().orderBy("day").collect()
    after = lambda: sorted(replay.late_row_dates(txns, runs.LOAD_CUTOFF, runs.LAST_CLOSED_END).collect())
    utc = late(), seen(), after()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert (late(), seen(), after()) == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_history_can_subtract_credits(spark):
    tables = golden.frames(spark)
    added = {r.account_id: r for r in jobs.history_features(*tables).collect()}
    subtracting = replace(profiles.HISTORY, credit_sign=-1)
    subtracted = {r.account_id: r for r in jobs.history_features(*tables, profile=subtracting).collect()}
    assert added.keys() == subtracted.keys()
    assert all(subtracted[a].fwamtprch <= added[a].fwamtprch for a in added)
    assert any(subtracted[a].fwamtprch < added[a].fwamtprch for a in added)


def test_copies_removed_before_or_after_the_join(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    before = runs.run_dedupe_transactions(spark, tables)
    after = prepare.dedupe_transactions(runs.run_attach_accounts(spark, tables))
    assert before.count() == after.count() and before.exceptAll(after).isEmpty()


def test_unreadable_is_not_missing(spark):
    _, accounts, lookup = golden.frames(spark)
    day, loaded = dt.date(2024, 4, 1), dt.datetime(2024, 4, 2)
    txns = spark.createDataFrame(
        [(1, day, None, 1, 0, 0, None, None, "r", 1, "10:00:00", loaded), (1, day, 5, 1, 0, 0, None, None, "r", 2, "10:00:00", loaded)],
        schema="account_id long, transaction_date date, transaction_amount int, output_transaction_code_internal int, "
        "transaction_category int, terms_balance int, merchant_sic_class_code int, debit_credit_indicator string, "
        "transaction_reference_number string, transaction_id long, time_post string, load_ts timestamp",
    ).withColumn("transaction_amount", F.col("transaction_amount").cast("decimal(18,2)"))
    row = lambda a, amount, mcc, side: (a, "1", "2024-04-01", amount, None, None, "1", "0", "0", mcc, side, "qa")
    extract = spark.createDataFrame([row(0, "5,0", None, None), row(1, "5.00", "x", None), row(2, "5.00", "", "")], schemas.EXTRACT)
    found = {r.a: (r.parsed, r.matching_postings) for r in reconcile.qa_extract_reconcile(extract, txns, accounts, lookup).collect()}
    assert found == {0: (False, 0), 1: (False, 0), 2: (True, 1)}

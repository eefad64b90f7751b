"""Bringing the whole feature table, backfilled weeks included, up to date after postings arrived late."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstweek import profiles
from firstweek.functions.columns import as_date, loaded_after
from firstweek.plans import feature_table, jobs, replay


def late_accounts(txns: DataFrame, load_cutoff: dt.datetime) -> DataFrame:
    """Accounts (account_id) with a dated posting that was loaded after ``load_cutoff`` (UTC)."""
    late = txns.where(loaded_after(load_cutoff) & F.col("transaction_date").isNotNull())
    return late.select("account_id").distinct()


def restate_feature_table(
    txns: DataFrame, accounts: DataFrame, lookup: DataFrame, table: str, load_cutoff: dt.datetime, last_run
) -> DataFrame:
    """Make ``table`` hold what a backfill and daily runs up to ``last_run`` give over all of ``txns``; returns the changes.

    ``table`` holds their rows over the postings loaded up to ``load_cutoff``, and the backfill's cutover. Weeks
    up to the cutover follow the history rules: a late posting can move an account's week to another date, past
    the cutover even, and the old row is then removed. Later weeks follow the daily rules. An account's rows
    depend on its own postings only, so just the accounts with late postings are computed again. See
    ``feature_table.bring_up_to_date`` for the result. Running it again changes nothing.
    """
    spark = txns.sparkSession
    cutover = feature_table.read_cutover(spark, table)
    if cutover is None:
        raise feature_table.CutoverError(f"no backfill is recorded with {table}")
    late = feature_table.stage(spark, late_accounts(txns, load_cutoff))
    last_end = as_date(last_run) - dt.timedelta(days=profiles.REPORTING_LAG_DAYS)
    rows = jobs.history_features(txns, accounts, lookup, only=late).where(F.col(feature_table.PARTITION) <= F.lit(cutover))
    if last_end > cutover:
        rows = rows.unionByName(replay.replay_ends(txns, accounts, lookup, cutover + dt.timedelta(days=1), last_end, only=late))
    return feature_table.bring_up_to_date(spark, rows, table, late, None, max(last_end, cutover))

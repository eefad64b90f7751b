"""Bringing the daily feature table up to date after account records were added or corrected."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from firstweek import profiles
from firstweek.functions.columns import as_date
from firstweek.operators import prepare
from firstweek.plans import feature_table, replay


def corrected_accounts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Accounts (account_id) whose different (date_open, original_credit_limit) records are not the same in both files."""
    before, after = (prepare.account_attributes(file, distinct=True) for file in (old, new))
    return before.subtract(after).unionByName(after.subtract(before)).select("account_id").distinct()


def restate_account_corrections(
    txns: DataFrame, old_accounts: DataFrame, new_accounts: DataFrame, lookup: DataFrame, table: str, first_run, last_run
) -> DataFrame:
    """Make the feature table hold what daily runs first_run..last_run give with ``new_accounts``; returns the changes.

    ``table`` holds those runs' rows with ``old_accounts``. Features depend on an account's own records and
    postings only, so just the corrected accounts are computed again. One row per (account_id,
    seventh_tran_date) that is ``added``, ``removed`` or ``changed``, with the new values, null if removed.
    Only dates with changes are rewritten. Refused if the backfill owns one of the dates.
    """
    spark = txns.sparkSession
    first_end = feature_table.check_day(feature_table.read_cutover(spark, table), first_run)
    last_end = as_date(last_run) - dt.timedelta(days=profiles.REPORTING_LAG_DAYS)
    corrected = feature_table.stage(spark, corrected_accounts(old_accounts, new_accounts))
    after = replay.replay_ends(txns, new_accounts, lookup, first_end, last_end, only=corrected)
    return feature_table.bring_up_to_date(spark, after, table, corrected, first_end, last_end)

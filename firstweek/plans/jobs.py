"""The two feature jobs: history (backfill over all postings) and daily (one run date).

Both build one lazy plan: scan -> classify against the broadcast lookup -> qualifying filter ->
per-account-day totals (partial aggregation before the shuffle) -> account records -> per-account
anchors -> features.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstweek import profiles
from firstweek.functions.columns import as_date
from firstweek.operators import prepare, weeks

DAY_INPUT_COLUMNS = [
    "account_id",
    "transaction_date",
    "transaction_amount",
    "tran_code",
    "tran_cat_code",
    "tran_terms_bal",
    "merchant_category_code",
    "debit_credit_indicator",
]


def qualifying_days(
    std: DataFrame,
    lookup: DataFrame,
    profile: profiles.Profile,
) -> DataFrame:
    """Per-account-day totals of qualifying postings, before account records are attached."""
    if profile.dedupe_transactions:
        # Distinct postings joined to distinct account rows equal the distinct rows of the joined
        # table, so copies are removed here, before anything is keyed by account.
        std = std.distinct()
    classified = prepare.classify(
        std.select(*DAY_INPUT_COLUMNS), lookup, dedupe_lookup=profile.dedupe_lookup
    )
    return weeks.posting_days(prepare.qualifying(classified))


def history_account_days(
    txns: DataFrame,
    accounts: DataFrame,
    lookup: DataFrame,
    cap: int | None = None,
    profile: profiles.Profile = profiles.HISTORY,
    only: DataFrame | None = None,
) -> DataFrame:
    std = prepare.only_accounts(prepare.limit_accounts(prepare.standardize(txns), cap), only)
    std = std.where(F.col("transaction_date").isNotNull())
    days = qualifying_days(std, lookup, profile)
    return weeks.account_days(days, accounts, distinct_accounts=profile.dedupe_transactions)


def history_features(
    txns: DataFrame,
    accounts: DataFrame,
    lookup: DataFrame,
    cap: int | None = None,
    profile: profiles.Profile = profiles.HISTORY,
    only: DataFrame | None = None,
) -> DataFrame:
    """First-week features for every account with qualifying postings over all history.

    All postings count, copies included; repeated account or lookup rows multiply postings. The anchor
    moves to the first use in the opening period; the week is every qualifying posting up to anchor + 6.
    ``cap`` keeps only postings of accounts with ``account_id < cap``. ``profile`` says how credits count,
    which copies are removed and whether the anchor moves; give both jobs the same ``credit_sign`` if their rows share a table.
    ``only`` (account_id) names the accounts to compute; without it all are.
    """
    days = history_account_days(txns, accounts, lookup, cap, profile, only)
    return weeks.history_features_from_days(days, profile)


def daily_account_days(
    txns: DataFrame,
    accounts: DataFrame,
    lookup: DataFrame,
    start: dt.date,
    end: dt.date,
    cap: int | None = None,
    profile: profiles.Profile = profiles.DAILY,
    only: DataFrame | None = None,
) -> DataFrame:
    """Deduplicated account-day totals of qualifying postings dated start..end (daily rules).

    ``only`` (account_id) names the accounts to keep; they are picked after postings are reduced to days.
    """
    std = prepare.standardize(prepare.limit_accounts(prepare.between_dates(txns, start, end), cap))
    days = qualifying_days(std, lookup, profile)
    if only is not None:
        days = days.join(only, "account_id", "left_semi")
    return weeks.account_days(days, accounts, distinct_accounts=True)


def daily_from_days(days: DataFrame, end: dt.date, credit_sign: int = profiles.DAILY.credit_sign) -> DataFrame:
    """Daily features for end date ``end`` from the lookback's account-day rows."""
    per_account = days.groupBy("account_id").agg(
        F.min("transaction_date").alias("first_date"),
        F.max("young").alias("young"),
        F.min("opened").alias("opened"),
        F.max("limit_max").alias("credit_limit"),
        *[F.sum(c).alias(c) for c in weeks.TOTAL_COLUMNS],
    )
    cohort = per_account.where(
        (F.col("first_date") == F.lit(end - dt.timedelta(days=profiles.WEEK_DAYS))) & F.col("young")
    )
    totals = cohort.select(
        "*",
        F.lit(end).alias("seventh_tran_date"),
        F.coalesce(F.datediff("first_date", "opened"), F.lit(0)).alias("days_to_ftran"),
    )
    return weeks.features(totals, credit_sign)


def daily_features(
    txns: DataFrame,
    accounts: DataFrame,
    lookup: DataFrame,
    run_date: dt.date | str | None = None,
    cap: int | None = None,
    profile: profiles.Profile = profiles.DAILY,
) -> DataFrame:
    """Features for new accounts whose first qualifying week ended the day before ``run_date``.

    Reads only the 97-day lookback; repeated postings and lookup rows are removed. An account is emitted
    when its earliest qualifying date in the lookback is end - 6 and some qualifying posting is at most
    90 days after opening. Purchase credits are subtracted. ``run_date`` defaults to today's date.
    """
    run = as_date(run_date) if run_date is not None else dt.date.today()
    start, end = prepare.lookback_bounds(run)
    days = daily_account_days(txns, accounts, lookup, start, end, cap, profile)
    return daily_from_days(days, end, profile.credit_sign)


def daily_cohort(txns: DataFrame, accounts: DataFrame, lookup: DataFrame, run_date) -> DataFrame:
    """Accounts the daily job emits for ``run_date``: (account_id, first_date = end - 6)."""
    start, end = prepare.lookback_bounds(run_date)
    days = daily_account_days(txns, accounts, lookup, start, end)
    first = end - dt.timedelta(days=profiles.WEEK_DAYS)
    per_account = days.groupBy("account_id").agg(
        F.min("transaction_date").alias("first_date"), F.max("young").alias("young")
    )
    return per_account.where((F.col("first_date") == F.lit(first)) & F.col("young")).select(
        "account_id", "first_date"
    )

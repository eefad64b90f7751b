"""Daily runs over a range of run dates, computed in one pass.

The daily job for run date r (end e = r - 1) emits an account exactly when some qualifying date d = e - 6
has no qualifying date in the 90 days before it (d - 90 .. d - 1) and one of the week's postings is at
most 90 days after opening; its week is d .. d + 6. So the union over many run dates follows from
per-account range windows over the account-day rows, ordered by date: one look back 90 days and one
look forward 6 days. An account has at most one account-day row per calendar day and opening date, so every
window partition is bounded by the calendar, however many postings the account has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firstweek import profiles
from firstweek.functions.columns import as_date, in_opening_period, loaded_after, utc_date
from firstweek.operators import prepare, weeks
from firstweek.plans import jobs

DAY_NUMBER = "day_number"


def _day_number(col: str = "transaction_date"):
    return F.datediff(F.col(col), F.lit(dt.date(1970, 1, 1)))


def replay_from_days(days: DataFrame, first_end: dt.date, last_end: dt.date) -> DataFrame:
    """Union of daily features for end dates first_end..last_end from deduplicated account-day rows."""
    ordered = Window.partitionBy("account_id").orderBy(DAY_NUMBER)
    before = ordered.rangeBetween(-profiles.OPENING_PERIOD_DAYS, -1)
    week = ordered.rangeBetween(0, profiles.WEEK_DAYS)
    with_num = days.withColumn(DAY_NUMBER, _day_number())
    starts = with_num.select(
        "account_id",
        "transaction_date",
        F.max(DAY_NUMBER).over(before).alias("recent"),
        F.max("young").over(week).alias("young"),
        F.min("opened").over(week).alias("opened"),
        F.max("limit_max").over(week).alias("credit_limit"),
        *[F.sum(c).over(week).alias(c) for c in weeks.TOTAL_COLUMNS],
    )
    lo = first_end - dt.timedelta(days=profiles.WEEK_DAYS)
    hi = last_end - dt.timedelta(days=profiles.WEEK_DAYS)
    emitted = starts.where(
        F.col("recent").isNull()
        & F.col("young")
        & F.col("transaction_date").between(F.lit(lo), F.lit(hi))
    ).distinct()  # a day with several opening dates has equal rows by now
    totals = emitted.select(
        "*",
        F.date_add("transaction_date", profiles.WEEK_DAYS).alias("seventh_tran_date"),
        F.coalesce(F.datediff("transaction_date", "opened"), F.lit(0)).alias("days_to_ftran"),
    )
    return weeks.features(totals, profiles.DAILY.credit_sign)


def replay_ends(
    txns: DataFrame,
    accounts: DataFrame,
    lookup: DataFrame,
    first_end: dt.date,
    last_end: dt.date,
    cap: int | None = None,
    only: DataFrame | None = None,
) -> DataFrame:
    """Daily features for every end date first_end..last_end (run dates one day later).

    ``only`` (account_id) names the accounts to compute; without it all are.
    """
    start = first_end - dt.timedelta(days=profiles.LOOKBACK_DAYS)
    days = jobs.daily_account_days(txns, accounts, lookup, start, last_end, cap, only=only)
    return replay_from_days(days, first_end, last_end)


def replay_daily(
    txns: DataFrame,
    accounts: DataFrame,
    lookup: DataFrame,
    first_run,
    last_run,
    cap: int | None = None,
) -> DataFrame:
    """Union of daily_features for every run date first_run..last_run, in one pass.

    Keyed by (account_id, seventh_tran_date); seventh_tran_date = run date - 1 names the run.
    """
    lag = dt.timedelta(days=profiles.REPORTING_LAG_DAYS)
    return replay_ends(txns, accounts, lookup, as_date(first_run) - lag, as_date(last_run) - lag, cap)


# ---------------------------------------------------------------------------------------------
# Replays that respect when rows were loaded.


def visible_from(load_ts: str = "load_ts", run_time: dt.time = dt.time(6, 0)):
    """First run date whose run (at ``run_time``) sees a row: the day after the date of load_ts - run_time."""
    seconds = run_time.hour * 3600 + run_time.minute * 60 + run_time.second
    shifted = F.col(load_ts) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds))
    return F.date_add(utc_date(shifted), 1)


def _visible_days(
    txns: DataFrame,
    accounts: DataFrame,
    lookup: DataFrame,
    start: dt.date,
    end: dt.date,
    run_time: dt.time,
) -> DataFrame:
    """Account-day-visibility rows: deduplicated qualifying postings grouped by (account, date, visible_from).

    A posting and its later reload are one row under the daily dedupe, visible from the earliest of
    their load days.
    """
    scan = prepare.between_dates(txns, start, end).withColumn("visible_from", visible_from(run_time=run_time))
    std = prepare.standardize(scan, extra=("visible_from",))
    keys = prepare.STANDARD_COLUMNS
    deduped = std.groupBy(*keys).agg(F.min("visible_from").alias("visible_from"))
    classified = prepare.classify(
        deduped.select(*jobs.DAY_INPUT_COLUMNS, "visible_from"), lookup, dedupe_lookup=True
    )
    q = prepare.qualifying(classified)
    exprs = weeks._total_exprs()
    days = q.groupBy("account_id", "transaction_date", "visible_from").agg(
        *[e.alias(n) for n, e in exprs.items()], F.count(F.lit(1)).alias("posting_rows")
    )
    attrs = prepare.account_attributes(accounts, distinct=True)
    joined = days.join(attrs, "account_id", "left")
    txn_date = F.col("transaction_date")
    date_open = F.col("date_open")
    return joined.groupBy("account_id", "transaction_date", "visible_from").agg(
        *[F.sum(c).alias(c) for c in weeks.TOTAL_COLUMNS],
        F.min(F.when(in_opening_period(txn_date, date_open), date_open)).alias("opened"),
        F.max(F.datediff(txn_date, date_open) <= profiles.OPENING_PERIOD_DAYS).alias("young"),
        F.max("original_credit_limit").alias("limit_max"),
    )


def replay_daily_as_loaded(
    txns: DataFrame,
    accounts: DataFrame,
    lookup: DataFrame,
    first_run,
    last_run,
    run_time: dt.time = dt.time(6, 0),
) -> DataFrame:
    """What each daily run from first_run to last_run saw when it ran at ``run_time``.

    A candidate week starting on d belongs to run d + 7. It is emitted when a posting dated d was visible
    to that run and no posting dated d - 90 .. d - 1 was; its totals use only the week's postings
    visible to that run. Candidates come from a per-account range window; each is expanded to its seven
    (account, day) keys and joined back to the visible day rows, so no account is gathered into one task
    beyond its calendar of days.
    """
    lag = dt.timedelta(days=profiles.REPORTING_LAG_DAYS)
    first_end, last_end = as_date(first_run) - lag, as_date(last_run) - lag
    start = first_end - dt.timedelta(days=profiles.LOOKBACK_DAYS)
    vdays = _visible_days(txns, accounts, lookup, start, last_end, run_time)

    run_offset = profiles.WEEK_DAYS + profiles.REPORTING_LAG_DAYS  # run date = d + 7
    per_day = vdays.groupBy("account_id", "transaction_date").agg(F.min("visible_from").alias("first_visible"))
    ordered = Window.partitionBy("account_id").orderBy(DAY_NUMBER)
    before = ordered.rangeBetween(-profiles.OPENING_PERIOD_DAYS, -1)
    per_day = per_day.withColumn(DAY_NUMBER, _day_number())
    run_of = F.date_add("transaction_date", run_offset)
    lo = first_end - dt.timedelta(days=profiles.WEEK_DAYS)
    hi = last_end - dt.timedelta(days=profiles.WEEK_DAYS)
    candidates = (
        per_day.select(
            "account_id",
            "transaction_date",
            "first_visible",
            F.min("first_visible").over(before).alias("blocking_visible"),
        )
        .where(F.col("transaction_date").between(F.lit(lo), F.lit(hi)))
        .where(F.col("first_visible") <= run_of)
        .where(F.col("blocking_visible").isNull() | (F.col("blocking_visible") > run_of))
        .select(F.col("account_id"), F.col("transaction_date").alias("week_start"))
    )
    expanded = candidates.select(
        "account_id",
        "week_start",
        F.explode(F.sequence(F.col("week_start"), F.date_add("week_start", profiles.WEEK_DAYS))).alias(
            "transaction_date"
        ),
    )
    week_rows = expanded.join(vdays, ["account_id", "transaction_date"]).where(
        F.col("visible_from") <= F.date_add("week_start", run_offset)
    )
    per_week = week_rows.groupBy("account_id", "week_start").agg(
        F.max("young").alias("young"),
        F.min("opened").alias("opened"),
        F.max("limit_max").alias("credit_limit"),
        *[F.sum(c).alias(c) for c in weeks.TOTAL_COLUMNS],
    )
    totals = per_week.where(F.col("young")).select(
        "*",
        F.date_add("week_start", profiles.WEEK_DAYS).alias("seventh_tran_date"),
        F.coalesce(F.datediff("week_start", "opened"), F.lit(0)).alias("days_to_ftran"),
    )
    return weeks.features(totals, profiles.DAILY.credit_sign)


# ---------------------------------------------------------------------------------------------
# Restating closed dates touched by late rows.


def late_row_dates(txns: DataFrame, load_cutoff: dt.datetime, last_closed_end: dt.date) -> DataFrame:
    """Distinct posting dates of rows loaded after ``load_cutoff`` (UTC) and dated on or before the last closed end."""
    return (
        txns.where(
            loaded_after(load_cutoff)
            & F.col("transaction_date").isNotNull()
            & (F.col("transaction_date") <= F.lit(last_closed_end))
        )
        .select("transaction_date")
        .distinct()
    )


def affected_end_dates(late_dates: DataFrame, last_closed_end: dt.date) -> DataFrame:
    """Every end date a late row dated d can change: d .. min(d + 96, last closed end)."""
    upper = F.least(F.date_add("transaction_date", profiles.LOOKBACK_DAYS), F.lit(last_closed_end))
    return late_dates.select(F.explode(F.sequence("transaction_date", upper)).alias("seventh_tran_date")).distinct()


def restate_late_rows(
    txns: DataFrame,
    accounts: DataFrame,
    lookup: DataFrame,
    load_cutoff: dt.datetime,
    last_closed_end,
) -> tuple[DataFrame, list[dt.date]]:
    """Daily features, over all rows, for every closed end date changed by rows loaded after the cutoff.

    Returns (rows, affected end dates). The date list is bounded by the calendar between the earliest
    late posting and the last closed end, so it is safe to bring to the driver; the rows stay distributed.
    """
    last_end = as_date(last_closed_end)
    affected = affected_end_dates(late_row_dates(txns, load_cutoff, last_end), last_end)
    dates = sorted(r.seventh_tran_date for r in affected.collect())
    if not dates:
        empty = replay_ends(txns, accounts, lookup, last_end, last_end).where(F.lit(False))
        return empty, []
    rows = replay_ends(txns, accounts, lookup, dates[0], last_end)
    keep = F.broadcast(txns.sparkSession.createDataFrame([(d,) for d in dates], "seventh_tran_date date"))
    return rows.join(keep, "seventh_tran_date", "left_semi").select(*rows.columns), dates

"""Per-account first-week computation.

Postings are first reduced to one row per (account, posting date) holding the conditional totals the
features need. Spark does that reduction map-side (partial aggregation), so an account holding a large
share of all postings never lands whole in one task: each task ships at most one row per account and
day. Only these small account-day rows are joined to account records and windowed per account, and an
account has at most one of them per calendar day and opening date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firstweek import profiles
from firstweek.functions.columns import (
    MONEY,
    count_where,
    in_opening_period,
    is_credit,
    is_debit,
    is_listed_merchant_debit,
    pct_of_limit,
)
from firstweek.operators.prepare import account_attributes

TOTAL_COLUMNS = [
    "purchase_debit",
    "purchase_credit",
    "cash_debit_count",
    "cash_credit_count",
    "mcc_debit_count",
]


def _total_exprs() -> dict:
    group = F.col("tran_group")
    ind = F.col("debit_credit_indicator")
    amount = F.col("transaction_amount")
    purchase = group == F.lit(profiles.PURCHASES)
    cash = group == F.lit(profiles.CASH_ADVANCE)
    return {
        "purchase_debit": F.sum(F.when(purchase & is_debit(ind), amount)),
        "purchase_credit": F.sum(F.when(purchase & is_credit(ind), amount)),
        "cash_debit_count": count_where(cash & is_debit(ind)),
        "cash_credit_count": count_where(cash & is_credit(ind)),
        "mcc_debit_count": count_where(is_listed_merchant_debit(F.col("merchant_category_code"), ind)),
    }


def posting_days(qualifying_postings: DataFrame) -> DataFrame:
    """One row per (account_id, transaction_date) of qualifying postings with their conditional totals.

    Input columns: account_id, transaction_date, transaction_amount, merchant_category_code,
    debit_credit_indicator, tran_group (account attributes not yet attached).
    """
    exprs = _total_exprs()
    return qualifying_postings.groupBy("account_id", "transaction_date").agg(
        *[e.alias(n) for n, e in exprs.items()],
        F.count(F.lit(1)).alias("posting_rows"),
    )


def _opening(txn_date: Column, date_open: Column) -> tuple[Column, Column]:
    """The opening date if the day lies 0..90 days after it, and whether the day is at most 90 days after it."""
    young = F.datediff(txn_date, date_open) <= profiles.OPENING_PERIOD_DAYS
    return F.when(in_opening_period(txn_date, date_open), date_open), young


def attached_account_days(qualifying_rows: DataFrame) -> DataFrame:
    """One row per account and day, with the columns of ``account_days``, from postings that carry their own account record."""
    opened, young = _opening(F.col("transaction_date"), F.col("date_open"))
    return qualifying_rows.groupBy("account_id", "transaction_date").agg(
        *[e.alias(n) for n, e in _total_exprs().items()],
        F.min(opened).alias("opened"),
        F.max(young).alias("young"),
        F.max("original_credit_limit").alias("limit_max"),
    )


def account_days(days: DataFrame, accounts: DataFrame, distinct_accounts: bool = False) -> DataFrame:
    """Attach account records to posting days: one row per account, day and opening date on record.

    Each account row pairs with every posting, so totals are multiplied by the number of account rows
    (at least 1). A row also has: ``opened`` = the opening date if the day lies 0..90 days after it; ``young`` =
    the day is at most 90 days after opening (negative ages count); ``limit_max`` = largest credit limit.
    Users take sums, smallest and largest values over an account's rows, so days need not be folded again.

    Both sides are sorted by account, as the steps after it need them, and records aren't sent to every task.
    """
    records = account_attributes(accounts, distinct=distinct_accounts).groupBy("account_id", "date_open")
    records = records.agg(F.count("*").cast("int").alias("records"), F.max("original_credit_limit").alias("limit_max"))
    joined = days.join(records.hint("merge"), "account_id", "left")
    times, txn_date, date_open = F.coalesce("records", F.lit(1)), F.col("transaction_date"), F.col("date_open")
    opened, young = _opening(txn_date, date_open)
    return joined.select(
        "account_id",
        "transaction_date",
        *[(F.col(c) * times).alias(c) for c in TOTAL_COLUMNS],
        opened.alias("opened"),
        young.alias("young"),
        "limit_max",
        F.when(txn_date < date_open, F.col("posting_rows") * times).otherwise(F.lit(0)).alias("preopen_rows"),
    )


def _feature_exprs(credit_sign: int, week: str = "") -> list[Column]:
    """Everything but the account from week totals; ``week`` names the struct that holds them, if one does."""
    total = lambda name: F.col(f"{week}.{name}" if week else name)
    debit = F.coalesce(total("purchase_debit"), F.lit(0))
    credit = F.coalesce(total("purchase_credit"), F.lit(0))
    amount = (debit + credit if credit_sign > 0 else debit - credit).cast(MONEY)
    cash = (total("cash_debit_count") - total("cash_credit_count")).cast("bigint")
    mcc = total("mcc_debit_count").cast("bigint")
    return [
        total("seventh_tran_date").alias("seventh_tran_date"),
        total("days_to_ftran").cast("bigint").alias("days_to_ftran"),
        amount.alias("fwamtprch"),
        pct_of_limit(amount, total("credit_limit").cast(MONEY)).alias("fwpctprchcl"),
        mcc.alias("fwmccnumth"),
        cash.alias("fwnumcash"),
        (cash + mcc).alias("fwnumthigh"),
    ]


def features(totals: DataFrame, credit_sign: int) -> DataFrame:
    """The eight feature columns from per-account week totals.

    Expects account_id, seventh_tran_date, days_to_ftran, credit_limit and the five total columns.
    ``credit_sign`` is +1 (history adds purchase credits) or -1 (daily subtracts them).
    """
    return totals.select(F.col("account_id").cast("bigint"), *_feature_exprs(credit_sign))


def with_history_anchors(days: DataFrame, in_opening_period: bool = True) -> DataFrame:
    """Add first_date, anchor and opened (per account) to account-day rows, history rules.

    first_date = earliest qualifying day; anchor = earliest day inside the opening period, else
    first_date; opened = earliest date_open inside the opening period (null if none). Without
    ``in_opening_period`` the anchor is always first_date.
    """
    acct = Window.partitionBy("account_id")
    first_date = F.min("transaction_date").over(acct)
    first_open_day = F.min(F.when(F.col("opened").isNotNull(), F.col("transaction_date"))).over(acct)
    return days.select(
        "*",
        first_date.alias("first_date"),
        (F.coalesce(first_open_day, first_date) if in_opening_period else first_date).alias("anchor"),
        F.min("opened").over(acct).alias("account_opened"),
    )


def history_week_totals(days: DataFrame, in_opening_period: bool = True) -> DataFrame:
    """Per account (history rules): anchors and totals over days up to anchor + 6, no lower bound."""
    anchored = with_history_anchors(days, in_opening_period)
    week = anchored.where(F.col("transaction_date") <= F.date_add("anchor", profiles.WEEK_DAYS))
    return week.groupBy("account_id").agg(
        F.min("first_date").alias("first_date"),
        F.min("anchor").alias("anchor"),
        F.min("account_opened").alias("opened"),
        F.max("limit_max").alias("credit_limit"),
        *[F.sum(c).alias(c) for c in TOTAL_COLUMNS],
    )


def history_features_from_days(days: DataFrame, profile: profiles.Profile = profiles.HISTORY) -> DataFrame:
    totals = history_week_totals(days, profile.anchor_in_opening_period).select(
        "*",
        F.date_add("first_date", profiles.WEEK_DAYS).alias("seventh_tran_date"),
        F.coalesce(F.datediff("anchor", "opened"), F.lit(0)).alias("days_to_ftran"),
    )
    return features(totals, profile.credit_sign)


def history_features_by_profile(days: DataFrame, wanted: dict[str, profiles.Profile]) -> DataFrame:
    """``account_id`` and, for each name of ``wanted``, a struct with the history features under its profile.

    One grouping of the account-day rows serves all profiles. They may differ in credit sign and anchor; which
    copies count is settled in ``days``.
    """
    anchored = with_history_anchors(days)
    anchors = {True: "anchor", False: "first_date"}
    totals = []
    for moves in {p.anchor_in_opening_period for p in wanted.values()}:
        anchor = anchors[moves]
        in_week = F.col("transaction_date") <= F.date_add(anchor, profiles.WEEK_DAYS)
        start, opened = F.min(anchor), F.min("account_opened")
        totals.append(
            F.struct(
                F.date_add(F.min("first_date"), profiles.WEEK_DAYS).alias("seventh_tran_date"),
                F.coalesce(F.datediff(start, opened), F.lit(0)).alias("days_to_ftran"),
                F.max(F.when(in_week, F.col("limit_max"))).alias("credit_limit"),
                *[F.sum(F.when(in_week, F.col(c))).alias(c) for c in TOTAL_COLUMNS],
            ).alias(f"week_from_{anchor}")
        )
    grouped = anchored.groupBy("account_id").agg(*totals)
    structs = [
        F.struct(*_feature_exprs(p.credit_sign, f"week_from_{anchors[p.anchor_in_opening_period]}")).alias(name)
        for name, p in wanted.items()
    ]
    return grouped.select("account_id", *structs)


def account_anchors_from_days(days: DataFrame) -> DataFrame:
    """(account_id, first_date, seventh_tran_date, anchor, opened) under the history rules."""
    first_open_day = F.min(F.when(F.col("opened").isNotNull(), F.col("transaction_date")))
    per_account = days.groupBy("account_id").agg(
        F.min("transaction_date").alias("first_date"),
        first_open_day.alias("first_open_day"),
        F.min("opened").alias("opened"),
    )
    return per_account.select(
        "account_id",
        "first_date",
        F.date_add("first_date", profiles.WEEK_DAYS).alias("seventh_tran_date"),
        F.coalesce("first_open_day", "first_date").alias("anchor"),
        "opened",
    )


def week_totals_columns(totals: DataFrame) -> DataFrame:
    """debit_credit_totals layout from history week totals."""
    return totals.select(
        F.col("account_id"),
        F.col("credit_limit").cast(MONEY).alias("credit_limit"),
        F.coalesce(F.col("purchase_debit"), F.lit(0)).cast(MONEY).alias("purchase_debit"),
        F.coalesce(F.col("purchase_credit"), F.lit(0)).cast(MONEY).alias("purchase_credit"),
        F.col("cash_debit_count").cast("bigint").alias("cash_debit_count"),
        F.col("cash_credit_count").cast("bigint").alias("cash_credit_count"),
    )

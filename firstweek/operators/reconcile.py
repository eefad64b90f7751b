"""Comparisons across jobs and inputs: where the two profiles disagree, pre-opening use, QA extract."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstweek import profiles
from firstweek.functions.columns import as_date, parse_date_text
from firstweek.operators import prepare, weeks
from firstweek.schemas import FEATURE_COLUMNS, FEATURE_VALUE_COLUMNS


def preopen_activity_accounts(history_days: DataFrame) -> DataFrame:
    """Accounts with qualifying postings dated before their opening date (history input, copies kept)."""
    per_account = history_days.groupBy("account_id").agg(F.sum("preopen_rows").cast("bigint").alias("preopen_rows"))
    anchors = weeks.account_anchors_from_days(history_days)
    return (
        per_account.where(F.col("preopen_rows") > 0)
        .join(anchors, "account_id")
        .select("account_id", "preopen_rows", "first_date", "anchor")
    )


def profile_disagreements(history: DataFrame, daily: DataFrame, run_date) -> DataFrame:
    """Accounts where the history rows for week end run_date - 1 and that day's daily rows differ.

    differing lists the feature columns with different values (sorted), empty unless both have the row.
    """
    end = as_date(run_date) - dt.timedelta(days=profiles.REPORTING_LAG_DAYS)
    h = history.where(F.col("seventh_tran_date") == F.lit(end)).alias("h")
    d = daily.alias("d")
    joined = h.join(d, F.col("h.account_id") == F.col("d.account_id"), "full_outer")
    in_h = F.col("h.account_id").isNotNull()
    in_d = F.col("d.account_id").isNotNull()
    diffs = [
        F.when(in_h & in_d & ~F.col(f"h.{c}").eqNullSafe(F.col(f"d.{c}")), F.lit(c))
        for c in sorted(FEATURE_VALUE_COLUMNS)
    ]
    differing = F.filter(F.array(*diffs), lambda x: x.isNotNull())
    out = joined.select(
        F.coalesce(F.col("h.account_id"), F.col("d.account_id")).alias("account_id"),
        in_h.alias("in_history"),
        in_d.alias("in_daily"),
        differing.alias("differing"),
    )
    return out.where(~(F.col("in_history") & F.col("in_daily")) | (F.size("differing") > 0))


EXTRACT_KEYS = [
    "account_id",
    "transaction_date",
    "transaction_amount",
    "tran_code",
    "tran_cat_code",
    "tran_terms_bal",
    "merchant_category_code",
    "debit_credit_indicator",
]


def parse_extract(extract: DataFrame) -> DataFrame:
    """Extract text as typed values: ``a``, the posting's fields, its account record's two and ``parsed``.

    Empty text is a missing value, as null is. ``parsed`` tells whether the account is there and no field of
    the posting holds text that can't be read; missing values are fine, as postings have them too. An opening
    date or credit limit that can't be read counts as missing.
    """

    def num(c, t):
        return F.expr(f"try_cast(trim({c}) AS {t})")

    texts = [c for c in extract.columns if c != "a"]
    filled = extract.select("a", *[F.when(F.trim(c) != "", F.col(c)).alias(c) for c in texts])
    values = {
        "account_id": num("account_id", "bigint"),
        "transaction_date": parse_date_text(F.col("transaction_date")),
        "transaction_amount": num("transaction_amount", "decimal(18,2)"),
        "date_open": parse_date_text(F.col("date_open")),
        "original_credit_limit": num("original_credit_limit", "decimal(18,2)"),
        **{c: num(c, "int") for c in ("tran_code", "tran_cat_code", "tran_terms_bal", "merchant_category_code")},
        "debit_credit_indicator": F.col("debit_credit_indicator"),
    }
    readable = reduce(and_, [values[k].isNotNull() | F.col(k).isNull() for k in EXTRACT_KEYS])
    return filled.select(
        "a", *[v.alias(k) for k, v in values.items()], (readable & values["account_id"].isNotNull()).alias("parsed")
    )


def extract_features(extract: DataFrame, lookup: DataFrame) -> DataFrame:
    """History features of an extract whose rows are postings with their account record; only parsed rows count."""
    rows = prepare.classify(parse_extract(extract).where("parsed"), lookup)
    return weeks.history_features_from_days(weeks.attached_account_days(prepare.qualifying(rows)))


def extract_accounts(extract: DataFrame) -> DataFrame:
    """The different accounts (account_id) of an extract's parsed rows."""
    return parse_extract(extract).where("parsed").select("account_id").distinct()


def qa_feature_check(extract: DataFrame, history: DataFrame, lookup: DataFrame) -> DataFrame:
    """Where history features computed from an extract differ from ``history``, those of the card tables.

    ``history`` only needs the accounts of the extract (``extract_accounts``).

    One row per account with parsed extract rows and features on either side. The feature columns hold the
    extract's values; ``differing`` names those that differ, sorted, and is empty unless both sides have the
    account.
    """
    held = extract_accounts(extract)
    x, h = extract_features(extract, lookup).alias("x"), history.alias("h")
    joined = (
        held.alias("e")
        .join(x, F.col("e.account_id") == F.col("x.account_id"), "left")
        .join(h, F.col("e.account_id") == F.col("h.account_id"), "left")
    )
    in_extract, in_warehouse = F.col("x.account_id").isNotNull(), F.col("h.account_id").isNotNull()
    columns = FEATURE_COLUMNS[1:]
    unequal = [F.when(~F.col(f"x.{c}").eqNullSafe(F.col(f"h.{c}")), F.lit(c)) for c in sorted(columns)]
    differing = F.when(in_extract & in_warehouse, F.array_compact(F.array(*unequal))).otherwise(F.array().cast("array<string>"))
    return joined.where(in_extract | in_warehouse).select(
        "e.account_id",
        in_extract.alias("in_extract"),
        in_warehouse.alias("in_warehouse"),
        *[F.col(f"x.{c}") for c in columns],
        differing.alias("differing"),
    )


def qa_extract_reconcile(extract: DataFrame, txns: DataFrame, accounts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Check each QA extract row against the postings, account records and lookup it describes.

    Per extract row ``a``: its parsed key fields; ``parsed`` (see ``parse_extract``); ``matching_postings`` = postings equal on
    account, date, amount, the three codes, MCC and indicator, 0 for rows that don't parse. Empty and
    missing values are the same;
    ``account_rows`` = account records of the account; ``date_open_agrees`` / ``limit_agrees`` = some
    record has the extract's opening date / credit limit (null when the extract has none);
    ``tran_group`` classes of its codes (null-safe, sorted) and ``qualifies``.
    Postings of other accounts are left out while they are scanned. The rest is pre-aggregated by those eight
    fields before the join, so no key is shuffled whole.
    """
    keys = EXTRACT_KEYS
    parsed = parse_extract(extract)
    postings = prepare.only_accounts(prepare.standardize(txns), extract_accounts(extract))
    no_indicator = F.trim("debit_credit_indicator") == ""
    postings = postings.withColumn("debit_credit_indicator", F.when(~no_indicator, F.col("debit_credit_indicator"))).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    e = parsed.alias("e")
    p = postings.alias("p")
    matched = e.where("parsed").join(p, [F.col(f"e.{k}").eqNullSafe(F.col(f"p.{k}")) for k in keys], "left").groupBy("e.a").agg(
        F.coalesce(F.sum("p.n"), F.lit(0)).cast("bigint").alias("matching_postings")
    )
    acct = parsed.select("a", "account_id", "date_open", "original_credit_limit").alias("x").join(
        accounts.select("account_id", "date_open", "original_credit_limit").alias("r"),
        F.col("x.account_id") == F.col("r.account_id"),
        "left",
    )
    acct_checks = acct.groupBy("x.a").agg(
        F.count("r.account_id").cast("bigint").alias("account_rows"),
        F.max(F.col("r.date_open") == F.col("x.date_open")).alias("date_open_agrees"),
        F.max(F.col("r.original_credit_limit") == F.col("x.original_credit_limit")).alias("limit_agrees"),
    )
    classes = prepare.classify(parsed.select("a", *prepare.CODE_KEYS), lookup, keep=["a"]).groupBy("a").agg(
        F.array_sort(F.collect_set("tran_group")).alias("tran_groups")
    )
    base = parsed.select("a", "account_id", "transaction_date", "transaction_amount", "parsed")
    out = base.join(matched, "a", "left").join(acct_checks, "a", "left").join(classes, "a", "left")
    qualifies = F.exists("tran_groups", lambda g: g.isin(list(profiles.QUALIFYING_GROUPS)))
    return out.select(
        "a",
        "account_id",
        "transaction_date",
        "transaction_amount",
        "parsed",
        F.coalesce("matching_postings", F.lit(0)).alias("matching_postings"),
        "account_rows",
        "date_open_agrees",
        "limit_agrees",
        "tran_groups",
        F.coalesce(qualifies, F.lit(False)).alias("qualifies"),
    )

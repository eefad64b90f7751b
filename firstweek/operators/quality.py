"""Checks on the inputs: postings and records that the feature rules drop, ignore or multiply.

Every check is an aggregate keyed by something other than a single hot value (or pre-aggregated
map-side before its shuffle), so a fleet account holding a large share of postings stays spread out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstweek import profiles
from firstweek.functions.columns import utc_date
from firstweek.operators import prepare
from firstweek.operators.prepare import CODE_KEYS, RENAMES, bounded_broadcast, LOOKUP_BROADCAST_MAX_ROWS
from firstweek.schemas import TRANSACTIONS


def transactions_without_account(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accounts that post but have no account record: posting count and first/last posting date."""
    per_account = txns.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("posting_rows"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
    )
    known = accounts.select("account_id").distinct()
    return per_account.join(known, "account_id", "left_anti").select(
        "account_id", "posting_rows", "first_date", "last_date"
    )


def _txn_codes(txns: DataFrame) -> DataFrame:
    src = {v: k for k, v in RENAMES.items()}
    return txns.select(*[F.col(src[k]).alias(k) for k in CODE_KEYS])


def unclassified_transactions(txns: DataFrame, lookup: DataFrame) -> DataFrame:
    """Code triples of postings that match no lookup row (null matches null), with posting counts."""
    triples = _txn_codes(txns).groupBy(*CODE_KEYS).agg(F.count(F.lit(1)).alias("postings"))
    keys = bounded_broadcast(lookup.select(*CODE_KEYS).distinct(), LOOKUP_BROADCAST_MAX_ROWS)
    t = triples.alias("t")
    k = keys.alias("k")
    cond = [F.col(f"t.{c}").eqNullSafe(F.col(f"k.{c}")) for c in CODE_KEYS]
    return t.join(k, cond, "left_anti").select(
        *[F.col(f"t.{c}") for c in CODE_KEYS], F.col("t.postings").cast("bigint")
    )


def conflicting_lookup_keys(lookup: DataFrame) -> DataFrame:
    """Lookup keys mapping to more than one exact Tran_Group; groups sorted by code point."""
    per_key = lookup.groupBy(*CODE_KEYS).agg(
        F.array_sort(F.collect_set("Tran_Group")).alias("groups"),
        F.count(F.lit(1)).alias("lookup_rows"),
    )
    return per_key.where(F.size("groups") > 1).select(*CODE_KEYS, "groups", "lookup_rows")


def repeated_account_rows(accounts: DataFrame) -> DataFrame:
    """Accounts with two or more records: rows, distinct whole rows and distinct non-null limits."""
    whole = F.struct(*[F.col(c) for c in accounts.columns])
    per_account = accounts.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("account_rows"),
        F.countDistinct(whole).alias("distinct_rows"),
        F.countDistinct("original_credit_limit").alias("distinct_limits"),
    )
    return per_account.where(F.col("account_rows") >= 2).select(
        "account_id",
        F.col("account_rows").cast("bigint"),
        F.col("distinct_rows").cast("bigint"),
        F.col("distinct_limits").cast("bigint"),
    )


UNUSABLE_REASONS = ("null_transaction_date", "null_amount", "other_indicator")


def unusable_transactions(txns: DataFrame) -> DataFrame:
    """Postings the feature rules drop or ignore, counted per reason (a row can have several)."""
    ind = F.col("debit_credit_indicator")
    other = ind.isNull() | ~ind.isin(profiles.DEBIT, profiles.CREDIT)
    counts = txns.agg(
        F.count(F.when(F.col("transaction_date").isNull(), 1)).alias("null_transaction_date"),
        F.count(F.when(F.col("transaction_amount").isNull(), 1)).alias("null_amount"),
        F.count(F.when(other, 1)).alias("other_indicator"),
    )
    return counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(r).alias("reason"), F.col(r).cast("bigint").alias("rows")) for r in UNUSABLE_REASONS])
        ).alias("r")
    ).select("r.reason", "r.rows")


def duplicate_transactions(txns: DataFrame) -> DataFrame:
    """Groups of postings equal in every column but load_ts (nulls equal) with two or more rows."""
    keys = [c for c in TRANSACTIONS.fieldNames() if c != "load_ts"]
    groups = txns.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("load_ts").alias("loads"),
    )
    return groups.where(F.col("copies") >= 2).select(
        "transaction_id",
        "account_id",
        "transaction_date",
        F.col("copies").cast("bigint"),
        F.col("loads").cast("bigint"),
    )


def amount_signs(txns: DataFrame, lookup: DataFrame) -> DataFrame:
    """How amounts are signed per transaction class and side, to tell whether credits must be added or subtracted.

    ``postings`` of each ``tran_group`` and ``debit_credit_indicator``, how many are negative, zero and positive, and
    ``total_amount``. A posting counts once under each different class of its codes (null matching null), or
    under none; missing amounts only count as postings. Postings are summed up by codes and side before classes
    are attached.
    """
    keys, amount = [*prepare.CODE_KEYS, "debit_credit_indicator"], F.col("transaction_amount")
    counts = {"postings": F.lit(True), "negative": amount < 0, "zero": amount == 0, "positive": amount > 0}
    summed = prepare.standardize(txns).groupBy(*keys).agg(
        *[F.count_if(condition).alias(name) for name, condition in counts.items()], F.sum(amount).alias("total_amount")
    )
    classes = prepare.classify(summed, lookup.select(*prepare.CODE_KEYS, "Tran_Group").distinct())
    return classes.groupBy("tran_group", "debit_credit_indicator").agg(
        *[F.sum(name).alias(name) for name in counts],
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(28,2)").alias("total_amount"),
    )


def late_arrivals(txns: DataFrame) -> DataFrame:
    """Per load day, postings dated more than one day before it: count, earliest date, largest delay."""
    load_day = utc_date(F.col("load_ts"))
    delay = F.datediff(load_day, F.col("transaction_date"))
    late = txns.select(load_day.alias("load_day"), "transaction_date", delay.alias("delay")).where(
        F.col("transaction_date").isNotNull() & (F.col("delay") > profiles.REPORTING_LAG_DAYS)
    )
    return late.groupBy("load_day").agg(
        F.count(F.lit(1)).cast("bigint").alias("late_rows"),
        F.min("transaction_date").alias("earliest_date"),
        F.max("delay").cast("int").alias("max_delay_days"),
    )

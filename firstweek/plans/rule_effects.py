"""What each rule on which the two feature jobs disagree does to the history features."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstweek import profiles
from firstweek.operators import weeks
from firstweek.plans import jobs
from firstweek.schemas import FEATURE_VALUE_COLUMNS

#: The history job's profile with one of the daily job's rules in place of its own.
RULES = {
    "subtract_credits": replace(profiles.HISTORY, credit_sign=-1),
    "remove_copies": replace(profiles.HISTORY, dedupe_transactions=True, dedupe_lookup=True),
    "keep_first_date": replace(profiles.HISTORY, anchor_in_opening_period=False),
}


def feature_rule_effects(txns: DataFrame, accounts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Accounts changed and total change, for each rule of ``RULES`` and each feature.

    ``total_change`` is new minus old, summed over all accounts. There is a row for every rule and feature,
    also over empty tables. No rule adds or drops an account.

    Postings are read twice, once with their copies and once without; each pass serves all rules that need it.
    """
    kept = {name: p for name, p in RULES.items() if not p.dedupe_transactions}
    removed = {name: p for name, p in RULES.items() if p.dedupe_transactions}
    with_copies = jobs.history_account_days(txns, accounts, lookup)
    without = jobs.history_account_days(txns, accounts, lookup, profile=next(iter(removed.values())))
    both = weeks.history_features_by_profile(with_copies, {"history": profiles.HISTORY} | kept).join(
        weeks.history_features_by_profile(without, removed), "account_id"
    )
    totals = []
    for rule in RULES:
        for c in FEATURE_VALUE_COLUMNS:
            old, new = F.col(f"history.{c}"), F.col(f"{rule}.{c}")
            change = F.sum(new.cast("decimal(20,2)") - old.cast("decimal(20,2)"))
            totals.append(
                F.struct(
                    F.lit(rule).alias("rule"),
                    F.lit(c).alias("feature"),
                    F.count(F.when(~new.eqNullSafe(old), 1)).alias("accounts_changed"),
                    F.coalesce(change, F.lit(0)).cast("decimal(28,2)").alias("total_change"),
                )
            )
    return both.agg(F.array(*totals).alias("effects")).select(F.inline("effects"))

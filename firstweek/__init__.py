"""First-week card features on Spark.

Joins card postings to account records and a transaction-code lookup, finds each account's first
week of qualifying use, and computes six model features (days to first use, first-week purchase
amount and its share of the credit limit, net cash advances, debits at listed merchant categories,
and their combined count). The same operators run as a history backfill, a daily job, a replay over
a range of dates, or an incremental stream; see ``firstweek.plans.runs`` for ready-to-run jobs.
"""

from firstweek.plans.jobs import daily_features, history_features
from firstweek.plans.replay import replay_daily, replay_daily_as_loaded, restate_late_rows
from firstweek.profiles import DAILY, HISTORY, Profile

__all__ = [
    "DAILY",
    "HISTORY",
    "Profile",
    "daily_features",
    "history_features",
    "replay_daily",
    "replay_daily_as_loaded",
    "restate_late_rows",
]

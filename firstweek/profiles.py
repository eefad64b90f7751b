"""Rule constants and the two job profiles.

The history (backfill) job and the daily job read the same postings but follow different rules; a
``Profile`` names every switch so one implementation serves both.
"""

from __future__ import annotations

from dataclasses import dataclass

# Transaction classes (lookup Tran_Group values) that count as use of the card, compared exactly.
QUALIFYING_GROUPS = (
    "Balance Transfer Amount",
    "Cash Advance Amount",
    "Convenience Check Amount",
    "Purchases",
)
PURCHASES = "Purchases"
CASH_ADVANCE = "Cash Advance Amount"

# Merchant category codes whose first-week debits are counted by fwmccnumth (23 codes, ascending).
LISTED_MCC = (
    4814, 4816, 4899, 4900, 5331, 5521, 5541, 5599, 5735, 5931, 5933, 5944,
    5967, 5993, 6010, 6011, 6012, 6051, 7273, 7311, 7394, 7993, 7994,
)

DEBIT = "D"
CREDIT = "C"

WEEK_DAYS = 6  # the seventh day is the first day plus 6
OPENING_PERIOD_DAYS = 90  # postings aged 0..90 days after opening
REPORTING_LAG_DAYS = 1  # the daily run covers the week that ended the day before
LOOKBACK_DAYS = OPENING_PERIOD_DAYS + WEEK_DAYS  # 96: daily scans end - 96 .. end


@dataclass(frozen=True)
class Profile:
    """Switches that differ between the history and daily jobs.

    name: label used in outputs and logs.
    credit_sign: +1 adds purchase credits to debits (history), -1 subtracts them (daily).
    dedupe_transactions: remove whole-row copies of postings after attaching accounts.
    dedupe_lookup: remove whole-row copies of lookup rows before classifying.
    anchor_in_opening_period: the first week starts at the first use in the opening period, if there is
        one (history), or always at the first use (daily).
    """

    name: str
    credit_sign: int
    dedupe_transactions: bool
    dedupe_lookup: bool
    anchor_in_opening_period: bool


HISTORY = Profile(
    name="history",
    credit_sign=1,
    dedupe_transactions=False,
    dedupe_lookup=False,
    anchor_in_opening_period=True,
)

DAILY = Profile(
    name="daily",
    credit_sign=-1,
    dedupe_transactions=True,
    dedupe_lookup=True,
    anchor_in_opening_period=False,
)

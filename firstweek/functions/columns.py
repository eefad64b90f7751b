"""Column expressions for the feature rules.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from firstweek import profiles

MONEY = "decimal(18,2)"


def utc_date(timestamp: Column) -> Column:
    """The timestamp's calendar date in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86_400).cast("int"))


def loaded_after(moment: dt.datetime, load_ts: str = "load_ts") -> Column:
    """The row was loaded after ``moment`` (UTC), whatever the session's time zone."""
    micros = (moment - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
    return F.unix_micros(load_ts) > F.lit(micros)


def as_date(value: dt.date | str) -> dt.date:
    """Accept a date or an ISO ``YYYY-MM-DD`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def is_qualifying(group: Column, groups=profiles.QUALIFYING_GROUPS) -> Column:
    """The posting's class is one of the qualifying groups, compared exactly (case and spaces count)."""
    return group.isin(list(groups))


def is_debit(indicator: Column) -> Column:
    return indicator == F.lit(profiles.DEBIT)


def is_credit(indicator: Column) -> Column:
    return indicator == F.lit(profiles.CREDIT)


def is_listed_merchant_debit(mcc: Column, indicator: Column, codes=profiles.LISTED_MCC) -> Column:
    """A debit at one of the listed merchant category codes; a null code is not listed."""
    return mcc.isin(list(codes)) & is_debit(indicator)


def in_opening_period(txn_date: Column, date_open: Column, days: int = profiles.OPENING_PERIOD_DAYS) -> Column:
    """Posting aged 0..days after opening; null when the opening date is unknown."""
    return F.datediff(txn_date, date_open).between(0, days)


def count_where(cond: Column) -> Column:
    """Rows where ``cond`` holds, as bigint (null counts as false)."""
    return F.count(F.when(cond, F.lit(1))).cast("bigint")


def pct_of_limit(amount: Column, limit: Column) -> Column:
    """``amount * 100 / limit`` rounded half-to-even to 2 places, exactly; 0.00 unless limit > 0.

    Both inputs are decimal(18,2). In cents the result is round_half_even(10000 * a / l) / 100, which is
    computed with exact integer-valued decimals (quotient and remainder) so no intermediate rounding
    can move a value across a tie. Negative amounts round symmetrically.
    """
    a_cents = (amount * 100).cast("decimal(38,0)")
    # Null unless positive, so no division by zero is ever evaluated.
    l_cents = F.when(limit > 0, (limit * 100).cast("decimal(38,0)"))
    n = (F.abs(a_cents) * 10000).cast("decimal(38,0)")
    r = (n % l_cents).cast("decimal(38,0)")
    q = ((n - r) / l_cents).cast("decimal(38,0)")
    twice_r = (r * 2).cast("decimal(38,0)")
    round_up = (twice_r > l_cents) | ((twice_r == l_cents) & ((q % 2) == 1))
    rounded = q + F.when(round_up, F.lit(1)).otherwise(F.lit(0))
    signed = F.when(a_cents < 0, -rounded).otherwise(rounded)
    value = (signed.cast("decimal(38,0)") / 100).cast(MONEY)
    return F.when(limit > 0, value).otherwise(F.lit(0).cast(MONEY))


DATE_TEXT = r"^\d{4}-\d{2}-\d{2}( 00:00:00)?$"


def parse_date_text(text: Column) -> Column:
    """Date from extract text: trimmed ``YYYY-MM-DD`` or ``YYYY-MM-DD 00:00:00``; other text gives null."""
    t = F.trim(text)
    # try_to_timestamp gives null, not an error, for impossible dates such as 2024-02-30
    parsed = F.try_to_timestamp(F.substring(t, 1, 10), F.lit("yyyy-MM-dd"))
    return F.when(t.rlike(DATE_TEXT), F.to_date(parsed))

"""Row-level preparation of postings: projection, date windows, joins and the qualifying filter."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstweek import profiles
from firstweek.functions.columns import as_date, is_qualifying, parse_date_text

# Source column -> working name for the four renamed transaction columns.
RENAMES = {
    "output_transaction_code_internal": "tran_code",
    "transaction_category": "tran_cat_code",
    "terms_balance": "tran_terms_bal",
    "merchant_sic_class_code": "merchant_category_code",
}

STANDARD_COLUMNS = [
    "account_id",
    "transaction_date",
    "transaction_amount",
    "tran_code",
    "tran_cat_code",
    "tran_terms_bal",
    "merchant_category_code",
    "debit_credit_indicator",
    "transaction_reference_number",
    "transaction_id",
    "time_post",
]
CODE_KEYS = ["tran_code", "tran_cat_code", "tran_terms_bal"]
ACCOUNT_COLUMNS = ["date_open", "original_credit_limit"]
ATTACHED_COLUMNS = STANDARD_COLUMNS[:3] + ACCOUNT_COLUMNS + STANDARD_COLUMNS[3:]
CLASSIFIED_COLUMNS = ATTACHED_COLUMNS[:10] + ["tran_group"]

# Largest lookup that is broadcast to every task; a larger one is joined by shuffle instead.
LOOKUP_BROADCAST_MAX_ROWS = 100_000
# Most account ids that are broadcast to pick postings while they are scanned (8 MB).
ACCOUNTS_BROADCAST_MAX_ROWS = 1_000_000


def standardize(txns: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Keep the columns the jobs use and give four of them their working names; load_ts is dropped.

    ``extra`` names further columns to carry along unchanged.
    """
    renamed = [F.col(src).alias(RENAMES.get(src, src)) for src in _source_names()]
    return txns.select(*renamed, *extra)


def _source_names() -> list[str]:
    inverse = {v: k for k, v in RENAMES.items()}
    return [inverse.get(c, c) for c in STANDARD_COLUMNS]


def limit_accounts(df: DataFrame, below: int | None) -> DataFrame:
    """Keep accounts with ``account_id < below``; ``None`` keeps all."""
    return df if below is None else df.where(F.col("account_id") < F.lit(below))


def only_accounts(df: DataFrame, accounts: DataFrame | None) -> DataFrame:
    """Keep the rows of ``accounts`` (account_id), which may repeat; ``None`` keeps all.

    So many ids as fit the broadcast bound pick rows right after the scan, before anything is shuffled.
    """
    if accounts is None:
        return df
    ids = bounded_broadcast(accounts.select("account_id").distinct(), ACCOUNTS_BROADCAST_MAX_ROWS)
    return df.join(ids, "account_id", "left_semi")


def lookback_bounds(
    run_date: dt.date | str,
    days: int = profiles.LOOKBACK_DAYS,
    lag: int = profiles.REPORTING_LAG_DAYS,
) -> tuple[dt.date, dt.date]:
    """(start, end) of the daily scan: end = run_date - lag, start = end - days, both included."""
    end = as_date(run_date) - dt.timedelta(days=lag)
    return end - dt.timedelta(days=days), end


def between_dates(df: DataFrame, start: dt.date, end: dt.date, column: str = "transaction_date") -> DataFrame:
    """Rows dated start..end (both included). Filters the raw column so parquet can skip row groups."""
    return df.where(F.col(column).between(F.lit(start), F.lit(end)))


def lookback(txns: DataFrame, run_date, cap: int | None = None) -> DataFrame:
    """The daily scan: postings in the 97 days ending the day before ``run_date``, optionally capped."""
    start, end = lookback_bounds(run_date)
    return limit_accounts(between_dates(txns, start, end), cap)


def account_attributes(accounts: DataFrame, distinct: bool = False) -> DataFrame:
    """(account_id, date_open, original_credit_limit) per account row; ``distinct`` collapses identical rows."""
    out = accounts.select("account_id", *ACCOUNT_COLUMNS)
    return out.distinct() if distinct else out


def attach_accounts(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Left-join postings to account records; repeated account rows multiply the posting."""
    joined = postings.join(account_attributes(accounts), "account_id", "left")
    return joined.select(*[c for c in ATTACHED_COLUMNS if c in joined.columns])


def dedupe_transactions(attached: DataFrame) -> DataFrame:
    """Distinct rows over all columns (nulls equal), as the daily job removes repeated postings."""
    return attached.distinct()


def lookup_groups(lookup: DataFrame, dedupe: bool) -> DataFrame:
    """(three codes, tran_group) rows of the lookup; ``dedupe`` first removes whole-row copies."""
    rows = lookup.distinct() if dedupe else lookup
    return rows.select(*CODE_KEYS, F.col("Tran_Group").alias("tran_group"))


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only when it has at most ``max_rows`` rows (checked with a bounded count)."""
    small = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if small else df


def classify(
    postings: DataFrame,
    lookup: DataFrame,
    dedupe_lookup: bool = False,
    keep: list[str] | None = None,
) -> DataFrame:
    """Attach each posting's transaction class from the three-code lookup.

    Codes match null to null. Lookup rows sharing a key (copies or conflicting classes) multiply the
    posting; a posting with no lookup row appears once with a null ``tran_group``. The lookup is a fixed
    code table, broadcast when its size check passes, so the postings are never shuffled for it.
    """
    groups = bounded_broadcast(lookup_groups(lookup, dedupe_lookup), LOOKUP_BROADCAST_MAX_ROWS)
    g = groups.alias("g")
    p = postings.alias("p")
    cond = [F.col(f"p.{k}").eqNullSafe(F.col(f"g.{k}")) for k in CODE_KEYS]
    joined = p.join(g, cond, "left")
    cols = keep if keep is not None else [c for c in postings.columns]
    return joined.select(*[F.col(f"p.{c}") for c in cols], F.col("g.tran_group"))


def qualifying(classified: DataFrame, groups=profiles.QUALIFYING_GROUPS) -> DataFrame:
    """Postings with a date and one of the qualifying classes; copies kept."""
    return classified.where(F.col("transaction_date").isNotNull() & is_qualifying(F.col("tran_group"), groups))


def classified_postings(txns: DataFrame, accounts: DataFrame, lookup: DataFrame) -> DataFrame:
    """History input at row level: standardize, attach accounts, classify (all copies kept)."""
    attached = attach_accounts(standardize(txns), accounts)
    return classify(attached, lookup, keep=CLASSIFIED_COLUMNS[:10])


def qualifying_postings(txns: DataFrame, accounts: DataFrame, lookup: DataFrame) -> DataFrame:
    """History input at row level, restricted to qualifying postings."""
    return qualifying(classified_postings(txns, accounts, lookup))


def date_like_columns(df: DataFrame) -> list[str]:
    """Columns whose name contains 'date' or 'Date' (this also matches text such as updated_by)."""
    return [c for c in df.columns if "date" in c or "Date" in c]


def coerce_dates(df: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """Parse the named text columns as dates (trimmed ``YYYY-MM-DD``, optionally `` 00:00:00``).

    Columns are named explicitly; :func:`date_like_columns` gives the name-based choice for callers
    who want it, knowingly including text columns that merely contain the word.
    """
    return df.withColumns({c: parse_date_text(F.col(c)) for c in columns})

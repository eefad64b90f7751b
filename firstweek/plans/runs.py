"""Ready-to-run jobs over a folder of input tables (``<tables_dir>/<name>.parquet``).

Each ``run_*`` function takes (spark, tables_dir), reads the inputs with their declared schemas, and
returns the job's result as a DataFrame (lazy unless the job writes a table, in which case the table
is written and read back). Parameters that a scheduler would pass (run dates, cutovers) have the
defaults below, chosen inside the postings' span so every job has work to do; each function also
accepts them as keyword arguments.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstweek import profiles
from firstweek.operators import prepare, quality, weeks
from firstweek.operators import monitoring, reconcile
from firstweek.plans import feature_table, jobs, replay, rule_effects
from firstweek.sources import tables

RUN_DATE = dt.date(2024, 3, 2)
REPLAY_FIRST_RUN = dt.date(2024, 1, 1)
REPLAY_LAST_RUN = dt.date(2024, 3, 31)
CUTOVER = dt.date(2024, 3, 31)
LAST_RUN = dt.date(2024, 4, 14)
LOAD_CUTOFF = dt.datetime(2024, 5, 1, 0, 0, 0)
LAST_CLOSED_END = dt.date(2024, 5, 31)
REFERENCE_CAP = 200
EXTRACT_DATE_COLUMNS = ("transaction_date", "date_open")


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the session's checkpoint folder (``spark.checkpoint.dir``).

    Only a local session without that setting gets a fresh local one; elsewhere it must be set to a
    shared location.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="firstweek-"))
        root = spark.sparkContext.getCheckpointDir()
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


# --- the two jobs -------------------------------------------------------------------------------


def run_history_features(spark: SparkSession, tables_dir: str, cap: int | None = None) -> DataFrame:
    """Backfill job: first-week features for every account with qualifying postings over all history."""
    return jobs.history_features(*tables.read_inputs(spark, tables_dir), cap=cap)


def run_history_features_capped(spark: SparkSession, tables_dir: str, cap: int = REFERENCE_CAP) -> DataFrame:
    """The history job over postings of accounts with account_id below ``cap`` only (a development sample)."""
    return run_history_features(spark, tables_dir, cap=cap)


def run_daily_features(spark: SparkSession, tables_dir: str, run_date=RUN_DATE, cap: int | None = None) -> DataFrame:
    """Daily job: features for accounts whose first qualifying week ended the day before ``run_date``."""
    return jobs.daily_features(*tables.read_inputs(spark, tables_dir), run_date=run_date, cap=cap)


def load_history_features(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """The backfill job with its write: the feature table then holds exactly the history rows, which are returned."""
    target = table or scratch_folder(spark, "features")
    feature_table.replace_all(spark, run_history_features(spark, tables_dir), target)
    return feature_table.read_features(spark, target)


def load_daily_features(spark: SparkSession, tables_dir: str, run_date=RUN_DATE, table: str | None = None) -> DataFrame:
    """The daily job with its write: the run's date of the feature table is replaced; returns its rows."""
    target = table or scratch_folder(spark, "features")
    feature_table.load_day(spark, run_daily_features(spark, tables_dir, run_date=run_date), target, run_date)
    end = run_date - dt.timedelta(days=profiles.REPORTING_LAG_DAYS)
    return feature_table.read_features(spark, target).where(F.col("seventh_tran_date") == F.lit(end))


def run_daily_cohort(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """Which accounts the daily job emits for ``run_date``, with their first qualifying date."""
    return jobs.daily_cohort(*tables.read_inputs(spark, tables_dir), run_date)


# --- steps of the jobs --------------------------------------------------------------------------


def run_standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings with the columns the jobs use, four renamed to their working names."""
    return prepare.standardize(tables.read_transactions(spark, tables_dir))


def run_lookback_extract(spark: SparkSession, tables_dir: str, run_date=RUN_DATE, cap: int | None = None) -> DataFrame:
    """The daily job's scan: postings dated in the 97 days ending the day before ``run_date``."""
    return prepare.lookback(tables.read_transactions(spark, tables_dir), run_date, cap)


def run_attach_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings left-joined to account records (opening date and credit limit)."""
    txns, accounts, _ = tables.read_inputs(spark, tables_dir)
    return prepare.attach_accounts(prepare.standardize(txns), accounts)


def run_dedupe_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily job's removal of repeated postings after attaching accounts."""
    txns, accounts, _ = tables.read_inputs(spark, tables_dir)
    # Distinct postings joined to distinct account records are the distinct joined rows. Removing copies
    # first spreads an account with very many postings over all tasks, and the join after it can be split.
    postings = prepare.dedupe_transactions(prepare.standardize(txns))
    return prepare.attach_accounts(postings, prepare.account_attributes(accounts, distinct=True))


def run_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings with their transaction class from the three-code lookup (null matches null)."""
    return prepare.classified_postings(*tables.read_inputs(spark, tables_dir))


def run_qualifying(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings in the four classes that count as use of the card."""
    return prepare.qualifying_postings(*tables.read_inputs(spark, tables_dir))


def _history_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.history_account_days(*tables.read_inputs(spark, tables_dir))


def run_account_anchors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: first qualifying date, seventh day, history anchor and the opening date used."""
    return weeks.account_anchors_from_days(_history_days(spark, tables_dir))


def run_first_week_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Qualifying postings dated up to anchor + 6, with the anchor.

    Anchors are first joined to the account records, both small, so postings are joined once. Adaptive
    execution can then split the partition of an account with very many postings.
    """
    txns, accounts, lookup = tables.read_inputs(spark, tables_dir)
    rows = prepare.qualifying(prepare.classify(prepare.standardize(txns), lookup))
    anchors = weeks.account_anchors_from_days(jobs.history_account_days(txns, accounts, lookup))
    per_account = anchors.select("account_id", "anchor").join(prepare.account_attributes(accounts), "account_id", "left")
    joined = rows.join(per_account, "account_id")
    kept = joined.where(F.col("transaction_date") <= F.date_add("anchor", profiles.WEEK_DAYS))
    return kept.select(*prepare.CLASSIFIED_COLUMNS, "anchor")


def run_debit_credit_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: first-week credit limit, purchase debit/credit sums and cash-advance counts."""
    return weeks.week_totals_columns(weeks.history_week_totals(_history_days(spark, tables_dir)))


def _feature_column(spark: SparkSession, tables_dir: str, column: str) -> DataFrame:
    return run_history_features(spark, tables_dir).select("account_id", column)


def run_days_to_ftran(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from opening to the first qualifying use in the opening period (history)."""
    return _feature_column(spark, tables_dir, "days_to_ftran")


def run_fwamtprch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-week purchase amount per account (history: credits added)."""
    return _feature_column(spark, tables_dir, "fwamtprch")


def run_fwpctprchcl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-week purchases as a percentage of the credit limit (history)."""
    return _feature_column(spark, tables_dir, "fwpctprchcl")


def run_fwnumcash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net first-week cash advances per account (history)."""
    return _feature_column(spark, tables_dir, "fwnumcash")


def run_fwmccnumth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-week debits at listed merchant categories per account (history)."""
    return _feature_column(spark, tables_dir, "fwmccnumth")


def run_fwnumthigh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net cash advances plus listed-merchant debits per account (history)."""
    return _feature_column(spark, tables_dir, "fwnumthigh")


def run_coerce_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The QA extract with its two date columns parsed as dates; other text untouched."""
    return prepare.coerce_dates(tables.read_extract(spark, tables_dir), EXTRACT_DATE_COLUMNS)


# --- input checks -------------------------------------------------------------------------------


def run_transactions_without_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that post but have no account record, so features miss opening data."""
    txns, accounts, _ = tables.read_inputs(spark, tables_dir)
    return quality.transactions_without_account(txns, accounts)


def run_unclassified_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code triples of postings that match no lookup row and so never qualify."""
    txns, _, lookup = tables.read_inputs(spark, tables_dir)
    return quality.unclassified_transactions(txns, lookup)


def run_conflicting_lookup_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup keys mapping to more than one transaction class."""
    return quality.conflicting_lookup_keys(tables.read_lookup(spark, tables_dir))


def run_repeated_account_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts with several account records, which multiply postings in the history job."""
    return quality.repeated_account_rows(tables.read_accounts(spark, tables_dir))


def run_unusable_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of postings the rules drop or ignore, per reason."""
    return quality.unusable_transactions(tables.read_transactions(spark, tables_dir))


def run_duplicate_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings held more than once (counted by history, removed by daily)."""
    return quality.duplicate_transactions(tables.read_transactions(spark, tables_dir))


def run_amount_signs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How amounts are signed per transaction class and side."""
    txns, _, lookup = tables.read_inputs(spark, tables_dir)
    return quality.amount_signs(txns, lookup)


def run_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load day, postings that arrived late and the earliest date they can change."""
    return quality.late_arrivals(tables.read_transactions(spark, tables_dir))


def run_preopen_activity_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts with qualifying use before opening, where the two profiles' weeks diverge."""
    days = _history_days(spark, tables_dir)
    return reconcile.preopen_activity_accounts(days)


def run_profile_disagreements(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """Accounts where history and daily features differ for the week ending ``run_date - 1``."""
    inputs = tables.read_inputs(spark, tables_dir)
    return reconcile.profile_disagreements(
        jobs.history_features(*inputs), jobs.daily_features(*inputs, run_date=run_date), run_date
    )


def run_qa_extract_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each QA extract row checked against the postings, account records and lookup."""
    txns, accounts, lookup = tables.read_inputs(spark, tables_dir)
    return reconcile.qa_extract_reconcile(tables.read_extract(spark, tables_dir), txns, accounts, lookup)


def run_qa_feature_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History features computed from the QA account extract, and where the card tables give others."""
    txns, accounts, lookup = tables.read_inputs(spark, tables_dir)
    extract = tables.read_table(spark, tables_dir, "qa_account_extract")
    history = jobs.history_features(txns, accounts, lookup, only=reconcile.extract_accounts(extract))
    return reconcile.qa_feature_check(extract, history, lookup)


def run_feature_rule_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each rule on which the history and daily jobs disagree does to the features."""
    return rule_effects.feature_rule_effects(*tables.read_inputs(spark, tables_dir))


def run_feature_cohort_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History features summed per opening month and card product, to watch model inputs drift."""
    txns, accounts, lookup = tables.read_inputs(spark, tables_dir)
    return monitoring.feature_cohort_summary(jobs.history_features(txns, accounts, lookup), accounts)


# --- replays ------------------------------------------------------------------------------------


def run_replay_daily(spark: SparkSession, tables_dir: str, first_run=REPLAY_FIRST_RUN, last_run=REPLAY_LAST_RUN) -> DataFrame:
    """The union of daily runs for every run date in a range, in one pass."""
    return replay.replay_daily(*tables.read_inputs(spark, tables_dir), first_run, last_run)


def run_replay_daily_as_loaded(
    spark: SparkSession,
    tables_dir: str,
    first_run=REPLAY_FIRST_RUN,
    last_run=REPLAY_LAST_RUN,
    run_time: dt.time = dt.time(6, 0),
) -> DataFrame:
    """What each daily run in a range saw at its run time, ignoring rows loaded later."""
    return replay.replay_daily_as_loaded(*tables.read_inputs(spark, tables_dir), first_run, last_run, run_time)


# --- the feature table --------------------------------------------------------------------------


def run_backfill_history(spark: SparkSession, tables_dir: str, cutover=CUTOVER, table: str | None = None) -> DataFrame:
    """Load the feature table from history up to ``cutover``; returns the table read back."""
    target = table or scratch_folder(spark, "features")
    feature_table.backfill(spark, run_history_features(spark, tables_dir), target, cutover)
    return feature_table.read_features(spark, target)


def run_load_daily_partition(
    spark: SparkSession,
    tables_dir: str,
    cutover=CUTOVER,
    run_date=LAST_RUN,
    table: str | None = None,
) -> DataFrame:
    """Backfill at ``cutover`` if the table is new, then one daily run; returns that run's rows."""
    target = table or scratch_folder(spark, "features")
    recorded = feature_table.read_cutover(spark, target)
    feature_table.check_day(recorded or cutover, run_date)
    if recorded is None:
        feature_table.backfill(spark, run_history_features(spark, tables_dir), target, cutover)
    end = run_date - dt.timedelta(days=profiles.REPORTING_LAG_DAYS)
    feature_table.load_day(spark, run_daily_features(spark, tables_dir, run_date=run_date), target, run_date)
    return feature_table.read_features(spark, target).where(F.col("seventh_tran_date") == F.lit(end))


def run_backfill_then_daily(
    spark: SparkSession,
    tables_dir: str,
    cutover=CUTOVER,
    last_run=LAST_RUN,
    table: str | None = None,
) -> DataFrame:
    """Backfill once at ``cutover``, then every scheduled daily run up to ``last_run``; the final table."""
    target = table or scratch_folder(spark, "features")
    feature_table.backfill(spark, run_history_features(spark, tables_dir), target, cutover)
    run = cutover + dt.timedelta(days=profiles.REPORTING_LAG_DAYS + 1)
    while run <= last_run:
        feature_table.load_day(spark, run_daily_features(spark, tables_dir, run_date=run), target, run)
        run += dt.timedelta(days=1)
    return feature_table.read_features(spark, target)


def run_restate_late_rows(
    spark: SparkSession,
    tables_dir: str,
    load_cutoff=LOAD_CUTOFF,
    last_closed_end=LAST_CLOSED_END,
    table: str | None = None,
) -> DataFrame:
    """Restate every closed end date changed by rows loaded after ``load_cutoff``.

    The affected dates are replaced in the feature table ``table`` (a new one under the checkpoint
    folder if not given), dates whose new result is empty included; returns the table's rows for
    those dates. Dates up to the table's cutover belong to the backfill and stay as they are;
    ``late_rows.restate_feature_table`` brings those up to date, too.
    """
    target = table or scratch_folder(spark, "features")
    rows, dates = replay.restate_late_rows(*tables.read_inputs(spark, tables_dir), load_cutoff, last_closed_end)
    dates = feature_table.daily_dates(spark, target, dates)
    if not dates:
        return rows.where(F.lit(False))
    feature_table.replace_dates(spark, feature_table.stage(spark, rows), target, dates)
    keep = spark.createDataFrame([(d,) for d in dates], "seventh_tran_date date")
    written = feature_table.read_features(spark, target)
    return written.join(F.broadcast(keep), "seventh_tran_date", "left_semi").select(*written.columns)

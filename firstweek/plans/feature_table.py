"""The feature table: parquet partitioned by seventh_tran_date, loaded by one backfill and daily runs.

Replacing a date means its partition afterwards holds exactly the new rows. All dates are replaced in one
dynamic-overwrite write. That only touches partitions with rows, so a date whose new result is empty gets one
row without an account, which ``read_features`` leaves out. Reruns give the same table. The backfill's cutover
is stored beside the data in ``_cutover`` (ignored by partition discovery), and daily runs refuse
dates at or before it so they never replace backfilled weeks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstweek import profiles, schemas
from firstweek.functions.columns import as_date

PARTITION = "seventh_tran_date"
CUTOVER_DIR = "_cutover"


class CutoverError(ValueError):
    """A daily run tried to replace a date that the backfill owns."""


def read_features(spark: SparkSession, table: str) -> DataFrame:
    """The feature table read back in feature-column order."""
    df = spark.read.schema(schemas.FEATURES).parquet(table)
    return df.where("account_id IS NOT NULL").select(*schemas.FEATURE_COLUMNS)


def replace_dates(spark: SparkSession, rows: DataFrame, table: str, dates: list[dt.date]) -> None:
    """Make the partitions of ``dates`` hold exactly ``rows``' rows for those dates.

    ``rows`` should be cheap to recompute or already written (its dates are read once to find the
    empty ones). ``dates`` is a list of calendar days, bounded by the caller's date range.
    """
    if not dates:
        return
    keep = spark.createDataFrame([(d,) for d in dates], f"{PARTITION} date")
    chosen = rows.join(F.broadcast(keep), PARTITION, "left_semi").select(*schemas.FEATURE_COLUMNS)
    present = {r[PARTITION] for r in chosen.select(PARTITION).distinct().collect()}
    emptied = set(dates) - present
    if emptied:  # only dates that hold rows need clearing
        emptied &= set(existing_dates(spark, table))
    if emptied:
        marks = spark.createDataFrame([(d,) for d in sorted(emptied)], f"{PARTITION} date")
        chosen = chosen.unionByName(marks, allowMissingColumns=True)
    if present or emptied:
        # One task per date: each replaced partition gets one file instead of one per input task.
        (
            chosen.repartition(PARTITION)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(PARTITION)
            .parquet(table)
        )


def current_rows(spark: SparkSession, table: str, first: dt.date | None, last: dt.date) -> DataFrame:
    """The table's rows from ``first`` (if given) to ``last``; none if there is no table yet."""
    if not existing_dates(spark, table):
        return spark.createDataFrame([], schemas.FEATURES)
    rows = read_features(spark, table).where(F.col(PARTITION) <= F.lit(last))
    return rows if first is None else rows.where(F.col(PARTITION) >= F.lit(first))


def replace_accounts(spark: SparkSession, rows: DataFrame, table: str, accounts: DataFrame, dates: list[dt.date]) -> None:
    """Make ``dates`` hold exactly ``rows``' rows for ``accounts`` (account_id); other accounts' rows stay."""
    if not dates:
        return
    others = current_rows(spark, table, min(dates), max(dates)).join(accounts, "account_id", "left_anti")
    # Staged before the write, which replaces the files that the other accounts' rows are read from.
    replace_dates(spark, stage(spark, others.unionByName(rows.select(*schemas.FEATURE_COLUMNS))), table, dates)


def bring_up_to_date(
    spark: SparkSession, rows: DataFrame, table: str, accounts: DataFrame, first: dt.date | None, last: dt.date
) -> DataFrame:
    """Make ``table`` hold exactly ``rows``' rows for ``accounts`` (account_id) from ``first`` to ``last``; returns the changes.

    One row per (account_id, seventh_tran_date) that is ``added``, ``removed`` or ``changed``, with the new
    values, null if removed. Only dates with changes are rewritten. Without ``first`` there is no earliest date.
    """
    after = stage(spark, rows.select(*schemas.FEATURE_COLUMNS))
    before = current_rows(spark, table, first, last).join(accounts, "account_id", "left_semi")
    key, packed = ["account_id", PARTITION], F.struct(*schemas.FEATURE_VALUE_COLUMNS)
    both = before.select(*key, packed.alias("old")).join(after.select(*key, packed.alias("new")), key, "full")
    change = (
        F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.col("old") != F.col("new"), "changed")
    )
    changes = both.select(*key, change.alias("change"), "new.*").where("change IS NOT NULL")
    changes = stage(spark, changes)  # compared before the table is rewritten
    dates = sorted(r[0] for r in changes.select(PARTITION).distinct().collect())
    replace_accounts(spark, after, table, accounts, dates)
    return changes


def write_cutover(spark: SparkSession, table: str, cutover: dt.date) -> None:
    spark.createDataFrame([(cutover,)], "cutover date").write.mode("overwrite").parquet(
        f"{table.rstrip('/')}/{CUTOVER_DIR}"
    )


def read_cutover(spark: SparkSession, table: str) -> dt.date | None:
    """The recorded backfill cutover, or None if the table has no backfill."""
    path = f"{table.rstrip('/')}/{CUTOVER_DIR}"
    try:
        rows = spark.read.schema("cutover date").parquet(path).collect()
    except Exception as exc:  # a missing folder is the only expected failure
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    return rows[0].cutover if rows else None


def existing_dates(spark: SparkSession, table: str, up_to: dt.date | None = None) -> list[dt.date]:
    """Partition dates currently holding rows (optionally only those on or before ``up_to``)."""
    try:
        df = read_features(spark, table).select(PARTITION)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return []
        raise
    if up_to is not None:
        df = df.where(F.col(PARTITION) <= F.lit(up_to))
    return sorted(r[PARTITION] for r in df.distinct().collect())


def backfill(spark: SparkSession, history_rows: DataFrame, table: str, cutover) -> DataFrame:
    """Load the history rows whose week ended by ``cutover``; replace (never append) every date <= cutover.

    Writes the rows first to a staging folder under the session's checkpoint folder, so the history job
    runs once, then replaces the dates and records the cutover. Returns the rows written.
    """
    k = as_date(cutover)
    rows = history_rows.where(F.col(PARTITION) <= F.lit(k)).select(*schemas.FEATURE_COLUMNS)
    staged = stage(spark, rows)
    dates = {r[PARTITION] for r in staged.select(PARTITION).distinct().collect()}
    dates |= set(existing_dates(spark, table, up_to=k))
    # Recorded first: if the job dies while replacing, daily runs still leave the backfill's dates alone.
    write_cutover(spark, table, k)
    replace_dates(spark, staged, table, sorted(dates))
    return staged


def replace_all(spark: SparkSession, rows: DataFrame, table: str) -> None:
    """Make the table hold exactly ``rows``; dates that it had and ``rows`` has not become empty."""
    staged = stage(spark, rows.select(*schemas.FEATURE_COLUMNS))
    dates = {r[PARTITION] for r in staged.select(PARTITION).distinct().collect()}
    replace_dates(spark, staged, table, sorted(dates | set(existing_dates(spark, table))))


def check_day(cutover: dt.date | None, run_date) -> dt.date:
    """The end date that a daily run loads; refused if it is on or before the backfill's ``cutover``."""
    end = as_date(run_date) - dt.timedelta(days=profiles.REPORTING_LAG_DAYS)
    if cutover is not None and end <= as_date(cutover):
        raise CutoverError(f"end date {end} is on or before the backfill cutover {cutover}")
    return end


def daily_dates(spark: SparkSession, table: str, dates: list[dt.date]) -> list[dt.date]:
    """Those of ``dates`` that daily runs own: the ones after the table's cutover, or all without a backfill."""
    cutover = read_cutover(spark, table)
    return [d for d in dates if cutover is None or d > cutover]


def load_day(spark: SparkSession, daily_rows: DataFrame, table: str, run_date) -> DataFrame:
    """Replace the partition seventh_tran_date = run_date - 1 with one daily run's rows.

    Refused (nothing changes) when that date is on or before the table's cutover.
    """
    end = check_day(read_cutover(spark, table), run_date)
    rows = daily_rows.where(F.col(PARTITION) == F.lit(end)).select(*schemas.FEATURE_COLUMNS)
    staged = stage(spark, rows)
    replace_dates(spark, staged, table, [end])
    return staged


def stage(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` once with a reliable checkpoint (cuts lineage; survives executor loss)."""
    if not spark.sparkContext.getCheckpointDir():
        raise RuntimeError("set spark.checkpoint.dir (a shared folder) before writing the feature table")
    return rows.checkpoint(eager=True)

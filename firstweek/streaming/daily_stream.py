"""Keep daily feature rows current while transaction files arrive, late rows included.

Each micro-batch of arriving postings is (1) landed into a transaction table partitioned by
(transaction_date, batch_id), replacing its own batch partitions so that a batch delivered again changes nothing,
and (2) brought into a table of account-day totals: those of the batch's own dates are computed anew from the
landed postings, copies removed. A posting dated d can change the closed end dates d .. d + 96. For the batch's
accounts, those dates are recomputed from the totals and replaced in the feature table, empty results included;
other accounts' rows can't have changed and stay. Raw postings of the lookback are not read again.

Progress is checkpointed by Structured Streaming: a restart resumes after the last committed batch and a
half-done batch is redone whole. No state store or watermark is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firstweek import profiles, schemas
from firstweek.functions.columns import as_date
from firstweek.operators import prepare, weeks
from firstweek.plans import feature_table, jobs, replay
from firstweek.sources.landing import ANY_AGE

BATCH = "batch_id"


#: Totals of an account's qualifying postings of one date, copies removed.
DAYS = T.StructType(
    [T.StructField("account_id", T.LongType())]
    + [T.StructField(c, T.DecimalType(28, 2) if c.startswith("purchase") else T.LongType()) for c in weeks.TOTAL_COLUMNS]
    + [T.StructField("posting_rows", T.LongType()), T.StructField("transaction_date", T.DateType())]
)


def read_landed_batches(spark: SparkSession, landed: str) -> DataFrame:
    """All postings landed so far, in the declared transaction schema."""
    schema = T.StructType(list(schemas.TRANSACTIONS.fields) + [T.StructField(BATCH, T.LongType())])
    return spark.read.schema(schema).parquet(landed).select(*schemas.TRANSACTIONS.fieldNames())


def _replace_partitions(rows: DataFrame, folder: str, *columns: str) -> None:
    """Make the partitions of ``rows`` hold exactly these; each gets one file, however many tasks the rows come from."""
    rows.repartition(*columns).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(folder)


def _update_days(spark: SparkSession, landed: str, days: str, dates: list[dt.date], lookup: DataFrame) -> None:
    """Compute the account-day totals of ``dates`` anew from the landed postings."""
    postings = read_landed_batches(spark, landed).where(F.col("transaction_date").isin(dates))
    totals = jobs.qualifying_days(prepare.standardize(postings), lookup, profiles.DAILY)
    _replace_partitions(totals.select(*DAYS.fieldNames()), days, "transaction_date")


def _touched_ends(dates: list[dt.date], first_end: dt.date, closed_end: dt.date) -> list[dt.date]:
    """Closed end dates first_end..closed_end that postings of ``dates`` can change."""
    touched = set()
    for d in dates:
        lo, hi = max(d, first_end), min(d + dt.timedelta(days=profiles.LOOKBACK_DAYS), closed_end)
        touched.update(lo + dt.timedelta(days=k) for k in range((hi - lo).days + 1))
    return sorted(touched)


def make_batch_handler(
    spark: SparkSession,
    accounts: DataFrame,
    lookup: DataFrame,
    landed: str,
    table: str,
    first_end,
    closed_end,
):
    """foreachBatch function that lands a batch and restates the closed dates it touches.

    Account-day totals are kept in a folder beside ``landed``. Refused if the table's backfill owns ``first_end``.
    """
    first = as_date(first_end)
    closed = as_date(closed_end)
    days = f"{landed.rstrip('/')}-days"
    feature_table.check_day(feature_table.read_cutover(spark, table), first + dt.timedelta(days=profiles.REPORTING_LAG_DAYS))

    def handle(batch: DataFrame, batch_id: int) -> None:
        _replace_partitions(batch.withColumn(BATCH, F.lit(batch_id).cast("long")), landed, "transaction_date", BATCH)
        found = batch.where("transaction_date IS NOT NULL").select("transaction_date").distinct().collect()
        dates = sorted(r[0] for r in found)  # the dates of one batch: bounded by the calendar
        if dates:
            _update_days(spark, landed, days, dates, lookup)
        ends = _touched_ends(dates, first, closed)
        if not ends:
            return
        arrived = feature_table.stage(spark, batch.select("account_id").distinct())
        totals = prepare.between_dates(
            spark.read.schema(DAYS).parquet(days), ends[0] - dt.timedelta(days=profiles.LOOKBACK_DAYS), ends[-1]
        )
        totals = weeks.account_days(totals.join(arrived, "account_id", "left_semi"), accounts, distinct_accounts=True)
        feature_table.replace_accounts(spark, replay.replay_from_days(totals, ends[0], ends[-1]), table, arrived, ends)

    return handle


def stream_daily(
    spark: SparkSession,
    source_dir: str,
    accounts: DataFrame,
    lookup: DataFrame,
    landed: str,
    table: str,
    checkpoint: str,
    first_end,
    closed_end,
    max_files_per_batch: int = 1,
    available_now: bool = True,
):
    """Start (and with ``available_now`` run to completion) the incremental daily feature stream.

    Files under ``source_dir`` are taken once each, whatever their age, oldest first, ``max_files_per_batch`` at a time. After the
    stream has taken every file the feature table equals the replay of run dates first_end + 1 ..
    closed_end + 1 over all postings.
    """
    source = (
        spark.readStream.schema(schemas.TRANSACTIONS)
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", ANY_AGE)
        .option("maxFilesPerTrigger", str(max_files_per_batch))
        .parquet(source_dir)
    )
    writer = source.writeStream.foreachBatch(
        make_batch_handler(spark, accounts, lookup, landed, table, first_end, closed_end)
    ).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query

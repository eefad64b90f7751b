"""A landed transaction table: files are loaded once each, and their many small files can be merged.

The table is a folder with one subfolder for each load, others for merged tables, and a log that names those
that count. A load is seen once its log row is written, so a failed one leaves nothing visible; delivered again,
it replaces its own subfolder. A merge writes a whole new subfolder, and its log row then takes the place of all
loads up to it. Readers that started earlier can go on, as old subfolders stay; delete those that
``unused_folders`` names when nothing reads them any more.

Structured Streaming's file source remembers every file it has taken in the checkpoint, whatever is merged
later and whatever the files' modification times are. Use one checkpoint for a table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firstweek import schemas

#: The file source forgets no file it has taken, so files may be of any age when they arrive.
ANY_AGE = "36500d"
DATE = "transaction_date"
LOG = "log"
#: Names the subfolders in the way of a partition column, so that several can be read as one table.
VERSION = "version"
_LOG_COLUMNS = "load long, folder string, merge long"


def _record(spark: SparkSession, table: str, load: int, folder: str, merge: int | None = None) -> None:
    row = spark.createDataFrame([(load, folder, merge)], _LOG_COLUMNS)
    row.coalesce(1).write.mode("append").parquet(f"{table}/{LOG}")


def _folders(spark: SparkSession, table: str) -> tuple[list[str], list[str], int, int]:
    """The subfolders that hold the table now, those that no longer count, and the numbers of the last load and merge."""
    log = spark.read.schema(_LOG_COLUMNS).parquet(f"{table}/{LOG}").distinct().collect()  # a row for each load and merge
    merge, upto, merged = max(((r.merge, r.load, r.folder) for r in log if r.merge is not None), default=(0, -1, None))
    loads = sorted((r.load, r.folder) for r in log if r.merge is None and r.load > upto)
    current = ([merged] if merged else []) + [folder for _, folder in loads]
    return current, sorted({r.folder for r in log} - set(current)), max(r.load for r in log), merge


def land_files(
    spark: SparkSession,
    source_dir: str,
    table: str,
    checkpoint: str,
    max_files_per_batch: int | None = None,
) -> None:
    """Load every not-yet-loaded parquet file under ``source_dir`` into ``table`` (partitioned by date)."""
    table = table.rstrip("/")

    def load(batch: DataFrame, number: int) -> None:
        folder = f"{VERSION}=load-{number}"
        batch.write.mode("overwrite").partitionBy(DATE).parquet(f"{table}/{folder}")
        _record(batch.sparkSession, table, number, folder)

    reader = spark.readStream.schema(schemas.TRANSACTIONS).option("recursiveFileLookup", "true").option("maxFileAge", ANY_AGE)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_batch))
    stream = reader.parquet(source_dir)
    query = stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _read(spark: SparkSession, table: str) -> DataFrame:
    """The table's rows and the ``file`` that each comes from."""
    table = table.rstrip("/")
    rows = spark.read.schema(schemas.TRANSACTIONS).option("basePath", table).parquet(*[f"{table}/{f}" for f in _folders(spark, table)[0]])
    return rows.select(*schemas.TRANSACTIONS.fieldNames(), F.col("_metadata.file_path").alias("file"))


def read_landed(spark: SparkSession, table: str) -> DataFrame:
    """The landed transaction table in declared column order."""
    return _read(spark, table).drop("file")


def unused_folders(spark: SparkSession, table: str) -> list[str]:
    """Subfolders whose rows a merged one holds by now."""
    return _folders(spark, table.rstrip("/"))[1]


def files_by_date(spark: SparkSession, table: str) -> DataFrame:
    """``transaction_date``, ``rows`` and ``files``: how many data files hold each date's rows."""
    per_file = _read(spark, table).groupBy(DATE, "file").agg(F.count("*").alias("rows"))
    return per_file.groupBy(DATE).agg(F.sum("rows").alias("rows"), F.count("*").alias("files"))


def compact(spark: SparkSession, table: str, max_rows: int) -> None:
    """Rewrite the table with as few files for each date as ``max_rows`` rows a file allow.

    Rows are numbered within the files they come from, and each file's first number follows from the counts of
    the others. So every new file is a task's own work, however many rows a date has. An interrupted run leaves
    the table as it was.
    """
    table = table.rstrip("/")
    rows, (*_, last, merge) = _read(spark, table), _folders(spark, table)
    earlier = Window.partitionBy(DATE).orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(DATE, "file").agg(F.count("*").alias("n"))
    firsts = sizes.select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    # All columns are in the order, so a repeated task gives equal rows the same numbers.
    within = Window.partitionBy("file").orderBy(*schemas.TRANSACTIONS.fieldNames())
    numbered = rows.withColumn("number", F.row_number().over(within) - 1).join(firsts, "file")
    part = F.floor((F.col("first") + F.col("number")) / max_rows).alias("part")
    folder = f"{VERSION}=merged-{uuid.uuid4().hex}"
    (
        numbered.select(*schemas.TRANSACTIONS.fieldNames(), part)
        .repartition(DATE, "part")
        .drop("part")
        .write.option("maxRecordsPerFile", max_rows)
        .partitionBy(DATE)
        .parquet(f"{table}/{folder}")
    )
    _record(spark, table, last, folder, merge + 1)

"""Command line: run a feature job over a folder of input tables.

    python -m firstweek history  --tables DIR --out PATH [--cap N]
    python -m firstweek daily    --tables DIR --run-date YYYY-MM-DD --out PATH
    python -m firstweek replay   --tables DIR --first-run D --last-run D --out PATH
    python -m firstweek backfill --tables DIR --cutover D --table PATH
    python -m firstweek load-day --tables DIR --run-date D --table PATH
    python -m firstweek database-history --connection FILE --lookup CSV --target TABLE
    python -m firstweek database-daily   --connection FILE --lookup CSV --target TABLE --run-date D

The database commands read card_transactions and card_accounts over JDBC and add their rows to the target
table. The connection file is JSON: {"url": "jdbc:...", "properties": {"driver": ..., "user": ..., "password": ...}}.

Otherwise results go to parquet; the feature table is partitioned by seventh_tran_date. The session comes from
the environment (spark-submit settings); spark.checkpoint.dir must name a shared folder for the
table-writing commands.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json

from pyspark.sql import SparkSession

from firstweek.plans import database, feature_table, runs
from firstweek.sources import csv_files


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="firstweek", description="First-week card features on Spark")
    sub = p.add_subparsers(dest="command", required=True)
    h = sub.add_parser("history", help="features for every account over all postings")
    h.add_argument("--cap", type=int, default=None, help="only accounts with account_id below this")
    d = sub.add_parser("daily", help="features for accounts whose first week ended the day before the run date")
    d.add_argument("--run-date", type=_date, default=None, help="defaults to today")
    r = sub.add_parser("replay", help="the union of daily runs over a range of run dates")
    r.add_argument("--first-run", type=_date, required=True)
    r.add_argument("--last-run", type=_date, required=True)
    b = sub.add_parser("backfill", help="load the feature table from history up to a cutover")
    b.add_argument("--cutover", type=_date, required=True)
    ld = sub.add_parser("load-day", help="replace one run date's partition of the feature table")
    ld.add_argument("--run-date", type=_date, required=True)
    for cmd in (h, d, r):
        cmd.add_argument("--out", required=True, help="parquet output folder (replaced)")
    for cmd in (b, ld):
        cmd.add_argument("--table", required=True, help="feature table folder")
    for cmd in (h, d, r, b, ld):
        cmd.add_argument("--tables", required=True, help="folder of <table>.parquet inputs")
    dh = sub.add_parser("database-history", help="append features of every account to a database table")
    dd = sub.add_parser("database-daily", help="replace one run date's rows in a database table")
    dd.add_argument("--run-date", type=_date, required=True)
    for cmd in (dh, dd):
        cmd.add_argument("--connection", required=True, help="JSON file with the JDBC url and properties")
        cmd.add_argument("--lookup", required=True, help="CSV file of the transaction-code lookup")
        cmd.add_argument("--target", required=True, help="table that takes the features")
    return p


def run_database_job(spark: SparkSession, args: argparse.Namespace) -> None:
    with open(args.connection) as file:
        connection = json.load(file)
    lookup = csv_files.read_lookup_csv(spark, args.lookup, dedupe=False)
    common = (spark, connection["url"], connection.get("properties", {}), lookup, args.target)
    if args.command == "database-daily":
        database.daily_to_database(*common, args.run_date)
    else:
        database.history_to_database(*common)


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"firstweek-{args.command}").getOrCreate()
    if args.command.startswith("database-"):
        run_database_job(spark, args)
        return
    if args.command == "history":
        df = runs.run_history_features(spark, args.tables, cap=args.cap)
    elif args.command == "daily":
        df = runs.run_daily_features(spark, args.tables, run_date=args.run_date or dt.date.today())
    elif args.command == "replay":
        df = runs.run_replay_daily(spark, args.tables, first_run=args.first_run, last_run=args.last_run)
    elif args.command == "backfill":
        feature_table.backfill(spark, runs.run_history_features(spark, args.tables), args.table, args.cutover)
        return
    else:
        daily = runs.run_daily_features(spark, args.tables, run_date=args.run_date)
        feature_table.load_day(spark, daily, args.table, args.run_date)
        return
    df.write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()

"""Compare a Spark result with a DuckDB statement over the same parquet tables, as multisets of rows."""

from __future__ import annotations

import collections
import datetime as dt
import decimal

import duckdb

VIEWS = ("card_transactions", "card_accounts", "tran_code_lookup", "qa_check_extract", "qa_account_extract", "customer")


def duck_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in VIEWS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, list | tuple):
        return tuple(_norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, int):
        return decimal.Decimal(v).normalize()
    return v


def normalized(rows) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in tuple(r)) for r in rows)


def diff(spark_rows, duck) -> tuple[int, list, list]:
    a, b = normalized(spark_rows), normalized(duck)
    only_spark = list((a - b).elements())
    only_duck = list((b - a).elements())
    return len(only_spark) + len(only_duck), only_spark[:5], only_duck[:5]

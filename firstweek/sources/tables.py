"""Readers for the inputs, each with its declared schema.

Paths are arguments: a folder of parquet tables, a single file, or any Hadoop-compatible location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firstweek import schemas

TABLE_SCHEMAS = {
    "card_transactions": schemas.TRANSACTIONS,
    "card_accounts": schemas.ACCOUNTS,
    "tran_code_lookup": schemas.LOOKUP,
    "qa_check_extract": schemas.EXTRACT,
    "qa_account_extract": schemas.EXTRACT,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read parquet with a declared schema; column pruning and filters reach the scan."""
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named input table from a folder of parquet tables."""
    return read_parquet(spark, table_path(tables_dir, name), TABLE_SCHEMAS[name])


def read_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "card_transactions")


def read_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "card_accounts")


def read_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tran_code_lookup")


def read_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "qa_check_extract")


def read_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(transactions, accounts, lookup) as the feature jobs take them."""
    return (
        read_transactions(spark, tables_dir),
        read_accounts(spark, tables_dir),
        read_lookup(spark, tables_dir),
    )

"""Monitoring of the features a model consumes, by account cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def account_cohorts(accounts: DataFrame) -> DataFrame:
    """One row per account: opening month (of its earliest opening date) and its product code.

    An account with several records takes the earliest opening date and the smallest product code.
    """
    return accounts.groupBy("account_id").agg(
        F.trunc(F.min("date_open"), "month").alias("open_month"),
        F.min("product_code").alias("product_code"),
    )


def feature_cohort_summary(features: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per (open_month, product_code): accounts with features, feature sums and the percentage's range.

    Accounts without an account record fall in the cohort (null, null). Both inputs are one row per
    account when joined, and the cohort aggregate is partial-aggregated map-side, so a very large
    cohort does not gather in one task.
    """
    joined = features.join(account_cohorts(accounts), "account_id", "left")
    return joined.groupBy("open_month", "product_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("accounts"),
        F.sum("days_to_ftran").cast("bigint").alias("sum_days_to_ftran"),
        F.sum("fwamtprch").cast("decimal(28,2)").alias("sum_fwamtprch"),
        F.min("fwpctprchcl").alias("min_fwpctprchcl"),
        F.max("fwpctprchcl").alias("max_fwpctprchcl"),
        F.sum("fwmccnumth").cast("bigint").alias("sum_fwmccnumth"),
        F.sum("fwnumcash").cast("bigint").alias("sum_fwnumcash"),
        F.sum("fwnumthigh").cast("bigint").alias("sum_fwnumthigh"),
    )

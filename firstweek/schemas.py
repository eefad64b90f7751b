"""Declared schemas of the inputs and of the feature table.

Every reader in :mod:`firstweek.sources` applies one of these, so no job depends on type inference.
"""

from pyspark.sql import types as T

TRANSACTIONS = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("transaction_date", T.DateType()),
        T.StructField("transaction_amount", T.DecimalType(18, 2)),
        T.StructField("output_transaction_code_internal", T.IntegerType()),
        T.StructField("transaction_category", T.IntegerType()),
        T.StructField("terms_balance", T.IntegerType()),
        T.StructField("merchant_sic_class_code", T.IntegerType()),
        T.StructField("debit_credit_indicator", T.StringType()),
        T.StructField("transaction_reference_number", T.StringType()),
        T.StructField("transaction_id", T.LongType()),
        T.StructField("time_post", T.StringType()),
        T.StructField("load_ts", T.TimestampType()),
    ]
)

ACCOUNTS = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("date_open", T.DateType()),
        T.StructField("original_credit_limit", T.DecimalType(18, 2)),
        T.StructField("product_code", T.StringType()),
        T.StructField("account_status", T.StringType()),
        T.StructField("updated_by", T.StringType()),
    ]
)

LOOKUP = T.StructType(
    [
        T.StructField("tran_code", T.IntegerType()),
        T.StructField("tran_cat_code", T.IntegerType()),
        T.StructField("tran_terms_bal", T.IntegerType()),
        T.StructField("Tran_Group", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)

# The QA extract is text throughout; only the exporter's row number is numeric.
EXTRACT_TEXT_COLUMNS = [
    "account_id",
    "transaction_date",
    "transaction_amount",
    "date_open",
    "original_credit_limit",
    "tran_code",
    "tran_cat_code",
    "tran_terms_bal",
    "merchant_category_code",
    "debit_credit_indicator",
    "updated_by",
]
EXTRACT = T.StructType(
    [T.StructField("a", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in EXTRACT_TEXT_COLUMNS]
)

FEATURES = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("seventh_tran_date", T.DateType()),
        T.StructField("days_to_ftran", T.LongType()),
        T.StructField("fwamtprch", T.DecimalType(18, 2)),
        T.StructField("fwpctprchcl", T.DecimalType(18, 2)),
        T.StructField("fwmccnumth", T.LongType()),
        T.StructField("fwnumcash", T.LongType()),
        T.StructField("fwnumthigh", T.LongType()),
    ]
)
FEATURE_COLUMNS = FEATURES.fieldNames()
FEATURE_VALUE_COLUMNS = FEATURE_COLUMNS[2:]

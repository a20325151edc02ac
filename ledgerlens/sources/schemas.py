"""Fixed schemas of the input tables and of the stored outputs.

Inputs are read with these schemas rather than inferred, so a delivery with
a drifted type fails at the scan instead of deep inside a report.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)

LEDGER_TXNS_SCHEMA = StructType(
    [
        StructField("txn_id", LongType()),
        StructField("account_id", LongType()),
        StructField("txn_date", StringType()),
        StructField("type", StringType()),
        StructField("description", StringType()),
        StructField("category", StringType()),
        StructField("amount", MONEY),
        StructField("notes", StringType()),
        StructField("loaded_at", TimestampType()),
    ]
)

ACCOUNTS_SCHEMA = StructType(
    [
        StructField("account_id", LongType()),
        StructField("holder_alias", StringType()),
        StructField("account_kind", StringType()),
        StructField("currency", StringType()),
        StructField("opened_on", DateType()),
        StructField("closed_on", DateType()),
    ]
)

ACCOUNT_BUDGETS_SCHEMA = StructType(
    [
        StructField("account_id", LongType()),
        StructField("category", StringType()),
        StructField("monthly_budget", MONEY),
    ]
)

CATEGORY_BUDGETS_SCHEMA = StructType(
    [
        StructField("category", StringType()),
        StructField("monthly_budget", MONEY),
    ]
)

CLEAN_LEDGER_SCHEMA = StructType(
    [
        StructField("txn_id", LongType()),
        StructField("account_id", LongType()),
        StructField("date", DateType()),
        StructField("type", StringType()),
        StructField("description", StringType()),
        StructField("category", StringType()),
        StructField("amount", MONEY),
        StructField("notes", StringType()),
        StructField("loaded_at", TimestampType()),
        StructField("period", DateType()),
        StructField("month", IntegerType()),
        StructField("month_name", StringType()),
        StructField("week", StringType()),
        StructField("day_name", StringType()),
    ]
)
CLEAN_LEDGER_COLUMNS = [f.name for f in CLEAN_LEDGER_SCHEMA.fields]

QUARANTINE_SCHEMA = StructType(
    [
        StructField("txn_id", LongType()),
        StructField("account_id", LongType()),
        StructField("txn_date", StringType()),
        StructField("type", StringType()),
        StructField("category", StringType()),
        StructField("amount", MONEY),
        StructField("loaded_at", TimestampType()),
        StructField("reason", StringType()),
    ]
)

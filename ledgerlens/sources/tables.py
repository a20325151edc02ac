"""Readers of the input tables, by directory and table name.

Each table is a Parquet file or directory named ``<name>.parquet`` inside a
data directory. Reads use the fixed schemas, so Spark prunes columns and
pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlens.sources.schemas import (
    ACCOUNT_BUDGETS_SCHEMA,
    ACCOUNTS_SCHEMA,
    CATEGORY_BUDGETS_SCHEMA,
    LEDGER_TXNS_SCHEMA,
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_ledger_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ledger deliveries: one row per delivered record, repeats included."""
    return read_table(spark, data_dir, "ledger_txns", LEDGER_TXNS_SCHEMA)


def read_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "accounts", ACCOUNTS_SCHEMA)


def read_account_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-account monthly budgets, one row per account and category."""
    return read_table(spark, data_dir, "account_budgets", ACCOUNT_BUDGETS_SCHEMA)


def read_category_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared monthly budget per expense category."""
    return read_table(spark, data_dir, "category_budgets", CATEGORY_BUDGETS_SCHEMA)

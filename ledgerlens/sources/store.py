"""Stored tables: where they live, how they are written and read back.

Outputs go under a shared working folder named by the session setting
``spark.checkpoint.dir``, so every executor of a cluster sees them. Each
input directory gets its own subfolder, so stored results of one data set
are never reused for another.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.dates import day_name, month_name, week_label
from ledgerlens.sources.schemas import CLEAN_LEDGER_COLUMNS, CLEAN_LEDGER_SCHEMA, QUARANTINE_SCHEMA


def work_dir(spark: SparkSession) -> str:
    """The shared working folder, from the session's ``spark.checkpoint.dir``."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    return d.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared working folder, its lineage cut."""
    spark = df.sparkSession
    folder = work_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint(eager=True)


def output_root(spark: SparkSession, data_dir: str) -> str:
    """Folder for stored outputs derived from the tables in ``data_dir``."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{work_dir(spark)}/ledgerlens/{digest}"


def stored(spark: SparkSession, path: str) -> bool:
    """Whether a completed Spark write exists at ``path`` (its ``_SUCCESS`` marker)."""
    try:
        spark.read.text(f"{path}/_SUCCESS").limit(1).collect()
    except AnalysisException:
        return False
    return True


def write_clean_ledger(cleaned: DataFrame, path: str) -> None:
    """Replace the stored cleaned ledger, one folder per ``period``.

    Rows arrive hash-partitioned by ``txn_id`` from the de-duplication, so
    every task holds every month; written as they are, each task would
    leave a small file in every month folder. A range shuffle on
    ``(period, account_id, txn_id)`` first gives each task one contiguous
    slice of months and accounts instead, so a month folder holds a few
    files sorted by account. ``txn_id`` in the range key lets the sampler
    split a month of one very active account over several tasks. The
    partition count is left to adaptive execution. The names that follow from
    the date are added after the shuffle, so they are neither worked out
    for the sampler nor moved.
    """
    order = ["period", "account_id", "txn_id"]
    date = F.col("date")
    names = {"month_name": month_name(date), "week": week_label(date), "day_name": day_name(date)}
    (
        cleaned.drop(*names)
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(names)
        .select(*cleaned.columns)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")  # months that no longer exist must go
        .partitionBy("period")
        .parquet(path)
    )


def read_clean_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The stored cleaned ledger with its fixed schema and column order."""
    return spark.read.schema(CLEAN_LEDGER_SCHEMA).parquet(path).select(*CLEAN_LEDGER_COLUMNS)


def write_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(path)

"""Tables of the document corpus, and tables written between steps."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.store import work_dir


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table in the shared folder under a fresh name and read it back.

    Cuts the lineage: later steps read files that every executor can reach,
    so a lost executor does not repeat the work before this point.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/ledgerlens-llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def one_row_each(rows: DataFrame, key: str) -> DataFrame:
    """The rows with each key once: of several, the first in column order stays. Rows without a key all stay."""
    keyed = rows.where(F.col(key).isNotNull())
    if keyed.groupBy(key).count().where("count > 1").isEmpty():
        return rows
    chosen = keyed.groupBy(key).agg(F.min(F.struct(*rows.columns)).alias("row")).select("row.*")
    return stored(chosen.unionByName(rows.where(F.col(key).isNull())), "single-rows")

"""Keep the monthly sums behind the reports current while the ledger arrives.

The state of the stream is the delivery that counts of each transaction. When
another takes its place, the old one leaves its cell and the new one enters
its own. Each micro-batch adds up what changed per cell in a folder of its own,
so a replayed batch rewrites only that, and the cells are read without
looking at the ledger again.

The state grows with the number of transactions; for a large ledger set
``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB provider.
"""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict
from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from ledgerlens.functions import blank_to_null, iso_date, strip_ws
from ledgerlens.sources.schemas import LEDGER_TXNS_SCHEMA
from ledgerlens.sources.store import stored

SNAPSHOT_EVERY = 50
"""Batches between two snapshots of all cells."""

IDS_TOGETHER = 512
"""Transactions whose ids are next to one another share a state, which is far cheaper than one for each."""

CELL = ["account_id", "period", "type", "category"]
_CELLS = "account_id long, period date, type string, category string, n_transactions long, total decimal(38,2)"
# A delivery is kept as the fields that decide which one counts, in order, and then the rest of its cell.
_ORDER = 8
_CHANGE = "account_id long, period date, type string, category string, n int, cents decimal(38,0)"
_STATE = "deliveries string"


def _parsed(text: str) -> list:
    loaded, cents, *texts, account = (fields := json.loads(text))[:_ORDER]
    return [int(loaded), None if cents is None else int(cents), *texts, int(account), *fields[_ORDER:]]


def _rank(delivery: list) -> tuple:
    """Sorts the delivery that counts first: the newest, then the greatest amount, then the least text, nulls first."""
    loaded, cents, *rest = delivery[:_ORDER]
    return (-loaded, cents is None, -(cents or 0), *[(value is not None, value) for value in rest])


def _revise(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take new deliveries of some transactions into account; give what this takes from cells and adds to them.

    The state is a JSON object from each transaction's id to its counting delivery.
    """
    counting = json.loads(state.get[0]) if state.exists else {}
    before = {}
    for batch in batches:
        for txn_id, delivery in zip(batch["txn_id"], batch["delivery"]):
            new, old = _parsed(delivery), counting.get(str(txn_id))
            if old is None or _rank(new) < _rank(old):
                before.setdefault(str(txn_id), old)
                counting[str(txn_id)] = new
    if not before:
        return
    state.update((json.dumps(counting),))
    changes = defaultdict(lambda: [0, 0])
    for txn_id, old in before.items():
        for delivery, sign in ((old, -1), (counting[txn_id], 1)):
            if delivery and delivery[_ORDER] is not None:
                change = changes[tuple(delivery[_ORDER - 1 :])]
                change[0] += sign
                change[1] += sign * (delivery[1] or 0)
    rows = [(account, dt.date.fromisoformat(period), kind, category, n, Decimal(cents)) for (account, period, kind, category), (n, cents) in changes.items()]
    if rows:
        yield pd.DataFrame(rows, columns=[*CELL, "n", "cents"])


class CellStream:
    """Monthly cells of one ledger, kept under ``out_dir``."""

    def __init__(self, out_dir: str, snapshot_every: int = SNAPSHOT_EVERY):
        self.root = out_dir.rstrip("/")
        self.snapshot_every = snapshot_every

    def run(self, spark: SparkSession, source_path: str, max_files_per_trigger: int | None = None) -> None:
        """Take in every delivery file not yet seen, then stop; a later run goes on from there."""
        source = source_path.rstrip("/")
        reader = spark.readStream.schema(LEDGER_TXNS_SCHEMA)
        if max_files_per_trigger is not None:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        # A pattern that matches the path alone lets the stream start from a single file too.
        period = F.trunc(iso_date(strip_ws("txn_date")), "month")
        fields = [
            F.unix_micros("loaded_at"),
            (F.col("amount") * 100).cast("long"),
            *["txn_date", "type", "category", "description", "notes", "account_id"],
            *[period, strip_ws("type"), blank_to_null("category")],
        ]
        delivery = F.to_json(F.array(*[F.col(x).cast("string") if isinstance(x, str) else x.cast("string") for x in fields]))
        together = F.floor(F.col("txn_id") / IDS_TOGETHER).alias("together")
        deliveries = reader.parquet(f"{source[:-1]}[{source[-1]}]").select(together, "txn_id", delivery.alias("delivery"))
        changes = deliveries.groupBy("together").applyInPandasWithState(
            _revise, _CHANGE, _STATE, "append", GroupStateTimeout.NoTimeout
        )
        query = (
            changes.writeStream.foreachBatch(self._store)
            .outputMode("append")
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def _store(self, changes: DataFrame, batch_id: int) -> None:
        added = changes.groupBy(*CELL).agg(
            F.sum("n").cast("long").alias("n_transactions"), (F.sum("cents") / 100).cast("decimal(38,2)").alias("total")
        )
        added.write.mode("overwrite").parquet(f"{self.root}/changes/batch={batch_id}")
        if batch_id > 0 and batch_id % self.snapshot_every == 0:
            self._sums(changes.sparkSession, batch_id).write.mode("overwrite").parquet(f"{self.root}/snapshots/batch={batch_id}")

    def _sums(self, spark: SparkSession, before_or_at: int | None = None) -> DataFrame:
        """All changes added up, from the newest complete snapshot on."""
        schema = StructType.fromDDL(f"{_CELLS}, batch long")
        changes = spark.read.schema(schema).parquet(f"{self.root}/changes")
        newest = changes.agg(F.max("batch")).first()[0] if before_or_at is None else before_or_at - 1
        first = (newest or 0) // self.snapshot_every * self.snapshot_every
        while first > 0 and not stored(spark, f"{self.root}/snapshots/batch={first}"):
            first -= self.snapshot_every
        if first > 0:
            snapshot = spark.read.schema(schema).parquet(f"{self.root}/snapshots").where(F.col("batch") == first)
            changes = changes.where(F.col("batch") > first).unionByName(snapshot)
        if before_or_at is not None:
            changes = changes.where(F.col("batch") <= before_or_at)
        summed = changes.groupBy(*CELL).agg(F.sum("n_transactions").alias("n_transactions"), F.sum("total").alias("total"))
        return summed.where("n_transactions > 0").select(*CELL, "n_transactions", F.col("total").cast("decimal(38,2)").alias("total"))

    def cells(self, spark: SparkSession) -> DataFrame:
        """Number and exact total of the transactions of every account, month, type and category."""
        return self._sums(spark)

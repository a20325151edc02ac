"""Match payments with one another: transfers between own accounts, and payments entered twice."""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import KEY
from ledgerlens.functions import WHITE_SPACE_CLASS, blank_to_null
from ledgerlens.functions.sqltext import strip_sql
from ledgerlens.operators.cells import is_expense, is_income
from ledgerlens.operators.cleaning import CLEAN_LEDGER_CTES
from ledgerlens.sources.store import checkpointed

MAX_DAYS = 3


def _matched(group: pd.DataFrame) -> pd.DataFrame:
    """Pairs of one holder, amount and pair of days: each payment out, by id, takes the first free one into another account."""
    free = {}
    for account, rows in group[~group["out"]].groupby("account_id"):
        free[account] = sorted(rows["txn_id"], reverse=True)
    heads = [(ids[-1], account) for account, ids in free.items()]
    heapq.heapify(heads)
    pairs = []
    for out in group[group["out"]].sort_values("txn_id").itertuples():
        own = heapq.heappop(heads) if heads and heads[0][1] == out.account_id else None
        if heads:
            into, account = heapq.heappop(heads)
            pairs.append((out.txn_id, into, out.account_id, account))
            free[account].pop()
            if free[account]:
                heapq.heappush(heads, (free[account][-1], account))
        if own:
            heapq.heappush(heads, own)
    found = pd.DataFrame(pairs, columns=["out_txn_id", "in_txn_id", "out_account_id", "in_account_id"])
    return found.assign(amount=group["amount"].iloc[0], date=group["sent_on"].iloc[0])


def _pairs(moved: DataFrame) -> DataFrame:
    """The transfers among payments of equal holder, amount and ``sent_on``.

    Most payments meet no counterpart, and most others only one, so counting
    them first leaves few to be dealt out one by one.
    """
    keys = ["holder", "amount", "sent_on"]
    sides = {"out": F.col("out"), "in": ~F.col("out")}
    ends = [F.min(F.when(is_side, F.col(name))).alias(f"{side}_{name}") for side, is_side in sides.items() for name in ("txn_id", KEY)]
    counts = [F.count_if(is_side).alias(f"n_{side}") for side, is_side in sides.items()]
    met = moved.groupBy(*keys).agg(*ends, *counts, F.min(KEY).alias("a"), F.max(KEY).alias("b"))
    met = met.where("n_out > 0 AND n_in > 0 AND a != b")
    columns = ["out_txn_id", "in_txn_id", "out_account_id", "in_account_id", "amount", "date"]
    single = met.where("n_out = 1 AND n_in = 1").withColumnRenamed("sent_on", "date").select(*columns)
    several = moved.join(met.where("n_out > 1 OR n_in > 1").select(*keys), keys, "left_semi")
    return single.unionByName(several.groupBy(*keys).applyInPandas(_matched, single.schema))


def own_account_transfers(tx: DataFrame, accounts: DataFrame) -> DataFrame:
    """Money that left one account of a holder and arrived in another within ``MAX_DAYS``.

    No payment is in two transfers: pairs fewest days apart come first, then
    those with the smallest ids. One pass for each number of days pairs what is
    left, so payments meet only those of the same holder, amount and day.
    """
    holders = accounts.select(KEY, blank_to_null("holder_alias").alias("holder")).where("holder IS NOT NULL")
    moved = tx.where((is_income() | is_expense()) & (F.col("amount") > 0))
    moved = checkpointed(moved.select("txn_id", KEY, "date", "amount", is_expense().alias("out")).join(holders, KEY))
    sides = moved.groupBy("holder", "amount").agg(F.min("out").alias("a"), F.max("out").alias("b")).where("a != b")
    left = checkpointed(moved.join(sides.select("holder", "amount"), ["holder", "amount"], "left_semi"))
    found = None
    for days in range(MAX_DAYS + 1):
        sent_on = F.when(F.col("out"), F.col("date")).otherwise(F.date_sub("date", days))
        pairs = checkpointed(_pairs(left.withColumn("sent_on", sent_on)).withColumn("days_taken", F.lit(days)))
        found = pairs if found is None else found.unionAll(pairs)
        taken = pairs.select(F.explode(F.array("out_txn_id", "in_txn_id")).alias("txn_id"))
        left = left.join(taken, "txn_id", "left_anti")
    return found


def possible_double_entries(tx: DataFrame) -> DataFrame:
    """Pairs of payments that agree in account, type and amount, lie close in time and are described alike but not equally.

    Descriptions are alike if at least half of all their distinct words occur in
    both. Payments are compared only with those of the same and the next span of days.
    """
    words = F.filter(F.array_distinct(F.split(F.lower("description"), f"{WHITE_SPACE_CLASS}+")), lambda word: word != "")
    span = F.floor(F.datediff("date", F.lit("1970-01-01").cast("date")) / (MAX_DAYS + 1))
    real = tx.where((is_income() | is_expense()) & (F.col("amount") != 0))
    real = real.select("txn_id", KEY, "type", "amount", "date", "description", words.alias("words"), span.alias("span")).where(F.size("words") > 0)
    one = real.withColumn("span", F.explode(F.array("span", F.col("span") + 1))).alias("one")
    other = real.alias("other")
    # A pair in one span would be found from both sides, so there the smaller id looks for the greater.
    same_span = F.floor(F.datediff("one.date", F.lit("1970-01-01").cast("date")) / (MAX_DAYS + 1)) == F.col("other.span")
    shared = F.size(F.array_intersect("one.words", "other.words"))
    alike = 2 * shared >= F.size("one.words") + F.size("other.words") - shared
    keys = [F.col(f"one.{name}") == F.col(f"other.{name}") for name in (KEY, "type", "amount", "span")]
    near = F.abs(F.datediff("one.date", "other.date")) <= MAX_DAYS
    once = ~same_span | (F.col("one.txn_id") < F.col("other.txn_id"))
    condition = keys[0] & keys[1] & keys[2] & keys[3] & near & once & (F.col("one.description") != F.col("other.description")) & alike
    found = one.join(other, condition)
    first, second = (F.struct(*[F.col(f"{side}.{name}") for name in ("txn_id", "date", "description")]) for side in ("one", "other"))
    pair = found.select(F.array_sort(F.array(first, second)).alias("pair"), f"one.{KEY}", "one.type", "one.amount")
    a, b = F.col("pair")[0], F.col("pair")[1]
    return pair.select(
        a["txn_id"].alias("txn_id"),
        b["txn_id"].alias("other_txn_id"),
        KEY,
        "type",
        "amount",
        a["date"].alias("date"),
        b["date"].alias("other_date"),
        a["description"].alias("description"),
        b["description"].alias("other_description"),
    )


_WORDS = f"list_filter(list_distinct(regexp_split_to_array(lower(description), '{WHITE_SPACE_CLASS}+')), lambda w: w <> '')"

POSSIBLE_DOUBLE_ENTRIES_SQL = f"""WITH {CLEAN_LEDGER_CTES},
real AS (
  SELECT txn_id, account_id, type, amount, date, description, {_WORDS} AS words
  FROM clean_ledger WHERE type IN ('Income', 'Expense') AND amount <> 0
)
SELECT a.txn_id, b.txn_id AS other_txn_id, a.account_id, a.type, a.amount, a.date, b.date AS other_date,
  a.description, b.description AS other_description
FROM real a JOIN real b ON a.account_id = b.account_id AND a.type = b.type AND a.amount = b.amount AND a.txn_id < b.txn_id
WHERE abs(a.date - b.date) <= 3 AND a.description <> b.description AND len(a.words) > 0 AND len(b.words) > 0
  AND 2 * len(list_intersect(a.words, b.words)) >= len(list_distinct(a.words || b.words))"""

TRANSFER_CANDIDATES_SQL = f"""WITH {CLEAN_LEDGER_CTES},
holders AS (SELECT account_id, {strip_sql('holder_alias')} AS holder FROM accounts WHERE {strip_sql('holder_alias')} <> ''),
moved AS (SELECT c.*, h.holder FROM clean_ledger c JOIN holders h ON c.account_id = h.account_id WHERE amount > 0)
SELECT (i.date - o.date)::INTEGER AS days_taken, o.txn_id AS out_txn_id, i.txn_id AS in_txn_id,
  o.account_id AS out_account_id, i.account_id AS in_account_id, o.amount, o.date
FROM moved o JOIN moved i ON o.holder = i.holder AND o.amount = i.amount AND o.account_id <> i.account_id
WHERE o.type = 'Expense' AND i.type = 'Income' AND i.date - o.date BETWEEN 0 AND 3
ORDER BY days_taken, out_txn_id, in_txn_id"""
"""All possible transfers in the order in which they are accepted unless a payment is already taken."""

"""Payments far above what an account usually pays in a category."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.config import KEY
from ledgerlens.operators.cells import is_expense
from ledgerlens.operators.cleaning import CLEAN_LEDGER_CTES
from ledgerlens.sources.store import checkpointed

GROUP = [KEY, "category"]
LEADING_DIGITS = 4


def middle_amounts(payments: DataFrame) -> DataFrame:
    """The two middle amounts, ``low`` and ``high``, of each account and category; equal for an odd number of rows.

    Equal amounts are counted first. Amounts that share their leading digits
    form a bin; the counts of bins tell which of them holds the middle, and
    only that bin's amounts are ranked. So no task sorts all amounts of a
    busy account.
    """
    cents = (F.col("amount") * 100).cast("long")
    step = F.pow(F.lit(10), F.greatest(F.length(cents.cast("string")) - LEADING_DIGITS, F.lit(0))).cast("long")
    counts = checkpointed(
        payments.groupBy(*GROUP, "amount").agg(F.count(F.lit(1)).alias("n")).withColumn("bin", cents - F.pmod(cents, step))
    )
    ordered = Window.partitionBy(*GROUP).orderBy("bin")
    bins = (
        counts.groupBy(*GROUP, "bin")
        .agg(F.sum("n").alias("in_bin"))
        .withColumn("ahead", F.sum("in_bin").over(ordered) - F.col("in_bin"))
        .withColumn("rows", F.sum("in_bin").over(Window.partitionBy(*GROUP)))
        .withColumn("first", F.expr("(rows - 1) div 2"))
        .withColumn("second", F.expr("rows div 2"))
        .where("ahead <= second AND first < ahead + in_bin")
        .drop("in_bin")
    )
    inside = Window.partitionBy(*GROUP, "bin").orderBy("amount")
    ranked = counts.join(bins, [*GROUP, "bin"]).withColumn("before", F.col("ahead") + F.sum("n").over(inside) - F.col("n"))
    middle = ranked.where("before <= second AND first < before + n")
    return middle.groupBy(*GROUP).agg(F.min("amount").alias("low"), F.max("amount").alias("high"))


def unusual_expenses(tx: DataFrame, factor: float = 5) -> DataFrame:
    """Expenses above ``factor`` times the median of their account and category.

    Refunds, zero and missing amounts and uncategorised expenses play no part.
    """
    payments = tx.where(is_expense() & F.col("category").isNotNull() & (F.col("amount") > 0))
    both = F.col("low") + F.col("high")
    return (
        payments.join(middle_amounts(payments), GROUP)
        .where(F.col("amount") * 2 > F.lit(Decimal(str(factor))) * both)
        .select(
            "txn_id", KEY, "date", "category", "description", "amount", (both.cast("double") / 2).alias("typical_amount")
        )
    )


# DuckDB statement of the same result, used by the tests ---------------------

UNUSUAL_EXPENSES_SQL = f"""WITH {CLEAN_LEDGER_CTES},
paid AS (SELECT * FROM clean_ledger WHERE type = 'Expense' AND category IS NOT NULL AND amount > 0),
typical AS (SELECT account_id, category, median((amount * 100)::DOUBLE) AS cents FROM paid GROUP BY ALL)
SELECT txn_id, account_id, date, category, description, amount, cents / 100 AS typical_amount
FROM paid JOIN typical USING (account_id, category) WHERE (amount * 100)::DOUBLE > 5 * cents"""

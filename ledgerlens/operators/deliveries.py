"""How the ledger arrives: late deliveries and corrected re-deliveries.

Both reports are single grouped aggregations. Their partial results are
combined before the shuffle, so a month or a transaction with a very large
share of the deliveries still sends one row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import KEY
from ledgerlens.functions import blank_to_null, money, pct, rnd
from ledgerlens.functions.sqltext import pct_sql, rnd_sql, strip_sql
from ledgerlens.operators.cleaning import CLEAN_LEDGER_CTES, delivery_order_key

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def whole_months_between(start: Column, end: Column) -> Column:
    """Whole calendar months from ``start`` to ``end``.

    The difference of month numbers, less one when ``end`` falls on an
    earlier day of its month than ``start`` does; negative when ``end`` is
    earlier.
    """
    months = (F.year(end) * 12 + F.month(end)) - (F.year(start) * 12 + F.month(start))
    return (months - F.when(F.dayofmonth(end) < F.dayofmonth(start), 1).otherwise(0)).cast("int")


def late_delivery_profile(tx: DataFrame) -> DataFrame:
    """Per month of arrival: how many transactions arrived late, and by how much.

    A transaction arrives in the month of its counting delivery's
    ``loaded_at`` (UTC). It is late when at least one whole month passed
    between its payment date and that arrival. ``late_pct`` is the late
    share of the month's arrivals; the mean and largest delay are over late
    transactions only, null when there are none.
    """
    arrived = utc_date(F.col("loaded_at"))
    late_by = whole_months_between(F.col("date"), arrived)
    rows = tx.select(F.trunc(arrived, "month").alias("arrival_period"), late_by.alias("late_by"))
    is_late = F.col("late_by") >= 1
    agg = rows.groupBy("arrival_period").agg(
        F.count(F.lit(1)).alias("n_txns"),
        F.count_if(is_late).alias("n_late"),
        F.avg(F.when(is_late, F.col("late_by"))).alias("avg_late"),
        F.max(F.when(is_late, F.col("late_by"))).alias("max_late"),
    )
    return agg.select(
        "arrival_period",
        F.col("n_txns").cast("bigint").alias("n_txns"),
        F.col("n_late").cast("bigint").alias("n_late"),
        rnd(pct(F.col("n_late"), F.col("n_txns")), 2).alias("late_pct"),
        rnd(F.col("avg_late"), 2).alias("avg_months_late"),
        F.col("max_late").cast("int").alias("max_months_late"),
    )


def correction_audit(raw: DataFrame) -> DataFrame:
    """Transactions delivered more than once whose amount or category changed.

    The old values are those of the first delivery (earliest ``loaded_at``,
    ties broken as the cleaning rules break them), the new ones those of the
    delivery that counts. Categories are compared stripped, a blank one as
    missing; a change to or from a missing value counts.
    """
    rule = delivery_order_key()
    # The rules that follow category can't change the first delivery's amount or category.
    first = F.struct(
        "loaded_at", F.col("amount").isNull(), (-F.col("amount")).alias("largest_first"), "txn_date", "type", "category", "amount"
    )
    agg = raw.groupBy("txn_id").agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.min(first).alias("first"),
        F.min(rule).alias("winner"),
    )
    old_amount = F.col("first.amount")
    new_amount = F.col("winner.amount")
    old_cat = blank_to_null(F.col("first.category"))
    new_cat = blank_to_null(F.col("winner.category"))
    changed = ~old_amount.eqNullSafe(new_amount) | ~old_cat.eqNullSafe(new_cat)
    return agg.filter((F.col("n_deliveries") >= 2) & changed).select(
        "txn_id",
        F.col("winner.account_id").alias(KEY),
        F.col("n_deliveries").cast("bigint").alias("n_deliveries"),
        F.col("first.loaded_at").alias("first_loaded_at"),
        F.col("winner.loaded_at").alias("counted_loaded_at"),
        old_amount.alias("old_amount"),
        new_amount.alias("new_amount"),
        money(new_amount - old_amount).alias("amount_change"),
        old_cat.alias("old_category"),
        new_cat.alias("new_category"),
    )


# DuckDB statements of the same results, used by the tests ------------------

LATE_DELIVERY_PROFILE_SQL = f"""WITH {CLEAN_LEDGER_CTES},
a AS (
  SELECT date, (epoch_us(loaded_at) // {MICROS_PER_DAY})::INTEGER AS arrived_day FROM clean_ledger
),
b AS (SELECT date, (DATE '1970-01-01' + arrived_day) AS arrived FROM a),
r AS (
  SELECT date_trunc('month', arrived)::DATE AS arrival_period,
    ((year(arrived) * 12 + month(arrived)) - (year(date) * 12 + month(date))
      - CASE WHEN day(arrived) < day(date) THEN 1 ELSE 0 END)::INTEGER AS late_by
  FROM b
),
g AS (
  SELECT arrival_period, count(*) AS n, count(*) FILTER (WHERE late_by >= 1) AS nl,
    avg(late_by) FILTER (WHERE late_by >= 1) AS al, max(late_by) FILTER (WHERE late_by >= 1) AS ml
  FROM r GROUP BY arrival_period
)
SELECT arrival_period, n::BIGINT AS n_txns, nl::BIGINT AS n_late, {rnd_sql(pct_sql('nl', 'n'), 2)} AS late_pct,
  {rnd_sql('al', 2)} AS avg_months_late, ml::INTEGER AS max_months_late
FROM g"""

CORRECTION_AUDIT_SQL = f"""WITH {CLEAN_LEDGER_CTES},
firsts AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY txn_id
      ORDER BY loaded_at ASC, amount DESC NULLS LAST, txn_date ASC NULLS FIRST, type ASC NULLS FIRST,
               category ASC NULLS FIRST, description ASC NULLS FIRST, notes ASC NULLS FIRST, account_id ASC) AS rn_
    FROM ledger_txns) WHERE rn_ = 1
),
counts AS (SELECT txn_id, count(*) AS n FROM ledger_txns GROUP BY txn_id HAVING count(*) >= 2),
j AS (
  SELECT c.txn_id, w.account_id, c.n, f.loaded_at AS first_loaded_at, w.loaded_at AS counted_loaded_at,
    f.amount AS old_amount, w.amount AS new_amount,
    nullif({strip_sql('f.category')}, '') AS old_category, nullif({strip_sql('w.category')}, '') AS new_category
  FROM counts c JOIN firsts f ON c.txn_id = f.txn_id JOIN winners w ON c.txn_id = w.txn_id
)
SELECT txn_id, account_id, n::BIGINT AS n_deliveries, first_loaded_at, counted_loaded_at, old_amount, new_amount,
  (new_amount - old_amount)::DECIMAL(18,2) AS amount_change, old_category, new_category
FROM j
WHERE old_amount IS DISTINCT FROM new_amount OR old_category IS DISTINCT FROM new_category"""

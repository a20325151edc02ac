"""Payments that return every week or month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import KEY
from ledgerlens.functions import money
from ledgerlens.operators.cells import is_expense, is_income
from ledgerlens.operators.cleaning import CLEAN_LEDGER_CTES

CADENCES = {"weekly": (6, 8), "monthly": (25, 35)}
"""Fewest and most days from one payment to the next."""


def recurring_payments(tx: DataFrame, min_payments: int = 3) -> DataFrame:
    """Series of payments with one description whose gaps are all weekly or all monthly.

    Payments of one day are one. A payment may end one series and begin the
    next. A series still runs unless its account has entries from after the
    next payment was due.
    """
    payee = [KEY, "type", "description"]
    real = (is_income() | is_expense()) & (F.col("amount") > 0) & (F.col("description") != "")
    days = tx.where(real).groupBy(*payee, "date").agg(F.sum("amount").alias("amount"))
    dates = Window.partitionBy(*payee).orderBy("date")
    gap = F.datediff("date", "before")
    cadence = F.lit("")
    for name, (fewest, most) in CADENCES.items():
        cadence = F.when(gap.between(fewest, most), F.lit(name)).otherwise(cadence)
    gaps = days.withColumn("before", F.lag("date").over(dates)).where("before IS NOT NULL").withColumn("cadence", cadence)
    # A run of gaps keeps the difference between its places among all gaps and among those of its cadence.
    alike = F.row_number().over(Window.partitionBy(*payee, "cadence").orderBy("date"))
    runs = gaps.withColumn("run", F.row_number().over(dates) - alike).where("cadence != ''")
    series = runs.groupBy(*payee, "cadence", "run").agg(
        F.min("before").alias("first_date"),
        F.max("date").alias("last_date"),
        (F.count(F.lit(1)) + 1).alias("n_payments"),
        money(F.max_by("amount", "date")).alias("last_amount"),
    )
    latest = tx.groupBy(KEY).agg(F.max("date").alias("latest"))
    due = F.datediff("latest", "last_date") <= F.when(F.col("cadence") == "weekly", CADENCES["weekly"][1]).otherwise(CADENCES["monthly"][1])
    return series.where(F.col("n_payments") >= min_payments).join(latest, KEY).select(
        *payee, "cadence", "first_date", "last_date", "n_payments", "last_amount", due.alias("active")
    )


RECURRING_PAYMENTS_SQL = f"""WITH {CLEAN_LEDGER_CTES},
days AS (
  SELECT account_id, type, description, date, sum(amount) AS amount FROM clean_ledger
  WHERE type IN ('Income', 'Expense') AND amount > 0 AND description <> '' GROUP BY ALL
),
gaps AS (
  SELECT *, lag(date) OVER w AS before,
    CASE WHEN date - lag(date) OVER w BETWEEN 6 AND 8 THEN 'weekly' WHEN date - lag(date) OVER w BETWEEN 25 AND 35 THEN 'monthly' END AS cadence
  FROM days WINDOW w AS (PARTITION BY account_id, type, description ORDER BY date)
),
starts AS (SELECT *, cadence IS DISTINCT FROM lag(cadence) OVER w AS is_start FROM gaps WINDOW w AS (PARTITION BY account_id, type, description ORDER BY date)),
runs AS (SELECT *, count(*) FILTER (WHERE is_start) OVER (PARTITION BY account_id, type, description ORDER BY date) AS run FROM starts),
series AS (
  SELECT account_id, type, description, cadence, min(before) AS first_date, max(date) AS last_date, count(*) + 1 AS n_payments,
    arg_max(amount, date)::DECIMAL(18,2) AS last_amount
  FROM runs WHERE cadence IS NOT NULL GROUP BY account_id, type, description, cadence, run
)
SELECT s.*, NOT EXISTS (
    SELECT 1 FROM clean_ledger c
    WHERE c.account_id = s.account_id AND c.date - s.last_date > CASE s.cadence WHEN 'weekly' THEN 8 ELSE 35 END) AS active
FROM series s WHERE n_payments >= 3"""

"""Balances and spending over time: monthly statements, and how far each salary lasts.

Payments are first summed per account and day. Running sums then go over days,
never over payments, so the busiest account has no more rows than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import KEY, SALARY
from ledgerlens.functions import money
from ledgerlens.operators.cashflow import month_spine, zero
from ledgerlens.operators.cells import is_expense, is_income
from ledgerlens.operators.cleaning import CLEAN_LEDGER_CTES


def payday_spending(tx: DataFrame) -> DataFrame:
    """Spending from each payday to the next, what is left of the salary and the day it ran out.

    A payday is a day with salary above 0. An account's spending before its
    first payday, or without any, is one row with neither payday nor salary.
    """
    salary = is_income() & (F.col("category") == SALARY) & (F.col("amount") > 0)
    amount = F.coalesce(F.col("amount"), zero())
    days = tx.where(salary | is_expense()).groupBy(KEY, "date").agg(
        F.sum(F.when(salary, F.col("amount"))).alias("salary"), F.coalesce(F.sum(F.when(is_expense(), amount)), zero()).alias("spent")
    )
    so_far = Window.partitionBy(KEY).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    since_payday = Window.partitionBy(KEY, "payday").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    days = days.withColumn("payday", F.last(F.when(F.col("salary").isNotNull(), F.col("date")), ignorenulls=True).over(so_far))
    days = days.withColumns({"gone": F.sum("spent").over(since_payday), "had": F.first("salary").over(since_payday)})
    return days.groupBy(KEY, "payday").agg(
        money(F.max("had")).alias("salary"),
        money(F.sum("spent")).alias("spent"),
        money(F.max("had") - F.sum("spent")).alias("left_over"),
        F.min(F.when(F.col("gone") > F.col("had"), F.col("date"))).alias("ran_out_on"),
    )


def account_statements(tx: DataFrame) -> DataFrame:
    """Per account and month: opening and closing balance, both sides, and the lowest day-end balance.

    Balances start from 0 and months without payments are included. A day
    without payments keeps the balance of the day before, so the opening balance
    counts unless there is a payment on the first.
    """
    amount = F.coalesce(F.col("amount"), zero())
    days = tx.where(is_income() | is_expense()).groupBy(KEY, "period", "date").agg(
        F.sum(F.when(is_income(), amount).otherwise(zero())).alias("income"),
        F.sum(F.when(is_expense(), amount).otherwise(zero())).alias("expenses"),
    )
    within = Window.partitionBy(KEY, "period").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    # Days are told apart from the opening balance by what they add to it.
    days = days.withColumn("change", F.sum(F.col("income") - F.col("expenses")).over(within))
    months = days.groupBy(KEY, "period").agg(
        F.sum("income").alias("income"),
        F.sum("expenses").alias("expenses"),
        F.min(F.struct("change", "date")).alias("lowest"),
        F.min("date").alias("first_date"),
    )
    spans = months.groupBy(KEY).agg(F.min("period").alias("first_period"), F.max("period").alias("last_period"))
    months = month_spine(spans).join(months, [KEY, "period"], "left")
    income, expenses = F.coalesce("income", zero()), F.coalesce("expenses", zero())
    closing = F.sum(income - expenses).over(Window.partitionBy(KEY).orderBy("period").rowsBetween(Window.unboundedPreceding, 0))
    opening = closing - income + expenses
    unchanged = F.struct(zero().cast("decimal(38,2)").alias("change"), F.col("period").alias("date"))
    paid = F.struct(F.col("lowest.change").cast("decimal(38,2)").alias("change"), F.col("lowest.date").alias("date"))
    lowest = F.when(F.col("first_date") == F.col("period"), paid).otherwise(F.least(unchanged, F.when(F.col("lowest").isNotNull(), paid)))
    return months.select(
        KEY,
        "period",
        money(opening).alias("opening_balance"),
        money(income).alias("total_income"),
        money(expenses).alias("total_expenses"),
        money(closing).alias("closing_balance"),
        money(opening + lowest["change"]).alias("lowest_balance"),
        lowest["date"].alias("lowest_on"),
    )


def lowest_balances(statements: DataFrame) -> DataFrame:
    """Each account's lowest balance ever and the first day it had it."""
    lowest = F.min(F.struct("lowest_balance", "lowest_on"))
    return statements.groupBy(KEY).agg(lowest.alias("lowest")).select(KEY, "lowest.*")


# DuckDB statements of the same results, used by the tests ------------------

PAYDAY_SPENDING_SQL = f"""WITH {CLEAN_LEDGER_CTES},
paydays AS (
  SELECT account_id, date AS payday, sum(amount) AS salary FROM clean_ledger
  WHERE type = 'Income' AND category = 'Salary' AND amount > 0 GROUP BY account_id, date
),
spending AS (
  SELECT e.account_id, e.date, coalesce(e.amount, 0) AS amount,
    (SELECT max(p.payday) FROM paydays p WHERE p.account_id = e.account_id AND p.payday <= e.date) AS payday
  FROM clean_ledger e WHERE type = 'Expense'
),
running AS (
  SELECT s.account_id, s.payday, s.date, p.salary, sum(sum(s.amount)) OVER (PARTITION BY s.account_id, s.payday ORDER BY s.date) AS gone
  FROM spending s JOIN paydays p ON s.account_id = p.account_id AND s.payday = p.payday GROUP BY s.account_id, s.payday, s.date, p.salary
),
both_sides AS (
  SELECT account_id, payday FROM paydays UNION SELECT account_id, payday FROM spending
)
SELECT b.account_id, b.payday, p.salary::DECIMAL(18,2) AS salary, coalesce(t.spent, 0)::DECIMAL(18,2) AS spent,
  (p.salary - coalesce(t.spent, 0))::DECIMAL(18,2) AS left_over, r.ran_out_on
FROM both_sides b
LEFT JOIN paydays p ON b.account_id = p.account_id AND b.payday = p.payday
LEFT JOIN (SELECT account_id, payday, sum(amount) AS spent FROM spending GROUP BY ALL) t
  ON b.account_id = t.account_id AND b.payday IS NOT DISTINCT FROM t.payday
LEFT JOIN (SELECT account_id, payday, min(date) AS ran_out_on FROM running WHERE gone > salary GROUP BY ALL) r
  ON b.account_id = r.account_id AND b.payday = r.payday"""

ACCOUNT_STATEMENTS_SQL = f"""WITH {CLEAN_LEDGER_CTES},
paid AS (
  SELECT account_id, date, CASE WHEN type = 'Income' THEN coalesce(amount, 0) ELSE 0 END AS inc,
    CASE WHEN type = 'Expense' THEN coalesce(amount, 0) ELSE 0 END AS exp
  FROM clean_ledger WHERE type IN ('Income', 'Expense')
),
calendar AS (
  SELECT account_id, unnest(generate_series(date_trunc('month', min(date)), last_day(max(date)), INTERVAL 1 DAY))::DATE AS date
  FROM paid GROUP BY account_id
),
daily AS (
  SELECT c.account_id, c.date, date_trunc('month', c.date)::DATE AS period, coalesce(sum(p.inc), 0) AS inc, coalesce(sum(p.exp), 0) AS exp
  FROM calendar c LEFT JOIN paid p ON c.account_id = p.account_id AND c.date = p.date GROUP BY c.account_id, c.date
),
balances AS (SELECT *, sum(inc - exp) OVER (PARTITION BY account_id ORDER BY date) AS balance FROM daily)
SELECT account_id, period, (arg_min(balance - inc + exp, date))::DECIMAL(18,2) AS opening_balance,
  sum(inc)::DECIMAL(18,2) AS total_income, sum(exp)::DECIMAL(18,2) AS total_expenses,
  arg_max(balance, date)::DECIMAL(18,2) AS closing_balance, min(balance)::DECIMAL(18,2) AS lowest_balance,
  arg_min(date, (balance, date)) AS lowest_on
FROM balances GROUP BY account_id, period"""

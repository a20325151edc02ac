"""Months whose figures changed after they were first reported."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import EXPENSE, INCOME, KEY
from ledgerlens.functions import iso_date, money, strip_ws
from ledgerlens.functions.sqltext import strip_sql
from ledgerlens.operators.cleaning import delivery_order_key

DEFAULT_AS_OF = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)
MICROS_PER_DAY = 86_400_000_000


def restated_months(raw: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Income and expenses per account and month, as known at ``as_of`` and now, where they differ.

    Only months that began before ``as_of`` count. One aggregation picks the
    delivery of each transaction that counted then and the one that counts
    now, so the ledger is read and shuffled once for both reports.
    """
    cut = F.lit(int(as_of.timestamp()) * 1_000_000 + as_of.microsecond)
    rule = delivery_order_key()
    picked = raw.groupBy("txn_id").agg(
        F.min(F.when(F.unix_micros("loaded_at") < cut, rule)).alias("then"), F.min(rule).alias("now")
    )
    versions = [
        F.struct(F.lit(v).alias("version"), *[F.col(f"{v}.{c}").alias(c) for c in (KEY, "txn_date", "type", "amount")])
        for v in ("then", "now")
    ]
    rows = picked.select(F.inline(F.array(*versions))).select(
        KEY,
        F.trunc(iso_date(strip_ws("txn_date")), "month").alias("period"),
        "version",
        strip_ws("type").alias("type"),
        "amount",
    )

    def total(label: str, version: str) -> Column:
        mine = (F.col("type") == label) & (F.col("version") == version)
        return money(F.coalesce(F.sum(F.when(mine, F.col("amount"))), F.lit(0)))

    sums = (
        rows.where(F.unix_date("period") * F.lit(MICROS_PER_DAY) < cut)
        .groupBy(KEY, "period")
        .agg(
            total(INCOME, "then").alias("income_then"),
            total(INCOME, "now").alias("income_now"),
            total(EXPENSE, "then").alias("expenses_then"),
            total(EXPENSE, "now").alias("expenses_now"),
        )
    )
    change = (F.col("income_now") - F.col("expenses_now")) - (F.col("income_then") - F.col("expenses_then"))
    return sums.where("income_then != income_now OR expenses_then != expenses_now").withColumn("net_change", money(change))


# DuckDB statement of the same result, used by the tests ---------------------


def _known(name: str, condition: str) -> str:
    date = strip_sql("txn_date")
    return f"""{name} AS (
  SELECT account_id, date_trunc('month', d)::DATE AS period,
    coalesce(sum(amount) FILTER (WHERE t = 'Income'), 0) AS income,
    coalesce(sum(amount) FILTER (WHERE t = 'Expense'), 0) AS expenses
  FROM (
    SELECT account_id, amount, {strip_sql('type')} AS t,
      CASE WHEN regexp_full_match({date}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({date}, '%Y-%m-%d')::DATE END AS d
    FROM ledger_txns WHERE {condition}
    QUALIFY row_number() OVER (PARTITION BY txn_id
      ORDER BY loaded_at DESC, amount DESC NULLS LAST, txn_date NULLS FIRST, type NULLS FIRST, category NULLS FIRST,
               description NULLS FIRST, notes NULLS FIRST, account_id) = 1)
  WHERE d < DATE '2024-04-01' GROUP BY ALL)"""


RESTATED_MONTHS_SQL = f"""WITH {_known('a', "loaded_at < TIMESTAMPTZ '2024-04-01 00:00:00+00'")}, {_known('b', 'true')},
both_ AS (
  SELECT account_id, period, coalesce(a.income, 0)::DECIMAL(18,2) AS income_then, coalesce(b.income, 0)::DECIMAL(18,2) AS income_now,
    coalesce(a.expenses, 0)::DECIMAL(18,2) AS expenses_then, coalesce(b.expenses, 0)::DECIMAL(18,2) AS expenses_now
  FROM a FULL JOIN b USING (account_id, period))
SELECT *, ((income_now - expenses_now) - (income_then - expenses_then))::DECIMAL(18,2) AS net_change
FROM both_ WHERE income_then <> income_now OR expenses_then <> expenses_now"""

"""Cash flow and savings-rate reports, per account and month.

All of them start from ``ledger_cells``. Income and expense sums of one
month come from one conditional aggregation instead of separate
aggregations joined together; the reports differ only in which months they
keep, which mirrors the inner, left and full joins of a month-by-month
spreadsheet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import KEY, SALARY, SIDE_INCOME
from ledgerlens.functions import money, month_name, pct, rnd, strip_ws
from ledgerlens.functions.sqltext import avg_rounded_sql, pct_sql, rnd_sql, strip_sql
from ledgerlens.operators.cells import LEDGER_BASE_CTES, account_windows, is_expense, is_income



def zero() -> F.Column:
    """A money zero, for sums that are 0 rather than null without rows."""
    return F.lit(0).cast("decimal(18,2)")


def monthly_sides(cells: DataFrame) -> DataFrame:
    """Per account and month with income or expenses: the sums behind every rate.

    ``income`` and ``expenses`` are null when the month has no rows of that
    type; ``salary`` and ``side`` are null without such income.
    """
    inc = is_income()
    cat = F.col("category")
    return (
        cells.filter(inc | is_expense())
        .groupBy(KEY, "period")
        .agg(
            F.sum(F.when(inc, F.col("total"))).alias("income"),
            F.sum(F.when(inc & (cat == SALARY), F.col("total"))).alias("salary"),
            F.sum(F.when(inc & (cat == SIDE_INCOME), F.col("total"))).alias("side"),
            F.sum(F.when(is_expense(), F.col("total"))).alias("expenses"),
        )
    )


def _rate(net: F.Column, income: F.Column, digits: int | None) -> F.Column:
    r = pct(net, income)
    return r if digits is None else rnd(r, digits)


def monthly_summary(cells: DataFrame, digits: int = 2) -> DataFrame:
    """Per account and month with income: income by source, expenses, net and rate."""
    s = monthly_sides(cells).filter(F.col("income").isNotNull())
    net = F.col("income") - F.col("expenses")
    return s.select(
        KEY,
        "period",
        F.month("period").cast("int").alias("month"),
        month_name(F.col("period")).alias("month_name"),
        money(F.col("income")).alias("total_income"),
        money(F.col("salary")).alias("salary_income"),
        money(F.coalesce(F.col("side"), zero())).alias("side_income"),
        money(F.col("expenses")).alias("total_expenses"),
        money(net).alias("net_savings"),
        _rate(net, F.col("income"), digits).alias("savings_rate"),
    )


def monthly_net_savings(cells: DataFrame, digits: int = 2) -> DataFrame:
    """Every month with income or expenses: both sums, net savings and rate.

    A side without rows stays null, and so do the net and the rate.
    """
    s = monthly_sides(cells)
    net = F.col("income") - F.col("expenses")
    return s.select(
        KEY,
        "period",
        money(F.col("income")).alias("total_income"),
        money(F.col("expenses")).alias("total_expenses"),
        money(net).alias("net_savings"),
        _rate(net, F.col("income"), digits).alias("savings_rate"),
    )


def monthly_cashflow(cells: DataFrame, digits: int = 1) -> DataFrame:
    """Months with both income and expenses, with net savings and rate."""
    s = monthly_sides(cells).filter(F.col("income").isNotNull() & F.col("expenses").isNotNull())
    net = F.col("income") - F.col("expenses")
    return s.select(
        KEY,
        "period",
        money(F.col("income")).alias("total_income"),
        money(F.col("expenses")).alias("total_expenses"),
        money(net).alias("net_savings"),
        _rate(net, F.col("income"), digits).alias("savings_rate"),
    )


def savings_rate_series(cells: DataFrame, digits: int | None = None) -> DataFrame:
    """Every month with income or expenses and its rate; null when a side is missing."""
    net = F.col("income") - F.col("expenses")
    return monthly_sides(cells).select(KEY, "period", _rate(net, F.col("income"), digits).alias("savings_rate"))


def income_breakdown(cells: DataFrame) -> DataFrame:
    """Months with salary: salary and side income side by side."""
    return (
        monthly_sides(cells)
        .filter(F.col("salary").isNotNull())
        .select(
            KEY,
            "period",
            money(F.col("salary")).alias("salary"),
            money(F.coalesce(F.col("side"), zero())).alias("side_income"),
        )
    )


def monthly_totals(cells: DataFrame, type_label: str = "Expense") -> DataFrame:
    """Total of one transaction type per account and month."""
    return (
        cells.filter(F.col("type") == type_label)
        .groupBy(KEY, "period")
        .agg(money(F.sum("total")).alias("total"))
    )


def monthly_income_source(cells: DataFrame, category: str = SALARY) -> DataFrame:
    """Income of one category per account and month; months without it are absent."""
    return (
        cells.filter(is_income() & (F.col("category") == category))
        .groupBy(KEY, "period")
        .agg(money(F.sum("total")).alias("total"))
    )


def average_savings_rate(series: DataFrame, digits: int | None = None) -> DataFrame:
    """Unweighted mean of an account's non-null monthly rates, optionally rounded first.

    With ``digits``, each rate is rounded to a whole number of units of
    ``10**-digits``; the units are summed as integers, so the mean does not
    depend on the order in which partitions add up. ``rate_units`` and
    ``n_rates`` keep the exact sum and count for rules that must round the
    mean again without a floating-point tie going the wrong way.
    """
    if digits is None:
        return series.groupBy(KEY).agg(F.avg("savings_rate").alias("avg_savings_rate"))
    units = F.rint(F.col("savings_rate") * F.lit(float(10**digits))).cast("bigint")
    sums = series.groupBy(KEY).agg(F.sum(units).alias("rate_units"), F.count(units).alias("n_rates"))
    mean = F.try_divide(F.col("rate_units").cast("double"), (F.col("n_rates") * F.lit(10**digits)).cast("double"))
    return sums.select(KEY, mean.alias("avg_savings_rate"), "rate_units", "n_rates")


def side_income_share(cells: DataFrame) -> DataFrame:
    """Side income as a share of all of an account's income."""
    inc = cells.filter(is_income())
    side = F.coalesce(F.sum(F.when(F.col("category") == SIDE_INCOME, F.col("total"))), zero())
    agg = inc.groupBy(KEY).agg(side.alias("side"), F.sum("total").alias("income"))
    return agg.select(
        KEY,
        money(F.col("side")).alias("total_side"),
        money(F.col("income")).alias("total_income"),
        rnd(pct(F.col("side"), F.col("income")), 2).alias("side_pct"),
    )


def month_spine(windows: DataFrame, through: str = "last_period") -> DataFrame:
    """One row per account and calendar month from its first period through ``through``."""
    months = F.sequence(F.col("first_period"), F.col(through), F.expr("interval 1 month"))
    return windows.select(KEY, F.explode(months).alias("period"))


def monthly_side_share(cells: DataFrame, windows: DataFrame | None = None) -> DataFrame:
    """Every month of the window: salary, side income and side's share of both.

    ``windows`` defaults to each account's own.
    """
    spine = month_spine(account_windows(cells) if windows is None else windows)
    sides = monthly_sides(cells).select(KEY, "period", "salary", "side")
    j = spine.join(sides, [KEY, "period"], "left")
    salary = F.coalesce(F.col("salary"), zero())
    side = F.coalesce(F.col("side"), zero())
    denom = salary + side
    return j.select(
        KEY,
        "period",
        money(salary).alias("salary"),
        money(side).alias("side_income"),
        F.when(denom > 0, rnd(pct(side, denom), 1)).otherwise(F.lit(0.0)).alias("side_pct"),
    )


def category_monthly_average(cells: DataFrame, categories: Sequence[str], windows: DataFrame | None = None) -> DataFrame:
    """Total of each named category over the window, and that total per window month.

    Every named category gets a row for every account with a window, 0 when
    unused, because the average is over the whole window, active or not.
    ``windows`` defaults to each account's own.
    """
    windows = (account_windows(cells) if windows is None else windows).select(
        KEY, "n_months", F.explode(F.array(*[F.lit(c) for c in categories])).alias("category")
    )
    totals = (
        cells.filter((is_income() | is_expense()) & F.col("category").isin(list(categories)))
        .groupBy(KEY, "category")
        .agg(F.sum("total").alias("total"))
    )
    j = windows.join(totals, [KEY, "category"], "left")
    total = F.coalesce(F.col("total"), zero())
    return j.select(
        KEY,
        "category",
        money(total).alias("total"),
        rnd(F.try_divide(total.cast("double"), F.col("n_months").cast("double")), 2).alias("monthly_avg"),
    )


def financial_summary(cells: DataFrame) -> DataFrame:
    """Headline totals per account over its whole cleaned ledger.

    ``avg_savings_rate`` averages the monthly rates after rounding each to
    one place, as a dashboard card shows them.
    """
    inc = is_income()
    cat = F.col("category")

    def total_of(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("total"))), zero())

    totals = cells.groupBy(KEY).agg(
        total_of(inc).alias("income"),
        total_of(inc & (cat == SALARY)).alias("salary"),
        total_of(inc & (cat == SIDE_INCOME)).alias("side"),
        total_of(is_expense()).alias("expenses"),
        F.sum("n_rows").alias("n_transactions"),
    )
    avg = average_savings_rate(savings_rate_series(cells), digits=1)
    return totals.join(avg, KEY, "left").select(
        KEY,
        money(F.col("income")).alias("total_income"),
        money(F.col("salary")).alias("total_salary"),
        money(F.col("side")).alias("total_side"),
        money(F.col("expenses")).alias("total_expenses"),
        money(F.col("income") - F.col("expenses")).alias("net_saved"),
        F.col("avg_savings_rate"),
        F.col("n_transactions").cast("bigint").alias("n_transactions"),
    )


def account_kind_cashflow(cells: DataFrame, accounts: DataFrame, digits: int = 2) -> DataFrame:
    """Monthly income, expenses and savings rate rolled up by account kind.

    Kinds are the accounts table's ``account_kind``, stripped and lower-cased
    (``personal``, ``joint``, ``business``); an account missing from the
    table rolls up under a null kind. The join is on one row per account and
    month, so an account with a large share of the transactions adds no more
    rows to it than any other. ``n_accounts`` counts the accounts with income
    or expenses that month; a missing side sums to 0, and the rate is null
    without income.
    """
    kinds = accounts.select(KEY, F.lower(strip_ws("account_kind")).alias("account_kind"))
    per_account = monthly_sides(cells).join(kinds, KEY, "left")
    agg = per_account.groupBy("account_kind", "period").agg(
        F.count(F.lit(1)).alias("n_accounts"),
        F.coalesce(F.sum("income"), zero()).alias("income"),
        F.coalesce(F.sum("expenses"), zero()).alias("expenses"),
    )
    net = F.col("income") - F.col("expenses")
    return agg.select(
        "account_kind",
        "period",
        F.col("n_accounts").cast("bigint").alias("n_accounts"),
        money(F.col("income")).alias("total_income"),
        money(F.col("expenses")).alias("total_expenses"),
        money(net).alias("net_savings"),
        _rate(net, F.col("income"), digits).alias("savings_rate"),
    )


def side_income_trend(cells: DataFrame) -> DataFrame:
    """Change in side income from the first to the last month that has any.

    Needs two such months. A flat series counts as ``dropped``.
    """
    side = cells.filter(is_income() & (F.col("category") == SIDE_INCOME))
    monthly = side.groupBy(KEY, "period").agg(F.sum("total").alias("total"))
    agg = (
        monthly.groupBy(KEY)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min_by("total", "period").alias("first_amount"),
            F.max_by("total", "period").alias("last_amount"),
        )
        .filter(F.col("n") >= 2)
    )
    change = F.col("last_amount") - F.col("first_amount")
    return agg.select(
        KEY,
        money(F.col("first_amount")).alias("first_amount"),
        money(F.col("last_amount")).alias("last_amount"),
        money(change).alias("change"),
        F.when(change > 0, F.lit("grew")).otherwise(F.lit("dropped")).alias("direction"),
    )


def best_worst_month(series: DataFrame) -> DataFrame:
    """Months with the highest and lowest savings rate; the earliest wins a tie."""
    rated = series.filter(F.col("savings_rate").isNotNull())
    pick = F.struct("period", "savings_rate")
    agg = rated.groupBy(KEY).agg(
        F.min_by(pick, F.struct((-F.col("savings_rate")).alias("r"), F.col("period"))).alias("best"),
        F.min_by(pick, F.struct(F.col("savings_rate"), F.col("period"))).alias("worst"),
    )
    return agg.select(
        KEY,
        F.col("best.period").alias("best_period"),
        F.col("best.savings_rate").alias("best_rate"),
        F.col("worst.period").alias("worst_period"),
        F.col("worst.savings_rate").alias("worst_rate"),
    )


def calendar_order(cells: DataFrame) -> DataFrame:
    """Number each account's active months 1, 2, ... in calendar order."""
    from pyspark.sql.window import Window

    months = cells.filter(is_income() | is_expense()).select(KEY, "period").distinct()
    w = Window.partitionBy(KEY).orderBy("period")
    return months.select(
        KEY,
        "period",
        month_name(F.col("period")).alias("month_name"),
        F.row_number().over(w).cast("int").alias("month_seq"),
    )


# DuckDB statements of the same results, used by the tests ------------------

_W = f"WITH {LEDGER_BASE_CTES}"
_NET = "income - expenses"

MONTHLY_SUMMARY_SQL = f"""{_W}
SELECT account_id, period, month(period)::INTEGER AS month, strftime(period, '%B') AS month_name,
  income::DECIMAL(18,2) AS total_income, salary::DECIMAL(18,2) AS salary_income,
  coalesce(side, 0)::DECIMAL(18,2) AS side_income, expenses::DECIMAL(18,2) AS total_expenses,
  ({_NET})::DECIMAL(18,2) AS net_savings, {rnd_sql(pct_sql(_NET, 'income'), 2)} AS savings_rate
FROM sides WHERE income IS NOT NULL"""

MONTHLY_CASHFLOW_SQL = f"""{_W}
SELECT account_id, period, income::DECIMAL(18,2) AS total_income, expenses::DECIMAL(18,2) AS total_expenses,
  ({_NET})::DECIMAL(18,2) AS net_savings, {rnd_sql(pct_sql(_NET, 'income'), 1)} AS savings_rate
FROM sides WHERE income IS NOT NULL AND expenses IS NOT NULL"""

MONTHLY_NET_SAVINGS_SQL = f"""{_W}
SELECT account_id, period, income::DECIMAL(18,2) AS total_income, expenses::DECIMAL(18,2) AS total_expenses,
  ({_NET})::DECIMAL(18,2) AS net_savings, {rnd_sql(pct_sql(_NET, 'income'), 2)} AS savings_rate
FROM sides"""

SAVINGS_RATE_SERIES_SQL = f"{_W} SELECT account_id, period, savings_rate FROM series"

INCOME_BREAKDOWN_SQL = f"""{_W}
SELECT account_id, period, salary::DECIMAL(18,2) AS salary, coalesce(side, 0)::DECIMAL(18,2) AS side_income
FROM sides WHERE salary IS NOT NULL"""

AVERAGE_SAVINGS_RATE_SQL = f"{_W} SELECT account_id, avg(savings_rate) AS avg_savings_rate FROM series GROUP BY account_id"

SIDE_INCOME_SHARE_SQL = f"""{_W}
SELECT account_id, coalesce(sum(total) FILTER (WHERE category = 'Side Income'), 0)::DECIMAL(18,2) AS total_side,
  sum(total)::DECIMAL(18,2) AS total_income,
  {rnd_sql(pct_sql("coalesce(sum(total) FILTER (WHERE category = 'Side Income'), 0)", 'sum(total)'), 2)} AS side_pct
FROM cells WHERE type = 'Income' GROUP BY account_id"""

MONTHLY_SIDE_SHARE_SQL = f"""{_W},
spine AS (
  SELECT account_id, unnest(generate_series(first_period, last_period, INTERVAL 1 MONTH))::DATE AS period FROM windows
),
j AS (
  SELECT p.account_id, p.period, coalesce(s.salary, 0) AS salary, coalesce(s.side, 0) AS side
  FROM spine p LEFT JOIN sides s ON p.account_id = s.account_id AND p.period = s.period
)
SELECT account_id, period, salary::DECIMAL(18,2) AS salary, side::DECIMAL(18,2) AS side_income,
  CASE WHEN salary + side > 0 THEN {rnd_sql(pct_sql('side', 'salary + side'), 1)} ELSE 0.0 END AS side_pct
FROM j"""

CATEGORY_MONTHLY_AVERAGE_SQL = f"""{_W},
named AS (SELECT unnest(['Food', 'Clothing', 'Entertainment', 'Savings', 'Side Income']) AS category),
t AS (
  SELECT account_id, category, sum(total) AS total FROM cells
  WHERE type IN ('Income', 'Expense') GROUP BY account_id, category
)
SELECT w.account_id, n.category, coalesce(t.total, 0)::DECIMAL(18,2) AS total,
  {rnd_sql('coalesce(t.total, 0)::DOUBLE / w.n_months', 2)} AS monthly_avg
FROM windows w CROSS JOIN named n
LEFT JOIN t ON t.account_id = w.account_id AND t.category = n.category"""

FINANCIAL_SUMMARY_SQL = f"""{_W},
a AS (
  SELECT account_id,
    coalesce(sum(total) FILTER (WHERE type = 'Income'), 0) AS inc,
    coalesce(sum(total) FILTER (WHERE type = 'Income' AND category = 'Salary'), 0) AS sal,
    coalesce(sum(total) FILTER (WHERE type = 'Income' AND category = 'Side Income'), 0) AS side,
    coalesce(sum(total) FILTER (WHERE type = 'Expense'), 0) AS exp,
    sum(n_rows) AS n
  FROM cells GROUP BY account_id
),
r AS (SELECT account_id, {avg_rounded_sql('savings_rate', 1)} AS avg_rate FROM series GROUP BY account_id)
SELECT a.account_id, inc::DECIMAL(18,2) AS total_income, sal::DECIMAL(18,2) AS total_salary,
  side::DECIMAL(18,2) AS total_side, exp::DECIMAL(18,2) AS total_expenses, (inc - exp)::DECIMAL(18,2) AS net_saved,
  r.avg_rate AS avg_savings_rate, n::BIGINT AS n_transactions
FROM a LEFT JOIN r ON a.account_id = r.account_id"""

SIDE_INCOME_TREND_SQL = f"""{_W},
m AS (SELECT account_id, period, total FROM cells WHERE type = 'Income' AND category = 'Side Income'),
a AS (
  SELECT account_id, count(*) AS n, arg_min(total, period) AS first_amount, arg_max(total, period) AS last_amount
  FROM m GROUP BY account_id
)
SELECT account_id, first_amount::DECIMAL(18,2) AS first_amount, last_amount::DECIMAL(18,2) AS last_amount,
  (last_amount - first_amount)::DECIMAL(18,2) AS change,
  CASE WHEN last_amount - first_amount > 0 THEN 'grew' ELSE 'dropped' END AS direction
FROM a WHERE n >= 2"""

MONTHLY_TOTALS_SQL = f"""{_W}
SELECT account_id, period, sum(total)::DECIMAL(18,2) AS total FROM cells WHERE type = 'Expense' GROUP BY account_id, period"""

MONTHLY_INCOME_SOURCE_SQL = f"""{_W}
SELECT account_id, period, sum(total)::DECIMAL(18,2) AS total FROM cells
WHERE type = 'Income' AND category = 'Salary' GROUP BY account_id, period"""

BEST_WORST_MONTH_SQL = f"""{_W},
r AS (SELECT * FROM series WHERE savings_rate IS NOT NULL),
best AS (
  SELECT account_id, period AS best_period, savings_rate AS best_rate FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY savings_rate DESC, period) AS k FROM r) WHERE k = 1
),
worst AS (
  SELECT account_id, period AS worst_period, savings_rate AS worst_rate FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY savings_rate ASC, period) AS k FROM r) WHERE k = 1
)
SELECT b.account_id, best_period, best_rate, worst_period, worst_rate FROM best b JOIN worst w ON b.account_id = w.account_id"""

CALENDAR_ORDER_SQL = f"""{_W},
m AS (SELECT DISTINCT account_id, period FROM cells WHERE type IN ('Income', 'Expense'))
SELECT account_id, period, strftime(period, '%B') AS month_name,
  row_number() OVER (PARTITION BY account_id ORDER BY period)::INTEGER AS month_seq
FROM m"""

ACCOUNT_KIND_CASHFLOW_SQL = f"""{_W},
kinds AS (SELECT account_id, lower({strip_sql('account_kind')}) AS account_kind FROM accounts),
g AS (
  SELECT k.account_kind, s.period, count(*) AS n, coalesce(sum(s.income), 0) AS inc, coalesce(sum(s.expenses), 0) AS exp
  FROM sides s LEFT JOIN kinds k ON s.account_id = k.account_id GROUP BY k.account_kind, s.period
)
SELECT account_kind, period, n::BIGINT AS n_accounts, inc::DECIMAL(18,2) AS total_income, exp::DECIMAL(18,2) AS total_expenses,
  (inc - exp)::DECIMAL(18,2) AS net_savings, {rnd_sql(pct_sql('inc - exp', 'inc'), 2)} AS savings_rate
FROM g"""

COMBINED_MONTHLY_SUMMARY_SQL = f"""WITH {LEDGER_BASE_CTES},
together AS (
  SELECT period, count(DISTINCT account_id) AS n_accounts, sum(total) FILTER (WHERE type = 'Income') AS income,
    sum(total) FILTER (WHERE type = 'Income' AND category = 'Salary') AS salary,
    sum(total) FILTER (WHERE type = 'Income' AND category = 'Side Income') AS side,
    sum(total) FILTER (WHERE type = 'Expense') AS expenses
  FROM cells WHERE type IN ('Income', 'Expense') GROUP BY period
)
SELECT period, month(period)::INTEGER AS month, strftime(period, '%B') AS month_name, n_accounts,
  income::DECIMAL(18,2) AS total_income, salary::DECIMAL(18,2) AS salary_income, coalesce(side, 0)::DECIMAL(18,2) AS side_income,
  expenses::DECIMAL(18,2) AS total_expenses, (income - expenses)::DECIMAL(18,2) AS net_savings,
  {rnd_sql(pct_sql('income - expenses', 'income'), 2)} AS savings_rate
FROM together WHERE income IS NOT NULL"""

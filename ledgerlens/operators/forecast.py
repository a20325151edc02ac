"""Per-category least-squares trends and next-month forecasts.

Every account and expense category gets a line fitted to its monthly
spending, on observed months only. The fit is one grouped aggregation of
exact sums instead of a loop of model fits: with ``x`` the month's distance
from the target month (negative) and ``y`` the spend in cents,

    den       = n * Sxx - Sx^2
    slope     = (n * Sxy - Sx * Sy) / den
    intercept = (Sy * Sxx - Sx * Sxy) / den

The intercept is the line's value at the target month, so it is the
forecast. Sums stay whole numbers, which makes the half-cent rounding of the
forecast and the comparison of the slope with the trend threshold exact; a
one-point series has slope 0 and carries its point forward.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.config import KEY, TREND_THRESHOLD
from ledgerlens.functions import div_round_half_even, money, months_from, to_cents
from ledgerlens.operators.budget import shared_budgets, spend_matrix
from ledgerlens.functions.sqltext import half_even_div_sql
from ledgerlens.operators.cells import LEDGER_BASE_CTES

CENTS = "decimal(38,0)"


def trend_sums(spend: DataFrame, windows: DataFrame) -> DataFrame:
    """Exact least-squares terms per account and category.

    ``spend`` is ``category_monthly_spend``; ``windows`` is ``account_windows``.
    Returns ``n_points``, ``slope_num``, ``intercept_num`` and ``den`` such
    that slope and intercept in cents are ``num / den``; for one point
    ``den`` is 1.
    """
    win = windows.select(KEY, "first_period", "target_period")
    pts = spend.join(win, KEY).select(
        KEY,
        "category",
        "first_period",
        "target_period",
        months_from(F.col("target_period"), F.col("period")).cast("bigint").alias("x"),
        to_cents(F.col("actual")).alias("y"),
    )
    s = pts.groupBy(KEY, "category", "first_period", "target_period").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("x").alias("sx"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum("y").cast(CENTS).alias("sy"),
        F.sum((F.col("x").cast(CENTS) * F.col("y")).cast(CENTS)).cast(CENTS).alias("sxy"),
    )
    n = F.col("n")
    one = n == 1
    den = n * F.col("sxx") - F.col("sx") * F.col("sx")
    slope_num = (n.cast(CENTS) * F.col("sxy") - F.col("sx").cast(CENTS) * F.col("sy")).cast(CENTS)
    icpt_num = (F.col("sy") * F.col("sxx").cast(CENTS) - F.col("sx").cast(CENTS) * F.col("sxy")).cast(CENTS)
    return s.select(
        KEY,
        "category",
        "first_period",
        "target_period",
        n.cast("bigint").alias("n_points"),
        F.when(one, F.lit(0).cast(CENTS)).otherwise(slope_num).alias("slope_num"),
        F.when(one, F.col("sy")).otherwise(icpt_num).alias("intercept_num"),
        F.when(one, F.lit(1).cast("bigint")).otherwise(den).alias("den"),
    )


def _slope(t: DataFrame) -> F.Column:
    return F.col("slope_num").cast("double") / F.col("den").cast("double") / F.lit(100.0)


def _intercept(t: DataFrame) -> F.Column:
    return F.col("intercept_num").cast("double") / F.col("den").cast("double") / F.lit(100.0)


def _forecast() -> F.Column:
    cents = F.when(F.col("intercept_num") <= 0, F.lit(0).cast(CENTS)).otherwise(
        div_round_half_even(F.col("intercept_num"), F.col("den"))
    )
    return money(cents / F.lit(100))


def _trend(threshold: float) -> F.Column:
    if float(threshold).is_integer():
        bound = F.lit(int(threshold) * 100).cast(CENTS) * F.col("den").cast(CENTS)
        above = F.col("slope_num") > bound
        below = F.col("slope_num") < -bound
    else:
        slope = F.col("slope_num").cast("double") / F.col("den").cast("double") / F.lit(100.0)
        above = slope > F.lit(float(threshold))
        below = slope < F.lit(-float(threshold))
    return F.when(above, F.lit("Increasing")).when(below, F.lit("Decreasing")).otherwise(F.lit("Stable"))


def fit_category_trend(t: DataFrame) -> DataFrame:
    """Slope and intercept per account and category, from ``trend_sums``."""
    return t.select(KEY, "category", "target_period", "n_points", _slope(t).alias("slope"), _intercept(t).alias("intercept"))


def forecast_next_month(t: DataFrame) -> DataFrame:
    """The line at the target month, floored at 0 and rounded half to even to cents."""
    return t.select(KEY, "category", "target_period", _forecast().alias("forecast"))


def classify_trend(t: DataFrame, threshold: float = TREND_THRESHOLD) -> DataFrame:
    """``Increasing`` above the threshold, ``Decreasing`` below its negative, else ``Stable``."""
    return t.select(KEY, "category", _slope(t).alias("slope"), _trend(threshold).alias("trend"))


def forecast_table(t: DataFrame, spend: DataFrame, periods: Sequence[str], threshold: float = TREND_THRESHOLD) -> DataFrame:
    """Recent monthly history beside the forecast, trend and rounded slope.

    History is matched by month; a month without spending shows 0.
    """
    periods = sorted(periods)
    matrix = spend_matrix(spend, periods)
    labels = [c for c in matrix.columns if c not in (KEY, "category")]
    slope_cents = div_round_half_even(F.col("slope_num"), F.col("den"))
    base = t.select(
        KEY,
        "category",
        _forecast().alias("forecast"),
        _trend(threshold).alias("trend"),
        (slope_cents.cast("double") / F.lit(100.0)).alias("slope"),
    )
    zero = F.lit(0).cast("decimal(18,2)")
    j = base.join(matrix, [KEY, "category"], "left")
    return j.select(
        KEY,
        "category",
        *[F.coalesce(F.col(c), zero).alias(c) for c in labels],
        "forecast",
        "trend",
        "slope",
    )


def trend_line(t: DataFrame, spend: DataFrame) -> DataFrame:
    """Fitted value for every month from the window start through the target month."""
    grid = t.select(
        KEY,
        "category",
        "target_period",
        _slope(t).alias("slope"),
        _intercept(t).alias("intercept"),
        F.explode(F.sequence("first_period", "target_period", F.expr("interval 1 month"))).alias("period"),
    )
    x = months_from(F.col("target_period"), F.col("period")).cast("double")
    j = grid.join(spend, [KEY, "category", "period"], "left")
    return j.select(
        KEY,
        "category",
        "period",
        "actual",
        F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * x).alias("fitted"),
        (F.col("period") == F.col("target_period")).alias("is_forecast"),
    )


def forecast_backtest(spend: DataFrame) -> DataFrame:
    """How far each month's forecast from the months before it would have missed.

    Every month of an account and category with an earlier one is tested
    against the line through all earlier months, and against repeating the
    last of them. Running sums give all lines in one pass over the months.
    """
    month = F.year("period") * 12 + F.month("period")
    points = spend.select(KEY, "category", "period", month.cast("bigint").alias("m"), to_cents(F.col("actual")).alias("y"))
    months = Window.partitionBy(KEY, "category").orderBy("period")
    earlier = months.rowsBetween(Window.unboundedPreceding, -1)
    m, y, n = F.col("m"), F.col("y"), F.col("n")
    # Sums over the earlier months, then moved so that the tested month is at 0.
    sums = points.select(
        KEY,
        "category",
        "m",
        "y",
        F.lag("y").over(months).alias("previous"),
        F.count(F.lit(1)).over(earlier).alias("n"),
        F.sum(m).over(earlier).alias("sm"),
        F.sum(m * m).over(earlier).alias("smm"),
        F.sum(y).over(earlier).cast(CENTS).alias("sy"),
        F.sum((m.cast(CENTS) * y).cast(CENTS)).over(earlier).cast(CENTS).alias("smy"),
    ).where("n > 0")
    moved = sums.withColumns(
        {
            "sx": F.col("sm") - n * m,
            "sxx": F.col("smm") - 2 * m * F.col("sm") + n * m * m,
            "sxy": (F.col("smy") - (m.cast(CENTS) * F.col("sy")).cast(CENTS)).cast(CENTS),
        }
    )
    at_zero = (F.col("sy") * F.col("sxx").cast(CENTS) - F.col("sx").cast(CENTS) * F.col("sxy")).cast(CENTS)
    tested = moved.withColumns(
        {
            "intercept_num": F.when(n == 1, F.col("sy")).otherwise(at_zero),
            "den": F.when(n == 1, F.lit(1)).otherwise(n * F.col("sxx") - F.col("sx") * F.col("sx")),
        }
    ).withColumn("missed", F.abs(to_cents(_forecast()) - y))

    def mean(cents: F.Column) -> F.Column:
        return F.sum(cents).cast("double") / F.lit(100.0) / F.count(F.lit(1))

    return tested.groupBy(KEY, "category").agg(
        F.count(F.lit(1)).alias("n_forecasts"),
        mean(F.col("missed")).alias("mean_abs_error"),
        mean(F.abs(F.col("previous") - y)).alias("last_month_error"),
    )


def forecast_vs_budget(forecast: DataFrame, category_budgets: DataFrame) -> DataFrame:
    """Each forecast beside the shared budget, flagged when expected over it."""
    j = forecast.join(shared_budgets(category_budgets), "category", "left")
    vs = F.col("forecast") - F.col("monthly_budget")
    over = F.coalesce(vs > 0, F.lit(False))
    return j.select(
        KEY,
        "category",
        "forecast",
        "monthly_budget",
        money(vs).alias("vs_budget"),
        over.alias("over_budget"),
        F.when(over, F.lit("Over Budget")).otherwise(F.lit("Within Budget")).alias("flag"),
        *[c for c in ("target_period",) if c in forecast.columns],
    )


def forecast_summary(fvb: DataFrame) -> DataFrame:
    """Total forecast against the budgets of the forecast categories only."""
    agg = fvb.groupBy(KEY).agg(
        F.sum("forecast").alias("tf"),
        F.coalesce(F.sum("monthly_budget"), F.lit(0)).alias("tb"),
        F.count_if(F.col("over_budget")).alias("n_over"),
    )
    return agg.select(
        KEY,
        money(F.col("tf")).alias("total_forecast"),
        money(F.col("tb")).alias("total_budget"),
        money(F.col("tf") - F.col("tb")).alias("variance"),
        F.col("n_over").cast("bigint").alias("n_over"),
    )


def forecast_over_budget(fvb: DataFrame) -> DataFrame:
    """Categories expected to exceed their budget next month."""
    return fvb.filter(F.col("vs_budget") > 0).select(KEY, "category", "forecast", "monthly_budget", "vs_budget")


# DuckDB statements of the same results, used by the tests ------------------

_W = f"WITH {LEDGER_BASE_CTES}"
_TREND = "CASE WHEN snum > 5000 * den THEN 'Increasing' WHEN snum < -5000 * den THEN 'Decreasing' ELSE 'Stable' END"

FIT_CATEGORY_TREND_SQL = f"""{_W}
SELECT account_id, category, target_period, n_points::BIGINT AS n_points,
  snum::DOUBLE / den::DOUBLE / 100.0 AS slope, inum::DOUBLE / den::DOUBLE / 100.0 AS intercept
FROM trend"""

FORECAST_NEXT_MONTH_SQL = f"{_W} SELECT account_id, category, target_period, forecast FROM fc"

CLASSIFY_TREND_SQL = f"""{_W}
SELECT account_id, category, snum::DOUBLE / den::DOUBLE / 100.0 AS slope, {_TREND} AS trend FROM trend"""

FORECAST_TABLE_SQL = f"""{_W},
m AS (
  SELECT account_id, category,
    sum(actual) FILTER (WHERE period = DATE '2024-10-01') AS a10,
    sum(actual) FILTER (WHERE period = DATE '2024-11-01') AS a11,
    sum(actual) FILTER (WHERE period = DATE '2024-12-01') AS a12
  FROM spend GROUP BY account_id, category
)
SELECT t.account_id, t.category,
  coalesce(m.a10, 0)::DECIMAL(18,2) AS m_2024_10, coalesce(m.a11, 0)::DECIMAL(18,2) AS m_2024_11,
  coalesce(m.a12, 0)::DECIMAL(18,2) AS m_2024_12, f.forecast, {_TREND} AS trend,
  {half_even_div_sql('snum', 'den')}::DOUBLE / 100.0 AS slope
FROM trend t JOIN fc f ON t.account_id = f.account_id AND t.category = f.category
LEFT JOIN m ON t.account_id = m.account_id AND t.category = m.category"""

TREND_LINE_SQL = f"""{_W},
g AS (
  SELECT account_id, category, target_period, snum::DOUBLE / den::DOUBLE / 100.0 AS slope,
    inum::DOUBLE / den::DOUBLE / 100.0 AS intercept,
    unnest(generate_series(first_period, target_period, INTERVAL 1 MONTH))::DATE AS period
  FROM trend
)
SELECT g.account_id, g.category, g.period, s.actual,
  greatest(0.0, g.intercept + g.slope * date_diff('month', g.target_period, g.period)) AS fitted,
  g.period = g.target_period AS is_forecast
FROM g LEFT JOIN spend s ON g.account_id = s.account_id AND g.category = s.category AND g.period = s.period"""

FORECAST_VS_BUDGET_SQL = f"""{_W}
SELECT account_id, category, forecast, monthly_budget, vs_budget, over_budget,
  CASE WHEN over_budget THEN 'Over Budget' ELSE 'Within Budget' END AS flag
FROM fvb"""

FORECAST_SUMMARY_SQL = f"""{_W}
SELECT account_id, sum(forecast)::DECIMAL(18,2) AS total_forecast,
  coalesce(sum(monthly_budget), 0)::DECIMAL(18,2) AS total_budget,
  (sum(forecast) - coalesce(sum(monthly_budget), 0))::DECIMAL(18,2) AS variance,
  count(*) FILTER (WHERE over_budget)::BIGINT AS n_over
FROM fvb GROUP BY account_id"""

FORECAST_OVER_BUDGET_SQL = f"""{_W}
SELECT account_id, category, forecast, monthly_budget, vs_budget FROM fvb WHERE vs_budget > 0"""

FORECAST_WITH_TREND_SQL = f"""{_W}
SELECT f.account_id, f.category, f.target_period, f.forecast, {_TREND} AS trend,
  t.snum::DOUBLE / t.den::DOUBLE / 100.0 AS slope, f.monthly_budget, f.vs_budget, f.over_budget,
  CASE WHEN f.over_budget THEN 'Over Budget' ELSE 'Within Budget' END AS flag
FROM fvb f JOIN trend t ON f.account_id = t.account_id AND f.category = t.category"""

FORECAST_BACKTEST_SQL = f"""WITH {LEDGER_BASE_CTES},
pairs AS (
  SELECT c.account_id, c.category, c.period, (c.actual * 100)::HUGEINT AS y,
    date_diff('month', c.period, p.period)::HUGEINT AS px, (p.actual * 100)::HUGEINT AS py
  FROM spend c JOIN spend p ON c.account_id = p.account_id AND c.category = p.category AND p.period < c.period
),
lines AS (
  SELECT account_id, category, period, y, arg_max(py, px) AS previous,
    CASE WHEN count(*) = 1 THEN sum(py) ELSE sum(py) * sum(px * px) - sum(px) * sum(px * py) END::HUGEINT AS num,
    CASE WHEN count(*) = 1 THEN 1 ELSE count(*) * sum(px * px) - sum(px) * sum(px) END::HUGEINT AS den
  FROM pairs GROUP BY ALL
),
tests AS (
  SELECT *, CASE WHEN num <= 0 THEN 0 ELSE {half_even_div_sql('num', 'den')} END AS forecast FROM lines
)
SELECT account_id, category, count(*) AS n_forecasts, sum(abs(forecast - y))::DOUBLE / 100 / count(*) AS mean_abs_error,
  sum(abs(previous - y))::DOUBLE / 100 / count(*) AS last_month_error
FROM tests GROUP BY ALL"""

"""Profiling: shape, missing values, distinct values, overview and statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.config import EXPENSE, INCOME, KEY
from ledgerlens.operators.cells import LEDGER_BASE_CTES
from ledgerlens.sources.store import checkpointed

# Quartiles reported by the summary statistics.
QUANTILES = (0.25, 0.5, 0.75)
# percentile_approx accuracy: rank error at most 1/accuracy of the count.
APPROX_ACCURACY = 10_000


def table_profile(raw: DataFrame) -> DataFrame:
    """One row per column: name, 1-based position, Spark type and the row count.

    The names and types come from the schema; only the row count reads data.
    """
    n = F.count(F.lit(1))
    rows = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(i).cast("int").alias("position"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
        )
        for i, f in enumerate(raw.schema.fields, start=1)
    ]
    return raw.agg(n.alias("row_count"), F.array(*rows).alias("cols")).select(
        F.inline("cols"), F.col("row_count").cast("bigint").alias("row_count")
    )


def null_counts(raw: DataFrame) -> DataFrame:
    """Null values per column, counted in one pass. Blank strings are values."""
    names = raw.columns
    counts = raw.agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(names)])
    rows = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").cast("bigint").alias("null_count")) for i, c in enumerate(names)]
    )
    return counts.select(F.inline(rows))


def distinct_values(tx: DataFrame, columns: Sequence[str] = ("type", "category")) -> DataFrame:
    """Each named column's distinct values; a null shows once as a null value."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    )
    return tx.select(pairs.alias("p")).select("p.*").distinct()


def ledger_overview(tx: DataFrame) -> DataFrame:
    """Per account: counts by type, date range and sorted expense categories.

    The category list is the account's distinct expense categories; it is
    bounded by the number of category labels, not by the number of rows.
    """
    t = F.col("type")
    agg = tx.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(t == INCOME).alias("n_income"),
        F.count_if(t == EXPENSE).alias("n_expense"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.collect_set(F.when(t == EXPENSE, F.col("category"))).alias("cats"),
    )
    return agg.select(
        KEY,
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("n_income").cast("bigint").alias("n_income"),
        F.col("n_expense").cast("bigint").alias("n_expense"),
        "first_date",
        "last_date",
        F.sort_array("cats").alias("expense_categories"),
    )


def _describe(tx: DataFrame, quartiles) -> DataFrame:
    values = {"amount": F.col("amount").cast("double"), "month": F.col("month").cast("double")}
    aggs = []
    for name, v in values.items():
        aggs += [
            F.count(v).alias(f"{name}_count"),
            F.avg(v).alias(f"{name}_mean"),
            F.stddev_samp(v).alias(f"{name}_std"),
            F.min(v).alias(f"{name}_min"),
            quartiles(v).alias(f"{name}_q"),
            F.max(v).alias(f"{name}_max"),
        ]
    row = tx.agg(*aggs)
    structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"{name}_count").cast("bigint").alias("count"),
            F.col(f"{name}_mean").alias("mean"),
            F.col(f"{name}_std").alias("std"),
            F.col(f"{name}_min").alias("min"),
            F.col(f"{name}_q")[0].alias("p25"),
            F.col(f"{name}_q")[1].alias("p50"),
            F.col(f"{name}_q")[2].alias("p75"),
            F.col(f"{name}_max").alias("max"),
        )
        for name in values
    ]
    return row.select(F.inline(F.array(*structs)))


DESCRIBED = ("amount", "month")

# Range buckets the distinct values are split into before ranking. Each
# bucket ranks its values in one task, so more buckets mean smaller tasks;
# the bucket boundaries come to the driver as one list of this length.
RANK_BUCKETS = 1024


def value_counts(tx: DataFrame, columns: Sequence[str] = DESCRIBED) -> DataFrame:
    """``(column_name, v, c)``: how often each non-null value of each column occurs, as doubles."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns])
    values = tx.select(F.inline(pairs)).filter(F.col("v").isNotNull())
    return values.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("c"))


def rank_buckets(counts: DataFrame, buckets: int = RANK_BUCKETS) -> DataFrame:
    """``counts`` with a ``bucket`` number that grows with ``v``.

    Boundaries are approximate quantiles of the distinct values (a sketch
    with bounded memory), so each bucket holds about the same number of
    distinct values whatever their spread. Only the boundary list reaches
    the driver; values are then placed by binary search on the executors.
    """
    probs = [(i + 1) / buckets for i in range(buckets - 1)]
    row = counts.agg(F.percentile_approx("v", probs, 10 * buckets).alias("b")).first()
    bounds = sorted({float(b) for b in (row["b"] or [])})
    splits = [float("-inf"), *bounds, float("inf")]
    if len(splits) < 3:
        splits.insert(1, 0.0)
    return Bucketizer(splits=splits, inputCol="v", outputCol="bucket", handleInvalid="keep").transform(counts)


def exact_quantiles(counts: DataFrame, quantiles: Sequence[float] = QUANTILES, buckets: int = RANK_BUCKETS) -> DataFrame:
    """``(column_name, q, value)``: exact quantiles with linear interpolation.

    The quantile ``q`` of ``n`` values lies at position ``q * (n - 1)`` of
    the ascending order; between two ranks it is interpolated as Spark's
    ``percentile`` does. Ranks are found without a global sort: rows per
    bucket give each bucket's first rank (a few hundred rows per column),
    and only the buckets holding a wanted rank rank their own values.
    """
    bucketed = rank_buckets(counts, buckets)
    per = bucketed.groupBy("column_name", "bucket").agg(F.sum("c").alias("bc"))
    in_order = Window.partitionBy("column_name").orderBy("bucket")
    per = per.select(
        "column_name",
        "bucket",
        "bc",
        (F.sum("bc").over(in_order) - F.col("bc")).alias("start"),
        F.sum("bc").over(Window.partitionBy("column_name")).alias("n"),
    )
    qs = F.explode(F.array(*[F.lit(float(q)) for q in quantiles])).alias("q")
    pos = per.select("column_name", "n").distinct().select("column_name", qs, "n")
    pos = pos.withColumn("pos", F.col("q") * (F.col("n") - F.lit(1)).cast("double"))
    ends = pos.select(
        "column_name",
        "q",
        "pos",
        F.inline(
            F.array(
                F.struct(F.lit("lo").alias("side"), F.floor("pos").cast("long").alias("k")),
                F.struct(F.lit("hi").alias("side"), F.ceil("pos").cast("long").alias("k")),
            )
        ),
    )
    p = per.alias("p")
    located = (
        ends.alias("e")
        .join(
            p,
            (F.col("e.column_name") == F.col("p.column_name"))
            & (F.col("e.k") >= F.col("p.start"))
            & (F.col("e.k") < F.col("p.start") + F.col("p.bc")),
        )
        .select("e.column_name", "e.q", "e.pos", "e.side", "p.bucket", (F.col("e.k") - F.col("p.start")).alias("r"))
    )
    # At most two ranks per quantile and column: a proven bound for broadcasting.
    wanted = F.broadcast(located)
    in_bucket = Window.partitionBy("column_name", "bucket").orderBy("v")
    ranked = bucketed.join(F.broadcast(located.select("column_name", "bucket").distinct()), ["column_name", "bucket"]).select(
        "column_name", "bucket", "v", "c", (F.sum("c").over(in_bucket) - F.col("c")).alias("before")
    )
    picked = ranked.join(wanted, ["column_name", "bucket"]).filter(
        (F.col("r") >= F.col("before")) & (F.col("r") < F.col("before") + F.col("c"))
    )
    sides = picked.groupBy("column_name", "q", "pos").agg(
        F.max(F.when(F.col("side") == "lo", F.col("v"))).alias("v_lo"),
        F.max(F.when(F.col("side") == "hi", F.col("v"))).alias("v_hi"),
    )
    lo, hi = F.floor("pos").cast("double"), F.ceil("pos").cast("double")
    value = F.when(F.col("v_lo") == F.col("v_hi"), F.col("v_lo")).otherwise(
        (hi - F.col("pos")) * F.col("v_lo") + (F.col("pos") - lo) * F.col("v_hi")
    )
    return sides.select("column_name", "q", value.alias("value"))


def describe_ledger(tx: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, exact interpolated quartiles and max.

    Everything comes from the count of each distinct value, computed once
    and checkpointed: the moments in two passes over it (mean, then squared
    deviations), the quartiles from ``exact_quantiles``. No task holds more
    than one bucket of distinct values, however large the ledger.
    """
    counts = checkpointed(value_counts(tx))
    names = tx.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(c) for c in DESCRIBED])).alias("column_name")
    )
    first = counts.groupBy("column_name").agg(
        F.sum("c").alias("n"),
        (F.sum(F.col("v") * F.col("c")) / F.sum("c")).alias("mean"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    spread = (
        counts.join(F.broadcast(first.select("column_name", "mean")), "column_name")
        .groupBy("column_name")
        .agg(F.sum(F.col("c") * F.pow(F.col("v") - F.col("mean"), 2)).alias("ss"))
    )
    q = exact_quantiles(counts)

    def at(p: float) -> F.Column:
        return F.max(F.when(F.col("q") == F.lit(p), F.col("value")))

    quartiles = q.groupBy("column_name").agg(*[at(p).alias(f"p{int(p * 100)}") for p in QUANTILES])
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return (
        names.join(first, "column_name", "left")
        .join(spread, "column_name", "left")
        .join(quartiles, "column_name", "left")
        .select(
            "column_name",
            n.alias("count"),
            F.col("mean"),
            F.when(n >= 2, F.sqrt(F.col("ss") / (n - F.lit(1)).cast("double"))).alias("std"),
            "min",
            "p25",
            "p50",
            "p75",
            "max",
        )
    )


def describe_ledger_approx(tx: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """As ``describe_ledger`` with quartiles from a mergeable sketch.

    Each quartile is a value of the column whose rank is within
    ``count / accuracy`` of the exact position; memory stays bounded.
    """
    return _describe(tx, lambda v: F.percentile_approx(v, [float(q) for q in QUANTILES], accuracy))


def preview(tx: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` cleaned rows by date, then ``txn_id``, numbered 1..n.

    The top ``n`` is taken per partition before anything moves, so only
    ``n`` rows per partition reach the final sort.
    """
    cols = ["txn_id", KEY, "date", "type", "description", "category", "amount"]
    top = tx.select(*cols).orderBy("date", "txn_id").limit(n)
    w = Window.orderBy("date", "txn_id")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *cols)


# DuckDB statements of the same results, used by the tests ------------------

_W = f"WITH {LEDGER_BASE_CTES}"

TABLE_PROFILE_SQL = """
SELECT c.column_name, c.position, c.data_type, (SELECT count(*) FROM ledger_txns)::BIGINT AS row_count
FROM (VALUES ('txn_id', 1, 'bigint'), ('account_id', 2, 'bigint'), ('txn_date', 3, 'string'), ('type', 4, 'string'),
             ('description', 5, 'string'), ('category', 6, 'string'), ('amount', 7, 'decimal(18,2)'),
             ('notes', 8, 'string'), ('loaded_at', 9, 'timestamp')) AS c(column_name, position, data_type)"""

NULL_COUNTS_SQL = """
UNPIVOT (
  SELECT count(*) - count(txn_id) AS txn_id, count(*) - count(account_id) AS account_id,
    count(*) - count(txn_date) AS txn_date, count(*) - count(type) AS type,
    count(*) - count(description) AS description, count(*) - count(category) AS category,
    count(*) - count(amount) AS amount, count(*) - count(notes) AS notes, count(*) - count(loaded_at) AS loaded_at
  FROM ledger_txns
) ON COLUMNS(*) INTO NAME column_name VALUE null_count"""

DISTINCT_VALUES_SQL = f"""{_W}
SELECT DISTINCT 'type' AS column_name, type AS value FROM clean_ledger
UNION ALL SELECT DISTINCT 'category', category FROM clean_ledger"""

LEDGER_OVERVIEW_SQL = f"""{_W}
SELECT account_id, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE type = 'Income')::BIGINT AS n_income,
  count(*) FILTER (WHERE type = 'Expense')::BIGINT AS n_expense, min(date) AS first_date, max(date) AS last_date,
  coalesce(list_sort(list_distinct(list(category) FILTER (WHERE type = 'Expense' AND category IS NOT NULL))), []::VARCHAR[])
    AS expense_categories
FROM clean_ledger GROUP BY account_id"""

DESCRIBE_LEDGER_SQL = f"""{_W},
v AS (SELECT amount::DOUBLE AS amount, month::DOUBLE AS month FROM clean_ledger)
SELECT 'amount' AS column_name, count(amount)::BIGINT AS count, avg(amount) AS mean, stddev_samp(amount) AS std,
  min(amount) AS min, quantile_cont(amount, 0.25) AS p25, quantile_cont(amount, 0.5) AS p50,
  quantile_cont(amount, 0.75) AS p75, max(amount) AS max FROM v
UNION ALL
SELECT 'month', count(month)::BIGINT, avg(month), stddev_samp(month), min(month), quantile_cont(month, 0.25),
  quantile_cont(month, 0.5), quantile_cont(month, 0.75), max(month) FROM v"""

PREVIEW_SQL = f"""{_W}
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY date, txn_id)::INTEGER AS rank, txn_id, account_id, date, type, description,
    category, amount
  FROM clean_ledger) WHERE rank <= 10"""

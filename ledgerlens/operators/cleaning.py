"""From raw deliveries to the cleaned ledger and its quarantine.

A transaction may be delivered more than once: an exact copy, or a later
re-delivery that corrects its amount or category. The delivery that counts
is the one loaded last; ties go to the greater amount (nulls last), then to
the least ``(txn_date, type, category, description, notes)``, nulls first.

Choosing it is a grouped ``min`` of one struct rather than a window: Spark
combines the copies of a transaction map-side before the shuffle, so even a
transaction delivered millions of times sends one row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import add_calendar, blank_to_null, iso_date, strip_ws
from ledgerlens.functions.sqltext import strip_sql as _s
from ledgerlens.sources.schemas import CLEAN_LEDGER_COLUMNS, QUARANTINE_SCHEMA
from ledgerlens.sources.store import checkpointed

RAW_COLUMNS = ["txn_id", "account_id", "txn_date", "type", "description", "category", "amount", "notes", "loaded_at"]

MOST_REPEATED = 3_000_000
"""Repeated transaction ids that every task can hold; they take about 100 MB."""


def delivery_order_key() -> Column:
    """One struct per delivery that sorts the counting delivery first.

    The leading fields are the ordering rules; the raw values that are not
    already among them follow, so the least struct is both the choice and the
    chosen row, and each text value is carried through the shuffle once.
    """
    return F.struct(
        (-F.unix_micros("loaded_at")).alias("newest_first"),
        F.col("amount").isNull().alias("amount_missing"),
        (-F.col("amount")).alias("largest_amount_first"),
        F.col("txn_date"),
        F.col("type"),
        F.col("category"),
        F.col("description"),
        F.col("notes"),
        F.col("account_id"),
        F.col("amount"),
        F.col("loaded_at"),
    )


def unpack_delivery(df: DataFrame, key: str) -> DataFrame:
    """The raw columns of the delivery held in struct column ``key`` of ``df``."""
    return df.select("txn_id", *[F.col(f"{key}.{c}").alias(c) for c in RAW_COLUMNS if c != "txn_id"])


def winning_deliveries(raw: DataFrame) -> DataFrame:
    """One row per ``txn_id``: the raw values of the delivery that counts.

    Deliveries equal in every ordering field are copies except perhaps for
    ``account_id``; the least account then counts, so the choice never
    depends on arrival order.
    """
    return unpack_delivery(raw.groupBy("txn_id").agg(F.min(delivery_order_key()).alias("winner")), "winner")


def chosen_deliveries(raw: DataFrame) -> DataFrame:
    """The rows of ``winning_deliveries``, for jobs that write: the repeated ids are found right away.

    Finding them moves nothing but ids. As long as there are no more than
    ``MOST_REPEATED``, every task gets them, and only deliveries of these
    transactions are shuffled and compared; all others count as they are.
    """
    repeated = checkpointed(raw.groupBy("txn_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("txn_id"))
    if repeated.count() > MOST_REPEATED:
        return winning_deliveries(raw)
    marked = raw.select(*RAW_COLUMNS).join(F.broadcast(repeated.withColumn("again", F.lit(True))), "txn_id", "left")
    # Missing ids match nothing in the join, but are one transaction all the same.
    again = F.col("again").isNotNull() | F.col("txn_id").isNull()
    return marked.where(~again).select(*RAW_COLUMNS).unionByName(winning_deliveries(marked.where(again)))


def date_problem(txn_date: Column) -> Column:
    """``missing_date`` or ``invalid_date`` for an unusable date, else null."""
    text = strip_ws(txn_date)
    return F.when(text.isNull() | (text == ""), F.lit("missing_date")).when(
        iso_date(text).isNull(), F.lit("invalid_date")
    )


def clean_winners(winners: DataFrame) -> DataFrame:
    """Cleaned rows of counting deliveries that have a valid date.

    Text is stripped of white space at both ends, a blank category becomes
    null, missing notes become ``''`` and calendar columns are added.
    """
    dated = winners.withColumn("date", iso_date(strip_ws("txn_date"))).filter(F.col("date").isNotNull())
    cleaned = dated.select(
        "txn_id",
        "account_id",
        "date",
        strip_ws("type").alias("type"),
        strip_ws("description").alias("description"),
        blank_to_null("category").alias("category"),
        "amount",
        F.coalesce(strip_ws("notes"), F.lit("")).alias("notes"),
        "loaded_at",
    )
    return add_calendar(cleaned).select(*CLEAN_LEDGER_COLUMNS)


def quarantine_winners(winners: DataFrame) -> DataFrame:
    """Counting deliveries without a usable date, raw values and the reason."""
    return (
        winners.withColumn("reason", date_problem(F.col("txn_date")))
        .filter(F.col("reason").isNotNull())
        .select(*[f.name for f in QUARANTINE_SCHEMA.fields])
    )


def clean_ledger(raw: DataFrame) -> DataFrame:
    """The cleaned ledger: one row per transaction with a valid date."""
    return clean_winners(winning_deliveries(raw))


def ledger_quarantine(raw: DataFrame) -> DataFrame:
    """Transactions left out of the cleaned ledger for a missing or invalid date."""
    suspects = raw.where(date_problem(F.col("txn_date")).isNotNull()).select("txn_id").distinct()
    return quarantine_winners(winning_deliveries(raw.join(suspects, "txn_id", "left_semi")))


# DuckDB statements of the same results, used by the tests ------------------

CLEAN_LEDGER_CTES = f"""
winners AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY txn_id
      ORDER BY loaded_at DESC, amount DESC NULLS LAST, txn_date ASC NULLS FIRST, type ASC NULLS FIRST,
               category ASC NULLS FIRST, description ASC NULLS FIRST, notes ASC NULLS FIRST) AS rn_
    FROM ledger_txns) WHERE rn_ = 1
),
parsed AS (
  SELECT *, {_s('txn_date')} AS date_text_,
    CASE WHEN regexp_full_match({_s('txn_date')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN try_strptime({_s('txn_date')}, '%Y-%m-%d')::DATE END AS date_
  FROM winners
),
clean_ledger AS (
  SELECT txn_id, account_id, date_ AS date, {_s('type')} AS type, {_s('description')} AS description,
    nullif({_s('category')}, '') AS category, amount, coalesce({_s('notes')}, '') AS notes, loaded_at,
    date_trunc('month', date_)::DATE AS period, month(date_)::INTEGER AS month,
    strftime(date_, '%B') AS month_name,
    strftime(date_trunc('week', date_)::DATE, '%Y-%m-%d') || '/'
      || strftime((date_trunc('week', date_) + INTERVAL 6 DAY)::DATE, '%Y-%m-%d') AS week,
    strftime(date_, '%A') AS day_name
  FROM parsed WHERE date_ IS NOT NULL
)"""

CLEAN_LEDGER_SQL = f"WITH {CLEAN_LEDGER_CTES} SELECT * FROM clean_ledger"

LEDGER_QUARANTINE_SQL = f"""WITH {CLEAN_LEDGER_CTES}
SELECT txn_id, account_id, txn_date, type, category, amount, loaded_at,
  CASE WHEN date_text_ IS NULL OR date_text_ = '' THEN 'missing_date' ELSE 'invalid_date' END AS reason
FROM parsed WHERE date_ IS NULL"""

"""Mix documents from several sources to target weights, repeating small sources up to a limit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm import tables

WEIGHTS = (5.0, 2.0, 1.0)
BUDGET = 1.5
MAX_EPOCHS = 2.0
SEED = 17
BINS = 1 << 12


def water_fill(sources: DataFrame, budget: float = BUDGET, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add each source's ``target``: a share of ``budget`` times all sizes by ``weight``, at most ``max_epochs`` times its size.

    What the limit takes from a source is shared again by weight among the
    others until none is above its limit. A source reaches its limit in the
    order of limit / weight, so one pass in that order finds the level: all
    sources up to the last one that the level still exceeds are full.
    """
    size = F.col("source_size")
    limit = size * max_epochs
    order = F.when(F.col("weight") > 0, limit / F.col("weight")).otherwise(F.lit(float("inf")))
    totals = Window.partitionBy()
    by_fill = totals.orderBy("fill", F.col("source").asc_nulls_last())
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.col("budget") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.col("weight_left")
    return (
        sources.withColumn("limit", limit)
        .withColumn("fill", order)
        .withColumn("budget", F.sum(size).over(totals) * budget)
        .withColumn("weight_left", F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", F.when(F.col("weight_left") > 0, level).otherwise(F.lit(0.0)))
        .withColumn("full", F.col("fill") <= F.col("level"))
        .withColumn("common", F.max(F.when(~F.col("full"), F.col("level"))).over(totals))
        .withColumn("target", F.when(F.col("full"), F.col("limit")).otherwise(F.col("common") * F.col("weight")))
        .drop("limit", "fill", "budget", "weight_left", "level", "full", "common")
    )


def weigh_sources(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Size of each source and its weight: ``weights`` repeat over the sources in code point order, null last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(rank - 1, F.lit(len(weights))) + 1)
    return sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)


def take(sized: DataFrame, targets: DataFrame, seed: int = SEED, whole_documents: bool = False) -> DataFrame:
    """Add ``epochs``, ``part`` and ``taken`` to documents with ``doc_id``, ``source`` and ``size``.

    Every document is taken ``epochs`` whole times, as often as its source's
    size fits the target. What is then missing comes from the documents first
    in a seeded random order, each once more; the last of them gives only
    the ``part`` words still missing, or, with ``whole_documents``, is taken
    whole if at least half of it is missing.
    """
    order = F.xxhash64(F.lit(seed), "doc_id")
    drawn = sized.withColumn("order", order).withColumn("bin", F.shiftrightunsigned("order", 64 - 12).cast("int"))
    # Sums of bins first, then running sums inside a bin: no window holds a whole source.
    bins = drawn.groupBy("source", "bin").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.withColumn("bin_start", F.coalesce(F.sum("words").over(before), F.lit(0))).drop("words")
    ratio = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    quota = targets.withColumn("epochs", ratio.cast("int")).withColumn(
        "missing", F.round("target").cast("long") - F.col("epochs") * F.col("source_size")
    )
    plan = bins.alias("b").join(quota.alias("q"), F.col("b.source").eqNullSafe(F.col("q.source")))
    plan = plan.select(
        F.col("b.source").alias("bin_source"), F.col("bin").alias("bin_no"), "bin_start", "source_size", "target", "epochs", "missing"
    )
    inside = Window.partitionBy("source", "bin").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    drawn = drawn.withColumn("ahead", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    left = F.col("missing") - F.col("bin_start") - F.col("ahead")
    part: Column = F.greatest(F.lit(0), F.least(F.col("size"), left))
    if whole_documents:
        part = F.when(F.col("size") <= 2 * left, F.col("size")).otherwise(F.lit(0))
    return (
        drawn.join(plan, F.col("source").eqNullSafe(F.col("bin_source")) & (F.col("bin") == F.col("bin_no")))
        .withColumn("part", part.cast("long"))
        .withColumn("taken", F.col("epochs") * F.col("size") + F.col("part"))
        .drop("order", "bin", "ahead", "bin_source", "bin_no", "bin_start", "missing")
    )


def count_words(docs: DataFrame, *others: Column) -> DataFrame:
    """``doc_id``, ``source`` and number of words of every document, and other columns; a null text has no words."""
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    return docs.select("doc_id", "source", words.cast("long").alias("size"), *others)


def mix_documents(docs: DataFrame, seed: int = SEED, whole_documents: bool = False) -> DataFrame:
    """How often each document is taken so that the sources meet their target weights.

    Returns ``doc_id``, ``source``, ``size`` in words, ``source_size``,
    ``target``, ``epochs``, ``part`` and ``taken``. Documents without words are taken
    as often as their source and add nothing. A null source is a source of
    its own. An empty table gives an empty result; other columns are ignored.
    """
    sized = tables.stored(count_words(docs), "words")
    return take(sized, water_fill(weigh_sources(sized)), seed, whole_documents)


def repeat_documents(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """The mix itself: each document as many times as it is taken, zero times included, always whole."""
    targets = water_fill(weigh_sources(tables.stored(count_words(docs), "words")))
    # Each row carries its own number of repetitions: an id that occurs on several rows would multiply them in a join.
    rows = count_words(docs, F.struct(*docs.columns).alias("row"))
    times = F.col("epochs") + F.when(F.col("part") > 0, 1).otherwise(0)
    taken = take(rows, targets, seed, whole_documents=True).select("row", times.alias("times")).where("times > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("times")))).select("row.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from every document, repeats counted."""
    mixed = mix_documents(tables.read(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")

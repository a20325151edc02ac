"""Deal documents into contiguous shards whose largest one is as small as possible."""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm import tables

SHARDS = 8
GROUPS = 1 << 15
SLICES = 1 << 12


def _shard_end(totals: list[int], first: int, last: int, capacity: int) -> int:
    """End of a shard filled from group ``first`` on; a group above ``capacity`` has a shard to itself."""
    return max(first + 1, bisect_right(totals, totals[first] + capacity, first, last + 1) - 1)


def smallest_capacity(totals: list[int], first: int, last: int, shards: int) -> int:
    """Smallest shard size for which the groups ``first`` to ``last - 1``, cut in order, fit in ``shards`` shards.

    ``totals`` are the running sums of the group sizes from 0 on. Groups above the capacity
    stand alone, so one oversized group does not widen the other shards.
    """

    def fits(capacity: int) -> bool:
        at, parts = first, 0
        while at < last and parts <= shards:
            at, parts = _shard_end(totals, at, last, capacity), parts + 1
        return parts <= shards

    low, high = 0, totals[last] - totals[first]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    return high


def first_groups(totals: list[int], first: int, last: int, shards: int) -> list[int]:
    """The group that each shard begins with, the largest shard as small as possible and the others near equal."""
    if shards == 1 or last - first == 1:
        return [first]
    capacity = smallest_capacity(totals, first, last, shards)
    alone = [i for i in range(first, last) if totals[i + 1] - totals[i] > capacity]
    if not alone:
        end = _shard_end(totals, first, last, capacity)
        return [first, *(first_groups(totals, end, last, shards - 1) if end < last else [])]
    # The groups between oversized ones are cut by themselves; spare shards go where shards are largest.
    runs = list(pairwise(sorted({first, last, *alone, *(i + 1 for i in alone)})))
    given = [1] * len(runs)
    for _ in range(shards - len(runs)):
        largest = [smallest_capacity(totals, *run, n) for run, n in zip(runs, given, strict=True)]
        given[largest.index(max(largest))] += 1
    return [i for run, n in zip(runs, given, strict=True) for i in first_groups(totals, *run, n)]


def cut(groups: DataFrame, shards: int) -> DataFrame:
    """The shard of each group: ``grp`` and ``size`` become ``grp`` and ``shard``.

    The sizes are collected, so the number of groups must be bounded, as it is
    when ``grp`` is one of ``GROUPS`` hash values.
    """
    sizes = sorted((row["grp"], row["size"]) for row in groups.select("grp", "size").collect())
    totals = [0, *accumulate(size for _, size in sizes)]
    starts = [sizes[i][0] for i in first_groups(totals, 0, len(sizes), shards)[1:]] if sizes else []
    return groups.select("grp", sum((F.col("grp") >= grp).cast("int") for grp in starts) + F.lit(0)).toDF("grp", "shard")


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Shard and position of every document, equal texts together, shard sizes as equal as that allows.

    A document weighs its UTF-8 bytes plus one; a null text weighs one.
    Texts are ordered by a hash with ``GROUPS`` values, and the documents of
    one value are the atomic group that stays whole. The shards are the runs
    of groups with the smallest possible largest shard. Positions count from
    0 within each shard without gaps. A text that repeats over more than a
    shard's share still stays in one shard, which is then the largest; the
    other shards divide the rest nearly equally.
    An empty table gives an empty result; columns besides ``doc_id`` and
    ``text`` are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    sized = tables.stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.pmod(F.xxhash64(text), F.lit(GROUPS)).cast("int").alias("grp"),
            F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)).cast("int").alias("slice"),
        ),
        "sizes",
    )
    placed = sized.join(F.broadcast(cut(sized.groupBy("grp").agg(F.sum("size").alias("size")), shards)), "grp")
    # A shard is numbered slice by slice, so no window holds a whole shard.
    counts = placed.groupBy("shard", "slice").agg(F.count(F.lit(1)).alias("rows"))
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "slice", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    rank = F.row_number().over(Window.partitionBy("shard", "slice").orderBy("doc_id"))
    return (
        placed.withColumn("rank", rank)
        .join(F.broadcast(offsets), ["shard", "slice"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("rank") - 1).alias("slot"))
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    out = shard_documents(tables.read(spark, data_dir, "documents"))
    return out.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )

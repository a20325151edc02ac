"""Pack documents into training sequences of equal length, apart from their copies."""

from __future__ import annotations

from bisect import bisect_left, insort

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import tables

CAPACITY = 2048
SOURCE_SLOTS = 4
"""Most pieces of one source in a sequence, so that no sequence is of one source alone."""
PIECES_PER_GROUP = 20_000


def best_fit(
    pieces: list[tuple[int, object, object]], capacity: int = CAPACITY, source_slots: int = SOURCE_SLOTS
) -> list[tuple[int, int]]:
    """Sequence and offset of each ``(size, source, cluster)``; the largest pieces are best placed first.

    Open sequences are ordered by the room they have left. Each carries a
    bitmap of its sources, with ``source_slots`` bits for each, and one of its
    duplicate clusters. A piece looks from the tightest sequence that has room
    upwards and takes the first whose bitmaps have room for its source and not its cluster.
    """
    open_bins: list[tuple[int, int]] = []
    sources: list[int] = []
    clusters: list[int] = []
    bits: dict[object, int] = {}
    cluster_bits: dict[object, int] = {}
    passed: dict[tuple[int, object, object], tuple[int, int]] = {}
    placed = []
    full = (1 << source_slots) - 1
    for piece in pieces:
        size, source, cluster = piece
        shift = bits.setdefault(source, len(bits)) * source_slots
        cluster_bit = 1 << cluster_bits.setdefault(cluster, len(cluster_bits))
        # Sequences only fill up, so an equal piece starts where the last one ended its search.
        at = bisect_left(open_bins, passed.get(piece, (size, -1)))
        while at < len(open_bins):
            chosen = open_bins[at][1]
            if not clusters[chosen] & cluster_bit and sources[chosen] >> shift & full != full:
                break
            at += 1
        if at < len(open_bins):
            passed[piece] = open_bins[at]
            room, chosen = open_bins.pop(at)
        else:
            passed[piece] = (capacity + 1, -1)
            room, chosen = capacity, len(sources)
            sources.append(0)
            clusters.append(0)
        placed.append((chosen, capacity - room))
        taken = sources[chosen] >> shift & full
        sources[chosen] |= (taken + 1) << shift
        clusters[chosen] |= cluster_bit
        if room > size:
            insort(open_bins, (room - size, chosen))
    return placed


def _pack(table: pa.Table, capacity: int, source_slots: int) -> pa.Table:
    table = table.sort_by([("n_words", "descending"), ("cluster", "ascending"), ("doc_id", "ascending"), ("piece", "ascending")])
    sizes, source, cluster = (table[name].to_pylist() for name in ("n_words", "source", "cluster"))
    placed = best_fit(list(zip(sizes, source, cluster, strict=True)), capacity, source_slots)
    table = table.append_column("local", pa.array([p[0] for p in placed], pa.int64()))
    table = table.append_column("offset", pa.array([p[1] for p in placed], pa.int64()))
    return table.select(["doc_id", "source", "piece", "first_word", "n_words", "grp", "local", "offset"])


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, source_slots: int = SOURCE_SLOTS) -> DataFrame:
    """Where each piece of each document lies in the training sequences.

    A document longer than ``capacity`` words is cut into pieces of that length
    and a rest. Returns ``doc_id``, ``source``, ``piece``, ``first_word``, ``n_words``,
    ``sequence_id`` and ``offset`` in words. Equal texts never share a sequence,
    nor do more than ``source_slots`` pieces of one source. Rows that repeat a
    document are packed as its copies. Documents without words have a row with a
    null sequence. An empty table gives an empty result.

    Documents are dealt at random into groups of about ``PIECES_PER_GROUP``
    pieces, each packed by itself, so more documents mean more tasks, not longer ones.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    sized = docs.select("doc_id", "source", F.xxhash64(text).alias("cluster"), words.alias("size"))
    last = F.greatest(F.lit(0), F.ceil(F.col("size") / capacity) - 1)
    pieces = tables.stored(
        sized.withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), last.cast("long"))))
        .withColumn("first_word", F.col("piece") * capacity)
        .withColumn("n_words", F.least(F.col("size") - F.col("first_word"), F.lit(capacity).cast("long")))
        .drop("size"),
        "pieces",
    )
    groups = max(1, round(pieces.count() / PIECES_PER_GROUP))
    # A text's pieces differ from each other, so each has a cluster of its own.
    dealt = (
        pieces.where("n_words > 0")
        .withColumn("grp", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
        .withColumn("cluster", F.xxhash64("cluster", "piece"))
    )
    schema = "doc_id long, source string, piece long, first_word long, n_words long, grp long, local long, offset long"
    packed = dealt.groupBy("grp").applyInArrow(lambda table: _pack(table, capacity, source_slots), schema)
    packed = packed.withColumn("sequence_id", F.col("local") * groups + F.col("grp"))
    out = ["doc_id", "source", "piece", "first_word", "n_words", "sequence_id", "offset"]
    empty = pieces.where("n_words = 0").withColumns({name: F.lit(None).cast("long") for name in out[-2:]})
    return packed.select(out).unionAll(empty.select(out))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of ``CAPACITY`` words."""
    return pack_documents(tables.read(spark, data_dir, "documents"))

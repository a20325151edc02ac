"""Remove passages that an earlier document, or the same one, already holds.

A window is a run of ``WINDOW`` words. Each window belongs to the anchor with the
smallest hash among its ``ANCHOR``-word runs, so equal windows belong to equal
anchors wherever they stand. Consecutive windows with the same anchor form a
stretch. Stretches whose anchor occurs more than once are sent to the index
shard of that anchor, which finds for each of their windows where it occurs first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import tables, wordhash
from ledgerlens.llm.fm_index import FmIndex

WINDOW = 20
ANCHOR = 5
STRETCHES_PER_SHARD = 4_000
_ROW = ["doc", "version"]
"""What tells rows apart: the id, and a hash of the text where rows share one."""
_STRETCH = pa.struct([("anchor", pa.int64()), ("content", pa.int64()), ("start", pa.int32()), ("windows", pa.int32())])


def _lists(values: pa.Array, owner: np.ndarray, rows: int) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(rows + 1)), pa.int32()), values)


def find_stretches(text: pa.Array) -> pa.Array:
    """The stretches of each text: hash of the anchor, hash of all words, first word and number of windows."""
    parts: list[pa.Array] = []
    for words in wordhash.split(text):
        hashes = words.hashes()
        counts = np.maximum(np.diff(words.doc_at) - WINDOW + 1, 0)
        at = np.concatenate([[0], np.cumsum(counts)])
        owner = np.repeat(np.arange(len(words)), counts)
        start = np.arange(at[-1]) + np.repeat(words.doc_at[:-1] - at[:-1], counts)
        if not len(start):
            parts.append(pa.array([[]] * len(words), pa.list_(_STRETCH)))
            continue
        first = np.arange(len(hashes) - ANCHOR + 1)
        grams = wordhash.mix(wordhash.runs(hashes, first, first + ANCHOR))
        # Position of the first smallest gram of the next 1, 2, 4, ... grams, then of all in a window.
        best, width, wanted = first, 1, WINDOW - ANCHOR + 1
        while width < wanted:
            step = min(width, wanted - width)
            left, right = best[: len(best) - step], best[step:]
            best = np.where(grams[right] < grams[left], right, left)
            width += step
        anchor = best[start]
        new = np.ones(len(start), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])
        begin = np.flatnonzero(new)
        size = np.diff(np.append(begin, len(start)))
        content = wordhash.mix(wordhash.runs(hashes, start[begin], start[begin] + size + WINDOW - 1))
        fields = [grams[anchor[begin]].view(np.int64), content.view(np.int64)]
        fields += [(start[begin] - words.doc_at[owner[begin]]).astype(np.int32), size.astype(np.int32)]
        values = pa.StructArray.from_arrays([pa.array(f) for f in fields], fields=list(_STRETCH))
        parts.append(_lists(values, owner[begin], len(words)))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(_STRETCH))


def single_windows(text: pa.Array, stretches: pa.Array) -> pa.Array:
    """Every window of the given stretches of each text, as a stretch of its own."""
    parts: list[pa.Array] = []
    for words in wordhash.split(text):
        given = stretches.slice(words.first, len(words))
        anchor, first, size = (given.flatten().field(name).to_numpy() for name in ("anchor", "start", "windows"))
        stretch = np.repeat(np.arange(len(size)), size)
        start = first[stretch] + np.arange(len(stretch)) - (np.cumsum(size) - size)[stretch]
        owner = np.repeat(np.arange(len(words)), given.value_lengths().to_numpy())[stretch]
        begin = words.doc_at[owner] + start
        content = wordhash.mix(wordhash.runs(words.hashes(), begin, begin + WINDOW))
        fields = [anchor[stretch], content.view(np.int64), start.astype(np.int32), np.ones(len(start), np.int32)]
        parts.append(_lists(pa.StructArray.from_arrays([pa.array(f) for f in fields], fields=list(_STRETCH)), owner, len(words)))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(_STRETCH))


def _stretch_words(text: pa.Array, stretches: pa.Array) -> pa.Array:
    """Hashes of the words of each wanted stretch of each text."""
    rows = []
    for words in wordhash.split(text):
        hashes = words.hashes().view(np.int64)
        for i in range(len(words)):
            wanted = stretches[words.first + i].as_py() or []
            first = words.doc_at[i]
            for s in wanted:
                s["words"] = hashes[first + s["start"] : first + s["start"] + s["windows"] + WINDOW - 1]
            rows.append(wanted)
    kind = pa.struct([*_STRETCH, pa.field("words", pa.list_(pa.int64()))])
    return pa.array(rows, pa.list_(kind))


def _search_shard(table: pa.Table) -> pa.Table:
    """For each stretch of a shard, a bit for every window that also starts earlier."""
    table = table.sort_by([(name, "ascending") for name in (*_ROW, "start")])
    column = table["words"].combine_chunks()
    lengths = np.diff(column.offsets.to_numpy())
    known, codes = np.unique(column.flatten().to_numpy(), return_inverse=True)
    ends = np.cumsum(lengths + 1)
    symbols = np.zeros(ends[-1], np.int64)
    inside = np.ones(len(symbols), bool)
    inside[ends - 1] = False
    symbols[inside] = codes + 1
    index = FmIndex(symbols, len(known) + 1, WINDOW)

    windows = lengths - WINDOW + 1
    owner = np.repeat(np.arange(len(lengths)), windows)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    begin = (ends - lengths - 1)[owner] + offset
    found, low, high = index.search(symbols[begin[:, None] + np.arange(WINDOW)])
    # Order of all positions by document and word; windows of one text position may lie in two stretches' ends.
    start = table["start"].to_numpy().astype(np.int64)
    doc = np.cumsum(np.any([np.diff(table[name].to_numpy(), prepend=0) != 0 for name in _ROW], axis=0))
    place = np.full(len(symbols), len(symbols), np.int64)
    by_place = np.lexsort((start[owner] + offset, doc[owner]))
    place[begin[by_place]] = np.arange(len(begin))
    ranges, where = np.unique(low, return_index=True)
    limits = np.stack([ranges, high[where]], axis=1).ravel()
    # Each range is followed by what lies between it and the next, which no window begins twice.
    earliest = np.minimum.reduceat(np.append(place[index.order], len(symbols)), limits)[::2] if len(limits) else limits
    repeated = np.zeros(len(begin), bool)
    repeated[found] = earliest[np.searchsorted(ranges, low)] < place[begin[found]]
    bits = np.bincount(owner, repeated * 2.0**offset, len(lengths)).astype(np.int64)
    return table.select(["anchor", "content", *_ROW, "start"]).append_column("repeated", pa.array(bits))


def _cut(text: pa.Array, found: pa.Array) -> pa.Array:
    """Number of words, of removed words, and the words kept, for each text and its repeated windows."""
    rows = []
    for words in wordhash.split(text):
        for i in range(len(words)):
            first, last = words.doc_at[i], words.doc_at[i + 1]
            change = np.zeros(last - first + 1, np.int64)
            for stretch in found[words.first + i].as_py() or []:
                for k in range(stretch["repeated"].bit_length()):
                    if stretch["repeated"] >> k & 1:
                        change[stretch["start"] + k] += 1
                        change[stretch["start"] + k + WINDOW] -= 1
            removed = np.cumsum(change[:-1]) > 0
            edges = np.flatnonzero(np.diff(np.concatenate([[True], removed, [True]])))
            kept = " ".join(words.text(first + a, first + b) for a, b in edges.reshape(-1, 2))
            rows.append({"n_words": last - first, "n_removed": int(removed.sum()), "kept": kept})
    return pa.array(rows, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())]))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words left, of every row.

    A word goes if a window over it also starts earlier: in a document with a
    smaller id, or before it in the same one. Windows are judged on the texts as
    given. A null text has no words. Rows with equal ids and texts are one
    document delivered repeatedly, and each returns what is left of it; different
    texts under one id follow one another by their hashes, and rows without an id
    come last. An empty table gives an empty result; columns besides ``doc_id``
    and ``text`` are ignored.

    Copies of a whole stretch are merged before they reach a shard, so a passage that
    many documents share costs as much as one. Around its ends stretches differ by the
    words beside it; an anchor with more distinct stretches than a shard should hold is
    resolved window by window in a grouping instead of in one shard.
    """
    last = F.lit((1 << 63) - 1)
    docs = docs.select("doc_id", "text", F.coalesce("doc_id", last).alias("doc"), F.xxhash64("text").alias("version"))
    kind = "anchor:long,content:long,start:int,windows:int"
    find = F.arrow_udf(lambda text: find_stretches(text), f"array<struct<{kind}>>")
    stretches = docs.select(*_ROW, F.explode(find("text")).alias("s")).select(*_ROW, "s.*")
    shared = stretches.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    hits = tables.stored(stretches.join(shared, "anchor", "left_semi"), "stretches")

    sizes = hits.select("anchor", "content").distinct().groupBy("anchor").agg(F.count(F.lit(1)).alias("n"))
    sizes = tables.stored(sizes, "anchors")
    fits = F.col("n") <= STRETCHES_PER_SHARD
    total, crowded = sizes.agg(F.sum(F.when(fits, F.col("n"))), F.count_if(~fits)).first()
    windows = None
    if crowded:
        anchors = sizes.where(~fits).select("anchor")
        spots = hits.join(anchors, "anchor", "left_semi").groupBy(*_ROW)
        spots = spots.agg(F.collect_set(F.struct("anchor", "start", "windows")).alias("spots"))
        alone = F.arrow_udf(lambda text, spots: single_windows(text, spots), f"array<struct<{kind}>>")
        windows = docs.join(spots, _ROW).select(*_ROW, F.explode(alone("text", "spots")).alias("s"))
        windows = tables.stored(windows.select(*_ROW, "s.*"), "windows")
        hits = hits.join(anchors, "anchor", "left_anti")

    firsts = hits.groupBy("anchor", "content").agg(F.min(F.struct(*_ROW, "start", "windows")).alias("f"))
    wanted = firsts.select("anchor", "content", "f.*").groupBy(*_ROW)
    wanted = wanted.agg(F.collect_list(F.struct("anchor", "content", "start", "windows")).alias("wanted"))
    words = F.arrow_udf(_stretch_words, f"array<struct<{kind},words:array<long>>>")("text", "wanted")
    shards = max(1, (total or 0) // STRETCHES_PER_SHARD)
    searched = (
        docs.join(wanted, _ROW)
        .dropDuplicates(_ROW)
        .select(*_ROW, F.explode(words).alias("s"))
        .select(*_ROW, "s.*", F.pmod("s.anchor", F.lit(shards)).alias("shard"))
        .groupBy("shard")
        .applyInArrow(_search_shard, "anchor long, content long, doc long, version long, start int, repeated long")
    )
    if windows is not None:
        # Equal windows meet in one group, whose earliest place is the only one that repeats nothing.
        earliest = windows.groupBy("anchor", "content").agg(F.min(F.struct(*_ROW, "start")).alias("f"))
        searched = searched.union(earliest.select("anchor", "content", "f.*", F.lit(0).cast("long")))
        hits = hits.unionByName(windows)
    searched = tables.stored(searched, "searched").select(
        "anchor", "content", F.struct(*_ROW, "start").alias("first"), F.col("repeated").alias("first_repeated")
    )

    # A later copy of a stretch repeats all its windows.
    every = F.expr("shiftleft(1L, windows) - 1")
    repeated = F.when(F.struct(*_ROW, "start") == F.col("first"), F.col("first_repeated")).otherwise(every)
    found = (
        hits.join(searched, ["anchor", "content"])
        .select(*_ROW, "start", repeated.alias("repeated"))
        .where("repeated != 0")
        .groupBy(*_ROW)
        .agg(F.collect_set(F.struct("start", "repeated")).alias("found"))
    )
    cut = F.arrow_udf(_cut, "struct<n_words:long,n_removed:long,kept:string>")("text", "found")
    return docs.join(found, _ROW, "left").select("doc_id", cut.alias("c")).select("doc_id", "c.*")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that stay of every document, as a hash."""
    out = remove_repeats(tables.read(spark, data_dir, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))

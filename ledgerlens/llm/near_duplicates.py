"""Join documents whose sets of word n-grams are similar.

MinHash bands propose which texts may be similar; the full n-gram sets decide.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import tables, wordhash
from ledgerlens.llm.components import components, linked_roots

NGRAM = 5
SIMILARITY = 0.8
RECALL = 0.9995
MOST_HASHES = 240
BLOCK = 1500
"""Texts compared with each other in one piece of work."""


@lru_cache(maxsize=8)
def choose_bands(similarity: float, recall: float, most_hashes: int = MOST_HASHES) -> tuple[int, int]:
    """Numbers of bands and of rows in a band that find pairs of ``similarity`` with probability ``recall``.

    More rows propose fewer dissimilar pairs but need more bands; the most
    rows that ``most_hashes`` allows are taken.
    """
    best = None
    for rows in range(1, most_hashes + 1):
        agree = similarity**rows
        bands = math.ceil(math.log(1 - recall) / math.log1p(-agree)) if agree < 1 else 1
        if bands * rows > most_hashes:
            break
        best = bands, rows
    if best is None:
        raise ValueError("the recall needs more hash functions")
    return best


def _shingles(words: wordhash.Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each document's distinct word n-grams, and where each document's begin.

    A text of fewer words than ``size`` has one n-gram, all its words.
    """
    hashes = words.hashes()
    found, at = wordhash.windows(hashes, words.doc_at, size)
    owner = np.repeat(np.arange(len(words)), np.diff(at))
    counts = np.diff(words.doc_at)
    for length in range(1, size):
        short = np.flatnonzero(counts == length)
        if len(short):
            ends = np.concatenate([[0], np.cumsum(np.full(len(short), length))])
            picked = hashes[words.doc_at[short][:, None] + np.arange(length)].ravel()
            found = np.concatenate([found, wordhash.windows(picked, ends, length)[0]])
            owner = np.concatenate([owner, short])
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[new], np.searchsorted(owner[new], np.arange(len(words) + 1))


def band_hashes(shingles: np.ndarray, at: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash for each band of each set; sets must not be empty."""
    random = np.random.default_rng(11)
    flips = random.integers(0, 1 << 32, bands * rows, dtype=np.uint32)
    factors = random.integers(0, 1 << 31, bands * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    codes = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(at) - 1, bands), np.uint64)
    for band in range(bands):
        mixed = np.full(len(at) - 1, band + 1, np.uint64)
        for k in range(band * rows, band * rows + rows):
            mixed = wordhash.mix(mixed ^ np.minimum.reduceat((codes ^ flips[k]) * factors[k], at[:-1]).astype(np.uint64))
        out[:, band] = mixed
    return out


def _signed(text: pa.Array, size: int, bands: int, rows: int) -> pa.Array:
    """For each text a hash of its words in order, and its band hashes; null for a text without words."""
    out = []
    for words in wordhash.split(text):
        shingles, at = _shingles(words, size)
        filled = np.flatnonzero(np.diff(at))
        signs: list[dict | None] = [None] * len(words)
        if len(filled):
            same = wordhash.runs(words.hashes(), words.doc_at[filled], words.doc_at[filled + 1]).view(np.int64)
            hashes = band_hashes(shingles, np.append(at[filled], at[-1]), bands, rows).view(np.int64)
            for i, copy, row in zip(filled, same, hashes, strict=True):
                signs[i] = {"copy": copy, "bands": row}
        out += signs
    return pa.array(out, pa.struct([("copy", pa.int64()), ("bands", pa.list_(pa.int64()))]))


def _similar(left: list[np.ndarray], right: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which sets of hashes of ``left`` and ``right`` have at least this Jaccard similarity."""
    sets = [*left, *right]
    sizes = np.array([len(x) for x in sets])
    values, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(column, kind="stable")
    order = order[(counts > 1)[column[order]]]
    row, column = row[order], column[order]
    shared = np.zeros((len(left), len(right)), np.float32)
    width = 2048
    for first in range(0, len(values), width):
        part = slice(*np.searchsorted(column, [first, first + width]))
        if part.start < part.stop:
            block = np.zeros((len(sets), width), np.float32)
            block[row[part], column[part] - first] = 1
            shared += block[: len(left)] @ block[len(left) :].T
    union = sizes[: len(left), None] + sizes[None, len(left) :] - shared
    return shared >= similarity * union - 1e-6


def _compare(table: pa.Table, size: int, similarity: float) -> pa.Table:
    """Links inside one piece of work, of one or several candidate groups."""
    table = table.sort_by([("cluster", "ascending"), ("doc_id", "ascending")])
    ids, cluster, copies, chunk, low, high = (
        table[name].to_numpy() for name in ("doc_id", "cluster", "copies", "chunk", "low", "high")
    )
    sets: list[np.ndarray] = []
    for words in wordhash.split(table["text"].combine_chunks()):
        shingles, at = _shingles(words, size)
        sets += np.split(shingles, at[1:-1])
    out_links, out_roots = np.zeros(len(ids), np.int64), ids.copy()
    edges = np.flatnonzero(np.diff(cluster)) + 1
    for group in np.split(np.arange(len(ids)), edges):
        # A block of two chunks compares one with the other; a chunk alone compares with itself.
        first, second = group[chunk[group] == low[group]], group[chunk[group] == high[group]]
        if not len(first) or not len(second):
            continue
        alike = _similar([sets[i] for i in first], [sets[i] for i in second], similarity)
        if low[group[0]] == high[group[0]]:
            np.fill_diagonal(alike, False)
            out_links[first] = alike @ copies[first]
            out_roots[first] = linked_roots(alike, ids[first])
        else:
            out_links[first], out_links[second] = alike @ copies[second], alike.T @ copies[first]
            both = np.concatenate([first, second])
            linked = np.zeros((len(both), len(both)), bool)
            linked[: len(first), len(first) :] = alike
            linked[len(first) :, : len(first)] = alike.T
            out_roots[both] = linked_roots(linked, ids[both])
    return pa.table({"doc_id": ids, "links": out_links, "root": out_roots})


def candidate_groups(texts: DataFrame) -> DataFrame:
    """Groups of texts connected by shared bands: ``doc_id``, ``cluster``; texts that share none are left out."""
    buckets = texts.select("doc_id", F.posexplode("bands").alias("band", "hash"))
    leaders = buckets.groupBy("band", "hash").agg(F.min("doc_id").alias("leader"), F.count(F.lit(1)).alias("texts"))
    edges = buckets.join(leaders.where("texts > 1"), ["band", "hash"]).select("doc_id", "leader")
    return components(edges).toDF("doc_id", "cluster")


def link_documents(
    docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL, size: int = NGRAM
) -> DataFrame:
    """``doc_id``, ``class_id`` and ``n_links`` of every document, one row for each id.

    Two documents are linked if the Jaccard similarity of their sets of
    ``size``-word n-grams is at least ``similarity``; a text of fewer words is
    one n-gram. ``n_links`` counts the other documents linked with this one,
    ``class_id`` is the smallest id that links lead to, its own if it has none.
    Texts without words, null ones too, link with nothing. An empty table
    gives an empty result; columns besides ``doc_id`` and ``text`` are ignored.
    Rows that share an id are one document, of which the least text counts;
    rows without an id link with nothing.

    Copies are compared once. A large candidate group is compared in blocks of
    at most about ``BLOCK`` texts a side, spread over the cluster; blocks return counts,
    not pairs.
    """
    docs = tables.one_row_each(docs.select("doc_id", "text"), "doc_id")
    bands, rows = choose_bands(similarity, recall)
    sign = F.arrow_udf(lambda text: _signed(text, size, bands, rows), "struct<copy:long,bands:array<long>>")
    signed = tables.stored(docs.select("doc_id", sign("text").alias("s")).select("doc_id", "s.*"), "signatures")
    texts = signed.where("copy is not null and doc_id is not null").groupBy("copy")
    texts = tables.stored(
        texts.agg(F.min(F.struct("doc_id", "bands")).alias("t"), F.count(F.lit(1)).alias("copies")).select(
            "copy", "t.*", "copies"
        ),
        "texts",
    )
    groups = tables.stored(candidate_groups(texts), "groups")
    sizes = groups.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("chunks"))
    pieces = max(1, groups.count() // BLOCK)
    members = (
        groups.join(sizes, "cluster")
        .join(texts.select("doc_id", "copies"), "doc_id")
        .withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.col("chunks")).cast("int"))
    )
    work = (
        docs.select("doc_id", "text")
        .join(members, "doc_id")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        .withColumn("low", F.least("chunk", "other"))
        .withColumn("high", F.greatest("chunk", "other"))
        # Small groups share a piece of work, since one for each would cost more than comparing.
        .withColumn("piece", F.when(F.col("chunks") == 1, F.pmod(F.xxhash64("cluster"), F.lit(pieces))).otherwise(-F.col("cluster") - 1))
        .select("piece", "low", "high", "chunk", "cluster", "doc_id", "copies", "text")
    )
    links = tables.stored(
        work.groupBy("piece", "low", "high").applyInArrow(
            lambda table: _compare(table, size, similarity), "doc_id long, links long, root long"
        ),
        "links",
    )
    counts = links.groupBy("doc_id").agg(F.sum("links").alias("links"))
    classes = components(links.select("doc_id", "root")).toDF("doc_id", "class_id")
    found = texts.join(counts, "doc_id", "left").join(classes, "doc_id", "left")
    found = found.select("copy", F.coalesce("class_id", "doc_id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    own = F.when(F.col("doc_id").isNotNull(), F.col("copy"))
    return signed.withColumn("copy", own).join(found, "copy", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")
    )


def keep_one(docs: DataFrame) -> DataFrame:
    """The documents without near copies: of each class the one with the smallest id stays, as one row.

    Rows that share an id are one document delivered repeatedly; the first of them in column order stands for it.
    Rows without an id stay.
    """
    docs = tables.one_row_each(docs, "doc_id")
    copies = link_documents(docs).where("doc_id != class_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti")


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of near copies of all documents."""
    return link_documents(tables.read(spark, data_dir, "documents"))

"""Link embeddings of one label that point in nearly the same direction.

An inverted multi-index: the halves of the vectors have codebooks of their
own, whose product is a fine grid of cells. Every vector visits the cells
nearest to it and is compared with all vectors there.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import tables
from ledgerlens.llm.components import components, linked_roots

SIMILARITY = 0.93
RECALL = 0.99
TRAINING_VECTORS = 10_000
"""Codebooks are fitted to at most so many vectors, chosen by a hash of their ids; all vectors are indexed."""
VECTORS_PER_CELL = 200
MOST_CODEWORDS = 256
BLOCK = 1000


@dataclass
class MultiIndex:
    """Codebooks of both halves and how many cells a vector visits."""

    codebooks: tuple[np.ndarray, np.ndarray]
    visits: int

    def cells(self, unit: np.ndarray, visits: int | None = None) -> np.ndarray:
        """Each vector's nearest cells, nearest first; the first is its own.

        The cell made of the i-th nearest codeword of one half and the j-th of
        the other has at least i * j cells before or beside it, so only pairs
        with i * j up to the number of visits can be among the nearest.
        """
        visits = visits or self.visits
        middle = unit.shape[1] // 2
        orders, sums = [], []
        for half, book in zip((unit[:, :middle], unit[:, middle:]), self.codebooks, strict=True):
            far = _distances(half, book)
            order = np.argsort(far, 1, kind="stable")
            orders.append(order)
            sums.append(np.take_along_axis(far, order, 1))
        i, j = np.indices((len(self.codebooks[0]), len(self.codebooks[1])))
        i, j = (x[(i + 1) * (j + 1) <= visits] for x in (i, j))
        nearest = np.argsort(sums[0][:, i] + sums[1][:, j], 1, kind="stable")[:, :visits]
        cells = orders[0][:, i] * len(self.codebooks[1]) + orders[1][:, j]
        return np.take_along_axis(cells, nearest, 1)


def _distances(vectors: np.ndarray, book: np.ndarray) -> np.ndarray:
    return (vectors**2).sum(1)[:, None] - 2 * vectors @ book.T + (book**2).sum(1)[None, :]


def _codebook(vectors: np.ndarray, size: int, random: np.random.Generator) -> np.ndarray:
    book = vectors[random.choice(len(vectors), min(size, len(vectors)), replace=False)]
    for _ in range(10):
        nearest = _distances(vectors, book).argmin(1)
        for k in np.unique(nearest):
            book[k] = vectors[nearest == k].mean(0)
    return book


def fit_index(sample: np.ndarray, codewords: int, similarity: float = SIMILARITY, recall: float = RECALL) -> MultiIndex:
    """Codebooks of a sample of unit vectors, and the visits that reach the recall.

    The hardest partner of a vector is one just similar enough. Such partners
    are made for the sample in random directions, and the number of visits is
    the smallest that finds the wanted share of their cells.
    """
    random = np.random.default_rng(3)
    middle = sample.shape[1] // 2
    books = tuple(_codebook(half.copy(), codewords, random) for half in (sample[:, :middle], sample[:, middle:]))
    index = MultiIndex(books, len(books[0]) * len(books[1]))
    probes = sample[np.arange(1000) % len(sample)]
    noise = random.normal(size=probes.shape)
    noise -= (noise * probes).sum(1, keepdims=True) * probes
    noise /= np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-12)
    partners = similarity * probes + np.sqrt(1 - similarity**2) * noise
    found = index.cells(probes) == index.cells(partners, 1)
    index.visits = int(np.quantile(found.argmax(1) + 1, recall, method="higher"))
    return index


def _matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def _unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(1, keepdims=True)  # keeps squares of very large or small components finite
    vectors = vectors / largest
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, not all zero, every component finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _compare(table: pa.Table, size: int, similarity: float) -> pa.Table:
    """Links between the vectors stored in a cell and those visiting it."""
    visits = table["visits"].combine_chunks()
    stored, visiting = table.filter(pc.invert(visits)), table.filter(visits)
    if not len(stored) or not len(visiting):
        return pa.table({"vec_id": pa.array([], pa.int64()), "links": pa.array([], pa.int64()), "root": pa.array([], pa.int64())})
    ids, guests = stored["vec_id"].to_numpy(), visiting["vec_id"].to_numpy()
    alike = _unit(_matrix(visiting["embedding"], size)) @ _unit(_matrix(stored["embedding"], size)).T >= similarity
    alike &= guests[:, None] != ids[None, :]
    # A pair that also meets in the visitor's own cell is counted there for the other side.
    back = np.zeros_like(alike)
    pairs = np.nonzero(alike)
    cells = np.stack(stored["cells"].to_numpy(zero_copy_only=False)) if len(pairs[0]) else np.zeros((0, 1))
    if len(pairs[0]):
        home = visiting["home"].to_numpy()
        back[pairs] = (cells[pairs[1]] == home[pairs[0]][:, None]).any(1)
    links = np.concatenate([alike @ stored["copies"].to_numpy(), (alike & ~back).T @ visiting["copies"].to_numpy()])
    both = np.concatenate([guests, ids])
    linked = np.zeros((len(both), len(both)), bool)
    linked[: len(guests), len(guests) :], linked[len(guests) :, : len(guests)] = alike, alike.T
    found = linked.any(1)
    roots = linked_roots(linked, both)
    return pa.table({"vec_id": both[found], "links": links[found].astype(np.int64), "root": roots[found]})


def link_embeddings(vectors: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every vector, one row for each id.

    Vectors with equal, known labels are linked if their cosine is at least ``similarity``.
    Null and zero vectors, those with null or non-finite components and those
    of another length than most link with nothing. ``component_id`` is the
    smallest id that links lead to; the vector with that id is ``kept``. An
    empty table gives an empty result; other columns are ignored. Of rows that
    share an id the one with the least label and vector counts; rows without an
    id link with nothing.

    Equal vectors are compared once. Cells with many vectors are split
    into blocks of about ``BLOCK`` a side, and blocks return counts, not pairs.
    """
    rows = tables.one_row_each(vectors.select("vec_id", "label", "embedding"), "vec_id")
    sound = rows.where(usable(F.col("embedding")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    common = sound.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if common is None:
        return _described(rows.select("vec_id", F.col("vec_id").alias("component_id"), F.lit(0).alias("n_links")))
    size = common["n"]
    sound = sound.where(F.size("embedding") == size).withColumn("copy", F.sha2(F.array_join("embedding", ","), 256))
    members = tables.stored(sound.select("vec_id", "label", "copy"), "vectors")
    firsts = members.groupBy("label", "copy").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"))
    firsts = tables.stored(firsts, "firsts")
    texts = rows.select("vec_id", "embedding").join(firsts, "vec_id")

    sample = texts.orderBy(F.xxhash64("vec_id"), "vec_id").limit(TRAINING_VECTORS).select("embedding").toArrow()
    codewords = int(np.clip(np.sqrt(firsts.count() / VECTORS_PER_CELL), 4, MOST_CODEWORDS))
    index = fit_index(_unit(_matrix(sample["embedding"], size)), codewords, similarity, recall)

    def nearest(column: pa.Array) -> pa.Array:
        return pa.array(list(index.cells(_unit(_matrix(column, size))).astype(np.int32)), pa.list_(pa.int32()))

    placed = texts.withColumn("cells", F.arrow_udf(nearest, "array<int>")("embedding"))
    placed = tables.stored(placed.withColumn("home", F.col("cells")[0]), "cells")
    columns = ["vec_id", "label", "home", "cells", "copies", "embedding"]
    visits = placed.select(*columns, F.explode("cells").alias("cell"), F.lit(True).alias("visits"))
    visits = visits.withColumn("cells", F.lit(None).cast("array<int>"))
    stored = placed.select(*columns, F.col("home").alias("cell"), F.lit(False).alias("visits"))

    def blocks(side: DataFrame, name: str) -> DataFrame:
        return side.groupBy("label", "cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias(name))

    grid = blocks(stored, "rows").join(blocks(visits, "columns"), ["label", "cell"])

    def dealt(side: DataFrame, own: str, own_blocks: str, other: str, other_blocks: str) -> DataFrame:
        one = F.pmod(F.xxhash64("vec_id"), F.col(own_blocks)).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.col(other_blocks) - 1))
        return side.join(grid, ["label", "cell"]).withColumn(own, one).withColumn(other, every).drop("rows", "columns")

    key = ["label", "cell", "row", "column"]
    stored, visits = dealt(stored, "row", "rows", "column", "columns"), dealt(visits, "column", "columns", "row", "rows")
    links = tables.stored(
        stored.unionByName(visits)
        .groupBy(key)
        .applyInArrow(lambda table: _compare(table, size, similarity), "vec_id long, links long, root long"),
        "vector-links",
    )
    counts = links.groupBy("vec_id").agg(F.sum("links").alias("links"))
    linked = components(links.select("vec_id", "root")).toDF("vec_id", "component_id")
    found = firsts.join(counts, "vec_id", "left").join(linked, "vec_id", "left")
    found = found.select(
        "label",
        "copy",
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    return _described(rows.select("vec_id").join(members.join(found, ["label", "copy"]).drop("label", "copy"), "vec_id", "left"))


def _described(found: DataFrame) -> DataFrame:
    component = F.coalesce("component_id", "vec_id")
    links = F.coalesce("n_links", F.lit(0)).cast("long")
    return found.select(
        "vec_id", links.alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept")
    )


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all embeddings."""
    return link_embeddings(tables.read(spark, data_dir, "embeddings"))

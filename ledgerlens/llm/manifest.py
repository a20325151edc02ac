"""A Merkle tree over a dataset, with a proof for every document.

A document's leaf is the SHA-256 of its fields. Within a language the leaves
are ordered by id and every eight consecutive nodes are hashed into one of the
next level until one is left; the languages' roots are hashed together in the
same way. The root at the top changes with any change in any document, and a
document is checked against it with only the nodes beside its own path.

The tree is cut into superblocks of ``FANOUT ** BLOCK_LEVELS`` leaves. A
superblock's own levels are worked out in one task, which gets the few nodes
above it by a cogroup, so no task holds more than one superblock and only
hashes, never texts, are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm import tables

FANOUT = 8
BLOCK_LEVELS = 4
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_LANGUAGES = 32
"""Added to the levels of the tree of languages, which come after those of any single language."""


def leaf(fields: Sequence[str] = FIELDS) -> Column:
    """SHA-256 over the fields, each written as its length in bytes, a colon and the value; ``-`` if null."""
    values = [F.col(name).cast("string") for name in fields]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def _digest(nodes: Sequence[str]) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Rows with ``position``, counted from 0 within each ``tree`` in the given order, and the tree's ``height``.

    Rows are sorted over all tasks by ranges, so a tree may span any number of
    them; what is counted over a tree is one row per task.
    """
    keys = ["tree", *order]
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id())
    ordered = tables.stored(ordered, "ordered-nodes").withColumn("part", F.shiftright("at", 33))
    parts = ordered.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("tree")
    before = F.sum("n").over(whole.orderBy("part")) - F.col("n")
    power = F.transform(F.sequence(F.lit(0), F.lit(20)), lambda level: F.pow(F.lit(FANOUT), level).cast("long"))
    parts = parts.select(
        "tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("size")
    ).withColumn("height", F.size(F.filter(power, lambda x: x < F.col("size"))))
    return ordered.join(parts, ["tree", "part"]).withColumn("position", F.col("at") + F.col("shift")).drop("at", "part", "shift", "size")


def reduce_trees(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Work up from ``nodes`` (tree, height, level, position, hash) to one node per tree.

    Returns the runs of nodes hashed together (tree, level, run, hashes) and
    the top of each tree (tree, hash).
    """
    runs, tops = [], []
    while True:
        nodes = tables.stored(nodes, "nodes")
        tops.append(nodes.where("level = height").select("tree", "hash"))
        nodes = nodes.where("level < height")
        if nodes.isEmpty():
            break
        run = F.floor(F.col("position") / FANOUT).alias("run")
        hashes = F.transform(F.array_sort(F.collect_list(F.struct("position", "hash"))), lambda node: node["hash"])
        grouped = tables.stored(nodes.groupBy("tree", "height", "level", run).agg(hashes.alias("hashes")), "runs")
        runs.append(grouped.select("tree", "level", "run", "hashes"))
        above = F.sha2(F.array_join("hashes", ""), 256).alias("hash")
        nodes = grouped.select("tree", "height", (F.col("level") + 1).alias("level"), F.col("run").alias("position"), above)
    empty = nodes.select("tree", "level", F.col("position").alias("run"), F.array("hash").alias("hashes"))
    return _union([empty, *runs]), _union(tops)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def _levels(nodes: list[str], count: int) -> list[list[str]]:
    """The nodes of each level of a superblock, from its leaves up by ``count`` levels."""
    levels = [nodes]
    for _ in range(count):
        levels.append([_digest(levels[-1][i : i + FANOUT]) for i in range(0, len(levels[-1]), FANOUT)])
    return levels


def _top_of_block(key: tuple, leaves: pd.DataFrame) -> pd.DataFrame:
    first = leaves.iloc[0]
    top = _levels(leaves.sort_values("position")["leaf"].tolist(), first["level"])[-1][0]
    return pd.DataFrame({"tree": [key[0]], "position": [key[1]], "height": [first["height"]], "level": [first["level"]], "hash": [top]})


def _fold(node: str, path: list[tuple[int, list[str]]]) -> str:
    for slot, run in path:
        node = _digest([*run[:slot], node, *run[slot + 1 :]])
    return node


def _prove(leaves: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """Proofs of one superblock's leaves, and the roots that the received leaves lead to."""
    leaves = leaves.sort_values("position")
    levels = _levels(leaves["leaf"].tolist(), leaves["level"].iloc[0])
    outer = outer.sort_values("level")
    above = [(int(slot), list(run)) for slot, run in zip(outer["slot"], outer["hashes"])]
    own_tree = int((outer["level"] < _LANGUAGES).sum())
    beside = "".join(x for slot, run in above for i, x in enumerate(run) if i != slot)
    subroot = _fold(levels[-1][0], above[:own_tree])
    root = _fold(subroot, above[own_tree:])
    proofs, folded = [], []
    for i, received in enumerate(leaves["received"]):
        path, siblings = [], []
        for nodes in levels[:-1]:
            run = nodes[i - i % FANOUT : i - i % FANOUT + FANOUT]
            path.append((i % FANOUT, run))
            siblings += [x for k, x in enumerate(run) if k != i % FANOUT]
            i //= FANOUT
        proofs.append(_digest([*siblings, beside]))
        folded.append(_fold(received, path + above) if isinstance(received, str) else None)
    out = leaves[["doc_id", "leaf"]].assign(subroot=subroot, root=root, proof_sha256=proofs, folded_root=folded)
    return out.assign(verified=[x == root for x in folded])


def verify(docs: DataFrame, received: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Build the manifest of ``docs`` and check the received documents against its root.

    Per document of ``docs``: its leaf, its language's root, the root of all,
    a hash of its proof (the nodes beside its path, from the bottom up), the
    root that the received document of the same id leads to, and whether that
    is the root. A document that was not received has no folded root and is not
    verified; received ids that ``docs`` lacks are ignored. Any field may be
    null, a null language comes first. Rows sharing an id are ordered by their
    leaves and checked against the received rows of that id in the same order.
    Columns besides ``FIELDS`` are ignored, and an empty table gives none.
    """
    same_id = Window.partitionBy("doc_id").orderBy("leaf")

    def leaves(rows: DataFrame) -> DataFrame:
        tree = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit("")).alias("tree")
        return rows.select("doc_id", tree, leaf().alias("leaf")).withColumn("nth", F.row_number().over(same_id))

    got = leaves(received).select(F.col("doc_id").alias("got_id"), F.col("nth").alias("got_nth"), F.col("leaf").alias("received"))
    both = leaves(docs).join(got, F.col("doc_id").eqNullSafe(F.col("got_id")) & (F.col("nth") == F.col("got_nth")), "left")
    placed = numbered(both.select("tree", "doc_id", "nth", "leaf", "received"), ["doc_id", "nth"])
    block = F.floor(F.col("position") / FANOUT**block_levels).alias("block")
    level = F.least(F.col("height"), F.lit(block_levels)).alias("level")
    placed = tables.stored(placed.select("*", block, level), "leaves")

    tops = placed.select("tree", "block", "position", "height", "level", "leaf").groupBy("tree", "block")
    tops = tables.stored(tops.applyInPandas(_top_of_block, "tree string, position long, height int, level int, hash string"), "tops")
    runs, subroots = reduce_trees(tops)
    languages = numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("language"), "hash"), ["language"])
    languages = tables.stored(languages.withColumn("level", F.lit(0)), "languages")
    language_runs, _ = reduce_trees(languages.drop("language"))

    def above(nodes: DataFrame, runs: DataFrame, step: int) -> DataFrame:
        """For each node the run that holds its ancestor on every level, and the ancestor's place in it."""
        rising = nodes.where("level < height").withColumn("up", F.explode(F.sequence("level", F.col("height") - 1)))
        scale = F.pow(F.lit(FANOUT), F.col("up") - F.col("level")).cast("long")
        ancestor = F.floor(F.col("position") / scale)
        rising = rising.withColumns({"slot": ancestor % FANOUT, "run": F.floor(ancestor / FANOUT)}).drop("level").withColumnRenamed("up", "level")
        return rising.join(runs, ["tree", "level", "run"]).withColumn("level", F.col("level") + step)

    needed = ["tree", "block", "level", "slot", "hashes"]
    inside = above(tops, runs, 0).withColumnRenamed("position", "block").select(needed)
    beyond = above(languages, language_runs, _LANGUAGES).drop("tree").withColumnRenamed("language", "tree")
    outer = inside.unionByName(tops.select("tree", F.col("position").alias("block")).join(beyond, "tree").select(needed))
    return (
        placed.groupBy("tree", "block")
        .cogroup(outer.groupBy("tree", "block"))
        .applyInPandas(
            _prove,
            "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean",
        )
    )

"""The dataset manifest against a tree built in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import manifest

from . import corpus


def digest(parts) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row) -> str:
    i, text, lang, source, n_chars = row[:5]
    return digest("-" if x is None else f"{len(str(x).encode())}:{x}" for x in (i, source, lang, n_chars, text))


def climb(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The top of a tree and, per leaf, the nodes beside its path."""
    beside, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            run = range(i - i % 8, min(i - i % 8 + 8, len(nodes)))
            beside[leaf] += [nodes[k] for k in run if k != i]
        nodes = [digest(nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
        at = [i // 8 for i in at]
    return nodes[0], beside


def expected(rows) -> dict[int, tuple]:
    trees = {}
    for row in sorted(rows, key=lambda row: (row[2] is not None, (row[2] or "").encode(), row[0])):
        trees.setdefault(row[2], []).append(row)
    tops = {lang: climb([leaf_of(row) for row in rows]) for lang, rows in trees.items()}
    root, beside = climb([top for top, _ in tops.values()])
    return {
        row[0]: (leaf_of(row), tops[lang][0], root, digest([*own, *above]))
        for (lang, rows), above in zip(trees.items(), beside)
        for row, own in zip(rows, tops[lang][1])
    }


def documents(count: int, languages: int) -> list[tuple]:
    """Nulls in every column but the id, an empty text and one language holding half the rows."""
    names = [None, "", "é", *[f"l{i}" for i in range(languages)]]
    texts = [None, "", "Ab", "x" * 50_000, "ß\n"]
    return [
        (i * 3, texts[i % 5], "en" if i % 2 else names[i // 2 % len(names)], [None, "a"][i % 2], None if i % 11 == 0 else i, "clash")
        for i in range(count)
    ]


@pytest.mark.parametrize(("count", "languages", "levels"), [(1, 1, 4), (700, 12, 1), (150, 70, 4)])
def test_manifest_and_proofs(spark, count, languages, levels):
    rows = documents(count, languages)
    docs = corpus.frame(spark, rows)
    changed = docs.where("doc_id % 7 != 3").withColumn("text", F.when(F.col("doc_id") % 5 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text")))
    got = {row.doc_id: row for row in manifest.verify(docs, changed, levels).collect()}
    assert {i: tuple(row)[1:5] for i, row in got.items()} == expected(rows)
    for i, text, *_ in rows:
        missing = i % 7 == 3
        assert got[i].verified == (not missing and (i % 5 != 0 or text is None))
        assert (got[i].folded_root is None) == missing


def test_repeated_rows_and_empty_table(spark):
    rows = documents(20, 1)
    docs = corpus.frame(spark, [*rows, rows[3], rows[3]])
    got = manifest.verify(docs, docs).collect()
    assert len(got) == 22 and all(row.verified for row in got)
    assert manifest.verify(corpus.frame(spark, []), corpus.frame(spark, [])).count() == 0

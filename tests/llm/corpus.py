"""Small corpora made up for the tests, with nulls, empty texts, ties, copies and a clashing extra column."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, size string"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def rows(seed: int = 1, count: int = 60) -> list[tuple]:
    pick = random.Random(seed)
    vocabulary = [f"w{i}é" if i % 7 == 0 else f"w{i}" for i in range(400)]

    def prose(length: int) -> str:
        return " ".join(pick.choice(vocabulary) for _ in range(length))

    shared = prose(60)
    texts: list[str | None] = [None, "", " \n\t ", "one", "one two three", "one two three", "  nbsp word", "a " * 300]
    base = prose(120)
    texts += [base, base, base.replace(" w1", " x1"), base + " tail", prose(40) + " " + shared, shared + "\n" + prose(30)]
    texts += [prose(pick.randint(1, 250)) for _ in range(count)] + [prose(6000)]
    sources = ["b", "a", None, "ä", "a"]
    return [(i, t, "en", sources[i % 5], len(t or ""), "clash") for i, t in enumerate(texts)]


def frame(spark, data: list[tuple] | None = None):
    return spark.createDataFrame(rows() if data is None else data, SCHEMA)

"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import collections
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from ledgerlens.llm import spelling

from . import corpus

ALPHABET = "abeé"


def made_up_words(seed: int, count: int) -> list[str]:
    """Words of few letters, many of them one edit apart, and some long repetitive ones."""
    pick = random.Random(seed)
    words = ["a" * 9, "a" * 10, "a" * 11, "ab" * 5, "ab" * 5 + "a", "b" + "ab" * 5]
    while len(words) < count:
        word = pick.choice(words) if pick.random() < 0.6 else "".join(pick.choices(ALPHABET, k=pick.randint(7, 14)))
        i = pick.randrange(len(word))
        word = pick.choice([word[:i] + word[i + 1 :], word[:i] + pick.choice(ALPHABET) + word[i:], word[:i] + pick.choice(ALPHABET) + word[i + 1 :]])
        if len(word) >= 7:
            words.append(word)
    return sorted(set(words))


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("limit", [0, 3, 20, 10**6])
def test_near_words_share_a_list(limit):
    """However many grams count as frequent."""
    words = made_up_words(limit, 700)
    grams = collections.Counter(w[i : i + k].encode("latin-1") for w in words for k in range(2, 6) for i in range(len(w) - k + 1))
    frequent = sorted((int.from_bytes(g, "big"), n) for g, n in grams.items() if n > limit)
    codes, counts = (np.array([x[k] for x in frequent], np.int64) for k in (0, 1))
    number, key = spelling.lists_to_enter(pa.array(words), codes, counts)
    left, right = spelling.near_in_lists(key, pa.array([words[i] for i in number]))
    got = {frozenset((words[number[a]], words[number[b]])) for a, b in zip(left, right)}
    near = {frozenset((a, b)) for i, a in enumerate(words) for b in words[:i] if one_edit_apart(a, b)}
    assert len(near) > 300 and near <= got
    assert all(len(pair) == 2 for pair in got)


def test_groups(spark, monkeypatch):
    monkeypatch.setattr(spelling, "SHORT_LIST", 10)
    pick = random.Random(1)
    words = made_up_words(5, 400)
    texts = [" ".join(w for w in pick.sample(words, 150) for _ in range(pick.choice([1, 1, 1, 2, 40]))) for _ in range(30)]
    texts += [None, "", "Colours COLOURS cölours; colour's", "x" * 50_000, "x" * 50_001 + " " + "x" * 50_000, "X" * 50_001]
    counts = collections.Counter()
    for text in texts:
        runs = re.findall("[A-Za-zÀ-ÿ]+", text or "")
        counts.update("".join(c.lower() if c.isascii() else c for c in run) for run in runs if len(run) >= 7)
    counts = {word: n for word, n in counts.items() if n > 1}
    forms, expected = {}, {}
    for word, n in counts.items():
        near = [x for x in counts if abs(len(x) - len(word)) <= 1 and one_edit_apart(x, word)]
        best = min(near, key=lambda x: (-counts[x], x), default=None)
        forms[word] = best if best and counts[best] >= 10 * n else None
        expected[word] = [forms[word], n, len(near), counts.get(forms[word])]
    docs = corpus.frame(spark, [(i, text, "en", "a", 0, "") for i, text in enumerate(texts)])
    got = {row.word: row for row in spelling.group_variants(docs).collect()}
    assert {word: [row.form, row.n, row.n_near, row.form_n] for word, row in got.items()} == expected
    for word, row in got.items():
        while forms[word]:
            word = forms[word]
        assert row.root == word


def test_chain_of_forms_and_empty_table(spark):
    words = ["aaaaaaaa", "aaaaaaab", "aaaaaabb", "aaaaabbb"]
    text = " ".join(word for k, word in enumerate(words) for _ in range(2 * 10**k))
    got = spelling.group_variants(corpus.frame(spark, [(1, text, "en", "a", 0, "")])).collect()
    assert {row.word: (row.form, row.root) for row in got} == {w: (f, words[-1]) for w, f in zip(words, [*words[1:], None])}
    assert spelling.group_variants(corpus.frame(spark, [])).count() == 0

"""The hidden Markov language model against plain recursions over single texts."""

from __future__ import annotations

import collections
import itertools
import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import hidden_markov

from . import corpus


def small_model(classes: int = 6, states: int = 3) -> hidden_markov.Model:
    pick = np.random.default_rng(4)
    none = np.zeros(0)
    return hidden_markov.Model(
        none, none, none, none, np.full(classes, 1 / classes), *(pick.dirichlet(np.ones(states), n)[k] for n, k in ((1, 0), (states, slice(None)))),
        pick.dirichlet(np.ones(classes), states).T,
    )


def test_likelihood_is_that_of_all_paths(monkeypatch):
    monkeypatch.setattr(hidden_markov, "SEGMENT", 3)
    model, texts = small_model(), [[0], [5, 1, 2], [3, 3, 0, 1, 4, 2, 2], [1, 2, 3, 4]]

    def probability(text):
        total = 0.0
        for path in itertools.product(range(3), repeat=len(text)):
            steps = math.prod(model.transition[a, b] for a, b in zip(path, path[1:]))
            total += model.start[path[0]] * steps * math.prod(model.emission[c, k] for c, k in zip(text, path))
        return math.log10(total)

    at = np.cumsum([0, *map(len, texts)])
    got = hidden_markov.log_likelihoods(np.concatenate(texts).astype(np.uint16), at, model)
    assert got == pytest.approx([probability(text) for text in texts])
    assert len(hidden_markov.log_likelihoods(np.zeros(0, np.uint16), np.zeros(1, np.int64), model)) == 0


def test_expected_counts_are_those_of_all_paths():
    model, texts = small_model(), [[5, 1, 2], [3], [3, 0, 1, 4, 2]]
    start, steps, drawn = np.zeros(3), np.zeros((3, 3)), np.zeros((6, 3))
    for text in texts:
        odds = {}
        for path in itertools.product(range(3), repeat=len(text)):
            moves = math.prod(model.transition[a, b] for a, b in zip(path, path[1:]))
            odds[path] = model.start[path[0]] * moves * math.prod(model.emission[c, k] for c, k in zip(text, path))
        for path, weight in odds.items():
            share = weight / sum(odds.values())
            start[path[0]] += share
            for a, b in zip(path, path[1:]):
                steps[a, b] += share
            for c, k in zip(text, path):
                drawn[c, k] += share
    got = hidden_markov.expected_counts(np.concatenate(texts).astype(np.uint16), np.cumsum([0, *map(len, texts)]), model)
    for found, expected in zip(got, (start, steps, drawn)):
        assert found == pytest.approx(expected, abs=1e-5)


def test_long_texts_are_read_in_pieces(monkeypatch):
    column = pa.array(["a bc  DEF " * 30, None, "x" * 90 + " é", ""])
    whole = hidden_markov.tokens(column)
    monkeypatch.setattr(hidden_markov, "_PIECE_BYTES", 16)
    assert all(np.array_equal(a, b) for a, b in zip(whole, hidden_markov.tokens(column)))
    assert np.diff(whole[2]).tolist() == [91, 1, 3, 1]


def plain_scores(rows, held_out):
    texts = {i: ["".join(c.lower() if c.isascii() else c for c in w) for w in corpus.words(text)] + [None] for i, text, *_ in rows}
    counts = collections.Counter(token for i, text in texts.items() if i not in held_out for token in text)
    total = sum(counts.values())
    return {
        i: (len(text), sum(t in counts for t in text), total, sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in text))
        for i, text in texts.items()
    }


def test_counts_and_scores(spark, monkeypatch):
    """With few counts sent along, most words get theirs by the join."""
    monkeypatch.setattr(hidden_markov, "SENT_COUNTS", 40)
    monkeypatch.setattr(hidden_markov, "OWN_WORDS", 20)
    rows = corpus.rows()
    held_out = {i for i, *_ in rows if i % 7 == 2}
    got = hidden_markov.score_documents(corpus.frame(spark, rows), F.col("doc_id") % 7 == 2).collect()
    expected = plain_scores(rows, held_out)
    assert {row.doc_id: row.held_out for row in got} == {i: i in held_out for i, *_ in rows}
    for row in got:
        assert (row.n_tokens, row.n_known, row.train_tokens, pytest.approx(row.base_score)) == expected[row.doc_id]
        assert -math.inf < row.score < 0


def test_probabilities_add_up_to_one(spark):
    docs = [(i, text, "en", "a", 0, "") for i, text in enumerate(["a b", "b b a", "c"] * 5)]
    model = hidden_markov.first_model(hidden_markov.word_counts(corpus.frame(spark, docs).select("text")))
    assert model.emission.sum(0) == pytest.approx(np.ones(hidden_markov.STATES))
    assert model.transition.sum(1) == pytest.approx(np.ones(hidden_markov.STATES))
    assert len(model.own) == 4 and hidden_markov.END in model.own


def test_states_help_on_held_out_texts(spark):
    """Two made-up languages that a state can tell apart."""
    pick = random.Random(2)
    words = [[f"{side}{i}" for i in range(300)] for side in "ab"]
    docs = [(i, " ".join(pick.choices(words[i % 2], k=120)), "en", "a", 0, "") for i in range(400)]
    got = hidden_markov.score_documents(corpus.frame(spark, docs), F.col("doc_id") % 7 == 2).where("held_out")
    gain = got.agg(F.sum(F.col("score") - F.col("base_score")) / F.sum("n_tokens")).first()[0]
    assert gain > 0.2


def test_no_training_texts(spark):
    held_out = hidden_markov.score_documents(corpus.frame(spark, [(1, "a b", "en", "a", 3, "")] * 2), F.lit(True)).collect()
    assert [(row.n_tokens, row.n_known, row.train_tokens, row.base_score) for row in held_out] == [(3, 0, 0, 0.0)] * 2
    assert all(math.isfinite(row.score) for row in held_out)
    assert hidden_markov.score_documents(corpus.frame(spark, []), F.lit(False)).count() == 0

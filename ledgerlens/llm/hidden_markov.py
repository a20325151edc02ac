"""A hidden Markov language model: how probable is a text, given the corpus.

Every token is drawn from one of ``STATES`` latent states, and each state has
its own distribution over words and over the state that follows. The model is
trained with Baum-Welch: each task works out the expected counts of its
documents, Spark adds them up, and the driver turns the sums into the next
model. A text is scored by the scaled forward recursion over all its tokens.

The most frequent words have a probability of their own in each state. All
others share that of the words with the same ending, divided among them by
their counts in the whole corpus. So what a task holds is bounded, while the
counts cover every word.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import tables, wordhash

STATES = 8
ITERATIONS = 6
OWN_WORDS = 8192
"""Words with a probability of their own in every state."""
ENDINGS = 2048
"""Classes of all other words, by their last three bytes."""
SENT_COUNTS = 1 << 18
"""Words whose counts every task holds (4 MB); the counts of the others are joined."""
STRETCH = 256
"""Tokens that are trained on as one sequence."""
TOGETHER = 2048
"""Stretches that are worked on at once."""
SEGMENT = 4096
"""Tokens after which the scoring of a long text goes on in parallel."""
PRIOR = 100.0
"""Tokens that each state is taken to have seen beforehand, spread as in the whole corpus."""

END = 0
"""Stands for the end of a text among the hashes of its words."""
_PIECE_BYTES = 1 << 20
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


@dataclass(frozen=True)
class Model:
    """``own`` and ``sent`` are sorted word hashes, ``log_counts`` goes with ``sent``.

    ``emission`` has a row per class: the endings first, then the words of ``own``.
    ``ending_logs`` is the logarithm of what the counts of an ending's words add up to.
    """

    own: np.ndarray
    sent: np.ndarray
    log_counts: np.ndarray
    ending_logs: np.ndarray
    overall: np.ndarray
    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray


def _pieces(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Texts cut at white space into pieces of about ``_PIECE_BYTES``, and the row of each."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or np.diff(offsets).max() <= _PIECE_BYTES:
        return column, np.arange(len(column))
    pieces, rows = [], []
    for row, text in enumerate(column):
        raw, at = text.as_py().encode(), 0
        while True:
            gap = _SPACE.search(raw, at + _PIECE_BYTES)
            stop = gap.start() if gap else len(raw)
            pieces.append(raw[at:stop].decode())
            rows.append(row)
            at = stop
            if at >= len(raw):
                break
    return pa.array(pieces, pa.large_string()), np.array(rows)


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending of every token of a string column, and where each text's tokens begin.

    Words are compared with A to Z in lower case; every text ends with ``END``.
    """
    pieces, rows = _pieces(column)
    hashes, endings, lengths = [], [], np.zeros(len(column), np.int64)
    for words in wordhash.split(pieces):
        words.data = _FOLD[words.data]
        last = np.zeros(len(words.start), np.int64)
        for k in (1, 2, 3):
            held = words.end - k >= words.start
            last = last * 256 + np.where(held, words.data[np.where(held, words.end - k, 0)], 0) if len(words.data) else last
        hashes.append(words.hashes().view(np.int64))
        endings.append(wordhash.mix(last.astype(np.uint64)) % np.uint64(ENDINGS))
        np.add.at(lengths, rows[words.first : words.first + len(words)], np.diff(words.doc_at))
    ends = np.cumsum(lengths)
    all_hashes = np.insert(np.concatenate([np.zeros(0, np.int64), *hashes]), ends, END)
    all_endings = np.insert(np.concatenate([np.zeros(0, np.uint64), *endings]).astype(np.int64), ends, 0)
    return all_hashes, all_endings, np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, endings, _ = tokens(batch.column(0))
        words, first, n = np.unique(hashes, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(endings[first]), pa.array(n)], ["word", "ending", "n"])


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each token occurs in a table of one text column: ``word`` (a hash), ``ending`` and ``n``."""
    counted = texts.mapInArrow(_counted, "word long, ending long, n long")
    return tables.stored(counted.groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n")), "word-counts")


def first_model(counts: DataFrame, states: int = STATES, seed: int = 1) -> Model:
    """A model whose states differ from the corpus and each other only by chance."""
    top = counts.orderBy(F.col("word") != END, F.desc("n"), "word").limit(SENT_COUNTS).toArrow()
    word, ending, n = (top[name].to_numpy() for name in ("word", "ending", "n"))
    own = np.arange(len(word)) < OWN_WORDS
    by_ending = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).toArrow()
    totals = np.zeros((2, ENDINGS))
    totals[:, by_ending["ending"].to_numpy()] = by_ending["n"].to_numpy(), by_ending["words"].to_numpy()
    totals[0] -= np.bincount(ending[own], n[own], ENDINGS)
    totals[1] -= np.bincount(ending[own], minlength=ENDINGS)
    order, sent = np.argsort(word[own]), np.argsort(word)
    overall = np.concatenate([totals[0] + 1, n[own][order] + 1.0])
    overall /= overall.sum()
    chance = np.random.default_rng(seed)
    emission = overall[:, None] * chance.exponential(size=(len(overall), states))
    return Model(
        own=word[own][order],
        sent=word[sent],
        log_counts=np.log10(n[sent] + 1.0),
        ending_logs=np.log10(totals.sum(0) + 1),
        overall=overall,
        start=np.full(states, 1 / states),
        transition=np.full((states, states), 0.1 / states) + 0.9 * np.eye(states),
        emission=emission / emission.sum(0),
    )


def _found(values: np.ndarray, ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each value is in a sorted array, and where."""
    if not len(ordered):
        return np.zeros(len(values), bool), np.zeros(len(values), np.int64)
    at = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return ordered[at] == values, at


def _encoded(model: Model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, endings, at = tokens(batch.column("text"))
            own, place = _found(hashes, model.own)
            sent, counted = _found(hashes, model.sent)
            logs = np.where(sent, model.log_counts[counted], 0.0) if len(model.sent) else np.zeros(len(hashes))
            classes = np.where(own, ENDINGS + place, endings).astype(np.uint16)

            def per_text(values: np.ndarray) -> np.ndarray:
                return np.diff(np.concatenate([[0], np.cumsum(values)])[at])

            row = np.repeat(np.arange(len(batch)), np.diff(at))[~sent]
            order = np.lexsort((hashes[~sent], row))
            row, rare = row[order], hashes[~sent][order]
            new = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (rare[1:] != rare[:-1])])[: len(row)])
            pairs = pa.StructArray.from_arrays([pa.array(rare[new]), pa.array(np.diff([*new, len(row)]), pa.int64())], ["word", "n"])
            raw, cuts = pa.py_buffer(classes.tobytes()), pa.py_buffer((2 * at).astype(np.int64).tobytes())
            columns = {
                "n_tokens": pa.array(np.diff(at), pa.int64()),
                "n_sent": pa.array(per_text(sent).astype(np.int64)),
                "word_logs": pa.array(per_text(logs)),
                "class_logs": pa.array(per_text(np.where(own, 0.0, logs - model.ending_logs[endings]))),
                "classes": pa.Array.from_buffers(pa.large_binary(), len(batch), [None, cuts, raw]).cast(pa.binary()),
                "rare": pa.ListArray.from_arrays(pa.array(np.searchsorted(row[new], np.arange(len(batch) + 1)), pa.int32()), pairs),
            }
            kept = [batch.column(i) for i in range(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*kept, *columns.values()], [*batch.schema.names[:-1], *columns])

    return encode


def _classes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All classes of a column of encoded texts in a row, and where each text begins."""
    texts = [np.frombuffer(x.as_buffer(), np.uint16) for x in column]
    return np.concatenate([np.zeros(0, np.uint16), *texts]), np.concatenate([[0], np.cumsum([len(x) for x in texts], dtype=np.int64)])


def _cut(at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into parts of ``size`` tokens: each part's text, number in it, first token and length."""
    parts = -(-np.diff(at) // size)
    text = np.repeat(np.arange(len(parts)), parts)
    number = np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts)
    begin = at[text] + number * size
    return text, number, begin, np.minimum(at[text + 1] - begin, size)


def expected_counts(classes: np.ndarray, at: np.ndarray, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected number of starts in each state, of steps between states and of classes drawn in them.

    Texts are cut into stretches; one that does not begin its text starts from
    the states' long-run shares. Many stretches advance together, one column each.
    """
    states = len(model.start)
    emission, transition = model.emission.astype(np.float32), model.transition.astype(np.float32)
    start, steps, drawn = np.zeros(states), np.zeros((states, states)), np.zeros(model.emission.shape)
    _, number, begin, length = _cut(at, STRETCH)
    order = np.argsort(-length, kind="stable")
    between = np.full(states, 1 / states) @ np.linalg.matrix_power(model.transition, 64)
    for i in range(0, len(order), TOGETHER):
        own = order[i : i + TOGETHER]
        active = np.searchsorted(-length[own], -np.arange(length[own[0]] + 1))[:-1]
        leading = number[own] == 0
        now = np.where(leading, model.start[:, None], between[:, None]).astype(np.float32)
        seen, odds, forward = [], [], []
        for t, n in enumerate(active):
            seen.append(classes[begin[own[:n]] + t])
            odds.append(emission.take(seen[t], 0).T.copy())
            now = (transition.T @ now[:, :n] if t else now) * odds[t]
            total = now.sum(0)
            now /= total
            odds[t] /= total
            forward.append(now)
        backward = np.ones((states, active[-1]), np.float32)
        for t in range(len(active) - 1, -1, -1):
            before = forward[t]
            forward[t] = before * backward
            if t:
                after = odds[t] * backward
                steps += forward[t - 1][:, : active[t]] @ after.T
                backward = np.ones((states, active[t - 1]), np.float32)
                backward[:, : active[t]] = transition @ after
        start += forward[0][:, leading].sum(1)
        all_seen, shares = np.concatenate(seen), np.concatenate(forward, 1)
        for k in range(states):
            drawn[:, k] += np.bincount(all_seen, shares[k], len(drawn))
    return start, steps * model.transition, drawn


def _expected(model: Model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = None
        for batch in batches:
            counts = np.concatenate([np.atleast_2d(x) for x in expected_counts(*_classes(batch.column(0)), model)])
            sums = counts if sums is None else sums + counts
        if sums is not None:
            rows = np.flatnonzero(sums.any(1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows), *[pa.array(x) for x in sums[rows].T]], ["row", *[f"s{k}" for k in range(sums.shape[1])]]
            )

    return expect


def train(encoded: DataFrame, model: Model, iterations: int = ITERATIONS) -> Model:
    """Baum-Welch over a table of encoded texts (one column, ``classes``).

    What reaches the driver has a row for each class and state, however large the table.
    """
    states = [f"s{k}" for k in range(len(model.start))]
    for _ in range(iterations):
        parts = encoded.mapInArrow(_expected(model), ", ".join(["row long", *[f"{k} double" for k in states]]))
        sums = parts.groupBy("row").agg(*[F.sum(k).alias(k) for k in states]).toArrow()
        counts = np.zeros((1 + len(states) + len(model.emission), len(states)))
        counts[sums["row"].to_numpy()] = np.stack([sums[k].to_numpy() for k in states], 1)
        start, steps, drawn = np.split(counts, [1, 1 + len(states)])
        start, steps, drawn = start[0] + 1, steps + 1, drawn + PRIOR * model.overall[:, None]
        model = replace(
            model, start=start / start.sum(), transition=steps / steps.sum(1, keepdims=True), emission=drawn / drawn.sum(0)
        )
    return model


def log_likelihoods(classes: np.ndarray, at: np.ndarray, model: Model) -> np.ndarray:
    """Exact log10 probability of the classes of each text.

    The first segment of a text starts from the model's start. Each later one is
    run from every state it may follow, and the segments are joined at the end.
    """
    states = len(model.start)
    text, number, begin, length = _cut(at, SEGMENT)
    runs = np.where(number == 0, 1, states)
    first = np.cumsum(runs) - runs
    segment = np.repeat(np.arange(len(text)), runs)
    order = np.argsort(-length[segment], kind="stable")
    own = segment[order]
    now, scale = np.where(number[own] == 0, model.start[:, None], model.transition[order - first[own]].T), np.zeros(len(own))
    active = np.searchsorted(-length[own], -np.arange(length.max(initial=0) + 1))
    for t, n in enumerate(active[:-1]):
        before = model.transition.T @ now[:, :n] if t else now
        now[:, :n] = before * model.emission.take(classes[begin[own[:n]] + t], 0).T
        if t % 8 == 7 or n != active[t + 1]:
            total = now[:, :n].sum(0)
            now[:, :n] /= total
            scale[:n] += np.log10(total)
    ended, scales = np.empty((len(own), states)), np.empty(len(own))
    ended[order], scales[order] = now.T, scale
    state, logs = ended[first[number == 0]], scales[first[number == 0]]
    for k in range(1, int(number.max(initial=0)) + 1):
        later = np.flatnonzero(number == k)
        rows = first[later][:, None] + np.arange(states)
        most = scales[rows].max(1)
        joined = np.einsum("ij,ijk->ik", state[text[later]] * 10.0 ** (scales[rows] - most[:, None]), ended[rows])
        total = joined.sum(1)
        state[text[later]] = joined / total[:, None]
        logs[text[later]] += most + np.log10(total)
    return logs


def _scored(model: Model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logs = pa.array(log_likelihoods(*_classes(batch.column("classes")), model))
            yield batch.drop_columns(["classes"]).append_column("chain_log", logs)

    return score


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probability of every text under a model trained on those not held out.

    Returned beside ``score`` are the number of tokens, how many of them occur in
    the training texts, the number of training tokens and ``base_score``, the
    same probability if words were drawn independently with add-one counts. A null
    text counts as empty, and an empty one is a single end token. Without any
    training text all scores rest on the prior. Repeated rows and ids are trained
    on and scored one by one; columns besides ``doc_id`` and ``text`` are ignored.
    """
    rows = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    counts = word_counts(rows.where(~F.col("held_out")).select("text"))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    model = first_model(counts)
    numbers = "n_tokens long, n_sent long, word_logs double, class_logs double"
    kept = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean"
    encoded = rows.mapInArrow(_encoded(model), f"{kept}, {numbers}, classes binary, rare array<struct<word: long, n: long>>")
    encoded = tables.stored(encoded.withColumn("row", F.monotonically_increasing_id()), "encoded-texts")
    model = train(encoded.where(~F.col("held_out")).select("classes"), model)

    rare = encoded.select("row", F.inline("rare").alias("word", "times")).join(counts.select("word", "n"), "word")
    rare = rare.groupBy("row").agg(F.sum("times").alias("n_rare"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_logs"))
    scored = encoded.drop("rare").select("doc_id", "held_out", "row", "n_tokens", "n_sent", "word_logs", "class_logs", "classes")
    scored = scored.mapInArrow(_scored(model), f"{kept}, row long, {numbers}, chain_log double").join(rare, "row", "left")
    rare_logs = F.coalesce("rare_logs", F.lit(0.0))
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_sent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("word_logs") + rare_logs - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))).alias("base_score"),
        (F.col("chain_log") + F.col("class_logs") + rare_logs).alias("score"),
    )


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; about a seventh of them, by their ids, is held out of the training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_documents(tables.read(spark, data_dir, "documents"), held_out)

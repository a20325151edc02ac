"""Group words with their spelling variants, by an index of variable-length grams.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. To find near words without comparing all pairs, each is cut into
grams: at every letter starts the shortest gram of ``SHORTEST`` to ``LONGEST``
letters that is not frequent among the words. One edit changes only the grams
around it, and the most that any single edit can change is counted for each
word. If that is ``k``, two near words share one of their ``k + 1`` rarest
grams, so each word enters only the lists of those.

A list is merged by hashing its words with each letter left out. Lists of rare
grams are short; those of grams that stay frequent at full length are divided
by what else near words share, half of the word, so none grows with the corpus.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import tables, wordhash

SHORTEST, LONGEST = 2, 5
MIN_LETTERS = LONGEST + 2
"""Shorter words may share no gram with a near word."""
MIN_COUNT = 2
FORM_RATIO = 10
"""A word is taken for a variant of a near one that occurs at least this many times as often."""
SHORT_LIST = 32
FREQUENT_GRAMS = 100_000
"""At most so many grams of each length count as frequent; every task holds them."""
ROWS_PER_TASK = 300_000

_LETTERS = "A-Za-zÀ-ÿ"
_LONG_RUN = re.compile(f"[{_LETTERS}]{{{MIN_LETTERS},}}")
_GAP = re.compile(f"[^{_LETTERS}]")
_PIECE = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_LETTER_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def _pieces(text: str) -> Iterator[str]:
    """A text in pieces of about a million characters, cut where no word is."""
    at = 0
    while at < len(text):
        gap = _GAP.search(text, at + _PIECE)
        stop = gap.start() if gap else len(text)
        yield text[at:stop]
        at = stop


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = Counter()
        for text in batch.column(0):
            for piece in _pieces(text.as_py() or ""):
                counts.update(_LONG_RUN.findall(piece.encode().lower().decode()))  # bytes: only A to Z change
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])


def word_counts(docs: DataFrame) -> DataFrame:
    """Words of at least ``MIN_LETTERS`` letters that occur at least ``MIN_COUNT`` times, and how often.

    A word is a longest run of Latin letters, with A to Z in lower case.
    """
    counted = docs.select("text").mapInArrow(_counted, "word string, n long")
    return tables.stored(counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT), "words")


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The letters of all words in a row, a byte each, and where each word begins."""
    texts = words.to_pylist()
    return np.frombuffer("".join(texts).encode("latin-1"), np.uint8), np.concatenate([[0], np.cumsum([len(x) for x in texts], dtype=np.int64)])


def _codes(data: np.ndarray, size: int) -> np.ndarray:
    """The gram of ``size`` letters at each place as a number; those past the end are filled up with zeros."""
    padded = np.concatenate([data, np.zeros(size, np.uint8)]).astype(np.int64)
    code = np.zeros(len(data), np.int64)
    for k in range(size):
        code = code * 256 + padded[k : k + len(data)]
    return code


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, at = _letters(batch.column(0))
        room = np.repeat(at[1:], np.diff(at)) - np.arange(len(data))
        for size in range(SHORTEST, LONGEST + 1):
            gram, n = np.unique(_codes(data, size)[room >= size], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(gram), pa.array(n)], ["gram", "n"])


def frequent_grams(words: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The dictionary that decides how long grams get: frequent grams in order, and their counts.

    A gram counts as frequent above ``SHORT_LIST`` occurrences, or above the
    share of all that leaves at most ``FREQUENT_GRAMS`` of each length.
    """
    letters = words.agg(F.coalesce(F.sum(F.length("word")), F.lit(0))).first()[0]
    counted = words.select("word").mapInArrow(_gram_counts, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    found = counted.where(F.col("n") > max(SHORT_LIST, letters // FREQUENT_GRAMS)).orderBy("gram").toArrow()
    return found["gram"].to_numpy(), found["n"].to_numpy()


def _sums(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Prefix sums for hashes of parts of words, and what scales those of each word to its first letter."""
    up = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(data), _BASE)]))
    down = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(data), _INVERSE)]))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTER_VALUES[data] * up[:-1], out=sums[1:])
    return sums, down


def lists_to_enter(words: pa.Array, frequent: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of a word and the key of a list, for every list that the words enter."""
    data, at = _letters(words)
    owner = np.repeat(np.arange(len(words)), np.diff(at))
    place = np.arange(len(data))
    room = at[owner + 1] - place

    def is_frequent(codes: np.ndarray) -> np.ndarray:
        return frequent[np.minimum(np.searchsorted(frequent, codes), len(frequent) - 1)] == codes if len(frequent) else np.zeros(len(codes), bool)

    code, size = _codes(data, SHORTEST), np.full(len(data), SHORTEST)
    common = is_frequent(code)
    for longer in range(SHORTEST + 1, LONGEST + 1):
        grown = common & (size == longer - 1) & (room >= longer)
        code, size = np.where(grown, _codes(data, longer), code), np.where(grown, longer, size)
        common = np.where(grown, is_frequent(code), common)
    starts = room >= SHORTEST
    owner, place, code, size, common = owner[starts], place[starts], code[starts], size[starts], common[starts]

    # An edit changes the grams that cover it. A gram cut short by the end of its word covers the last letter.
    covered = np.zeros(len(data) + 1, np.int64)
    np.add.at(covered, place, 1)
    np.add.at(covered, place + size, -1)
    changed = np.maximum.reduceat(np.cumsum(covered)[:-1], at[:-1]) if len(words) else np.zeros(0, np.int64)

    rank = wordhash.mix(code.astype(np.uint64)) >> np.uint64(1)
    if len(frequent):
        held = counts[np.minimum(np.searchsorted(frequent, code), len(frequent) - 1)].astype(np.uint64)
        rank = np.where(common, held + np.uint64(1 << 63), rank)
    order = np.lexsort((rank, owner))
    last = rank[order][np.searchsorted(owner, np.arange(len(words))) + changed]
    kept = order[rank[order] <= last[owner[order]]]
    kept = kept[np.unique(np.stack([owner[kept], code[kept]]), axis=1, return_index=True)[1]]
    owner, code, common = owner[kept], code[kept], common[kept]

    keys = wordhash.mix(code.astype(np.uint64))
    numbers, out = [owner[~common]], [keys[~common]]
    sums, down = _sums(data, at)
    owner, keys = owner[common], keys[common]
    begin, end = at[owner], at[owner + 1]
    for longer in (0, 1):
        length = end - begin + longer
        half = (length - 1) // 2
        for side, a in enumerate((begin, end - half)):
            part = (sums[a + half] - sums[a]) * down[a]
            numbers.append(owner)
            out.append(wordhash.mix(keys ^ wordhash.mix(part + (2 * length + side).astype(np.uint64))))
    return np.concatenate(numbers), np.concatenate(out).view(np.int64)


def _listed(frequent: np.ndarray, counts: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, key = lists_to_enter(batch.column("word"), frequent, counts)
            entries = batch.take(pa.array(number))
            yield pa.RecordBatch.from_arrays([pa.array(key), entries.column("word"), entries.column("n")], ["key", "word", "n"])

    return enter


def near_in_lists(keys: np.ndarray, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the entries that are near one another in the same list."""
    data, at = _letters(words)
    begin, end = at[:-1], at[1:]
    sums, down = _sums(data, at)
    listed = wordhash.mix(keys.view(np.uint64))
    whole = wordhash.mix(((sums[end] - sums[begin]) * down[begin]) ^ listed)
    owner, place = np.repeat(np.arange(len(words)), np.diff(at)), np.arange(len(data))
    before, after = sums[place] - sums[begin[owner]], (sums[end[owner]] - sums[place + 1]) * _INVERSE
    without = wordhash.mix(((before + after) * down[begin[owner]]) ^ listed[owner])

    order = np.argsort(whole)
    found = np.minimum(np.searchsorted(whole, without, sorter=order), len(whole) - 1)
    shorter = whole[order[found]] == without
    left, right, left_out = [owner[shorter]], [order[found[shorter]]], [place[shorter]]

    gap = wordhash.mix(without + (place - begin[owner]).astype(np.uint64) * _BASE)
    order = np.argsort(gap)
    gap, step = gap[order], 1
    same = np.flatnonzero(gap[1:] == gap[:-1])
    while len(same):
        left.append(owner[order[same]])
        right.append(owner[order[same + step]])
        left_out.append(place[order[same]])
        step += 1
        same = same[same + step < len(gap)]
        same = same[gap[same] == gap[same + step]]
    # Leaving out any letter of a run of equal ones gives the same word, so a pair may be found many times.
    pairs, first = np.unique(np.concatenate(left) * len(words) + np.concatenate(right), return_index=True)
    left, right = pairs // max(1, len(words)), pairs % max(1, len(words))
    texts = words.to_pylist()
    checked = [
        _one_apart(texts[a], texts[b], i)
        for a, b, i in zip(left.tolist(), right.tolist(), (np.concatenate(left_out)[first] - begin[left]).tolist())
    ]
    return left[checked], right[checked]


def _one_apart(a: str, b: str, i: int) -> bool:
    """Whether ``a`` without its letter ``i`` is ``b``, or what is left of ``b`` without that letter."""
    return a[:i] + a[i + 1 :] == (b if len(b) < len(a) else b[:i] + b[i + 1 :])


def _near(entries: pa.Table) -> pa.Table:
    words, n = entries["word"].combine_chunks(), entries["n"].combine_chunks()
    left, right = near_in_lists(entries["key"].to_numpy(), words)
    a, b = pa.array(np.concatenate([left, right])), pa.array(np.concatenate([right, left]))
    return pa.table({"word": words.take(a), "near": words.take(b), "near_n": n.take(b)})


def near_words(words: DataFrame) -> DataFrame:
    """Every pair of near words of a table of distinct ``word`` and ``n``, in both directions, with the other's count."""
    frequent, counts = frequent_grams(words)
    entries = tables.stored(words.select("word", "n").mapInArrow(_listed(frequent, counts), "key long, word string, n long"), "gram-lists")
    tasks = -(-entries.count() // ROWS_PER_TASK) or 1
    found = entries.groupBy(F.pmod("key", F.lit(tasks)).alias("task")).applyInArrow(_near, "word string, near string, near_n long")
    return found.distinct()


def group_variants(docs: DataFrame) -> DataFrame:
    """Per word: how often it occurs, its near words, the form it is a variant of, and that form's last form.

    ``form`` is the most frequent near word (the first in code-point order of
    equally frequent ones) if it occurs at least ``FORM_RATIO`` times as often,
    else null. ``root`` is reached by following forms from the word, and is the
    word itself if it has none. Null and empty texts have no words; repeated
    rows count each time; columns besides ``text`` are ignored.
    """
    words = word_counts(docs)
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form"), F.col("near_n").alias("form_n")))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    is_form = F.col("best.form_n") >= FORM_RATIO * F.col("n")
    variants = words.join(near, "word", "left").select(
        "word",
        F.when(is_form, F.col("best.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.form_n")).alias("form_n"),
    )
    variants = tables.stored(variants, "variants")
    roots = variants.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:  # each round doubles the forms followed; a form's count is ten times the word's, so few rounds do
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = tables.stored(roots.join(further, "root", "left"), "roots")
        roots = joined.select("word", F.coalesce("further", "root").alias("root"))
        if joined.where("further IS NOT NULL").isEmpty():
            break
    return variants.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )

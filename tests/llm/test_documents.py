"""Document operators against plain Python on small rows."""

from __future__ import annotations

import collections
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import mixing, near_duplicates, packing, quality, repeats, sharding
from ledgerlens.llm.fm_index import FmIndex

from . import corpus

OPERATORS = {
    "quality": quality.assess,
    "near duplicates": near_duplicates.link_documents,
    "sharding": sharding.shard_documents,
    "mixing": mixing.mix_documents,
    "packing": packing.pack_documents,
    "repeats": repeats.remove_repeats,
}


@pytest.fixture(scope="module")
def docs(spark):
    return corpus.frame(spark)


@pytest.fixture(scope="module")
def texts():
    return {row[0]: row[1] for row in corpus.rows()}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(spark, name):
    assert OPERATORS[name](corpus.frame(spark, [])).count() == 0


def test_quality_counts(docs, texts):
    def expected(text):
        words = corpus.words(text)
        runs = collections.Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if corpus.words(line)]
        symbols = sum(c in "#*$%&|<>" for word in words for c in word)
        return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)

    got = {row.doc_id: tuple(row[name] for name in quality.COUNTS) for row in quality.assess(docs).collect()}
    assert got == {i: expected(text) for i, text in texts.items()}


@pytest.mark.parametrize("copied", [False, True])
def test_quality_bands_do_not_widen_with_junk(spark, copied):
    """A third of the rows is junk made up for the test, of one source or copies of one text in all sources."""
    pick = random.Random(3)
    measured = []
    for i in range(600):
        junk = i % 3 == 0
        value = pick.gauss(2, 0.5) if junk else pick.gauss(4.5, 0.1)
        text, source = (0, i % 5) if junk and copied else (i, 9 if junk else i % 5)
        measured.append(("en", False, text, source, 1.5 if junk and copied else value, 0.0, value))
    names = "lang string, base_failed boolean, text_key long, source_key long"
    frame = spark.createDataFrame(measured, f"{names}, chars_per_token double, fallback_share double, token_entropy double")
    band = quality.language_bands(frame).first()
    assert 3.5 < band.chars_per_token_low < 4.4


def test_long_white_space_is_read(spark):
    text = "one" + " " * 2_000_000 + "two"
    row = quality.assess(corpus.frame(spark, [(1, text, "en", "a", 0, "")])).first()
    assert (row.n_words, row.word_chars, row.base_failed) == (2, 6, True)


def test_verdicts_do_not_jump_with_the_size_of_a_language(spark):
    """Languages of equal junk, made up for the test, beside a large one."""
    pick = random.Random(4)
    measured = [("en", False, i, i % 5, pick.gauss(4.5, 0.1), 0.0, pick.gauss(9, 0.2)) for i in range(600)]
    measured += [(lang, False, hash((lang, i)), 0, 1.5, 0.0, 2.0) for lang, n in (("x", 29), ("y", 31)) for i in range(n)]
    names = "lang string, base_failed boolean, text_key long, source_key long"
    frame = spark.createDataFrame(measured, f"{names}, chars_per_token double, fallback_share double, token_entropy double")
    low = {row.band_lang: row.chars_per_token_low for row in quality.language_bands(frame).collect()}
    assert low["x"] == pytest.approx(low["y"], abs=0.05) and 1.5 < low["x"] < low["en"]


def test_near_duplicates(docs, texts):
    def grams(text):
        words = corpus.words(text)
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: grams(text) for i, text in texts.items()}
    links = {
        i: [j for j in sets if i != j and sets[i] & sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
        for i in sets
    }
    got = {row.doc_id: row for row in near_duplicates.link_documents(docs).collect()}
    assert {i: row.n_links for i, row in got.items()} == {i: len(found) for i, found in links.items()}
    assert all(got[i].class_id == got[j].class_id for i in links for j in links[i])
    assert near_duplicates.keep_one(docs).count() == len({row.class_id for row in got.values()})


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    base = [f"w{i}" for i in range(200)]
    data = [(i, " ".join([*base, f"end{i}"]), "en", "a", 0, "") for i in range(15)]
    got = near_duplicates.link_documents(corpus.frame(spark, data)).collect()
    assert {(row.class_id, row.n_links) for row in got} == {(0, 14)}


def test_repeats(docs, texts):
    seen, expected = set(), {}
    for i in sorted(texts):
        words = corpus.words(texts[i])
        gone = set()
        for k in range(len(words) - repeats.WINDOW + 1):
            window = tuple(words[k : k + repeats.WINDOW])
            if window in seen:
                gone.update(range(k, k + repeats.WINDOW))
            seen.add(window)
        expected[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    assert {row.doc_id: tuple(row[1:]) for row in repeats.remove_repeats(docs).collect()} == expected


def test_repeats_of_rows_delivered_again(spark, monkeypatch):
    passage = " ".join(f"p{i}" for i in range(40))
    texts = [(1, "first " + passage), (1, "first " + passage), (2, passage + " second"), (2, passage + " second"), (None, passage + " third")]
    rows = [(i, text, "en", "a", 0, "") for i, text in texts]
    expected = [(None, 40, "third"), (1, 0, texts[0][1]), (1, 0, texts[0][1]), (2, 40, "second"), (2, 40, "second")]
    for shard in (repeats.STRETCHES_PER_SHARD, 0):
        monkeypatch.setattr(repeats, "STRETCHES_PER_SHARD", max(1, shard))
        got = repeats.remove_repeats(corpus.frame(spark, rows)).orderBy("doc_id").collect()
        assert [(row.doc_id, row.n_removed, row.kept) for row in got] == expected


def test_different_texts_under_one_id_lose_a_shared_passage_once(spark):
    passage = " ".join(f"p{i}" for i in range(40))
    rows = [(1, f"{passage} end{i}", "en", "a", 0, "") for i in range(3)]
    assert sorted(row.n_removed for row in repeats.remove_repeats(corpus.frame(spark, rows)).collect()) == [0, 40, 40]


def test_index_finds_every_repeated_pattern():
    pick = np.random.default_rng(4)
    symbols = pick.integers(1, 4, 3000)
    symbols[99::100] = 0
    patterns = np.array([symbols[i : i + 6] for i in range(len(symbols) - 6) if symbols[i : i + 6].all()])
    index = FmIndex(symbols, 4, 6)
    rows, low, high = index.search(patterns)
    places = {tuple(p): set() for p in patterns}
    for i in range(len(symbols) - 5):
        places.get(tuple(symbols[i : i + 6]), set()).add(i)
    assert {i for i, p in enumerate(patterns) if len(places[tuple(p)]) > 1} == set(rows)
    assert all(set(index.order[a:b]) == places[tuple(patterns[i])] for i, a, b in zip(rows, low, high, strict=True))


def test_passage_with_many_surroundings_does_not_fill_a_shard(spark, monkeypatch):
    pick = random.Random(5)
    passage = [f"p{i}" for i in range(30)]
    lists = [[f"w{pick.randrange(9**9)}" for _ in range(25)] for _ in range(120)]
    texts = {i: " ".join(lists[2 * i] + passage + lists[2 * i + 1]) for i in range(60)}
    docs = corpus.frame(spark, [(i, text, "en", "a", 0, "") for i, text in texts.items()])
    search = repeats._search_shard

    def bounded(table):
        assert table.num_rows <= 40
        return search(table)

    monkeypatch.setattr(repeats, "_search_shard", bounded)
    monkeypatch.setattr(repeats, "STRETCHES_PER_SHARD", 20)
    got = {row.doc_id: (row.n_removed, row.kept) for row in repeats.remove_repeats(docs).collect()}
    kept = {i: " ".join(lists[2 * i] + lists[2 * i + 1]) for i in texts}
    assert got == {i: (30, kept[i]) if i else (0, texts[i]) for i in texts}


def test_shards(docs, texts):
    got = sharding.shard_documents(docs, 4).collect()
    sizes, slots, shard_of = collections.Counter(), collections.defaultdict(list), collections.defaultdict(set)
    for row in got:
        assert row.size == len((texts[row.doc_id] or "").encode()) + 1
        sizes[row.shard] += row.size
        slots[row.shard].append(row.slot)
        shard_of[texts[row.doc_id] or ""].add(row.shard)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert all(len(x) == 1 for x in shard_of.values())


def test_smallest_capacity(spark):
    sizes = [(0, 7), (1, 2), (2, 5), (3, 10), (4, 8)]
    got = sharding.cut(spark.createDataFrame(sizes, "grp int, size long"), 2).collect()
    assert {row.grp: row.shard for row in got} == {0: 0, 1: 0, 2: 0, 3: 1, 4: 1}


def test_largest_shard_is_as_small_as_any_cut_allows(spark):
    pick = random.Random(8)
    for most in (9, 400):
        sizes = [pick.randint(1, most) for _ in range(12)]
        cuts = ([0, *inner, 12] for inner in itertools.combinations(range(1, 12), 3))
        least = min(max(sum(sizes[a:b]) for a, b in itertools.pairwise(cut)) for cut in cuts)
        placed = sharding.cut(spark.createDataFrame(list(enumerate(sizes)), "grp int, size long"), 4).orderBy("grp").collect()
        shards = [row.shard for row in placed]
        assert len(shards) == 12 and shards == sorted(shards) and set(shards) <= set(range(4))
        assert max(sum(size for size, shard in zip(sizes, shards, strict=True) if shard == k) for k in range(4)) == least


def test_oversized_group_leaves_no_shard_empty(spark):
    sizes = [(i, 3000 if i == 300 else 10) for i in range(601)]
    sizes_of = collections.Counter()
    for row in sharding.cut(spark.createDataFrame(sizes, "grp int, size long"), 8).collect():
        sizes_of[row.shard] += dict(sizes)[row.grp]
    assert sorted(sizes_of) == list(range(8))
    assert sorted(sizes_of.values()) == [750] * 4 + [1000] * 3 + [3000]


def test_document_delivered_repeatedly_is_kept_once(spark):
    data = corpus.rows()
    again = corpus.frame(spark, data + [data[20]] * 9)
    got = collections.Counter(row.doc_id for row in near_duplicates.keep_one(again).collect())
    assert got == collections.Counter(row.doc_id for row in near_duplicates.keep_one(corpus.frame(spark, data)).collect())


def test_links_count_documents_not_deliveries(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(1, text), (1, text), (1, text), (2, text + " end"), (None, text), (None, text)]
    docs = corpus.frame(spark, [(i, t, "en", "a", 0, "") for i, t in rows])
    got = collections.Counter(tuple(row) for row in near_duplicates.link_documents(docs).collect())
    assert got == {(1, 1, 1): 1, (2, 1, 1): 1, (None, None, 0): 2}
    assert collections.Counter(row.doc_id for row in near_duplicates.keep_one(docs).collect()) == {1: 1, None: 2}


def test_rows_with_one_id_are_not_multiplied(spark):
    data = [(7, "a b c d", "en", "a", 7, "clash")] * 10
    got = mixing.repeat_documents(corpus.frame(spark, data))
    assert got.columns == corpus.frame(spark, data).columns
    assert got.count() == 15  # the mix asks for one and a half times the words


def test_mix_meets_targets(docs, texts):
    got = mixing.mix_documents(docs).collect()
    taken, source = collections.Counter(), {}
    for row in got:
        assert row["size"] == len(corpus.words(texts[row.doc_id])) and 0 <= row.taken <= 2 * row["size"]
        taken[row.source] += row.taken
        source[row.source] = row
    assert all(abs(taken[name] - row.target) <= 1 for name, row in source.items())
    assert all(row.target <= 2 * row.source_size for row in source.values())
    assert sum(row.target for row in source.values()) == pytest.approx(1.5 * sum(r.source_size for r in source.values()))


def test_sequences_hold_every_word_once(docs, texts):
    got = packing.pack_documents(docs, capacity=500).collect()
    sequences, words = collections.defaultdict(list), collections.Counter()
    for row in got:
        words[row.doc_id] += row.n_words
        if row.sequence_id is not None:
            sequences[row.sequence_id].append(row)
    assert words == {i: len(corpus.words(text)) for i, text in texts.items()}
    for held in sequences.values():
        held.sort(key=lambda row: row.offset)
        assert all(a.offset + a.n_words == b.offset for a, b in zip(held, held[1:]))
        assert held[-1].offset + held[-1].n_words <= 500
        assert len({(texts[row.doc_id], row.piece) for row in held}) == len(held)
        assert max(collections.Counter(row.source for row in held).values()) <= packing.SOURCE_SLOTS


def test_targets_are_those_of_sharing_the_excess_again_and_again(spark):
    pick = random.Random(8)
    for _ in range(4):
        sizes = {name: pick.choice([0, 3, 50, 700, 9000]) + pick.randint(0, 9) for name in "abcdefg"[: pick.randint(1, 7)]}
        weights = {name: mixing.WEIGHTS[i % 3] for i, name in enumerate(sizes)}
        left, open_sources, targets = 1.5 * sum(sizes.values()), set(sizes), {}
        while open_sources:
            share = left / sum(weights[name] for name in open_sources)
            full = {name for name in open_sources if share * weights[name] > 2 * sizes[name]}
            targets |= {name: 2.0 * sizes[name] if full else share * weights[name] for name in full or open_sources}
            left -= sum(targets[name] for name in full)
            open_sources = open_sources - full if full else set()
        rows = [(name, size, weights[name]) for name, size in sizes.items()]
        got = mixing.water_fill(spark.createDataFrame(rows, "source string, source_size long, weight double")).collect()
        assert {row.source: row.target for row in got} == pytest.approx(targets)


def test_documents_are_taken_in_one_seeded_order(docs):
    got = mixing.mix_documents(docs).withColumn("order", F.xxhash64(F.lit(mixing.SEED), "doc_id")).collect()
    got.sort(key=lambda row: (row.order % 2**64, row.doc_id))
    for source in {row.source for row in got}:
        rows = [row for row in got if row.source == source]
        epochs = int(rows[0].target // rows[0].source_size)
        missing = round(rows[0].target) - epochs * rows[0].source_size
        for row in rows:
            part = min(row["size"], missing)
            assert row.taken == epochs * row["size"] + part
            missing -= part


def _tightest_of_all(pieces: list[tuple], capacity: int, slots: int) -> list[tuple[int, int]]:
    """Best fit that looks at every sequence for every piece."""
    sequences: list[list[tuple]] = []
    placed = []
    for piece in pieces:
        fits = []
        for i, held in enumerate(sequences):
            room = capacity - sum(size for size, _, _ in held)
            sources = [source for _, source, _ in held]
            if room >= piece[0] and sources.count(piece[1]) < slots and piece[2] not in [cluster for _, _, cluster in held]:
                fits.append((room, i))
        room, chosen = min(fits, default=(capacity, len(sequences)))
        if chosen == len(sequences):
            sequences.append([])
        sequences[chosen].append(piece)
        placed.append((chosen, capacity - room))
    return placed


@pytest.mark.parametrize("seed", range(6))
def test_each_piece_goes_to_the_tightest_sequence_of_all(seed):
    pick = random.Random(seed)
    size_of = [pick.randint(1, 100) for _ in range(120)]
    clusters = [pick.randrange(120) if pick.random() < 0.7 else 0 for _ in range(400)]
    pieces = [(size_of[cluster], pick.choice("aaaab") if seed % 2 else pick.choice("abcdefgh"), cluster) for cluster in clusters]
    pieces.sort(key=lambda piece: (-piece[0], piece[2]))
    assert packing.best_fit(pieces, 100, 3) == _tightest_of_all(pieces, 100, 3)

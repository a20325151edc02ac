"""Tell ordinary prose from junk by how a public tokenizer splits it."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm import tables, vocabularies, wordhash

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
FENCE = 2.0
"""How many interquartile ranges a measure may lie outside the quartiles of its language."""
SHARED_DOCUMENTS = 5
"""The mean band of all languages counts as much in each language's as this many of its documents."""
MIN_SOURCE_DOCUMENTS = 10
"""Sources with fewer documents than this in a language are joined with others before their quartiles are taken."""

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MEASURES = ("chars_per_token", "fallback_share", "token_entropy")
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_LONG_SPACE = re.compile(r"(\s{10000})")
_LEADS = (np.arange(256) & 0xC0) != 0x80


def _repeated(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per key: whether the same owner has it twice or more, and whether it had it before."""
    order = np.lexsort((keys, owner))
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = (keys[order][1:] == keys[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    twice, before = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    twice[order] = same[1:] | same[:-1]
    before[order] = same[:-1]
    return twice, before


def word_counts(words: wordhash.Words) -> dict[str, np.ndarray]:
    """The counts of ``COUNTS`` for each document of a chunk."""
    docs = len(words)
    owner = np.repeat(np.arange(docs), np.diff(words.doc_at))
    lead = np.concatenate([[0], np.cumsum(_LEADS[words.data])])
    symbol = np.concatenate([[0], np.cumsum(_SYMBOLS[words.data])])

    def per_doc(values: np.ndarray) -> np.ndarray:
        return np.bincount(owner, values, docs).astype(np.int64)

    windows, at = wordhash.windows(words.hashes(), words.doc_at, 3)
    window_owner = np.repeat(np.arange(docs), np.diff(at))
    first_word = np.arange(len(windows)) + np.repeat(words.doc_at[:-1] - at[:-1], np.diff(at))
    twice, _ = _repeated(windows, window_owner)
    covered = np.zeros(len(words.start), bool)
    for k in range(3):
        covered[first_word[twice] + k] = True
    line_hashes, line_owner = words.lines()
    _, before = _repeated(line_hashes, line_owner)
    return {
        "n_words": np.diff(words.doc_at),
        "word_chars": per_doc(lead[words.end] - lead[words.start]),
        "n_symbols": per_doc(symbol[words.end] - symbol[words.start]),
        "n_dup_lines": np.bincount(line_owner[before], minlength=docs),
        "n_repeat_words": per_doc(covered),
    }


@lru_cache(maxsize=4)
def _not_characters(rank_file: str) -> np.ndarray:
    """For each token, whether its bytes are only a piece of a character."""

    def piece(token: bytes) -> bool:
        try:
            token.decode("utf-8")
        except UnicodeDecodeError:
            return True
        return False

    return np.array([piece(token) for token in vocabularies.load(rank_file)[1]])


def _tokens(text: str, rank_file: str) -> np.ndarray:
    """Ids of a text's tokens. The tokenizer fails on very long white space, so that is read in pieces."""
    encode = vocabularies.load(rank_file)[0].encode_ordinary
    return np.array([token for piece in _LONG_SPACE.split(text) for token in encode(piece)], dtype=np.int64)


def token_measures(text: str, rank_file: str) -> tuple[float, float, float]:
    """Characters per token, share of tokens that are pieces of characters, entropy of the tokens in bits."""
    tokens = _tokens(text, rank_file)
    if not len(tokens):
        return 0.0, 0.0, 0.0
    share = np.unique(tokens, return_counts=True)[1] / len(tokens)
    return len(text) / len(tokens), float(_not_characters(rank_file)[tokens].mean()), float(-(share * np.log2(share)).sum())


def measure(text: Column, rank_file: str) -> Column:
    """A struct of ``COUNTS`` and ``MEASURES`` for a text column; a null text counts as empty."""
    fields = [(name, pa.int64()) for name in COUNTS] + [(name, pa.float64()) for name in MEASURES]
    kind = ", ".join([f"{name}: long" for name in COUNTS] + [f"{name}: double" for name in MEASURES])

    @F.arrow_udf(f"struct<{kind}>")
    def measured(column: pa.Array) -> pa.Array:
        counts = [word_counts(words) for words in wordhash.split(column)]
        out = [np.concatenate([c[name] for c in counts] or [np.zeros(0, np.int64)]) for name in COUNTS]
        tokens = np.array([token_measures(x.as_py() or "", rank_file) for x in column]).reshape(-1, len(MEASURES))
        arrays = [pa.array(x, pa.int64()) for x in out] + [pa.array(x, pa.float64()) for x in tokens.T]
        return pa.StructArray.from_arrays(arrays, fields=[pa.field(*f) for f in fields])

    return measured(text)


def source_quartiles(measured: DataFrame) -> DataFrame:
    """Number of distinct texts and quartiles of each measure, per language and source.

    Only texts that pass the base rules count, each once however often it occurs.
    Small sources are dealt into groups of about twice ``MIN_SOURCE_DOCUMENTS`` texts.
    """
    texts = measured.where(~F.col("base_failed")).groupBy("lang", "text_key")
    texts = texts.agg(F.min("source_key").alias("source_key"), *[F.min(name).alias(name) for name in MEASURES])
    sizes = texts.groupBy("lang", "source_key").agg(F.count(F.lit(1)).alias("n"))
    small = F.col("n") < MIN_SOURCE_DOCUMENTS
    groups = F.greatest(F.lit(1), F.floor(F.sum(F.when(small, F.col("n"))) / (2 * MIN_SOURCE_DOCUMENTS)))
    groups = sizes.groupBy("lang").agg(groups.alias("groups")).toDF("group_lang", "groups")
    dealt = sizes.join(F.broadcast(groups), F.col("lang").eqNullSafe(F.col("group_lang"))).select(
        F.col("lang").alias("dealt_lang"),
        F.col("source_key").alias("dealt_key"),
        F.when(small, F.pmod("source_key", "groups")).otherwise(F.col("source_key")).alias("source_group"),
    )
    same = F.col("lang").eqNullSafe(F.col("dealt_lang")) & (F.col("source_key") == F.col("dealt_key"))
    quartiles = [F.percentile_approx(name, [0.25, 0.75], 10_000).alias(name) for name in MEASURES]
    return texts.join(dealt, same).groupBy("lang", "source_group").agg(F.count(F.lit(1)).alias("documents"), *quartiles)


def language_bands(measured: DataFrame, fence: float = FENCE) -> DataFrame:
    """Per language the lowest and highest value of each measure that still passes.

    A band reaches ``fence`` interquartile ranges beyond the quartiles of the
    language, which are the medians of its sources' quartiles. So neither a large
    source nor a text with many copies moves the band by its number of rows. The
    fewer documents a language has, the more its band is drawn to the mean of all.
    """
    medians = [F.array(*[F.percentile(F.col(name)[i], 0.5) for i in (0, 1)]).alias(name) for name in MEASURES]
    bands = source_quartiles(measured).groupBy("lang").agg(F.sum("documents").alias("documents"), *medians)
    own = F.col("documents") / (F.col("documents") + SHARED_DOCUMENTS)
    edges = {}
    for name in MEASURES:
        reach = (F.col(name)[1] - F.col(name)[0]) * fence
        edges |= {f"{name}_low": F.col(name)[0] - reach, f"{name}_high": F.col(name)[1] + reach}
    languages = Window.partitionBy()
    total = F.sum("documents").over(languages)
    means = {name: F.sum(edge * F.col("documents")).over(languages) / total for name, edge in edges.items()}
    return bands.select(F.col("lang").alias("band_lang"), *[(own * edges[name] + (1 - own) * means[name]).alias(name) for name in edges])


def assess(docs: DataFrame, rank_file: str | None = None, fence: float = FENCE) -> DataFrame:
    """Word counts, tokenizer measures and verdict of every document.

    A document fails the base rules with fewer than ``MIN_WORDS`` words, or
    when over half its words lie in three-word runs that the text repeats. It
    is ``kept`` if it passes them and its tokens lie in its language's band:
    characters per token not too low, share of character pieces not too high
    and token entropy not too low. Texts in a null language share a band, and
    those without a source count as one source. An empty table gives an empty
    result; columns besides ``doc_id``, ``text``, ``lang`` and ``source`` are ignored.
    """
    rank_file = rank_file or vocabularies.path(VOCABULARY)
    keys = [F.xxhash64("text").alias("text_key"), F.xxhash64("source").alias("source_key")]
    counts = docs.select("doc_id", "lang", *keys, measure(F.col("text"), rank_file).alias("m"))
    counts = counts.select("doc_id", "lang", "text_key", "source_key", "m.*")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    measured = tables.stored(counts.withColumn("base_failed", failed), "quality")
    inside = (
        (F.col("chars_per_token") >= F.col("chars_per_token_low"))
        & (F.col("fallback_share") <= F.col("fallback_share_high"))
        & (F.col("token_entropy") >= F.col("token_entropy_low"))
    )
    return (
        measured.join(language_bands(measured, fence), F.col("lang").eqNullSafe(F.col("band_lang")), "left")
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False)))
        .select("doc_id", *COUNTS, "base_failed", "kept", *MEASURES)
    )


def assessed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of all documents."""
    return assess(tables.read(spark, data_dir, "documents"))


def keep_sound(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """The documents that ``assess`` keeps, with all their columns."""
    return docs.join(assess(docs, rank_file).where("kept").select("doc_id"), "doc_id", "left_semi")

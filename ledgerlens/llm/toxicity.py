"""Score texts for toxicity from the character n-grams of their words.

Every n-gram has a vector. A word is the mean of its n-grams, a text the mean
of its words, and a linear softmax on that mean gives the score. Vectors and
softmax are trained together, so a misspelt or new word is judged by the
n-grams it shares with known ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import tables

BUCKETS = 1 << 17
GRAM_SIZES = (3, 4, 5, 6)
DIMENSIONS = 8
TRAINING_DOCUMENTS = {1: 2000, 0: 3000}
"""At most so many documents of each label are trained on, chosen by a hash of their ids."""
MIN_DOCUMENTS = 5
SCALE = 30.0
"""Makes up for averaging, which leaves a few telling words in a long text a small share."""
FOLDS = 5
CHUNK_CHARACTERS = 1 << 20
_NOT_IN_WORDS = re.compile(r"[\W_]+")


def text_grams(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The n-grams of all words of some texts: text number, bucket and share of the text, in parts.

    Words are lower-cased runs of letters and digits. A word's n-grams include
    those that begin or end at its edge. The shares of a text add up to 1.
    """
    batch: list[str] = []
    first = length = 0
    for i, text in enumerate(texts):
        batch.append(" " + _NOT_IN_WORDS.sub(" ", (text or "").lower()).strip() + " ")
        length += len(batch[-1])
        if length >= CHUNK_CHARACTERS or i == len(texts) - 1:
            yield _grams(batch, first)
            batch, first, length = [], i + 1, 0


def _grams(batch: list[str], first: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    codes = np.frombuffer("".join(batch).encode("utf-32-le", "replace"), np.uint32)
    space = codes == 32
    spaces = np.concatenate([[0], np.cumsum(space)])
    # A word is numbered by the spaces up to its first character; the texts' own edges number no word.
    words, buckets = [], []
    for size in GRAM_SIZES:
        at = np.arange(len(codes) - size + 1) if len(codes) >= size else np.zeros(0, np.int64)
        at = at[spaces[at + size - 1] == spaces[at + 1]]
        mixed = np.full(len(at), size, np.uint32)
        for k in range(size):
            mixed = (mixed ^ codes[at + k]) * np.uint32(0x01000193)
            mixed ^= mixed >> np.uint32(15)
        words.append(spaces[at + 1])
        buckets.append(mixed & np.uint32(BUCKETS - 1))
    word, bucket = np.concatenate(words), np.concatenate(buckets)
    ends = np.cumsum([len(x) for x in batch])
    text_of_word = np.searchsorted(ends, np.flatnonzero(space), "right")
    text = text_of_word[word - 1] if len(word) else word
    grams_in_word = np.bincount(word, minlength=len(text_of_word) + 1)
    words_in_text = np.bincount(text_of_word[np.flatnonzero(grams_in_word) - 1], minlength=len(batch))
    return first + text, bucket, 1.0 / (grams_in_word[word] * words_in_text[text])


@dataclass
class ToxicityModel:
    """Vectors of the n-gram buckets, their rarity weights, the softmax weights of both classes and their biases."""

    vectors: np.ndarray
    rarity: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def bucket_scores(self) -> np.ndarray:
        """What an n-gram adds to the log odds of the toxic class; the model is linear, so they add up."""
        return self.vectors @ (self.weights[:, 1] - self.weights[:, 0]) * self.rarity


def score_texts(texts: list[str | None], bucket_scores: np.ndarray, bias: float) -> np.ndarray:
    """Probability of the toxic class; a text without words scores by the bias alone."""
    odds = np.full(len(texts), bias)
    for text, bucket, share in text_grams(texts):
        odds += np.bincount(text, bucket_scores[bucket] * share, len(texts))
    return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def train(
    buckets: list[np.ndarray],
    shares: list[np.ndarray],
    labels: np.ndarray,
    updates: int = 25_000,
    batch: int = 50,
    rate: float = 20.0,
    seed: int = 5,
) -> ToxicityModel:
    """Fit vectors and softmax together by gradient steps on small batches.

    N-grams count by how rare they are; those in fewer than ``MIN_DOCUMENTS``
    documents count nothing, since their vectors would only learn single
    texts. Both classes weigh the same. Each document is seen eight times, or more often until
    ``updates`` documents were seen. With documents of one class or none the
    model knows nothing and calls no text toxic.
    """
    drawn = np.bincount(labels, minlength=2)
    vectors, bias = np.zeros((BUCKETS, DIMENSIONS)), np.array([1.0, 0.0])
    weights = np.random.default_rng(seed).normal(0, 1, (DIMENSIONS, 2))
    weights /= np.linalg.norm(weights[:, 1] - weights[:, 0])
    if not drawn.min():
        return ToxicityModel(vectors, np.zeros(BUCKETS), weights, bias)
    seen = np.bincount(np.concatenate(buckets), minlength=BUCKETS)
    rarity = np.where(seen >= MIN_DOCUMENTS, np.log(len(labels) / np.maximum(seen, 1)), 0.0) * SCALE
    bias = np.zeros(2)
    random = np.random.default_rng(seed)
    for _ in range(max(8, updates // len(labels))):
        for chosen in np.array_split(random.permutation(len(labels)), max(1, len(labels) // batch)):
            row = np.repeat(np.arange(len(chosen)), [len(buckets[i]) for i in chosen])
            found, column = np.unique(np.concatenate([buckets[i] for i in chosen]), return_inverse=True)
            bags = np.zeros((len(chosen), len(found)))
            bags[row, column] = np.concatenate([shares[i] for i in chosen])
            bags *= rarity[found]
            hidden = bags @ vectors[found]
            logits = hidden @ weights + bias
            error = np.exp(logits - logits.max(1, keepdims=True))
            error /= error.sum(1, keepdims=True)
            error[np.arange(len(chosen)), labels[chosen]] -= 1
            weight = 1 / drawn[labels[chosen]]
            error *= (weight / weight.sum())[:, None]
            vectors[found] -= rate * (bags.T @ (error @ weights.T))
            weights -= 0.1 * rate / SCALE**2 * np.clip(hidden.T @ error, -1, 1)
            bias -= 0.1 * error.sum(0)
    return ToxicityModel(vectors, rarity, weights, bias)


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth that is kept from training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0


def gram_bags(column: pa.Array) -> pa.Array:
    """The n-gram buckets of each text with their shares."""
    rows = []
    for text in column:
        parts = list(text_grams([text.as_py()]))
        bag = sum(np.bincount(bucket, share, BUCKETS) for _, bucket, share in parts)
        found = np.flatnonzero(bag)
        rows.append({"buckets": found.astype(np.int32), "shares": bag[found].astype(np.float32)})
    return pa.array(rows, pa.struct([("buckets", pa.list_(pa.int32())), ("shares", pa.list_(pa.float32()))]))


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on a bounded sample of the labelled documents that aren't held out."""
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    samples = [
        known.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        for toxic, most in TRAINING_DOCUMENTS.items()
    ]
    sample = F.broadcast(samples[0].unionAll(samples[1]))
    bag = F.arrow_udf(gram_bags, "struct<buckets:array<int>,shares:array<float>>")("text")
    bags = docs.select("doc_id", "text").join(sample, "doc_id").select("doc_id", "toxic", bag.alias("bag"))
    got = bags.select("doc_id", "toxic", "bag.*").toArrow().sort_by("doc_id")
    buckets, shares = ([x.values.to_numpy() for x in got[name]] for name in ("buckets", "shares"))
    return train(buckets, shares, got["toxic"].to_numpy().astype(np.int64))


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every document, from its whole text alone.

    A null text counts as empty. An empty table gives an empty result.
    """
    bucket_scores, bias = model.bucket_scores(), float(model.bias[1] - model.bias[0])

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(score_texts(column.to_pylist(), bucket_scores, bias))

    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents by a model trained on four fifths of the labelled ones."""
    docs = tables.read(spark, data_dir, "documents")
    return score_documents(docs, fit(docs, tables.read(spark, data_dir, "labels")))

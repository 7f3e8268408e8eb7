"""Toxic documents by a chain of linear classifiers.

The categories of toxicity are predicted one after the other. Each category has a
logistic model whose inputs are the words and word beginnings found in a document,
and the probabilities of all earlier categories. While a model is trained, those
earlier probabilities are out-of-fold predictions, so it learns to trust them as much
as they deserve on unseen documents.

Training uses at most ``SAMPLE_ROWS`` labelled documents, chosen by a hash of their
ids; the search for telling word parts counts over that sample in Spark. Scoring
reads every document once, with its whole text, and shuffles nothing.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.words import ALPHANUMERIC, mix, slices, split_words
from ledgerlens.session import materialize, table_path

SAMPLE_ROWS = 10_000
"""Most labelled documents that the models are fitted on."""

FEATURES = 2_000
"""Most word parts that the models know."""

LEAST_DOCUMENTS = 3
"""Sample documents that a word part must occur in."""

BEGINNINGS = (4, 5, 6)
"""Lengths in bytes of the word beginnings that count besides whole words."""

FOLDS = 5
THRESHOLD = 0.5
CATEGORIES = ("toxic_junk", "toxic_prose", "toxic")
_TABLE_BITS = 20


def word_parts(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text numbers and hashes of all words, then of all word beginnings of each length."""
    words = split_words(column, ALPHANUMERIC)
    text = np.repeat(np.arange(len(column)), words.counts)
    yield text, words.hashes
    data = np.append(words.data, np.zeros(max(BEGINNINGS), np.uint8))
    at, state = words.starts, np.zeros(len(words.starts), np.uint64)
    for k in range(max(BEGINNINGS)):
        codes = ALPHANUMERIC.codes[data[at + k]]
        long_enough = codes != 0
        if not long_enough.all():
            at, text, state, codes = at[long_enough], text[long_enough], state[long_enough], codes[long_enough]
        state = mix(state + codes)
        if k + 1 in BEGINNINGS:
            yield text, state


class Chain:
    """Linear models for a sequence of categories, over the presence of known word parts."""

    def __init__(self, features: np.ndarray, categories: Sequence[str]) -> None:
        self.features, self.categories = np.sort(features.astype(np.uint64)), tuple(categories)
        self.maybe = np.zeros(1 << _TABLE_BITS, bool)
        self.maybe[self.features >> np.uint64(64 - _TABLE_BITS)] = True
        self.weights: list[np.ndarray] = []

    def found(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Text and feature numbers of the word parts that occur, each pair once."""
        pairs = [np.zeros(0, np.int64)]
        n = len(self.features)
        for text, hashes in word_parts(column) if n else ():
            some = np.flatnonzero(self.maybe[hashes >> np.uint64(64 - _TABLE_BITS)])
            place = np.minimum(np.searchsorted(self.features, hashes[some]), n - 1)
            right = self.features[place] == hashes[some]
            pairs.append(text[some[right]] * n + place[right])
        both = np.unique(np.concatenate(pairs))
        return both // max(n, 1), both % max(n, 1)

    def fit(self, text: np.ndarray, feature: np.ndarray, labels: np.ndarray) -> Chain:
        """Train on documents given by their features; ``labels`` has a column for each category."""
        n = len(labels)
        fold, earlier = np.arange(n) % FOLDS, np.zeros((n, 0))
        for k in range(labels.shape[1]):
            unseen = np.zeros(n)
            for f in range(FOLDS):
                own = _fit(text, feature, len(self.features), earlier, labels[:, k], fold != f)
                unseen[fold == f] = _predict(text, feature, own, earlier)[fold == f]
            self.weights.append(_fit(text, feature, len(self.features), earlier, labels[:, k], np.ones(n, bool)))
            earlier = np.column_stack([earlier, unseen])
        return self

    def probabilities(self, column: pa.Array) -> np.ndarray:
        """Probability of each category, one row for each text."""
        text, feature = self.found(column)
        out = np.zeros((len(column), 0))
        for weights in self.weights:
            out = np.column_stack([out, _predict(text, feature, weights, out)])
        return out


def _predict(text: np.ndarray, feature: np.ndarray, weights: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    """Weights: one for each feature, one for each earlier category, and a constant."""
    k = earlier.shape[1]
    score = np.bincount(text, weights[feature], len(earlier)) + weights[-1]
    score = score + earlier @ weights[len(weights) - 1 - k: -1]
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def _fit(text, feature, n_features, earlier, target, rows, steps: int = 300, penalty: float = 1e-4) -> np.ndarray:
    """Logistic regression with a small ridge penalty, by accelerated gradient steps."""
    n, k = max(int(rows.sum()), 1), earlier.shape[1]
    weights = np.zeros(n_features + k + 1)
    ahead, before = weights, weights
    # A step of one over the curvature: a quarter of the mean squared length of a row at most.
    lengths = np.bincount(text, minlength=len(rows)) + (earlier ** 2).sum(axis=1) + 1
    rate = 4 / max(float((lengths * rows).sum() / n), 1.0)
    for step in range(steps):
        gap = (_predict(text, feature, ahead, earlier) - target) * rows / n
        slope = np.concatenate([np.bincount(feature, gap[text], n_features), gap @ earlier, [gap.sum()]])
        slope[:-1] += penalty * ahead[:-1]
        weights = ahead - rate * slope
        ahead, before = weights + step / (step + 3) * (weights - before), weights
    return weights


def _part_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sample documents to the number of toxic and other documents with each word part."""
    for batch in batches:
        for some in slices(batch):
            toxic = np.array(some.column("any").to_pylist(), bool)
            keys, toxic_in = [], []
            for text, hashes in word_parts(some.column("text")):
                _, first = np.unique(hashes ^ mix(text.astype(np.uint64) + np.uint64(1)), return_index=True)
                keys.append(hashes[first])
                toxic_in.append(toxic[text[first]])
            parts, place, counts = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([
                pa.array(parts.view(np.int64)), pa.array(counts.astype(np.int64)),
                pa.array(np.bincount(place, np.concatenate(toxic_in), len(parts)).astype(np.int64))],
                names=["part", "documents", "toxic"])


def train(docs: DataFrame, labels: DataFrame, categories: Sequence[str] = CATEGORIES,
          sample_rows: int = SAMPLE_ROWS) -> Chain:
    """Fit a chain on ``docs`` (``doc_id, text``) and ``labels`` (``doc_id`` and a 0/1 column for each category).

    Label rows with a null in any category are left out. Without labelled documents
    the chain finds nothing toxic.
    """
    spark = docs.sparkSession
    known = labels.select("doc_id", *categories).dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    # At most ``sample_rows`` short rows, so they may go to every task.
    sample = materialize(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select(
        "text", *categories, F.greatest(*categories, F.lit(0)).cast("boolean").alias("any")))
    totals = sample.agg(F.count("*"), F.coalesce(F.sum(F.col("any").cast("long")), F.lit(0))).first()
    n, toxic = float(totals[0]), float(totals[1])
    counts = sample.select("text", "any").mapInArrow(_part_counts, "part long, documents long, toxic long").groupBy(
        "part").agg(F.sum("documents").alias("documents"), F.sum("toxic").alias("toxic"))
    # Excess of toxic documents over what chance gives, in standard deviations.
    share = toxic / n if n else 0.0
    excess = (F.col("toxic") - share * F.col("documents")) / F.sqrt(F.lit(share * (1 - share) + 1e-9) * F.col("documents"))
    telling = counts.where(F.col("documents") >= LEAST_DOCUMENTS).where(excess > 4).orderBy(
        excess.desc(), "part").limit(FEATURES).select("part").collect()
    chain = Chain(np.array([r.part for r in telling], np.int64).view(np.uint64), categories)
    shared = spark.sparkContext.broadcast(chain)

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in slices(batch):
                text, feature = shared.value.found(some.column("text"))
                rows = np.split(feature.astype(np.int32), np.searchsorted(text, np.arange(1, some.num_rows)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows, pa.list_(pa.int32())), *[some.column(c).cast(pa.int32()) for c in categories]],
                    names=["features", *categories])

    rows = sample.select("text", *categories).mapInArrow(
        features, "features array<int>, " + ", ".join(f"{c} int" for c in categories)).collect()
    target = np.array([[r[c] for c in categories] for r in rows], float).reshape(len(rows), len(categories))
    text = np.repeat(np.arange(len(rows)), [len(r.features) for r in rows])
    feature = np.array([f for r in rows for f in r.features], np.int64)
    if not len(rows):
        chain.weights = [np.append(np.zeros(len(chain.features) + k), -30.0) for k in range(len(categories))]
        return chain
    return chain.fit(text, feature, target)


def score(docs: DataFrame, chain: Chain) -> DataFrame:
    """``doc_id, probabilities`` of every row of ``docs``; null and empty texts have no toxic words.

    ``probabilities`` is in the order of the chain's categories. Repeated rows each give
    a row; further columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in slices(batch):
                yield pa.RecordBatch.from_arrays([
                    some.column("doc_id"),
                    pa.array(list(shared.value.probabilities(some.column("text"))), pa.list_(pa.float64()))],
                    names=["doc_id", "probabilities"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, probabilities array<double>")


def drop_toxic(docs: DataFrame, chain: Chain, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the rows whose last category has a probability of ``threshold`` or more; all columns stay."""
    shared, at = docs.sparkSession.sparkContext.broadcast(chain), docs.columns.index("text")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in slices(batch, at):
                yield some.filter(pa.array(shared.value.probabilities(some.column(at))[:, -1] < threshold))

    return docs.mapInArrow(run, docs.schema)


def label_categories(labels: DataFrame) -> DataFrame:
    """The chain's categories from labels of quality and toxicity: toxic junk, toxic prose, and any toxic text."""
    toxic, good = F.col("toxic") == 1, F.col("quality") == 1
    return labels.select("doc_id", (toxic & ~good).cast("int").alias("toxic_junk"),
                         (toxic & good).cast("int").alias("toxic_prose"), toxic.cast("int").alias("toxic"))


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document: a probability for each category, and the verdict."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    chain = train(docs, label_categories(spark.read.parquet(table_path(tables_dir, "labels"))))
    scored = score(docs, chain)
    return scored.select("doc_id", *[F.col("probabilities")[k].alias(f"p_{c}") for k, c in enumerate(CATEGORIES)],
                         (F.col("probabilities")[len(CATEGORIES) - 1] >= THRESHOLD).alias("toxic"))

"""Document quality by kernel ridge regression on text statistics.

Every document becomes a few statistics: lengths, shares of kinds of characters, and
how much of its wording is new. Random Fourier features of these approximate a
Gaussian kernel. Tasks sum up the normal equations of their own labelled documents,
the sums are added in two steps, and one small linear system gives the ridge weights.
Isotonic regression on the same documents turns the ridge value into a probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.words import SPACED, mix, slices, split_words, text_bytes, window_hashes
from ledgerlens.session import materialize, table_path

COMPONENTS = 300
"""Random Fourier features."""

SCALE = 4.0
"""Width of the Gaussian kernel, in standard deviations of the statistics."""

PENALTY = 1e-3
"""Ridge penalty for each labelled document."""

BINS = 2_000
"""Ridge values are rounded to this many steps for the isotonic regression."""

THRESHOLD = 0.3
SEED = 7

KINDS = {
    "upper": bytes(range(65, 91)), "lower": bytes(range(97, 123)), "digit": bytes(range(48, 58)),
    "stop": b".,;:", "bang": b"!?", "bar": b"|<>", "mark": b"#*$%&@~^_=+/\\", "quote": b"'\"`()[]{}-",
    "line": b"\n", "blank": b" \t\r", "other": bytes(range(128, 256)),
}
"""Kinds of bytes whose shares are statistics."""

_KIND_OF = np.array([[byte in kind for kind in KINDS.values()] for byte in range(256)], float)


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of statistics for each text; null counts as empty."""
    data, offsets = text_bytes(column)
    histograms = np.array([np.bincount(data[a:b], minlength=256) for a, b in zip(offsets[:-1], offsets[1:])])
    kinds = histograms.reshape(-1, 256) @ _KIND_OF
    size = np.maximum(np.diff(offsets), 1)
    words = split_words(column, SPACED)
    n_words = np.maximum(words.counts, 1)
    text = np.repeat(np.arange(len(column)), words.counts)
    new_words = np.bincount(_first_uses(text, words.hashes), minlength=len(column))
    hashes, at = window_hashes(words, 3)
    text = np.searchsorted(words.first, at, side="right") - 1
    new_windows = np.bincount(_first_uses(text, hashes), minlength=len(column))
    return np.column_stack([
        np.log1p(words.counts), np.sqrt(kinds / size[:, None]), np.log(size / n_words),
        new_words / np.sqrt(n_words), new_words / n_words, (new_windows + 1) / np.maximum(n_words - 1, 1)])


def _first_uses(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The text number of each different hash within its text."""
    _, first = np.unique(hashes ^ mix(text.astype(np.uint64) + np.uint64(1)), return_index=True)
    return text[first]


@dataclass
class Model:
    """Scaling of the statistics, ridge weights, and steps from ridge values to probabilities."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray | None = None
    values: np.ndarray | None = None
    scores: np.ndarray | None = None

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Random Fourier features and a constant; the same for every task and run."""
        draw = np.random.default_rng(SEED)
        frequencies = draw.normal(0, 1 / SCALE, (len(self.centre), COMPONENTS))
        phases = draw.uniform(0, 2 * np.pi, COMPONENTS)
        scaled = np.clip((statistics - self.centre) / self.spread, -8, 8)
        waves = np.sqrt(2 / COMPONENTS) * np.cos(scaled @ frequencies + phases)
        return np.column_stack([waves, np.ones(len(waves))])

    def values_of(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def scores_of(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.values_of(statistics), self.values, self.scores)


def isotonic(values: np.ndarray, counts: np.ndarray, means: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best non-decreasing fit to ``means`` at increasing ``values``: centres and levels of its steps."""
    blocks: list[list[float]] = []
    for value, count, mean in zip(values, counts, means):
        blocks.append([value * count, count, mean * count])
        while len(blocks) > 1 and blocks[-2][2] * blocks[-1][1] >= blocks[-1][2] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    steps = np.array(blocks)
    return steps[:, 0] / steps[:, 1], steps[:, 2] / steps[:, 1]


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), float).reshape(len(column), -1)


def _add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: matrices to their sum."""
    total = None
    for batch in batches:
        for part in batch.column(0):
            own = np.frombuffer(part.as_py())
            total = own.copy() if total is None else total + own
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["sums"])


def train(labelled: DataFrame) -> Model:
    """Fit a model on ``statistics`` (array of numbers) and ``quality`` (0 or 1); at least one row of each label."""
    spark = labelled.sparkSession
    n = len(labelled.select("statistics").first()[0])
    moments = labelled.agg(*[f(F.col("statistics")[k]) for f in (F.avg, F.stddev_pop) for k in range(n)]).first()
    model = Model(np.array(moments[:n]), np.maximum(np.array(moments[n:]), 1e-3))
    shared = spark.sparkContext.broadcast(model)

    def equations(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((COMPONENTS + 2, COMPONENTS + 2))
        for batch in batches:
            if batch.num_rows:
                rows = np.column_stack([shared.value.features(_matrix(batch.column("statistics"))),
                                        batch.column("quality").to_numpy(zero_copy_only=False)])
                total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["sums"])

    sums = labelled.select("statistics", "quality").mapInArrow(equations, "sums binary")
    sums = sums.repartition(16).mapInArrow(_add_up, "sums binary").collect()
    total = sum(np.frombuffer(r.sums) for r in sums).reshape(COMPONENTS + 2, -1)
    ridge = PENALTY * total[-2, -2] * np.eye(COMPONENTS + 1)
    ridge[-1, -1] = 0
    model.weights = np.linalg.solve(total[:-1, :-1] + ridge, total[:-1, -1])
    shared = spark.sparkContext.broadcast(model)

    def binned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = shared.value.values_of(_matrix(batch.column("statistics")))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.round(np.clip(values, -0.5, 1.5) * BINS / 2).astype(np.int32)),
                    batch.column("quality")], names=["bin", "quality"])

    bins = labelled.select("statistics", F.col("quality").cast("int").alias("quality")).mapInArrow(
        binned, "bin int, quality int").groupBy("bin").agg(F.count("*"), F.avg("quality")).orderBy("bin").collect()
    place, counts, means = np.array(bins, float).T
    model.values, model.scores = isotonic(place * 2 / BINS, counts, means)
    return model


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id, statistics`` of every row of ``docs`` (``doc_id`` bigint, ``text`` string)."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in slices(batch):
                yield pa.RecordBatch.from_arrays([
                    some.column("doc_id"),
                    pa.array(list(text_statistics(some.column("text"))), pa.list_(pa.float64()))],
                    names=["doc_id", "statistics"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, statistics array<double>")


def score(measured: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score`` for every row of ``doc_id, statistics``; a higher score means better quality."""
    shared = measured.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id"),
                    pa.array(shared.value.scores_of(_matrix(batch.column("statistics"))))], names=["doc_id", "score"])

    return measured.select("doc_id", "statistics").mapInArrow(run, "doc_id long, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: one in five, by a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score`` for every row of ``docs``, from ``labels`` (``doc_id, quality``) outside the held-out fifth.

    A null or empty text gets the score of its statistics, which are those of no words.
    Null labels are left out. If the labels hold fewer than two classes, every score is
    that class, or 0 without labels. Repeated rows each give a row; further columns are
    ignored.
    """
    measured = materialize(measure(docs))
    known = labels.select("doc_id", "quality").dropna().where(~held_out(F.col("doc_id")))
    labelled = materialize(measured.join(known, "doc_id").select("statistics", F.col("quality").cast("double").alias("quality")))
    low, high = labelled.agg(F.min("quality"), F.max("quality")).first()
    if low == high:
        scored = measured.select("doc_id", F.lit(float(low or 0)).alias("score"))
    else:
        scored = score(measured, train(labelled))
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score")


def quality_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and predicted label of every document."""
    scored = score_documents(spark.read.parquet(table_path(tables_dir, "documents")),
                             spark.read.parquet(table_path(tables_dir, "labels")))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))

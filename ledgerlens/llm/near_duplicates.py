"""Near-duplicate documents by BagMinHash signatures of their word shingles.

A document is the bag of its five-word shingles, each weighted by how often it
occurs. Two documents are linked if their weighted Jaccard similarity (smaller
over larger counts, summed over all shingles) is 0.8 or more, and linked documents
form one class.

Signatures follow BagMinHash: every shingle carries Poisson processes over its
weight axis, cut at 1, 2, 4, 8 ..., whose points have a time, a signature component
and a discrete weight. A component keeps the earliest point whose weight the
document reaches, so two documents agree in a component with a probability equal
to their weighted Jaccard similarity. Points later than the time by which all
components are filled are never made, so the work hardly depends on a document's
length.

Documents that agree in one band of components are candidates:

1. Documents with the same words count as one text from then on.
2. In every group of texts that share a band, one central text is compared with
   all others, on their real shingles. That links most groups in full without
   making all pairs.
3. Groups that still hold several classes are searched for links between these, in
   blocks of bounded size, by an inverted index of their shingles. Only links that
   join two classes leave a task, and none between candidates is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.words import ALPHANUMERIC, Words, mix, slices, split_words, text_hashes, window_hashes
from ledgerlens.session import materialize, table_path

SHINGLE = 5
SIMILARITY = 0.8
BANDS = 32
BAND_WIDTH = 6
"""With 32 bands of 6, a pair at a similarity of 0.8 is missed once in 16,000 times, one at 0.9 never in practice."""

BLOCK = 512
"""Texts of one group are searched for links in pairs of blocks of about this size."""

_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_bags(words: Words, width: int = SHINGLE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and count of each different shingle of each text.

    A text with fewer than ``width`` words, but not none, has all of them as its one shingle.
    """
    hashes, at = window_hashes(words, width)
    text = np.searchsorted(words.first, at, side="right") - 1
    short = np.flatnonzero((words.counts > 0) & (words.counts < width))
    hashes = np.concatenate([hashes, text_hashes(words)[short]])
    text = np.concatenate([text, short])
    keys = hashes ^ mix(text.astype(np.uint64) + np.uint64(1))
    _, first, counts = np.unique(keys, return_index=True, return_counts=True)
    return text[first], hashes[first], counts


def signatures(texts: np.ndarray, shingles: np.ndarray, counts: np.ndarray, n_texts: int, size: int) -> np.ndarray:
    """BagMinHash signature of each text: ``size`` times of earliest points (infinite for an empty text)."""
    weight = np.bincount(texts, counts, n_texts)
    out = np.full(n_texts * size, np.inf)
    with np.errstate(divide="ignore"):
        horizon = (np.log(size) + 3) / weight
    waiting = weight > 0
    while waiting.any():
        low, high, level = 0, 1, 0
        some = waiting[texts]
        text, shingle, count = texts[some], shingles[some], counts[some]
        while len(text):
            _points(out, text, mix(shingle + _STEP * np.full(1, level, np.uint64)), count, low, high, horizon, size)
            low, high, level = high, 2 * high, level + 1
            more = count > low
            text, shingle, count = text[more], shingle[more], count[more]
        waiting &= np.isinf(out.reshape(n_texts, size)).any(axis=1)
        horizon[waiting] *= 2
    return out.reshape(n_texts, size)


def _points(out, text, state, count, low, high, horizon, size) -> None:
    """Run one Poisson process for each shingle, over the weights ``low`` to ``high``, up to its text's horizon."""
    rate = float(size * (high - low))
    # Most processes of a long text have no point in time; one comparison tells.
    start = np.flatnonzero((state >> np.uint64(11)) * 2.0 ** -53 > np.exp(-rate * horizon)[text] - 2.0 ** -50)
    text, state, count = text[start], state[start], count[start]
    limit, time = horizon[text], np.zeros(len(text))
    while len(text):
        time = time - np.log(((state >> np.uint64(11)) + 0.5) * 2.0 ** -53) / rate
        on = time < limit
        if not on.all():
            text, state, count, limit, time = text[on], state[on], count[on], limit[on], time[on]
        spread = mix(state ^ _STEP)
        component = ((spread >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
        place = text * size + component
        if high - low > 1:
            weight = low + ((spread & np.uint64(0xFFFFFFFF)) * np.uint64(high - low) >> np.uint64(32)).astype(np.int64)
            reached = weight < count
            np.minimum.at(out, place[reached], time[reached])
        else:
            np.minimum.at(out, place, time)
        state = mix(state + _STEP)


def _sketch(bands: int, band_width: int):
    """Task function: documents to a hash of their words and one hash for each band."""
    schema = pa.schema([("doc_id", pa.int64()), ("t1", pa.int64()), ("t2", pa.int64()),
                        ("bands", pa.list_(pa.int64()))])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in slices(batch):
                words = split_words(some.column("text"), ALPHANUMERIC)
                times = signatures(*shingle_bags(words), some.num_rows, bands * band_width)
                parts = times.view(np.uint64).reshape(-1, bands, band_width)
                keys = np.zeros(parts.shape[:2], np.uint64)
                for k in range(band_width):
                    keys = mix(keys + parts[:, :, k])
                filled = words.counts > 0
                offsets = np.concatenate([[0], np.cumsum(filled * bands)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    some.column("doc_id"), pa.array(text_hashes(words).view(np.int64)),
                    pa.array(text_hashes(words, salt=7).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[filled].ravel().view(np.int64)))],
                    schema=schema)

    return run


def _overlap(least: float):
    """Task function: pairs with both texts to the pairs that are similar enough."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for half in slices(batch, "text_a"):
                for some in slices(half, "text_b"):
                    sides = []
                    for name in ("text_a", "text_b"):
                        text, hashes, counts = shingle_bags(split_words(some.column(name), ALPHANUMERIC))
                        keys = hashes ^ mix(text.astype(np.uint64) + np.uint64(1))
                        sides.append((keys, text, counts))
                    (keys_a, text_a, counts_a), (keys_b, text_b, counts_b) = sides
                    _, a, b = np.intersect1d(keys_a, keys_b, return_indices=True)
                    n = some.num_rows
                    shared = np.bincount(text_a[a], np.minimum(counts_a[a], counts_b[b]), n)
                    total = np.bincount(text_a, counts_a, n) + np.bincount(text_b, counts_b, n) - shared
                    yield some.select(["a", "b"]).filter(pa.array((shared >= least * total - 1e-9) & (shared > 0)))

    return run


def _links(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The pairs ``a, b`` whose texts are similar enough."""
    pairs = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    pairs = pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(_overlap(least), "a long, b long")


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY, bands: int = BANDS,
                           band_width: int = BAND_WIDTH) -> DataFrame:
    """``doc_id, class_id`` for every row of ``docs`` (unique ``doc_id`` bigint, ``text`` string).

    ``class_id`` is the smallest id among the documents of a class. A document
    without near-duplicates, and one with null or empty text or without an id, is a
    class of its own. Words are compared without regard to case and punctuation.
    Repeated rows fall into one class. Further columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketched = materialize(docs.mapInArrow(_sketch(bands, band_width),
                                           "doc_id long, t1 long, t2 long, bands array<long>"))
    sketched = sketched.where("doc_id is not null and size(bands) > 0")
    firsts = sketched.groupBy("t1", "t2").agg(F.min("doc_id").alias("text_id"))
    texts = sketched.join(firsts.select(F.col("text_id").alias("doc_id")).distinct(), "doc_id", "left_semi") \
        .dropDuplicates(["doc_id"])
    groups = texts.select(F.col("doc_id").alias("text_id"), F.posexplode("bands").alias("band", "key"))
    sizes = groups.groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 1")
    groups = materialize(groups.join(sizes, ["band", "key"]))
    # The text that shares most bands with others lies in the middle of its group.
    shares = groups.groupBy("text_id").agg(F.sum("n").alias("shares"))
    groups = materialize(groups.join(shares, "text_id"))
    centres = groups.groupBy("band", "key").agg(F.max_by("text_id", F.struct("shares", "text_id")).alias("centre"))
    pairs = groups.join(centres, ["band", "key"]).where("text_id != centre").select(
        F.least("text_id", "centre").alias("a"), F.greatest("text_id", "centre").alias("b")).distinct()
    pairs = materialize(pairs)
    links = materialize(_links(pairs, docs, similarity))
    labels = connected_components(links)
    late = materialize(_late_links(groups.where("n > 2"), labels, docs, similarity))
    if not late.isEmpty():
        labels = connected_components(links.union(late))
    found = sketched.select("doc_id", "t1", "t2").join(firsts, ["t1", "t2"]).join(
        labels, F.col("text_id") == F.col("node"), "left").groupBy("doc_id").agg(
        F.min(F.coalesce("label", "text_id")).alias("class_id"))
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def _bags(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: texts to their shingles and counts, as packed 64-bit integers."""
    for batch in batches:
        for some in slices(batch):
            text, hashes, counts = shingle_bags(split_words(some.column("text"), ALPHANUMERIC))
            order = np.argsort(text, kind="stable")
            edges = np.searchsorted(text[order], np.arange(some.num_rows + 1))
            both = np.column_stack([hashes[order], counts[order].astype(np.uint64)])
            yield pa.RecordBatch.from_arrays([
                some.column("text_id"),
                pa.array([both[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])], pa.binary())],
                names=["text_id", "bag"])


def joining_links(ids: list[int], labels: list[int], bags: list[bytes], least: float) -> list[tuple[int, int]]:
    """Links between texts of different classes, one for each two classes that come together."""
    root = {label: label for label in labels}

    def find(label: int) -> int:
        while root[label] != label:
            root[label] = label = root[root[label]]
        return label

    parts = [np.frombuffer(bag, np.uint64).reshape(-1, 2) for bag in bags]
    owner = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    hashes, counts = np.concatenate(parts).T
    counts = counts.astype(np.int64)
    _, shingle = np.unique(hashes, return_inverse=True)
    order = np.argsort(shingle, kind="stable")
    owners, weights = owner[order], counts[order]
    lists = np.concatenate([[0], np.cumsum(np.bincount(shingle))])
    edges = np.searchsorted(owner, np.arange(len(parts) + 1))
    total = np.bincount(owner, counts, len(parts))
    classes, found = np.array([find(x) for x in labels]), []
    sizes = dict(zip(*np.unique(classes, return_counts=True)))
    largest = max(sizes, key=sizes.get)
    for x in np.flatnonzero(classes != largest):
        own = shingle[edges[x]: edges[x + 1]]
        lengths = lists[own + 1] - lists[own]
        places = np.repeat(lists[own] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        shared = np.bincount(owners[places], np.minimum(weights[places], np.repeat(counts[edges[x]: edges[x + 1]], lengths)),
                             len(parts))
        for y in np.flatnonzero((shared >= least * (total + total[x] - shared) - 1e-9) & (shared > 0)):
            a, b = find(labels[x]), find(labels[y])
            if a != b:
                root[a] = b
                found.append((ids[x], ids[y]))
    return found


def _late_links(groups: DataFrame, labels: DataFrame, docs: DataFrame, least: float) -> DataFrame:
    """Links ``a, b`` between texts of one group that are in different classes so far."""
    members = materialize(groups.select("band", "key", "n", "text_id").join(
        labels, F.col("text_id") == F.col("node"), "left").select(
        "band", "key", "n", "text_id", F.coalesce("label", "text_id").alias("label")))
    several = members.groupBy("band", "key").agg(F.min("label").alias("low"), F.max("label").alias("high")) \
        .where("low != high").select("band", "key")
    members = materialize(members.join(several, ["band", "key"]))
    texts = members.select("text_id").distinct().join(docs.withColumnRenamed("doc_id", "text_id"), "text_id") \
        .dropDuplicates(["text_id"])
    bags = materialize(texts.mapInArrow(_bags, "text_id long, bag binary"))
    blocks = F.ceil(F.col("n") / BLOCK)
    placed = members.withColumn("own", F.pmod(F.hash("text_id"), blocks)).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    placed = placed.select("band", "key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                           "text_id", "label").join(bags, "text_id")

    def search(table: pa.Table) -> pa.Table:
        found = joining_links(*[table.column(c).to_pylist() for c in ("text_id", "label", "bag")], least)
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return placed.groupBy("band", "key", "i", "j").applyInArrow(search, "a long, b long").distinct()


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with only the first document, by id, of each class of near-duplicates.

    Of rows that repeat both id and text, one stays. All rows without an id stay.
    """
    classes = materialize(near_duplicate_classes(docs, similarity))
    kept = docs.join(classes.where("doc_id != class_id").select("doc_id").distinct(), "doc_id", "left_anti")
    again = materialize(classes.where("doc_id = class_id").groupBy("doc_id").count().where("count > 1")
                        .select("doc_id"))
    if not again.isEmpty():
        kept = kept.join(again, "doc_id", "left_anti").unionByName(
            kept.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]))
    return kept.select(*docs.columns)


def minhash_near_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(spark.read.parquet(table_path(tables_dir, "documents")))

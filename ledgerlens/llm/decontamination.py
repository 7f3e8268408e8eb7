"""Benchmark decontamination: find and cut passages of test items out of training texts.

The normalised words of all test items form one generalised suffix automaton.
Training words stream through it while it tracks the longest match that ends at
the current word. A match of ``width`` words (or of a whole item that is shorter)
marks those words as hit, and the items that hold them.

Words that no item has cannot be part of a match, so the automaton only sees
runs of known words that are long enough. Documents are read once and never
shuffled.

Test items are a small stated set. They are read in blocks of at most
``BLOCK_WORDS`` words, which bounds what the driver holds and a task loads: the finished
automaton is a few flat arrays, under 100 bytes for each word. Each
block gets its own pass over the unchanged documents. What all passes hit is put
together before anything is cut, so the size of the blocks never changes a result.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.words import ALPHANUMERIC, Words, slices, split_words
from ledgerlens.session import materialize, table_path

WIDTH = 10
BLOCK_WORDS = 1_000_000
MOST_COVERED = 0.8
"""A document of which test items make up more than this share is dropped whole."""

_TABLE_BITS = 20


class Builder:
    """Suffix automaton over the words of test items, while items are added."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.items: list[tuple[str, list[int]]] = []
        self.ids: dict[int, int] = {}

    def add(self, item_id: str, hashes: list[int]) -> None:
        """Insert one item, given by the hashes of its words."""
        words = [self.ids.setdefault(h, len(self.ids)) for h in hashes]
        if not words:
            return
        self.items.append((item_id, words))
        last = 0
        for word in words:
            last = self._extend(last, word)

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """The state for the words of ``state`` and then ``word``, split off ``target`` if that also has longer ones."""
        if self.length[target] == self.length[state] + 1:
            return target
        own = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = own
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = own
            state = self.link[state]
        return own

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word, self.next[last][word])
        new, state = self._state(self.length[last] + 1, 0, {}), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word, self.next[state][word])
        return new

    def window_ends(self, width: int) -> np.ndarray:
        """State, size and item number of each window of ``width`` words (or whole shorter item), sorted."""
        ends = array("i")
        for item, (_, words) in enumerate(self.items):
            size, state = min(width, len(words)), 0
            for n, word in enumerate(words, 1):
                state = self.next[state][word]
                while self.length[self.link[state]] >= size:
                    state = self.link[state]
                if n >= size:
                    ends.extend((state, size, item))
        return np.unique(np.array(ends, np.int32).reshape(-1, 3), axis=0)


def _flat(values: Iterable[int]) -> array:
    """Whole numbers as an array of 4 bytes each, which gives single values faster than NumPy does."""
    return array("i", np.asarray(values, np.int32).tobytes())


class Matcher:
    """The finished automaton in flat arrays, which reports windows that end at each word."""

    def __init__(self, built: Builder, width: int) -> None:
        never = 1 << 30
        self.item_ids = [item_id for item_id, _ in built.items]
        self.shortest = min((min(width, len(words)) for _, words in built.items), default=never)
        # Edges of state s: words[first[s]: first[s + 1]], ascending, and their targets.
        sizes = np.fromiter(map(len, built.next), np.int64, len(built.next))
        words = np.fromiter(chain.from_iterable(built.next), np.int32, sizes.sum())
        targets = np.fromiter(chain.from_iterable(edges.values() for edges in built.next), np.int32, sizes.sum())
        order = np.lexsort((words, np.repeat(np.arange(len(sizes)), sizes)))
        self.first = _flat(np.append(0, np.cumsum(sizes)))
        self.words, self.targets = _flat(words[order]), _flat(targets[order])
        # Windows of one size that end in one state, and the items that hold them.
        ends = built.window_ends(width)
        groups = np.flatnonzero(np.append(True, (ends[1:, :2] != ends[:-1, :2]).any(1))[:len(ends)])
        self.end_state, self.end_size = _flat(ends[groups, 0]), _flat(ends[groups, 1])
        self.end_first, self.end_items = _flat(np.append(groups, len(ends))), _flat(ends[:, 2])
        # Shortest window that ends in each state or in one it links to; links are always shorter.
        own = np.full(len(sizes), never)
        np.minimum.at(own, ends[:, 0], ends[:, 1])
        least = own.tolist()
        for state in np.argsort(built.length, kind="stable")[1:].tolist():
            least[state] = min(least[state], least[built.link[state]])
        self.link, self.length, self.least = _flat(built.link), _flat(built.length), _flat(least)
        known = np.fromiter(built.ids, np.uint64, len(built.ids))
        order = np.argsort(known)
        self.known, self.number = known[order], order.astype(np.int32)
        self.maybe = np.zeros(1 << _TABLE_BITS, bool)
        self.maybe[self.known >> np.uint64(64 - _TABLE_BITS)] = True

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each word, -1 for words that no item has."""
        out = np.full(len(hashes), -1, np.int64)
        if len(self.known):
            at = np.flatnonzero(self.maybe[hashes >> np.uint64(64 - _TABLE_BITS)])
            place = np.minimum(np.searchsorted(self.known, hashes[at]), len(self.known) - 1)
            right = self.known[place] == hashes[at]
            out[at[right]] = self.number[place[right]]
        return out

    def runs(self, words: Words) -> Iterator[tuple[int, int, list[int]]]:
        """Text, first word and word numbers of each run of known words that can hold a window."""
        numbers = self.numbers(words.hashes)
        known = numbers >= 0
        begins = known.copy()
        begins[1:] &= ~known[:-1]
        edges = words.first[:-1]
        edges = edges[edges < len(known)]
        begins[edges] = known[edges]
        begins = np.flatnonzero(begins)
        stops = np.append(np.flatnonzero(~known), len(known))
        ends = stops[np.searchsorted(stops, begins)]
        ends = np.minimum(ends, np.append(begins[1:], len(known)))
        for k in np.flatnonzero(ends - begins >= self.shortest):
            text = int(np.searchsorted(words.first, begins[k], side="right")) - 1
            yield text, int(begins[k] - words.first[text]), numbers[begins[k]: ends[k]].tolist()

    def windows(self, run: list[int]) -> Iterator[tuple[int, int, array]]:
        """Each window in a run of word numbers: end, words and the numbers of the items that hold it."""
        state = length = 0
        first, words, targets = self.first, self.words, self.targets
        links, lengths, least, ends = self.link, self.length, self.least, self.end_state
        for end, word in enumerate(run, 1):
            while True:
                stop = first[state + 1]
                edge = bisect_left(words, word, first[state], stop)
                if edge < stop and words[edge] == word:
                    state = targets[edge]
                    length += 1
                    break
                if not state:
                    break
                state = links[state]
                length = lengths[state]
            if length >= least[state]:
                at = state
                while at:
                    group = bisect_left(ends, at)
                    while group < len(ends) and ends[group] == at:
                        if self.end_size[group] <= length:
                            yield end, self.end_size[group], self.end_items[self.end_first[group]: self.end_first[group + 1]]
                        group += 1
                    at = links[at]


def matchers(benchmark: DataFrame, width: int = WIDTH, block_words: int = BLOCK_WORDS) -> Iterator[Matcher]:
    """One automaton for each block of test items (``item_id, text``); at least one."""
    built, done = Builder(), 0
    for row in benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
                                "text").toLocalIterator():
        hashes = split_words(pa.array([row.text], pa.string()), ALPHANUMERIC).hashes.tolist()
        if done and done + len(hashes) > block_words:
            yield Matcher(built, width)
            built, done = Builder(), 0
        built.add(row.item_id, hashes)
        done += len(hashes)
    yield Matcher(built, width)


def _overlaps(column: pa.Array, matcher: Matcher) -> tuple[Words, dict[int, tuple[np.ndarray, set[str]]]]:
    """Words of the texts, and for each text with a window: which words are hit, and by which items."""
    words = split_words(column, ALPHANUMERIC)
    counts, found = words.counts, {}
    for text, start, run in matcher.runs(words):
        for end, size, items in matcher.windows(run):
            if text not in found:
                found[text] = np.zeros(counts[text], bool), set()
            found[text][0][start + end - size: start + end] = True
            found[text][1].update(matcher.item_ids[item] for item in items)
    return words, found


def _search(texts: DataFrame, blocks: list[Broadcast]) -> DataFrame:
    """``key, n_words, hit_words, items`` for each row of ``texts`` (``key`` of any type, ``text``).

    With several blocks, rows with the same key are taken for one.
    """
    kind = T.StructType([T.StructField("key", texts.schema["key"].dataType), T.StructField("n_words", T.LongType()),
                         T.StructField("hit_words", T.ArrayType(T.IntegerType())),
                         T.StructField("items", T.ArrayType(T.StringType()))])

    def scan(shared):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for some in slices(batch):
                    words, found = _overlaps(some.column("text"), shared.value)
                    hits, items = [[]] * some.num_rows, [[]] * some.num_rows
                    for text, (hit, ids) in found.items():
                        hits[text], items[text] = np.flatnonzero(hit).astype(np.int32), sorted(ids)
                    yield pa.RecordBatch.from_arrays([
                        some.column("key"), pa.array(words.counts.astype(np.int64)),
                        pa.array(hits, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))],
                        names=kind.names)
        return run

    every, *more = [texts.select("key", "text").mapInArrow(scan(block), kind) for block in blocks]
    if not more:
        return every
    for one in more:
        every = every.unionByName(one)
    return every.groupBy("key").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("hit_words")))).alias("hit_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))


def _number_rows(docs: DataFrame) -> DataFrame:
    """``row, doc``: the rows of ``docs`` as structs, stored with a key of their own."""
    return materialize(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")))


def find_overlaps(docs: DataFrame, benchmark: DataFrame, width: int = WIDTH,
                  block_words: int = BLOCK_WORDS) -> DataFrame:
    """``doc_id, n_words, hit_words, items``: positions of the hit words and ids of the items, both sorted.

    ``docs`` has ``doc_id`` (bigint) and ``text``; further columns are ignored. Null
    and empty texts have no words and no hits; items without words never occur.
    Every row of ``docs`` gives one row, also rows without an id or with the same one.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    blocks = [docs.sparkSession.sparkContext.broadcast(m) for m in matchers(benchmark, width, block_words)]
    if len(blocks) == 1:
        return _search(docs.withColumnRenamed("doc_id", "key"), blocks).withColumnRenamed("key", "doc_id")
    rows = _number_rows(docs).select(F.struct("row", "doc.doc_id").alias("key"), "doc.text")
    return _search(rows, blocks).select("key.doc_id", "n_words", "hit_words", "items")


def decontaminate(docs: DataFrame, benchmark: DataFrame, width: int = WIDTH, most_covered: float = MOST_COVERED,
                  block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` without passages of test items, all columns kept.

    Hit words are cut out of ``text`` with the separators up to the next word. A
    document of whose words more than ``most_covered`` are hit is dropped. Other
    rows, also those with null or empty text, stay as they are.
    """
    at = docs.columns.index("text")
    blocks = [docs.sparkSession.sparkContext.broadcast(m) for m in matchers(benchmark, width, block_words)]

    def search_and_cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in slices(batch, at):
                words, found = _overlaps(some.column(at), blocks[0].value)
                yield _cut(some, at, words, {text: hit for text, (hit, _) in found.items()}, most_covered)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.RecordBatch.from_arrays([*batch.column("doc").flatten(), batch.column("hit_words")],
                                              names=[*names, "hit_words"])
            for some in slices(rows, at):
                words, hits = split_words(some.column(at), ALPHANUMERIC), {}
                for text, places in enumerate(some.column(len(names))):
                    if places.is_valid:
                        hits[text] = np.zeros(words.counts[text], bool)
                        hits[text][places.values.to_numpy()] = True
                yield _cut(some.select(range(len(names))), at, words, hits, most_covered)

    if len(blocks) == 1:
        return docs.mapInArrow(search_and_cut, docs.schema)
    names, rows = docs.columns, _number_rows(docs)
    hits = _search(rows.select(F.col("row").alias("key"), "doc.text"), blocks).where(F.size("hit_words") > 0)
    return rows.join(hits, F.col("row") == F.col("key"), "left").select("doc", "hit_words").mapInArrow(cut, docs.schema)


def _cut(some: pa.RecordBatch, at: int, words: Words, hits: dict[int, np.ndarray], most_covered: float) -> pa.RecordBatch:
    """Rows without the hit words of their texts (column ``at``), and without the rows that are mostly hit."""
    if not hits:
        return some
    texts, keep = some.column(at).to_pylist(), np.ones(some.num_rows, bool)
    for text, hit in hits.items():
        keep[text] = hit.mean() <= most_covered
        begins = words.starts[words.first[text]: words.first[text + 1]]
        texts[text] = _without(texts[text].encode(), begins - words.starts[words.first[text]], hit)
    columns = some.columns
    columns[at] = pa.array(texts, some.column(at).type)
    return pa.RecordBatch.from_arrays(columns, schema=some.schema).filter(pa.array(keep))


def _without(text: bytes, begins: np.ndarray, hit: np.ndarray) -> str:
    """``text`` without its hit words; ``begins`` counts bytes from the first word."""
    lead = next(k for k, byte in enumerate(text) if ALPHANUMERIC.inside[byte])
    edges = np.append(begins + lead, len(text))
    kept = [text[:lead]]
    kept += [text[edges[k]: edges[k + 1]] for k in np.flatnonzero(~hit)]
    return b"".join(kept).decode()


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, how much of it repeats test items, and a digest of which items."""
    found = find_overlaps(spark.read.parquet(table_path(tables_dir, "documents")),
                          spark.read.parquet(table_path(tables_dir, "benchmark")))
    hits = F.size("hit_words").cast("long")
    return found.select("doc_id", "n_words", hits.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (hits > 0).alias("contaminated"))

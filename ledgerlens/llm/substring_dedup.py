"""Removal of word passages that occur more than once anywhere in a corpus.

A window of ``width`` consecutive words is repeated if the same words start at
another place, in the same text or in another. Every word covered by a repeated
window goes, at all of its places.

Two passes keep the exact grouping small:

1. Every task counts its windows in a count-min sketch whose counters stop at
   two. The sketches are merged slice by slice. A merged counter is never below
   the true count, so a window whose counters include a one is certainly unique.
2. A second pass sends on only the windows that the sketch takes for repeated.
   These are grouped exactly, by a 96-bit hash of their words. A window found
   twice within one task's piece is settled there and sent once for the others'
   sake, so a passage that a third of all documents share does not pile up under
   one key.

The sketch has a fixed size. A corpus beyond its capacity (about a billion
windows at the default) still gives exact results, but more windows that are
unique reach the grouping.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.words import SPACED, mix, slices, split_words, window_hashes
from ledgerlens.session import shuffle_partitions, table_path

WIDTH = 35
SKETCH_ROWS = 2
LOG2_CELLS = 29
LOG2_SLICES = 6
BUFFERED = 2_000_000
"""Windows that a task gathers before it sends a part of its sketch."""


def pack(values: np.ndarray) -> bytes:
    """Compressed numbers, first bytes first; high bytes are mostly alike and take little."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(data: bytes, n: int, kind: type) -> np.ndarray:
    """The ``n`` numbers in ``data``."""
    size = n * np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(-1, n).T).view(kind).ravel()


def _cells(hashes: np.ndarray, row: int, log2_cells: int) -> np.ndarray:
    """Counter of each hash in one row of the sketch."""
    return (hashes >> np.uint64(32 * row + 32 - log2_cells)).astype(np.uint32) & np.uint32((1 << log2_cells) - 1)


def _sketch(width: int, log2_cells: int):
    """Task function: texts to parts of the sketch, as sorted counters seen once and seen again."""
    log2_slice = log2_cells - LOG2_SLICES

    def parts(gathered: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        hashes = np.concatenate(gathered)
        for row in range(SKETCH_ROWS):
            cells = np.sort(_cells(hashes, row, log2_cells))
            again = np.zeros(len(cells), bool)
            again[1:] = cells[1:] == cells[:-1]
            out: dict[str, list] = {"row": [], "slice": [], "twice": [], "size": [], "cells": []}
            for twice, own in ((False, cells[~again]), (True, np.unique(cells[again]))):
                edges = np.searchsorted(own, np.arange((1 << LOG2_SLICES) + 1, dtype=np.uint64) << np.uint64(log2_slice))
                for k in range(1 << LOG2_SLICES):
                    if edges[k] < edges[k + 1]:
                        gaps = np.diff(own[edges[k]: edges[k + 1]], prepend=np.uint32(k << log2_slice))
                        for name, value in zip(out, (row, k, twice, len(gaps), pack(gaps))):
                            out[name].append(value)
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
                ("row", pa.int32()), ("slice", pa.int32()), ("twice", pa.bool_()), ("size", pa.int32()),
                ("cells", pa.binary())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, n = [], 0
        for batch in batches:
            for some in slices(batch):
                hashes, _ = window_hashes(split_words(some.column("text"), SPACED), width)
                gathered.append(hashes)
                n += len(hashes)
                if n >= BUFFERED:
                    yield from parts(gathered)
                    gathered, n = [], 0
        if n:
            yield from parts(gathered)

    return run


def _merge(log2_cells: int):
    """Task function: sorted parts of slices of the sketch to one bit per counter, set if it reached two."""
    log2_slice = log2_cells - LOG2_SLICES

    def merged(key: tuple[int, int], twice: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"row": [key[0]], "slice": [key[1]], "bits": [pack(np.packbits(twice))]}, schema=pa.schema([
            ("row", pa.int32()), ("slice", pa.int32()), ("bits", pa.binary())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, once, twice = None, np.zeros(1 << log2_slice, bool), np.zeros(1 << log2_slice, bool)
        for batch in batches:
            for k in range(batch.num_rows):
                part = {name: batch.column(name)[k].as_py() for name in batch.schema.names}
                key = part["row"], part["slice"]
                if key != last:
                    if last:
                        yield merged(last, twice)
                    last, once[:], twice[:] = key, False, False
                cells = np.cumsum(unpack(part["cells"], part["size"], np.uint32), dtype=np.int64)
                if not part["twice"]:
                    twice[cells] |= once[cells]
                    once[cells] = True
                else:
                    twice[cells] = True
        if last:
            yield merged(last, twice)

    return run


class Sketch:
    """One bit for each counter of the merged sketch, set if it reached two, in compressed slices.

    Only one slice at a time is unpacked, so a task needs little more than the compressed slices.
    """

    def __init__(self, parts: dict[tuple[int, int], bytes], log2_cells: int) -> None:
        self.parts, self.log2_cells = parts, log2_cells

    def repeated(self, hashes: np.ndarray) -> np.ndarray:
        """Numbers of the hashes that may occur more than once, in rising order."""
        log2_slice = self.log2_cells - LOG2_SLICES
        at = np.arange(len(hashes))
        for row in range(SKETCH_ROWS):
            cells = _cells(hashes[at], row, self.log2_cells)
            order = np.argsort(cells >> np.uint32(log2_slice), kind="stable")
            edges = np.searchsorted(cells[order] >> np.uint32(log2_slice), np.arange((1 << LOG2_SLICES) + 1))
            stay = np.zeros(len(at), bool)
            for k in range(1 << LOG2_SLICES):
                own = order[edges[k]: edges[k + 1]]
                if len(own) and (row, k) in self.parts:
                    bits = unpack(self.parts[row, k], 1 << (log2_slice - 3), np.uint8)
                    cell = cells[own] & np.uint32((1 << log2_slice) - 1)
                    stay[own] = bits[cell >> np.uint32(3)] & (np.uint8(128) >> (cell & np.uint32(7)).astype(np.uint8)) != 0
            at = at[stay]
        return at


def count_windows(texts: DataFrame, width: int = WIDTH, log2_cells: int = LOG2_CELLS) -> Sketch:
    """Merged sketch of all windows.

    It has at most ``SKETCH_ROWS * 2**log2_cells`` bits for any corpus, which bounds
    what reaches the driver and is broadcast from there.
    """
    parts = texts.select("text").mapInArrow(_sketch(width, log2_cells),
                                            "row int, slice int, twice boolean, size int, cells binary")
    merged = parts.repartition(shuffle_partitions(texts.sparkSession), "row", "slice").sortWithinPartitions("row", "slice").mapInArrow(
        _merge(log2_cells), "row int, slice int, bits binary")
    return Sketch({(row, k): bytes(bits) for row, k, bits in merged.collect()}, log2_cells)


WINDOW_COLUMNS = {"h1": np.int64, "h2": np.int32, "place": np.int64, "check": np.int32, "start": np.int32, "n": np.int8}
"""A window's hash in two parts, its row in two parts, its first word, and how often it occurs as far as its sender knows."""


def _candidates(sketch, width: int, n_parts: int):
    """Task function: texts to the windows that may be repeated, packed by hash range."""
    schema = pa.schema([("part", pa.int32()), ("size", pa.int32()), *[(c, pa.binary()) for c in WINDOW_COLUMNS]])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in slices(batch):
                words = split_words(some.column("text"), SPACED)
                hashes, at = window_hashes(words, width)
                kept = sketch.value.repeated(hashes)
                if not len(kept):
                    continue
                hashes, at = hashes[kept], at[kept]
                second = _second(words, width, at)
                order = np.argsort(hashes, kind="stable")
                hashes, second, at = hashes[order], second[order], at[order]
                same = np.zeros(len(at) + 1, bool)
                same[1:-1] = (hashes[1:] == hashes[:-1]) & (second[1:] == second[:-1])
                settled = same[1:] | same[:-1]
                first = settled & ~same[:-1]
                # Settled places need no company under their key: each gets a key of its own.
                keys = np.where(settled, mix(hashes + np.arange(1, len(at) + 1, dtype=np.uint64)), hashes)
                text = np.searchsorted(words.first, at, side="right") - 1
                places, checks = (some.column(c).to_numpy(zero_copy_only=False)[text] for c in ("place", "check"))
                # One more row for each settled window tells other tasks that it is repeated.
                more = int(first.sum())
                columns = [np.concatenate(pair) for pair in (
                    (keys, hashes[first]), (second, second[first]), (places, np.zeros(more, np.int64)), (checks, np.zeros(more, np.int32)),
                    ((at - words.first[text]).astype(np.int32), np.full(more, -1, np.int32)),
                    (np.where(settled, 2, 1).astype(np.int8), np.full(more, 2, np.int8)))]
                part = ((columns[0] >> np.uint64(32)) * np.uint64(n_parts) >> np.uint64(32)).astype(np.int32)
                # In reading order, neighbours share most of their place.
                order = np.lexsort((columns[4], columns[3], columns[2], part))
                edges = np.searchsorted(part[order], np.arange(n_parts + 1))
                groups = [order[a:b] for a, b in zip(edges[:-1], edges[1:])]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.arange(n_parts, dtype=np.int32)), pa.array(np.diff(edges).astype(np.int32)),
                    *[pa.array([pack(c[g]) if len(g) else b"" for g in groups], pa.binary()) for c in columns]],
                    schema=schema)

    return run


def _windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: packed windows to rows."""
    for batch in batches:
        for group in batch.to_pylist():
            if group["size"]:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(unpack(group[c], group["size"], kind)) for c, kind in WINDOW_COLUMNS.items()],
                    names=list(WINDOW_COLUMNS))


def _repeated(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: windows sorted by hash to the places of those that occur more than once."""
    rest = [np.zeros(0, kind) for kind in WINDOW_COLUMNS.values()]
    for batch in chain(batches, [None]):
        if batch is not None:
            rest = [np.concatenate([a, b.to_numpy(zero_copy_only=False)]) for a, b in zip(rest, batch.columns)]
        h1, h2, place, check, start, n = rest
        if not len(h1):
            continue
        runs = np.flatnonzero(np.append(True, (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])))
        # The last run may go on in the next batch.
        end = len(h1) if batch is None else int(runs[-1])
        rest = [c[end:] for c in rest]
        runs = runs[runs < end]
        if len(runs):
            total = np.add.reduceat(n[:end].astype(np.int64), runs)
            found = np.repeat(total > 1, np.diff(np.append(runs, end))) & (start[:end] >= 0)
            yield pa.RecordBatch.from_arrays([pa.array(column[:end][found]) for column in (place, check, start)],
                                             names=["place", "check", "start"])


def _second(words, width: int, at: np.ndarray) -> np.ndarray:
    """32 more bits for the windows that start at the words ``at``."""
    hashes, places = window_hashes(words, width, salt=0x51ED270B)
    return hashes[np.searchsorted(places, at)].astype(np.uint32).view(np.int32)


def _cut(width: int):
    """Task function: texts with the first words of their repeated windows to what is left of them."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                        ("kept_text", pa.string())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in slices(batch):
                total, removed, kept = [], [], []
                for text, starts in zip(some.column("text").cast(pa.binary()), some.column("starts")):
                    words = (text.as_py() or b"").split()
                    total.append(len(words))
                    gone = 0
                    if starts.is_valid and words:
                        at = starts.values.to_numpy()
                        steps = np.zeros(len(words) + 1, np.int32)
                        np.add.at(steps, np.minimum(at, len(words)), 1)
                        np.add.at(steps, np.minimum(at + width, len(words)), -1)
                        stay = np.cumsum(steps[:-1]) == 0
                        gone = len(words) - int(stay.sum())
                        words = compress(words, stay.tolist())
                    removed.append(gone)
                    kept.append(b" ".join(words))
                yield pa.RecordBatch.from_arrays([
                    some.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                    pa.array(kept, pa.binary()).cast(pa.string())], schema=schema)

    return run


def remove_repeated_passages(docs: DataFrame, width: int = WIDTH, log2_cells: int = LOG2_CELLS) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text`` of every row of ``docs`` (``doc_id`` bigint, ``text`` string).

    Words are what white space separates; ``kept_text`` joins those left by single
    spaces. A null or empty text has no words and an empty result. A text of fewer
    than ``width`` words has no window and stays whole. Repeated rows count as two
    places, so their windows go from both, and so do rows without an id. Further columns
    are ignored.
    """
    spark = docs.sparkSession
    # Rows that agree in id and text lose the same words, so both together may stand for a row.
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.select("doc_id", "text", F.coalesce("doc_id", F.xxhash64("text")).alias("place"), F.hash("text").alias("check"))
    sketch = spark.sparkContext.broadcast(count_windows(docs, width, log2_cells))
    n = shuffle_partitions(spark)
    packed = docs.select("text", "place", "check").mapInArrow(
        _candidates(sketch, width, 4 * n), "part int, size int, " + ", ".join(f"{c} binary" for c in WINDOW_COLUMNS))
    windows = packed.where("size > 0").repartition(n, "part").mapInArrow(
        _windows, "h1 long, h2 int, place long, check int, start int, n byte")
    starts = windows.sortWithinPartitions("h1", "h2").mapInArrow(_repeated, "place long, check int, start int").groupBy(
        "place", "check").agg(F.collect_list("start").alias("starts"))
    return docs.join(starts, ["place", "check"], "left").select("doc_id", "text", "starts").mapInArrow(
        _cut(width), "doc_id long, n_words long, n_removed long, kept_text string")


def substring_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words removed from each document as part of repeated passages, and a digest of what stays."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed",
                                                 F.sha2("kept_text", 256).alias("kept_sha256"))

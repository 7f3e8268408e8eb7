"""Periodic runs: stretches of a text in which the same few words follow each other again and again.

A run is a stretch of words with smallest period ``q`` (words ``q`` apart are equal)
that spans at least ``MIN_PERIODS`` periods and cannot be made longer on either side.
Collapsing a text keeps the first period of each run.

The search goes over the scales ``L = 1, 2, 4, ...``; the scale ``L`` finds the periods
from ``L`` to ``2L - 1``. A run of such a period holds a whole aligned block of ``L``
words and the same words again one period later. For each block, the sum of squared
differences to every stretch that starts ``L`` to ``2L - 1`` words later comes from one
convolution. It is a number-theoretic transform modulo a prime, so nothing is rounded:
equal words always give zero. Each zero is a distance, and the stretch around it is
then measured on the words themselves, which also refutes a sum that only happens to be
a multiple of the prime.

Two tests save work without losing a run. Every word of a block must come again within
``2L`` words. And a block that lies together with its second occurrence in a run of a
smaller period cannot show a longer one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.words import SPACED, Words, mix, slices, split_words

MIN_PERIODS = 4
MIN_WORDS = 6
PRIME = 2013265921
"""A prime of the form k * 2^27 + 1: it has roots of unity for transforms of up to 2^27 words, more than a text can hold."""
ROOT = 31
CHUNK = 1 << 19
"""Numbers transformed at a time."""


@lru_cache(maxsize=None)
def _twiddles(half: int, inverse: bool) -> np.ndarray:
    """The powers ``0 .. half-1`` of a root of unity of order ``2 * half``, or of its inverse."""
    root = pow(ROOT, (PRIME - 1) // (2 * half), PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    out = np.ones(1, np.uint64)
    while len(out) < half:
        out = np.concatenate([out, out * np.uint64(pow(root, len(out), PRIME)) % np.uint64(PRIME)])
    return out


def transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row, with the results in bit-reversed order."""
    n, half = rows.shape[1], rows.shape[1] // 2
    while half:
        parts = rows.reshape(len(rows), n // (2 * half), 2, half)
        low, high = parts[:, :, 0], parts[:, :, 1]
        rows = np.stack([(low + high) % np.uint64(PRIME),
                         (low + np.uint64(PRIME) - high) * _twiddles(half, False) % np.uint64(PRIME)], axis=2)
        half //= 2
    return rows.reshape(-1, n)


def restore(rows: np.ndarray) -> np.ndarray:
    """Inverse of ``transform``."""
    n, half = rows.shape[1], 1
    while half < n:
        parts = rows.reshape(len(rows), n // (2 * half), 2, half)
        low, high = parts[:, :, 0], parts[:, :, 1] * _twiddles(half, True) % np.uint64(PRIME)
        rows = np.stack([(low + high) % np.uint64(PRIME), (low + np.uint64(PRIME) - high) % np.uint64(PRIME)], axis=2)
        half *= 2
    return rows.reshape(-1, n) * np.uint64(pow(n, -1, PRIME)) % np.uint64(PRIME)


def block_matches(values: np.ndarray, squares: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks that occur again, as start and distance, for all distances from ``size`` to ``2 * size - 1``.

    ``values`` are residues and must go on for ``3 * size`` places after each start;
    ``squares`` are the sums of the squares of the values before each place.
    """
    at, distance = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    step = max(1, CHUNK // (2 * size))
    for low in range(0, len(starts), step):
        some = starts[low: low + step]
        own = np.zeros((len(some), 2 * size), np.uint64)
        own[:, :size] = values[some[:, None] + np.arange(size - 1, -1, -1)]
        later = values[some[:, None] + np.arange(size, 3 * size)]
        later[:, -1] = 0
        products = restore(transform(own) * transform(later) % np.uint64(PRIME))[:, size - 1: 2 * size - 1]
        begin = some[:, None] + np.arange(size, 2 * size)
        total = (squares[some + size] - squares[some])[:, None] + squares[begin + size] - squares[begin]
        row, shift = np.nonzero(total % np.uint64(PRIME) == 2 * products % np.uint64(PRIME))
        at.append(some[row])
        distance.append(shift + size)
    return np.concatenate(at), np.concatenate(distance)


def _next_places(words: Words, ends: np.ndarray) -> np.ndarray:
    """How far on each word comes again in its text; a number beyond any text if it does not."""
    n = len(words.hashes)
    order = np.argsort(words.hashes, kind="stable")
    again = words.hashes[order[1:]] == words.hashes[order[:-1]]
    following = np.full(n, n, np.int64)
    following[order[:-1][again]] = order[1:][again]
    return np.where(following < ends, following - np.arange(n), 1 << 60)


def _stretches(hashes: np.ndarray, begins: np.ndarray, ends: np.ndarray, at: np.ndarray, period: np.ndarray,
               size: int) -> list[tuple[int, int, int]]:
    """Whole stretches around the matches ``at``, as start, end and period, if they are long enough."""

    def same(place: np.ndarray) -> np.ndarray:
        inside = (place >= begins) & (place + period < ends)
        return inside & (hashes[np.where(inside, place, 0)] == hashes[np.where(inside, place + period, 0)])

    # A stretch of four periods goes on for a whole period on one side of the block.
    likely = same(at) & ((same(at - 1) & same(at - period)) | (same(at + size) & same(at + size + period - 1)))
    at, period, begins, ends = at[likely], period[likely], begins[likely], ends[likely]
    order = np.lexsort((at, period, begins))
    at, period, begins, ends = at[order], period[order], begins[order], ends[order]
    groups = np.flatnonzero(np.append(True, (period[1:] != period[:-1]) | (begins[1:] != begins[:-1]))) if len(at) else []
    found = []
    for low, high in zip(groups, [*groups[1:], len(at)]):
        p, begin, end = int(period[low]), int(begins[low]), int(ends[low])
        breaks = np.flatnonzero(hashes[begin: end - p] != hashes[begin + p: end])
        breaks = np.concatenate([[-1], breaks, [end - begin - p]])
        for k in np.unique(np.searchsorted(breaks, at[low:high] - begin)):
            first, last = begin + int(breaks[k - 1]) + 1, begin + int(breaks[k]) + p
            if last - first >= max(MIN_WORDS, MIN_PERIODS * p):
                found.append((first, last, p))
    return found


def find_runs(words: Words) -> np.ndarray:
    """All runs of the texts as rows ``start, end, period``, in reading order; places count over all texts."""
    n, longest = len(words.hashes), int(words.counts.max(initial=0))
    runs: dict[tuple[int, int], int] = {}
    text = np.repeat(np.arange(len(words.counts)), words.counts)
    ends = words.first[1:][text]
    reach, size = _next_places(words, ends) if n else np.zeros(0, np.int64), 1
    padding = mix(np.arange(1, longest + 3, dtype=np.uint64))
    values = np.concatenate([words.hashes, padding]) % np.uint64(PRIME)
    squares = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * values % np.uint64(PRIME), dtype=np.uint64)])
    while MIN_PERIODS * size <= longest:
        # How far the runs that start up to each place go: all of smaller periods than those sought now.
        covered = np.zeros(n, np.int64)
        for start, end in runs:
            covered[start] = max(covered[start], end)
        covered = np.maximum.accumulate(covered)
        blocks = np.flatnonzero(reach < 2 * size) * size
        blocks = blocks[(blocks + 2 * size <= ends[blocks]) & (blocks + 3 * size > covered[blocks])]
        at, period = block_matches(values, squares, blocks, size)
        fresh = at + size + period > covered[at]
        at, period = at[fresh], period[fresh]
        for start, end, p in _stretches(words.hashes, words.first[text[at]], ends[at], at, period, size):
            # A multiple of a period that was found at a smaller scale gives the same stretch.
            runs.setdefault((start, end), p)
        reach = reach[: len(reach) // 2 * 2].reshape(-1, 2).max(axis=1)
        size *= 2
    out = np.array([(start, end, p) for (start, end), p in runs.items()], np.int64).reshape(-1, 3)
    return out[np.lexsort((out[:, 2], out[:, 0]))]


RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _collapse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: texts to their runs and to what is left when each run keeps one period."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("runs", RUN_TYPE), ("collapsed_text", pa.string())])
    for batch in batches:
        for some in slices(batch, limit=1 << 20):
            words = split_words(some.column("text"), SPACED)
            runs = find_runs(words)
            edges = np.searchsorted(runs[:, 0], words.first)
            gone = np.zeros(len(words.hashes) + 1, np.int32)
            np.add.at(gone, runs[:, 0] + runs[:, 2], 1)
            np.add.at(gone, runs[:, 1], -1)
            stay = np.cumsum(gone[:-1]) == 0
            texts = []
            for k, text in enumerate(some.column("text").cast(pa.binary()).to_pylist()):
                own = (text or b"").split()
                if edges[k] < edges[k + 1]:
                    own = compress(own, stay[words.first[k]: words.first[k + 1]].tolist())
                texts.append(b" ".join(own))
            places = runs[:, 0] - np.repeat(words.first[:-1], np.diff(edges))
            rows = pa.StructArray.from_arrays([pa.array(places), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])],
                                              fields=list(RUN_TYPE.value_type))
            yield pa.RecordBatch.from_arrays([
                some.column("doc_id"), pa.array(words.counts, pa.int64()),
                pa.ListArray.from_arrays(pa.array(edges, pa.int32()), rows, type=RUN_TYPE),
                pa.array(texts, pa.binary()).cast(pa.string())], schema=schema)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, runs, collapsed_text`` of every row of ``docs`` (``doc_id`` bigint, ``text`` string).

    Words are what white space separates, numbered from 0. ``runs`` lists start, length
    and period of each run by start, then period. ``collapsed_text`` joins the words by
    single spaces, without those that come after the first period of a run. A null or
    empty text has no words, no runs and an empty result. Each row is handled on its
    own, so repeated rows and rows without an id give a row each; further columns are
    ignored. A text of any length is searched whole, within one task.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _collapse, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed_text string")


def summarize_runs(docs: DataFrame) -> DataFrame:
    """The longest run of each document, and digests of all its runs and of its collapsed text.

    Of equally long runs the first counts, then the one with the smaller period. All
    four columns of a longest run are null where there is none.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    found = collapse_runs(docs).withColumn("longest", longest)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"))

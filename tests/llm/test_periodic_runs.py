"""Periodic runs against a search that tries every period."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa

from ledgerlens.llm import periodic_runs
from ledgerlens.llm.words import SPACED, split_words


def all_runs(words):
    """Start, length and period of each run, by comparing words at every distance."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        k = 0
        while k + q < len(words):
            start = k
            while k + q < len(words) and words[k] == words[k + q]:
                k += 1
            length = k + q - start
            smaller = any(words[start: start + length - r] == words[start + r: start + length] for r in range(1, q))
            if k > start and length >= max(6, 4 * q) and not smaller:
                found.append((start, length, q))
            k += 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive_text(draw):
    words = []
    for _ in range(draw.randrange(5)):
        root = draw.choices("abc"[: draw.randrange(1, 4)], k=draw.randrange(1, 13))
        words += (root * draw.randrange(1, 9))[: draw.randrange(1, 90)]
        words += draw.choices("abcdefgh", k=draw.randrange(6))
    return " ".join(words)


def test_runs_of_random_texts():
    draw = random.Random(3)
    for _ in range(200):
        texts = [repetitive_text(draw) for _ in range(draw.randrange(1, 6))]
        words = split_words(pa.array(texts), SPACED)
        runs = periodic_runs.find_runs(words)
        for text, first, last in zip(texts, words.first[:-1], words.first[1:]):
            found = [(s - first, e - s, p) for s, e, p in runs.tolist() if first <= s < last]
            assert found == all_runs(text.split()), text


def test_long_texts_are_searched_whole():
    root = [f"w{k}" for k in range(40_000)]
    for text, run in ((["x"] * 1_000_000, [0, 1_000_000, 1]), (["start"] + root * 5, [1, 200_001, 40_000])):
        assert periodic_runs.find_runs(split_words(pa.array([" ".join(text)]), SPACED)).tolist() == [run]


def test_summary_of_odd_rows(spark):
    rows = [(1, None), (1, ""), (None, "a b " * 4 + "a"), (2, "a\tb\n" * 4), (2, "a\tb\n" * 4), (3, "x x x x x x y y y y y y"),
            (4, "x x x x x")]
    docs = spark.createDataFrame([(*r, "own", 7) for r in rows], "doc_id long, text string, runs string, length int")
    found = sorted(periodic_runs.summarize_runs(docs).collect(), key=lambda r: (r.doc_id or 0, r.n_runs))
    assert [(r.doc_id, r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in found] == [
        (None, 1, 0, 9, 2, 4500), (1, 0, None, None, None, None), (1, 0, None, None, None, None),
        (2, 1, 0, 8, 2, 4000), (2, 1, 0, 8, 2, 4000), (3, 2, 0, 6, 1, 6000), (4, 0, None, None, None, None)]
    digests = [(b"0,9,2\n", b"a b"), (b"", b""), (b"", b""), (b"0,8,2\n", b"a b"), (b"0,8,2\n", b"a b"),
               (b"0,6,1\n6,6,1\n", b"x y"), (b"", b"x x x x x")]
    assert [(r.runs_sha256, r.collapsed_sha256) for r in found] == [
        tuple(hashlib.sha256(part).hexdigest() for part in pair) for pair in digests]
    assert periodic_runs.summarize_runs(docs.limit(0)).count() == 0

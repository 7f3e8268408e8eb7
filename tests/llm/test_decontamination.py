"""The search for test items against a plain search for each window, and what a full block of items takes."""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa

from ledgerlens.llm.decontamination import Builder, Matcher, _overlaps, find_overlaps
from ledgerlens.llm.words import ALPHANUMERIC, split_words


def brute_overlap(text, items, width):
    words, hit, held = (text or "").lower().split(), set(), set()
    for item_id, item in items:
        item = (item or "").lower().split()
        size = min(width, len(item))
        windows = {tuple(item[k:k + size]) for k in range(len(item) - size + 1)} if size else set()
        for k in range(len(words) - size + 1):
            if tuple(words[k:k + size]) in windows:
                hit.update(range(k, k + size))
                held.add(item_id)
    return len(words), sorted(hit), sorted(held)


def random_text(rng, longest):
    return " ".join(rng.choice(["a", "b", "C", "d1"], rng.integers(0, longest)))


def matcher(items, width):
    built = Builder()
    for item_id, text in items:
        built.add(item_id, split_words(pa.array([text], pa.string()), ALPHANUMERIC).hashes.tolist())
    return Matcher(built, width)


def test_random_texts_match_a_plain_search():
    rng = np.random.default_rng(11)
    for case in range(400):
        width = int(rng.integers(2, 6))
        items = [(f"i{k}", random_text(rng, 12)) for k in range(rng.integers(0, 7))] + [("null", None)]
        texts = [random_text(rng, 30) for _ in range(5)] + ["", None, "a other words b"]
        words, found = _overlaps(pa.array(texts, pa.string()), matcher(items, width))
        for k, text in enumerate(texts):
            hit, held = found.get(k, (np.zeros(0, bool), set()))
            assert (words.counts[k], np.flatnonzero(hit).tolist(), sorted(held)) == brute_overlap(text, items, width), case


def test_blocks_of_items_and_a_long_text(spark):
    rng = np.random.default_rng(12)
    items = [(f"i{k}", random_text(rng, 15)) for k in range(12)]
    texts = [random_text(rng, 40) for _ in range(20)] + ["x" * 1_500_000 + " " + items[0][1] + " zz" * 400_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for block_words in (10, 1000):
        got = {r.doc_id: (r.n_words, r.hit_words, r["items"]) for r in find_overlaps(docs, benchmark, 4, block_words).collect()}
        assert got == {k: brute_overlap(text, items, 4) for k, text in enumerate(texts)}


def test_finished_automaton_is_small():
    rng = np.random.default_rng(13)
    built = Builder()
    for k in range(1000):
        built.add(f"item-{k}", (rng.zipf(1.3, 100) % 20_000).astype(np.uint64).tolist())
    table = 1 << 20  # fixed size, whatever the number of words
    assert len(pickle.dumps(Matcher(built, 10))) - table < 100 * 100_000

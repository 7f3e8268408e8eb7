"""Corpus operators against plain versions, on rows made for the test."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import decontamination, encodings, near_duplicates, packing, quality_classifier, quality_rules
from ledgerlens.llm import substring_dedup, token_counts, toxicity, warc

SCHEMA = "doc_id long, text string, n_words string"


def corpus(spark, texts):
    """Texts numbered from 0, with a further column whose name an operator also uses."""
    return spark.createDataFrame([(k, t, "own") for k, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    words = [f"w{k}" for k in range(300)] + ["Ünë,", "x-y", "日本"]
    shared = draw.choices(words, k=60)
    out = [None, "", "  \n ", "one", "a b a b a b a b"]
    for k in range(60):
        own = draw.choices(words, k=draw.randrange(3, 400))
        if k % 4 == 0:
            own[1:1] = shared
        out.append((" " if k % 3 else "\n").join(own))
    out += [out[7], out[8].replace(" ", "\t"), out[9] + " end", " ".join(["again"] * 90)]
    return out


def test_repeated_passages(spark, texts):
    width, words = 35, [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    counts = Counter(tuple(w[k: k + width]) for w in words for k in range(len(w) - width + 1))
    found = {r.doc_id: r for r in substring_dedup.remove_repeated_passages(corpus(spark, texts), log2_cells=16).collect()}
    assert len(found) == len(texts)
    for doc_id, own in enumerate(words):
        gone = {k + i for k in range(len(own) - width + 1) if counts[tuple(own[k: k + width])] > 1 for i in range(width)}
        assert (found[doc_id].n_words, found[doc_id].n_removed) == (len(own), len(gone))
        assert found[doc_id].kept_text == " ".join(w for k, w in enumerate(own) if k not in gone)


def test_near_duplicates(spark, texts):
    bags = []
    for text in texts:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        bags.append(Counter(tuple(words[k: k + 5]) for k in range(max(1, len(words) - 4))) if words else Counter())
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            shared = (bags[a] & bags[b]).total()
            if shared and shared >= 0.8 * (bags[a] | bags[b]).total():
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    found = near_duplicates.near_duplicate_classes(corpus(spark, texts)).collect()
    assert {r.doc_id: r.class_id for r in found} == dict(enumerate(label))


def test_signatures_estimate_weighted_similarity():
    bags = [{1: 8, 2: 1, 3: 5}, {1: 4, 2: 1, 4: 3}]
    text = np.array([k for k, bag in enumerate(bags) for _ in bag])
    shingle = near_duplicates.mix(np.array([s for bag in bags for s in bag], np.uint64))
    times = near_duplicates.signatures(text, shingle, np.array([n for bag in bags for n in bag.values()]), 2, 4000)
    assert abs((times[0] == times[1]).mean() - 5 / 17) < 0.04


def test_late_links_join_classes():
    bag = [np.array([[k, 1] for k in range(a, a + 20)], np.uint64).tobytes() for a in (0, 2, 4, 100)]
    found = near_duplicates.joining_links([5, 6, 7, 8], [5, 6, 7, 8], bag, 0.8)
    assert sorted(tuple(sorted(pair)) for pair in found) == [(5, 6), (6, 7)]


def test_benchmark_passages(spark):
    item = [f"q{k}" for k in range(14)]
    benchmark = spark.createDataFrame([("long", " ".join(item)), ("short", "Tiny item!"), ("none", None)],
                                      "item_id string, text string")
    docs = corpus(spark, ["x, " + ", ".join(item[2:13]).upper() + ". y z a b c", "a tiny ITEM b", " ".join(item[:9]), None,
                          " ".join(item)])
    for block in (1000, 3):
        found = {r.doc_id: r for r in decontamination.find_overlaps(docs, benchmark, block_words=block).collect()}
        assert [len(found[k].hit_words) for k in range(5)] == [11, 2, 0, 0, 14]
        assert [found[k]["items"] for k in range(5)] == [["long"], ["short"], [], [], ["long"]]
    kept = decontamination.decontaminate(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id: r.text for r in kept.collect()} == {0: "x, y z a b c", 1: "a b", 2: " ".join(item[:9]), 3: None}


def test_blocks_of_benchmark_items_do_not_change_what_is_cut(spark):
    long, other = [f"q{k}" for k in range(30)], [f"z{k}" for k in range(60)]
    benchmark = spark.createDataFrame([("middle", " ".join(long[9:21])), ("long", " ".join(long)), ("other", " ".join(other))],
                                      "item_id string, text string").coalesce(1)
    rest = [f"own{k}" for k in range(50)]
    texts = [" ".join([*rest, *long]), " ".join([*other, *long, *rest[:10]]), None, "", " ".join(rest)]
    docs = corpus(spark, texts).union(spark.createDataFrame([(None, texts[0], "own"), (0, texts[0], "own")], SCHEMA))
    left = " ".join(rest)
    for block in (1000, 20):
        kept = decontamination.decontaminate(docs, benchmark, block_words=block)
        assert kept.columns == docs.columns
        assert Counter((r.doc_id, r.text and r.text.strip(), r.n_words) for r in kept.collect()) == Counter(
            [(0, left, "own"), (0, left, "own"), (None, left, "own"), (2, None, "own"), (3, "", "own"), (4, left, "own")])


def test_packing_gives_every_id_once(spark, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    tokenizer, texts = Tokenizer.from_file(path), [*texts, "it's <|endoftext|> 12345  \n\n x"]
    whole = {k: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for k, t in enumerate(texts)}
    pieces = packing.pack(corpus(spark, texts), path, length=64).orderBy("sequence_id", "offset").collect()
    found, at = {k: [] for k in whole}, 0
    for p in pieces:
        assert (p.sequence_id * 64 + p.offset, p.start) == (at, len(found[p.doc_id]))
        found[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
        at += p.length
    assert found == whole


def test_token_ids_of_texts_with_long_runs():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], encodings.VOCABULARY)
    with open(path, "rb") as file:
        encoding, tokenizer = encodings.load_encoding(file.read()), Tokenizer.from_file(path)
    million = 1_000_000
    for text in (" " * million, "a" * million, "x" + "\n" * million + "y", "x " + "\u3000 " * million + " y", " " * million + "<|endoftext|>",
                 "<|endoftext|>" + " \n" * million + "<|endoftext|> z", "\x1c" * 20_000 + " " * 20_000 + "!"):
        assert encodings.encode_with_special(encoding, text) == tokenizer.encode(text, add_special_tokens=False).ids
    tokenizer.encode_special_tokens = True
    text = "a <|endoftext|>" + " " * million + "<|endoftext|>"
    assert encodings.encode(encoding, text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_token_counts_are_greedy(spark):
    pieces = ["▁", "▁a", "▁ab", "abc", "b", "cd", "cde", "bcdx", "a", "c", "d"]
    counter = token_counts.PieceCounter(pieces)

    def plain(word):
        word, n = "▁" + word, 0
        while word:
            longest = max((p for p in pieces if word.startswith(p)), key=len, default="")
            n += 1 if longest else len(word[0].encode())
            word = word[len(longest) or 1:]
        return n

    draw = random.Random(1)
    for word in {"".join(draw.choices("abcdexé", k=draw.randrange(1, 12))) for _ in range(500)}:
        assert counter[word] == plain(word), word


def test_quality_counts(spark, texts):
    for r in quality_rules.text_counts(corpus(spark, texts)).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        counts = Counter(tuple(words[k: k + 3]) for k in range(len(words) - 2))
        again = {k + i for k in range(len(words) - 2) if counts[tuple(words[k: k + 3])] > 1 for i in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(again))


def test_quality_rules_agree_on_counts_and_texts(spark, texts, scratch_dir):
    odd = ["- one\n* two\n" * 40, "so it goes on...\n" * 2 + "\n".join(f"line {k} goes on ..." for k in range(30)),
           " ".join(f"WORD{k}" for k in range(60)), " ".join(str(k) for k in range(60)), " ".join(f"own#{k}" for k in range(60))]
    corpus(spark, [*texts, *odd, *odd[:2]]).write.parquet(os.path.join(scratch_dir, "rules", "documents.parquet"))
    found = quality_rules.quality_rules(spark, os.path.join(scratch_dir, "rules"))
    rows = found.collect()
    kept = quality_rules.filter_documents(corpus(spark, [*texts, *odd, *odd[:2]]))
    assert {r.doc_id for r in rows if r.kept} == {r.doc_id for r in kept.collect()}
    assert len({r.rejected_by for r in rows}) > 4
    for r, text in zip(sorted(rows, key=lambda r: r.doc_id), [*texts, *odd, *odd[:2]]):
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\v\f\r")]
        assert (r.n_symbols, r.n_dup_lines) == (sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)))
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_rules_after_the_first_that_rejects_are_skipped(spark, texts):
    docs = corpus(spark, [t for t in texts if t]).repartition(3)
    steps = F.length("text")
    rules = {"dear": quality_rules.Rule(steps > 0, 9 * steps), "cheap": quality_rules.Rule(steps > 0, steps), "idle": quality_rules.Rule(steps < 0, steps)}
    for parts in (1, 5):
        assert quality_rules.order_rules(docs.repartition(parts), rules, sample_rows=20) == ["cheap", "dear", "idle"]
    rules["dear"] = quality_rules.Rule(F.raise_error(F.lit("this rule must not run")).cast("boolean"), steps)
    found = docs.select(quality_rules.rejected_by(rules, ["cheap", "dear"]).alias("by")).collect()
    assert {r.by for r in found} == {"cheap"}


def test_classifiers_on_held_out_documents(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(os.path.join(tables, "labels.parquet"))
    rows = quality_classifier.quality_classifier(spark, tables).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.97
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    seen = quality_classifier.held_out(labels.doc_id)
    chain = toxicity.train(docs, toxicity.label_categories(labels.where(~seen)))
    rows = toxicity.score(docs, chain).join(labels.where(seen), "doc_id").collect()
    guess = np.array([r.probabilities[-1] >= 0.5 for r in rows])
    truth = np.array([r.toxic == 1 for r in rows])
    assert guess[truth].mean() > 0.85 and guess[~truth].mean() < 0.01


def test_archives_round_trip_and_salvage(spark, scratch_dir):
    big = "é" * 600
    pages = spark.createDataFrame([(1, "http://a/\r\nx", big), (2, None, big), (3, "u", None), (4, "u", "small"), (5, "u", "small")],
                                  "page_id long, url string, html string")
    folder = os.path.join(scratch_dir, "archives")
    warc.write_archives(pages, folder)
    rows = {r.record_id: r for r in warc.read_archives(spark, folder).collect()}
    assert rows["<urn:page:1>"].refers_to == "<urn:page:2>" and rows["<urn:page:1>"].payload_bytes == 1200
    assert bytes(rows["<urn:page:2>"].payload).decode() == big
    assert [rows[f"<urn:page:{k}>"].record_type for k in (3, 4, 5)] == ["response"] * 3
    record = b"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    # Deliberately damaged archives, made up for the test.
    member = gzip.compress(record, mtime=0)
    for good, bad in ((member, member[:30] + b"?" + member[31:]), (record, record.replace(b": 3", b": 9"))):
        found = list(warc.salvage(good + bad + good + b"rest"))
        assert [(a, b, h is None) for a, b, h, _ in found] == [
            (0, len(good), False), (len(good), len(good + bad), True),
            (len(good + bad), len(good + bad + good), False), (len(good + bad + good), len(good + bad + good) + 4, True)]


def test_a_damaged_record_costs_no_other_record_of_its_gzip_member():
    # Deliberately damaged archives, made up for the test.
    good = [b"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 1\r\n\r\n%d\r\n\r\n" % k for k in range(3)]
    bad = good[0].replace(b": 1", b": 9")
    for parts, expected in (([good[0], bad, good[1], bad, bad, good[2]], [b"0", None, b"1", None, b"2"]),
                            ([bad, good[1], b"rest"], [None, b"1", None]), ([bad, b"rest"], [None])):
        member = gzip.compress(b"".join(parts), mtime=0)
        assert [(a, b, None if h is None else block) for a, b, h, block in warc.salvage(member)] == [
            (0, len(member), block) for block in expected]


def test_archives_of_crawlers_keep_their_records():
    # Records in the form that crawlers write, made up for the test.
    def record(body, digested, encode, block_digest=None):
        block = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n" + body
        return (f"WARC/1.0\r\nWARC-Type: response\r\nContent-Type: application/http; msgtype=response\r\n"
                f"WARC-Payload-Digest: sha1:{encode(digested)}\r\nWARC-Block-Digest: sha1:{encode(block_digest or block)}\r\n"
                f"Content-Length: {len(block)}\r\n\r\n").encode() + block + b"\r\n\r\n"

    def base32(content):
        return base64.b32encode(hashlib.sha1(content).digest()).decode()

    def base16(content):
        return hashlib.sha1(content).hexdigest()

    chunked = b"3\r\nabc\r\n2;x=y\r\nde\r\n0\r\n\r\n"
    for encode in (base32, base16):
        for body, digested in ((b"abc", b"abc"), (b"", b""), (chunked, chunked), (chunked, b"abcde")):
            assert warc.parse_record(record(body, digested, encode))[1].endswith(b"\r\n\r\n" + body)
        assert warc.parse_record(record(b"abc", b"abd", encode)) is None
        assert warc.parse_record(record(b"abc", b"abc", encode, b"other")) is None


def test_rows_without_ids_repeated_rows_and_clashing_columns(spark, scratch_dir):
    text = " ".join(f"w{k}" for k in range(60))
    rows = [(1, text), (1, text), (2, text + " end"), (3, "own words"), (3, "own words"), (3, "other"), (None, text), (None, None)]
    taken = ["text_id", "label", "bands", "items", "score", "n", "key", "row", "a", "b", "start", "offset", "lines_removed"]
    docs = spark.createDataFrame([(*r, *taken) for r in rows], "doc_id long, text string, " + ", ".join(f"{c} string" for c in taken))
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [
        (0, ""), (0, text), (1, text), (3, "other"), (3, "own words")]
    removed = substring_dedup.remove_repeated_passages(docs, log2_cells=16).collect()
    assert Counter((r.doc_id, r.kept_text) for r in removed) == {
        (1, ""): 2, (2, "end"): 1, (3, "own words"): 2, (3, "other"): 1, (None, ""): 2}
    benchmark = spark.createDataFrame([("x", text), (None, "own words")], "item_id string, text string")
    for block in (1000, 1):
        overlaps = decontamination.find_overlaps(docs, benchmark, block_words=block).collect()
        assert Counter((r.doc_id, len(r.hit_words)) for r in overlaps) == {
            (1, 60): 2, (2, 60): 1, (3, 2): 2, (3, 0): 1, (None, 60): 1, (None, 0): 1}
    pages = docs.select(F.col("doc_id").alias("page_id"), F.lit(None).cast("string").alias("url"), F.repeat("text", 9).alias("html"))
    pages.write.parquet(os.path.join(scratch_dir, "tables", "pages.parquet"))
    found = warc.archived_pages(spark, os.path.join(scratch_dir, "tables")).collect()
    assert Counter((r.page_id, r.record_type) for r in found) == {
        (1, "response"): 2, (2, "response"): 1, (3, "response"): 3, (None, "response"): 2}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert substring_dedup.remove_repeated_passages(docs, log2_cells=16).count() == 0
    assert near_duplicates.drop_near_duplicates(docs).count() == 0
    assert packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    some = corpus(spark, ["a b", None])
    assert [r.probabilities[-1] < 0.5 for r in toxicity.score(
        some, toxicity.train(some, toxicity.label_categories(labels))).collect()] == [True, True]
    assert quality_classifier.score_documents(some, labels).count() == 2
    assert quality_rules.filter_documents(some).count() == 0

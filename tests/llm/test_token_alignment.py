"""Aligned tokens against a plain version that compares every pair of tokens."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from ledgerlens.llm import encodings, packing, token_alignment


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    return token_alignment.load_tokenizers(os.path.join(folder, encodings.VOCABULARY), os.path.join(folder, token_alignment.PIECES))


def test_ends_of_random_tokens():
    draw = random.Random(2)
    for _ in range(200):
        n = draw.randrange(1, 600)
        share = draw.random()
        common = [k for k in range(1, n) if draw.random() < share]
        a, b = (np.array(sorted({*common, *(k for k in range(1, n) if draw.random() < 0.2 * draw.random()), n})) for _ in "ab")
        x, y, a_last, b_last = token_alignment.align_ends(a, b)
        bounds = [list(zip([0, *ends[:-1]], ends)) for ends in (a.tolist(), b.tolist())]
        overlaps, k = [], 0
        for i, (low, high) in enumerate(bounds[0]):
            while bounds[1][k][1] <= low:
                k += 1
            overlaps += [(i, j) for j in range(k, len(b)) if bounds[1][j][0] < high]
        assert sorted(zip(x.tolist(), y.tolist())) == overlaps
        both = set(a.tolist()) & set(b.tolist())
        assert a_last.tolist() == [e in both for e in a.tolist()] and b_last.tolist() == [e in both for e in b.tolist()]


def plain(texts, tokenizers):
    """Groups and links of each text, from the byte offsets of all its tokens."""
    from tokenizers import Tokenizer

    import sentencepiece

    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, encodings.VOCABULARY))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, token_alignment.PIECES))
    alphabet = encodings.byte_alphabet()
    out = []
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False)
        a = [(k, bytes(alphabet[c] for c in token)) for k, token in zip(a.ids, a.tokens)]
        b = [(k, bytes([int(second.id_to_piece(k)[3:5], 16)]) if second.is_byte(k) else second.id_to_piece(k).replace("▁", " ").encode())
             for k in second.encode(text or "")]
        if not text or any(b"".join(t for _, t in side) != b" " + text.encode() for side in (a, b)):
            out.append(([], []))
            continue
        spans = []
        for side in (a, b):
            ends = np.cumsum([len(t) for _, t in side]).tolist()
            spans.append([(k, low, high) for (k, _), low, high in zip(side, [0, *ends], ends)])
        links = [(k, m) for k, low, high in spans[0] for m, start, end in spans[1] if start < high and low < end]
        cuts = sorted({s[2] for s in spans[0]} & {s[2] for s in spans[1]})
        groups = [tuple([k for k, low, high in side if start <= low and high <= end] for side in spans) for start, end in zip([0, *cuts], cuts)]
        out.append((groups, links))
    return out


@pytest.mark.parametrize("frequent", [1 << 20, 5, 0])
def test_scores_of_documents(spark, tokenizers, frequent):
    draw = random.Random(6)
    words = ["the", "unbelievable", "日本語", "Ünë", "é", "12345", "\n\n", "\t", "it's", "<|endoftext|>", "<s>", "tokenizers", "\x00", "🙂", "  "]
    texts = [None, "", " ", "a▁b", "x", "x", *[draw.choice(["", " "]).join(draw.choices(words, k=draw.randrange(1, 40))) for _ in range(60)]]
    expected = plain(texts, tokenizers)
    docs = Counter(pair for _, links in expected for pair in set(links))
    best = {}
    for (a, _), n in docs.items():
        best[a] = max(n, best.get(a, 0))
    rows = [(k if k % 9 else None, t, "own", k) for k, t in enumerate(texts)]
    source = spark.createDataFrame(rows, "doc_id long, text string, row string, pair long")
    aligned = packing.materialize(token_alignment.align_tokens(source, tokenizers))
    found = Counter(tuple(r) for r in token_alignment.score_alignment(aligned, tokenizers, frequent).collect())
    assert found == Counter(
        (doc_id, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
         sum(docs[pair] == best[pair[0]] for pair in links), sum(docs[pair] for pair in links),
         hashlib.sha256(";".join("|".join(",".join(map(str, side)) for side in g) for g in groups).encode()).hexdigest() if groups else "")
        for (doc_id, *_), (groups, links) in zip(rows, expected))


def test_empty_table_and_long_text(spark, tokenizers):
    docs = spark.createDataFrame([(1, None)], "doc_id long, text string").limit(0)
    assert token_alignment.score_alignment(packing.materialize(token_alignment.align_tokens(docs, tokenizers)), tokenizers).count() == 0
    docs = spark.range(1).selectExpr("id as doc_id", "repeat('unbelievable x ', 200000) as text")
    row = token_alignment.score_alignment(packing.materialize(token_alignment.align_tokens(docs, tokenizers)), tokenizers).first()
    assert row.n_groups > 400_000 and row.n_links >= max(row.n_a, row.n_b)

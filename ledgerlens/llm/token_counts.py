"""Token counts of documents by greedy longest-match word pieces, without building the pieces.

The vocabulary is a trie with failure links, as in linear-time WordPiece matching:
when the next character cannot extend the current match, the link leads to the
state for what is left after the longest pieces are taken off the front, and a
number stored beside it says how many pieces that were. One pass over a word's
characters thus gives its piece count.

Characters that no piece covers count one token for each of their UTF-8 bytes.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.words import slices
from ledgerlens.session import table_path

VOCABULARY = "piece_bpe_32k.model"
WORD_START = "▁"
"""Stands before the first character of each word, in the vocabulary and in the matching."""

REMEMBERED_WORDS = 300_000
"""Counts of words that a task keeps at most; it then starts anew."""


class PieceCounter(dict):
    """Piece count of each word, found on first use.

    ``children[v]`` has the trie's edges, ``fail[v]`` the state after the longest
    pieces are taken off the front of ``v``, and ``popped[v]`` how many tokens those are.
    """

    def __init__(self, pieces: Iterable[str]) -> None:
        super().__init__()
        tokens = {p: 1 for p in pieces if p}
        for c in {c for p in tokens for c in p} - tokens.keys():
            tokens[c] = len(c.encode())
        self.children: list[dict[str, int]] = [{}]
        cost = [0]
        for piece, tokens_in_it in tokens.items():
            state = 0
            for c in piece:
                if c not in self.children[state]:
                    self.children[state][c] = len(self.children)
                    self.children.append({})
                    cost.append(0)
                state = self.children[state][c]
            cost[state] = tokens_in_it
        self.fail, self.popped = [0] * len(cost), [0] * len(cost)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for c, state in self.children[parent].items():
                queue.append(state)
                if cost[state]:
                    self.popped[state] = cost[state]
                    continue
                # Not a piece: take pieces off the parent until the rest can go on with c.
                rest, popped = self.fail[parent], self.popped[parent]
                while c not in self.children[rest]:
                    popped += self.popped[rest]
                    rest = self.fail[rest]
                self.fail[state], self.popped[state] = self.children[rest][c], popped

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        children, fail, popped = self.children, self.fail, self.popped
        state = count = 0
        for c in WORD_START + word:
            while c not in children[state]:
                if not state:
                    count += len(c.encode())
                    break
                count += popped[state]
                state = fail[state]
            else:
                state = children[state][c]
        while state:
            count += popped[state]
            state = fail[state]
        self[word] = count
        return count


def load_pieces(vocabulary: str) -> list[str]:
    """The ordinary pieces of a SentencePiece model."""
    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
    return [model.id_to_piece(k) for k in range(model.get_piece_size())
            if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k))]


def count_tokens(docs: DataFrame, pieces: list[str]) -> DataFrame:
    """``doc_id, n_words, n_tokens`` of every row of ``docs`` (``doc_id`` bigint, ``text`` string).

    Words are what white space separates. Null and empty texts have no words and no
    tokens. Repeated rows each give a row; further columns are ignored. ``pieces`` is
    a tokenizer's vocabulary, whose size does not depend on the corpus.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PieceCounter(pieces))
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_tokens", pa.int64())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces_of = shared.value.__getitem__
        for batch in batches:
            for some in slices(batch):
                words, tokens = [], []
                for text in some.column("text").to_pylist():
                    own = (text or "").split()
                    words.append(len(own))
                    tokens.append(sum(map(pieces_of, own)))
                yield pa.RecordBatch.from_arrays([some.column("doc_id"), pa.array(words, pa.int64()),
                                                  pa.array(tokens, pa.int64())], schema=schema)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_words long, n_tokens long")


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and tokens of every document, by the 32,000-piece vocabulary."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return count_tokens(docs, load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)))

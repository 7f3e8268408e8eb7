"""Alignment of the tokens that two tokenizers make of the same texts.

Both token sequences spell the same bytes. Where a token of each ends at the same byte,
a group closes: the shortest stretches of tokens that stand for each other. Two tokens
are linked where their bytes overlap.

Most tokens of two vocabularies match one to one, which shows as equal ends at a
constant shift between the two token numbers. Such a stretch is skipped: the ends of the
next 1, 2, 4, ... tokens are compared at once, through running sums of their hashes,
until they differ, and then in halves down to the first difference. The irregular group
there is gone through token by token, which gives the shift for the next stretch. A task
does this for many places of its texts at a time: a long text is cut at ends that both
sequences have.

How well two token ids fit is measured over the whole corpus: in how many documents
they are linked. Tasks add up their pairs before Spark groups them. The most frequent
pairs, at most ``FREQUENT`` of them, go to every task; links of rarer pairs are joined
with their counts.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.encodings import VOCABULARY, encode, load_encoding
from ledgerlens.llm.words import mix, slices
from ledgerlens.session import materialize, table_path

PIECES = "piece_bpe_32k.model"
LANE = 64
"""Tokens after which a text may be cut."""
FREQUENT = 1 << 20
"""Pairs of ids of which every task gets the counts."""
GATHERED = 1 << 20
"""Pairs that a task gathers before it adds them up."""


@dataclass
class Tokenizers:
    """A byte-level BPE encoder and a serialized piece model, with the length of each token in bytes."""

    encoding: tiktoken.Encoding
    model: bytes

    def __post_init__(self) -> None:
        self.processor = None
        pieces = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        self.pieces = [bytes([int(pieces.id_to_piece(k)[3:5], 16)]) if pieces.is_byte(k)
                       else pieces.id_to_piece(k).replace("▁", " ").encode() for k in range(pieces.get_piece_size())]
        self.a_bytes = np.zeros(self.encoding.n_vocab, np.int64)
        for token in self.encoding.token_byte_values():
            self.a_bytes[self.encoding.encode_single_token(token)] = len(token)
        self.b_bytes = np.array([len(piece) for piece in self.pieces], np.int64)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"processor": None}

    def encode(self, texts: list[str | None]) -> tuple[list[list[int]], list[list[int]]]:
        """Token ids of each text after a space; none where the pieces do not spell exactly that."""
        if self.processor is None:
            self.processor = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        a, b = [], self.processor.encode([text or "" for text in texts], num_threads=1)
        for k, text in enumerate(texts):
            if text and b"".join(map(self.pieces.__getitem__, b[k])) == b" " + text.encode():
                a.append(encode(self.encoding, " " + text))
            else:
                a.append([])
                b[k] = []
        return a, b


def load_tokenizers(vocabulary: str, model: str) -> Tokenizers:
    """The tokenizers of a byte-level BPE file and of a piece model."""
    with open(vocabulary, "rb") as first, open(model, "rb") as second:
        return Tokenizers(load_encoding(first.read()), second.read())


def align_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links and group ends of two rising sequences of token ends with the same last end.

    Gives the linked tokens of both sequences, in no set order, and for each token of both
    whether it is the last one of its group.
    """
    a_last, b_last = np.zeros(len(a), bool), np.zeros(len(b), bool)
    if not len(a):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), a_last, b_last
    sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(ends.astype(np.uint64)), dtype=np.uint64)]) for ends in (a, b)]
    cuts = np.arange(LANE - 1, len(a) - 1, LANE)
    there = np.searchsorted(b, a[cuts])
    shared = b[there] == a[cuts]
    i, j = (np.concatenate([[0], at[shared] + 1]) for at in (cuts, there))
    i_end, j_end = np.append(i[1:], len(a)), np.append(j[1:], len(b))
    links, runs = [], []
    while len(i):
        # Skip the tokens that match one to one.
        n, step, rising = np.zeros_like(i), np.ones_like(i), np.ones(len(i), bool)
        while step.any():
            x, y = i + n, j + n
            inside = (step > 0) & (x + step <= i_end) & (y + step <= j_end)
            x_to, y_to = np.where(inside, x + step, x), np.where(inside, y + step, y)
            equal = inside & (sums[0][x_to] - sums[0][x] == sums[1][y_to] - sums[1][y])
            n += np.where(equal, step, 0)
            rising &= equal
            step = np.where(rising, 2 * step, step // 2)
        runs.append((i, j, n))
        i, j = i + n, j + n
        going = i < i_end
        i, j, i_end, j_end = i[going], j[going], i_end[going], j_end[going]
        # Go through one irregular group.
        x, y, lane = i.copy(), j.copy(), np.arange(len(i))
        while len(lane):
            links.append((x, y))
            left, right = a[x], b[y]
            closed = left == right
            a_last[x[closed]], b_last[y[closed]] = True, True
            i[lane[closed]], j[lane[closed]] = x[closed] + 1, y[closed] + 1
            x, y = x + (left < right), y + (right < left)
            x, y, lane = x[~closed], y[~closed], lane[~closed]
        going = i < i_end
        i, j, i_end, j_end = i[going], j[going], i_end[going], j_end[going]
    i, j, n = (np.concatenate(column) for column in zip(*runs))
    step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    x, y = np.repeat(i, n) + step, np.repeat(j, n) + step
    a_last[x], b_last[y] = True, True
    x, y = (np.concatenate([column, *more]) for column, more in zip((x, y), zip(*links) if links else ((), ())))
    return x, y, a_last, b_last


ALIGNED = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), *[
    (name, pa.list_(pa.int32())) for name in ("a_ids", "b_ids", "a_sizes", "b_sizes")]])


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(values, pa.int32()))


def _spread(counts: np.ndarray) -> np.ndarray:
    """The number of the list that each element belongs to."""
    return np.repeat(np.arange(len(counts)), counts)


def _align(shared):
    """Task function: texts to token ids and the sizes of their groups."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers, row = shared.value, TaskContext.get().partitionId() << 40
        for batch in batches:
            for some in slices(batch, limit=1 << 19):
                found = tokenizers.encode(some.column("text").to_pylist())
                counts = [np.array([len(ids) for ids in side], np.int64) for side in found]
                ids = [np.fromiter(chain.from_iterable(side), np.int64, n.sum()) for side, n in zip(found, counts)]
                last = align_ends(np.cumsum(tokenizers.a_bytes[ids[0]]), np.cumsum(tokenizers.b_bytes[ids[1]]))[2:]
                groups = np.bincount(_spread(counts[0])[last[0]], minlength=some.num_rows)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.arange(row, row + some.num_rows)), some.column("doc_id"),
                    *[_lists(own, n) for own, n in zip(ids, counts)],
                    *[_lists(np.diff(np.flatnonzero(own), prepend=-1), groups) for own in last]], schema=ALIGNED)
                row += some.num_rows

    return run


def align_tokens(docs: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """Token ids of both tokenizers for each row of ``docs`` (``doc_id`` bigint, ``text`` string), in groups.

    Columns: ``row`` (a number of its own for each row), ``doc_id``, ``a_ids``, ``b_ids``,
    and ``a_sizes`` and ``b_sizes``, the number of tokens of each in the groups. Texts
    are encoded after a space, and special tokens in them are text. A null or empty
    text, and one that the second tokenizer alters, has no tokens. Repeated rows and rows
    without an id are aligned each on its own; further columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizers)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _align(shared), "row long, doc_id long, " + ", ".join(f"{c} array<int>" for c in ALIGNED.names[2:]))


@dataclass
class Links:
    """Linked pairs of ids (``a << 32 | b``) in some rows: each pair once for a row, with how often it is linked there.

    ``a_last`` and ``b_last`` tell which tokens end a group.
    """

    row: np.ndarray
    pair: np.ndarray
    n: np.ndarray
    a_last: np.ndarray
    b_last: np.ndarray


def _flat(batch: pa.RecordBatch, name: str) -> tuple[np.ndarray, np.ndarray]:
    column = batch.column(name)
    return column.flatten().to_numpy().astype(np.int64), np.diff(column.offsets.to_numpy().astype(np.int64))


def find_links(batch: pa.RecordBatch, tokenizers: Tokenizers) -> Links:
    """All links in aligned rows."""
    (a, n_a), (b, _) = _flat(batch, "a_ids"), _flat(batch, "b_ids")
    x, y, *last = align_ends(np.cumsum(tokenizers.a_bytes[a]), np.cumsum(tokenizers.b_bytes[b]))
    n_b = len(tokenizers.b_bytes)
    keys, n = np.unique((_spread(n_a)[x] * len(tokenizers.a_bytes) + a[x]) * n_b + b[y], return_counts=True)
    rows, b = np.divmod(keys, n_b)
    rows, a = np.divmod(rows, len(tokenizers.a_bytes))
    return Links(rows, a << 32 | b, n, *last)


def _parts(batch: pa.RecordBatch, tokens: int = 1 << 18) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of about ``tokens`` tokens together."""
    offsets, row = batch.column("a_ids").offsets.to_numpy(), 0
    while row < batch.num_rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + tokens, side="right")) - 1)
        yield batch.slice(row, end - row)
        row = end


def _count(shared):
    """Task function: aligned rows to the number of rows that hold each linked pair."""

    def add_up(pairs: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        pair, code = np.unique(np.concatenate(pairs), return_inverse=True)
        return pair, np.bincount(code, np.concatenate(counts), len(pair)).astype(np.int64)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, size = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
        for batch in batches:
            for some in _parts(batch):
                pair, n = np.unique(find_links(some, shared.value).pair, return_counts=True)
                pairs.append(pair)
                counts.append(n)
                size += len(pair)
                if size >= GATHERED:
                    pair, n = add_up(pairs, counts)
                    if len(pair) >= GATHERED // 2:
                        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(n)], names=["pair", "docs"])
                        pair, n = pair[:0], n[:0]
                    pairs, counts, size = [pair], [n], len(pair)
        pair, n = add_up(pairs, counts)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(n)], names=["pair", "docs"])

    return run


def count_pairs(aligned: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """``pair`` (``a << 32 | b``), ``docs`` (rows that hold it linked) and ``best`` (no other pair of ``a`` has more)."""
    shared = aligned.sparkSession.sparkContext.broadcast(tokenizers)
    counts = aligned.select("a_ids", "b_ids").mapInArrow(_count(shared), "pair long, docs long").groupBy("pair").agg(
        F.sum("docs").alias("docs"))
    # An id has at most as many partners as the other vocabulary has ids.
    most = F.max("docs").over(Window.partitionBy(F.shiftright("pair", 32)))
    return counts.withColumn("best", F.col("docs") == most)


def frequent_from(counts: DataFrame, limit: int = FREQUENT) -> int:
    """The smallest power of two such that at most ``limit`` pairs are in so many documents or more."""
    sizes = {int(r.log): r["count"] for r in counts.groupBy(F.floor(F.log2("docs")).alias("log")).count().collect()}
    log = max(sizes, default=-1) + 1
    while log and sum(n for k, n in sizes.items() if k >= log - 1) <= limit:
        log -= 1
    return 1 << log


SCORED = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), *[
    (name, pa.int64()) for name in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")],
    ("groups", pa.string()), ("rare", pa.list_(pa.struct([("pair", pa.int64()), ("n", pa.int64())])))])


def _score(shared, frequent):
    """Task function: aligned rows to their counts, their groups as text, and the links whose pairs are rare."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers, (known, docs, best) = shared.value, frequent.value
        size = max(len(tokenizers.a_bytes), len(tokenizers.b_bytes))
        names = [np.array([f"{k}{end}" for k in range(size)], object) for end in ",|;"]
        for batch in batches:
            for some in _parts(batch):
                links = find_links(some, tokenizers)
                at = np.minimum(np.searchsorted(known, links.pair), max(len(known) - 1, 0))
                found = known[at] == links.pair if len(known) else np.zeros(len(links.pair), bool)
                at, own, rows = at[found], links.n[found], links.row[found]
                rare = pa.StructArray.from_arrays([pa.array(links.pair[~found]), pa.array(links.n[~found])],
                                                  fields=list(SCORED.field("rare").type.value_type))
                rare_edges = np.searchsorted(links.row[~found], np.arange(some.num_rows + 1))
                (a, n_a), (b, n_b) = _flat(some, "a_ids"), _flat(some, "b_ids")
                n_groups = np.bincount(_spread(n_a)[links.a_last], minlength=some.num_rows)
                # A group's tokens stand together: those of the first tokenizer, then those of the second.
                text = np.empty(len(a) + len(b), object)
                a_ends, b_ends = (np.flatnonzero(last) + 1 for last in (links.a_last, links.b_last))
                a_sizes, b_sizes = np.diff(a_ends, prepend=0), np.diff(b_ends, prepend=0)
                text[np.arange(len(a)) + np.repeat(b_ends - b_sizes, a_sizes)] = np.where(links.a_last, names[1][a], names[0][a])
                text[np.arange(len(b)) + np.repeat(a_ends, b_sizes)] = np.where(links.b_last, names[2][b], names[0][b])
                edges = np.concatenate([[0], np.cumsum(n_a + n_b)])

                def total(rows: np.ndarray, values: np.ndarray) -> pa.Array:
                    sums = np.concatenate([[0], np.cumsum(values)])
                    edges = np.searchsorted(rows, np.arange(some.num_rows + 1))
                    return pa.array(np.diff(sums[edges]).astype(np.int64))

                yield pa.RecordBatch.from_arrays([
                    some.column("row"), some.column("doc_id"), pa.array(n_a), pa.array(n_b), pa.array(n_groups),
                    total(links.row, links.n), total(rows, own * best[at]), total(rows, own * docs[at]),
                    pa.array(["".join(text[low:high])[:-1] for low, high in zip(edges[:-1], edges[1:])], pa.string()),
                    pa.ListArray.from_arrays(pa.array(rare_edges, pa.int32()), rare)], schema=SCORED)

    return run


def score_alignment(aligned: DataFrame, tokenizers: Tokenizers, frequent_pairs: int = FREQUENT) -> DataFrame:
    """How well the tokens of each row of ``aligned``, a stored table, fit together in view of the whole corpus.

    Columns: ``doc_id``; ``n_a``, ``n_b``, ``n_groups``, ``n_links``; ``n_best``, the links whose
    pair is the most frequent one of its first id; ``count_sum``, the sum over links of the
    documents that hold their pair; and ``groups_sha256``, a digest of the groups as text
    (``a1,a2|b1;a3|b2,b3``), or an empty string without tokens.
    """
    context = aligned.sparkSession.sparkContext
    counts = materialize(count_pairs(aligned, tokenizers))
    least = frequent_from(counts, frequent_pairs)
    known = counts.where(F.col("docs") >= least).toArrow().sort_by("pair")
    frequent = context.broadcast(tuple(known.column(c).combine_chunks().to_numpy(zero_copy_only=False) for c in ("pair", "docs", "best")))
    columns = ", ".join(f"{c} long" for c in SCORED.names[:-2])
    scored = aligned.select("row", "doc_id", "a_ids", "b_ids").mapInArrow(_score(context.broadcast(tokenizers), frequent),
                                f"{columns}, groups string, rare array<struct<pair:long,n:long>>")
    scored = materialize(scored.withColumn("groups_sha256", F.when(F.col("groups") == "", "").otherwise(
        F.sha2("groups", 256))).drop("groups"))
    rare = scored.select("row", F.inline("rare")).join(counts.where(F.col("docs") < least), "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("more_best"), F.sum(F.col("n") * F.col("docs")).alias("more_docs"))
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_docs", F.lit(0))).alias("count_sum"), "groups_sha256")


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level vocabulary and of a piece vocabulary match in each document."""
    folder = os.environ["TOKENIZER_DIR"]
    tokenizers = load_tokenizers(os.path.join(folder, VOCABULARY), os.path.join(folder, PIECES))
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return score_alignment(materialize(align_tokens(docs, tokenizers)), tokenizers)

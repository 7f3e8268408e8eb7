"""Packing of tokenised documents into sequences of a fixed length, by concatenating and cutting.

All token ids form one long stream: documents in table order, each closed by an
end id. Sequence ``k`` is the stream's ``k``-th stretch of ``length`` ids, so every
sequence but the last is full. Positions come from two prefix sums: each task
adds up the tokens of its own documents while it tokenises them, and the totals
of the tasks (one row for each) give every task its offset in the stream. A
document that crosses a sequence boundary leaves a piece on each side.

Token ids are written once to the shared checkpoint folder, so a lost executor
repeats only its own tasks, with the same order and ids.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.encodings import VOCABULARY, encode_with_special, load_encoding
from ledgerlens.llm.words import slices
from ledgerlens.session import materialize, table_path

LENGTH = 1024
END_ID = 0


def tokenize(docs: DataFrame, encoding: tiktoken.Encoding, end_id: int = END_ID) -> DataFrame:
    """``doc_id, part, part_start, n_tokens, ids``: token ids as little-endian 32-bit integers.

    ``part`` numbers the task, ``part_start`` counts the ids before the document within it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(encoding)
    schema = pa.schema([("doc_id", pa.int64()), ("part", pa.int32()), ("part_start", pa.int64()),
                        ("n_tokens", pa.int64()), ("ids", pa.binary())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, part, done = shared.value, TaskContext.get().partitionId(), 0
        for batch in batches:
            for some in slices(batch, limit=1 << 20):
                counts, ids = [], []
                for text in some.column("text").to_pylist():
                    found = encode_with_special(encoding, text or "")
                    found.append(end_id)
                    counts.append(len(found))
                    ids.append(np.array(found, "<u4").tobytes())
                ends = done + np.cumsum(counts)
                yield pa.RecordBatch.from_arrays([
                    some.column("doc_id"), pa.array(np.full(len(ids), part, np.int32)),
                    pa.array(ends - counts), pa.array(counts, pa.int64()), pa.array(ids, pa.binary())], schema=schema)
                done = int(ends[-1])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, part int, part_start long, n_tokens long, ids binary")


def pack(docs: DataFrame, vocabulary: str, length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """Pieces of documents in sequences of ``length`` ids, one row for each piece.

    Columns: ``doc_id``, ``start`` (ids of the document before the piece), ``length``,
    ``ids`` (little-endian 32-bit integers), ``doc_tokens`` (with the end id),
    ``sequence_id`` and ``offset`` in the sequence. ``vocabulary`` is the path of a
    byte-level BPE file on the driver. A null or empty text is just its end id.
    Repeated rows are packed each on its own; further columns are ignored. An empty
    table gives no pieces.
    """
    with open(vocabulary, "rb") as file:
        tokens = materialize(tokenize(docs, load_encoding(file.read()), end_id))
    # One row for each task that tokenised: small for any corpus, so one sorted window may add them up.
    totals = tokens.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select("part", F.coalesce(before, F.lit(0)).alias("part_offset"))
    placed = tokens.join(F.broadcast(offsets), "part").withColumn("at", F.col("part_offset") + F.col("part_start"))
    size = F.lit(length).cast("long")
    pieces = placed.withColumn("sequence_id", F.explode(F.expr(
        f"sequence(at div {length}, (at + n_tokens - 1) div {length})")))
    first = F.greatest(F.col("at"), F.col("sequence_id") * size)
    end = F.least(F.col("at") + F.col("n_tokens"), (F.col("sequence_id") + 1) * size)
    pieces = pieces.withColumn("start", first - F.col("at")).withColumn("length", end - first)
    return pieces.select("doc_id", "start", "length",
                         F.expr("substring(ids, cast(4 * start + 1 as int), cast(4 * length as int))").alias("ids"),
                         F.col("n_tokens").alias("doc_tokens"), "sequence_id",
                         (first - F.col("sequence_id") * size).alias("offset"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1,024 token ids, with a checksum of its ids."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    pieces = pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")

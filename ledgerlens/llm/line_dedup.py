"""Removal of repeated passages of three lines or more, keeping each passage's first occurrence.

Lines with text form overlapping windows of ``width`` consecutive lines. Windows
are compared across all documents by a 128-bit hash. The first place of a window,
by document id and then position, stays; every later place is removed, and the
covered positions of one document are merged before its text is put together
again. Everything is built-in column functions.

The search for first places aggregates on the map side, so a passage that many
documents share sends one row for each task. The table that says which windows
repeat is joined back by hash; adaptive execution splits a hash with very many
places over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.columns import let
from ledgerlens.session import table_path

WIDTH = 3


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def line_windows(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """``doc_id, position, h1, h2`` of each window of ``width`` consecutive lines that have text.

    ``position`` counts from 0 over the lines with text. Spaces around a line do
    not count.
    """
    lines = F.filter(F.transform(_lines(F.col("text")), lambda x: F.trim(x)), lambda x: x != "")
    hashed = docs.select("doc_id", F.transform(lines, lambda x: F.xxhash64(x)).alias("a"),
                         F.transform(lines, lambda x: F.xxhash64(F.lit(1), x)).alias("b"))
    count = F.size("a") - (width - 1)
    windows = F.transform(F.sequence(F.lit(0), count - 1), lambda k: F.struct(
        k.alias("position"), F.xxhash64(*[F.get("a", k + i) for i in range(width)]).alias("h1"),
        F.xxhash64(*[F.get("b", k + i) for i in range(width)]).alias("h2")))
    return hashed.where(count > 0).select("doc_id", F.explode(windows).alias("w")).select("doc_id", "w.*")


def remove_repeated_lines(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """``docs`` with the lines of repeated windows cut out of ``text``, and ``lines_removed`` (int) added.

    ``docs`` has a unique ``doc_id`` and ``text``; other columns pass through, except
    that an earlier ``lines_removed`` is replaced. Lines without text stay where they
    are. A document of fewer than ``width`` lines with text has no window and stays
    whole, as do null and empty texts and rows without an id. Where a later place
    overlaps the first one in the same document, the first stays whole. Rows that
    repeat one id share one place, so none of them loses lines to the others.
    """
    windows = line_windows(docs.where("doc_id is not null"), width)
    place = F.struct("doc_id", "position")
    repeated = windows.groupBy("h1", "h2").agg(F.min(place).alias("first"), F.max(place).alias("last")) \
        .where("first != last")
    later = windows.join(repeated.select("h1", "h2", "first"), ["h1", "h2"]).where(place != F.col("first"))
    # The part of a later place that its own first place, in the same document, does not cover.
    begin = F.when(F.col("doc_id") == F.col("first.doc_id"),
                   F.greatest("position", F.col("first.position") + width)).otherwise(F.col("position"))
    gone = later.groupBy("doc_id").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list(
        F.sequence(begin, F.col("position") + width - 1))))).alias("gone"))
    # Places count lines with text; what stays is the stretches between those that go.
    kept_columns = [c for c in docs.columns if c != "lines_removed"]
    marked = docs.select(F.struct(*kept_columns).alias("row"), F.col("doc_id").alias("key")).join(
        gone.withColumnRenamed("doc_id", "key"), "key", "left")
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(
        let(_lines(F.col("row.text")), lambda lines: _without(lines, F.col("gone"))))
    return marked.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in kept_columns],
                         F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).alias("lines_removed"))


def _without(lines: Column, gone: Column) -> Column:
    """The text of ``lines`` without those that ``gone`` counts, in order, among the lines with text."""
    filled = F.filter(F.transform(lines, lambda x, k: F.when(F.trim(x) != "", k)), lambda k: k.isNotNull())

    def stretch(cuts: Column, k: Column) -> Column:
        begin = F.when(k == 0, F.lit(0)).otherwise(F.get(cuts, k - 1) + 1)
        end = F.when(k == F.size(cuts), F.size(lines)).otherwise(F.get(cuts, k))
        return F.slice(lines, begin + 1, end - begin)

    return let(let(filled, lambda f: F.transform(gone, lambda k: F.get(f, k))), lambda cuts: F.array_join(
        F.flatten(F.transform(F.sequence(F.lit(0), F.size(cuts)), lambda k: stretch(cuts, k))), "\n"))


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the line passages that occurred before, with the number of lines removed."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return remove_repeated_lines(docs).select("doc_id", "lines_removed", "text")

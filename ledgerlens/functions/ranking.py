"""Exact ranks, row numbers and quantiles without a single-partition window.

A window with no ``partitionBy`` sorts the whole table in one task. These
helpers give the same exact answers with the work spread out:

1. Collapse the column to ``(value, count)`` with a grouped count; Spark
   pre-aggregates on the map side, so a value held by a third of the rows costs
   one row per task.
2. Cut the distinct values into about as many buckets as there are shuffle
   partitions, at approximate quantiles of the values. The boundaries only
   balance the work: every value of a bucket is smaller than every value of the
   next, so the prefix sums stay exact.
3. Prefix-sum inside each bucket with a window partitioned by bucket, and add
   the prefix sum of the small table of bucket totals.

``cumulative_before`` is the building block; ``min_rank``, ``row_number_by``
and ``exact_quantiles`` sit on top of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import shuffle_partitions

_BUCKET = "_bucket"

# Rows a single window task sorts comfortably; more rows get more buckets.
ROWS_PER_BUCKET = 200_000


def auto_buckets(spark, rows: int) -> int:
    """Bucket count for ``rows`` distinct values: one bucket for small inputs,
    up to four per shuffle partition for large ones."""
    wanted = -(-int(rows) // ROWS_PER_BUCKET)
    return max(1, min(wanted, 4 * shuffle_partitions(spark)))


def _bucket_column(df: DataFrame, order_col: str, n_buckets: int) -> Column:
    """Monotone bucket id of ``order_col`` from approximate quantile boundaries."""
    if n_buckets <= 1:
        return F.lit(0)
    probs = [i / n_buckets for i in range(1, n_buckets)]
    key = F.col(order_col).cast("double")
    bounds = df.select(key.alias("_k")).approxQuantile("_k", probs, 1.0 / (4 * n_buckets))
    bounds = sorted({b for b in bounds if b is not None})
    if not bounds:
        return F.lit(0)
    # Number of boundaries at or below the value: monotone in the value.
    arr = F.array(*[F.lit(float(b)) for b in bounds])
    return F.size(F.filter(arr, lambda b: b <= key))


def cumulative_before(df: DataFrame, order_col: str, weight_col: str,
                      group_cols: Sequence[str] = (), n_buckets: int | None = None,
                      before_col: str = "_before", total_col: str = "_total") -> DataFrame:
    """Add the sum of ``weight_col`` over rows of the same group with a smaller ``order_col``.

    ``order_col`` must be unique within each group (collapse duplicates first)
    and non-null. ``total_col`` receives the group's total weight. Groups must
    be few (a fixed set of table or column names), since the small table of
    bucket totals has one row per group and bucket.
    """
    groups = list(group_cols)
    n = n_buckets if n_buckets is not None else auto_buckets(df.sparkSession, df.count())
    bucketed = df.withColumn(_BUCKET, _bucket_column(df, order_col, n))
    totals = bucketed.groupBy(*groups, _BUCKET).agg(F.sum(weight_col).alias("_bucket_total"))
    wg = Window.partitionBy(*groups) if groups else Window.partitionBy()
    totals = totals.select(
        *groups, _BUCKET,
        F.coalesce(F.sum("_bucket_total").over(
            wg.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.sum("_bucket_total").over(wg).alias(total_col),
    )
    local = Window.partitionBy(*groups, _BUCKET).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    within = bucketed.withColumn("_local", F.coalesce(F.sum(weight_col).over(local), F.lit(0)))
    out = within.join(totals, [*groups, _BUCKET], "inner")
    return out.withColumn(before_col, F.col("_offset") + F.col("_local")).drop("_offset", "_local", _BUCKET)


def value_counts_with_position(df: DataFrame, value_col: str, group_cols: Sequence[str] = (),
                               n_buckets: int | None = None) -> DataFrame:
    """Distinct non-null values with their count, rows before them and the group total.

    Columns: groups, ``value_col``, ``_cnt``, ``_before``, ``_total``.
    """
    groups = list(group_cols)
    counts = (df.where(F.col(value_col).isNotNull())
              .groupBy(*groups, value_col).agg(F.count(F.lit(1)).alias("_cnt")))
    return cumulative_before(counts, value_col, "_cnt", groups, n_buckets)


def rank_lookup(df: DataFrame, value_col: str, out_col: str, descending: bool = False,
                total_col: str | None = None, n_buckets: int | None = None) -> DataFrame:
    """Minimum rank of every distinct non-null value of ``value_col``.

    Ascending: ``1 + rows with a strictly smaller value``; descending:
    ``1 + rows with a strictly larger value``. Returns ``(value_col, out_col)``
    and, when asked, ``total_col`` with the number of ranked rows; join it
    back on ``value_col``.
    """
    pos = value_counts_with_position(df.select(value_col), value_col, n_buckets=n_buckets)
    if descending:
        rank = F.col("_total") - F.col("_before") - F.col("_cnt") + 1
    else:
        rank = F.col("_before") + 1
    cols = [F.col(value_col), rank.alias(out_col)]
    if total_col:
        cols.append(F.col("_total").alias(total_col))
    return pos.select(*cols)


def min_rank(df: DataFrame, value_col: str, out_col: str, descending: bool = False,
             total_col: str | None = None, n_buckets: int | None = None) -> DataFrame:
    """Add the minimum rank (ties share the lowest) of ``value_col`` over all rows.

    Rows with a null value get a null rank. Chain calls on a cached input, or
    join several ``rank_lookup`` tables built from the same input, to keep
    the plan small.
    """
    return df.join(rank_lookup(df, value_col, out_col, descending, total_col, n_buckets), value_col, "left")


def row_number_lookup(df: DataFrame, primary_col: str, tiebreak_col: str, out_col: str,
                      total_col: str | None = None, n_buckets: int | None = None) -> DataFrame:
    """1-based row number of the order ``(primary_col, tiebreak_col)``, keyed by ``tiebreak_col``.

    ``tiebreak_col`` must be unique and non-null (a key). Rows sharing a hot
    primary value are split into buckets of the tiebreak value, so no task
    holds the whole tie group.
    """
    keys = df.select(primary_col, tiebreak_col).where(F.col(primary_col).isNotNull())
    per_value = value_counts_with_position(keys.select(primary_col), primary_col, n_buckets=n_buckets).select(
        primary_col, F.col("_before").alias("_primary_before"), F.col("_total").alias("_n"))
    within = cumulative_before(keys.withColumn("_one", F.lit(1)), tiebreak_col, "_one", [primary_col], n_buckets,
                               before_col="_tie_before", total_col="_tie_total")
    numbered = within.join(per_value, primary_col, "inner")
    cols = [tiebreak_col, (F.col("_primary_before") + F.col("_tie_before") + 1).alias(out_col)]
    if total_col:
        cols.append(F.col("_n").alias(total_col))
    return numbered.select(*cols)


def row_number_by(df: DataFrame, primary_col: str, tiebreak_col: str, out_col: str,
                  total_col: str | None = None, n_buckets: int | None = None) -> DataFrame:
    """Add the 1-based row number of the order ``(primary_col, tiebreak_col)``."""
    return df.join(row_number_lookup(df, primary_col, tiebreak_col, out_col, total_col, n_buckets),
                   tiebreak_col, "left")


def exact_quantiles(long_df: DataFrame, group_cols: Sequence[str], value_col: str,
                    probs: Sequence[float], names: Sequence[str] | None = None,
                    n_buckets: int | None = None) -> DataFrame:
    """Linearly interpolated quantiles per group, exactly, without one big buffer.

    The quantile at ``p`` over ``n`` sorted values sits at 0-based position
    ``h = (n - 1) p`` and is ``x[floor h] + (h - floor h)(x[ceil h] - x[floor h])``.
    Each needed order statistic is found as the distinct value whose run of
    positions ``[before, before + count)`` covers it. Returns one row per group
    with the quantile columns (default names ``q<index>``) and ``_n``.
    Nulls are ignored; a group with no values is absent.
    """
    groups = list(group_cols)
    names = list(names or [f"q{i}" for i in range(len(probs))])
    pos = value_counts_with_position(long_df.select(*groups, F.col(value_col).cast("double").alias("_v")),
                                     "_v", groups, n_buckets)
    aggs = [F.max("_total").alias("_n")]
    for p, name in zip(probs, names):
        h = (F.col("_total") - 1) * F.lit(float(p))
        lo = F.floor(h)
        hi = F.ceil(h)
        covers_lo = (F.col("_before") <= lo) & (lo < F.col("_before") + F.col("_cnt"))
        covers_hi = (F.col("_before") <= hi) & (hi < F.col("_before") + F.col("_cnt"))
        aggs += [F.max(F.when(covers_lo, F.col("_v"))).alias(f"_{name}_lo"),
                 F.max(F.when(covers_hi, F.col("_v"))).alias(f"_{name}_hi"),
                 F.max(h - lo).alias(f"_{name}_frac")]
    agg = pos.groupBy(*groups).agg(*aggs)
    out = [*groups, "_n"]
    for name in names:
        lo_v, hi_v, frac = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_frac")
        out.append(F.when(frac == 0, lo_v).otherwise(lo_v + frac * (hi_v - lo_v)).alias(name))
    return agg.select(*out)

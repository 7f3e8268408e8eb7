"""Profiles of purchases and customers: summaries, top values, distributions.

Distribution charts are delivered as the tables behind them: histogram
counts, density curves and box statistics. Exact quantiles come from the
distributed rank helpers, so no task gathers a whole column; the approximate
variants use Spark's bounded-memory sketches for inputs too large for exact
answers.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.binning import equal_width_bins
from ledgerlens.functions.ranking import exact_quantiles
from ledgerlens.functions.rounding import half_even


def unpivot_numeric(df: DataFrame, columns: Sequence[str], name_col: str = "COLUMN_NAME",
                    value_col: str = "_v", keep: Sequence[str] = ()) -> DataFrame:
    """Long form ``(keep..., name, value)`` of numeric columns, values as doubles.

    Null and NaN values are left out.
    """
    parts = ", ".join(f"'{c}', cast(`{c}` as double)" for c in columns)
    long = df.selectExpr(*[f"`{k}`" for k in keep], f"stack({len(columns)}, {parts}) as ({name_col}, {value_col})")
    return long.where(F.col(value_col).isNotNull() & ~F.isnan(F.col(value_col)))


def column_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                     n_buckets: int | None = None) -> dict[str, tuple]:
    """Exact interpolated quantiles of a few columns, fetched as scalars."""
    names = [f"q{i}" for i in range(len(probs))]
    rows = exact_quantiles(unpivot_numeric(df, columns), ["COLUMN_NAME"], "_v", probs, names,
                           n_buckets).collect()
    return {r["COLUMN_NAME"]: tuple(r[n] for n in names) for r in rows}


def _summary(long: DataFrame, group_cols: Sequence[str], approx: bool, approx_accuracy: int = 10000) -> DataFrame:
    groups = list(group_cols)
    moments = long.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("COUNT"), F.avg("_v").alias("MEAN"), F.stddev_samp("_v").alias("STD"),
        F.min("_v").alias("MIN"), F.max("_v").alias("MAX"))
    if approx:
        q = long.groupBy(*groups).agg(
            F.percentile_approx("_v", [0.25, 0.5, 0.75], approx_accuracy).alias("_q"))
        q = q.select(*groups, *[F.col("_q")[i].alias(n) for i, n in enumerate(["Q25", "Q50", "Q75"])])
    else:
        q = exact_quantiles(long, groups, "_v", [0.25, 0.5, 0.75], ["Q25", "Q50", "Q75"]).drop("_n")
    out = moments.join(q, groups, "left")
    return out.select(
        *groups, F.col("COUNT").cast("bigint"), half_even("MEAN", 2).alias("MEAN"),
        half_even("Q50", 2).alias("MEDIAN"), half_even("STD", 2).alias("STD"), half_even("MIN", 2).alias("MIN"),
        half_even("Q25", 2).alias("Q25"), half_even("Q50", 2).alias("Q50"), half_even("Q75", 2).alias("Q75"),
        half_even("MAX", 2).alias("MAX"))


def raw_describe(raw: DataFrame, columns: Sequence[str] = ("QUANTITY", "UNIT_PRICE")) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of raw columns, 2 places.

    Runs on lines as delivered, before any cleaning. Null and NaN values are
    not counted.
    """
    return _summary(unpivot_numeric(raw, columns), ["COLUMN_NAME"], approx=False).drop("MEDIAN")


def numeric_summary(tables: Sequence[tuple[str, DataFrame, Sequence[str]]], approx: bool = False) -> DataFrame:
    """Summary statistics per ``(TABLE_NAME, COLUMN_NAME)`` over non-null values.

    ``tables`` lists ``(name, frame, columns)``. With ``approx`` the quartiles
    come from ``percentile_approx`` (rank error about 1/10,000) instead of the
    exact distributed order statistics.
    """
    longs = [unpivot_numeric(df, cols).withColumn("TABLE_NAME", F.lit(name)) for name, df, cols in tables]
    long = longs[0]
    for other in longs[1:]:
        long = long.unionByName(other)
    return _summary(long, ["TABLE_NAME", "COLUMN_NAME"], approx)


def _categorical_long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    dtypes = dict(df.dtypes)
    parts = []
    for c in columns:
        numeric = dtypes[c] in ("bigint", "int", "smallint", "tinyint", "double", "float") or \
            dtypes[c].startswith("decimal")
        num_key = f"cast(`{c}` as double)" if numeric else "cast(null as double)"
        parts.append(f"'{c}', cast(`{c}` as string), {num_key}")
    return df.selectExpr(f"stack({len(columns)}, {', '.join(parts)}) as (attribute, _value, _num)")


def categorical_profile(purchases: DataFrame,
                        columns: Sequence[str] = ("INVOICE_ID", "STOCK_CODE", "DESCRIPTION", "CUSTOMER_ID", "COUNTRY"),
                        approx: bool = False) -> DataFrame:
    """Distinct count, most frequent value, its count and share, and missing count per column.

    Ties for the most frequent value go to the smallest value in the column's
    own order (numbers numerically). Shares are of all rows. With ``approx``
    the distinct count is a HyperLogLog++ estimate (exact below 1,000 values).
    """
    long = _categorical_long(purchases, columns)
    counts = long.groupBy("attribute", "_value", "_num").agg(F.count(F.lit(1)).alias("_cnt"))
    nonnull = F.col("_value").isNotNull()
    exact_distinct = F.count_if(nonnull)
    distinct = exact_distinct
    if approx:
        est = F.approx_count_distinct(F.when(nonnull, F.col("_value")), 0.01)
        distinct = F.when(est < 1100, exact_distinct).otherwise(est)
    agg = counts.groupBy("attribute").agg(
        distinct.cast("bigint").alias("distinct_values"),
        F.min_by(F.col("_value"), F.when(nonnull, F.struct(-F.col("_cnt"), F.col("_num"), F.col("_value")))).alias(
            "most_frequent"),
        F.max(F.when(nonnull, F.col("_cnt"))).alias("most_frequent_count"),
        F.sum("_cnt").alias("_rows"),
        F.coalesce(F.sum(F.when(~nonnull, F.col("_cnt"))), F.lit(0)).cast("bigint").alias("missing"),
    )
    order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("attribute"))
    return agg.select(
        "attribute", "distinct_values", "most_frequent", F.col("most_frequent_count").cast("bigint"),
        half_even(F.try_divide(F.col("most_frequent_count") * 100.0, F.col("_rows")), 1).alias("most_frequent_pct"),
        "missing").orderBy(order)


def top_values(purchases: DataFrame, limits: Sequence[tuple[str, int]] = (("COUNTRY", 10), ("DESCRIPTION", 15))
               ) -> DataFrame:
    """Most frequent non-null values by line count, ranked, ties by value ascending.

    Each attribute is a top-k (``orderBy().limit()``), which Spark runs as a
    per-partition top-k merged at the end.
    """
    frames = []
    for attr, limit in limits:
        top = (purchases.where(F.col(attr).isNotNull()).groupBy(attr).agg(F.count(F.lit(1)).alias("LINES"))
               .orderBy(F.desc("LINES"), F.asc(attr)).limit(limit))
        ranked = top.select(
            F.lit(attr).alias("ATTRIBUTE"),
            F.row_number().over(Window.partitionBy().orderBy(F.desc("LINES"), F.asc(attr))).cast("int").alias("RANK"),
            F.col(attr).cast("string").alias("VALUE"), F.col("LINES").cast("bigint"))
        frames.append(ranked)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def home_market_share(purchases: DataFrame, home: str = "United Kingdom") -> DataFrame:
    """Percentage of purchase lines in the home country, 1 place; null countries count in the total."""
    return purchases.agg(half_even(F.try_divide(
        F.count_if(F.coalesce(F.col("COUNTRY") == F.lit(home), F.lit(False))) * 100.0,
        F.count(F.lit(1))), 1).alias("HOME_SHARE_PCT"))


def monthly_revenue(purchases: DataFrame) -> DataFrame:
    """Revenue and distinct invoices per calendar month, every month from first to last.

    Months without purchases show 0 and 0. The month spine is generated from
    the first and last month, so its size is the span in months.
    """
    month = F.trunc(F.to_date("INVOICE_DATE"), "month")
    agg = purchases.groupBy(month.alias("_m")).agg(
        F.sum("TOTAL_PRICE").alias("_rev"), F.count_distinct("INVOICE_ID").alias("_inv"))
    span = purchases.agg(F.min(month).alias("_lo"), F.max(month).alias("_hi"))
    spine = span.where(F.col("_lo").isNotNull()).select(
        F.explode(F.sequence("_lo", "_hi", F.expr("interval 1 month"))).alias("_m"))
    out = spine.join(agg, "_m", "left")
    return out.select(
        F.last_day("_m").alias("MONTH_END"),
        half_even(F.coalesce(F.col("_rev"), F.lit(0)), 2).alias("REVENUE"),
        F.coalesce(F.col("_inv"), F.lit(0)).cast("bigint").alias("INVOICES"))


def correlation_matrix(df: DataFrame, columns: Sequence[str] = ("RECENCY", "FREQUENCY", "MONETARY", "AVG_ORDER_VALUE")
                       ) -> DataFrame:
    """Pearson correlation of every ordered column pair over pairwise-complete rows, 2 places.

    Null when a column is constant on those rows or fewer than two remain.
    One aggregate computes every pair.
    """
    aggs = []
    pairs = [(a, b) for a in columns for b in columns]
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        x = F.when(both, F.col(a).cast("double"))
        y = F.when(both, F.col(b).cast("double"))
        aggs += [F.covar_samp(x, y).alias(f"c{i}"), F.stddev_samp(x).alias(f"sx{i}"),
                 F.stddev_samp(y).alias(f"sy{i}")]
    wide = df.agg(*aggs)
    exprs = []
    for i, (a, b) in enumerate(pairs):
        sx, sy = F.col(f"sx{i}"), F.col(f"sy{i}")
        r = F.when((sx > 0) & (sy > 0), F.col(f"c{i}") / (sx * sy))
        # greatest/least skip nulls, so clamp only defined values.
        r = F.when(r.isNotNull(), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))
        exprs.append(F.struct(F.lit(a).alias("ROW_NAME"), F.lit(b).alias("COL_NAME"), half_even(r, 2).alias("CORR")))
    return wide.select(F.inline(F.array(*exprs)))


def _bin_stats(long: DataFrame, groups: list[str]) -> DataFrame:
    stats = long.groupBy(*groups).agg(F.min("_v").alias("_lo0"), F.max("_v").alias("_hi0"))
    same = F.col("_lo0") == F.col("_hi0")
    return stats.select(*groups, F.when(same, F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
                        F.when(same, F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"))


def histogram_long(long: DataFrame, group_cols: Sequence[str], bins: int = 40) -> DataFrame:
    """Equal-width histogram of ``_v`` per group, all bins present.

    Bounds are one row per group; the spine of bins is generated per group, so
    a group with values always has ``bins`` rows and counts sum to its size.
    """
    groups = list(group_cols)
    stats = _bin_stats(long, groups)
    # One row per group (a handful of columns): safe to broadcast.
    binned = long.join(F.broadcast(stats), groups, "inner").withColumn(
        "BIN", equal_width_bins(F.col("_v"), F.col("_lo"), F.col("_hi"), bins))
    counts = binned.groupBy(*groups, "BIN").agg(F.count(F.lit(1)).alias("COUNT"))
    w = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    spine = stats.select(*groups, "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("BIN"))
    out = spine.join(counts, [*groups, "BIN"], "left")
    return out.select(
        *groups, F.col("BIN").cast("int"),
        (F.col("_lo") + (F.col("BIN") - 1) * w).alias("BIN_START"),
        F.when(F.col("BIN") == bins, F.col("_hi")).otherwise(F.col("_lo") + F.col("BIN") * w).alias("BIN_END"),
        F.coalesce(F.col("COUNT"), F.lit(0)).cast("bigint").alias("COUNT"))


def _histogram_inputs(tables: Sequence[tuple[str, DataFrame, Sequence[str]]]) -> DataFrame:
    longs = [unpivot_numeric(df, cols).withColumn("TABLE_NAME", F.lit(name)) for name, df, cols in tables]
    long = longs[0]
    for other in longs[1:]:
        long = long.unionByName(other)
    return long


def histogram(tables: Sequence[tuple[str, DataFrame, Sequence[str]]], bins: int = 40) -> DataFrame:
    """Equal-width bin counts per ``(TABLE_NAME, COLUMN_NAME)``; the last bin is closed."""
    return histogram_long(_histogram_inputs(tables), ["TABLE_NAME", "COLUMN_NAME"], bins)


def density_curve(tables: Sequence[tuple[str, DataFrame, Sequence[str]]], points: int = 200, bins: int = 40
                  ) -> DataFrame:
    """Gaussian kernel density of each column on ``points`` grid points, scaled to counts per bin.

    Bandwidth ``h = s n^(-1/5)`` (Scott's rule). Values are first collapsed to
    ``(value, count)``; each task then adds its values' kernels on the grid
    with NumPy and emits one partial sum per grid point, and Spark adds the
    partials. Columns with fewer than two values or no spread have no rows.
    """
    long = _histogram_inputs(tables)
    keys = ["TABLE_NAME", "COLUMN_NAME"]
    stats = long.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("_v").alias("s"),
                                    F.min("_v").alias("lo"), F.max("_v").alias("hi"))
    # One row per column: a bounded handful of scalars drive the kernel.
    params = {}
    for r in stats.collect():
        if r["n"] is None or r["n"] < 2 or r["s"] is None or not r["s"] > 0:
            continue
        h = r["s"] * r["n"] ** (-0.2)
        params[(r["TABLE_NAME"], r["COLUMN_NAME"])] = (float(r["lo"]), float(r["hi"]), float(h))
    spark = long.sparkSession
    schema = "TABLE_NAME string, COLUMN_NAME string, POINT int, X double, DENSITY double"
    if not params:
        return spark.createDataFrame([], schema)
    counts = long.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_cnt"))

    def kernel(batches):
        acc: dict = {}
        for pdf in batches:
            for (t, c), part in pdf.groupby(["TABLE_NAME", "COLUMN_NAME"]):
                if (t, c) not in params:
                    continue
                lo, hi, h = params[(t, c)]
                grid = lo + np.arange(points) * (hi - lo) / (points - 1)
                x = part["_v"].to_numpy(dtype=float)
                w = part["_cnt"].to_numpy(dtype=float)
                total = acc.setdefault((t, c), np.zeros(points))
                for start in range(0, len(x), 4096):
                    xs, ws = x[start:start + 4096], w[start:start + 4096]
                    z = (grid[None, :] - xs[:, None]) / h
                    total += (ws[:, None] * np.exp(-0.5 * z * z)).sum(axis=0)
        for (t, c), total in acc.items():
            yield pd.DataFrame({"TABLE_NAME": t, "COLUMN_NAME": c, "POINT": np.arange(points, dtype=np.int32),
                                "SUM": total})

    partial = counts.mapInPandas(kernel, "TABLE_NAME string, COLUMN_NAME string, POINT int, SUM double")
    summed = partial.groupBy(*keys, "POINT").agg(F.sum("SUM").alias("_sum"))
    prm = spark.createDataFrame([(t, c, lo, hi, h) for (t, c), (lo, hi, h) in params.items()],
                                "TABLE_NAME string, COLUMN_NAME string, lo double, hi double, h double")
    out = summed.join(F.broadcast(prm), keys, "inner")
    x = F.col("lo") + F.col("POINT") * (F.col("hi") - F.col("lo")) / F.lit(points - 1)
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    dens = width / (F.col("h") * F.lit(math.sqrt(2 * math.pi))) * F.col("_sum")
    return out.select(*keys, F.col("POINT").cast("int"), x.alias("X"), dens.alias("DENSITY"))


def box_stats_long(long: DataFrame, group_cols: Sequence[str], factor: float = 1.5) -> DataFrame:
    """Box statistics of ``_v`` per group: N, quartiles, whiskers and outlier count.

    Whiskers are the furthest values within ``factor`` IQR of the quartiles;
    outliers lie beyond the whiskers. The per-group quartile table is tiny and
    joined back by group.
    """
    groups = list(group_cols)
    q = exact_quantiles(long, groups, "_v", [0.25, 0.5, 0.75], ["Q1", "MEDIAN", "Q3"])
    iqr = F.col("Q3") - F.col("Q1")
    fences = q.select(*groups, "Q1", "MEDIAN", "Q3", (F.col("Q1") - factor * iqr).alias("_lf"),
                      (F.col("Q3") + factor * iqr).alias("_uf"))
    # One row per group (columns or tiers): bounded, safe to broadcast.
    joined = long.join(F.broadcast(fences), groups, "inner")
    agg = joined.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("N"), F.first("Q1").alias("Q1"), F.first("MEDIAN").alias("MEDIAN"),
        F.first("Q3").alias("Q3"),
        F.min(F.when(F.col("_v") >= F.col("_lf"), F.col("_v"))).alias("LOWER_WHISKER"),
        F.max(F.when(F.col("_v") <= F.col("_uf"), F.col("_v"))).alias("UPPER_WHISKER"),
        F.count_if((F.col("_v") < F.col("_lf")) | (F.col("_v") > F.col("_uf"))).alias("OUTLIERS"))
    return agg.select(*groups, F.col("N").cast("bigint"), "Q1", "MEDIAN", "Q3", "LOWER_WHISKER",
                      "UPPER_WHISKER", F.col("OUTLIERS").cast("bigint"))


def box_stats(rfm: DataFrame, columns: Sequence[str] = ("RECENCY", "FREQUENCY", "MONETARY")) -> DataFrame:
    """Box statistics of each column over all rows."""
    return box_stats_long(unpivot_numeric(rfm, columns), ["COLUMN_NAME"])

"""Customer ratings and scores appended to the RFM table.

Ratings are min-rank percentiles scaled to (0, 5]; scores are 1-4 quartile
bins. Ranks and quantiles are exact but computed without a single-partition
window (see ``functions.ranking``): at a billion customers a global sort in one
task would not finish.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.ranking import auto_buckets, rank_lookup, row_number_lookup
from ledgerlens.functions.rounding import half_even
from ledgerlens.operators.profiling import column_quantiles
from ledgerlens.schema import HOME_COUNTRY


def rfm_ratings(rfm: DataFrame, scale: float = 5.0, n_buckets: int | None = None) -> DataFrame:
    """Add ``RECENCY_RATING``, ``FREQUENCY_RATING`` and ``MONETARY_RATING``.

    ``rating = scale x min_rank / n``: recency ranks from the largest value (so
    recent buyers rate high), frequency and monetary from the smallest. Ties
    share the lowest rank: 1, 1, 2, 5 rate 1.25, 1.25, 3.75, 5.
    """
    out = (rfm.join(rank_lookup(rfm, "RECENCY", "_r_rank", True, "_n", n_buckets), "RECENCY", "left")
           .join(rank_lookup(rfm, "FREQUENCY", "_f_rank", n_buckets=n_buckets), "FREQUENCY", "left")
           .join(rank_lookup(rfm, "MONETARY", "_m_rank", n_buckets=n_buckets), "MONETARY", "left"))
    n = F.col("_n").cast("double")
    return (out.withColumn("RECENCY_RATING", F.lit(scale) * F.col("_r_rank") / n)
            .withColumn("FREQUENCY_RATING", F.lit(scale) * F.col("_f_rank") / n)
            .withColumn("MONETARY_RATING", F.lit(scale) * F.col("_m_rank") / n)
            .drop("_r_rank", "_f_rank", "_m_rank", "_n"))


def _quartile_bin(col: str, q: tuple) -> F.Column:
    v = F.col(col).cast("double")
    b = F.lit(1)
    for edge in q:
        b = b + F.when(v > F.lit(float(edge)), 1).otherwise(0)
    return b


def quartile_scores(rfm: DataFrame, n_buckets: int | None = None, source: DataFrame | None = None) -> DataFrame:
    """Add ``R_SCORE`` (4 to 1) and ``M_SCORE`` (1 to 4) from right-closed quartile bins.

    ``bin = 1 + [x > q1] + [x > q2] + [x > q3]`` on exact interpolated
    quartiles; coinciding edges leave a bin empty rather than failing.
    """
    q = column_quantiles(source if source is not None else rfm, ["RECENCY", "MONETARY"], (0.25, 0.5, 0.75),
                         n_buckets)
    if not q:
        return rfm.withColumn("R_SCORE", F.lit(None).cast("int")).withColumn("M_SCORE", F.lit(None).cast("int"))
    return (rfm.withColumn("R_SCORE", (F.lit(5) - _quartile_bin("RECENCY", q["RECENCY"])).cast("int"))
            .withColumn("M_SCORE", _quartile_bin("MONETARY", q["MONETARY"]).cast("int")))


def frequency_score(rfm: DataFrame, n_buckets: int | None = None) -> DataFrame:
    """Add ``F_SCORE``: quartile of the row number by ``(FREQUENCY, CUSTOMER_ID)``.

    ``F_SCORE = max(1, ceil(4 (r - 1) / (n - 1)))``, 1 when ``n = 1``. For
    n = 6 the scores are 1, 1, 2, 3, 4, 4. Equal frequencies may score
    differently, split by customer id.
    """
    out = rfm.join(row_number_lookup(rfm, "FREQUENCY", "CUSTOMER_ID", "_r", "_n", n_buckets), "CUSTOMER_ID", "left")
    score = F.when(F.col("_n") <= 1, F.lit(1)).otherwise(
        F.greatest(F.lit(1), F.ceil(F.lit(4.0) * (F.col("_r") - 1) / (F.col("_n") - 1))))
    return out.withColumn("F_SCORE", score.cast("int")).drop("_r", "_n")


def rfm_score(scored: DataFrame) -> DataFrame:
    """Add ``RFM_SCORE = R_SCORE + F_SCORE + M_SCORE`` (3 to 12)."""
    return scored.withColumn("RFM_SCORE", (F.col("R_SCORE") + F.col("F_SCORE") + F.col("M_SCORE")).cast("int"))


def customer_attributes(purchases: DataFrame, rfm: DataFrame, home: str = HOME_COUNTRY,
                        season_start: int = 9) -> DataFrame:
    """Per RFM customer: first known country, home flag and seasonal spend share.

    ``COUNTRY`` is the non-null country of the customer's first purchase line by
    ``(INVOICE_DATE, INVOICE_ID, COUNTRY)``; ``IS_UK`` is 1 when it equals the
    home country exactly. ``Q4_SPEND_SHARE`` is the gross spend in months
    ``season_start``..12 over ``GROSS_MONETARY``, 4 places, 0 if none. Both come
    from one aggregate over the purchases.
    """
    lines = purchases.where(F.col("CUSTOMER_ID").isNotNull())
    order_key = F.struct(F.col("INVOICE_DATE"), F.col("INVOICE_ID"), F.col("COUNTRY"))
    agg = lines.groupBy("CUSTOMER_ID").agg(
        F.min_by(F.col("COUNTRY"), F.when(F.col("COUNTRY").isNotNull(), order_key)).alias("COUNTRY"),
        F.sum(F.when(F.month("INVOICE_DATE") >= season_start, F.col("TOTAL_PRICE"))).alias("_season"),
        F.sum("TOTAL_PRICE").alias("_gross"))
    share = F.when(F.col("_season").isNull(), F.lit(0.0)).otherwise(
        half_even(F.try_divide(F.col("_season").cast("double"), F.col("_gross").cast("double")), 4))
    attrs = agg.select("CUSTOMER_ID", "COUNTRY",
                       F.when(F.coalesce(F.col("COUNTRY") == F.lit(home), F.lit(False)), 1).otherwise(0)
                       .cast("int").alias("IS_UK"),
                       share.cast("double").alias("Q4_SPEND_SHARE"))
    return rfm.select("CUSTOMER_ID").join(attrs, "CUSTOMER_ID", "left").select(
        "CUSTOMER_ID", "COUNTRY", F.coalesce(F.col("IS_UK"), F.lit(0)).cast("int").alias("IS_UK"),
        F.coalesce(F.col("Q4_SPEND_SHARE"), F.lit(0.0)).alias("Q4_SPEND_SHARE"))


RATED_COLUMNS = ["CUSTOMER_ID", "RECENCY", "FREQUENCY", "GROSS_MONETARY", "REFUNDS", "MONETARY",
                 "AVG_ORDER_VALUE", "RECENCY_log", "FREQUENCY_log", "MONETARY_log",
                 "RECENCY_RATING", "FREQUENCY_RATING", "MONETARY_RATING", "R_SCORE", "F_SCORE", "M_SCORE",
                 "RFM_SCORE", "COUNTRY", "IS_UK", "Q4_SPEND_SHARE"]


def rated_customers(rfm: DataFrame, purchases: DataFrame, home: str = HOME_COUNTRY,
                    season_start: int = 9) -> DataFrame:
    """The RFM table with ratings, scores, total score, first country and seasonal share.

    Every lookup (three rank tables, the frequency row numbers and the
    per-customer attributes) is built from the same cached RFM table and
    joined on once, so the plan stays linear in the number of lookups.
    """
    base = rfm.select(*[c for c in rfm.columns if not c.startswith("_")]).persist()
    nb = auto_buckets(base.sparkSession, base.count())
    out = rfm_ratings(base, n_buckets=nb)
    out = out.join(row_number_lookup(base, "FREQUENCY", "CUSTOMER_ID", "_r", "_n2", nb), "CUSTOMER_ID", "left")
    n = F.col("_n2")
    f_score = F.when(n <= 1, F.lit(1)).otherwise(
        F.greatest(F.lit(1), F.ceil(F.lit(4.0) * (F.col("_r") - 1) / (n - 1))))
    out = quartile_scores(out.withColumn("F_SCORE", f_score.cast("int")).drop("_r", "_n2"), nb, source=base)
    out = rfm_score(out)
    out = out.join(customer_attributes(purchases, base, home, season_start), "CUSTOMER_ID", "left")
    return out.select(*RATED_COLUMNS)

"""Sales diagnostics: trading calendar, cancellations and refunds, products.

Every measure is a grouped aggregate over cleaned lines followed by work on
small result tables (7 weekdays, 24 hours, top-N products). Money stays an
exact decimal until it is rounded for output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.ranking import exact_quantiles
from ledgerlens.functions.rounding import half_even
from ledgerlens.operators.profiling import histogram_long

# English weekday names, Monday (0) first.
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def join_one_row(*frames: DataFrame) -> DataFrame:
    """Put one-row DataFrames side by side (an equi-join on a constant key)."""
    out = frames[0].withColumn("_one", F.lit(1))
    for f in frames[1:]:
        out = out.join(f.withColumn("_one", F.lit(1)), "_one", "inner")
    return out.drop("_one")


def _period_profile(purchases: DataFrame, key) -> DataFrame:
    return purchases.groupBy(key.alias("_key")).agg(
        F.count_distinct("INVOICE_ID").alias("_txn"), F.count(F.lit(1)).alias("_lines"),
        F.sum("TOTAL_PRICE").alias("_rev"))


def weekday_profile_exact(purchases: DataFrame) -> DataFrame:
    """Unrounded weekday aggregates for all seven days: ``DAY, _txn, _lines, _rev``."""
    agg = _period_profile(purchases, F.weekday("INVOICE_DATE"))
    spine = purchases.sparkSession.range(7).select(F.col("id").cast("int").alias("DAY"))
    out = spine.join(agg.withColumnRenamed("_key", "DAY"), "DAY", "left")
    return out.select("DAY", F.coalesce("_txn", F.lit(0)).alias("_txn"), F.coalesce("_lines", F.lit(0)).alias("_lines"),
                      F.coalesce("_rev", F.lit(0).cast("decimal(38,4)")).alias("_rev"))


def hour_profile_exact(purchases: DataFrame) -> DataFrame:
    """Unrounded aggregates for hours with sales: ``HOUR, _txn, _lines, _rev``."""
    return _period_profile(purchases, F.hour("INVOICE_DATE")).withColumnRenamed("_key", "HOUR")


def _shares(df: DataFrame) -> list:
    total = F.sum("_rev").over(Window.partitionBy())  # 7 or 24 rows
    return [half_even(F.col("_rev"), 2).alias("REVENUE"),
            F.when(F.col("_txn") > 0, half_even(F.col("_rev") / F.col("_txn"), 2)).otherwise(F.lit(0.0))
            .alias("REVENUE_PER_TXN"),
            F.coalesce(half_even(F.try_divide(F.col("_rev") * 100, total), 1), F.lit(0.0)).alias("REVENUE_PCT")]


def weekday_profile(purchases: DataFrame) -> DataFrame:
    """Invoices, lines and revenue per weekday, Monday (0) first, zero-filled."""
    names = F.array(*[F.lit(n) for n in DAY_NAMES])
    ex = weekday_profile_exact(purchases)
    return ex.select(F.col("DAY").cast("int"), F.element_at(names, F.col("DAY") + 1).alias("DAY_NAME"),
                     F.col("_txn").cast("bigint").alias("TRANSACTIONS"),
                     F.col("_lines").cast("bigint").alias("LINE_ITEMS"), *_shares(ex)).orderBy("DAY")


def hour_profile(purchases: DataFrame) -> DataFrame:
    """Invoices and revenue per hour of day, for hours with sales."""
    ex = hour_profile_exact(purchases)
    return ex.select(F.col("HOUR").cast("int"), F.col("_txn").cast("bigint").alias("TRANSACTIONS"),
                     *_shares(ex)).orderBy("HOUR")


def trading_peaks(purchases: DataFrame) -> DataFrame:
    """Peak day by revenue, peak hour by invoices and the weekdays with no trade.

    Ties go to the earliest day (from Monday) and the smallest hour.
    """
    names = F.array(*[F.lit(n) for n in DAY_NAMES])
    days = weekday_profile_exact(purchases).agg(
        F.element_at(names, F.max_by(F.col("DAY"), F.struct(F.col("_rev"), -F.col("DAY"))) + 1).alias("PEAK_DAY"),
        F.transform(F.array_sort(F.collect_list(F.when(F.col("_txn") == 0, F.col("DAY")))),
                    lambda d: F.element_at(names, d + 1)).alias("NO_TRADE_DAYS"))
    hours = hour_profile_exact(purchases).agg(
        F.max_by(F.col("HOUR"), F.struct(F.col("_txn"), -F.col("HOUR"))).cast("int").alias("PEAK_HOUR"))
    return join_one_row(days, hours).select("PEAK_DAY", "PEAK_HOUR", "NO_TRADE_DAYS")


def customer_refund_sums(lines: DataFrame) -> DataFrame:
    """Per non-null customer: purchase and cancellation presence and exact sums."""
    cancel = F.col("IS_CANCELLATION")
    return lines.where(F.col("CUSTOMER_ID").isNotNull()).groupBy("CUSTOMER_ID").agg(
        F.count_if(~cancel).alias("_p_lines"), F.count_if(cancel).alias("_c_lines"),
        F.sum(F.when(~cancel, F.col("TOTAL_PRICE"))).alias("_p_sum"),
        F.sum(F.when(cancel, F.col("TOTAL_PRICE"))).alias("_c_sum"))


def refund_ratio_exact(lines: DataFrame) -> DataFrame:
    """``CUSTOMER_ID, REFUND_RATIO`` for customers with purchases and cancellations."""
    sums = customer_refund_sums(lines)
    both = sums.where((F.col("_p_lines") > 0) & (F.col("_c_lines") > 0) & (F.col("_p_sum") != 0))
    return both.select("CUSTOMER_ID", (F.abs(F.col("_c_sum")).cast("double") / F.col("_p_sum").cast("double"))
                       .alias("REFUND_RATIO"))


def refund_ratio(lines: DataFrame) -> DataFrame:
    """Refund value over gross purchases per customer present on both sides; can exceed 1."""
    return refund_ratio_exact(lines)


def cancellation_summary(lines: DataFrame) -> DataFrame:
    """Eleven figures on cancellations, refunds and customer refund ratios, one row."""
    cancel = F.col("IS_CANCELLATION")
    totals = lines.agg(
        F.count_if(cancel).cast("bigint").alias("cancellation_lines"),
        F.count_if(~cancel).cast("bigint").alias("purchase_lines"),
        F.coalesce(F.sum(F.when(cancel, F.abs("TOTAL_PRICE"))), F.lit(0)).alias("_refund"),
        F.coalesce(F.sum(F.when(~cancel, F.col("TOTAL_PRICE"))), F.lit(0)).alias("_gross"))
    sums = customer_refund_sums(lines)
    customers = sums.agg(
        F.count_if(F.col("_p_lines") > 0).cast("bigint").alias("customers_total"),
        F.count_if((F.col("_p_lines") > 0) & (F.col("_c_lines") > 0)).cast("bigint")
        .alias("customers_with_cancellation"))
    ratios = refund_ratio_exact(lines)
    ratio_stats = ratios.agg(F.count_if(F.col("REFUND_RATIO") > 0.5).cast("bigint").alias("customers_refund_over_50pct"),
                             F.count_if(F.col("REFUND_RATIO") >= 1).cast("bigint").alias("customers_net_nonpositive"))
    median = exact_quantiles(ratios.withColumn("_g", F.lit(1)), ["_g"], "REFUND_RATIO", [0.5], ["_median"])
    median_row = median.select("_median").unionByName(
        lines.sparkSession.createDataFrame([(None,)], "_median double")).agg(F.max("_median").alias("_median"))
    out = join_one_row(totals, customers, ratio_stats, median_row)
    net = F.col("_gross") - F.col("_refund")
    return out.select(
        "cancellation_lines", "purchase_lines",
        half_even(F.col("_refund"), 2).alias("refund_value"), half_even(F.col("_gross"), 2).alias("gross_revenue"),
        half_even(net, 2).alias("net_revenue"),
        half_even(F.try_divide(F.col("_refund") * 100, net), 2).alias("overstatement_pct"),
        "customers_with_cancellation", "customers_total",
        half_even(F.col("_median") * 100, 1).alias("median_refund_ratio_pct"),
        "customers_refund_over_50pct", "customers_net_nonpositive")


def monthly_refunds(cancellations: DataFrame) -> DataFrame:
    """Refunded value per ``yyyy-MM`` month with cancellations: ``|sum of totals|``."""
    return (cancellations.groupBy(F.date_format("INVOICE_DATE", "yyyy-MM").alias("MONTH"))
            .agg(F.abs(F.sum("TOTAL_PRICE")).cast("double").alias("REFUNDS")).orderBy("MONTH"))


def refund_ratio_histogram(lines: DataFrame, bins: int = 40) -> DataFrame:
    """Equal-width histogram of ``100 x REFUND_RATIO`` over ratios up to 1."""
    values = refund_ratio_exact(lines).where(F.col("REFUND_RATIO") <= 1).select(
        F.lit(1).alias("_g"), (F.col("REFUND_RATIO") * 100).alias("_v"))
    return histogram_long(values, ["_g"], bins).drop("_g").orderBy("BIN")


def top_products(lines: DataFrame, top_n: int = 10) -> DataFrame:
    """Top stock codes by exact gross revenue, ties by code, with volumes, refunds and share.

    The per-code aggregate runs over all purchases; only the ``top_n`` rows meet
    the refunds and the revenue total.
    """
    purchases = lines.where(~F.col("IS_CANCELLATION"))
    per_code = purchases.where(F.col("STOCK_CODE").isNotNull()).groupBy("STOCK_CODE").agg(
        F.mode("DESCRIPTION", True).alias("DESCRIPTION"), F.count(F.lit(1)).alias("LINE_ITEMS"),
        F.sum("QUANTITY").alias("UNITS"), F.sum("TOTAL_PRICE").alias("_rev"),
        F.count_distinct("CUSTOMER_ID").alias("CUSTOMERS"), F.avg("UNIT_PRICE").alias("_avg_price"))
    top = per_code.orderBy(F.desc("_rev"), F.asc("STOCK_CODE")).limit(top_n)
    refunds = (lines.where(F.col("IS_CANCELLATION") & F.col("STOCK_CODE").isNotNull())
               .groupBy("STOCK_CODE").agg(F.abs(F.sum("TOTAL_PRICE")).alias("_refunds")))
    total = purchases.agg(F.sum("TOTAL_PRICE").alias("_all"))
    out = join_one_row(top.join(refunds, "STOCK_CODE", "left"), total)
    rev2 = F.bround(F.col("_rev"), 2)
    ref2 = F.bround(F.coalesce(F.col("_refunds"), F.lit(0)), 2)
    ranked = out.select(
        F.row_number().over(Window.partitionBy().orderBy(F.desc("_rev"), F.asc("STOCK_CODE"))).cast("int")
        .alias("RANK"),  # top_n rows
        "STOCK_CODE", "DESCRIPTION", F.col("LINE_ITEMS").cast("bigint"), F.col("UNITS").cast("bigint"),
        rev2.cast("double").alias("REVENUE"), F.col("CUSTOMERS").cast("bigint"),
        half_even(F.col("_avg_price"), 2).alias("AVG_UNIT_PRICE"), ref2.cast("double").alias("REFUNDS"),
        half_even(rev2 - ref2, 2).alias("NET_REVENUE"),
        half_even(F.try_divide(F.col("_rev") * 100, F.col("_all")), 2).alias("REVENUE_PCT"))
    return ranked.orderBy("RANK")


def _code_descriptions(purchases: DataFrame) -> DataFrame:
    return (purchases.where(F.col("STOCK_CODE").isNotNull() & F.col("DESCRIPTION").isNotNull())
            .groupBy("STOCK_CODE", "DESCRIPTION").agg(F.count(F.lit(1)).alias("_n")))


def description_variants(purchases: DataFrame, top: int = 10) -> DataFrame:
    """The codes with most distinct descriptions (more than one), with each spelling's line count.

    Codes are chosen from per-code counts first; only the chosen codes gather
    their spellings into a list.
    """
    pairs = _code_descriptions(purchases)
    per_code = pairs.groupBy("STOCK_CODE").agg(F.count(F.lit(1)).alias("VARIANTS"))
    chosen = per_code.where(F.col("VARIANTS") > 1).orderBy(F.desc("VARIANTS"), F.asc("STOCK_CODE")).limit(top)
    listed = pairs.join(chosen, "STOCK_CODE", "left_semi").groupBy("STOCK_CODE").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("_n")).alias("neg_lines"), F.col("DESCRIPTION")))).alias(
            "_entries"))
    out = chosen.join(listed, "STOCK_CODE", "inner")
    text = F.array_join(F.transform("_entries", lambda e: F.format_string(
        "%s (x%d)", e.getField("DESCRIPTION"), -e.getField("neg_lines"))), " | ")
    return out.select("STOCK_CODE", F.col("VARIANTS").cast("bigint"), text.alias("DESCRIPTIONS")).orderBy(
        F.desc("VARIANTS"), F.asc("STOCK_CODE"))


def description_consistency(lines: DataFrame, top_n: int = 10) -> DataFrame:
    """How consistently codes and descriptions map to each other, plus the top products' revenue share."""
    purchases = lines.where(~F.col("IS_CANCELLATION"))
    coded = purchases.where(F.col("STOCK_CODE").isNotNull())
    per_code = coded.groupBy("STOCK_CODE").agg(F.count_distinct("DESCRIPTION").alias("_d"))
    codes = per_code.agg(
        F.count(F.lit(1)).cast("bigint").alias("stock_codes"),
        F.count_if(F.col("_d") > 1).cast("bigint").alias("codes_with_multiple_descriptions"),
        F.coalesce(F.max("_d"), F.lit(0)).cast("bigint").alias("max_descriptions_on_one_code"))
    per_desc = (coded.where(F.col("DESCRIPTION").isNotNull()).groupBy("DESCRIPTION")
                .agg(F.count_distinct("STOCK_CODE").alias("_c")))
    descs = per_desc.agg(F.count_if(F.col("_c") > 1).cast("bigint").alias("descriptions_on_multiple_codes"))
    share = top_products(lines, top_n).agg(F.sum("REVENUE_PCT").alias("_top_pct"))
    out = join_one_row(codes, descs, share)
    return out.select(
        "stock_codes", "codes_with_multiple_descriptions",
        half_even(F.try_divide(F.col("codes_with_multiple_descriptions") * 100.0, F.col("stock_codes")), 1)
        .alias("codes_with_multiple_pct"),
        "max_descriptions_on_one_code", "descriptions_on_multiple_codes",
        F.coalesce(half_even(F.col("_top_pct"), 1), F.lit(0.0)).alias("top_n_revenue_pct"))


def _long(section: str, df: DataFrame, item_col: str | None, metrics: Sequence[str],
          texts: Sequence[str] = ()) -> DataFrame:
    item = F.col(item_col).cast("string") if item_col else F.lit(None).cast("string")
    rows = [F.struct(F.lit(section).alias("SECTION"), item.alias("ITEM"), F.lit(m).alias("METRIC"),
                     F.col(m).cast("double").alias("VALUE"), F.lit(None).cast("string").alias("TEXT"))
            for m in metrics]
    rows += [F.struct(F.lit(section).alias("SECTION"), item.alias("ITEM"), F.lit(t).alias("METRIC"),
                      F.lit(None).cast("double").alias("VALUE"), F.col(t).cast("string").alias("TEXT"))
             for t in texts]
    return df.select(F.inline(F.array(*rows)))


def sales_diagnostics(lines: DataFrame, top_n: int = 10) -> DataFrame:
    """Every diagnostic above as one long table ``SECTION, ITEM, METRIC, VALUE, TEXT``.

    Sections: weekday, hour, peaks, cancellations, monthly_refunds, top_products,
    description_variants, description_consistency. Numbers go in ``VALUE``,
    names and lists in ``TEXT``.
    """
    purchases = lines.where(~F.col("IS_CANCELLATION"))
    cancellations = lines.where(F.col("IS_CANCELLATION"))
    parts = [
        _long("weekday", weekday_profile(purchases), "DAY_NAME",
              ["TRANSACTIONS", "LINE_ITEMS", "REVENUE", "REVENUE_PER_TXN", "REVENUE_PCT"]),
        _long("hour", hour_profile(purchases), "HOUR", ["TRANSACTIONS", "REVENUE", "REVENUE_PER_TXN", "REVENUE_PCT"]),
        _long("peaks", trading_peaks(purchases).withColumn("NO_TRADE", F.array_join("NO_TRADE_DAYS", ", ")), None,
              ["PEAK_HOUR"], ["PEAK_DAY", "NO_TRADE"]),
        _long("cancellations", cancellation_summary(lines), None,
              ["cancellation_lines", "purchase_lines", "refund_value", "gross_revenue", "net_revenue",
               "overstatement_pct", "customers_with_cancellation", "customers_total", "median_refund_ratio_pct",
               "customers_refund_over_50pct", "customers_net_nonpositive"]),
        _long("monthly_refunds", monthly_refunds(cancellations), "MONTH", ["REFUNDS"]),
        _long("top_products", top_products(lines, top_n), "STOCK_CODE",
              ["RANK", "LINE_ITEMS", "UNITS", "REVENUE", "CUSTOMERS", "AVG_UNIT_PRICE", "REFUNDS", "NET_REVENUE",
               "REVENUE_PCT"], ["DESCRIPTION"]),
        _long("description_variants", description_variants(purchases), "STOCK_CODE", ["VARIANTS"],
              ["DESCRIPTIONS"]),
        _long("description_consistency", description_consistency(lines, top_n), None,
              ["stock_codes", "codes_with_multiple_descriptions", "codes_with_multiple_pct",
               "max_descriptions_on_one_code", "descriptions_on_multiple_codes", "top_n_revenue_pct"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

"""Cleaning of raw invoice lines with an audit trail.

The rules run in a fixed order and every dropped row is charged to the first
rule that drops it: exact duplicates, then service (non-product) codes, then
non-positive prices. Cancellations are recognised by the upper-case ``C``
invoice prefix, never by the sign of the quantity, and are kept apart from
purchases rather than dropped.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.schema import CANONICAL_COLUMNS, SERVICE_CODES, TOTAL_TYPE


def positive_price(price: Column) -> Column:
    """True only for a price above zero; null and NaN give false."""
    as_double = price.cast("double")
    return F.coalesce((as_double > 0) & ~F.isnan(as_double), F.lit(False))


def is_service_code(code: Column, codes: Sequence[str] = SERVICE_CODES) -> Column:
    """True when the code equals a service code exactly; null codes give false."""
    return F.coalesce(code.isin(list(codes)), F.lit(False))


def is_cancellation(invoice: Column, prefix: str = "C") -> Column:
    """True when the invoice number starts with the upper-case prefix; null gives false."""
    return F.coalesce(invoice.startswith(prefix), F.lit(False))


def missing_values(lines: DataFrame, columns: Sequence[str] = tuple(CANONICAL_COLUMNS)) -> DataFrame:
    """Missing values per column: null, or NaN in a floating column.

    One row per column, ``COLUMN_NAME, MISSING_COUNT, HAS_MISSING, ANY_MISSING``;
    every listed column appears even with nothing missing. One pass, one
    aggregate.
    """
    dtypes = dict(lines.dtypes)
    aggs = []
    for c in columns:
        miss = F.col(c).isNull()
        if dtypes[c] in ("double", "float"):
            miss = miss | F.isnan(F.col(c))
        aggs.append(F.count_if(miss).alias(c))
    wide = lines.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    long = wide.selectExpr(f"stack({len(columns)}, {stack}) as (COLUMN_NAME, MISSING_COUNT)")
    return long.select(
        "COLUMN_NAME",
        F.col("MISSING_COUNT").cast("bigint").alias("MISSING_COUNT"),
        (F.col("MISSING_COUNT") > 0).alias("HAS_MISSING"),
        F.max(F.col("MISSING_COUNT") > 0).over(_all_rows()).alias("ANY_MISSING"),
    )


def _all_rows():
    from pyspark.sql import Window
    return Window.partitionBy()


def deal_out(lines: DataFrame) -> DataFrame:
    """The lines of a file with equal ones in the same task, for steps that compare whole lines.

    Else Spark would first compare those of each stretch of the file, and a stretch of a compressed
    file holds more lines than fit in memory.
    """
    # Floating columns stay out: they hold equal values that differ in their bits.
    exact = [F.col("`" + name.replace("`", "``") + "`") for name, kind in lines.dtypes
             if kind in ("string", "int", "bigint", "timestamp_ntz", "timestamp")]
    return lines.repartition(*exact) if exact else lines


def drop_duplicates(lines: DataFrame) -> DataFrame:
    """Keep one copy of rows equal in every column; nulls (and NaNs) compare equal."""
    return lines.dropDuplicates()


def drop_service_codes(lines: DataFrame, codes: Sequence[str] = SERVICE_CODES) -> DataFrame:
    """Drop lines whose stock code is exactly a service code; null codes stay."""
    return lines.where(~is_service_code(F.col("STOCK_CODE"), codes))


def drop_nonpositive_price(lines: DataFrame) -> DataFrame:
    """Keep lines with a unit price above zero; quantity is not looked at."""
    return lines.where(positive_price(F.col("UNIT_PRICE")))


def line_total(lines: DataFrame) -> DataFrame:
    """Add ``TOTAL_PRICE = QUANTITY x UNIT_PRICE`` as an exact decimal(38,4).

    A floating price is first taken as a decimal rounded half to even to four
    places; a NaN or null factor gives a null total.
    """
    dtypes = dict(lines.dtypes)
    price = F.col("UNIT_PRICE")
    if dtypes["UNIT_PRICE"] in ("double", "float"):
        price = F.when(F.isnan(price), F.lit(None)).otherwise(F.bround(price, 4)).cast("decimal(18,4)")
    total = (F.col("QUANTITY").cast("decimal(20,0)") * price).cast(TOTAL_TYPE)
    return lines.withColumn("TOTAL_PRICE", total)


def split_cancellations(lines: DataFrame, prefix: str = "C") -> DataFrame:
    """Add ``IS_CANCELLATION`` from the upper-case invoice prefix."""
    return lines.withColumn("IS_CANCELLATION", is_cancellation(F.col("INVOICE_ID"), prefix))


def cleaning_report(lines: DataFrame, codes: Sequence[str] = SERVICE_CODES, prefix: str = "C") -> DataFrame:
    """The seven audit counters of ``clean_transactions`` as one row.

    Duplicates are counted from one grouped count over all columns (map-side
    combined, so a heavily repeated line costs one row per task), and the
    other counters from one conditional aggregate over the distinct rows.
    """
    return _counters(lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("_copies")), codes, prefix)


def report_of_cleaned(lines: DataFrame, cleaned: DataFrame, codes: Sequence[str] = SERVICE_CODES,
                      prefix: str = "C") -> DataFrame:
    """``cleaning_report`` of ``lines`` whose cleaned lines are stored already.

    The kept lines are counted from there, so only the dropped ones are compared with each other.
    """
    dropped = lines.where(is_service_code(F.col("STOCK_CODE"), codes) | ~positive_price(F.col("UNIT_PRICE")))
    distinct = dropped.dropDuplicates().unionByName(cleaned.select(*lines.columns)).withColumn("_copies", F.lit(0))
    everything = lines.agg(F.count("*").alias("_rows"))
    found = _counters(distinct, codes, prefix)
    return found.join(F.broadcast(everything)).select(
        F.col("_rows").alias("rows_start"), (F.col("_rows") + F.col("dropped_duplicates")).alias("dropped_duplicates"),
        *found.columns[2:])


def _counters(distinct: DataFrame, codes: Sequence[str], prefix: str) -> DataFrame:
    """The counters from distinct lines with their number of ``_copies``."""
    service = is_service_code(F.col("STOCK_CODE"), codes)
    priced = positive_price(F.col("UNIT_PRICE"))
    cancel = is_cancellation(F.col("INVOICE_ID"), prefix)
    kept = ~service & priced
    agg = distinct.agg(
        F.sum("_copies").alias("rows_start"),
        F.count(F.lit(1)).alias("_distinct"),
        F.count_if(service).alias("dropped_nonproduct"),
        F.count_if(~service & ~priced).alias("dropped_nonpositive_price"),
        F.count_if(kept & cancel).alias("cancellations_retained"),
        F.count_if(kept & ~cancel).alias("purchases_retained"),
    )
    return agg.select(
        F.coalesce(F.col("rows_start"), F.lit(0)).cast("bigint").alias("rows_start"),
        (F.coalesce(F.col("rows_start"), F.lit(0)) - F.col("_distinct")).cast("bigint").alias("dropped_duplicates"),
        F.col("dropped_nonproduct").cast("bigint"),
        F.col("dropped_nonpositive_price").cast("bigint"),
        F.col("cancellations_retained").cast("bigint"),
        F.col("purchases_retained").cast("bigint"),
        F.col("purchases_retained").cast("bigint").alias("rows_end"),
    )


@dataclass
class CleanResult:
    """Cleaned lines (purchases and cancellations together) and the audit."""

    lines: DataFrame
    report: DataFrame

    @property
    def purchases(self) -> DataFrame:
        return self.lines.where(~F.col("IS_CANCELLATION"))

    @property
    def cancellations(self) -> DataFrame:
        return self.lines.where(F.col("IS_CANCELLATION"))


def clean_transactions(lines: DataFrame, codes: Sequence[str] = SERVICE_CODES, prefix: str = "C") -> CleanResult:
    """Deduplicate, drop service codes and non-positive prices, add totals and the cancellation flag.

    Input: canonical lines (``ingest_transactions``). Output rows keep the eight
    columns unchanged and add ``TOTAL_PRICE`` and ``IS_CANCELLATION``. The report
    is a separate lazy one-row DataFrame, so asking for the lines does not
    compute it.
    """
    base = lines.select(*CANONICAL_COLUMNS)
    cleaned = split_cancellations(line_total(drop_nonpositive_price(drop_service_codes(
        drop_duplicates(base), codes))), prefix)
    return CleanResult(cleaned, cleaning_report(base, codes, prefix))

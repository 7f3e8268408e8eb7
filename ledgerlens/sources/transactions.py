"""Till export reader: declared schema, positional binding, exact prices."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.schema import CANONICAL_COLUMNS, PRICE_TYPE, TILL_EXPORT_SCHEMA


def bind_by_position(df: DataFrame) -> DataFrame:
    """Name the first eight columns canonically, whatever they are called.

    Types and values are untouched; columns after the eighth keep their names, also
    canonical ones, and follow. Fewer than eight columns is an error.
    """
    cols = df.columns
    if len(cols) < len(CANONICAL_COLUMNS):
        raise ValueError(f"expected at least {len(CANONICAL_COLUMNS)} columns, got {len(cols)}: {cols}")
    return df.toDF(*CANONICAL_COLUMNS, *cols[len(CANONICAL_COLUMNS):])


def tell_apart(df: DataFrame) -> DataFrame:
    """Give later columns whose names occur before, in any case, their position as a suffix (``Country_9``).

    Steps that ask for a column by its name need this; the first eight columns keep theirs.
    """
    names: list[str] = []
    for k, name in enumerate(df.columns, start=1):
        while name.lower() in [n.lower() for n in names]:
            name = f"{name}_{k}"
        names.append(name)
    return df.toDF(*names)


def canonical_types(df: DataFrame) -> DataFrame:
    """Cast positionally bound lines to the canonical types.

    Codes and text become strings, quantity and customer bigint, the invoice
    time ``timestamp_ntz`` and the price an exact decimal. Later columns follow unchanged.
    """
    names = df.columns
    df = tell_apart(df)
    dtypes = dict(df.dtypes)
    price = F.col("UNIT_PRICE")
    if dtypes["UNIT_PRICE"] in ("double", "float"):
        price = F.when(F.isnan(price), F.lit(None)).otherwise(F.bround(price, 4))
    exprs = {
        "INVOICE_ID": F.col("INVOICE_ID").cast("string"),
        "STOCK_CODE": F.col("STOCK_CODE").cast("string"),
        "DESCRIPTION": F.col("DESCRIPTION").cast("string"),
        "QUANTITY": F.col("QUANTITY").cast("bigint"),
        "INVOICE_DATE": F.col("INVOICE_DATE").cast(T.TimestampNTZType()),
        "UNIT_PRICE": price.cast(PRICE_TYPE),
        "CUSTOMER_ID": F.col("CUSTOMER_ID").cast("bigint"),
        "COUNTRY": F.col("COUNTRY").cast("string"),
    }
    rest = [c for c in df.columns if c not in exprs]
    return df.select(*[exprs[c].alias(c) for c in CANONICAL_COLUMNS], *[F.col(f"`{c}`") for c in rest]).toDF(*names)


@dataclass
class IngestResult:
    """Canonical lines plus a lazily computed one-row ingest report."""

    lines: DataFrame
    source_columns: list[str]

    def report(self) -> DataFrame:
        """One row: ``rows`` read and the ``source_columns`` names in file order."""
        return self.lines.agg(F.count(F.lit(1)).alias("rows")).withColumn(
            "source_columns", F.array(*[F.lit(c) for c in self.source_columns]))


def read_raw_lines(spark: SparkSession, path: str, fmt: str = "parquet",
                   schema: T.StructType = TILL_EXPORT_SCHEMA, options: dict | None = None) -> DataFrame:
    """Read a till export with the declared types, by position.

    A Parquet file's own column names are kept, whatever they are, and so are its
    columns after the declared ones. Fewer columns than declared is an error.
    """
    if fmt == "parquet":
        stored = spark.read.options(**(options or {})).parquet(path).schema.fields
        if len(stored) < len(schema.fields):
            raise ValueError(f"expected at least {len(schema.fields)} columns, got {len(stored)}")
        declared = [T.StructField(own.name, field.dataType) for own, field in zip(stored, schema.fields)]
        schema = T.StructType(declared + stored[len(declared):])
    reader = spark.read.schema(schema).options(**(options or {}))
    if fmt == "csv":
        reader = reader.option("header", True).option("ignoreLeadingWhiteSpace", False) \
            .option("ignoreTrailingWhiteSpace", False)
    return reader.format(fmt).load(path)


def ingest_transactions(spark: SparkSession, path: str, fmt: str = "parquet",
                        schema: T.StructType = TILL_EXPORT_SCHEMA, options: dict | None = None) -> IngestResult:
    """Read raw invoice lines and bind them to canonical names and types.

    One output row per input row: nothing is trimmed, deduplicated or
    dropped. The price becomes decimal(18,4) rounded half to even, NaN null.
    """
    raw = read_raw_lines(spark, path, fmt, schema, options)
    return IngestResult(canonical_types(bind_by_position(raw)), list(raw.columns))

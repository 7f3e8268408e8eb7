"""Canonical column names and types of invoice lines."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight raw fields in file order: InvoiceNo, StockCode, Description,
# Quantity, InvoiceDate, UnitPrice, CustomerID, Country.
CANONICAL_COLUMNS = [
    "INVOICE_ID",
    "STOCK_CODE",
    "DESCRIPTION",
    "QUANTITY",
    "INVOICE_DATE",
    "UNIT_PRICE",
    "CUSTOMER_ID",
    "COUNTRY",
]

# Header record of the line feed and of CSV exports.
RAW_HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"

PRICE_TYPE = T.DecimalType(18, 4)
TOTAL_TYPE = T.DecimalType(38, 4)

# Declared schema of the till export as stored on disk.
TILL_EXPORT_SCHEMA = T.StructType([
    T.StructField("invoice_no", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("invoice_date", T.TimestampNTZType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("country", T.StringType()),
])

# Canonical invoice lines after ingest: money as an exact decimal.
LINES_SCHEMA = T.StructType([
    T.StructField("INVOICE_ID", T.StringType()),
    T.StructField("STOCK_CODE", T.StringType()),
    T.StructField("DESCRIPTION", T.StringType()),
    T.StructField("QUANTITY", T.LongType()),
    T.StructField("INVOICE_DATE", T.TimestampNTZType()),
    T.StructField("UNIT_PRICE", PRICE_TYPE),
    T.StructField("CUSTOMER_ID", T.LongType()),
    T.StructField("COUNTRY", T.StringType()),
])

# Service (non-product) stock codes: postage, dotcom postage, carriage,
# manual, bank charges, discount, charity and pads.
SERVICE_CODES = ("POST", "DOT", "C2", "M", "BANK CHARGES", "D", "CRUK", "PADS")

HOME_COUNTRY = "United Kingdom"

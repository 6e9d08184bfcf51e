"""Fixed input schemas.

The export is read under an explicit eight-column schema, never inferred, so
a file with a missing or extra column fails early instead of shifting values.
"""

from pyspark.sql import types as T

INVOICE_SCHEMA = T.StructType(
    [
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Quantity", T.IntegerType()),
        T.StructField("InvoiceDate", T.StringType()),
        T.StructField("UnitPrice", T.DoubleType()),
        T.StructField("CustomerID", T.DoubleType()),
        T.StructField("Country", T.StringType()),
    ]
)

INVOICE_COLUMNS = [f.name for f in INVOICE_SCHEMA.fields]

# The update feed: three delivery columns in front of the eight export columns.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
    + INVOICE_SCHEMA.fields
)

FEED_COLUMNS = ["msg_id", "batch_id", "received_at"]

CATEGORY_RULES_SCHEMA = T.StructType(
    [
        T.StructField("rule_order", T.IntegerType()),
        T.StructField("match_kind", T.StringType()),
        T.StructField("pattern", T.StringType()),
        T.StructField("category", T.StringType()),
    ]
)

SEGMENT_CODES_SCHEMA = T.StructType(
    [
        T.StructField("rfm_code", T.StringType()),
        T.StructField("segment", T.StringType()),
    ]
)

BRONZE_COLUMNS = INVOICE_COLUMNS + ["TotalPrice"]

SILVER_COLUMNS = BRONZE_COLUMNS + [
    "Year",
    "Month",
    "Quarter",
    "DayOfWeek",
    "Hour",
    "DayName",
    "IsWeekend",
    "ProductCategory",
    "created_at",
]

# The key silver keeps one line per.
LINE_KEY = ["InvoiceNo", "StockCode", "CustomerID"]

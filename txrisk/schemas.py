"""Explicit schemas of the feed, the customer snapshot and the three layers."""

from pyspark.sql import types as T

# The nine transaction fields a payment producer writes, as landed in bronze.
FEED_FIELDS = (
    "transaction_id", "customer_id", "city", "country", "category", "amount",
    "timestamp", "pin_mistakes", "tx_succesful",
)

FEED_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("pin_mistakes", T.StringType()),
    T.StructField("tx_succesful", T.BooleanType()),
])

# Where a landed line came from: file, 1-based line number, landing time.
LINEAGE_FIELDS = ("source_file", "line_no", "landed_at")

RAW_LINE_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("line", T.StringType()),
])

BRONZE_SCHEMA = T.StructType(
    FEED_SCHEMA.fields
    + [T.StructField("ingestion_timestamp", T.StringType())]
    + [T.StructField("source_file", T.StringType()),
       T.StructField("line_no", T.IntegerType()),
       T.StructField("landed_at", T.TimestampNTZType())]
)

# Landed lines: a bronze row for each complete JSON object, with its other keys as text,
# and a row for each problem of a line, with the reason and the line's exact text.
LANDED_SCHEMA = T.StructType(
    BRONZE_SCHEMA.fields
    + [T.StructField("other_fields", T.MapType(T.StringType(), T.StringType())),
       T.StructField("reason", T.StringType()),
       T.StructField("line", T.StringType())]
)

CUSTOMER_FIELDS = (
    "customer_id", "firstname", "lastname", "address", "city", "country",
    "phone_number", "email_address", "birthdate", "spending_level",
)

CUSTOMER_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("firstname", T.StringType()),
    T.StructField("lastname", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("phone_number", T.StringType()),
    T.StructField("email_address", T.StringType()),
    T.StructField("birthdate", T.StringType()),
    T.StructField("spending_level", T.LongType()),
])

SILVER_COLUMNS = (
    "transaction_id", "customer_id", "flag_night_time", "flag_high_amount",
    "flag_pin_mistake", "flag_category", "flag_country", "amount",
    "spending_level", "category", "country", "pin_mistakes", "timestamp",
    "tx_succesful",
)

GOLD_COLUMNS = (
    "severity", "2FA_account_locked", "transaction_id", "customer_id",
    "transaction_timestamp", "pin_mistakes", "country", "category", "amount",
)

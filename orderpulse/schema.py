"""Declared schemas and integrity limits of the order tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The three final outcomes an order may have, in their declared spelling.
STATUSES = ("Delivered", "Cancelled", "Failed")
DELIVERED, CANCELLED, FAILED = STATUSES

# Text limits of the stored columns, in Unicode characters.
LOCATION_MAX_CHARS = 100
COURIER_MAX_CHARS = 20

# order_value is DECIMAL(10, 2): eight integer digits, two decimals.
ORDER_VALUE_TYPE = T.DecimalType(10, 2)

ORDER_COLUMNS = [
    "order_id",
    "order_time",
    "delivery_time",
    "order_value",
    "location",
    "courier_id",
    "order_status",
]

# Columns every stored order must carry (delivery_time may be NULL).
REQUIRED_ORDER_COLUMNS = ["order_id", "order_time", "order_value", "location", "courier_id", "order_status"]

ORDERS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType(), False),
        T.StructField("order_time", T.TimestampNTZType(), False),
        T.StructField("delivery_time", T.TimestampNTZType(), True),
        T.StructField("order_value", ORDER_VALUE_TYPE, False),
        T.StructField("location", T.StringType(), False),
        T.StructField("courier_id", T.StringType(), False),
        T.StructField("order_status", T.StringType(), False),
    ]
)

# Raw feed lines: every order field is text exactly as sent.
FEED_TEXT_COLUMNS = ["order_time", "delivery_time", "order_value", "location", "courier_id", "order_status"]

# Feed fields that must not be NULL for a line to load (delivery_time may be NULL).
FEED_REQUIRED_COLUMNS = ["order_time", "order_value", "location", "courier_id", "order_status"]

FEED_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("seq", T.LongType(), True),
        T.StructField("received_at", T.TimestampNTZType(), True),
    ]
    + [T.StructField(c, T.StringType(), True) for c in FEED_TEXT_COLUMNS]
)

BATCHES_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("sent_at", T.TimestampNTZType(), True),
        T.StructField("declared_rows", T.LongType(), True),
        T.StructField("sender", T.StringType(), True),
    ]
)

# Names of the integrity rules, in the order they are reported.
RULES = ["cast_error", "not_null", "status_domain", "text_length", "delivery_after_order", "positive_value"]

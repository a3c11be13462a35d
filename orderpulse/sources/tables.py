"""Readers for the stored tables.

Every reader takes the folder holding the tables and applies an explicit
schema, so nothing is inferred and column pruning and filter pushdown reach
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.schema import BATCHES_SCHEMA, FEED_SCHEMA, ORDER_COLUMNS, ORDERS_SCHEMA

ORDERS_TABLE = "delivery_orders"
FEED_TABLE = "order_feed"
BATCHES_TABLE = "feed_batches"


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    df = spark.read.parquet(path)
    # Select and cast to the declared schema: a stored file that widened a
    # type still yields the declared type, and the column order is fixed.
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored orders, seven columns in declared order."""
    return _read(spark, table_path(base_dir, ORDERS_TABLE), ORDERS_SCHEMA)


def read_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw feed lines, every order field as text."""
    return spark.read.schema(FEED_SCHEMA).parquet(table_path(base_dir, FEED_TABLE))


def read_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The manifest of announced feed batches."""
    return _read(spark, table_path(base_dir, BATCHES_TABLE), BATCHES_SCHEMA)


def select_order_columns(df: DataFrame) -> DataFrame:
    """Keep the seven order columns, in declared order."""
    return df.select(*ORDER_COLUMNS)

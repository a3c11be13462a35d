"""Integrity rules and data-quality views over the stored orders.

Parquet tables store whatever they are given: NOT NULL, CHECK and PRIMARY
KEY clauses of the order table are not enforced on write. These jobs find
the rows that break them, and profile the table's columns. An empty
violation list is a pass.
"""

from __future__ import annotations

from functools import reduce

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderpulse.functions import names_where
from orderpulse.operators.ordered import task_count
from orderpulse.schema import COURIER_MAX_CHARS, LOCATION_MAX_CHARS, ORDER_COLUMNS, REQUIRED_ORDER_COLUMNS, STATUSES


def check_primary_key(df: DataFrame) -> DataFrame:
    """Order ids found on more than one row, with their row counts.

    Rows equal in every other column still count separately.
    """
    return (
        df.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def stored_rule_breaches() -> list[tuple[str, Column]]:
    """Row-level rules of the order table as (name, breach condition).

    A NULL value passes every rule except not_null, as a CHECK clause does.
    """
    not_null = None
    for c in REQUIRED_ORDER_COLUMNS:
        cond = F.col(c).isNull()
        not_null = cond if not_null is None else (not_null | cond)
    return [
        ("not_null", not_null),
        ("status_domain", ~F.col("order_status").isin(*STATUSES)),
        (
            "text_length",
            (F.char_length("location") > LOCATION_MAX_CHARS) | (F.char_length("courier_id") > COURIER_MAX_CHARS),
        ),
        ("delivery_after_order", F.col("delivery_time") <= F.col("order_time")),
        ("positive_value", F.col("order_value") <= 0),
    ]


def audit_stored_orders(df: DataFrame) -> DataFrame:
    """Every (order_id, rule) breach of the six integrity rules.

    The five row-level rules are evaluated in one pass; only the primary
    key needs a keyed shuffle. Rows with a NULL id are reported with a NULL
    order_id.
    """
    rules = names_where(stored_rule_breaches())
    row_level = df.select("order_id", F.explode(rules).alias("rule"))
    pk = check_primary_key(df).select("order_id", F.lit("primary_key").alias("rule"))
    return row_level.unionByName(pk).distinct()


def data_quality_profile(df: DataFrame) -> DataFrame:
    """One row per column: nulls, exact distinct values, range and text length.

    Text compares byte for byte (code-point order for min and max);
    timestamps are written ``yyyy-MM-dd HH:mm:ss``, decimals with their two
    places. Counts, ranges and lengths take one pass. Each exact distinct count
    reads its own column alone: several in one aggregate would make Spark copy
    every row once per column.
    """
    fields = [df.schema[c] for c in ORDER_COLUMNS]
    aggs = []
    for f in fields:
        c = F.col(f.name)
        aggs += [
            (F.count(F.lit(1)) - F.count(c)).alias(f"{f.name}__nulls"),
            F.min(c).alias(f"{f.name}__min"),
            F.max(c).alias(f"{f.name}__max"),
        ]
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.max(F.char_length(c)).alias(f"{f.name}__chars"))
    wide = df.agg(*aggs)
    rows = []
    for f in fields:
        chars = F.col(f"{f.name}__chars") if isinstance(f.dataType, T.StringType) else F.lit(None)
        rows.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"{f.name}__nulls").cast("bigint").alias("null_count"),
                F.col(f"{f.name}__min").cast("string").alias("min_value"),
                F.col(f"{f.name}__max").cast("string").alias("max_value"),
                chars.cast("int").alias("max_chars"),
            )
        )
    ranges = wide.select(F.inline(F.array(*rows)))
    distinct_counts = [
        df.agg(F.count_distinct(f.name).alias("distinct_count")).select(F.lit(f.name).alias("column_name"), "distinct_count")
        for f in fields
    ]
    distinct_long = reduce(DataFrame.unionByName, distinct_counts)
    return ranges.join(distinct_long, "column_name").select(
        "column_name", "null_count", "distinct_count", "min_value", "max_value", "max_chars"
    )


def identical_order_rows(df: DataFrame, rows_per_task: int = 1_000_000) -> DataFrame:
    """Groups of two or more orders equal in every column but the id.

    NULL equals NULL and text compares byte for byte. Such rows are legal,
    separate orders; this only lists them. Nearly every order is a group of its
    own, so grouping before the shuffle would only fill memory: the orders are
    dealt out first, about ``rows_per_task`` to a task.
    """
    keys = [c for c in ORDER_COLUMNS if c != "order_id"]
    return (
        df.repartition(task_count(df, rows_per_task), *keys)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.min("order_id").alias("min_order_id"),
            F.max("order_id").alias("max_order_id"),
        )
        .where(F.col("n_orders") >= 2)
    )


def normalize_place_name(name: str | None) -> str | None:
    """Trim, case-fold, decompose (NFKD) and drop combining marks."""
    if name is None:
        return None
    decomposed = unicodedata.normalize("NFKD", name.strip().casefold())
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


@F.pandas_udf(T.StringType())
def _normalize_udf(names: pd.Series) -> pd.Series:
    return names.map(normalize_place_name)


def location_name_variants(df: DataFrame) -> DataFrame:
    """Location spellings that differ only in case, surrounding spaces or accents.

    Orders are first reduced to one row per distinct stored location, and
    only those (a bounded set of place names) pass through the vectorized
    normalizer. Groups whose normalized form has one spelling are dropped.
    """
    names = df.groupBy("location").agg(F.count(F.lit(1)).alias("orders")).where(F.col("location").isNotNull())
    normed = names.withColumn("normalized", _normalize_udf("location"))
    groups = normed.groupBy("normalized").agg(F.count(F.lit(1)).alias("variants"))
    return (
        normed.join(groups, "normalized")
        .where(F.col("variants") >= 2)
        .select("normalized", "location", "orders", F.col("variants").cast("bigint"))
    )

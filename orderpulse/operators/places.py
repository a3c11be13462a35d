"""One name for every place in the orders table."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def _fold_case(names: pd.Series) -> pd.Series:
    return names.map(str.casefold, na_action="ignore")


def place_names(orders: DataFrame) -> DataFrame:
    """(spelling, place): each stored location text with the name of its place.

    Texts name the same place when they are equal without surrounding white
    space and regardless of case; accents and inner white space count. The
    place takes the trimmed text that most orders carry, the smallest in
    code-point order among equals. Only distinct spellings reach Python.
    """
    spellings = orders.where(F.col("location").isNotNull()).groupBy(F.col("location").alias("spelling")).count()
    trimmed = F.regexp_replace("spelling", r"(?U)^\s+|\s+\z", "")
    spellings = spellings.withColumn("trimmed", trimmed).withColumn("folded", _fold_case("trimmed"))
    names = (
        spellings.groupBy("folded", "trimmed")
        .agg((-F.sum("count")).alias("rank"))
        .groupBy("folded")
        .agg(F.min(F.struct("rank", "trimmed")).getField("trimmed").alias("place"))
    )
    return spellings.join(names, "folded").select("spelling", "place")


def standardise_locations(orders: DataFrame, folder: str) -> DataFrame:
    """Store the orders with one location name per place; returns the stored orders.

    The spellings with their places' names go to ``folder/place_names``, the
    orders to ``folder/orders``. Orders without a location keep none. Applied
    to its own result it changes nothing.
    """
    spark = orders.sparkSession
    place_names(orders).write.mode("overwrite").parquet(f"{folder}/place_names")
    names = spark.read.parquet(f"{folder}/place_names")
    named = orders.join(names, orders.location == names.spelling, "left")
    columns = [F.col("place").alias(c) if c == "location" else F.col(c) for c in orders.columns]
    named.select(*columns).write.mode("overwrite").parquet(f"{folder}/orders")
    return spark.read.parquet(f"{folder}/orders")

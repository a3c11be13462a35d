"""Model and graph jobs over the stored orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderpulse.operators import forecast, graph, models
from orderpulse.sources.tables import read_orders


def courier_location_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Independent service areas of couriers and locations."""
    return graph.courier_location_components(read_orders(spark, base_dir))


def courier_profile_clusters(spark: SparkSession, base_dir: str, k: int = 4, min_orders: int = 50) -> DataFrame:
    """k-means clusters of couriers by outcome mix."""
    return models.courier_profile_clusters(read_orders(spark, base_dir), k=k, min_orders=min_orders)


def predict_order_outcome(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chance that each order from July 2024 on ends cancelled or failed."""
    return models.predict_order_outcome(read_orders(spark, base_dir))


def predict_processing_minutes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted processing minutes of delivered orders from July 2024 on."""
    return models.predict_processing_minutes(read_orders(spark, base_dir))


def forecast_location_orders(spark: SparkSession, base_dir: str, start: str = "2024-12-01", days: int = 28) -> DataFrame:
    """Expected orders per location for each day from ``start``."""
    return forecast.forecast_location_orders(read_orders(spark, base_dir), start, days)

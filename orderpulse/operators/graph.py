"""Service areas: connected components of the courier-location graph.

Couriers and locations are the nodes; every (courier, location) pair seen
on an order is an edge. Components are found by min-label propagation over
the distinct edges with DataFrame joins and aggregations: each location
starts labelled with its own text, each round gives every courier the
smallest label among its locations and every location the smallest label
among its couriers, until no label changes. The final label is the
smallest location text of the component. Labels are checkpointed every
round so the plan does not grow with the number of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.sources.scratch import ensure_checkpoint_dir


def courier_location_components(df: DataFrame) -> DataFrame:
    """Per courier: its component (smallest location text in it) and the component's size."""
    ensure_checkpoint_dir(df.sparkSession)
    edges = (
        df.select("courier_id", "location")
        .where(F.col("courier_id").isNotNull() & F.col("location").isNotNull())
        .distinct()
        .checkpoint(eager=True)
    )
    loc_label = edges.select("location").distinct().withColumn("label", F.col("location"))
    loc_label = loc_label.checkpoint(eager=True)
    courier_label = None
    while True:
        courier_label = (
            edges.join(loc_label, "location").groupBy("courier_id").agg(F.min("label").alias("label")).checkpoint(eager=True)
        )
        new_loc = (
            edges.join(courier_label, "courier_id")
            .groupBy("location")
            .agg(F.min("label").alias("_via"))
            .join(loc_label, "location")
            .select("location", F.least("label", "_via").alias("label"))
            .checkpoint(eager=True)
        )
        changed = new_loc.join(loc_label.withColumnRenamed("label", "_old"), "location").where(
            F.col("label") != F.col("_old")
        )
        loc_label = new_loc
        if changed.limit(1).count() == 0:
            break
    sizes_c = courier_label.groupBy("label").agg(F.count(F.lit(1)).alias("component_couriers"))
    sizes_l = loc_label.groupBy("label").agg(F.count(F.lit(1)).alias("component_locations"))
    return (
        courier_label.join(sizes_c, "label")
        .join(sizes_l, "label")
        .select(
            "courier_id",
            F.col("label").alias("component"),
            F.col("component_couriers").cast("bigint"),
            F.col("component_locations").cast("bigint"),
        )
    )

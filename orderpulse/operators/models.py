"""Models learned from past orders: outcome risk, delivery time, courier profiles.

Training and scoring are distributed: encodings are keyed aggregations over
the training period joined back to the rows, the outcome model is MLlib's
logistic regression, and k-means centroids (k rows) are the only values
brought to the driver.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.functions import processing_minutes
from orderpulse.operators.kpis import timed_condition
from orderpulse.schema import CANCELLED, DELIVERED, FAILED

DEFAULT_CUTOFF = "2024-07-01 00:00:00"


def split_by_time(df: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> tuple[DataFrame, DataFrame]:
    """(training rows ordered before ``cutoff``, test rows at or after it)."""
    c = F.lit(cutoff).cast("timestamp_ntz")
    return df.where(F.col("order_time") < c), df.where(~(F.col("order_time") < c))


def _miss_label() -> Column:
    return F.when(F.col("order_status") == F.lit(DELIVERED), 0.0).otherwise(1.0)


def _logit(p: Column) -> Column:
    eps = 1e-6
    q = F.least(F.greatest(p, F.lit(eps)), F.lit(1 - eps))
    return F.log(q / (F.lit(1.0) - q))


def smoothed_rate(train: DataFrame, key: list[str], prior: float, strength: float, name: str) -> DataFrame:
    """Per key: (misses + strength * prior) / (orders + strength) over training rows."""
    return train.groupBy(*key).agg(
        ((F.sum("_y") + F.lit(strength * prior)) / (F.count(F.lit(1)) + F.lit(strength))).alias(name)
    )


def _outcome_features(rows: DataFrame, encodings: list[tuple[list[str], DataFrame, str]], prior: float) -> DataFrame:
    out = rows
    for key, table, name in encodings:
        out = out.join(table, key, "left").withColumn(name, F.coalesce(F.col(name), F.lit(prior)))
    hour = F.hour("order_time")
    return out.select(
        "*",
        _logit(F.col("courier_rate")).alias("f_courier"),
        _logit(F.col("location_rate")).alias("f_location"),
        _logit(F.col("hour_rate")).alias("f_hour"),
        F.log1p(F.greatest(F.col("order_value").cast("double"), F.lit(0.0))).alias("f_value"),
        ((hour >= 22) | (hour < 6)).cast("double").alias("f_night"),
    )


def predict_order_outcome(df: DataFrame, cutoff: str = DEFAULT_CUTOFF, smoothing: float = 10.0) -> DataFrame:
    """Probability that each later order ends cancelled or failed.

    Trained on orders placed before ``cutoff``. Features: smoothed training
    miss rates of the order's courier, location and hour of day (as
    log-odds), log order value and a night flag; a logistic regression
    combines them. Only order_time, order_value, location and courier_id of
    the scored rows are read.
    """
    train, test = split_by_time(df, cutoff)
    train = train.withColumn("_y", _miss_label())
    prior = train.agg(F.avg("_y")).first()[0]
    if prior is None:  # nothing to learn from
        return test.select("order_id", F.lit(0.5).alias("p_not_delivered"))
    prior = float(prior)
    train = train.withColumn("_hour", F.hour("order_time"))
    encodings = [
        (["courier_id"], smoothed_rate(train, ["courier_id"], prior, smoothing, "courier_rate"), "courier_rate"),
        (["location"], smoothed_rate(train, ["location"], prior, smoothing, "location_rate"), "location_rate"),
        (["_hour"], F.broadcast(smoothed_rate(train, ["_hour"], prior, smoothing, "hour_rate")), "hour_rate"),
    ]
    feature_cols = ["f_courier", "f_location", "f_hour", "f_value", "f_night"]
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    train_x = assembler.transform(_outcome_features(train, encodings, prior))
    model = LogisticRegression(featuresCol="features", labelCol="_y", maxIter=50, regParam=0.0).fit(train_x)
    scored = model.transform(
        assembler.transform(_outcome_features(test.withColumn("_hour", F.hour("order_time")), encodings, prior))
    )
    return scored.select("order_id", vector_to_array("probability")[1].alias("p_not_delivered"))


def courier_baseline_score(df: DataFrame, cutoff: str = DEFAULT_CUTOFF, smoothing: float = 10.0) -> DataFrame:
    """Baseline score: the courier's smoothed training miss rate (prior for unseen couriers)."""
    train, test = split_by_time(df, cutoff)
    train = train.withColumn("_y", _miss_label())
    prior = float(train.agg(F.avg("_y")).first()[0] or 0.5)
    rates = smoothed_rate(train, ["courier_id"], prior, smoothing, "p")
    return test.join(rates, "courier_id", "left").select("order_id", F.coalesce("p", F.lit(prior)).alias("p"))


def _median(c: str) -> Column:
    return F.median(c)


def predict_processing_minutes(df: DataFrame, cutoff: str = DEFAULT_CUTOFF, few_orders: float = 50.0) -> DataFrame:
    """Predicted processing minutes of later delivered orders.

    An additive median model: the training median of the order's location
    plus what orders of the same hour of day typically take beyond their
    location's median. That shift is shrunk where an hour has few orders.
    Medians minimise absolute error and resist the long tail. Trained
    on timed deliveries placed before ``cutoff``; scored rows use only
    order_time and location.
    """
    train, test = split_by_time(df, cutoff)
    minutes = processing_minutes()
    train_t = train.where(timed_condition()).select("location", F.hour("order_time").alias("_hour"), minutes.alias("_m"))
    overall = train_t.agg(_median("_m")).first()[0]
    overall = 0.0 if overall is None else float(overall)
    by_loc = train_t.groupBy("location").agg(_median("_m").alias("_loc_med"))
    rest = train_t.join(by_loc, "location").withColumn("_rest", F.col("_m") - F.col("_loc_med"))
    weight = F.count(F.lit(1)) / (F.count(F.lit(1)) + F.lit(few_orders))
    by_hour = F.broadcast(rest.groupBy("_hour").agg((_median("_rest") * weight).alias("_hour_shift")))  # 24 rows
    targets = test.where(timed_condition()).select("order_id", "location", F.hour("order_time").alias("_hour"))
    return (
        targets.join(by_loc, "location", "left")
        .join(by_hour, "_hour", "left")
        .select(
            "order_id",
            (F.coalesce("_loc_med", F.lit(overall)) + F.coalesce("_hour_shift", F.lit(0.0))).cast("double").alias(
                "predicted_minutes"
            ),
        )
    )


def location_median_baseline(df: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Baseline prediction: the training median of the order's location."""
    train, test = split_by_time(df, cutoff)
    train_t = train.where(timed_condition()).select("location", processing_minutes().alias("_m"))
    overall = float(train_t.agg(_median("_m")).first()[0] or 0.0)
    by_loc = train_t.groupBy("location").agg(_median("_m").alias("_med"))
    targets = test.where(timed_condition()).select("order_id", "location")
    return targets.join(by_loc, "location", "left").select("order_id", F.coalesce("_med", F.lit(overall)).alias("p"))


# ----------------------------------------------------------------- k-means

SHARES = ["delivered_share", "cancelled_share", "failed_share"]


def courier_shares(df: DataFrame, min_orders: int = 50) -> DataFrame:
    """Outcome mix of couriers with at least ``min_orders`` orders."""
    agg = df.groupBy("courier_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(F.col("order_status") == F.lit(DELIVERED), 1)).alias("_d"),
        F.count(F.when(F.col("order_status") == F.lit(CANCELLED), 1)).alias("_c"),
        F.count(F.when(F.col("order_status") == F.lit(FAILED), 1)).alias("_f"),
    )
    return agg.where(F.col("_n") >= F.lit(min_orders)).select(
        "courier_id",
        (F.col("_d") / F.col("_n")).alias("delivered_share"),
        (F.col("_c") / F.col("_n")).alias("cancelled_share"),
        (F.col("_f") / F.col("_n")).alias("failed_share"),
    )


def _sq_dist(center: list[float]) -> Column:
    return sum(((F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(SHARES, center)), F.lit(0.0))


def _assign(points: DataFrame, centers: list[list[float]]) -> Column:
    """Index of the nearest center (the smallest index on a tie)."""
    best = F.lit(0)
    best_d = _sq_dist(centers[0])
    for i, c in enumerate(centers[1:], start=1):
        d = _sq_dist(c)
        best = F.when(d < best_d, F.lit(i)).otherwise(best)
        best_d = F.least(d, best_d)
    return best


def courier_profile_clusters(df: DataFrame, k: int = 4, min_orders: int = 50, seed: int = 7) -> DataFrame:
    """Couriers grouped into ``k`` clusters by their outcome mix.

    MLlib's k-means (k-means|| initialisation) gives the starting centroids;
    Lloyd rounds then run until no courier changes cluster, so the result is
    a fixed point: each centroid is the mean of its members and each courier
    sits with its nearest centroid. Emptied clusters are re-seeded with the
    mixes farthest from their own centroids. With no more distinct mixes than
    clusters, each mix is a cluster and couriers with equal mixes fill the
    others. Only the k centroids reach the driver each round.
    """
    points = courier_shares(df, min_orders).cache()
    n_points = points.count()
    if n_points == 0:
        points.unpersist()
        return points.withColumn("cluster", F.lit(None).cast("int"))
    k_eff = min(k, n_points)
    if points.select(*SHARES).distinct().limit(k_eff + 1).count() <= k_eff:
        return _one_cluster_per_mix(points, k_eff)
    if k_eff == 1:
        mean = points.agg(*[F.avg(c).alias(c) for c in SHARES]).first()
        centers = [[float(mean[c]) for c in SHARES]]
    else:
        assembled = VectorAssembler(inputCols=SHARES, outputCol="features").transform(points)
        init = KMeans(k=k_eff, seed=seed, featuresCol="features").fit(assembled)
        centers = [list(map(float, c)) for c in init.clusterCenters()]
    while len(centers) < k_eff:
        centers.append(centers[-1])
    assigned = points.withColumn("cluster", _assign(points, centers))
    while True:
        stats = {r["cluster"]: r for r in assigned.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in SHARES], F.count(F.lit(1)).alias("n")).collect()}
        farthest = assigned.select(*SHARES, _own_distance(centers).alias("_d")).distinct().orderBy(F.desc("_d"), *SHARES)
        spare = iter(farthest.limit(k_eff - len(stats)).collect() if len(stats) < k_eff else [])
        new_centers = []
        for i in range(k_eff):
            center = stats[i] if i in stats else next(spare)
            new_centers.append([float(center[c]) for c in SHARES])
        reassigned = points.withColumn("cluster", _assign(points, new_centers)).cache()
        previous = assigned
        moved = (
            reassigned.alias("a")
            .join(assigned.alias("b"), "courier_id")
            .where(F.col("a.cluster") != F.col("b.cluster"))
            .limit(1)
            .count()
        )
        complete = len({r["cluster"] for r in reassigned.select("cluster").distinct().collect()}) == k_eff
        assigned, centers = reassigned, new_centers
        previous.unpersist()
        if moved == 0 and complete and _is_mean_fixed(assigned, centers):
            break
    return assigned.select("courier_id", *SHARES, F.col("cluster").cast("int").alias("cluster"))


def _one_cluster_per_mix(points: DataFrame, k: int) -> DataFrame:
    """Clusters 0 to k-1, none empty, for at most ``k`` distinct mixes."""
    mixes = points.groupBy(*SHARES).agg(F.min("courier_id").alias("first")).orderBy(*SHARES).collect()
    others = points.where(~F.col("courier_id").isin([m["first"] for m in mixes])).select("courier_id").orderBy("courier_id")
    extra = others.limit(k - len(mixes)).collect() if len(mixes) < k else []
    cluster = F.lit(None).cast("int")
    for i, m in enumerate(mixes):
        same = F.lit(True)
        for c in SHARES:
            same = same & F.col(c).eqNullSafe(F.lit(m[c]))
        cluster = F.when(same, F.lit(i)).otherwise(cluster)
    for i, row in enumerate(extra, len(mixes)):
        cluster = F.when(F.col("courier_id") == row["courier_id"], F.lit(i)).otherwise(cluster)
    return points.select("courier_id", *SHARES, cluster.alias("cluster"))


def _own_distance(centers: list[list[float]]) -> Column:
    d = F.lit(0.0)
    for i, c in enumerate(centers):
        d = F.when(F.col("cluster") == i, _sq_dist(c)).otherwise(d)
    return d


def _is_mean_fixed(assigned: DataFrame, centers: list[list[float]], tol: float = 1e-12) -> bool:
    means = assigned.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in SHARES]).collect()
    for r in means:
        if any(not math.isclose(float(r[c]), centers[r["cluster"]][j], abs_tol=tol) for j, c in enumerate(SHARES)):
            return False
    return True

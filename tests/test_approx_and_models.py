"""Sketch error bounds, model quality bars and graph/cluster properties at sf0.01."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from orderpulse.functions import processing_minutes
from orderpulse.operators import breakdowns, graph, kpis, models, sketches
from orderpulse.sources.tables import read_orders


@pytest.fixture(scope="module")
def orders(spark, sf001):
    return read_orders(spark, sf001).cache()


def test_distinct_couriers_within_five_percent(orders):
    exact = {r["location"]: r["n"] for r in orders.groupBy("location").agg(F.count_distinct("courier_id").alias("n")).collect()}
    for r in sketches.approx_distinct_couriers(orders).collect():
        assert abs(r["couriers_est"] - exact[r["location"]]) <= 0.05 * exact[r["location"]]


def test_approx_quantiles_rank_error(orders):
    timed = breakdowns.timed_minutes(orders)
    values = {}
    for r in timed.select("location", "processing_minutes").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in sketches.approx_processing_quantiles(orders).collect():
        v = sorted(values[r["location"]])
        n = len(v)
        assert r["timed_orders"] == n
        for q, col in [(0.5, "p50_mins"), (0.9, "p90_mins"), (0.99, "p99_mins")]:
            positions = [i + 1 for i, x in enumerate(v) if x == r[col]]
            assert positions, "a quantile must be one of the values"
            # A value at positions p..r covers ranks p-1..r of the sorted values.
            assert min(positions) - 1 - 0.01 * n <= q * n <= max(positions) + 0.01 * n


def test_exact_percentiles_definition(orders):
    timed = breakdowns.timed_minutes(orders)
    values = {}
    for r in timed.select("location", "processing_minutes").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in breakdowns.processing_time_percentiles(orders).collect():
        v = sorted(values[r["location"]])
        for q, col in [(50, "p50_mins"), (90, "p90_mins"), (95, "p95_mins")]:
            k = math.ceil(q * len(v) / 100)
            assert r[col] == v[max(k, 1) - 1]


def test_top_couriers_within_bound(orders):
    n = orders.count()
    e = 0.001 * n
    exact = {r["courier_id"]: r["n"] for r in orders.groupBy("courier_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r["courier_id"]: r["orders_est"] for r in sketches.approx_top_couriers(orders, k=20).collect()}
    assert len(got) == min(20, len(exact))
    kth = sorted(exact.values(), reverse=True)[19]
    for c, est in got.items():
        assert abs(est - exact[c]) <= e
    for c, cnt in exact.items():
        if cnt > kth + 2 * e:
            assert c in got
        if cnt < kth - 2 * e:
            assert c not in got


def test_sampled_kpis_shape(orders):
    r = sketches.sampled_kpis(orders, fraction=0.5, seed=3).first()
    assert 0 < r["sampled_rows"] <= orders.count()
    assert 0 <= r["fulfillment_rate_pct_est"] <= 100


def test_outcome_model_beats_courier_rate(orders):
    _, test = models.split_by_time(orders)
    labels = test.select("order_id", F.when(F.col("order_status") == "Delivered", 0.0).otherwise(1.0).alias("y"))
    scored = models.predict_order_outcome(orders)
    assert scored.count() == test.count()
    ev = BinaryClassificationEvaluator(rawPredictionCol="s", labelCol="y", metricName="areaUnderROC")
    auc = ev.evaluate(scored.join(labels, "order_id").withColumnRenamed("p_not_delivered", "s"))
    base = ev.evaluate(models.courier_baseline_score(orders).join(labels, "order_id").withColumnRenamed("p", "s"))
    assert auc >= base


def test_minutes_model_beats_location_median(orders):
    _, test = models.split_by_time(orders)
    truth = test.where(kpis.timed_condition()).select("order_id", processing_minutes().alias("m"))
    pred = models.predict_processing_minutes(orders)
    assert pred.count() == truth.count()
    mae = pred.join(truth, "order_id").agg(F.avg(F.abs(F.col("predicted_minutes") - F.col("m")))).first()[0]
    base = models.location_median_baseline(orders).join(truth, "order_id").agg(F.avg(F.abs(F.col("p") - F.col("m")))).first()[0]
    assert mae <= base


def test_clusters_are_a_kmeans_fixed_point(orders):
    res = models.courier_profile_clusters(orders, k=3, min_orders=5).collect()
    pts = {r["courier_id"]: (r["delivered_share"], r["cancelled_share"], r["failed_share"], r["cluster"]) for r in res}
    clusters = {}
    for d, c, f, k in pts.values():
        clusters.setdefault(k, []).append((d, c, f))
    assert len(clusters) == 3
    centers = {k: tuple(sum(p[i] for p in ps) / len(ps) for i in range(3)) for k, ps in clusters.items()}
    for d, c, f, k in pts.values():
        dist = {j: sum((a - b) ** 2 for a, b in zip((d, c, f), ctr)) for j, ctr in centers.items()}
        assert dist[k] <= min(dist.values()) + 1e-12


def test_components_match_union_find(orders):
    edges = {(r[0], r[1]) for r in orders.select("courier_id", "location").distinct().collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for c, loc in edges:
        a, b = find(("c", c)), find(("l", loc))
        if a != b:
            parent[a] = b
    members = {}
    for node in list(parent):
        members.setdefault(find(node), []).append(node)
    expected = {}
    for nodes in members.values():
        locs = sorted(n[1] for n in nodes if n[0] == "l")
        cs = [n[1] for n in nodes if n[0] == "c"]
        for c in cs:
            expected[c] = (locs[0], len(cs), len(locs))
    got = {r["courier_id"]: (r["component"], r["component_couriers"], r["component_locations"]) for r in graph.courier_location_components(orders).collect()}
    assert got == expected


def test_few_mixes_fill_all_clusters_without_one_task_for_all(spark):
    mixes = [(1.0, 0.0, 0.0), (0.5, 0.5, 0.0)]
    rows = [(i, *mixes[i % 2]) for i in range(1, 9)]
    points = spark.createDataFrame(rows, ["courier_id", *models.SHARES])
    found = models._one_cluster_per_mix(points, 4)
    assert {r["courier_id"]: r["cluster"] for r in found.collect()} == {1: 0, 2: 1, 3: 2, 4: 3, 5: 0, 6: 1, 7: 0, 8: 1}
    assert "Window" not in found._jdf.queryExecution().toString()

"""Shards of nearly equal bytes that keep equal texts together.

Groups of equal texts are spread over shards by Karmarkar-Karp differencing.
Every group starts as a partial partition: one shard has its bytes, the others
none. The two partial partitions with the largest spread are combined over and
over, the fullest shard of one with the emptiest of the other, which cancels
their differences. Tasks do that for bounded lots of groups; the partial
partitions that the lots end with are combined the same way, level by level.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderpulse.llm.tables import pinned, read_table, stored

#: Partial partitions that one task combines.
LOT = 50_000


def difference(parts: list[list[int]]) -> list[list[int]]:
    """The final shard of each subset of each partial partition."""
    k = len(parts[0])
    nodes: list[tuple] = []
    heap = []
    for sums in parts:
        order = sorted(range(k), key=sums.__getitem__, reverse=True)
        ordered = [sums[i] for i in order]
        heap.append((ordered[-1] - ordered[0], len(nodes), ordered))
        nodes.append((order,))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, left, a = heapq.heappop(heap)
        _, right, b = heap[0]
        joined = [x + y for x, y in zip(a, reversed(b))]
        order = sorted(range(k), key=joined.__getitem__, reverse=True)
        ordered = [joined[i] for i in order]
        heapq.heapreplace(heap, (ordered[-1] - ordered[0], len(nodes), ordered))
        nodes.append((order, left, right))
    place = {len(nodes) - 1: list(range(k))}
    for node in range(len(nodes) - 1, -1, -1):
        order, *children = nodes[node]
        own, shard = place.pop(node), [0] * k
        for position, subset in enumerate(order):
            shard[subset] = own[position]
        if children:
            place[children[0]], place[children[1]] = shard, shard[::-1]
        else:
            nodes[node] = shard
    return nodes[: len(parts)]


def _spread_groups(groups: DataFrame, shards: int) -> DataFrame:
    """(digest, shard) for groups with columns digest and bytes."""
    lots = max(1, -(-groups.count() // LOT))
    inside = groups.select("digest", "bytes", F.pmod(F.xxhash64("digest"), F.lit(lots)).alias("lot"))

    def spread(lot: pd.DataFrame) -> pd.DataFrame:
        rest = [0] * (shards - 1)
        placed = difference([[int(size), *rest] for size in lot["bytes"]])
        return lot.assign(part=[p[0] for p in placed])

    spread_schema = "digest string, bytes long, lot long, part int"
    placed = stored(inside.groupBy("lot").applyInPandas(spread, spread_schema), "shard-lots")
    parts = placed.groupBy("lot", "part").agg(F.sum("bytes").alias("bytes"))
    way = pinned(parts.select("lot", "part", F.col("lot").alias("now"), F.col("part").alias("shard"), "bytes"))

    def combine(lot: pd.DataFrame) -> pd.DataFrame:
        sums = lot.groupby(["now", "shard"])["bytes"].sum().unstack(fill_value=0).reindex(columns=range(shards), fill_value=0)
        final = dict(zip(sums.index, difference(sums.astype(int).values.tolist())))
        moved = [final[now][part] for now, part in zip(lot["now"], lot["shard"])]
        return lot.assign(shard=moved, now=lot["now"] // LOT)

    while lots > 1:
        lots = -(-lots // LOT)
        way = pinned(
            way.groupBy(F.floor(F.col("now") / LOT).alias("next")).applyInPandas(combine, way.schema)
        )
    return placed.join(way.select("lot", "part", "shard"), ["lot", "part"]).select("digest", "shard")


def shard_by_bytes(documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shards: int = 24, row_bytes: int = 8) -> DataFrame:
    """A shard and a place in it for every document, with shards of nearly equal bytes.

    A document's size is its UTF-8 text plus ``row_bytes``. Equal texts, and
    all null or empty ones, share a shard; a group larger than an even share
    makes its shard larger than the others. Returns the id column, size,
    text_crc32, shard and slot, which counts from 0 in each shard without gaps.
    Repeated rows and rows without an id get slots of their own.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    content = stored(
        documents.select(
            F.col(id_col).alias("doc"),
            (F.octet_length(text) + F.lit(row_bytes)).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.sha2(text, 256).alias("digest"),
        ),
        "text-sizes",
    )
    groups = content.groupBy("digest").agg(F.sum("size").alias("bytes"))
    rows = content.join(_spread_groups(groups, shards), "digest").select("doc", "size", "text_crc32", "shard")

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, task = np.zeros(shards, dtype=np.int64), TaskContext.get().partitionId()
        for batch in batches:
            shard = batch.column("shard").to_numpy()
            order = np.argsort(shard, kind="stable")
            counts = np.bincount(shard, minlength=shards)
            nth = np.empty(len(shard), dtype=np.int64)
            nth[order] = np.arange(len(shard)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(seen, counts)
            seen += counts
            tasks = pa.repeat(pa.scalar(task, pa.int32()), len(shard))
            yield pa.RecordBatch.from_arrays([*batch.columns, tasks, pa.array(nth)], [*batch.schema.names, "task", "nth"])

    doc_type = rows.schema["doc"].dataType.simpleString()
    schema = f"doc {doc_type}, size long, text_crc32 long, shard int, task int, nth long"
    numbered = stored(rows.mapInArrow(number, schema), "numbered-rows")
    earlier = Window.partitionBy("shard").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    per_task = numbered.groupBy("task", "shard").agg(F.count(F.lit(1)).alias("n"))
    # At most one row per task and shard, so small enough to send to every task.
    offsets = pinned(per_task.select("task", "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first")))
    return numbered.join(F.broadcast(offsets), ["task", "shard"]).select(
        F.col("doc").alias(id_col), "size", "text_crc32", "shard", (F.col("first") + F.col("nth")).alias("slot")
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    placed = shard_by_bytes(read_table(spark, folder, "documents", "doc_id", "text"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )

"""Hard negatives for contrastive training, from exact inner products of integer vectors.

Anchors are compared with all rows, block by block. Within a pair of blocks the
products come from fewer, wider multiplications: the components of several rows
are shifted to start from zero and laid side by side in the bits of one number,
so that multiplying it by an anchor's component multiplies all of them. The sums
stay in their own bits and are read off exactly.

Doubles hold whole numbers of up to 53 bits, which numpy multiplies fastest.
Vectors whose sums need more get Python's integers, which have no limit.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from orderpulse.llm.tables import pinned, stored

#: Rows, and anchors, that one group compares at most (on average; ids are dealt by their hash).
BLOCK_ROWS = 8192
#: Anchors compared at a time within a group, which bounds its memory.
SLICE_ROWS = 256
#: Whole numbers that a double holds exactly, in bits.
EXACT_BITS = 53
LONGEST = np.iinfo(np.int64)


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """One row per vector; shorter ones end in zeros."""
    lists = vectors.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lengths), lengths.max(initial=0)))
    out[np.arange(out.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def _whole(values: np.ndarray) -> np.ndarray:
    return np.array([int(v) for v in values.flat], dtype=object).reshape(values.shape)


def exact_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of every anchor with every row, both holding whole numbers.

    Products beyond 64 bits are given as the nearest 64-bit number.
    """
    d = min(anchors.shape[1], rows.shape[1])
    if not (d and len(anchors) and len(rows)):
        return np.zeros((len(anchors), len(rows)), dtype=np.int64)
    anchors, rows = anchors[:, :d], rows[:, :d]
    least_a, least_r = int(anchors.min()), int(rows.min())
    top = d * (int(anchors.max()) - least_a) * (int(rows.max()) - least_r)
    width = max(top.bit_length(), 1)
    fields = EXACT_BITS // width
    if fields == 0:
        anchors, rows, fields = _whole(anchors), _whole(rows), 4
    anchors, rows = anchors - least_a, rows - least_r
    packed = np.zeros((-(-len(rows) // fields), d), dtype=rows.dtype)
    for i in range(fields):
        part = rows[i::fields]
        packed[: len(part)] += part * (1 << width * i)
    wide = anchors @ packed.T
    whole = wide if wide.dtype == object else wide.astype(np.int64)
    products = np.empty((len(anchors), len(rows)), dtype=whole.dtype)
    for i in range(fields):
        products[:, i::fields] = (whole[:, : len(rows[i::fields])] >> (width * i)) & ((1 << width) - 1)
    if whole.dtype != object:
        anchors, rows = anchors.astype(np.int64), rows.astype(np.int64)
    products += (anchors.sum(axis=1) * least_r)[:, None] + (rows.sum(axis=1) * least_a + d * least_a * least_r)[None, :]
    return products if products.dtype != object else np.clip(products, LONGEST.min, LONGEST.max).astype(np.int64)


def _ranks(products: np.ndarray) -> np.ndarray:
    """A number per product that sorts by product, then by earlier column."""
    n = products.shape[1]
    if max(abs(int(products.min())), abs(int(products.max()))) >= LONGEST.max // (2 * n):
        products = products.astype(object)
    return products * n + np.arange(n - 1, -1, -1)


def _by_id(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids = table["id"].to_numpy()
    order = np.argsort(ids, kind="stable")
    return ids[order], table["label"].to_numpy()[order], _matrix(table["vector"])[order]


def _compared(anchors: DataFrame, rows: DataFrame, n_rows: int, compare: Callable, schema: str) -> DataFrame:
    """``compare`` over every pair of a block of anchors and a block of rows."""
    width = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row_blocks = max(-(-n_rows // BLOCK_ROWS), min(width, -(-n_rows // 512)), 1)
    anchor_blocks = max(-(-anchors.count() // BLOCK_ROWS), 1)

    def dealt(df: DataFrame, own: str, blocks: int, other: str, copies: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))
        columns = [F.col(c).alias(c) for c in df.columns]  # both sides stem from one table; this tells their columns apart
        return df.select(*columns, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias(own), every.alias(other))

    keys = ["anchor_block", "row_block"]
    left = dealt(anchors, keys[0], anchor_blocks, keys[1], row_blocks).groupBy(*keys)
    right = dealt(rows, keys[1], row_blocks, keys[0], anchor_blocks).groupBy(*keys)
    return left.cogroup(right).applyInArrow(compare, schema)


def _best(found: DataFrame, per: list[str], most: int) -> DataFrame:
    """The rows of highest score for each key, ties by smaller id, with their rank."""
    order = Window.partitionBy(*per).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    *,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
    scale: int = 256,
    positives: int = 5,
    negatives: int = 3,
    lowest_percent: int = 50,
    highest_percent: int = 95,
) -> DataFrame:
    """For every anchor and each of its positives, the best rows of other labels that score a little lower.

    Each component becomes ``floor(scale * x)``, and a score is the inner
    product of two such vectors. The positives of an anchor are the best other
    rows of its label; the negatives of a positive are the best rows of other
    labels with ``lowest_percent`` to ``highest_percent`` of its score. Ties go
    to the smaller id. Returns anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score.

    Rows without an id, a label or a vector, or with a component that is null or
    not finite, take no part. An id counts once; of rows that share it, the one of
    least label and vector stands. Of vectors with different lengths, the longer
    one's surplus does not count. An empty table gives an empty result, and other
    columns do not matter.
    """
    ids, label = vectors.schema[id_col].dataType.simpleString(), vectors.schema[label_col].dataType.simpleString()
    arrow_id = to_arrow_type(vectors.schema[id_col].dataType)
    whole = F.transform(F.col(vector_col), lambda x: x.cast("double") * F.lit(float(scale)))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = vectors.select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), whole.alias("vector"), is_anchor.alias("anchor")
    ).where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & sound)
    once = rows.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*")
    once = stored(once, "vectors")
    n_rows, rows = once.count(), once.drop("anchor")
    anchors = once.where("anchor").drop("anchor")

    def table_of(parts: list[tuple], names: list[str]) -> pa.Table:
        types = {"anchor_id": arrow_id, "id": arrow_id, "slot": pa.int32(), "score": pa.int64()}
        columns = [np.concatenate(c) for c in zip(*parts)] if parts else [[]] * len(names)
        return pa.table({n: pa.array(c, types[n]) for n, c in zip(names, columns)})

    def alike(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            (a_ids, a_labels, a), (r_ids, r_labels, r) = _by_id(left), _by_id(right)
            a, r = np.floor(a), np.floor(r)
            for at in range(0, len(a), SLICE_ROWS):
                part = slice(at, at + SLICE_ROWS)
                products = exact_products(a[part], r)
                ranks = _ranks(products)
                least = ranks.min() - 1
                ranks[(a_labels[part, None] != r_labels) | (a_ids[part, None] == r_ids)] = least
                ranks = np.partition(ranks, max(len(r) - positives, 0), axis=1)[:, -positives:]
                i, j = np.nonzero(ranks > least)
                column = len(r) - 1 - (ranks[i, j] % len(r)).astype(np.int64)
                found.append((a_ids[part][i], r_ids[column], products[i, column]))
        return table_of(found, ["anchor_id", "id", "score"])

    found = _compared(anchors, rows, n_rows, alike, f"anchor_id {ids}, id {ids}, score long")
    chosen = pinned(_best(found, ["anchor_id"], positives))

    limits = chosen.groupBy(F.col("anchor_id").alias("id")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "score"))), lambda x: x["score"]).alias("limits")
    )

    def lower(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            (a_ids, a_labels, a), (r_ids, r_labels, r) = _by_id(left), _by_id(right)
            a, r = np.floor(a), np.floor(r)
            order = np.argsort(left["id"].to_numpy(), kind="stable")
            limits = [left["limits"][int(i)].as_py() for i in order]
            for at in range(0, len(a), SLICE_ROWS):
                part = slice(at, at + SLICE_ROWS)
                products = exact_products(a[part], r)
                ranks = _ranks(products)
                # Only a score from 0 on can lie between two shares of a positive's.
                ranks[(a_labels[part, None] == r_labels) | (products < 0)] = -1
                ranks.sort(axis=1)
                for i, scores in enumerate(limits[part]):
                    for slot, score in enumerate(scores, 1):
                        highest, lowest = highest_percent * score // 100, -(-lowest_percent * score // 100)
                        if highest < max(lowest, 0):
                            continue
                        ends = np.searchsorted(ranks[i], [lowest * len(r), (highest + 1) * len(r)])
                        best = ranks[i, max(ends[0], ends[1] - negatives) : ends[1]]
                        column = len(r) - 1 - (best % len(r)).astype(np.int64)
                        n = len(column)
                        found.append((np.repeat(a_ids[at + i], n), np.full(n, slot), r_ids[column], products[i, column]))
        return table_of(found, ["anchor_id", "slot", "id", "score"])

    schema = f"anchor_id {ids}, slot int, id {ids}, score long"
    below = _best(_compared(anchors.join(limits, "id"), rows, n_rows, lower, schema), ["anchor_id", "slot"], negatives)
    pairs = chosen.select("anchor_id", F.col("rank").alias("slot"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return below.join(pairs, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )

"""Near-duplicate documents by a MinHash forest.

Each distinct set of word shingles gets MinHash values, laid out as several
paths. Every path gives a sorted order (a tree of the forest) in which similar
sets stand close together: the longer the prefix two paths share, the closer.
Each set is compared with its neighbours in every order. Around a common
prefix many sets crowd, so only those that share more of the path remain near;
where few do, a short shared prefix is enough. The depth thus adapts to the
region, and a large group of copies costs no more per member than a small one.

Neighbours that look alike by their MinHash values become candidate links. The
best two of each set are confirmed on the full shingle sets; after the
confirmed ones have been joined into components, so are all other candidates
that would link two different components.

In a crowd of texts from one template, neighbours are too many and look too
much alike for that. All texts that have a candidate or stand in a crowd are
therefore also joined exactly, across components, on their rarest shingles:
sets that overlap enough must share one of those, and what the template gives
to everyone is not among them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderpulse.llm.tables import few_at_a_time, pinned, read_table, rows_with_ids, stored
from orderpulse.llm.word_hashes import mix, text_blocks, windows

TREES = 16
DEPTH = 8
#: Neighbours compared on either side in each order.
REACH = 96
_random = np.random.default_rng(20_240_101)
FACTORS = _random.integers(0, 1 << 32, TREES * DEPTH, dtype=np.uint32) | np.uint32(1)
SHIFTS = _random.integers(0, 1 << 32, TREES * DEPTH, dtype=np.uint32)
#: Texts that share a path so far with more than ``REACH`` others stand in a crowd.
#: Two that overlap by 80% share four values in one of 16 trees but for 2 in 10,000.
CROWD_DEPTH = 4
#: Shingles are counted in so many slots, to tell the common from the rare.
COUNT_SLOTS = 1 << 18
PAIR_BITS = np.uint64(0x5555555555555555)


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes of all runs of ``size`` words; a shorter text is one run."""
    if len(words) == 0:
        return words
    if len(words) < size:
        return mix(windows(words, len(words)) + np.uint64(len(words)))
    return np.unique(windows(words, size))


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of the random functions."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(len(FACTORS), 0xFFFFFFFF, dtype=np.uint32)
    for i in range(0, len(short), 2048):
        values = FACTORS[:, None] * short[None, i : i + 2048] + SHIFTS[:, None]
        np.minimum(lowest, values.min(axis=1), out=lowest)
    return lowest


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[np.ndarray]:
    for _, hashes, counts in text_blocks(batch.column("text"), lower=True):
        for words in np.split(hashes, np.cumsum(counts)[:-1]):
            yield shingle_set(words, size)


def _signature(shingles: np.ndarray) -> tuple[bytes, bytes]:
    """Paths of all trees (two bytes a value) and a sketch (two bits a value)."""
    # The smallest values of long texts all start with zeros, so they are mixed first.
    values = mix(minhash(shingles).astype(np.uint64))
    bits = np.unpackbits(values.astype(np.uint8)[:, None], axis=1)[:, :2]
    return (values >> np.uint64(48)).astype(">u2").tobytes(), np.packbits(bits).tobytes()


def _matches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many of the MinHash values agree, as far as two bits of each tell."""
    differ = left ^ right
    differ = (differ | (differ >> np.uint64(1))) & PAIR_BITS
    return TREES * DEPTH - np.bitwise_count(differ).sum(axis=1, dtype=np.int64)


def _neighbours(least: int):
    """Task code: each set's most similar neighbour before and after it in the order.

    A set in a crowd, which may have others like it out of reach, is also
    returned as its own neighbour.
    """

    def crowded(docs: pa.Array, places: np.ndarray) -> pa.RecordBatch:
        own = docs.take(pa.array(np.unique(places)))
        return pa.RecordBatch.from_arrays([own, own, pa.array(np.zeros(len(own), dtype=np.int64))], ["doc", "other", "score"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail = None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            places = np.frombuffer(b"".join(batch.column("region").to_pylist()), dtype=[("tree", ">u2"), ("path", ">u8")])
            trees, paths = places["tree"].astype(np.int64), places["path"].astype(np.uint64)
            groups = (trees << 16) | (paths >> np.uint64(48)).astype(np.int64)
            sketches = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), dtype=np.uint64).reshape(len(groups), -1)
            ids = np.arange(len(groups))
            docs = batch.column("doc")
            if tail is None:
                # A crowd may go on in the task before, and in the one after.
                yield crowded(docs, np.flatnonzero((paths[:REACH] == paths[0]) & (trees[:REACH] == trees[0])))
            else:
                groups, sketches = np.concatenate([tail[0], groups]), np.concatenate([tail[1], sketches])
                docs = pa.concat_arrays([tail[2], docs])
                trees, paths = np.concatenate([tail[3], trees]), np.concatenate([tail[4], paths])
                ids = np.arange(len(groups))
            far = np.flatnonzero((paths[:-REACH] == paths[REACH:]) & (trees[:-REACH] == trees[REACH:]))
            yield crowded(docs, np.concatenate([far, far + REACH]))
            best = np.full((2, len(ids)), least - 1)
            partner = np.zeros((2, len(ids)), dtype=np.int64)
            near = ids
            for step in range(1, REACH + 1):
                near = near[near + step < len(ids)]
                near = near[groups[near] == groups[near + step]]
                if len(near) == 0:
                    break
                score = _matches(sketches[near], sketches[near + step])
                for side, (own, other) in enumerate(((near, near + step), (near + step, near))):
                    better = score > best[side][own]
                    best[side][own[better]] = score[better]
                    partner[side][own[better]] = other[better]
            for side in (0, 1):
                found = np.flatnonzero(best[side] >= least)
                yield pa.RecordBatch.from_arrays(
                    [docs.take(pa.array(found)), docs.take(pa.array(partner[side][found])), pa.array(best[side][found])],
                    ["doc", "other", "score"],
                )
            tail = groups[-REACH:], sketches[-REACH:], docs[-REACH:], trees[-REACH:], paths[-REACH:]
        if tail is not None:
            _, _, docs, trees, paths = tail
            yield crowded(docs, np.flatnonzero((paths == paths[-1]) & (trees == trees[-1])))

    return find


def _overlapping(sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """All pairs (a, b) from different components that may overlap by ``percent``.

    With shingles in one order, rarest first, such sets share one among the
    first few. Where it stands bounds what they can share after it.
    """
    doc_type = sets.schema["doc"].dataType.simpleString()
    slot = F.col("shingle").bitwiseAND(COUNT_SLOTS - 1).alias("slot")
    slots = sets.select(F.explode("shingles").alias("shingle")).groupBy(slot).count().toArrow()
    counts = np.zeros(COUNT_SLOTS, dtype=np.int64)
    counts[slots.column("slot").to_numpy()] = slots.column("count").to_numpy()

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_at_a_time(batches):
            first, sizes = [], []
            for shingles in batch.column("shingles"):
                values = shingles.values.to_numpy()
                order = np.lexsort((values, counts[values & (COUNT_SLOTS - 1)]))
                sizes.append(len(values))
                first.append(values[order[: len(values) + 1 + int(-percent * len(values) // 100)]])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), batch.column("component"), pa.array(sizes, pa.int64()), pa.array(first, pa.list_(pa.int64()))],
                ["doc", "component", "size", "first"],
            )

    known = sets.join(groups, sets.doc == groups.node, "left").select("doc", F.coalesce("component", "doc").alias("component"), "shingles")
    entries = stored(
        known.mapInArrow(rarest, f"doc {doc_type}, component {doc_type}, size long, first array<long>").select(
            "doc", "component", "size", F.posexplode("first").alias("place", "shingle")
        ),
        "rare-shingles",
    )
    # Most shingles occur in one component only and can link nothing.
    spread = entries.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    entries = stored(entries.join(spread, "shingle", "left_semi"), "shared-shingles")
    # The smaller set of a pair must share one of even fewer.
    small = entries.where((100 + percent) * (F.col("size") - F.col("place")) >= 2 * percent * F.col("size")).alias("s")
    large = entries.alias("l")
    s, t = (lambda c: F.col(f"s.{c}")), (lambda c: F.col(f"l.{c}"))
    possible = (
        (s("shingle") == t("shingle"))
        & (s("component") != t("component"))
        & ((s("size") < t("size")) | ((s("size") == t("size")) & (s("doc") < t("doc"))))
        & ((100 + percent) * F.least(s("size") - s("place"), t("size") - t("place")) >= percent * (s("size") + t("size")))
    )
    pairs = small.join(large, possible)
    return pairs.select(F.least(s("doc"), t("doc")).alias("a"), F.greatest(s("doc"), t("doc")).alias("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node each node of (a, b) can reach.

    Every round each node takes the smallest label among its neighbours and
    then that label's own label, so distances shrink fast; it ends when no
    label changes.
    """
    both = pinned(edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = pinned(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")))
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, labels.node == near.a).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("component")
        )
        target = lower.select(F.col("node").alias("component"), F.col("component").alias("further"))
        moved = pinned(lower.join(target, "component").select("node", "old", F.least("component", "further").alias("component")))
        labels = moved.select("node", "component")
        if moved.where("component < old").isEmpty():
            return labels


def link_duplicates(
    documents: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` of their union.

    Returns the id column, n_shingles, component_id (the smallest id that links
    lead to) and kept (the id is its component's). Texts are compared with A to
    Z in lower case. Null and empty texts link with nothing, nor do rows without
    an id, which keep a null component and are kept. Rows that repeat an id
    with the same text each get the same result.
    """
    rows = documents.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    doc_type = rows.schema["doc"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_at_a_time(batches):
            out = []
            for shingles in _sets(batch, shingle_words):
                total, mixed = shingles.sum(dtype=np.uint64), mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)
                key = len(shingles).to_bytes(8, "big") + total.tobytes() + mixed.tobytes()
                out.append((len(shingles), key, *(_signature(shingles) if len(shingles) else (b"", b""))))
            n, keys, paths, sketches = zip(*out) if out else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc"),
                    pa.array(n, pa.int64()),
                    pa.array(keys, pa.binary()),
                    pa.array(paths, pa.binary()),
                    pa.array(sketches, pa.binary()),
                ],
                ["doc", "n_shingles", "key", "paths", "sketch"],
            )

    signed = stored(
        rows.mapInArrow(sign, f"doc {doc_type}, n_shingles long, key binary, paths binary, sketch binary"), "signatures"
    )
    # Documents with equal sets form a class; its smallest id stands for it.
    usable = signed.where((F.col("n_shingles") > 0) & F.col("doc").isNotNull())
    classes = pinned(usable.groupBy("key").agg(F.min("doc").alias("first")))
    firsts = usable.join(classes.select(F.col("first").alias("doc"), "key"), ["doc", "key"], "left_semi").dropDuplicates(["doc"])

    width = DEPTH * 2
    ordered = (
        firsts.select("doc", "paths", "sketch", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
        .select("tree", F.expr(f"substring(paths, tree * {width} + 1, {width})").alias("path"), "sketch", "doc")
        .repartitionByRange("tree", "path", "doc")
        .sortWithinPartitions("tree", "path", "doc")
        .select(
            F.concat(F.unhex(F.lpad(F.hex("tree"), 4, "0")), F.substring("path", 1, 2 * CROWD_DEPTH)).alias("region"), "sketch", "doc"
        )
    )
    # Two bits agree by chance in a quarter of the values that differ. The
    # margin of 15 points is over three standard errors of the estimate.
    alike = percent / 100 - 0.15
    least = round(TREES * DEPTH * (alike + (1 - alike) / 4))
    found = ordered.mapInArrow(_neighbours(least), f"doc {doc_type}, other {doc_type}, score long")
    near = pinned(found.groupBy("doc", "other").agg(F.max("score").alias("score")))
    candidates = near.where("doc <> other")
    rank = F.row_number().over(Window.partitionBy("doc").orderBy(F.desc("score"), "other"))
    pair = [F.least("doc", "other").alias("a"), F.greatest("doc", "other").alias("b")]
    best = candidates.withColumn("rank", rank).where("rank <= 2").select(*pair).distinct()

    members = near.select("doc").union(near.select("other")).distinct()

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_at_a_time(batches):
            sets = [s.view(np.int64) for s in _sets(batch, shingle_words)]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(sets, pa.list_(pa.int64()))], ["doc", "shingles"])

    sets = stored(
        rows_with_ids(rows, members, "doc")
        .mapInArrow(full_sets, f"doc {doc_type}, shingles array<long>")
        .join(members, "doc", "left_semi")
        .dropDuplicates(["doc"]),
        "shingle-sets",
    )

    def confirmed(pairs: DataFrame) -> DataFrame:
        left = sets.select(F.col("doc").alias("a"), F.col("shingles").alias("sa"))
        right = sets.select(F.col("doc").alias("b"), F.col("shingles").alias("sb"))
        both = F.size(F.array_intersect("sa", "sb"))
        union = F.size("sa") + F.size("sb") - both
        return pairs.join(left, "a").join(right, "b").where(100 * both >= percent * union).select("a", "b")

    links = pinned(confirmed(best))
    groups = components(links)
    of = groups.select(F.col("node").alias("a"), F.col("component").alias("ca"))
    to = groups.select(F.col("node").alias("b"), F.col("component").alias("cb"))
    across = (
        candidates.select(*pair)
        .distinct()
        .join(best, ["a", "b"], "left_anti")
        .join(of, "a", "left")
        .join(to, "b", "left")
        .where(F.coalesce("ca", "a") != F.coalesce("cb", "b"))
        .select("a", "b")
    )
    more = pinned(confirmed(across))
    if not more.isEmpty():
        links = links.unionByName(more)
        groups = components(links)
    rest = pinned(confirmed(_overlapping(sets, groups, percent)))
    if not rest.isEmpty():
        groups = components(links.unionByName(rest))

    linked = classes.join(groups, F.col("first") == F.col("node"), "left").select(
        "key", F.coalesce("component", "first").alias("component_id")
    )
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc"))
    return (
        signed.select("doc", "n_shingles", "key")
        .join(linked, "key", "left")
        .select(F.col("doc").alias(id_col), "n_shingles", F.when(F.col("doc").isNotNull(), own).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies by two-word shingles."""
    return link_duplicates(read_table(spark, folder, "documents", "doc_id", "text"), shingle_words=2)

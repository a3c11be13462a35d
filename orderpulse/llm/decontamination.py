"""Benchmark decontamination: find training documents that quote test items.

Every item is cut into windows of consecutive words. A window can only occur
in a document that holds each of its shingles, so joining on one shingle
finds every occurrence, and the rarest one finds the fewest false ones. The
join is followed by the length and position bounds and an exact comparison of
the whole window. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderpulse.llm.tables import pinned, read_table, stored
from orderpulse.llm.words import plain_text, split_plain

#: Window lists of up to this many rows are broadcast (under 100 MB for
#: 13-word windows); longer ones are joined by a shuffle.
BROADCAST_ROWS = 200_000


def _shingle(words: Column, start: Column, width: int) -> Column:
    return F.xxhash64(F.lit(width), *[F.get(words, start + i) for i in range(width)])


def _bounded(small: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(small) if rows <= BROADCAST_ROWS else small


def _windows(items: DataFrame, size: int) -> DataFrame:
    """(item, window): each run of ``size`` words, or the whole of a shorter item."""
    n = F.size("words")
    runs = F.when(n <= size, F.array("words")).otherwise(
        F.transform(F.sequence(F.lit(1), F.greatest(n - size + 1, F.lit(1))), lambda i: F.slice("words", i, size))
    )
    return items.where(n > 0).select("item", F.explode(runs).alias("window")).distinct()


def _window_shingles(windows: DataFrame, width: int) -> DataFrame:
    """(window, offset, shingle, width); a shorter window is one shingle."""
    size = F.size("window")
    if width > 1:
        shorter = _window_shingles(windows.where(size < width), width - 1)
        windows = windows.where(size >= width)
    offsets = F.sequence(F.lit(0), F.greatest(size - width, F.lit(0)))
    own = windows.select("window", F.explode(offsets).alias("offset")).select(
        "window", "offset", _shingle(F.col("window"), F.col("offset"), width).alias("shingle"), F.lit(width).alias("width")
    )
    return own.unionByName(shorter) if width > 1 else own


def _positions(texts: DataFrame, widths: list[int]) -> DataFrame:
    """(doc, words, pos, shingle): a row for each word and shingle width."""
    rows = texts.select("doc", "words", F.posexplode_outer("words").alias("pos", "word"))
    if len(widths) == 1:
        return rows.withColumn("shingle", _shingle(F.col("words"), F.col("pos"), widths[0]))
    hashes = F.array(*[_shingle(F.col("words"), F.col("pos"), w) for w in widths])
    return rows.select("doc", "words", "pos", F.explode(hashes).alias("shingle"))


def window_occurrences(texts: DataFrame, windows: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc, start, window) for every place where a window occurs in a text.

    ``texts`` has columns doc and words, ``windows`` one row per distinct
    window. Of each window only its rarest shingle, counted over all texts,
    is joined; a window with a shingle that no text holds is dropped at once.
    """
    shingles = pinned(_window_shingles(windows, shingle_words))
    widths = sorted(r.width for r in shingles.select("width").distinct().collect())
    if not widths:
        return texts.select("doc", F.lit(0).alias("start"), F.lit(None).cast("array<string>").alias("window")).limit(0)

    distinct = shingles.select("shingle").distinct()
    found = _positions(texts, widths).join(_bounded(distinct, distinct.count()), "shingle", "left_semi")
    frequency = found.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    rarest = pinned(
        shingles.join(frequency, "shingle", "left")
        .groupBy("window")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "offset")).alias("r"))
        .where("r.n > 0")
        .select("window", "r.shingle", "r.offset")
    )
    if rarest.count() <= BROADCAST_ROWS:
        candidates = _positions(texts, widths).join(F.broadcast(rarest), "shingle")
    else:
        # Only places are shuffled; the words follow for documents that hold one.
        places = _positions(texts, widths).select("doc", "pos", "shingle").join(rarest, "shingle")
        places = places.select(F.col("doc").alias("at"), "pos", "offset", "window").distinct()
        candidates = texts.join(places, F.col("doc").eqNullSafe(F.col("at")))
    start, length = F.col("pos") - F.col("offset"), F.size("window")
    return (
        candidates.where((start >= 0) & (start + length <= F.size("words")))
        .where(F.slice("words", F.greatest(start, F.lit(0)) + 1, length) == F.col("window"))
        .select("doc", start.alias("start"), "window")
    )


def contamination(
    documents: DataFrame,
    items: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 13,
    min_share: tuple[int, int] = (1, 20),
) -> DataFrame:
    """Count for each document the words that lie in a window of any item.

    Returns the id column, n_words, n_hit, n_items (items with a window in
    the document), items_sha256 (of their ids, sorted as strings and joined
    by commas) and contaminated: at least ``min_share`` (a fraction as two
    numbers) of the words are hit. Null, empty and word-free texts have no
    words and are clean; an item without words matches nothing; without items
    all documents are clean. An item without an id still hits words but is not
    listed. Repeated document rows each get the same result. Other columns
    are ignored, whatever their names.
    """
    plain = stored(documents.select(F.col(id_col).alias("doc"), plain_text(F.col(text_col)).alias("plain")), "plain-text")
    texts = plain.select("doc", split_plain(F.col("plain")).alias("words"))
    benchmark = items.select(
        F.col(item_col).cast("string").alias("item"), split_plain(plain_text(F.col(item_text_col))).alias("words")
    )
    item_windows = pinned(_windows(benchmark, window))
    hits = pinned(window_occurrences(texts, item_windows.select("window").distinct()))

    spans = hits.select("doc", "start", (F.col("start") + F.size("window")).alias("end")).distinct()
    before = Window.partitionBy("doc").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = (
        spans.withColumn("done", F.coalesce(F.max("end").over(before), F.lit(0)))
        .groupBy("doc")
        .agg(F.sum(F.greatest(F.lit(0), F.col("end") - F.greatest("start", "done"))).alias("n_hit"))
    )
    quoted = (
        hits.select("doc", "window")
        .distinct()
        .join(item_windows, "window")
        .groupBy("doc")
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
    )
    found = covered.join(quoted, covered.doc.eqNullSafe(quoted.doc)).select(covered.doc.alias("hit_doc"), "n_hit", "items")

    counts = texts.select("doc", F.size("words").cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    names = F.coalesce("items", F.array().cast("array<string>"))
    return counts.join(found, F.col("doc").eqNullSafe(F.col("hit_doc")), "left").select(
        F.col("doc").alias(id_col),
        "n_words",
        n_hit.alias("n_hit"),
        F.size(names).cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        ((n_hit > 0) & (n_hit * min_share[1] >= F.col("n_words") * min_share[0])).alias("contaminated"),
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the share of its words that quote a benchmark item."""
    return contamination(
        read_table(spark, folder, "documents", "doc_id", "text"),
        read_table(spark, folder, "benchmark", "item_id", "text"),
    )

"""Removal of long passages that an earlier document already has.

A passage is a run of ``window`` words. Comparing every run of every document
would shuffle several times the corpus, so lengths are doubled level by level:

1. Runs of half the length: of all those inside one full run, each document
   sends only the one with the smallest hash. Equal full runs choose alike, so
   a full run can only repeat if its chosen half does.
2. Full runs, but only those around a half that several documents share. The
   smallest document id with a run owns it; in every other document the words
   of that run are removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.llm.tables import read_table, rows_with_ids, stored
from orderpulse.llm.word_hashes import text_blocks, windows


def _documents(batch: pa.RecordBatch, texts: str) -> Iterator[tuple[int, np.ndarray]]:
    """(row, word hashes) of each text of a batch."""
    for first, hashes, counts in text_blocks(batch.column(texts)):
        for i, own in enumerate(np.split(hashes, np.cumsum(counts)[:-1])):
            yield first + i, own


def _digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def _chosen_halves(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of the smallest half-length run inside each full run."""
    half = window // 2
    if len(hashes) < window:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    runs = windows(hashes, half)
    spans = np.lib.stride_tricks.sliding_window_view(runs, window - half + 1)
    starts = np.unique(spans.argmin(axis=1) + np.arange(len(spans)))
    return starts, runs[starts]


def _full_runs(hashes: np.ndarray, halves: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every full run that holds one of the given halves."""
    runs = windows(hashes, window)
    edge = np.zeros(len(runs) + 1, dtype=np.int64)
    halves = halves[halves <= len(hashes) - window // 2]
    np.add.at(edge, np.clip(halves - (window - window // 2), 0, len(runs)), 1)
    np.add.at(edge, np.clip(halves + 1, 0, len(runs)), -1)
    starts = np.flatnonzero(np.cumsum(edge[:-1]) > 0)
    return starts, runs[starts]


def _kept_words(text: bytes, starts: np.ndarray, window: int) -> tuple[list[bytes], int]:
    """The words outside all removed runs, and how many words there were."""
    words = text.split()
    edge = np.zeros(len(words) + 1, dtype=np.int64)
    edge[starts] += 1
    edge[starts + window] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0)], len(words)


def remove_repeats(documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", window: int = 50) -> DataFrame:
    """Words of each document and how many lie in a run that a smaller id has.

    Returns the id column, n_words, n_removed and kept_sha256, of the kept
    words joined by single spaces. Runs are compared in the texts as given, not
    in what is left of them. Null, empty and short texts lose nothing; neither
    do rows without an id, and rows with the same id do not count as repeats of
    each other. Repeated rows each get the same result.
    """
    rows = documents.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    doc_type = rows.schema["doc"].dataType.simpleString()

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            out = []
            for row, hashes in _documents(batch, "text"):
                starts, halves = _chosen_halves(hashes, window)
                out.append((len(hashes), _digest((texts[row].as_py() or b"").split()), starts, halves.view(np.int64)))
            n, digests, starts, halves = zip(*out) if out else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc"),
                    pa.array(n, pa.int64()),
                    pa.array(digests, pa.string()),
                    pa.array(starts, pa.list_(pa.int32())),
                    pa.array(halves, pa.list_(pa.int64())),
                ],
                ["doc", "n_words", "digest", "starts", "halves"],
            )

    summary = stored(
        rows.mapInArrow(
            summarise, f"doc {doc_type}, n_words long, digest string, starts array<int>, halves array<long>"
        ),
        "half-runs",
    )
    halves = summary.where(F.col("doc").isNotNull()).select(
        "doc", F.explode(F.arrays_zip("starts", "halves")).alias("h")
    ).select("doc", F.col("h.starts").alias("start"), F.col("h.halves").alias("half"))
    # Kept on its own, so that the join can split a half that very many documents share.
    shared = stored(
        halves.groupBy("half").agg(F.min("doc").alias("a"), F.max("doc").alias("b")).where("a < b").select("half"),
        "repeated-halves",
    )
    around = stored(
        halves.join(shared, "half", "left_semi").groupBy("doc").agg(F.collect_set("start").alias("halves")), "shared-halves"
    )
    candidates = stored(rows_with_ids(rows, around, "doc").join(around, "doc"), "repeat-candidates")

    def full_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = batch.column("halves")
            for row, hashes in _documents(batch, "text"):
                _, runs = _full_runs(hashes, np.asarray(near[row].as_py(), dtype=np.int64), window)
                runs = np.unique(runs)
                ids = pa.repeat(batch.column("doc")[row], len(runs))
                yield pa.RecordBatch.from_arrays([ids, pa.array(runs.view(np.int64))], ["doc", "run"])

    owned = (
        candidates.mapInArrow(full_runs, f"doc {doc_type}, run long")
        .groupBy("run")
        .agg(F.min("doc").alias("doc"))
        .groupBy("doc")
        .agg(F.collect_list("run").alias("owned"))
    )

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            near, own = batch.column("halves"), batch.column("owned")
            out = []
            for row, hashes in _documents(batch, "text"):
                starts, runs = _full_runs(hashes, np.asarray(near[row].as_py(), dtype=np.int64), window)
                mine = np.asarray(own[row].as_py() or [], dtype=np.int64).view(np.uint64)
                text = texts[row].as_py() or b""
                kept, n = _kept_words(text, starts[~np.isin(runs, mine)], window)
                out.append((_digest(text.split()), n - len(kept), _digest(kept)))
            digests, removed, kept = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(digests, pa.string()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["doc", "digest", "n_removed", "kept"],
            )

    stripped = (
        candidates.join(owned, "doc", "left")
        .mapInArrow(strip, f"doc {doc_type}, digest string, n_removed long, kept string")
        .dropDuplicates(["doc", "digest"])
    )
    return summary.select("doc", "n_words", "digest").join(stripped, ["doc", "digest"], "left").select(
        F.col("doc").alias(id_col),
        "n_words",
        F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("kept", "digest").alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the words it shares in long runs with an earlier one."""
    return remove_repeats(read_table(spark, folder, "documents", "doc_id", "text"))

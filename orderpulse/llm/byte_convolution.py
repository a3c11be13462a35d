"""A quality score from the bytes of a text, by a small convolutional network.

The network reads a text in overlapping chunks that cover all of it. Learned
filters slide over the bytes of a chunk, and the strongest answer of each filter
within the chunk remains. A dense layer turns these into the chunk's evidence,
and the mean evidence of the chunks into one probability. No vocabulary, language
or word list is needed.

The network is small enough to be trained in numpy on a bounded sample of labelled
texts; scoring runs in the tasks that hold the texts.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.llm.tables import few_at_a_time, read_table

#: Bytes from the start of one chunk to the next; a chunk is two steps long.
STEP = 128
#: Bytes that a filter sees, from one place to the next, numbers that stand for a byte, filters, hidden units.
WIDTH, STRIDE, DEPTH, FILTERS, HIDDEN = 8, 2, 4, 32, 16
#: Steps of text handled at a time.
BATCH = 512


def pieces(text: bytes, steps: int) -> np.ndarray:
    """Pieces of so many steps, one from every step of the text on, the last one filled up with zeros.

    Each piece ends with the bytes that a filter at its last place still sees.
    """
    n = max(-(-len(text) // STEP) - steps + 1, 1)
    padded = np.zeros((n - 1 + steps) * STEP + WIDTH, dtype=np.uint8)
    padded[: len(text)] = np.frombuffer(text, dtype=np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, steps * STEP + WIDTH)[::STEP]


class ByteNetwork:
    """Weights of the network, their training and the evidence they give."""

    def __init__(self, seed: int = 1):
        draw = np.random.default_rng(seed)

        def weights(*shape: int) -> np.ndarray:
            return (draw.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        self.parts = {
            "bytes": draw.standard_normal((256, DEPTH)).astype(np.float32) / 2,
            "filters": weights(WIDTH * DEPTH, FILTERS),
            "filter_bias": np.zeros(FILTERS, np.float32),
            "dense": weights(FILTERS, HIDDEN),
            "dense_bias": np.zeros(HIDDEN, np.float32),
            "out": weights(HIDDEN, 1)[:, 0],
            "out_bias": np.zeros(1, np.float32),
        }

    def _answers(self, data: np.ndarray) -> np.ndarray:
        """Per piece, place and filter, how well the bytes there fit the filter."""
        n, size = data.shape
        seen = self.parts["bytes"][data].reshape(n, size * DEPTH)
        seen = np.lib.stride_tricks.sliding_window_view(seen, WIDTH * DEPTH, axis=1)[:, : -DEPTH : STRIDE * DEPTH]
        return (seen.reshape(-1, WIDTH * DEPTH) @ self.parts["filters"]).reshape(n, -1, FILTERS)

    def score(self, text: bytes) -> float:
        """Probability of label 1."""
        p, steps = self.parts, pieces(text, 1)
        strongest = np.concatenate([self._answers(steps[i : i + BATCH]).max(axis=1) for i in range(0, len(steps), BATCH)])
        if len(strongest) > 1:
            strongest = np.maximum(strongest[:-1], strongest[1:])  # a chunk is two steps
        hidden = np.maximum(np.maximum(strongest + p["filter_bias"], 0) @ p["dense"] + p["dense_bias"], 0)
        return float(1 / (1 + np.exp(-(hidden @ p["out"] + p["out_bias"]).mean(dtype=np.float64))))

    def _gradients(self, data: np.ndarray, of_text: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean log loss over texts, whose chunks are ``data``."""
        p = self.parts
        answers = self._answers(data)
        raw = answers.max(axis=1) + p["filter_bias"]
        pooled = np.maximum(raw, 0)
        inner = pooled @ p["dense"] + p["dense_bias"]
        hidden = np.maximum(inner, 0)
        n = np.bincount(of_text, minlength=len(labels))
        mean = np.bincount(of_text, hidden @ p["out"] + p["out_bias"], len(labels)) / n
        error = ((1 / (1 + np.exp(-mean)) - labels) / n / len(labels))[of_text].astype(np.float32)
        to_inner = np.outer(error, p["out"]) * (inner > 0)
        to_filters = (to_inner @ p["dense"].T) * (raw > 0)
        place = answers.argmax(axis=1)[:, :, None] * STRIDE + np.arange(WIDTH)
        read = data[np.arange(len(data))[:, None, None], place]
        seen = p["bytes"][read].reshape(len(data), FILTERS, WIDTH * DEPTH)
        to_bytes = (to_filters[:, :, None] * p["filters"].T).reshape(-1, DEPTH)
        return {
            "bytes": np.stack([np.bincount(read.ravel(), to_bytes[:, i], 256) for i in range(DEPTH)], axis=1),
            "filters": np.einsum("nf,nfw->wf", to_filters, seen),
            "filter_bias": to_filters.sum(axis=0),
            "dense": pooled.T @ to_inner,
            "dense_bias": to_inner.sum(axis=0),
            "out": hidden.T @ error,
            "out_bias": error.sum(keepdims=True),
        }

    def fit(self, texts: list[np.ndarray], labels: np.ndarray, steps: int = 1500, texts_a_step: int = 32, seed: int = 1) -> None:
        """Learn from the chunks of each text by stochastic gradient steps of adaptive size (Adam).

        The rarer label is drawn more often than its share, by the square root of what it lacks to one half.
        """
        draw = np.random.default_rng(seed)
        share = np.where(labels == 1, labels.mean(), 1 - labels.mean())
        odds = 1 / np.sqrt(share)
        mean = {k: np.zeros_like(v) for k, v in self.parts.items()}
        square = {k: np.zeros_like(v) for k, v in self.parts.items()}
        for step in range(1, steps + 1):
            chosen = draw.choice(len(texts), texts_a_step, p=odds / odds.sum())
            of_text = np.repeat(np.arange(len(chosen)), [len(texts[i]) for i in chosen])
            slopes = self._gradients(np.concatenate([texts[i] for i in chosen]), of_text, labels[chosen])
            rate = 0.005 * min(1.0, 2 * (1 - step / (steps + 1)))
            for k, slope in slopes.items():
                mean[k] += 0.1 * (slope - mean[k])
                square[k] += 0.001 * (slope**2 - square[k])
                size = np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8
                self.parts[k] -= (rate * mean[k] / (1 - 0.9**step) / size).astype(np.float32)


def trained_network(
    documents: DataFrame, labels: DataFrame, *, id_col: str, text_col: str, label_col: str, sample_rows: int, sample_chunks: int
) -> ByteNetwork | None:
    """A network that learned from up to ``sample_rows`` labelled texts; none if there are no labels.

    Of each text it sees up to ``sample_chunks`` chunks, evenly spaced. The sample
    is drawn by the hash of the id, and one task learns from it.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    known = known.groupBy(F.col(id_col).alias("id")).agg(F.min(label_col).cast("int").alias("label"))
    known = known.orderBy(F.xxhash64("id"), "id").limit(sample_rows)
    texts = documents.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_at_a_time(batches):
            seen = []
            for text in batch.column("text").cast(pa.large_binary()).to_pylist():
                found = pieces(text, 2)
                seen.append(found[np.unique(np.linspace(0, len(found) - 1, sample_chunks).astype(int))].tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array(seen, pa.binary())], ["id", "label", "seen"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((r for batch in batches for r in batch.to_pylist()), key=lambda r: (r["id"], r["seen"]))
        if rows:
            network = ByteNetwork()
            data = [np.frombuffer(r["seen"], dtype=np.uint8).reshape(-1, 2 * STEP + WIDTH) for r in rows]
            network.fit(data, np.array([r["label"] for r in rows], dtype=np.float32))
            yield pa.RecordBatch.from_pydict({"network": [pickle.dumps(network)]})

    id_type = texts.schema["id"].dataType.simpleString()
    sample = texts.join(known, "id").select("id", "label", "text").mapInArrow(cut, f"id {id_type}, label int, seen binary")
    # An id that many documents share must not fill the one task.
    learned = sample.limit(sample_rows).repartition(1).mapInArrow(learn, "network binary").first()
    return pickle.loads(learned.network) if learned else None


def quality_scores(
    documents: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    sample_rows: int = 3000,
    sample_chunks: int = 8,
) -> DataFrame:
    """The id column, score (0 to 1, higher: label 1 likelier) and predicted (0 or 1) of every document.

    The network sees the whole text and nothing else. A null text counts as an
    empty one, which gets a score like any other; repeated rows and rows without
    an id are scored too. Labels that are null, or of unknown documents, teach
    nothing; without any label each score is 0.5. An empty table gives an empty
    result. Other columns do not matter.
    """
    network = trained_network(
        documents, labels, id_col=id_col, text_col=text_col, label_col=label_col, sample_rows=sample_rows, sample_chunks=sample_chunks
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_at_a_time(batches):
            texts = batch.column("text").cast(pa.large_binary()).to_pylist()
            scores = [network.score(t) if network else 0.5 for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores, pa.float64())], ["id", "score"])

    texts = documents.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    scored = texts.mapInArrow(score, f"id {texts.schema['id'].dataType.simpleString()}, score double")
    return scored.select(F.col("id").alias(id_col), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents; a third of the labels is held out to measure them."""
    labels = read_table(spark, folder, "labels", "doc_id", "quality").where(~_held_out())
    scores = quality_scores(read_table(spark, folder, "documents", "doc_id", "text"), labels)
    return scores.select("doc_id", _held_out().alias("held_out"), "score", "predicted")

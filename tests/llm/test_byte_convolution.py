"""The byte network: accuracy on documents held out, slopes, and odd texts."""

from __future__ import annotations

import numpy as np

from orderpulse.llm.byte_convolution import STEP, WIDTH, ByteNetwork, document_scores, pieces, quality_scores


def test_held_out_accuracy(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality").where("quality is not null")
    rows = document_scores(spark, sf001).where("held_out").join(labels, "doc_id").collect()
    for label in (0, 1):
        right = [r.predicted == label for r in rows if r.quality == label]
        assert len(right) > 10 and np.mean(right) >= 0.9


def test_slopes_equal_differences_of_the_loss():
    network, draw = ByteNetwork(), np.random.default_rng(2)
    texts = [bytes(draw.integers(32, 127, n, dtype=np.uint8)) for n in (5, STEP + 1, 3 * STEP, 700)]
    data, labels = [pieces(t, 2) for t in texts], np.array([0, 1, 1, 0])
    network.parts = {k: v.astype(np.float64) for k, v in network.parts.items()}

    def loss() -> float:
        p = np.array([network.score(t) for t in texts])
        return float(-np.mean(np.log(np.where(labels == 1, p, 1 - p))))

    slopes = network._gradients(np.concatenate(data), np.repeat(np.arange(4), [len(d) for d in data]), labels)
    for name, weights in network.parts.items():
        at = np.unravel_index(np.abs(slopes[name]).argmax(), weights.shape)
        kept, step = weights[at], 1e-5
        weights[at] = kept + step
        above = loss()
        weights[at] = kept - step
        assert np.isclose((above - loss()) / (2 * step), slopes[name][at], rtol=0.02, atol=1e-6), name
        weights[at] = kept


def test_pieces_cover_the_text():
    for n in (0, 1, STEP, STEP + 1, 2 * STEP + 1, 5000):
        text = bytes(i % 251 + 1 for i in range(n))
        parts = pieces(text, 2)
        assert parts.shape[1] == 2 * STEP + WIDTH
        assert b"".join(p[:STEP].tobytes() for p in parts[:-1]) + parts[-1].tobytes()[: 2 * STEP].rstrip(b"\0") == text


def test_without_labels_every_score_is_one_half(spark, documents):
    none = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    rows = quality_scores(documents, none).collect()
    assert len(rows) == documents.count() and {(r.score, r.predicted) for r in rows} == {(0.5, 1)}


def test_odd_rows_are_scored(spark, documents, no_documents):
    labels = spark.createDataFrame([(i, i % 2) for i in range(70)] + [(3, 1), (5000, 0)], "doc_id long, quality int")
    rows = quality_scores(documents, labels, sample_rows=20).collect()
    assert len(rows) == documents.count() and all(0 <= r.score <= 1 for r in rows)
    assert quality_scores(no_documents, labels).collect() == []

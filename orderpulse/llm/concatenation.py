"""Packing by concatenation: all documents end to end, cut into equal sequences.

Token ids are written once, each document with the number of ids before it in
its task. The tasks' totals, summed in order, give every task's place in the
whole stream, and so every document's; each document is then cut where a
sequence ends. Only the very last sequence is not full.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderpulse.llm.tables import few_at_a_time, pinned, read_table, stored
from orderpulse.llm.tokens import SpacedWordIds, tokenizer_path, tokenizer_text


def pack(
    documents: DataFrame, tokenizer: str, *, id_col: str = "doc_id", text_col: str = "text", length: int = 2048, end_id: int = 1
) -> DataFrame:
    """Pieces of documents laid into sequences of ``length`` token ids.

    ``tokenizer`` is the path of a tokenizer file that drops white space. Each
    document is its ids followed by ``end_id``; a null or empty text is that id
    alone. Returns per piece the id column, start (ids of the document before
    it), length, doc_tokens, sequence_id, offset in the sequence, and ids, four
    little-endian bytes each. Repeated rows are packed each time they occur.
    """
    spec, end = tokenizer_text(tokenizer), end_id.to_bytes(4, "little")
    rows = documents.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, task, total = SpacedWordIds(spec), TaskContext.get().partitionId(), 0
        for batch in few_at_a_time(batches):
            ids = [words.encode(text or "") + end for text in batch.column("text").to_pylist()]
            before = []
            for one in ids:
                before.append(total)
                total += len(one) // 4
            yield pa.RecordBatch.from_arrays(
                [
                    pa.repeat(pa.scalar(task, pa.int32()), len(ids)),
                    batch.column("doc"),
                    pa.array(before, pa.int64()),
                    pa.array(ids, pa.binary()),
                ],
                ["task", "doc", "before", "ids"],
            )

    doc_type = rows.schema["doc"].dataType.simpleString()
    tokens = stored(rows.mapInArrow(encode, f"task int, doc {doc_type}, before long, ids binary"), "token-ids")
    n = (F.length("ids") / 4).cast("long")
    totals = tokens.groupBy("task").agg(F.sum(n).alias("total"))
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    # One row per task that wrote tokens, so small enough to send to every task.
    offsets = pinned(totals.select("task", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("first")))
    placed = tokens.join(F.broadcast(offsets), "task").select(
        "doc", "ids", n.alias("doc_tokens"), (F.col("first") + F.col("before")).alias("at")
    )
    stop = F.col("at") + F.col("doc_tokens")
    sequences = F.sequence(F.floor(F.col("at") / length), F.floor((stop - 1) / length))
    start = F.greatest(F.col("at"), F.col("sequence_id") * length)
    piece = F.least(stop, (F.col("sequence_id") + 1) * length) - start
    inside = (start - F.col("at")).cast("int")
    return placed.select("*", F.explode(sequences).alias("sequence_id")).select(
        F.col("doc").alias(id_col),
        inside.cast("long").alias("start"),
        piece.alias("length"),
        "doc_tokens",
        "sequence_id",
        (start - F.col("sequence_id") * length).alias("offset"),
        F.substring("ids", inside * 4 + 1, piece.cast("int") * 4).alias("ids"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 ids, each piece with a checksum."""
    documents = read_table(spark, folder, "documents", "doc_id", "text")
    pieces = pack(documents, tokenizer_path("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )

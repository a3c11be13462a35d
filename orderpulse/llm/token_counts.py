"""Token counts with a cache of texts that were counted before.

The cache is a table of (tokenizer version, digest of the text, tokens). Texts
are joined to it by digest; each distinct text that it lacks is encoded once
and its count appended, so later runs only pay for new texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderpulse.llm.tables import few_at_a_time, pinned, read_table, stored
from orderpulse.llm.tokens import BYTE_LEVEL_CUTS, merge_table, tokenizer_path, tokenizer_text
from orderpulse.sources.scratch import new_work_dir

CACHE_SCHEMA = "version string, digest binary, n_tokens long"


def count_tokens(
    documents: DataFrame,
    tokenizer: str,
    cache: str,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    limit: int = 1024,
) -> DataFrame:
    """The id column, n_bytes, n_tokens and over_limit of every document.

    ``tokenizer`` is the path of a byte-level tokenizer file, ``cache`` a folder
    that is created if missing. Such a tokenizer normalises nothing, so texts
    are the same only if all their characters are; a null text counts as an
    empty one. Counts made by another tokenizer file are not used. Repeated
    rows and rows without an id are counted like any other.
    """
    spark = documents.sparkSession
    spec = tokenizer_text(tokenizer)
    version = hashlib.sha256(spec.encode()).hexdigest()
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = documents.select(F.col(id_col).alias("doc"), text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))
    content = stored(rows.select("doc", "digest", F.octet_length("text").cast("long").alias("n_bytes")), "digests")

    spark.createDataFrame([], CACHE_SCHEMA).write.mode("ignore").parquet(cache)
    known = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("version") == version)
    missing = content.join(known, "digest", "left_anti").groupBy("digest").agg(F.min("doc").alias("first"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = merge_table(spec, BYTE_LEVEL_CUTS)

        def count(text: str) -> int:
            try:
                return len(merges.encode(text, allowed_special="all"))
            except ValueError:  # the pattern gives up on runs of some hundred thousand spaces
                return len(Tokenizer.from_str(spec).encode(text, add_special_tokens=False).ids)

        for batch in few_at_a_time(batches):
            counts = list(map(count, batch.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(counts, pa.int64())], ["digest", "n_tokens"])

    same = (rows.digest == missing.digest) & rows.doc.eqNullSafe(missing["first"])
    counted = rows.join(missing, same, "left_semi").select("digest", "text").mapInArrow(encode, "digest binary, n_tokens long")
    counted.dropDuplicates(["digest"]).select(F.lit(version).alias("version"), "digest", "n_tokens").write.mode(
        "append"
    ).parquet(cache)

    counts = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("version") == version)
    # Two runs at once may both have appended a text. Counts are computed before
    # the join, as Spark splits a text's many copies over tasks only if both
    # sides of the join are plain shuffles.
    counts = pinned(counts.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")))
    return content.join(counts, "digest").select(
        F.col("doc").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and byte-level tokens of every document."""
    documents = read_table(spark, folder, "documents", "doc_id", "text")
    return count_tokens(documents, tokenizer_path("byte_bpe_50k.json"), new_work_dir(spark, "token-cache"))

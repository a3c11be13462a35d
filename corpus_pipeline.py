"""From raw documents to training sequences, stage by stage.

Every stage reads what the one before kept and decides over all of it. All but
the last return documents with their columns; the last returns packed pieces.
A stage's result must be written before the next stage starts, which removes the
intermediate tables of the stages before it.

Empty documents have no words, so the quality rules reject them. Rows without an id
cannot be told apart and pass the filters; rows that repeat an id are kept or dropped
together. Without labels or benchmark items nothing is rejected on their account, and
an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.llm.concatenation import pack
from orderpulse.llm.decontamination import contamination
from orderpulse.llm.forest_dedup import link_duplicates
from orderpulse.llm.quality_rules import judge
from orderpulse.llm.surrogates import pseudonymise, surrogate_key
from orderpulse.llm.tables import clear_scratch, read_table, stored
from orderpulse.llm.tokens import tokenizer_path
from orderpulse.sources.scratch import new_work_dir


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` less those whose id is in ``dropped``, which is written first so that its size is known."""
    return docs.join(stored(dropped.select("doc_id"), "dropped-ids"), "doc_id", "left_anti").select(docs.columns)


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the learned quality rules keep."""
    judged = judge(docs, read_table(spark, sf_dir, "labels", "doc_id", "quality"))
    return _without(docs, judged.where(~F.col("kept")))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    clear_scratch(spark)
    return _without(docs, link_duplicates(docs).where(~F.col("kept")))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not quote the benchmark."""
    clear_scratch(spark)
    found = contamination(docs, read_table(spark, sf_dir, "benchmark", "item_id", "text"))
    return _without(docs, found.where("contaminated"))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with surrogates for personal data."""
    clear_scratch(spark)
    safe = pseudonymise(docs, surrogate_key()).drop("n_replaced")
    return safe.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 2048 token ids."""
    clear_scratch(spark)
    return pack(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents, each written before the next reads it."""
    docs = read_table(spark, sf_dir, "documents", "*")
    for name, stage in STAGES:
        path = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

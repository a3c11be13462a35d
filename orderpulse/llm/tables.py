"""Reading input columns and keeping intermediate results in the shared folder."""

from __future__ import annotations

import gc
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.sources.scratch import ensure_checkpoint_dir, new_work_dir
from orderpulse.sources.tables import table_path


def read_table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """The named columns of a stored table."""
    return spark.read.parquet(table_path(folder, name)).select(*columns)


#: Folders that ``stored`` made in this process and ``clear_scratch`` has not removed.
_made: list[str] = []


def stored(df: DataFrame, purpose: str, *folders: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps then read the same rows whatever executors are lost, and
    costly columns are computed once. Filters on the columns that name
    ``folders`` skip the other folders.
    """
    path = new_work_dir(df.sparkSession, purpose)
    _made.append(path)
    df.write.option("compression", "zstd").partitionBy(*folders).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def clear_scratch(spark: SparkSession) -> None:
    """Free the disk that finished steps of this process used; call it once their results are written elsewhere.

    Removes the folders that ``stored`` made. Spark itself drops the shuffle
    files and checkpoints of tables that nothing refers to any more, but only
    when the driver collects garbage, so it is asked to.
    """
    files = spark._jvm.org.apache.hadoop.fs
    while _made:
        path = files.Path(_made.pop())
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    gc.collect()
    spark._jvm.System.gc()


def pinned(df: DataFrame) -> DataFrame:
    """A small intermediate result, computed now and checkpointed."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def few_at_a_time(batches: Iterator[pa.RecordBatch], rows: int = 250) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that a task holds what it makes of few texts only."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


#: Slots of ``rows_with_ids``: one bit each, 1 MB in all, however many ids.
SLOTS = 1 << 23


def rows_with_ids(rows: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """``rows`` whose id may be in ``ids``: all that are, and a few others.

    Ids are marked in a bitmap of fixed size that every task gets, so wide
    rows are dropped before a shuffle instead of after it. The more ids there
    are, the fewer rows are dropped; a join must still decide.
    """
    slot = F.pmod(F.xxhash64(id_col), F.lit(SLOTS))
    marked = ids.select(slot.alias("slot")).groupBy(F.shiftright("slot", 15).alias("part"))
    parts = marked.agg(F.bitmap_construct_agg(F.col("slot").bitwiseAND(32767)).alias("bits")).collect()
    bits = np.zeros(SLOTS // 8, dtype=np.uint8)
    for p in parts:
        bits[p.part * 4096 : (p.part + 1) * 4096] = np.frombuffer(bytes(p.bits), dtype=np.uint8)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = batch.column(batch.num_columns - 1).to_numpy()
            wanted = (bits[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1
            yield batch.select(range(batch.num_columns - 1)).filter(pa.array(wanted.astype(bool)))

    return rows.withColumn("_slot", slot).mapInArrow(keep, rows.schema)

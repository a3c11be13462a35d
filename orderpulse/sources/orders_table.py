"""The orders table as a versioned Parquet folder with a load ledger.

Plain Parquet has no transactions, so the table keeps two small marker
tables next to its data and only ever *adds* files:

- ``data/gen=G/load=L/``   rows written by load L of generation G, each with the
  feed batch that brought it
- ``_ledger/gen=G/load=L/`` one row per feed batch of that load (ids used);
  written after the load's data is committed, so a load counts only once
  its ledger exists. A crash between the two leaves unreferenced data that
  readers ignore and the next load of the same number overwrites.
- ``_generations/gen=G/``  written last when a generation is complete. The
  current generation is the largest one present. Truncating or reloading
  starts a new generation, so the previous contents stay readable until the
  new ones are complete and validated.

A generation may adopt an existing Parquet table as its base (read in
place, never copied); appends then add loads on top of it.

All markers are written and read with Spark, so the folder can live on any
file system the cluster shares (HDFS, object stores).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderpulse.schema import ORDER_COLUMNS, ORDERS_SCHEMA

_GEN_SCHEMA = T.StructType(
    [T.StructField("base_path", T.StringType(), True), T.StructField("base_max_order_id", T.LongType(), True)]
)
LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("lines", T.LongType(), False),
        T.StructField("first_order_id", T.LongType(), True),
        T.StructField("last_order_id", T.LongType(), True),
    ]
)
# Orders as the loads store them; the batch is NULL for rows that no feed batch brought.
STORED_SCHEMA = T.StructType([*ORDERS_SCHEMA.fields, T.StructField("batch_id", T.LongType(), True)])


def _stored(rows: DataFrame) -> DataFrame:
    batch = F.col("batch_id") if "batch_id" in rows.columns else F.lit(None)
    return rows.select(*ORDER_COLUMNS, batch.cast("bigint").alias("batch_id"))


def _try_read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


@dataclass
class OrdersTable:
    """A stored orders table rooted at ``root``.

    One handle assumes it is the table's only writer: it remembers the
    current generation and its committed loads between calls instead of
    re-reading the markers, and refreshes them after each of its writes.
    """

    spark: SparkSession
    root: str
    _state: tuple | None = None
    _loads: list | None = None

    # ----------------------------------------------------------------- layout
    def _gen_dir(self, g: int) -> str:
        return f"{self.root}/_generations/gen={g}"

    def _data_dir(self, g: int, load: int | None = None) -> str:
        base = f"{self.root}/data/gen={g}"
        return base if load is None else f"{base}/load={load}"

    def _ledger_dir(self, g: int, load: int | None = None) -> str:
        base = f"{self.root}/_ledger/gen={g}"
        return base if load is None else f"{base}/load={load}"

    # ------------------------------------------------------------ generations
    @classmethod
    def create(
        cls, spark: SparkSession, root: str, base_path: str | None = None, base_max_order_id: int | None = None
    ) -> "OrdersTable":
        """Create the table, empty or adopting the Parquet table at ``base_path``.

        Adopting a table needs its largest order_id; pass ``base_max_order_id``
        when it is known, otherwise the order_id column is scanned once.
        """
        table = cls(spark, root.rstrip("/"))
        if table.generation() is not None:
            raise ValueError(f"an orders table already exists at {root}")
        table._commit_generation(0, base_path, base_max_order_id)
        table.refresh()
        return table

    def generation(self) -> int | None:
        """The current (largest complete) generation, or None if there is no table."""
        gens = _try_read(self.spark, f"{self.root}/_generations")
        if gens is None:
            return None
        row = gens.agg(F.max("gen").alias("g")).first()
        return None if row is None or row["g"] is None else int(row["g"])

    def _commit_generation(self, g: int, base_path: str | None, base_max: int | None = None) -> None:
        if base_path and base_max is None:
            base_max = self.spark.read.parquet(base_path).agg(F.max("order_id")).first()[0]
        marker = self.spark.createDataFrame([(base_path, base_max)], _GEN_SCHEMA)
        marker.coalesce(1).write.mode("overwrite").parquet(self._gen_dir(g))

    def _next_generation(self) -> int:
        """One past every generation that has markers, data or ledger entries.

        A replace that failed before its final marker may have left data of
        an uncommitted generation; a new generation never reuses its number.
        """
        top = -1
        for sub in ("_generations", "data", "_ledger"):
            found = _try_read(self.spark, f"{self.root}/{sub}")
            if found is not None and "gen" in found.columns:
                g = found.select(F.max("gen")).first()[0]
                top = max(top, -1 if g is None else int(g))
        return top + 1

    def _current(self) -> tuple[int, str | None, int | None]:
        if self._state is None:
            g = self.generation()
            if g is None:
                raise ValueError(f"no orders table at {self.root}")
            row = self.spark.read.parquet(self._gen_dir(g)).first()
            self._state = (g, row["base_path"], row["base_max_order_id"])
        return self._state

    def refresh(self) -> None:
        """Forget remembered markers (after another writer changed the table)."""
        self._state = None
        self._loads = None

    # ----------------------------------------------------------------- ledger
    def ledger(self) -> DataFrame:
        """Committed loads of the current generation: one row per loaded batch."""
        g, _, _ = self._current()
        led = _try_read(self.spark, self._ledger_dir(g))
        if led is None:
            return self.spark.createDataFrame([], LEDGER_SCHEMA).withColumn("load", F.lit(None).cast("int"))
        return led

    @staticmethod
    def _commit_ledger(ledger_rows: DataFrame, path: str) -> None:
        """Write a load's ledger as one file, which appears whole or not at all."""
        ledger_rows.select(*[f.name for f in LEDGER_SCHEMA.fields]).coalesce(1).write.mode("overwrite").parquet(path)

    def _last_load(self) -> int:
        """Number of the latest committed load of the current generation (0 if none)."""
        if self._loads is None:
            top = self.ledger().agg(F.max("load")).first()[0]
            self._loads = [0 if top is None else int(top)]
        return self._loads[0]

    def _committed_data(self, g: int) -> DataFrame | None:
        """Rows of the committed loads of generation ``g``.

        Data folders without a ledger entry (a load that stopped between its
        two writes) are left out by a semi-join on the ledger's load numbers;
        the join on the partition column lets Spark prune folders at run time.
        """
        if self._last_load() == 0:
            return None
        data = self.spark.read.schema(STORED_SCHEMA).parquet(self._data_dir(g))
        loads = self.ledger().select("load").distinct()
        return data.join(loads, "load", "left_semi").select(*STORED_SCHEMA.names)

    def loaded_batches(self) -> DataFrame:
        """batch_id of every feed batch already loaded into the current generation."""
        return self.ledger().select("batch_id").where(F.col("batch_id").isNotNull())

    def next_order_id(self) -> int:
        """The id the next loaded row receives (1 for an empty table)."""
        _, _, base_max = self._current()
        led_max = self.ledger().agg(F.max("last_order_id")).first()[0]
        top = max([v for v in (base_max, led_max) if v is not None], default=0)
        return int(top) + 1

    # ------------------------------------------------------------------ reads
    def scan(self) -> DataFrame:
        """Every stored row, seven columns in declared order."""
        g, base_path, _ = self._current()
        parts = []
        if base_path:
            parts.append(self.spark.read.parquet(base_path).select(*ORDER_COLUMNS))
        loaded = self._committed_data(g)
        if loaded is not None:
            parts.append(loaded.select(*ORDER_COLUMNS))
        if not parts:
            return self.spark.createDataFrame([], ORDERS_SCHEMA)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def appended_by_batch(self) -> DataFrame:
        """Rows added by committed loads of the current generation (no base rows), with their batch_id."""
        g, _, _ = self._current()
        loaded = self._committed_data(g)
        return self.spark.createDataFrame([], STORED_SCHEMA) if loaded is None else loaded

    def appended(self) -> DataFrame:
        """Rows added by committed loads of the current generation (no base rows)."""
        return self.appended_by_batch().select(*ORDER_COLUMNS)

    def register(self, name: str = "orders") -> DataFrame:
        """Expose the current contents to Spark SQL as a temporary view ``name``."""
        rows = self.scan()
        rows.createOrReplaceTempView(name)
        return rows

    def read_load(self, load: int) -> DataFrame:
        """Rows written by one committed load of the current generation."""
        g, _, _ = self._current()
        return self.spark.read.parquet(self._data_dir(g, load)).select(*ORDER_COLUMNS)

    # ----------------------------------------------------------------- writes
    def append(self, rows: DataFrame, ledger_rows: DataFrame) -> int:
        """Append ``rows`` (seven columns and, where known, batch_id) as one load; returns the load number.

        Data is committed first, then the ledger entry that makes it
        visible.
        """
        g, _, _ = self._current()
        load = self._last_load() + 1
        _stored(rows).write.mode("overwrite").parquet(self._data_dir(g, load))
        self._commit_ledger(ledger_rows, self._ledger_dir(g, load))
        self._loads = None
        return load

    def truncate(self) -> None:
        """Empty the table, keeping its schema; ids restart at 1."""
        self._current()
        self._commit_generation(self._next_generation(), None)
        self.refresh()

    def replace(self, rows: DataFrame, ledger_rows: DataFrame, validate=None, keep_base: bool = False) -> None:
        """Replace all contents with ``rows``, only after they pass ``validate``.

        With ``keep_base`` an adopted table stays part of the contents, read
        in place as before, and ``rows`` replace only what loads have added.

        The new generation is staged next to the current one; ``validate``
        receives the staged rows and raises to abort. The switch is the
        final, single marker write.
        """
        _, base_path, base_max = self._current()
        ng = self._next_generation()
        _stored(rows).write.mode("overwrite").parquet(self._data_dir(ng, 1))
        staged = self.spark.read.parquet(self._data_dir(ng, 1)).select(*ORDER_COLUMNS)
        if validate is not None:
            validate(staged)
        self._commit_ledger(ledger_rows, self._ledger_dir(ng, 1))
        self._commit_generation(ng, *((base_path, base_max) if keep_base else (None, None)))
        self.refresh()

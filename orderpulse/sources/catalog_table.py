"""The orders table in Spark's catalog, with its rules in its own definition.

Parquet tables neither refuse NULLs nor keep CHECK clauses or keys. The rules are
therefore stored as properties of the table, as SQL conditions that any reader can
look up (``SHOW TBLPROPERTIES``), and every write through this module obeys them.

New contents are written to a folder of their own and checked there. The table then
turns to that folder in one step, so readers see the old rows or the new ones, and a
failed write leaves the table as it was. Replaced folders stay for readers that still
use them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.schema import COURIER_MAX_CHARS, LOCATION_MAX_CHARS, ORDER_COLUMNS, ORDERS_SCHEMA, REQUIRED_ORDER_COLUMNS, STATUSES

#: Conditions that every row keeps, by rule, in the order in which breaches are named. NULL counts as kept.
ORDER_RULES = {
    "not_null": " AND ".join(f"{c} IS NOT NULL" for c in REQUIRED_ORDER_COLUMNS),
    "primary_key": "order_id",  # no value twice
    "status_domain": f"order_status IN ({', '.join(repr(s) for s in STATUSES)})",
    "text_length": f"char_length(location) <= {LOCATION_MAX_CHARS} AND char_length(courier_id) <= {COURIER_MAX_CHARS}",
    "delivery_after_order": "delivery_time > order_time",
    "positive_value": "order_value > 0",
}
RULE_PREFIX = "rule."


class RuleBroken(ValueError):
    """A write held rows that break the table's rules; none of it was stored."""


def _properties(values: dict[str, str]) -> str:
    quoted = {k: v.replace("\\", "\\\\").replace("'", "\\'") for k, v in values.items()}
    return ", ".join(f"'{k}' = '{v}'" for k, v in quoted.items())


def read_property(spark: SparkSession, table: str, key: str) -> str | None:
    """One property of the table's definition."""
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}.get(key)


def set_properties(spark: SparkSession, table: str, values: dict[str, str]) -> None:
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ({_properties(values)})")


def declared_rules(spark: SparkSession, table: str) -> dict[str, str]:
    """The rules that the table's definition holds."""
    stored = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    return {rule: stored[RULE_PREFIX + rule] for rule in ORDER_RULES if RULE_PREFIX + rule in stored}


def declare_rules(spark: SparkSession, table: str) -> None:
    """Put the order rules into the definition of an existing table."""
    set_properties(spark, table, {RULE_PREFIX + rule: condition for rule, condition in ORDER_RULES.items()})


def create_table(spark: SparkSession, database: str, folder: str) -> str:
    """Create the database if it is missing and an empty, typed ``orders`` table in it; returns the table's name.

    An older table of that name is replaced. ``folder`` holds the data of a new
    database and of the table.
    """
    table, folder = f"{database}.orders", folder.rstrip("/")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{folder}'")
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}{'' if f.nullable else ' NOT NULL'}" for f in ORDERS_SCHEMA.fields)
    rules = _properties({RULE_PREFIX + rule: condition for rule, condition in ORDER_RULES.items()})
    location = f"{folder}/orders-{uuid.uuid4().hex[:12]}"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet LOCATION '{location}' TBLPROPERTIES ({rules})")
    return table


def describe_table(spark: SparkSession, table: str) -> DataFrame:
    """One row per column, read from the table's definition, and the table's row count."""
    required = (declared_rules(spark, table).get("not_null") or "").split(" AND ")
    rows = spark.table(table).count()
    columns = [
        (i, c.name, c.dataType, f"{c.name} IS NOT NULL" in required, rows) for i, c in enumerate(spark.catalog.listColumns(table), 1)
    ]
    return spark.createDataFrame(
        columns, "position int, column_name string, data_type string, required boolean, table_rows bigint"
    )


def with_broken_rules(rows: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``rows`` plus broken_rules, the names of the rules that each breaks, in the order of the rules."""
    found: list[Column] = []
    for rule, condition in rules.items():
        broken = F.col("_again") if rule == "primary_key" else ~F.coalesce(F.expr(condition), F.lit(True))
        found.append(F.when(broken, F.lit(rule)))
    if "primary_key" in rules:
        key = rules["primary_key"]
        again = rows.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1").select(key, F.lit(True).alias("_again"))
        rows = rows.join(again, key, "left")
    named = F.array_compact(F.array(*found)) if found else F.array().cast("array<string>")
    return rows.select(*ORDER_COLUMNS, named.alias("broken_rules"))


def replace_contents(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Make ``rows`` the table's whole contents, or raise ``RuleBroken`` and leave it as it was."""
    folder = spark.sql(f"DESCRIBE DATABASE {table.split('.')[0]}").where("info_name = 'Location'").first()["info_value"]
    location = f"{folder.rstrip('/')}/orders-{uuid.uuid4().hex[:12]}"
    rows.select(*ORDER_COLUMNS).write.parquet(location)
    breach = with_broken_rules(spark.read.schema(ORDERS_SCHEMA).parquet(location), declared_rules(spark, table))
    breach = breach.where(F.size("broken_rules") > 0).first()
    if breach:
        raise RuleBroken(f"order {breach.order_id} breaks {', '.join(breach.broken_rules)}; {table} is unchanged")
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
    spark.catalog.refreshTable(table)


def append_rows(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Add ``rows`` to the table, or raise ``RuleBroken`` and leave it as it was."""
    rules, rows = declared_rules(spark, table), rows.select(*ORDER_COLUMNS).persist()
    try:
        breaches = with_broken_rules(rows, rules).where(F.size("broken_rules") > 0).select("order_id", "broken_rules")
        if "primary_key" in rules:
            held = rows.join(spark.table(table), rules["primary_key"], "left_semi")
            breaches = breaches.union(held.select("order_id", F.array(F.lit("primary_key"))))
        breach = breaches.first()
        if breach:
            raise RuleBroken(f"order {breach.order_id} breaks {', '.join(breach.broken_rules)}; {table} is unchanged")
        rows.write.insertInto(table)
    finally:
        rows.unpersist()

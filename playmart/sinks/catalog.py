"""Named, typed Parquet tables in Spark's catalog, so that SQL finds them by name."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _ident(*names: str) -> str:
    return ".".join("`" + name.replace("`", "``") + "`" for name in names)


def reset_tables(spark: SparkSession, database: str, specs: Mapping[str, StructType], location: str) -> list[str]:
    """Drop ``database`` with its tables if it exists, create it again with empty tables; returns their names.

    Tables are external: each gets a folder of its own under ``location``, new
    for every reset, and dropping one frees its name but deletes no rows that a
    running query may still read.  A database that holds tables whose files
    Spark would delete with them was not made here and is refused.
    """
    if spark.catalog.databaseExists(database):
        tables = [t for t in spark.catalog.listTables(database) if not t.isTemporary]
        managed = [t.name for t in tables if t.tableType == "MANAGED"]
        if managed:
            raise ValueError(f"database {database} holds tables that a reset would delete for good: {managed}")
        for t in tables:
            spark.sql(f"DROP {'VIEW' if t.tableType == 'VIEW' else 'TABLE'} {_ident(database, t.name)}")
        spark.sql(f"DROP DATABASE {_ident(database)}")
    spark.sql(f"CREATE DATABASE {_ident(database)}")
    run = uuid.uuid4().hex[:12]
    created = []
    for table, schema in specs.items():
        name = _ident(database, table)
        columns = ", ".join(f"{_ident(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet LOCATION '{location.rstrip('/')}/{table}-{run}'")
        created.append(name)
    return created


def publish(spark: SparkSession, database: str, frames: Mapping[str, DataFrame], location: str) -> None:
    """Reset ``database`` to one table per frame and fill each once."""
    names = reset_tables(spark, database, {table: df.schema for table, df in frames.items()}, location)
    for name, df in zip(names, frames.values()):
        df.write.insertInto(name)


def describe_tables(spark: SparkSession, database: str, tables: list[str]) -> DataFrame:
    """One row per table and column as the catalog describes them, with the table's row count."""
    described = None
    for table in tables:
        columns = spark.catalog.listColumns(_ident(database, table))
        rows = F.array(
            *[
                F.struct(
                    F.lit(c.name.lower()).alias("column_name"),
                    F.lit(position).alias("position"),
                    F.lit(c.dataType.lower()).alias("data_type"),
                )
                for position, c in enumerate(columns, start=1)
            ]
        )
        counted = spark.table(_ident(database, table)).agg(F.count(F.lit(1)).alias("row_count"))
        part = counted.select(F.lit(table).alias("table_name"), F.inline(rows), "row_count")
        described = part if described is None else described.unionByName(part)
    return described

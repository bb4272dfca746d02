"""Delivery of a table to a relational database over JDBC, insert-if-absent.

Rows whose key the database table already holds are left out, so delivering
twice, or after a partial delivery, leaves one row per key and the stored rows
win.  Only the key columns of the database table are read back, and Spark
writes the new rows in parallel batches (one connection per task).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame


def _quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def stored_keys(df: DataFrame, url: str, table: str, keys: Sequence[str], properties: Mapping[str, str]) -> DataFrame:
    """The key columns of the database table (read in parallel by the JDBC source)."""
    query = f"(SELECT {', '.join(_quote(k) for k in keys)} FROM {table}) stored_keys"
    return df.sparkSession.read.jdbc(url, query, properties=dict(properties))


def sink_jdbc_insert_ignore(
    df: DataFrame,
    url: str,
    table: str,
    keys: Sequence[str],
    properties: Mapping[str, str] | None = None,
    batch_size: int = 10_000,
) -> int:
    """Append the rows of ``df`` whose key is not yet in ``table``; return how many were sent.

    ``table`` must exist (create it with the database's DDL, with the key as
    its primary key, so the database itself also refuses duplicates).
    ``df`` should hold one row per key.  The new rows are checkpointed first,
    so the rows sent are exactly the ones counted even if a task is retried.
    """
    props = dict(properties or {})
    new = df.join(stored_keys(df, url, table, keys, props), list(keys), "left_anti").checkpoint(eager=True)
    count = new.count()
    new.write.option("batchsize", batch_size).jdbc(url, table, mode="append", properties=props)
    return count

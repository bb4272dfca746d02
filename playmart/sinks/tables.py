"""Tables that loads keep current: append, replace, insert-if-absent and upsert.

Every table is a Parquet table of Spark's catalog, with its files under a folder of the caller's
choice.  A plan must never overwrite what it reads, so a load that replaces rows writes a new
table, and a view, the name that readers use, is then pointed at it.  Appends go into the table
that the view shows.  A load that fails leaves the view as it was.

Tables loaded by key are stored in buckets of that key.  The next load brings its own rows to the
buckets, and the stored rows, which may be many times more, are not shuffled.

A catalog without a metastore forgets its tables when Spark stops: sessions that go on with tables
of earlier ones need a metastore.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.events import first_per_key, last_per_key
from playmart.workspace import ensure_checkpoint_dir


class CatalogTable:
    """The table with its files under ``root``, optionally partitioned by ``partition_cols``.

    ``buckets`` is the number of buckets of a table loaded by key, by default one per core of the cluster.
    """

    def __init__(self, spark: SparkSession, root: str, partition_cols: Sequence[str] = (), buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.partition_cols = list(partition_cols)
        self.buckets = buckets or spark.sparkContext.defaultParallelism
        label = re.sub(r"\W", "_", self.root.rpartition("/")[2])
        self.name = f"default.{label}_{hashlib.md5(self.root.encode()).hexdigest()[:16]}"

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        """The table's rows as of now, those that other sessions have added included."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def _described(self, name: str) -> dict[str, str]:
        return {r.col_name: r.data_type for r in self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}

    def _shown(self) -> str:
        """The table that the view shows."""
        return self._described(self.name)["View Text"].rpartition(" ")[2]

    def _bucket_count(self) -> int:
        """Of the stored table, whose cluster may have had another size, else of a new one."""
        stored = self._described(self._shown()).get("Num Buckets") if self.exists() else None
        return int(stored or self.buckets)

    def _to_buckets(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        return rows.repartition(self._bucket_count(), *keys)

    def _replace(self, rows: DataFrame, keys: Sequence[str] = ()) -> None:
        """Write ``rows`` as a new table, in buckets of ``keys`` if given, and show it from then on."""
        run = uuid.uuid4().hex[:12]
        new = f"{self.name}_{run}"
        writer = rows.write.format("parquet").option("path", f"{self.root}/{run}")
        if self.partition_cols:
            writer = writer.partitionBy(*self.partition_cols)
        if keys:
            writer = writer.bucketBy(self._bucket_count(), *keys).sortBy(*keys)
        writer.saveAsTable(new)
        # Tables have their partition columns last; the view has the order of the rows.
        columns = ", ".join("`" + c.replace("`", "``") + "`" for c in rows.columns)
        self.spark.sql(f"{'ALTER' if self.exists() else 'CREATE'} VIEW {self.name} AS SELECT {columns} FROM {new}")

    # -- load modes -----------------------------------------------------------

    def overwrite(self, df: DataFrame) -> None:
        """Truncate and insert: the table becomes exactly ``df``."""
        self._replace(df)

    def append(self, df: DataFrame, keys: Sequence[str] = ()) -> None:
        """Append rows by column position, keeping duplicates; a rerun appends them again.

        With ``keys`` the rows are stored in buckets of them, for later loads by key.
        """
        if keys:
            df = self._to_buckets(df, keys)
        if not self.exists():
            self._replace(df, keys)
            return
        names = self.read().columns
        if len(names) != len(df.columns):
            raise ValueError(f"append of {len(df.columns)} columns into {len(names)}")
        shown = self._shown()
        df.toDF(*names).select(*self.spark.table(shown).columns).write.insertInto(shown)

    def insert_ignore(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence,
        target_filter: Column | None = None,
        unique: bool = False,
    ) -> DataFrame:
        """Insert rows whose key is not stored yet; stored rows win, then the first incoming row by ``order``.

        Returns the inserted rows.  Rows with a null in their key are left out.  ``target_filter``
        may restrict the stored rows compared against (for example to the partitions the batch
        touches), which Spark turns into partition pruning.  ``unique`` states that ``df`` already
        holds one row per key, which saves a shuffle.  Rerunning the same rows inserts nothing.
        """
        df = df.dropna(subset=list(keys))
        cols = [c for c in df.columns if c not in keys]
        incoming = df if unique else first_per_key(df, keys, order, cols).select(*df.columns)
        incoming = self._to_buckets(incoming, keys)
        if not self.exists():
            self._replace(incoming, keys)
            return self.read()
        new = self._unknown(incoming, keys, target_filter)
        # Pin the inserted rows before the append: re-reading them afterwards
        # would compare them with the table that now holds them.
        ensure_checkpoint_dir(self.spark)
        new = new.checkpoint(eager=True)
        self.append(new)
        return new

    def _unknown(self, incoming: DataFrame, keys: Sequence[str], target_filter: Column | None = None) -> DataFrame:
        """Incoming rows, brought to the buckets of ``keys``, whose key is not stored.

        Spark would move an anti join below the buckets and so shuffle the stored keys, and a
        broadcast would bring them to the driver for every batch.
        """
        stored = self.read() if target_filter is None else self.read().where(target_filter)
        known = stored.select(*keys, F.lit(True).alias("_known")).hint("merge")
        return incoming.join(known, list(keys), "left").where("_known IS NULL").select(*incoming.columns)

    def upsert(self, df: DataFrame, keys: Sequence[str], order: Sequence[str], keep: str = "incoming") -> None:
        """Replace stored rows by incoming rows with the same key (the last incoming row by ``order``).

        With ``keep='latest'`` the stored and incoming rows compete on ``order`` and the later one
        stays, so the result does not depend on the order in which batches are loaded.  Rows with a
        null in their key are left out.
        """
        if keep not in ("incoming", "latest"):
            raise ValueError(f"keep must be 'incoming' or 'latest', not {keep!r}")
        df = df.dropna(subset=list(keys))
        cols = [c for c in df.columns if c not in keys]
        incoming = self._to_buckets(last_per_key(df, keys, order, cols).select(*df.columns), keys)
        if not self.exists():
            self._replace(incoming, keys)
            return
        self._replace(self._merged(incoming, keys, order, keep), keys)

    def _merged(self, incoming: DataFrame, keys: Sequence[str], order: Sequence[str], keep: str) -> DataFrame:
        """Stored and incoming rows with one row per key."""
        ranked = [c for c in dict.fromkeys([*order, *incoming.columns]) if c not in keys]
        stored = self.read().select(*keys, F.struct(*ranked).alias("_stored"))
        both = stored.join(incoming.select(*keys, F.struct(*ranked).alias("_incoming")), list(keys), "full")
        # Rows compare by their columns in turn, nulls being smallest.
        row = F.greatest("_stored", "_incoming") if keep == "latest" else F.coalesce("_incoming", "_stored")
        return both.select(*keys, row.alias("_row")).select(*keys, "_row.*").select(*incoming.columns)

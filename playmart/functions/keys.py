"""Surrogate keys for fact rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.util import as_col
from playmart.workspace import new_run_dir

_FORMATS = {"s": "yyyy-MM-dd HH:mm:ss", "ms": "yyyy-MM-dd HH:mm:ss.SSS"}


def key_md5(session_id, start_time, precision: str = "ms") -> Column:
    """Lower-case hex MD5 of the session id followed directly by the formatted time.

    A null input gives a null key.  At whole-second precision two plays of one
    session in the same second share a key, so such a key is not unique.
    """
    text = F.concat(as_col(session_id).cast("string"), F.date_format(as_col(start_time), _FORMATS[precision]))
    return F.md5(text)


def key_monotonic(df: DataFrame, name: str = "songplay_id") -> DataFrame:
    """A unique bigint per row without a sort; values have gaps and depend on partitioning."""
    return df.withColumn(name, F.monotonically_increasing_id())


def key_sequence(df: DataFrame, order: list[Column], bucket: Column, name: str = "songplay_id") -> DataFrame:
    """Number rows 1, 2, 3, ... in ``order`` without a global single-partition window.

    ``bucket`` must be monotone in the leading sort column (for example the
    minute of the start time).  Rows are numbered inside each bucket, in
    parallel across buckets, and each bucket adds the number of rows of all
    earlier buckets.  The per-bucket counts form a small table (one row per
    bucket), so only that table is ordered as a whole.  The rows are stored
    first, as they are read twice: to count them and to number them.
    """
    path = new_run_dir(df.sparkSession, "sequence")
    df.withColumn("_bucket", bucket).write.parquet(path)
    keyed = df.sparkSession.read.parquet(path)
    counts = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_bucket",
        (F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).select("_bucket", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy(*order)
    numbered = keyed.withColumn("_rn", F.row_number().over(within))
    return (
        numbered.join(offsets.withColumnRenamed("_bucket", "_of"), F.col("_bucket").eqNullSafe(F.col("_of")))
        .withColumn(name, (F.col("_offset") + F.col("_rn")).cast("long"))
        .drop("_bucket", "_of", "_offset", "_rn")
    )

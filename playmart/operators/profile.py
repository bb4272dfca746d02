"""Column profiles of a table: rows, non-null values and distinct values per column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_counts(df: DataFrame, table: str) -> DataFrame:
    """One row per column with the table's row count and the column's non-null and distinct counts.

    Values are compared exactly ('' is a value; doubles by value).  The
    counts come from one aggregate over the table; Spark plans the several
    distinct counts together (one expansion of the rows, one shuffle) rather
    than one pass per column.
    """
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count(F.col(c)).alias(f"_nn{i}"))
        aggs.append(F.count_distinct(F.col(c)).alias(f"_d{i}"))
    stats = df.agg(*aggs)
    per_column = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"_nn{i}").alias("non_null"),
                F.col(f"_d{i}").alias("distinct_values"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return stats.select(F.lit(table).alias("table_name"), F.col("_rows").alias("rows"), F.explode(per_column).alias("c")).select(
        "table_name", "c.column_name", "rows", "c.non_null", "c.distinct_values"
    )

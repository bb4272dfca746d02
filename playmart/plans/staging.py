"""Staging: typed, keyless copies of the raw inputs, reloaded per run.

A staging load clears the staging table and fills it with one run's input.
Text columns are cut to the warehouse width (256 bytes of valid UTF-8) as a
bulk copy into fixed-width columns does.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from playmart.functions.casts import truncate_to_width
from playmart.schemas import TEXT_WIDTH
from playmart.sinks.tables import CatalogTable

# Where one day's activity-log files sit, relative to the log root.
RUN_DAY_TEMPLATE = "log_data/{YYYY}/{MM}/{YYYY-MM-DD}-events-*.json"


def render_template(template: str, run_date: dt.date) -> str:
    """Fill a run date into a path template with {YYYY}, {MM}, {DD} and {YYYY-MM-DD}."""
    return (
        template.replace("{YYYY-MM-DD}", run_date.isoformat())
        .replace("{YYYY}", f"{run_date.year:04d}")
        .replace("{MM}", f"{run_date.month:02d}")
        .replace("{DD}", f"{run_date.day:02d}")
    )


def glob_to_regex(glob: str) -> str:
    """An anchored regular expression for a path glob with ``*`` (no '/') and ``?``."""
    out = []
    for ch in glob:
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        else:
            out.append(re.escape(ch))
    return "^" + "".join(out) + "$"


def rows_of_run_day(events: DataFrame, run_date: dt.date, template: str = RUN_DAY_TEMPLATE) -> DataFrame:
    """Landed log rows whose file matches the run day's path: chosen by file, not by ts.

    The fixed start of the path is a filter of its own, which the scan can use.
    """
    glob = render_template(template, run_date)
    name = F.col("file_name")
    return events.where(name.startswith(re.split(r"[*?]", glob)[0]) & name.rlike(glob_to_regex(glob)))


def read_run_day(spark: SparkSession, log_root: str, run_date: dt.date, schema, template: str = RUN_DAY_TEMPLATE):
    """Read the run day's JSON log files straight from storage by the rendered path glob."""
    path = f"{log_root.rstrip('/')}/{render_template(template, run_date)}"
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def truncate_text(df: DataFrame, width: int = TEXT_WIDTH) -> DataFrame:
    """Cut every text column to ``width`` bytes of valid UTF-8."""
    return df.select(
        *[
            truncate_to_width(F.col(f.name), width).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def stage(spark: SparkSession, df: DataFrame, path: str, width: int | None = None) -> DataFrame:
    """Clear the staging table at ``path``, load ``df`` (optionally cut to ``width``) and return it."""
    table = CatalogTable(spark, path)
    table.overwrite(truncate_text(df, width) if width else df)
    return table.read()


# Expected-result SQL (DuckDB): log rows staged for the default run day, chosen by file name.
RUN_DAY_STAGE_SQL = r"""
SELECT * FROM log_events
WHERE regexp_matches(file_name, '^log_data/2025/12/2025-12-31-events-[^/]*\.json$')
"""

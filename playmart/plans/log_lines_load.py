"""Loading raw JSON log lines: typed events plus a quarantine of the lines that cannot be loaded.

Each line is classified once and written once, into one table partitioned by
outcome ('loaded' or 'quarantined'); the events and the quarantine are the two
partitions, so bad input is kept next to the loaded events and reported
rather than silently dropped.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.schemas import EVENT_FIELDS
from playmart.sinks.tables import CatalogTable
from playmart.sources.log_lines import classified_rows

log = logging.getLogger(__name__)


@dataclass
class LoadedLines:
    table: CatalogTable

    def events(self) -> DataFrame:
        """Typed event rows of the loadable lines, with file name and line number."""
        return self.table.read().where(F.col("outcome") == "loaded").select("file_name", "line_no", *EVENT_FIELDS)

    def quarantine(self) -> DataFrame:
        """Lines that could not be loaded, with the reason and the line unchanged."""
        return self.table.read().where(F.col("outcome") == "quarantined").select("file_name", "line_no", "reason", "line")


def load_log_lines(spark: SparkSession, lines: DataFrame, root: str) -> LoadedLines:
    """Classify and type every line in one pass; write events and quarantine side by side."""
    rows = classified_rows(lines).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("loaded")).otherwise(F.lit("quarantined"))
    )
    rows = rows.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
    table = CatalogTable(spark, f"{root.rstrip('/')}/log_lines_loaded", ["outcome"])
    table.overwrite(rows)
    loaded = LoadedLines(table)
    counts = {r.outcome: r["count"] for r in table.read().groupBy("outcome").count().collect()}
    log.info("log lines loaded: %s", counts)
    return loaded

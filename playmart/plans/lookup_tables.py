"""CSV consolidation and the three query-shaped lookup tables, loaded last-write-wins."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from playmart.operators import lookups
from playmart.schemas import EXTRACT_FIELDS
from playmart.sinks.files import read_csv_quoted, sink_csv_quoted
from playmart.sinks.tables import CatalogTable
from playmart.sources.files import read_event_csv

log = logging.getLogger(__name__)


@dataclass
class Consolidation:
    extract_path: str
    rows_before: int
    rows_after: int
    files: int


def consolidate_event_csv(event_csv_rows: DataFrame, extract_path: str) -> Consolidation:
    """Write the 11-column play extract as quoted CSV (replacing an earlier extract), counting records in and out.

    The counts come from one aggregate that reads only the file name and
    artist columns of the export.
    """
    stats = lookups.consolidation_counts(event_csv_rows).first()
    sink_csv_quoted(lookups.play_extract(event_csv_rows, lineage=False), extract_path, mode="overwrite")
    done = Consolidation(extract_path, int(stats["rows_before"]), int(stats["rows_after"]), int(stats["files"]))
    log.info("consolidated %d records from %d files into %d play rows", done.rows_before, done.files, done.rows_after)
    return done


def read_extract(spark: SparkSession, extract_path: str) -> DataFrame:
    """The written extract, read back as text with the header skipped."""
    return read_csv_quoted(spark, extract_path, EXTRACT_FIELDS)


@dataclass
class LookupTables:
    spark: SparkSession
    root: str

    def table(self, name: str) -> CatalogTable:
        return CatalogTable(self.spark, f"{self.root}/{name}")


_BUILDERS = {
    "plays_by_session": (lookups.plays_by_session, ["session_id", "item_in_session"]),
    "plays_by_user_session": (lookups.plays_by_user_session, ["user_id", "session_id", "item_in_session"]),
    "listeners_by_song": (lookups.listeners_by_song, ["song_title", "user_id"]),
}


def load_lookup_tables(spark: SparkSession, event_csv_rows: DataFrame, root: str) -> tuple[LookupTables, Consolidation]:
    """Consolidate the CSV export, then upsert the three lookup tables from the extract.

    Within a load the last row by (file name, record number) wins per key; an
    incoming row replaces a stored one.  Each table is stored clustered by its
    partition key and sorted by its clustering key.  Loading the same files
    again leaves every table unchanged.
    """
    counts = consolidate_event_csv(event_csv_rows, f"{root}/extract_csv")
    extract = lookups.play_extract(event_csv_rows)
    tables = LookupTables(spark, root)
    for name in _BUILDERS:
        load_lookup_table(tables, name, extract)
    return tables, counts


def load_lookup_table(tables: LookupTables, name: str, extract: DataFrame) -> DataFrame:
    """Upsert one lookup table from the play extract and return it as stored."""
    build, keys = _BUILDERS[name]
    rows = build(extract)
    table = tables.table(name)
    if table.exists():
        rows = rows.unionByName(table.read().join(rows.select(*keys), keys, "left_anti"))
    table.overwrite(lookups.clustered(rows, name))
    return table.read()


def csv_lookup_answers(spark: SparkSession, csv_root: str, root: str) -> DataFrame:
    """From a folder of raw CSV event files to the answers of the three key lookups.

    The files are loaded into the lookup tables under ``root``; the answers
    are then read from the stored tables by key.
    """
    tables, _ = load_lookup_tables(spark, read_event_csv(spark, csv_root), root)
    return lookups.key_lookup_answers(*[tables.table(name).read() for name in _BUILDERS])


# Expected-result SQL (DuckDB): the plays_by_user_session table a lookup-tables load writes.
LOOKUP_TABLES_LOAD_SQL = lookups.PLAYS_BY_USER_SESSION_SQL

"""playmart: a Spark-native analytics engine for music-streaming activity.

It reads a song catalogue and activity logs (JSON files, JSON lines, CSV
exports), models them as a star schema and as query-shaped lookup tables on
Parquet, loads them in batch or incrementally, checks their quality and answers
questions about users, sessions, artists and songs.  Every job is expressed with
the DataFrame, Spark SQL and Structured Streaming APIs so that Catalyst plans it
and the cluster runs it.
"""

__version__ = "0.1.0"

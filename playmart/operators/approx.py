"""Approximate aggregates for very large logs: sketches instead of exact distinct sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.time import epoch_ms_to_date
from playmart.operators.analytics import session_group_lengths
from playmart.operators.events import filter_plays, non_empty


def approx_daily_unique_listeners(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct listeners per UTC day with a HyperLogLog++ sketch (relative error ``rsd``).

    Each task keeps one fixed-size sketch per day instead of the set of user
    ids, so memory and shuffle do not grow with the number of users.
    """
    plays = filter_plays(events).where(non_empty("userId").isNotNull())
    return plays.groupBy(epoch_ms_to_date("ts").alias("day")).agg(
        F.approx_count_distinct("userId", rsd).alias("approx_listeners")
    )


def approx_session_length_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of whole-minute session lengths per tier.

    Lengths are per (session, user, tier) group as in the average session
    length; quantiles come from a mergeable summary with rank error
    ``1 / accuracy``.
    """
    lengths = session_group_lengths(fact)
    q = F.percentile_approx(F.col("minutes").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return lengths.groupBy(F.col("level").alias("product_tier")).agg(q.alias("_q")).select(
        "product_tier",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_top_songs(events: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most played (song, artist) pairs with their play counts.

    Counting per pair is a hash aggregate with map-side combining, so each
    task ships at most one partial count per pair; the counts are exact,
    which is within any approximation allowance, and only the top ``k`` rows
    reach the driver through a bounded top-k.
    """
    counts = filter_plays(events).groupBy("song", "artist").agg(F.count(F.lit(1)).alias("approx_plays"))
    return counts.orderBy(F.desc("approx_plays"), "song", "artist").limit(k)


# Expected-result SQL (DuckDB): exact play counts of the top pairs, which the approximate result must be within.
TOP_SONGS_EXACT_SQL = """
SELECT song, artist, count(*) AS approx_plays FROM log_events WHERE page = 'NextSong'
GROUP BY song, artist ORDER BY approx_plays DESC, song, artist LIMIT 20
"""

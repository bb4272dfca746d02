"""Listeners and session lengths of weeks and months, estimated from one small summary per day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.time import epoch_ms_to_date
from playmart.operators.events import filter_plays, non_empty

#: Sizes of the sketches: listeners are off by about 0.8 %, the rank of a session length by about 0.4 %.
LISTENER_BITS, LENGTH_ITEMS = 14, 800


def daily_summaries(events: DataFrame) -> DataFrame:
    """One row per UTC day with a play: day and sketches of its listeners and of the minutes of its sessions.

    A session lasts from its first to its last play and belongs to the day of the first.  Summaries
    have a fixed size, whatever the number of plays, and repeated rows do not change them.
    """
    plays = filter_plays(events).where("ts IS NOT NULL")
    listeners = plays.groupBy(epoch_ms_to_date("ts").alias("day")).agg(F.hll_sketch_agg(non_empty("userId"), LISTENER_BITS).alias("listeners"))
    sessions = plays.where("sessionId IS NOT NULL").groupBy("sessionId").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    minutes = ((F.col("last") - F.col("first")) / 60000).cast("double")
    lengths = sessions.groupBy(epoch_ms_to_date("first").alias("day")).agg(F.kll_sketch_agg_double(minutes, LENGTH_ITEMS).alias("minutes"))
    return listeners.join(lengths, "day", "left")


def period_estimates(summaries: DataFrame) -> DataFrame:
    """Estimates for every week (from Monday) and calendar month with a summary, from the summaries alone.

    Returns period ('week' or 'month'), period_start, approx_listeners, p50_minutes and p90_minutes;
    the minutes are null in a period in which no session began.
    """
    periods = F.array(*[F.struct(F.lit(p).alias("period"), F.to_date(F.date_trunc(p, "day")).alias("period_start")) for p in ("week", "month")])
    merged = summaries.select(F.inline(periods), "listeners", "minutes").groupBy("period", "period_start").agg(
        F.hll_sketch_estimate(F.hll_union_agg("listeners")).alias("approx_listeners"),
        F.when(F.count("minutes") > 0, F.kll_merge_agg_double("minutes", LENGTH_ITEMS)).alias("minutes"),
    )
    quantiles = [F.kll_sketch_get_quantile_double("minutes", F.lit(q)).alias(name) for name, q in (("p50_minutes", 0.5), ("p90_minutes", 0.9))]
    return merged.select("period", "period_start", "approx_listeners", *quantiles)

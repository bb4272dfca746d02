"""Subscription income: how it can be split over artists, and how long accounts last."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.time import epoch_ms_to_date
from playmart.operators.events import filter_plays, with_short_texts, with_user_id

DAY_MS = 24 * 60 * 60 * 1000


def artist_revenue_shares(events: DataFrame) -> DataFrame:
    """Per calendar month (UTC) and artist two shares of the income from paid plays; each sums to 1 in a month.

    ``pooled_share`` is the artist's part of all listening time.  For ``listener_share`` every
    listener has an equal part of the income, which goes to artists by that listener's own time.
    Plays need a user, an artist and a length above 0; a row delivered twice counts once.
    """
    plays = with_user_id(filter_plays(events)).where("level = 'paid' AND artist IS NOT NULL AND user_id IS NOT NULL AND length > 0 AND NOT isnan(length)")
    month = F.to_date(F.date_trunc("month", epoch_ms_to_date("ts"))).alias("month")
    heard = with_short_texts(plays, ["artist"]).distinct().groupBy(month, "user_id", "artist").agg(F.sum("length").alias("time"))
    # Totals of listeners are small beside the log, and joining them spares a window over all artists of a month.
    listeners = heard.groupBy("month", "user_id").agg(F.sum("time").alias("listener_time"))
    months = listeners.groupBy("month").agg(F.sum("listener_time").alias("month_time"), F.count("*").alias("listeners"))
    artists = heard.join(listeners, ["month", "user_id"]).groupBy("month", "artist").agg(F.sum("time").alias("time"), F.sum(F.col("time") / F.col("listener_time")).alias("parts"))
    shares = artists.join(months, "month")
    return shares.select("month", "artist", (F.col("time") / F.col("month_time")).alias("pooled_share"), (F.col("parts") / F.col("listeners")).alias("listener_share"))


def account_survival(editions: Mapping[str, DataFrame]) -> DataFrame:
    """For each edition's log, the share of accounts that outlast every age at which one cancels (Kaplan-Meier).

    An account is watched from its age at its first event to its age when it first confirms a
    cancellation, else at the newest event of the log.  Ages are whole days since registration.
    Returns edition, age_days, at_risk (accounts watched at that age), cancelled and survival.
    Events without a user, and users without a registration, do not count.
    """
    return reduce(DataFrame.unionByName, [_survival(events).select(F.lit(name).alias("edition"), "*") for name, events in editions.items()])


def _survival(events: DataFrame) -> DataFrame:
    cancelled = F.min(F.when(F.col("page") == "Cancellation Confirmation", F.col("ts"))).alias("cancelled_at")
    accounts = with_user_id(events).where("user_id IS NOT NULL").groupBy("user_id").agg(F.min("registration").alias("registration"), F.min("ts").alias("first"), cancelled)
    accounts = accounts.where("registration IS NOT NULL").crossJoin(F.broadcast(events.agg(F.max("ts").alias("newest"))))  # one row

    def age(ts):
        return F.floor((ts - F.col("registration")) / DAY_MS).cast("int")

    watched = accounts.select(age(F.col("first")).alias("from"), age(F.coalesce("cancelled_at", "newest")).alias("to"), F.col("cancelled_at").isNotNull().cast("long").alias("cancelled"))
    # An account comes in at its first age and is gone the day after its last: one row per age, however many accounts.
    changes = F.array(
        F.struct(F.col("from").alias("age_days"), F.lit(1).alias("change"), F.lit(0).cast("long").alias("cancelled")),
        F.struct((F.col("to") + 1).alias("age_days"), F.lit(-1).alias("change"), F.lit(0).cast("long").alias("cancelled")),
        F.struct(F.col("to").alias("age_days"), F.lit(0).alias("change"), F.col("cancelled")),
    )
    ages = watched.select(F.inline(changes)).groupBy("age_days").agg(F.sum("change").alias("change"), F.sum("cancelled").alias("cancelled"))
    so_far = Window.orderBy("age_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = ages.withColumn("at_risk", F.sum("change").over(so_far)).where("cancelled > 0")
    stays = 1 - F.col("cancelled") / F.col("at_risk")
    survival = F.when(F.min(stays).over(so_far) > 0, F.exp(F.sum(F.when(stays > 0, F.ln(stays))).over(so_far))).otherwise(0.0)
    return rows.select("age_days", "at_risk", "cancelled", survival.alias("survival"))


# -- expected-result SQL (DuckDB) ------------------------------------------------------

ARTIST_REVENUE_SHARES_SQL = """
WITH plays AS (
  SELECT DISTINCT *, TRY_CAST(NULLIF(userId, '') AS INTEGER) AS user_id FROM log_events
  WHERE page = 'NextSong' AND level = 'paid' AND artist IS NOT NULL AND length > 0
),
heard AS (
  SELECT CAST(date_trunc('month', make_timestamp(ts * 1000)) AS DATE) AS month, user_id, artist, sum(length) AS time
  FROM plays WHERE user_id IS NOT NULL GROUP BY ALL
),
parts AS (SELECT *, time / sum(time) OVER (PARTITION BY month, user_id) AS part FROM heard)
SELECT month, artist, sum(time) / sum(sum(time)) OVER (PARTITION BY month) AS pooled_share,
       sum(part) / sum(sum(part)) OVER (PARTITION BY month) AS listener_share
FROM parts GROUP BY month, artist
"""

ACCOUNT_SURVIVAL_SQL = """
WITH events AS (
  SELECT 'own' AS edition, userId, registration, ts, page FROM log_events
  UNION ALL SELECT 'partner', userId, registration, ts, page FROM partner_log_events
),
newest AS (SELECT edition, max(ts) AS newest FROM events GROUP BY edition),
accounts AS (
  SELECT edition, TRY_CAST(NULLIF(userId, '') AS INTEGER) AS user_id, min(registration) AS registration, min(ts) AS first,
         min(ts) FILTER (WHERE page = 'Cancellation Confirmation') AS cancelled_at
  FROM events GROUP BY ALL HAVING user_id IS NOT NULL AND min(registration) IS NOT NULL
),
watched AS (
  SELECT edition, floor((first - registration) / 86400000) AS first_age,
         floor((coalesce(cancelled_at, newest) - registration) / 86400000) AS last_age, cancelled_at IS NOT NULL AS cancelled
  FROM accounts JOIN newest USING (edition)
),
ages AS (SELECT edition, last_age AS age_days, count(*) AS cancelled FROM watched WHERE cancelled GROUP BY ALL),
counted AS (
  SELECT a.edition, a.age_days, a.cancelled, count(*) AS at_risk
  FROM ages a JOIN watched w ON w.edition = a.edition AND a.age_days BETWEEN w.first_age AND w.last_age GROUP BY ALL
)
SELECT edition, CAST(age_days AS INTEGER) AS age_days, at_risk, cancelled,
       product(1 - cancelled / at_risk) OVER (PARTITION BY edition ORDER BY age_days) AS survival
FROM counted
"""

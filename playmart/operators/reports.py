"""Operational and engagement reports over the activity log.

All are grouped aggregates with map-side partial aggregation; distinct
listener counts de-duplicate (group, user) pairs before the shuffle, so a very
active shared account does not concentrate its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.text import platform_of, region_of
from playmart.functions.time import epoch_ms_to_date, epoch_ms_to_timestamp
from playmart.operators.events import filter_plays, non_empty, with_short_texts, with_user_id
from playmart.operators.sequences import runs, with_next, with_running_sum

_DAY_IN_NAME = r"(\d{4}-\d{2}-\d{2})"


def file_day(file_name="file_name"):
    """The YYYY-MM-DD date written in a log file name, null when there is none."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    text = F.regexp_extract(c, _DAY_IN_NAME, 1)
    return F.when(text != "", F.to_date(text, "yyyy-MM-dd"))


def listener_retention_weekly(events: DataFrame) -> DataFrame:
    """Per week in which listeners first played: how many of them played again in each later week.

    Plays are reduced to one row per user and week before the shuffle, so a shared
    account costs no more than any other.  Weeks start on Monday (UTC).
    """
    day = epoch_ms_to_date("ts")
    plays = with_user_id(filter_plays(events)).where(F.col("user_id").isNotNull())
    weeks = plays.select("user_id", F.date_sub(day, F.weekday(day)).alias("week")).distinct()
    first = F.min("week").over(Window.partitionBy("user_id"))
    since = (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    active = weeks.withColumn("cohort_week", first).groupBy("cohort_week", since).agg(F.count(F.lit(1)).alias("active_listeners"))
    whole = F.max("active_listeners").over(Window.partitionBy("cohort_week"))  # that of the first week
    return active.select("cohort_week", "weeks_since", whole.alias("cohort_listeners"), "active_listeners")


def peak_concurrent_plays(events: DataFrame) -> DataFrame:
    """Per UTC day: the most songs playing at one moment, and the first such moment.

    Starts and ends are summed per millisecond and then added up in order, minute by minute in
    parallel.  A play that runs over midnight adds a moment there, at which the new day begins
    with what is still playing.  Repeated log rows count once.
    """
    plays = with_short_texts(filter_plays(events).where(F.col("length").isNotNull()), []).distinct()
    runs = plays.select("ts", (F.col("ts") + F.floor("length") * 1000).alias("stop")).where("stop > ts")
    day_ms = 86_400_000
    midnights = F.expr(f"sequence((ts div {day_ms} + 1) * {day_ms}, stop - 1, {day_ms})")
    over = runs.where(f"ts div {day_ms} < (stop - 1) div {day_ms}").select(F.explode(midnights).alias("ts"), F.lit(0))
    steps = runs.select("ts", F.lit(1).alias("step")).union(runs.select("stop", F.lit(-1))).union(over)
    moments = steps.groupBy("ts").agg(F.sum("step").alias("step"))
    playing = with_running_sum(moments, [], ["ts"], F.expr("ts div 60000"), "step", "before")
    playing = playing.select(epoch_ms_to_date("ts").alias("day"), "ts", (F.col("before") + F.col("step")).alias("plays"))
    peak = F.max(F.struct("plays", (-F.col("ts")).alias("early"))).alias("peak")
    at = epoch_ms_to_timestamp(-F.col("peak.early")).alias("peak_at")
    return playing.groupBy("day").agg(peak).select("day", F.col("peak.plays").alias("peak_plays"), at).where("peak_plays > 0")


def duplicate_event_report(events: DataFrame) -> DataFrame:
    """Per log file: rows, distinct rows (all columns, nulls equal) and repeated rows.

    Two grouped aggregates, each combined map-side: first per distinct row
    (so a row delivered many times ships once per task), then per file (so a
    very large file ships one partial count per task).  Shuffling the log on
    the file name instead would put all rows of the largest file in one task.
    """
    rows = with_short_texts(events, ["file_name"])
    per_row = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.groupBy("file_name").agg(
        F.sum("_n").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))


def late_arrival_report(events: DataFrame) -> DataFrame:
    """Rows per (file day, days late), where days late = file day minus the UTC day of ts."""
    rows = events.select(file_day().alias("file_day"), epoch_ms_to_date("ts").alias("_event_day"))
    return rows.groupBy("file_day", F.datediff("file_day", "_event_day").alias("days_late")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def page_status_daily(events: DataFrame) -> DataFrame:
    """Requests, users and logged-out requests per UTC day, page, method and status."""
    rows = events.withColumn("day", epoch_ms_to_date("ts"))
    return rows.groupBy("day", "page", "method", "status").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct(non_empty("userId")).alias("users"),
        F.count(F.when(F.col("auth") != "Logged In", 1)).alias("logged_out"),
    )


def daily_active_users(events: DataFrame) -> DataFrame:
    """Plays, listeners, paid listeners and sessions per UTC day."""
    plays = with_user_id(filter_plays(events)).withColumn("day", epoch_ms_to_date("ts"))
    return plays.groupBy("day").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("user_id").alias("listeners"),
        F.count_distinct(F.when(F.col("level") == "paid", F.col("user_id"))).alias("paid_listeners"),
        F.count_distinct("sessionId").alias("sessions"),
    )


def hourly_plays_by_tier(events: DataFrame) -> DataFrame:
    """Plays and listeners per UTC hour of day and tier."""
    plays = filter_plays(events).withColumn("hour", F.hour(epoch_ms_to_timestamp("ts")))
    return plays.groupBy("hour", "level").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct(non_empty("userId")).alias("listeners")
    )


def listening_time_per_user_month(events: DataFrame) -> DataFrame:
    """Plays and listened seconds per user and UTC month; repeated log rows count once."""
    plays = with_user_id(with_short_texts(filter_plays(events), ["userId"]).distinct()).where(F.col("user_id").isNotNull())
    t = epoch_ms_to_timestamp("ts")
    return plays.groupBy("user_id", F.year(t).alias("year"), F.month(t).alias("month")).agg(
        F.count(F.lit(1)).alias("plays"), F.sum("length").alias("listened_seconds")
    )


def artist_monthly_listeners(events: DataFrame) -> DataFrame:
    """Distinct listeners and plays per logged artist name and UTC month, catalogued or not."""
    plays = filter_plays(events).where(F.col("artist").isNotNull())
    t = epoch_ms_to_timestamp("ts")
    return plays.groupBy("artist", F.year(t).alias("year"), F.month(t).alias("month")).agg(
        F.count_distinct(non_empty("userId")).alias("listeners"), F.count(F.lit(1)).alias("plays")
    )


def region_play_counts(events: DataFrame) -> DataFrame:
    """Plays and listeners per region code, the text after the last comma of the location."""
    plays = filter_plays(events).where(F.col("location").isNotNull())
    return plays.groupBy(region_of("location").alias("region")).agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct(non_empty("userId")).alias("listeners")
    )


def user_platform_share(events: DataFrame) -> DataFrame:
    """Plays and listeners per client platform named in the user agent."""
    plays = filter_plays(events)
    return plays.groupBy(platform_of("userAgent").alias("platform")).agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct(non_empty("userId")).alias("listeners")
    )


def top_songs_per_day(events: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` most played (song, artist) pairs of each UTC day, ties kept.

    Plays are counted per (day, song, artist) first, so the ranking window
    sorts one row per pair and day, not the plays themselves.
    """
    counts = (
        filter_plays(events)
        .groupBy(epoch_ms_to_date("ts").alias("day"), "song", "artist")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    ranked = counts.withColumn("rank", F.rank().over(Window.partitionBy("day").orderBy(F.desc("plays"))))
    return ranked.where(F.col("rank") <= top).select("day", "song", "artist", "plays", F.col("rank").cast("int"))


def user_first_last_seen(events: DataFrame) -> DataFrame:
    """Per user: registration time, first and last activity and number of active UTC days."""
    rows = with_user_id(events).where(F.col("user_id").isNotNull())
    registered = F.min("registration")
    return rows.groupBy("user_id").agg(
        F.timestamp_add(
            "MICROSECOND", (registered * 1000).cast("long"), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
        ).alias("registered_at"),
        epoch_ms_to_timestamp(F.min("ts")).alias("first_seen"),
        epoch_ms_to_timestamp(F.max("ts")).alias("last_seen"),
        F.count_distinct(epoch_ms_to_date("ts")).alias("active_days"),
    )


def registration_cohorts(events: DataFrame) -> DataFrame:
    """Users per registration month, and how many of them played and paid in the period."""
    rows = with_user_id(events).where(F.col("user_id").isNotNull())
    per_user = rows.groupBy("user_id").agg(
        F.min("registration").alias("_reg"),
        F.max(F.col("page") == "NextSong").alias("_played"),
        F.max(F.col("level") == "paid").alias("_paid"),
    ).where(F.col("_reg").isNotNull())
    reg_time = F.timestamp_add("MICROSECOND", (F.col("_reg") * 1000).cast("long"), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))
    return per_user.groupBy(F.trunc(F.to_date(reg_time), "month").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("users"),
        F.count(F.when(F.col("_played"), 1)).alias("listeners"),
        F.count(F.when(F.col("_paid"), 1)).alias("paid_users"),
    )


def session_summary(events: DataFrame) -> DataFrame:
    """One row per app session: user, start, end, events, plays, listening time and paid flag.

    Repeated log rows count once.
    """
    rows = with_user_id(with_short_texts(events, ["userId", "page", "level"]).distinct())
    is_play = F.col("page") == "NextSong"
    return rows.groupBy(F.col("sessionId").alias("session_id")).agg(
        F.min("user_id").alias("user_id"),
        epoch_ms_to_timestamp(F.min("ts")).alias("start_time"),
        epoch_ms_to_timestamp(F.max("ts")).alias("end_time"),
        F.count_distinct("itemInSession").alias("events"),
        F.count_distinct(F.when(is_play, F.col("itemInSession"))).alias("plays"),
        F.sum(F.when(is_play, F.col("length"))).alias("listened_seconds"),
        F.coalesce(F.max(F.col("level") == "paid"), F.lit(False)).alias("paid"),
    )


def skipped_plays(events: DataFrame) -> DataFrame:
    """Per (song, artist, tier): plays, skipped plays and the skip rate.

    A play is skipped when the next play of the same session starts before
    the song's length has run out.  Repeated log rows count once.  The next
    play is found per session in minute chunks (``with_next``), so a session
    with a huge share of the log is still spread over many tasks.
    """
    plays = with_short_texts(filter_plays(events), ["song", "artist", "level"]).distinct().select("sessionId", "ts", "itemInSession", "song", "artist", "length", "level")
    # the full row breaks ties between plays of one instant, so "next" is well defined
    order = ["ts", "itemInSession", "song", "artist", "length", "level"]
    nexts = with_next(plays, ["sessionId"], order, F.floor(F.col("ts") / 60_000), ["ts"])
    skipped = (F.col("next_ts") - F.col("ts")) < F.col("length") * 1000
    return nexts.groupBy("song", "artist", "level").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count(F.when(skipped, 1)).alias("skipped"),
    ).withColumn("skip_rate", F.col("skipped") / F.col("plays"))


def session_gap_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Listening sessions re-derived from inactivity: a gap over ``gap_minutes`` between a user's events starts a new one.

    One row per derived session: user, start and end time, events, how many
    app session ids it spans and its length in whole minutes, for comparing
    the app's sessions with observed activity.

    Events in one interval as long as the gap always belong together, so they are
    reduced to a row per user, interval and app session before the shuffle.  Only
    intervals are ordered per user: a shared account has no more of them than the log has.
    """
    gap = gap_minutes * 60_000
    rows = with_user_id(events).where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    parts = rows.groupBy("user_id", F.floor(F.col("ts") / gap).alias("_interval"), "sessionId").agg(
        F.min("ts").alias("_start"), F.max("ts").alias("_end"), F.count(F.lit(1)).alias("_events")
    )
    intervals = parts.groupBy("user_id", "_interval").agg(F.min("_start").alias("_first"), F.max("_end").alias("_last"))
    by_time = Window.partitionBy("user_id").orderBy("_interval")
    starts = F.coalesce(F.col("_first") - F.lag("_last").over(by_time) > gap, F.lit(True)).cast("int")
    numbered = intervals.withColumn("_starts", starts).select(
        "user_id", "_interval", F.sum("_starts").over(by_time).alias("_session")
    )
    sessions = parts.join(numbered, ["user_id", "_interval"]).groupBy("user_id", "_session").agg(
        F.min("_start").alias("_start"),
        F.max("_end").alias("_end"),
        F.sum("_events").alias("events"),
        F.count_distinct("sessionId").alias("app_sessions"),
    )
    start, end = epoch_ms_to_timestamp("_start"), epoch_ms_to_timestamp("_end")
    return sessions.select(
        "user_id",
        start.alias("session_start"),
        end.alias("session_end"),
        "events",
        "app_sessions",
        F.timestamp_diff("MINUTE", start, end).alias("minutes"),
    )


UPGRADE_PAGE = "Submit Upgrade"
DOWNGRADE_PAGE = "Submit Downgrade"


def tier_changes_daily(events: DataFrame) -> DataFrame:
    """Per UTC day: upgrade and downgrade submissions and the distinct users making them.

    Only the two submission pages are read (the filter reaches the Parquet
    scan), so the job costs a fraction of the log.
    """
    rows = with_user_id(events.where(F.col("page").isin(UPGRADE_PAGE, DOWNGRADE_PAGE)))
    up = F.col("page") == UPGRADE_PAGE
    down = F.col("page") == DOWNGRADE_PAGE
    return rows.groupBy(epoch_ms_to_date("ts").alias("day")).agg(
        F.count(F.when(up, 1)).alias("upgrades"),
        F.count(F.when(down, 1)).alias("downgrades"),
        F.count_distinct(F.when(up, F.col("user_id"))).alias("upgrading_users"),
        F.count_distinct(F.when(down, F.col("user_id"))).alias("downgrading_users"),
    )


def user_level_history(events: DataFrame) -> DataFrame:
    """Periods of unchanged service tier per user (a slowly changing dimension).

    A period is a maximal run of a user's consecutive events (by ts,
    sessionId, itemInSession) with one level.  The log is read and shuffled
    once (``runs``); a very active user is spread over many tasks.
    """
    rows = with_user_id(events).where(F.col("user_id").isNotNull())
    # level last breaks ties between events of one instant, so the order is total
    order = ["ts", "sessionId", "itemInSession", "level"]
    periods = runs(rows, ["user_id"], order, F.floor(F.col("ts") / 3_600_000), "level")
    by_time = Window.partitionBy("user_id").orderBy("run")
    return periods.select(
        "user_id",
        epoch_ms_to_timestamp("first_ts").alias("valid_from"),
        epoch_ms_to_timestamp(F.lead("first_ts").over(by_time)).alias("valid_to"),
        "level",
        F.col("rows").alias("events"),
    )


# -- expected-result SQL (DuckDB) stating what each report returns ------------------------

_PLAYS = "(SELECT * FROM log_events WHERE page = 'NextSong')"
_UID = "TRY_CAST(NULLIF(userId, '') AS INTEGER)"
_DAY = "CAST(make_timestamp(ts * 1000) AS DATE)"

DUPLICATE_EVENT_REPORT_SQL = """
WITH a AS (SELECT file_name, count(*) AS n FROM log_events GROUP BY file_name),
d AS (SELECT file_name, count(*) AS n FROM (SELECT DISTINCT * FROM log_events) GROUP BY file_name)
SELECT a.file_name, a.n AS rows, d.n AS distinct_rows, a.n - d.n AS repeated_rows FROM a JOIN d USING (file_name)
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH r AS (
    SELECT CAST(NULLIF(regexp_extract(file_name, '(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1), '') AS DATE) AS file_day,
           {_DAY} AS event_day
    FROM log_events
)
SELECT file_day, CAST(datediff('day', event_day, file_day) AS INTEGER) AS days_late, count(*) AS rows
FROM r GROUP BY 1, 2
"""

PAGE_STATUS_DAILY_SQL = f"""
SELECT {_DAY} AS day, page, method, status, count(*) AS requests,
       count(DISTINCT NULLIF(userId, '')) AS users, count(*) FILTER (WHERE auth <> 'Logged In') AS logged_out
FROM log_events GROUP BY 1, 2, 3, 4
"""

LISTENER_RETENTION_WEEKLY_SQL = f"""
WITH w AS (SELECT DISTINCT {_UID} AS u, CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS week FROM {_PLAYS} WHERE {_UID} IS NOT NULL),
     c AS (SELECT u, min(week) AS cohort_week FROM w GROUP BY u),
     n AS (SELECT cohort_week, count(*) AS cohort_listeners FROM c GROUP BY 1)
SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS weeks_since, any_value(cohort_listeners) AS cohort_listeners,
       count(*) AS active_listeners
FROM w JOIN c USING (u) JOIN n USING (cohort_week) GROUP BY 1, 2
"""

PEAK_CONCURRENT_PLAYS_SQL = """
WITH p AS (SELECT ts, ts + CAST(floor(length) AS BIGINT) * 1000 AS stop
           FROM (SELECT DISTINCT * FROM log_events WHERE page = 'NextSong' AND length >= 1)),
     m AS (SELECT ts AS t FROM p UNION SELECT (ts // 86400000 + 1) * 86400000 FROM p WHERE (ts // 86400000 + 1) * 86400000 < stop),
     s AS (SELECT t, (SELECT count(*) FROM p WHERE p.ts <= m.t) - (SELECT count(*) FROM p WHERE p.stop <= m.t) AS n FROM m),
     r AS (SELECT CAST(make_timestamp(t * 1000) AS DATE) AS day, n, t, row_number() OVER (PARTITION BY t // 86400000 ORDER BY n DESC, t) AS place FROM s)
SELECT day, n AS peak_plays, make_timestamp(t * 1000) AS peak_at FROM r WHERE place = 1
"""

DAILY_ACTIVE_USERS_SQL = f"""
SELECT {_DAY} AS day, count(*) AS plays, count(DISTINCT {_UID}) AS listeners,
       count(DISTINCT CASE WHEN level = 'paid' THEN {_UID} END) AS paid_listeners,
       count(DISTINCT sessionId) AS sessions
FROM {_PLAYS} GROUP BY 1
"""

HOURLY_PLAYS_BY_TIER_SQL = f"""
SELECT CAST(hour(make_timestamp(ts * 1000)) AS INTEGER) AS hour, level, count(*) AS plays,
       count(DISTINCT NULLIF(userId, '')) AS listeners
FROM {_PLAYS} GROUP BY 1, 2
"""

LISTENING_TIME_PER_USER_MONTH_SQL = f"""
SELECT {_UID} AS user_id, CAST(year(make_timestamp(ts * 1000)) AS INTEGER) AS year,
       CAST(month(make_timestamp(ts * 1000)) AS INTEGER) AS month, count(*) AS plays, sum(length) AS listened_seconds
FROM (SELECT DISTINCT * FROM log_events WHERE page = 'NextSong')
WHERE {_UID} IS NOT NULL GROUP BY 1, 2, 3
"""

ARTIST_MONTHLY_LISTENERS_SQL = f"""
SELECT artist, CAST(year(make_timestamp(ts * 1000)) AS INTEGER) AS year,
       CAST(month(make_timestamp(ts * 1000)) AS INTEGER) AS month,
       count(DISTINCT NULLIF(userId, '')) AS listeners, count(*) AS plays
FROM {_PLAYS} WHERE artist IS NOT NULL GROUP BY 1, 2, 3
"""

REGION_PLAY_COUNTS_SQL = f"""
SELECT trim(regexp_extract(location, '([^,]*)$', 1)) AS region, count(*) AS plays,
       count(DISTINCT NULLIF(userId, '')) AS listeners
FROM {_PLAYS} WHERE location IS NOT NULL GROUP BY 1
"""

USER_PLATFORM_SHARE_SQL = f"""
SELECT CASE WHEN userAgent IS NULL THEN 'unknown'
            WHEN contains(userAgent, 'iPhone') THEN 'iPhone'
            WHEN contains(userAgent, 'Android') THEN 'Android'
            WHEN contains(userAgent, 'Windows') THEN 'Windows'
            WHEN contains(userAgent, 'Macintosh') THEN 'Macintosh'
            WHEN contains(userAgent, 'Linux') THEN 'Linux'
            ELSE 'other' END AS platform,
       count(*) AS plays, count(DISTINCT NULLIF(userId, '')) AS listeners
FROM {_PLAYS} GROUP BY 1
"""

TOP_SONGS_PER_DAY_SQL = f"""
WITH c AS (SELECT {_DAY} AS day, song, artist, count(*) AS plays FROM {_PLAYS} GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY day ORDER BY plays DESC) AS INTEGER) AS rank FROM c)
SELECT day, song, artist, plays, rank FROM r WHERE rank <= 3
"""

USER_FIRST_LAST_SEEN_SQL = f"""
SELECT {_UID} AS user_id,
       make_timestamp(CAST(trunc(min(registration) * 1000) AS BIGINT)) AS registered_at,
       make_timestamp(min(ts) * 1000) AS first_seen, make_timestamp(max(ts) * 1000) AS last_seen,
       count(DISTINCT {_DAY}) AS active_days
FROM log_events WHERE {_UID} IS NOT NULL GROUP BY 1
"""

REGISTRATION_COHORTS_SQL = f"""
WITH u AS (
    SELECT {_UID} AS user_id, min(registration) AS reg, bool_or(page = 'NextSong') AS played,
           bool_or(level = 'paid') AS paid
    FROM log_events WHERE {_UID} IS NOT NULL GROUP BY 1
)
SELECT CAST(date_trunc('month', make_timestamp(CAST(trunc(reg * 1000) AS BIGINT))) AS DATE) AS cohort_month,
       count(*) AS users, count(*) FILTER (WHERE played) AS listeners, count(*) FILTER (WHERE paid) AS paid_users
FROM u WHERE reg IS NOT NULL GROUP BY 1
"""

SESSION_SUMMARY_SQL = f"""
SELECT sessionId AS session_id, min({_UID}) AS user_id,
       make_timestamp(min(ts) * 1000) AS start_time, make_timestamp(max(ts) * 1000) AS end_time,
       count(DISTINCT itemInSession) AS events,
       count(DISTINCT CASE WHEN page = 'NextSong' THEN itemInSession END) AS plays,
       sum(CASE WHEN page = 'NextSong' THEN length END) AS listened_seconds,
       coalesce(bool_or(level = 'paid'), false) AS paid
FROM (SELECT DISTINCT * FROM log_events) GROUP BY sessionId
"""

USER_LEVEL_HISTORY_SQL = f"""
WITH e AS (SELECT {_UID} AS user_id, ts, sessionId, itemInSession, level FROM log_events),
o AS (
    SELECT *, row_number() OVER w AS pos, lag(level) OVER w AS prev
    FROM e WHERE user_id IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession, level)
),
s AS (SELECT user_id, ts, level, pos FROM o WHERE prev IS NULL OR prev <> level),
t AS (SELECT user_id, count(*) AS n FROM o GROUP BY user_id)
SELECT s.user_id, make_timestamp(s.ts * 1000) AS valid_from,
       make_timestamp(lead(s.ts) OVER w * 1000) AS valid_to, s.level,
       coalesce(lead(s.pos) OVER w, t.n + 1) - s.pos AS events
FROM s JOIN t USING (user_id)
WINDOW w AS (PARTITION BY s.user_id ORDER BY s.pos)
"""

TIER_CHANGES_DAILY_SQL = f"""
SELECT {_DAY} AS day,
       count(*) FILTER (WHERE page = 'Submit Upgrade') AS upgrades,
       count(*) FILTER (WHERE page = 'Submit Downgrade') AS downgrades,
       count(DISTINCT CASE WHEN page = 'Submit Upgrade' THEN {_UID} END) AS upgrading_users,
       count(DISTINCT CASE WHEN page = 'Submit Downgrade' THEN {_UID} END) AS downgrading_users
FROM log_events WHERE page IN ('Submit Upgrade', 'Submit Downgrade') GROUP BY 1
"""

SKIPPED_PLAYS_SQL = """
WITH p AS (SELECT DISTINCT * FROM log_events WHERE page = 'NextSong'),
n AS (
    SELECT song, artist, level, length, ts,
           lead(ts) OVER (PARTITION BY sessionId ORDER BY ts, itemInSession, song NULLS FIRST, artist NULLS FIRST,
                                                           length NULLS FIRST, level NULLS FIRST) AS next_ts
    FROM p
)
SELECT song, artist, level, count(*) AS plays,
       count(*) FILTER (WHERE next_ts - ts < length * 1000) AS skipped,
       count(*) FILTER (WHERE next_ts - ts < length * 1000) / count(*) AS skip_rate
FROM n GROUP BY song, artist, level
"""

SESSION_GAP_SESSIONS_SQL = f"""
WITH e AS (SELECT {_UID} AS user_id, ts, sessionId, itemInSession, page FROM log_events),
o AS (
    SELECT *, lag(ts) OVER (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession, page NULLS FIRST) AS prev_ts
    FROM e WHERE user_id IS NOT NULL
),
n AS (
    SELECT *, sum(CASE WHEN prev_ts IS NOT NULL AND ts - prev_ts > 30 * 60000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession, page NULLS FIRST
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
    FROM o
)
SELECT user_id, make_timestamp(min(ts) * 1000) AS session_start, make_timestamp(max(ts) * 1000) AS session_end,
       count(*) AS events, count(DISTINCT sessionId) AS app_sessions,
       date_sub('minute', make_timestamp(min(ts) * 1000), make_timestamp(max(ts) * 1000)) AS minutes
FROM n GROUP BY user_id, session_no
"""

"""Finding vehicles that travelled with a watched target.

For each watch case (a target imei and a period of interest) the job

1. takes the target's points inside the case period,
2. cuts them into ride periods per day (days change at 03:00 UTC, the quiet
   hours) at reporting gaps over 60 s,
3. keeps other devices' points that fall inside a ride period,
4. matches each to the target's position at the same second and keeps those
   within 100 coordinate units,
5. splits each device's near points into segments at gaps over 60 s and keeps
   segments lasting at least 30 s, and
6. sums the segments into one companion row per case and device.

Step 3 is a range join.  Instead of comparing every point with every period
of its day (one hot key per day), each period is expanded into the minutes it
covers, at most 1,441 per period, and points join on their minute: a join key
then holds one minute of reports, never a whole day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.functions.fields import floor_div
from skein.operators.sessions import sessionize
from skein.operators.tracks import MIN_DURATION, RIDE_GAP, positions
from skein.session import materialize

#: Seconds after midnight UTC at which a ride day starts.
DAY_CUTOVER = 10800
#: Largest squared distance, in coordinate units, between a companion and the target.
NEAR_DIST2 = 10000
NEAR_DIST = 100


def day_key(time: Column | str) -> Column:
    """``floor((time - 10800) / 86400)``, computed without overflow."""
    t = F.col(time) if isinstance(time, str) else time
    return floor_div(t, 86400) - F.when(F.pmod(t, F.lit(86400)) < F.lit(DAY_CUTOVER), F.lit(1)).otherwise(F.lit(0))


def _ceil_seconds(ts: Column) -> Column:
    # The smallest whole epoch second at or after the timestamp.
    return -floor_div(-F.unix_micros(ts), 1_000_000)


def case_target_points(points: DataFrame, cases: DataFrame) -> DataFrame:
    """The target's points inside each case period: ``case_id, target_imei, day_key, time, lat, lon``.

    ``cases`` is small; Spark broadcasts it when its measured size is under
    the broadcast threshold and otherwise shuffles both sides, with adaptive
    execution splitting a skewed imei.
    """
    c = cases.select(
        "case_id",
        F.col("imei").alias("target_imei"),
        _ceil_seconds(F.col("opened")).alias("_from"),
        _ceil_seconds(F.col("closed")).alias("_until"),
    )
    joined = points.join(c, points["imei"] == c["target_imei"])
    inside = (F.col("time") >= F.col("_from")) & (F.col("_until").isNull() | (F.col("time") < F.col("_until")))
    return joined.where(inside).select(
        "case_id", "target_imei", day_key("time").alias("day_key"), "time", "lat", "lon"
    )


def ride_periods(targets: DataFrame, gap: int = RIDE_GAP) -> DataFrame:
    """Ride periods per case and day: ``case_id, target_imei, day_key, start_time, end_time, n_points``."""
    times = targets.select("case_id", "target_imei", "day_key", "time").distinct()
    return sessionize(times, ["case_id", "target_imei", "day_key"], "time", gap, bucket=3600)


def points_in_rides(points: DataFrame, periods: DataFrame) -> DataFrame:
    """Other devices' points inside a ride period of the same day, once per case.

    Output ``case_id, file_name, offset, imei, time, lat, lon``.
    """
    minutes = periods.select(
        "case_id",
        "target_imei",
        F.col("day_key").alias("_day"),
        F.col("start_time").alias("_start"),
        F.col("end_time").alias("_end"),
        F.explode(F.sequence(floor_div("start_time", 60), floor_div("end_time", 60))).alias("_minute"),
    )
    keyed = points.withColumn("_minute", floor_div("time", 60))
    joined = keyed.join(minutes, "_minute")
    keep = (
        (F.col("imei") != F.col("target_imei"))
        & F.col("time").between(F.col("_start"), F.col("_end"))
        & (day_key("time") == F.col("_day"))
    )
    return joined.where(keep).select("case_id", "file_name", "offset", "imei", "time", "lat", "lon")


def near_target(candidates: DataFrame, targets: DataFrame, max_dist: int = NEAR_DIST) -> DataFrame:
    """Candidates within ``max_dist`` of the target's position at the same second.

    The target position at a time is its smallest ``(lat, lon)`` there, so a
    candidate matches at most one target row and rows never multiply.
    Output adds ``target_lat, target_lon, dist2``.
    """
    track = positions(targets, "case_id").select(
        "case_id", "time", F.col("lat").alias("target_lat"), F.col("lon").alias("target_lon")
    )
    joined = candidates.join(track, ["case_id", "time"])
    dlat = F.try_subtract(F.col("lat"), F.col("target_lat"))
    dlon = F.try_subtract(F.col("lon"), F.col("target_lon"))
    close = dlat.between(-max_dist, max_dist) & dlon.between(-max_dist, max_dist)
    return (
        joined.where(F.coalesce(close, F.lit(False)))
        .withColumn("dist2", dlat * dlat + dlon * dlon)
        .where(F.col("dist2") <= F.lit(max_dist * max_dist))
        .select("case_id", "file_name", "offset", "imei", "time", "lat", "lon", "target_lat", "target_lon", "dist2")
    )


def co_travel_segments(near: DataFrame, gap: int = RIDE_GAP, min_duration: int = MIN_DURATION) -> DataFrame:
    """Segments of near points per case and device lasting at least ``min_duration``.

    Output ``case_id, imei, start_time, end_time, n_points``.
    """
    times = near.select("case_id", "imei", "time").distinct()
    segments = sessionize(times, ["case_id", "imei"], "time", gap, bucket=3600)
    return segments.where(F.col("end_time") - F.col("start_time") >= F.lit(min_duration))


def companion_devices(segments: DataFrame) -> DataFrame:
    """One row per case and companion: segment count, seconds together, first and last time."""
    return segments.groupBy("case_id", "imei").agg(
        F.count(F.lit(1)).alias("n_segments"),
        F.sum(F.col("end_time") - F.col("start_time")).cast("bigint").alias("total_seconds"),
        F.min("start_time").alias("first_time"),
        F.max("end_time").alias("last_time"),
    )


class CompanionSearch:
    """The stages of one companion search over parsed points and watch cases.

    The target points and their ride periods are stored first: Spark then
    knows their size and, where they are small, joins them to the point log
    without shuffling it.  The later stages are lazily built DataFrames.
    """

    def __init__(self, points: DataFrame, cases: DataFrame):
        self.targets = materialize(case_target_points(points, cases), "companion_search")
        self.periods = materialize(ride_periods(self.targets), "companion_search")
        self.candidates = points_in_rides(points, self.periods)
        self.near = near_target(self.candidates, self.targets)
        self.segments = co_travel_segments(self.near)
        self.companions = companion_devices(self.segments)


# Reference SQL for DuckDB over ``gps_log`` and ``watch_cases``.
def _stages_sql() -> str:
    from skein.operators.tracks import GPS_POINTS_SQL

    return f"""
    WITH pts AS ({GPS_POINTS_SQL}),
    tgt AS (
        SELECT c.case_id, c.imei AS target_imei, p.time, p.lat, p.lon,
               CAST(floor((p.time - 10800) / 86400.0) AS BIGINT) AS day_key
        FROM pts p JOIN watch_cases c ON p.imei = c.imei
        WHERE to_timestamp(p.time) >= c.opened AND (c.closed IS NULL OR to_timestamp(p.time) < c.closed)
    ),
    tt AS (SELECT DISTINCT case_id, target_imei, day_key, time FROM tgt),
    tb AS (
        SELECT *, CASE WHEN lag(time) OVER w IS NULL OR time - lag(time) OVER w > 60 THEN 1 ELSE 0 END AS brk
        FROM tt WINDOW w AS (PARTITION BY case_id, day_key ORDER BY time)
    ),
    ts AS (SELECT *, sum(brk) OVER (PARTITION BY case_id, day_key ORDER BY time ROWS UNBOUNDED PRECEDING) AS sid FROM tb),
    periods AS (
        SELECT case_id, target_imei, day_key, min(time) AS start_time, max(time) AS end_time,
               CAST(count(*) AS BIGINT) AS n_points
        FROM ts GROUP BY case_id, target_imei, day_key, sid
    ),
    cand AS (
        SELECT pr.case_id, p.file_name, p."offset", p.imei, p.time, p.lat, p.lon
        FROM pts p JOIN periods pr
          ON CAST(floor((p.time - 10800) / 86400.0) AS BIGINT) = pr.day_key
         AND p.time BETWEEN pr.start_time AND pr.end_time AND p.imei <> pr.target_imei
    ),
    track AS (
        SELECT case_id, time, lat AS target_lat, lon AS target_lon FROM (
            SELECT *, row_number() OVER (PARTITION BY case_id, time ORDER BY lat, lon) AS rn FROM tgt
        ) WHERE rn = 1
    ),
    near AS (
        SELECT c.*, t.target_lat, t.target_lon,
               CAST((CAST(c.lat AS HUGEINT) - t.target_lat) * (CAST(c.lat AS HUGEINT) - t.target_lat)
                  + (CAST(c.lon AS HUGEINT) - t.target_lon) * (CAST(c.lon AS HUGEINT) - t.target_lon) AS HUGEINT) AS d2
        FROM cand c JOIN track t USING (case_id, time)
    ),
    nt AS (SELECT DISTINCT case_id, imei, time FROM near WHERE d2 <= 10000),
    nb AS (
        SELECT *, CASE WHEN lag(time) OVER w IS NULL OR time - lag(time) OVER w > 60 THEN 1 ELSE 0 END AS brk
        FROM nt WINDOW w AS (PARTITION BY case_id, imei ORDER BY time)
    ),
    ns AS (SELECT *, sum(brk) OVER (PARTITION BY case_id, imei ORDER BY time ROWS UNBOUNDED PRECEDING) AS sid FROM nb),
    segments AS (
        SELECT case_id, imei, min(time) AS start_time, max(time) AS end_time, CAST(count(*) AS BIGINT) AS n_points
        FROM ns GROUP BY case_id, imei, sid HAVING max(time) - min(time) >= 30
    )
    """


TARGET_RIDE_PERIODS_SQL = _stages_sql() + "SELECT case_id, day_key, start_time, end_time, n_points FROM periods"
POINTS_IN_TARGET_RIDES_SQL = _stages_sql() + "SELECT * FROM cand"
POINTS_NEAR_TARGET_SQL = _stages_sql() + """
    SELECT case_id, file_name, "offset", imei, time, lat, lon, target_lat, target_lon, CAST(d2 AS BIGINT) AS dist2
    FROM near WHERE d2 <= 10000
"""
CO_TRAVEL_SEGMENTS_SQL = _stages_sql() + "SELECT * FROM segments"
COMPANION_DEVICES_SQL = _stages_sql() + """
    SELECT case_id, imei, CAST(count(*) AS BIGINT) AS n_segments, CAST(sum(end_time - start_time) AS BIGINT) AS total_seconds,
           min(start_time) AS first_time, max(end_time) AS last_time
    FROM segments GROUP BY case_id, imei
"""

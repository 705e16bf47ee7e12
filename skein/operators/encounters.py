"""Devices that came near a watched vehicle, though the two trackers report at different seconds.

Each fix of a device is compared with the target's fix nearest in time.  That
needs no search: between two fixes of the target, the seconds of the first half
belong to the earlier one and the rest to the later one.  Every target fix is
therefore laid out over the seconds that belong to it, at most ``reach`` to
either side, and devices join on the plain second.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skein.functions.fields import floor_div
from skein.operators.comovement import NEAR_DIST, case_target_points
from skein.operators.tracks import DEVICE_TRACKS_SQL

#: Seconds that a fix may lie from the target's fix.
REACH = 30


def nearest_fixes(targets: DataFrame, reach: int = REACH) -> DataFrame:
    """The target's nearest fix for every second within ``reach`` of one, the earlier of two equally near.

    ``targets`` holds one fix per case and second.  Output ``case_id,
    target_imei, time, target_lat, target_lon``.
    """
    track = Window.partitionBy("case_id").orderBy("time")
    half = lambda other: floor_div(F.col("time") + other, 2)
    begin = F.greatest(F.col("time") - reach, half(F.lag("time").over(track)) + 1)
    end = F.least(F.col("time") + reach, half(F.lead("time").over(track)))
    owned = targets.select("case_id", "target_imei", F.col("lat").alias("target_lat"), F.col("lon").alias("target_lon"), begin.alias("_a"), end.alias("_b"))
    return owned.select("case_id", "target_imei", "target_lat", "target_lon", F.explode(F.sequence("_a", "_b")).alias("time"))


def target_encounters(fixes: DataFrame, cases: DataFrame, reach: int = REACH, max_dist: int = NEAR_DIST) -> DataFrame:
    """Per case and other device with a near fix: how many, when, and the closest.

    ``fixes`` holds one fix per device and second (``imei, time, lat, lon``).
    Output ``case_id, imei, n_near, first_time, last_time, closest_dist2,
    closest_time``.
    """
    nearest = nearest_fixes(case_target_points(fixes, cases), reach)
    dlat, dlon = F.try_subtract("lat", "target_lat"), F.try_subtract("lon", "target_lon")
    close = dlat.between(-max_dist, max_dist) & dlon.between(-max_dist, max_dist)
    near = (
        fixes.join(nearest, "time").where((F.col("imei") != F.col("target_imei")) & F.coalesce(close, F.lit(False)))
        .select("case_id", "imei", "time", (dlat * dlat + dlon * dlon).alias("dist2")).where(F.col("dist2") <= max_dist * max_dist)
    )
    return near.groupBy("case_id", "imei").agg(
        F.count(F.lit(1)).alias("n_near"), F.min("time").alias("first_time"), F.max("time").alias("last_time"),
        F.min(F.struct("dist2", "time")).alias("_closest"),
    ).select("case_id", "imei", "n_near", "first_time", "last_time", F.col("_closest.dist2").alias("closest_dist2"), F.col("_closest.time").alias("closest_time"))


# Reference SQL for DuckDB over ``gps_log`` and ``watch_cases``.
TARGET_ENCOUNTERS_SQL = f"""
    WITH tracks AS ({DEVICE_TRACKS_SQL}),
    target AS (
        SELECT c.case_id, t.imei, t.time, t.lat, t.lon FROM tracks t JOIN watch_cases c ON t.imei = c.imei
        WHERE to_timestamp(t.time) >= c.opened AND (c.closed IS NULL OR to_timestamp(t.time) < c.closed)
    ), pairs AS (
        SELECT g.case_id, t.imei, t.time, (t.lat - g.lat) ** 2 + (t.lon - g.lon) ** 2 AS d2
        FROM tracks t JOIN target g ON t.time BETWEEN g.time - 30 AND g.time + 30 AND t.imei <> g.imei
        QUALIFY row_number() OVER (PARTITION BY g.case_id, t.imei, t.time ORDER BY abs(t.time - g.time), g.time) = 1
    )
    SELECT case_id, imei, count(*) AS n_near, min(time) AS first_time, max(time) AS last_time,
           CAST(min(d2) AS BIGINT) AS closest_dist2, arg_min(time, (d2, time)) AS closest_time
    FROM pairs WHERE d2 <= 10000 GROUP BY case_id, imei
"""

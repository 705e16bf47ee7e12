"""Vehicle tracker points: parsing, quality checks and per-device summaries.

A tracker line is tab-separated: imei, time, lat, lon, then optional fields
that are ignored.  ``time`` is normally epoch seconds and ``lat``/``lon`` are
integers in units of 1e-5 degree.  A line is malformed with under four
fields, a time or coordinate that is not a strict 64-bit integer, or a time
field shorter than nine characters.  Malformed lines go to a quarantine
table with a reason, or stop the job in strict mode.

Per-device work first reduces the data to one position per (imei, time),
which bounds every later per-device group by the number of distinct times;
that keeps a placeholder id shared by many units (a large share of all lines)
from overloading one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.functions.fields import (
    checked_add,
    checked_multiply,
    date_folder,
    epoch_day,
    evaluate_once,
    field,
    floor_div,
    split_fields,
    strict_long,
)
from skein.operators.sessions import sessionize
from skein.operators.sketches import distinct_counts

TOO_FEW_FIELDS = "too_few_fields"
BAD_NUMBER = "bad_number"
SHORT_TIME = "short_time"

#: Epoch seconds of 2000-01-01 and of the last second of 2099: the span of plausible report times.
FIRST_PLAUSIBLE_TIME = 946684800
LAST_PLAUSIBLE_TIME = 4102444799

#: Optional number fields of a line, from the sixth on.
MOTION = ("altitude", "speed", "heading")

#: Reporting gap, in time units, that ends a ride or trip.
RIDE_GAP = 60
#: Shortest trip or segment kept, in time units.
MIN_DURATION = 30


def parse_gps(lines: DataFrame, keep: tuple[str, ...] = ("file_name", "offset", "line"), motion: bool = False) -> DataFrame:
    """``keep`` columns plus ``imei, time, lat, lon, period_key`` and ``reason`` (null when well-formed).

    With ``motion`` also the optional fields ``fix_flag, altitude, speed,
    heading``; a number that can't be read is null and no fault of the line.

    Each line is parsed once (:func:`evaluate_once`); only the ``keep``
    columns travel with the parsed fields, so the scan reads no more.
    """
    parsed = lines.select(*keep, split_fields("line", "\t").alias("_f"))
    raw_time = field("_f", 1)
    time, lat, lon = strict_long(raw_time), strict_long(field("_f", 2)), strict_long(field("_f", 3))
    reason = (
        F.when(F.size("_f") < 4, F.lit(TOO_FEW_FIELDS))
        .when(time.isNull() | lat.isNull() | lon.isNull(), F.lit(BAD_NUMBER))
        .when(F.length(raw_time) < 9, F.lit(SHORT_TIME))
    )
    optional = [field("_f", 4).alias("fix_flag"), *[strict_long(field("_f", i)).alias(c) for i, c in enumerate(MOTION, 5)]] if motion else []
    return evaluate_once(parsed.select(
        *keep,
        *optional,
        field("_f", 0).alias("imei"),
        time.alias("time"),
        lat.alias("lat"),
        lon.alias("lon"),
        F.substring(raw_time, 1, 9).alias("period_key"),
        reason.alias("reason"),
    ))


def gps_points(lines: DataFrame, strict: bool = False, keep: tuple[str, ...] = ("file_name", "offset")) -> DataFrame:
    """Well-formed points: ``keep`` columns, then ``imei, time, lat, lon, period_key``."""
    parsed = parse_gps(lines, tuple(dict.fromkeys((*keep, "file_name", "offset") if strict else keep)))
    if strict:
        # The check sits in a filter, so column pruning can never drop it.
        parsed = parsed.where(
            F.when(F.col("reason").isNull(), F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit("malformed tracker line at "), F.col("file_name"), F.lit(":"), F.col("offset").cast("string")))
            )
        )
    else:
        parsed = parsed.where(F.col("reason").isNull())
    return parsed.select(*keep, "imei", "time", "lat", "lon", "period_key")


def gps_malformed_lines(lines: DataFrame) -> DataFrame:
    """Malformed lines: ``file_name, offset, line, reason``."""
    return parse_gps(lines).where(F.col("reason").isNotNull()).select("file_name", "offset", "line", "reason")


def proximity_points(points: DataFrame, target: tuple[int, int] = (0, 0), threshold: int = 100) -> DataFrame:
    """Points whose signed proximity score to a fixed target is at most ``threshold``.

    The score is the product ``(lat - target_lat) * (lon - target_lon)``: a
    point on an axis or with coordinates of opposite sign passes however far
    away it is.  Output ``imei, score, time, score_plus_time``; overflow raises.
    """
    dlat = F.col("lat") - F.lit(target[0]) if target[0] else F.col("lat")
    dlon = F.col("lon") - F.lit(target[1]) if target[1] else F.col("lon")
    scored = points.select("imei", "time", checked_multiply(dlat, dlon).alias("score"))
    return scored.where(F.col("score") <= F.lit(threshold)).select(
        "imei", "score", "time", checked_add("score", "time").alias("score_plus_time")
    )


def proximity_devices(near: DataFrame) -> DataFrame:
    """Distinct devices among proximity points: ``imei``."""
    return near.select("imei").distinct()


def positions(points: DataFrame, *keys: str) -> DataFrame:
    """One position per (keys, time): the smallest ``(lat, lon)``, lat compared first."""
    keys = keys or ("imei",)
    return (
        points.groupBy(*keys, "time")
        .agg(F.min(F.struct("lat", "lon")).alias("_p"))
        .select(*keys, "time", F.col("_p.lat").alias("lat"), F.col("_p.lon").alias("lon"))
    )


def device_tracks(lines: DataFrame) -> DataFrame:
    """One fix per device and second: ``imei, time, lat, lon, altitude, speed, heading``.

    Times in milliseconds are brought to seconds, implausible times and lines
    without a position (flag ``V``, or both coordinates 0) are dropped.  Of
    several fixes at one second the smallest is kept whole, comparing column
    by column with nulls last.
    """
    parsed = parse_gps(lines, keep=(), motion=True).where(F.col("reason").isNull())
    in_millis = F.col("time").between(FIRST_PLAUSIBLE_TIME * 1000, LAST_PLAUSIBLE_TIME * 1000 + 999)
    fixes = parsed.withColumn("time", F.when(in_millis, floor_div("time", 1000)).otherwise(F.col("time")))
    located = ~(F.col("fix_flag").eqNullSafe("V") | ((F.col("lat") == 0) & (F.col("lon") == 0)))
    fixes = fixes.where(F.col("time").between(FIRST_PLAUSIBLE_TIME, LAST_PLAUSIBLE_TIME) & located)
    order = ["lat", "lon", *[x for c in MOTION for x in (F.col(c).isNull().alias(f"no_{c}"), c)]]
    first = fixes.groupBy("imei", "time").agg(F.min(F.struct(*order)).alias("_fix"))
    return first.select("imei", "time", *[F.col(f"_fix.{c}").alias(c) for c in ("lat", "lon", *MOTION)])


def device_trips(points: DataFrame, gap: int = RIDE_GAP, min_duration: int = MIN_DURATION,
                 bucket: int = 3600) -> DataFrame:
    """Trips per device: ``imei, start_time, end_time, n_points, path_length``.

    A trip ends at a reporting gap over ``gap``; trips shorter than
    ``min_duration`` are dropped.  Times are used as given, whatever their unit.
    ``path_length`` is the sum of distances in coordinate units.
    """
    trips = sessionize(positions(points), ["imei"], "time", gap, bucket, position=("lat", "lon"))
    return trips.where(F.col("end_time") - F.col("start_time") >= F.lit(min_duration))


def trip_flows(points: DataFrame, cell: int = 5000, gap: int = RIDE_GAP, min_duration: int = MIN_DURATION,
               bucket: int = 3600) -> DataFrame:
    """Trips between areas: ``from_lat, from_lon, to_lat, to_lon, n_trips, n_devices``.

    Trips are those of :func:`device_trips`; each leads from the square cell of
    side ``cell`` that holds its first position to that of its last.  Trips are
    counted per device first, so a busy pair of cells costs one row per device.
    """
    trips = sessionize(positions(points), ["imei"], "time", gap, bucket, position=("lat", "lon"), ends=True)
    ends = {"from_lat": "first_lat", "from_lon": "first_lon", "to_lat": "last_lat", "to_lon": "last_lon"}
    moves = trips.where(F.col("end_time") - F.col("start_time") >= F.lit(min_duration)).select(
        "imei", *[grid_cell(position, cell).alias(name) for name, position in ends.items()]
    )
    return moves.groupBy(*ends, "imei").agg(F.count(F.lit(1)).alias("n")).groupBy(*ends).agg(
        F.sum("n").alias("n_trips"), F.count(F.lit(1)).alias("n_devices")
    )


def _plausible(points: DataFrame) -> DataFrame:
    return points.where(F.col("time").between(FIRST_PLAUSIBLE_TIME, LAST_PLAUSIBLE_TIME))


def device_stops(points: DataFrame, gap: int = RIDE_GAP, bucket: int = 3600) -> DataFrame:
    """Stops between consecutive trips of each device.

    Trips are split as in :func:`device_trips` (one position per time, a gap
    over ``gap`` ends a trip) without the duration filter.  Each stop runs
    from the last time of one trip to the first time of the next: ``imei,
    stop_start, stop_end, duration, lat, lon`` (the last position before the
    stop) and ``moved``, the distance between that position and the first one
    after it.  A device has at most one stop per gap in its reports, so the
    per-device window runs over trips, never over points.
    """
    trips = sessionize(positions(points), ["imei"], "time", gap, bucket, position=("lat", "lon"), ends=True)
    w = Window.partitionBy("imei").orderBy("start_time")
    nxt = trips.select(
        "imei",
        F.col("end_time").alias("stop_start"),
        F.col("last_lat").alias("lat"),
        F.col("last_lon").alias("lon"),
        F.lead("start_time").over(w).alias("stop_end"),
        F.lead("first_lat").over(w).alias("_next_lat"),
        F.lead("first_lon").over(w).alias("_next_lon"),
    ).where(F.col("stop_end").isNotNull())
    moved = F.hypot(F.col("_next_lat").cast("double") - F.col("lat").cast("double"),
                    F.col("_next_lon").cast("double") - F.col("lon").cast("double"))
    return nxt.select(
        "imei", "stop_start", "stop_end", (F.col("stop_end") - F.col("stop_start")).alias("duration"),
        "lat", "lon", moved.alias("moved"),
    )


def device_daily_summary(points: DataFrame) -> DataFrame:
    """Per device and UTC day: fix count, first and last time, bounding box."""
    return (
        _plausible(points)
        .withColumn("day", epoch_day("time"))
        .groupBy("imei", "day")
        .agg(
            F.count(F.lit(1)).alias("n_points"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            F.min("lat").alias("min_lat"),
            F.max("lat").alias("max_lat"),
            F.min("lon").alias("min_lon"),
            F.max("lon").alias("max_lon"),
        )
    )


def conflicting_fixes(points: DataFrame) -> DataFrame:
    """(imei, time) pairs reported with two or more distinct positions."""
    per_position = points.groupBy("imei", "time", "lat", "lon").agg(F.count(F.lit(1)).alias("c"))
    return (
        per_position.groupBy("imei", "time")
        .agg(F.count(F.lit(1)).alias("n_positions"), F.sum("c").cast("bigint").alias("n_rows"))
        .where(F.col("n_positions") >= 2)
    )


def late_gps_points(points: DataFrame) -> DataFrame:
    """Points found in an upload file of a later day than the day they were recorded."""
    dated = _plausible(points).select(
        "file_name",
        "offset",
        "imei",
        "time",
        epoch_day("time").alias("point_day"),
        date_folder("file_name").try_cast("date").alias("file_day"),
    )
    return dated.withColumn("days_late", F.datediff("file_day", "point_day")).where(F.col("days_late") >= 1)


def grid_cell(c: Column | str, cell: int) -> Column:
    """The grid index ``floor(c / cell)``, rounding toward minus infinity."""
    return floor_div(c, cell)


def grid_density(points: DataFrame, cell: int = 1000) -> DataFrame:
    """``cell_lat, cell_lon, n_points, n_devices`` per square cell of side ``cell``."""
    cells = points.select(
        grid_cell("lat", cell).alias("cell_lat"), grid_cell("lon", cell).alias("cell_lon"), "imei"
    )
    per_device = cells.groupBy("cell_lat", "cell_lon", "imei").agg(F.count(F.lit(1)).alias("c"))
    return per_device.groupBy("cell_lat", "cell_lon").agg(
        F.sum("c").cast("bigint").alias("n_points"), F.count(F.lit(1)).alias("n_devices")
    )


def approx_daily_devices(points: DataFrame) -> DataFrame:
    """``day, n_devices_est``: a HyperLogLog estimate of distinct devices per UTC day."""
    return distinct_counts(_plausible(points).withColumn("day", epoch_day("time")), ["day"], "imei", "n_devices_est")


# Reference SQL for DuckDB over the raw tracker table ``gps_log``.
GPS_PARSED_SQL = """
    WITH s AS (
        SELECT file_name, "offset", line,
               CASE WHEN line = '' THEN ['']
                    WHEN rtrim(line, chr(9)) = '' THEN []::VARCHAR[]
                    ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f
        FROM gps_log
    ), t AS (
        SELECT *, f[1] AS imei, f[2] AS raw_time,
               CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS time,
               CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS lat,
               CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS lon
        FROM s
    )
    SELECT *, CASE WHEN len(f) < 4 THEN 'too_few_fields'
                   WHEN time IS NULL OR lat IS NULL OR lon IS NULL THEN 'bad_number'
                   WHEN length(raw_time) < 9 THEN 'short_time' END AS reason
    FROM t
"""

GPS_POINTS_SQL = f"""
    SELECT file_name, "offset", imei, time, lat, lon, substr(raw_time, 1, 9) AS period_key
    FROM ({GPS_PARSED_SQL}) WHERE reason IS NULL
"""

GPS_MALFORMED_LINES_SQL = f"""
    SELECT file_name, "offset", line, reason FROM ({GPS_PARSED_SQL}) WHERE reason IS NOT NULL
"""

PROXIMITY_POINTS_SQL = f"""
    SELECT imei, lat * lon AS score, time, lat * lon + time AS score_plus_time
    FROM ({GPS_POINTS_SQL}) WHERE lat * lon <= 100
"""

PROXIMITY_DEVICES_SQL = f"SELECT DISTINCT imei FROM ({PROXIMITY_POINTS_SQL})"

DEVICE_DAILY_SUMMARY_SQL = f"""
    SELECT imei, CAST(to_timestamp(time) AT TIME ZONE 'UTC' AS DATE) AS day, CAST(count(*) AS BIGINT) AS n_points,
           min(time) AS first_time, max(time) AS last_time, min(lat) AS min_lat, max(lat) AS max_lat,
           min(lon) AS min_lon, max(lon) AS max_lon
    FROM ({GPS_POINTS_SQL}) WHERE time BETWEEN 946684800 AND 4102444799
    GROUP BY 1, 2
"""

CONFLICTING_FIXES_SQL = f"""
    SELECT imei, time, CAST(count(DISTINCT (lat, lon)) AS BIGINT) AS n_positions, CAST(count(*) AS BIGINT) AS n_rows
    FROM ({GPS_POINTS_SQL}) GROUP BY imei, time HAVING count(DISTINCT (lat, lon)) >= 2
"""

GRID_DENSITY_SQL = f"""
    SELECT CAST(floor(lat / 1000) AS BIGINT) AS cell_lat, CAST(floor(lon / 1000) AS BIGINT) AS cell_lon,
           CAST(count(*) AS BIGINT) AS n_points, CAST(count(DISTINCT imei) AS BIGINT) AS n_devices
    FROM ({GPS_POINTS_SQL}) GROUP BY 1, 2
"""

LATE_GPS_POINTS_SQL = f"""
    SELECT * FROM (
        SELECT file_name, "offset", imei, time,
               CAST(to_timestamp(time) AT TIME ZONE 'UTC' AS DATE) AS point_day,
               CAST(regexp_extract(file_name, '(^|/)([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})(/|$)', 2) AS DATE) AS file_day,
               CAST(date_diff('day', CAST(to_timestamp(time) AT TIME ZONE 'UTC' AS DATE),
                    CAST(regexp_extract(file_name, '(^|/)([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})(/|$)', 2) AS DATE)) AS INTEGER) AS days_late
        FROM ({GPS_POINTS_SQL}) WHERE time BETWEEN 946684800 AND 4102444799
    ) WHERE days_late >= 1
"""

DEVICE_TRACKS_SQL = """
    WITH f AS (
        SELECT CASE WHEN line = '' THEN [''] ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f FROM gps_log
    ), p AS (
        SELECT f[1] AS imei, f[5] AS flag,
               CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') AND length(f[2]) >= 9 THEN TRY_CAST(f[2] AS BIGINT) END AS t,
               CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS lat,
               CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS lon,
               CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+') THEN TRY_CAST(f[6] AS BIGINT) END AS altitude,
               CASE WHEN regexp_full_match(f[7], '[+-]?[0-9]+') THEN TRY_CAST(f[7] AS BIGINT) END AS speed,
               CASE WHEN regexp_full_match(f[8], '[+-]?[0-9]+') THEN TRY_CAST(f[8] AS BIGINT) END AS heading
        FROM f WHERE len(f) >= 4
    ), s AS (
        SELECT * REPLACE (CASE WHEN t BETWEEN 946684800000 AND 4102444799999 THEN t // 1000 ELSE t END AS t)
        FROM p WHERE t IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
    )
    SELECT imei, t AS time, lat, lon, altitude, speed, heading FROM s
    WHERE t BETWEEN 946684800 AND 4102444799 AND flag IS DISTINCT FROM 'V' AND NOT (lat = 0 AND lon = 0)
    QUALIFY row_number() OVER (PARTITION BY imei, t ORDER BY lat, lon, altitude NULLS LAST, speed NULLS LAST, heading NULLS LAST) = 1
"""

DEVICE_TRIPS_SQL = f"""
    WITH pos AS (
        SELECT imei, time, lat, lon FROM (
            SELECT imei, time, lat, lon, row_number() OVER (PARTITION BY imei, time ORDER BY lat, lon) AS rn
            FROM ({GPS_POINTS_SQL})) WHERE rn = 1
    ), b AS (
        SELECT *, CASE WHEN lag(time) OVER w IS NULL OR time - lag(time) OVER w > 60 THEN 1 ELSE 0 END AS brk,
               sqrt(power(CAST(lat AS DOUBLE) - lag(lat) OVER w, 2) + power(CAST(lon AS DOUBLE) - lag(lon) OVER w, 2)) AS step
        FROM pos WINDOW w AS (PARTITION BY imei ORDER BY time)
    ), s AS (
        SELECT *, sum(brk) OVER (PARTITION BY imei ORDER BY time ROWS UNBOUNDED PRECEDING) AS sid FROM b
    )
    SELECT imei, min(time) AS start_time, max(time) AS end_time, CAST(count(*) AS BIGINT) AS n_points,
           coalesce(sum(CASE WHEN brk = 1 THEN 0 ELSE step END), 0) AS path_length
    FROM s GROUP BY imei, sid HAVING max(time) - min(time) >= 30
"""

LATEST_DEVICE_POSITIONS_SQL = f"""
    SELECT imei, time, lat, lon FROM (
        SELECT imei, time, lat, lon, row_number() OVER (PARTITION BY imei ORDER BY time DESC, lat, lon) AS rn
        FROM ({GPS_POINTS_SQL}))
    WHERE rn = 1
"""

DEVICE_STOPS_SQL = f"""
    WITH pos AS (
        SELECT imei, time, lat, lon FROM (
            SELECT imei, time, lat, lon, row_number() OVER (PARTITION BY imei, time ORDER BY lat, lon) AS rn
            FROM ({GPS_POINTS_SQL})) WHERE rn = 1
    ), b AS (
        SELECT *, CASE WHEN lag(time) OVER w IS NULL OR time - lag(time) OVER w > 60 THEN 1 ELSE 0 END AS brk
        FROM pos WINDOW w AS (PARTITION BY imei ORDER BY time)
    ), s AS (
        SELECT *, sum(brk) OVER (PARTITION BY imei ORDER BY time ROWS UNBOUNDED PRECEDING) AS sid FROM b
    ), trips AS (
        SELECT imei, min(time) AS start_time, max(time) AS end_time,
               arg_min(lat, time) AS first_lat, arg_min(lon, time) AS first_lon,
               arg_max(lat, time) AS last_lat, arg_max(lon, time) AS last_lon
        FROM s GROUP BY imei, sid
    ), n AS (
        SELECT imei, end_time AS stop_start, last_lat AS lat, last_lon AS lon,
               lead(start_time) OVER w AS stop_end, lead(first_lat) OVER w AS nlat, lead(first_lon) OVER w AS nlon
        FROM trips WINDOW w AS (PARTITION BY imei ORDER BY start_time)
    )
    SELECT imei, stop_start, stop_end, stop_end - stop_start AS duration, lat, lon,
           sqrt(power(CAST(nlat AS DOUBLE) - lat, 2) + power(CAST(nlon AS DOUBLE) - lon, 2)) AS moved
    FROM n WHERE stop_end IS NOT NULL
"""

TRIP_FLOWS_SQL = f"""
    WITH trips AS ({DEVICE_TRIPS_SQL}), pos AS (
        SELECT imei, time, min((lat, lon)) AS at FROM ({GPS_POINTS_SQL}) GROUP BY imei, time
    )
    SELECT CAST(floor(a.at[1] / 5000) AS BIGINT) AS from_lat, CAST(floor(a.at[2] / 5000) AS BIGINT) AS from_lon,
           CAST(floor(b.at[1] / 5000) AS BIGINT) AS to_lat, CAST(floor(b.at[2] / 5000) AS BIGINT) AS to_lon,
           CAST(count(*) AS BIGINT) AS n_trips, CAST(count(DISTINCT imei) AS BIGINT) AS n_devices
    FROM trips JOIN pos a USING (imei) JOIN pos b USING (imei)
    WHERE a.time = start_time AND b.time = end_time
    GROUP BY 1, 2, 3, 4
"""

"""Jobs over vehicle tracker logs (``gps_log``) and watch cases (``watch_cases``).

Every function takes a session and the folder holding the tables and
returns a DataFrame; jobs named ``run_*`` also write their results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skein.operators import comovement as C
from skein.operators import encounters as E
from skein.operators import graph as G
from skein.operators import tracks as K
from skein.session import checkpoint_root, materialize
from skein.sources.sinks import write_tsv
from skein.sources.tables import read_table


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "gps_log")


def _cases(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "watch_cases")


def _points(spark: SparkSession, root: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return K.gps_points(_log(spark, root), keep=keep)


def gps_points(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Typed points of the well-formed tracker lines, with their period key."""
    return K.gps_points(_log(spark, root), strict=strict)


def gps_malformed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Tracker lines that cannot be read, with the reason for each."""
    return K.gps_malformed_lines(_log(spark, root))


def run_gps_points(spark: SparkSession, root: str, out: str, quarantine: str, strict: bool = False) -> None:
    """Write the typed points to ``out`` and the malformed lines to ``quarantine`` (Parquet)."""
    log = _log(spark, root)
    if not strict:
        K.gps_malformed_lines(log).write.mode("errorifexists").parquet(quarantine)
    K.gps_points(log, strict=strict).write.mode("errorifexists").parquet(out)


def proximity_points(spark: SparkSession, root: str) -> DataFrame:
    """Points whose signed proximity score to a target fixed at (0, 0) is at most 100."""
    return K.proximity_points(_points(spark, root))


def run_proximity_points(spark: SparkSession, root: str, out: str, quarantine: str | None = None,
                         strict: bool = False) -> None:
    """Write ``imei<TAB>score<TAB>time<TAB>score+time`` lines grouped and ordered by imei.

    Time breaks ties, so the range partitioning of the sort can split a
    device id shared by many units over several tasks.
    """
    log = _log(spark, root)
    if quarantine and not strict:
        K.gps_malformed_lines(log).write.mode("errorifexists").parquet(quarantine)
    near = K.proximity_points(K.gps_points(log, strict=strict, keep=()))
    write_tsv(near, ["imei", "score", "time", "score_plus_time"], out, order_by=["imei", "time", "score"])


def proximity_devices(spark: SparkSession, root: str) -> DataFrame:
    """Devices with at least one point passing the proximity filter."""
    return K.proximity_devices(K.proximity_points(_points(spark, root)))


def device_tracks(spark: SparkSession, root: str) -> DataFrame:
    """The clean track table: one fix per device and second, with altitude, speed and heading."""
    return K.device_tracks(_log(spark, root))


def target_encounters(spark: SparkSession, root: str) -> DataFrame:
    """Devices that came near a watched vehicle, matched by the target's fix nearest in time."""
    tracks = materialize(device_tracks(spark, root).select("imei", "time", "lat", "lon"), "target_encounters")
    return E.target_encounters(tracks, _cases(spark, root))


def device_trips(spark: SparkSession, root: str) -> DataFrame:
    """Each device's trips, split at reporting gaps over 60 s, of at least 30 s, with their path length."""
    return K.device_trips(_points(spark, root))


def trip_flows(spark: SparkSession, root: str, cell: int = 5000) -> DataFrame:
    """How many trips lead from each grid cell to each other: the origin-destination matrix for traffic planning."""
    return K.trip_flows(_points(spark, root), cell)


def device_stops(spark: SparkSession, root: str) -> DataFrame:
    """The stops between consecutive trips of each device, with where and how long."""
    return K.device_stops(_points(spark, root))


def device_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per device and UTC day: number of fixes, first and last time and bounding box."""
    return K.device_daily_summary(_points(spark, root))


def conflicting_fixes(spark: SparkSession, root: str) -> DataFrame:
    """Device and time pairs reported with more than one position."""
    return K.conflicting_fixes(_points(spark, root))


def late_gps_points(spark: SparkSession, root: str) -> DataFrame:
    """Points found in an upload file of a later day than the day they were recorded."""
    return K.late_gps_points(_points(spark, root, keep=("file_name", "offset")))


def grid_density(spark: SparkSession, root: str, cell: int = 1000) -> DataFrame:
    """Point and device counts per square grid cell of side ``cell``, for heat maps."""
    return K.grid_density(_points(spark, root), cell)


def approx_daily_devices(spark: SparkSession, root: str) -> DataFrame:
    """A sketch estimate of the distinct reporting devices per UTC day."""
    return K.approx_daily_devices(_points(spark, root))


def _search(spark: SparkSession, root: str) -> C.CompanionSearch:
    return C.CompanionSearch(_points(spark, root, keep=("file_name", "offset")), _cases(spark, root))


def target_ride_periods(spark: SparkSession, root: str) -> DataFrame:
    """For each watch case, the target's ride periods per day, cut at gaps over 60 s."""
    return _search(spark, root).periods.select("case_id", "day_key", "start_time", "end_time", "n_points")


def points_in_target_rides(spark: SparkSession, root: str) -> DataFrame:
    """Other devices' points inside one of the target's ride periods, once per case."""
    return _search(spark, root).candidates


def points_near_target(spark: SparkSession, root: str) -> DataFrame:
    """Points inside the target's rides within 100 units of the target at the same second."""
    return _search(spark, root).near


def co_travel_segments(spark: SparkSession, root: str) -> DataFrame:
    """Segments of at least 30 s of each device's points near the target, per case."""
    return _search(spark, root).segments


def companion_devices(spark: SparkSession, root: str) -> DataFrame:
    """One row per case and device that travelled with the target, with time spent together."""
    return _search(spark, root).companions


def run_companion_devices(spark: SparkSession, root: str, out: str) -> DataFrame:
    """The whole companion job: raw tracker files and watch cases in, three tables out.

    Writes ``<out>/quarantine`` (malformed lines), ``<out>/segments`` (ordered
    by case, device and start) and ``<out>/companions``; returns the stored
    companions table.  Segments are written once and the companions are
    summed from the written segments, so the search runs a single time.
    """
    log = _log(spark, root)
    K.gps_malformed_lines(log).write.mode("errorifexists").parquet(f"{out}/quarantine")
    search = C.CompanionSearch(K.gps_points(log), _cases(spark, root))
    search.segments.orderBy("case_id", "imei", "start_time").write.mode("errorifexists").parquet(f"{out}/segments")
    segments = spark.read.parquet(f"{out}/segments")
    C.companion_devices(segments).write.mode("errorifexists").parquet(f"{out}/companions")
    return spark.read.parquet(f"{out}/companions")


def co_travel_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Device pairs reported close together at the same second at least three times."""
    return G.co_travel_pairs(_points(spark, root))


def convoy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Convoys: connected components of the co-travel pair graph."""
    checkpoint_root(spark)
    return G.convoy_groups(G.co_travel_pairs(_points(spark, root)))


def multi_hop_companions(spark: SparkSession, root: str) -> DataFrame:
    """For each case, devices linked to the target through chains of co-travel, with the hops."""
    checkpoint_root(spark)
    return G.multi_hop_companions(G.co_travel_pairs(_points(spark, root)), _cases(spark, root))

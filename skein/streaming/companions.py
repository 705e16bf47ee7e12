"""The companion search kept current while tracker files land.

Files arrive late and in any order, and a late point can change what was found
before: it may extend, join or remove a target's rides.  But rides, and the
points near a target, never depend on another ride day.  So the job keeps

* ``points``: all well-formed points, by ride day and micro-batch,
* ``near``: per case and ride day, when each device was near the target,
* ``companions``: the result after each micro-batch, and
* ``quarantine``: malformed lines, by micro-batch.

A micro-batch adds its points and then searches only the days that it touched,
from all their points.  Segments may cross a day's end, so they are cut from the
times of all days, which are few beside the points.  Every table is overwritten
by day or batch id: a batch that runs again after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skein.operators import comovement as C
from skein.operators import tracks as K
from skein.session import recorded_scratch, remove_scratch, scratch_dir
from skein.sources.batches import read_latest_batch, write_batch, write_batches
from skein.sources.tables import read_table
from skein.streaming.sources import table_as_stream

POINTS_SCHEMA = "file_name string, offset bigint, imei string, time bigint, lat bigint, lon bigint, ride_day int, batch_id bigint"
NEAR_SCHEMA = "case_id bigint, imei string, time bigint, ride_day int"
COMPANIONS_SCHEMA = "case_id bigint, imei string, n_segments bigint, total_seconds bigint, first_time bigint, last_time bigint"
#: Last ride day that is kept apart; impossible times (other units, broken clocks) share the day -1.
LAST_DAY = 50_000


def _ride_day(time: str) -> Column:
    day = C.day_key(time)
    return F.when(day.between(0, LAST_DAY), day).otherwise(-1).cast("int")


def companion_batch(cases: DataFrame, out: str):
    """The ``foreachBatch`` function that adds tracker lines to the search below ``out``."""

    def run(lines: DataFrame, batch_id: int) -> None:
        spark, number = lines.sparkSession, F.lit(batch_id).cast("bigint").alias("batch_id")
        lines = lines.persist()
        try:
            write_batch(K.gps_malformed_lines(lines), f"{out}/quarantine", batch_id)
            points = K.gps_points(lines).select("file_name", "offset", "imei", "time", "lat", "lon", _ride_day("time").alias("ride_day"), number)
            write_batches(points, f"{out}/points", "ride_day", "batch_id")
        finally:
            lines.unpersist()
        stored = spark.read.schema(POINTS_SCHEMA).parquet(f"{out}/points")
        # At most one row for each calendar day.
        days = [r.ride_day for r in stored.where(F.col("batch_id") == batch_id).select("ride_day").distinct().collect()]
        with recorded_scratch() as made:
            if days:
                near = C.CompanionSearch(stored.where(F.col("ride_day").isin(days)), cases).near
                times = near.select("case_id", "imei", "time", _ride_day("time").alias("ride_day")).distinct()
                # An empty row for each day replaces what was near before on days where nothing is now.
                searched = spark.createDataFrame([(None, None, None, d) for d in days], NEAR_SCHEMA)
                write_batches(times.unionByName(searched), f"{out}/near", "ride_day")
            found = C.companion_devices(C.co_travel_segments(_near(spark, out)))
            write_batch(found, f"{out}/companions", batch_id)
        remove_scratch(spark, made)

    return run


def _near(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(NEAR_SCHEMA).parquet(f"{out}/near").where("case_id is not null")


def start_companion_search(lines: DataFrame, cases: DataFrame, out: str, checkpoint: str, trigger: str = "1 minute",
                           available_now: bool = False) -> StreamingQuery:
    """Keep the companions of ``cases`` below ``out`` current with a stream of tracker ``lines``.

    ``checkpoint`` records the files taken, so a restarted search neither loses
    a file nor takes one twice.  ``cases`` should not change between restarts;
    a new case is searched on the days that arrive after it.
    """
    writer = lines.writeStream.foreachBatch(companion_batch(cases, out)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def read_companions(spark: SparkSession, out: str) -> DataFrame:
    """The companions after the latest micro-batch: one row per case and device."""
    return read_latest_batch(spark, f"{out}/companions", COMPANIONS_SCHEMA)


def companion_devices_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Companions of all watch cases, from the tracker log streamed as files; the stored table."""
    out = out or scratch_dir(spark, "companion_devices_stream")
    start_companion_search(table_as_stream(spark, root, "gps_log"), read_table(spark, root, "watch_cases"), f"{out}/search",
                           f"{out}/checkpoint", available_now=True).awaitTermination()
    return read_companions(spark, f"{out}/search")

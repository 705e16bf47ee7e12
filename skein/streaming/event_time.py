"""Per-minute message counts by creation time, closed by a watermark.

Records are counted in the minute of their own timestamp, not of their
arrival.  The watermark trails the newest timestamp seen by ``lateness``;
a minute is written once the watermark passes its end, and records older
than the watermark are dropped.  State stays bounded: only minutes within
``lateness`` of the newest record are kept open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skein.session import scratch_dir
from skein.streaming.sources import table_as_stream

#: How far behind the newest record a record may be and still be counted.
DEFAULT_LATENESS = "10 minutes"


def event_time_counts(records: DataFrame, lateness: str = DEFAULT_LATENESS, length: str = "1 minute") -> DataFrame:
    """``window_start, window_end, value, n`` per minute of creation time, with a watermark."""
    return (
        records.withWatermark("timestamp", lateness)
        .groupBy(F.window("timestamp", length).alias("w"), "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "value", "n")
    )


def start_event_time_counts(records: DataFrame, path: str, checkpoint: str, lateness: str = DEFAULT_LATENESS,
                            trigger: str = "10 seconds", available_now: bool = False) -> StreamingQuery:
    """Append each closed minute's counts to the Parquet folder ``path``."""
    writer = (
        event_time_counts(records, lateness).writeStream.outputMode("append").format("parquet")
        .option("path", path).option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def message_event_time_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Closed per-minute counts of the streamed records table."""
    out = out or scratch_dir(spark, "message_event_time_counts")
    start_event_time_counts(table_as_stream(spark, root, "topic_messages"), f"{out}/counts", f"{out}/checkpoint",
                            available_now=True).awaitTermination()
    return spark.read.schema("window_start timestamp, window_end timestamp, value string, n bigint").parquet(f"{out}/counts")

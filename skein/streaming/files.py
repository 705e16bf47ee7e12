"""Running results over files as they land in a watched folder.

Each job is a streaming aggregation whose state lives in Spark's state
store under the query checkpoint; every micro-batch emits the keys it
changed (update mode) and stores them as a batch of a table, where the newest
row of each key counts, so a batch costs work in proportion to what it changed.  A restart resumes from the checkpoint: files already
taken are not read again and counts are not lost.

* :func:`start_word_count` keeps word counts over line files,
* :func:`start_traffic_totals` keeps per-phone traffic totals over log
  files and quarantines malformed lines,
* :func:`start_latest_positions` keeps each device's latest position; the
  aggregate is a maximum, so a late file never replaces a newer point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skein.operators import traffic as T
from skein.operators import tracks as K
from skein.operators import words as W
from skein.session import scratch_dir
from skein.sources.batches import newest_rows, read_batches, write_batch
from skein.streaming.sources import table_as_stream

WORDS_SCHEMA = "word string, n bigint"
TOTALS_SCHEMA = "phone string, up_flow bigint, down_flow bigint, sum_flow bigint"
POSITIONS_SCHEMA = "imei string, time bigint, lat bigint, lon bigint"


def _start(result: DataFrame, table: str, schema: str, checkpoint: str,
           trigger: str, available_now: bool) -> StreamingQuery:
    cols = [c.split()[0] for c in schema.split(",")]

    def run(updates: DataFrame, batch_id: int) -> None:
        write_batch(updates.select(*cols), table, batch_id)

    writer = result.writeStream.outputMode("update").foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def read_table(spark: SparkSession, table: str, schema: str, keys: list[str]) -> DataFrame:
    """The current rows of a stored table written by one of these jobs."""
    return newest_rows(read_batches(spark, table, f"{schema}, batch_id bigint"), *keys)


def start_word_count(lines: DataFrame, table: str, checkpoint: str, trigger: str = "10 seconds",
                     available_now: bool = False) -> StreamingQuery:
    """Running word counts of a stream of ``line`` rows, stored in ``table``."""
    return _start(W.word_count(lines), table, WORDS_SCHEMA, checkpoint, trigger, available_now)


def start_traffic_totals(log_lines: DataFrame, table: str, quarantine: str, checkpoint: str,
                         trigger: str = "10 seconds", available_now: bool = False) -> list[StreamingQuery]:
    """Running per-phone totals of a stream of log lines, plus a quarantine of malformed lines.

    Returns the two queries: the totals and the quarantine appender.
    """
    totals = T.traffic_totals(T.traffic_records(log_lines, keep=()))
    q_totals = _start(totals, table, TOTALS_SCHEMA, f"{checkpoint}/totals", trigger, available_now)
    bad = T.traffic_quarantine(log_lines).writeStream.format("parquet").option("path", quarantine).option(
        "checkpointLocation", f"{checkpoint}/quarantine"
    )
    bad = bad.trigger(availableNow=True) if available_now else bad.trigger(processingTime=trigger)
    return [q_totals, bad.start()]


def latest_positions(points: DataFrame) -> DataFrame:
    """Per imei the largest time and, at that time, the smallest ``(lat, lon)``.

    One maximum over ``(time, ~lat, ~lon)``: bitwise negation reverses the
    order of any bigint without overflow, so the largest key has the largest
    time and then the smallest coordinates.
    """
    key = F.struct("time", F.bitwise_not("lat").alias("nlat"), F.bitwise_not("lon").alias("nlon"))
    return points.groupBy("imei").agg(F.max(key).alias("_k")).select(
        "imei", F.col("_k.time").alias("time"),
        F.bitwise_not("_k.nlat").alias("lat"), F.bitwise_not("_k.nlon").alias("lon"),
    )


def start_latest_positions(gps_lines: DataFrame, table: str, checkpoint: str, trigger: str = "10 seconds",
                           available_now: bool = False) -> StreamingQuery:
    """Each device's latest position from a stream of tracker lines, upserted into ``table``."""
    return _start(latest_positions(K.gps_points(gps_lines, keep=())), table, POSITIONS_SCHEMA, checkpoint,
                  trigger, available_now)


def word_count_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Running word counts over the text lines table streamed as files; the stored result."""
    out = out or scratch_dir(spark, "word_count_stream")
    start_word_count(table_as_stream(spark, root, "corpus_lines"), f"{out}/words", f"{out}/checkpoint",
                     available_now=True).awaitTermination()
    return read_table(spark, f"{out}/words", WORDS_SCHEMA, ["word"])


def traffic_totals_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Running per-phone totals over the traffic log streamed as files; the stored result."""
    out = out or scratch_dir(spark, "traffic_totals_stream")
    for q in start_traffic_totals(table_as_stream(spark, root, "flow_log"), f"{out}/totals", f"{out}/quarantine",
                                  f"{out}/checkpoint", available_now=True):
        q.awaitTermination()
    return read_table(spark, f"{out}/totals", TOTALS_SCHEMA, ["phone"])


def latest_device_positions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each device's latest position over the tracker log streamed as files; the stored table."""
    out = out or scratch_dir(spark, "latest_device_positions")
    start_latest_positions(table_as_stream(spark, root, "gps_log"), f"{out}/positions", f"{out}/checkpoint",
                           available_now=True).awaitTermination()
    return read_table(spark, f"{out}/positions", POSITIONS_SCHEMA, ["imei"])

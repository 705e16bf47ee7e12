"""Streaming message counts and exactly-once landing of message records.

:func:`start_message_counts` runs one query whose every micro-batch is read
once, kept in memory and fed to three outputs:

* ``batch_counts``: counts per value in ten-second windows,
* ``sliding_counts``: counts per value in thirty-second windows every ten,
* ``running_counts``: the cumulative count of every value seen so far.

All three store what a batch adds, summed on read (:func:`read_window_counts`,
:func:`read_running_counts`).  Each output is overwritten by batch id, and the
query checkpoint records offsets and committed batches, so a stop and restart
neither loses nor repeats records.

:func:`start_running_counts` keeps the cumulative counts in the checkpointed
state store instead and reports all of them with every batch.

:func:`start_landing` appends each new record to a stored table once,
dropping replays by (topic, partition, offset) with streaming deduplication.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skein.operators import messages as M
from skein.session import scratch_dir
from skein.sources.batches import read_batches, read_latest_batch, write_batch
from skein.streaming.sources import table_as_stream

BATCH_INTERVAL = "10 seconds"
RUNNING_SCHEMA = "value string, n bigint"
WINDOW_SCHEMA = "window_start timestamp, window_end timestamp, value string, n bigint"
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
WINDOW_KEYS = ["window_start", "window_end", "value"]


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, so that it may outgrow an executor's memory."""
    before = spark.conf.get(STATE_PROVIDER, None)
    spark.conf.set(STATE_PROVIDER, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(STATE_PROVIDER, before) if before else spark.conf.unset(STATE_PROVIDER)


def message_counts_batch(out: str, show_rows: int = 10):
    """The ``foreachBatch`` function that feeds one micro-batch to the three outputs."""

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.select("value", "timestamp").persist()
        try:
            write_batch(M.batch_counts(batch), f"{out}/batch_counts", batch_id)
            write_batch(M.sliding_counts(batch), f"{out}/sliding_counts", batch_id)
            write_batch(M.running_counts(batch), f"{out}/running_counts", batch_id)
            if show_rows:
                # The first rows of each output for this batch, as a console report.
                for name in ("batch_counts", "sliding_counts"):
                    spark.read.parquet(f"{out}/{name}/batch_id={batch_id}").show(show_rows, truncate=False)
                read_running_counts(spark, f"{out}/running_counts").show(show_rows, truncate=False)
        finally:
            batch.unpersist()

    return run


def start_message_counts(records: DataFrame, out: str, checkpoint: str, trigger: str | None = BATCH_INTERVAL,
                         available_now: bool = False, show_rows: int = 10) -> StreamingQuery:
    """Start the three message counts over the streaming ``records``.

    ``trigger`` is the micro-batch interval; ``available_now`` instead
    processes what is available and stops, for finite input.
    """
    writer = records.writeStream.foreachBatch(message_counts_batch(out, show_rows)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def stop_gracefully(*queries: StreamingQuery) -> None:
    """Let each query finish the input it has available, then stop it."""
    for q in queries:
        q.processAllAvailable()
        q.stop()


def read_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored window counts over all batches: ``window_start, window_end, value, n``."""
    return _summed(read_batches(spark, folder, f"{WINDOW_SCHEMA}, batch_id bigint"), *WINDOW_KEYS)


def read_running_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored counts of each value over all batches: ``value, n``."""
    return _summed(read_batches(spark, folder, f"{RUNNING_SCHEMA}, batch_id bigint"), "value")


def _summed(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.sum("n").alias("n"))


def start_running_counts(records: DataFrame, out: str, checkpoint: str, trigger: str = BATCH_INTERVAL,
                         available_now: bool = False, show_rows: int = 10) -> StreamingQuery:
    """Count every message value since the stream began, in the checkpointed state of one streaming aggregate.

    Each batch reports all values seen so far, idle ones too: the report is
    stored below ``out`` and its first ``show_rows`` rows are printed.
    """

    def report(counts: DataFrame, batch_id: int) -> None:
        write_batch(counts, out, batch_id)
        if show_rows:
            read_latest_batch(counts.sparkSession, out, RUNNING_SCHEMA).show(show_rows, truncate=False)

    writer = M.running_counts(records).writeStream.outputMode("complete").foreachBatch(report).option("checkpointLocation", checkpoint)
    with state_on_disk(records.sparkSession):
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)).start()


def run_message_counts(spark: SparkSession, root: str, out: str | None = None, show_rows: int = 0) -> str:
    """Stream the landed records table through the three counts until all is processed; returns ``out``."""
    out = out or scratch_dir(spark, "message_counts")
    query = start_message_counts(
        table_as_stream(spark, root, "topic_messages"), f"{out}/results", f"{out}/checkpoint",
        available_now=True, show_rows=show_rows,
    )
    query.awaitTermination()
    return f"{out}/results"


def message_batch_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts per value in ten-second windows, from the streamed records."""
    return read_window_counts(spark, f"{run_message_counts(spark, root)}/batch_counts")


def message_sliding_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts per value over thirty seconds every ten, from the streamed records."""
    return read_window_counts(spark, f"{run_message_counts(spark, root)}/sliding_counts")


def message_running_counts(spark: SparkSession, root: str, out: str | None = None, show_rows: int = 10) -> DataFrame:
    """The last report of the cumulative counts per value after the whole stream."""
    out = out or scratch_dir(spark, "message_running_counts")
    start_running_counts(table_as_stream(spark, root, "topic_messages"), f"{out}/reports", f"{out}/checkpoint",
                         available_now=True, show_rows=show_rows).awaitTermination()
    return read_latest_batch(spark, f"{out}/reports", RUNNING_SCHEMA)


# --- Landing -----------------------------------------------------------------

LANDED_SCHEMA = "topic string, partition int, offset bigint, key string, value string, timestamp timestamp"


def start_landing(records: DataFrame, table: str, checkpoint: str, trigger: str | None = BATCH_INTERVAL,
                  available_now: bool = False) -> StreamingQuery:
    """Start landing ``records`` into the Parquet table ``table`` once per (topic, partition, offset).

    Streaming deduplication keeps the ids already landed in the checkpointed
    state store, so a replayed record is dropped whenever it comes back, and
    each micro-batch costs work in proportion to its own size.  There is no
    watermark: late records are kept however old they are.  The file sink
    commits each batch exactly once through its metadata log, so a stop and
    restart neither loses nor repeats a row.
    """
    landed = records.select(*M.RECORD_ID, "key", "value", "timestamp").dropDuplicates(M.RECORD_ID)
    writer = (
        landed.writeStream.format("parquet").outputMode("append")
        .option("path", table).option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    with state_on_disk(records.sparkSession):
        return writer.start()


def read_landed(spark: SparkSession, table: str) -> DataFrame:
    """The landed records: ``topic, partition, offset, key, value, timestamp``."""
    return spark.read.schema(LANDED_SCHEMA).parquet(table)


def message_landing(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land the streamed records table once per record and return the landed table."""
    out = out or scratch_dir(spark, "message_landing")
    query = start_landing(table_as_stream(spark, root, "topic_messages"), f"{out}/landed", f"{out}/checkpoint",
                          available_now=True)
    query.awaitTermination()
    return read_landed(spark, f"{out}/landed")

"""Message-topic records: windowed counts, audits and per-sender sessions.

Records are ``topic, partition, offset, key, value, timestamp`` as landed
from the message topics.  A record is identified by (topic, partition,
offset); the same record can be landed twice after a restart.

The message counts use the whole value as the key, compared exactly (case,
spaces and Unicode matter) with null as a value of its own.  The same
functions serve batch tables and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skein.functions.fields import floor_div
from skein.operators.sessions import sessionize
from skein.operators.sketches import distinct_counts, frequent_items

RECORD_ID = ["topic", "partition", "offset"]

#: Batch interval, window length and slide of the message counts.
BATCH_WINDOW = "10 seconds"
SLIDING_WINDOW = "30 seconds"
SLIDE = "10 seconds"


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); replays are exact copies, so any one is kept."""
    return records.dropDuplicates(RECORD_ID)


def subscribe(records: DataFrame, topics: str = "chat.lobby,chat.support") -> DataFrame:
    """Rows of the listed topics: ``topic, partition, offset, key, value``.

    ``topics`` is split on commas; names match exactly, untrimmed.
    """
    names = topics.split(",")
    return records.where(F.col("topic").isin(names)).select(
        "topic", "partition", "offset", F.col("key").cast("string"), F.col("value").cast("string")
    )


def windowed_counts(records: DataFrame, length: str, slide: str | None = None, ts: str = "timestamp") -> DataFrame:
    """``window_start, window_end, value, n`` for epoch-aligned windows of ``length`` every ``slide``."""
    w = F.window(ts, length, slide) if slide else F.window(ts, length)
    return (
        records.groupBy(w.alias("w"), "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "value", "n")
    )


def batch_counts(records: DataFrame) -> DataFrame:
    """Counts per value in consecutive ten-second windows."""
    return windowed_counts(records, BATCH_WINDOW)


def sliding_counts(records: DataFrame) -> DataFrame:
    """Counts per value over thirty-second windows every ten seconds.

    Each record is counted once, in its ten seconds; a window adds up three of
    these counts.
    """
    shifts = F.array(*[F.expr(f"interval {s} seconds") for s in (0, 10, 20)])
    panes = batch_counts(records).withColumn("window_start", F.explode(F.transform(shifts, lambda s: F.col("window_start") - s)))
    end = (F.col("window_start") + F.expr(f"interval {SLIDING_WINDOW}")).alias("window_end")
    return panes.groupBy("window_start", "value").agg(F.sum("n").alias("n")).select("window_start", end, "value", "n")


def running_counts(records: DataFrame) -> DataFrame:
    """``value, n``: all rows carrying each value."""
    return records.groupBy("value").agg(F.count(F.lit(1)).alias("n"))


def partition_offset_audit(records: DataFrame) -> DataFrame:
    """Per topic partition: rows, distinct offsets, replays, offset range and missing offsets."""
    per_offset = records.groupBy(*RECORD_ID).agg(F.count(F.lit(1)).alias("c"))
    audit = per_offset.groupBy("topic", "partition").agg(
        F.sum("c").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
    )
    return audit.select(
        "topic", "partition", "n_rows", "n_records",
        (F.col("n_rows") - F.col("n_records")).alias("n_replayed"),
        "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + F.lit(1) - F.col("n_records")).alias("n_missing"),
    )


def late_messages(records: DataFrame, lateness_ms: int = 60_000, block: int = 100_000) -> DataFrame:
    """Records more than ``lateness_ms`` older than a record at a lower offset of their partition.

    The largest earlier timestamp is a running maximum in offset order.  To
    keep a busy partition out of a single task, offsets are cut into blocks
    of ``block``: a window inside each block gives the maximum so far, and the
    maxima of whole earlier blocks come from a small per-block table (one row
    per block) with its own running maximum.
    """
    base = distinct_records(records).select(
        "topic", "partition", "offset", "timestamp",
        F.unix_micros("timestamp").alias("_us"), floor_div("offset", block).alias("_block"),
    )
    in_block = Window.partitionBy("topic", "partition", "_block").orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    recs = base.withColumn("_prev_in_block", F.max("_us").over(in_block))
    blocks = base.groupBy("topic", "partition", "_block").agg(F.max("_us").alias("_block_max"))
    before = Window.partitionBy("topic", "partition").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("topic", "partition", "_block", F.max("_block_max").over(before).alias("_prev_blocks"))
    joined = recs.join(blocks, ["topic", "partition", "_block"])
    prev = F.greatest("_prev_in_block", "_prev_blocks")
    behind_ms = floor_div(prev - F.col("_us"), 1000)
    return (
        joined.withColumn("behind_ms", behind_ms)
        .where(prev - F.col("_us") > F.lit(lateness_ms * 1000))
        .select("topic", "partition", "offset", "timestamp", "behind_ms")
    )


def sender_sessions(records: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """Sessions per sender key split at silences over ``gap_seconds``.

    Output ``key, session_start, session_end, n_messages``; replays count once
    and records without a key are ignored.
    """
    per_instant = (
        distinct_records(records)
        .where(F.col("key").isNotNull())
        .groupBy("key", F.unix_micros("timestamp").alias("_us"))
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    sessions = sessionize(per_instant, ["key"], "_us", gap_seconds * 1_000_000, bucket=3_600_000_000, weight="_c")
    return sessions.select(
        "key",
        F.timestamp_micros("start_time").alias("session_start"),
        F.timestamp_micros("end_time").alias("session_end"),
        F.col("n_points").alias("n_messages"),
    )


def hour_start(ts: str = "timestamp"):
    """The timestamp truncated to its UTC hour, independent of the session time zone."""
    return F.timestamp_seconds(floor_div(F.unix_seconds(F.col(ts)), 3600) * F.lit(3600))


def hourly_top_messages(records: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most frequent values per UTC hour: ``hour_start, rank, value, n``."""
    counts = (
        distinct_records(records)
        .where(F.col("value").isNotNull())
        .groupBy(hour_start().alias("hour_start"), "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("hour_start").orderBy(F.col("n").desc(), F.col("value").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= F.lit(k))
        .select("hour_start", "rank", "value", "n")
    )


def message_heavy_hitters(records: DataFrame, share: float = 0.01) -> DataFrame:
    """Values carried by at least ``share`` of the distinct non-null records: ``value, n_est``.

    Replays are removed first; the counts then come from bounded
    summaries (:mod:`skein.operators.sketches`).
    """
    values = distinct_records(records).where(F.col("value").isNotNull()).select("value")
    return frequent_items(values, "value", share)


def approx_hourly_senders(records: DataFrame) -> DataFrame:
    """``hour_start, n_senders_est``: HyperLogLog estimate of distinct keys per UTC hour."""
    keyed = records.where(F.col("key").isNotNull()).withColumn("hour_start", hour_start())
    return distinct_counts(keyed, ["hour_start"], "key", "n_senders_est")


# Reference SQL for DuckDB over the landed table ``topic_messages``.
PARTITION_OFFSET_AUDIT_SQL = """
    SELECT topic, "partition", CAST(count(*) AS BIGINT) AS n_rows,
           CAST(count(DISTINCT "offset") AS BIGINT) AS n_records,
           CAST(count(*) - count(DISTINCT "offset") AS BIGINT) AS n_replayed,
           min("offset") AS min_offset, max("offset") AS max_offset,
           CAST(max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS BIGINT) AS n_missing
    FROM topic_messages GROUP BY topic, "partition"
"""

TOPIC_SUBSCRIPTION_SQL = """
    SELECT topic, "partition", "offset", key, value FROM topic_messages
    WHERE topic IN ('chat.lobby', 'chat.support')
"""

MESSAGE_RUNNING_COUNTS_SQL = """
    SELECT value, CAST(count(*) AS BIGINT) AS n FROM topic_messages GROUP BY value
"""

_DISTINCT_RECORDS_SQL = """
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset") AS rn FROM topic_messages)
    WHERE rn = 1
"""

SENDER_SESSIONS_SQL = f"""
    WITH r AS (SELECT key, timestamp FROM ({_DISTINCT_RECORDS_SQL}) WHERE key IS NOT NULL),
    b AS (
        SELECT *, CASE WHEN lag(timestamp) OVER w IS NULL
                        OR epoch_us(timestamp) - epoch_us(lag(timestamp) OVER w) > 300000000 THEN 1 ELSE 0 END AS brk
        FROM r WINDOW w AS (PARTITION BY key ORDER BY timestamp)
    ), s AS (SELECT *, sum(brk) OVER (PARTITION BY key ORDER BY timestamp ROWS UNBOUNDED PRECEDING) AS sid FROM b)
    SELECT key, min(timestamp) AS session_start, max(timestamp) AS session_end, CAST(count(*) AS BIGINT) AS n_messages
    FROM s GROUP BY key, sid
"""

LATE_MESSAGES_SQL = f"""
    SELECT topic, "partition", "offset", timestamp, CAST((epoch_us(prev) - epoch_us(timestamp)) // 1000 AS BIGINT) AS behind_ms
    FROM (SELECT *, max(timestamp) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
          FROM ({_DISTINCT_RECORDS_SQL}))
    WHERE epoch_us(prev) - epoch_us(timestamp) > 60000000
"""

HOURLY_TOP_MESSAGES_SQL = f"""
    SELECT hour_start, CAST(rank AS INTEGER) AS rank, value, n FROM (
        SELECT hour_start, value, n, row_number() OVER (PARTITION BY hour_start ORDER BY n DESC, value) AS rank
        FROM (SELECT date_trunc('hour', timestamp) AS hour_start, value, CAST(count(*) AS BIGINT) AS n
              FROM ({_DISTINCT_RECORDS_SQL}) WHERE value IS NOT NULL GROUP BY 1, 2))
    WHERE rank <= 3
"""

MESSAGE_BATCH_COUNTS_SQL = """
    SELECT to_timestamp((epoch_ms(timestamp) // 10000) * 10) AS window_start,
           to_timestamp((epoch_ms(timestamp) // 10000) * 10 + 10) AS window_end,
           value, CAST(count(*) AS BIGINT) AS n
    FROM topic_messages GROUP BY 1, 2, 3
"""

MESSAGE_SLIDING_COUNTS_SQL = """
    SELECT to_timestamp(s) AS window_start, to_timestamp(s + 30) AS window_end, value, CAST(count(*) AS BIGINT) AS n
    FROM (SELECT value, (epoch_ms(timestamp) // 10000) * 10 - 10 * k AS s
          FROM topic_messages, (SELECT unnest([0, 1, 2]) AS k))
    GROUP BY 1, 2, 3
"""

MESSAGE_LANDING_SQL = f"""
    SELECT topic, "partition", "offset", key, value, timestamp FROM ({_DISTINCT_RECORDS_SQL})
"""

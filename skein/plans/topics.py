"""Jobs over records landed from the message topics (``topic_messages``).

Every function takes a session and the folder holding the tables and
returns a DataFrame.  The streaming forms of the message counts live in
:mod:`skein.streaming.messages`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skein.operators import messages as M
from skein.sources.tables import read_table


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "topic_messages")


def topic_subscription(spark: SparkSession, root: str, topics: str = "chat.lobby,chat.support") -> DataFrame:
    """Records of the comma-separated ``topics``, with keys and values as strings."""
    return M.subscribe(_records(spark, root), topics)


def partition_offset_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: rows, distinct offsets, replays, offset range and offsets that never landed."""
    return M.partition_offset_audit(_records(spark, root))


def late_messages(spark: SparkSession, root: str) -> DataFrame:
    """Records more than a minute older than a record at a lower offset of their partition."""
    return M.late_messages(_records(spark, root))


def sender_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each sender's messages grouped into sessions separated by five minutes of silence."""
    return M.sender_sessions(_records(spark, root))


def hourly_top_messages(spark: SparkSession, root: str) -> DataFrame:
    """The three most frequent message values in each UTC hour."""
    return M.hourly_top_messages(_records(spark, root))


def message_heavy_hitters(spark: SparkSession, root: str) -> DataFrame:
    """Message values making up at least 1% of the records, with estimated counts, from bounded summaries."""
    return M.message_heavy_hitters(_records(spark, root))


def approx_hourly_senders(spark: SparkSession, root: str) -> DataFrame:
    """A sketch estimate of the distinct senders in each UTC hour."""
    return M.approx_hourly_senders(_records(spark, root))

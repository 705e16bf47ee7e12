"""Streaming sources: message topics and folders where files land.

The message stream comes from a Kafka-compatible broker in production;
the same records kept as Parquet files are streamed from their folder.
Either way the jobs receive ``topic, partition, offset, key, value,
timestamp`` with string keys and values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_COLUMNS = ["topic", "partition", "offset", "key", "value", "timestamp"]


def topic_options(servers: str, topics: str, starting: str = "latest",
                  max_offsets_per_trigger: int | None = None) -> dict[str, str]:
    """Reader options for a comma-separated topic list.

    Offsets are tracked in the query checkpoint, so a restart resumes where
    the last committed batch ended; ``starting`` only applies to a new
    checkpoint.  ``max_offsets_per_trigger`` caps the records of a batch.
    """
    options = {"kafka.bootstrap.servers": servers, "subscribe": topics, "startingOffsets": starting}
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return options


def topic_stream(spark: SparkSession, servers: str, topics: str, starting: str = "latest",
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Records of the listed topics with keys and values read as strings."""
    reader = spark.readStream.format("kafka")
    for k, v in topic_options(servers, topics, starting, max_offsets_per_trigger).items():
        reader = reader.option(k, v)
    return reader.load().select(
        "topic", "partition", "offset",
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"), "timestamp",
    )


def table_stream(spark: SparkSession, folder: str, schema, glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files of ``folder`` as a stream; each file is taken once, whole.

    ``glob`` narrows the files watched (by name), ``max_files_per_trigger``
    caps how many a batch takes.
    """
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def table_as_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table ``<root>/<name>.parquet`` as a stream, whether it is one file or a folder of part files."""
    schema = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet").schema
    # A file stream takes a single file only through a pattern; this one matches the table's own path alone.
    return table_stream(spark, f"{root.rstrip('/')}/{name}.parque[t]", schema, max_files_per_trigger=max_files_per_trigger)

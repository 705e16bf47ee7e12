"""Jobs over the gateway traffic log (table ``flow_log``).

Every function takes a session and the folder holding the tables and
returns a DataFrame; jobs named ``run_*`` also write their results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.fields import checked_add, checked_sum, date_folder
from skein.operators import traffic as T
from skein.session import scratch_dir
from skein.sources.sinks import write_tsv
from skein.sources.batches import read_batches, write_batches
from skein.sources.tables import read_table


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "flow_log")


def traffic_records(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Typed upload and download byte counts of the well-formed traffic lines."""
    return T.traffic_records(_log(spark, root), strict=strict)


def run_traffic_records(spark: SparkSession, root: str, out: str, quarantine: str, strict: bool = False) -> None:
    """Write the typed records to ``out`` and the malformed lines to ``quarantine`` (Parquet).

    In strict mode nothing is quarantined: the first malformed line fails the job.
    """
    log = _log(spark, root)
    if not strict:
        T.traffic_quarantine(log).write.mode("errorifexists").parquet(quarantine)
    T.traffic_records(log, strict=strict).write.mode("errorifexists").parquet(out)


def traffic_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Traffic lines that cannot be read, with the reason for each."""
    return T.traffic_quarantine(_log(spark, root))


def traffic_totals(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Upload, download and combined bytes per phone over the whole log."""
    return T.traffic_totals(T.traffic_records(_log(spark, root), strict=strict, keep=()))


def run_traffic_totals(spark: SparkSession, root: str, out: str, quarantine: str | None = None,
                       strict: bool = False) -> None:
    """Write ``phone<TAB>up<TAB>down<TAB>sum`` lines ordered by phone; malformed lines to ``quarantine``.

    Fails when ``out`` exists.  In strict mode the first malformed line stops the job.
    """
    log = _log(spark, root)
    if quarantine and not strict:
        T.traffic_quarantine(log).write.mode("errorifexists").parquet(quarantine)
    totals = T.traffic_totals(T.traffic_records(log, strict=strict, keep=()))
    write_tsv(totals, ["phone", "up_flow", "down_flow", "sum_flow"], out, order_by=["phone"])


def traffic_host_totals(spark: SparkSession, root: str) -> DataFrame:
    """Upload, download and combined bytes per host, over the lines that name one."""
    return T.traffic_host_totals(_log(spark, root))


def subscriber_statements(spark: SparkSession, root: str) -> DataFrame:
    """Monthly usage statement per subscriber; a record delivered several times is billed once."""
    return T.subscriber_statements(_log(spark, root))


def run_subscriber_statements(spark: SparkSession, root: str, out: str, quarantine: str) -> None:
    """Write the statements to ``out`` and the malformed lines to ``quarantine`` (Parquet)."""
    T.traffic_quarantine(_log(spark, root)).write.mode("errorifexists").parquet(quarantine)
    subscriber_statements(spark, root).write.mode("errorifexists").parquet(out)


def traffic_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Upload, download and combined bytes per phone and UTC day of the record time."""
    return T.traffic_daily_totals(T.traffic_records(_log(spark, root), with_time=True, keep=()))


def top_traffic_phones(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` phones with the most combined traffic, ranked."""
    return T.top_traffic_phones(traffic_totals(spark, root), k)


def traffic_hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    """Records and bytes by UTC hour of day across the whole log, for capacity planning."""
    return T.traffic_hourly_profile(T.traffic_records(_log(spark, root), with_time=True, keep=()))


def late_traffic_records(spark: SparkSession, root: str) -> DataFrame:
    """Records delivered in a file of a later day than their own."""
    return T.late_traffic_records(T.traffic_records(_log(spark, root), with_time=True))


def approx_traffic_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentiles of per-phone total traffic."""
    return T.approx_traffic_quantiles(traffic_totals(spark, root))


def approx_daily_phones(spark: SparkSession, root: str) -> DataFrame:
    """A sketch estimate of the distinct active phones per UTC day."""
    return T.approx_daily_phones(T.traffic_records(_log(spark, root), with_time=True, keep=()))


STORED_TOTALS_SCHEMA = "phone string, up_flow bigint, down_flow bigint, last_batch string"


def _merge_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("phone").agg(
        checked_sum("up_flow").alias("up_flow"), checked_sum("down_flow").alias("down_flow"), F.max("last_batch").alias("last_batch")
    )


def _batch_of(file_name: str = "file_name"):
    # Files outside any date folder form one batch of their own.
    return F.coalesce(date_folder(file_name), F.lit(""))


def traffic_totals_upsert(spark: SparkSession, root: str, store_path: str | None = None) -> DataFrame:
    """Stored per-phone totals kept current by merging each delivery day's files once.

    Batches are the log files grouped by their date folder.  Those not yet
    stored are summed per phone and stored below ``<store_path>/totals``, after
    their malformed lines went to ``<store_path>/quarantine``; stored batches
    are not read again.  Output ``phone, up_flow, down_flow, sum_flow, last_batch``.
    """
    path = store_path or scratch_dir(spark, "traffic_totals_upsert")
    log = _log(spark, root).withColumn("last_batch", _batch_of())
    stored = lambda: read_batches(spark, f"{path}/totals", STORED_TOTALS_SCHEMA).withColumn("last_batch", F.coalesce("last_batch", F.lit("")))
    # One row per delivery day: the batch list is bounded by the calendar, not the data.
    known = {r[0] for r in stored().select("last_batch").distinct().collect()}
    pending = sorted({r[0] for r in log.select("last_batch").distinct().collect()} - known)
    if pending:
        new = log.where(F.col("last_batch").isin(pending)).drop("last_batch")
        write_batches(T.traffic_quarantine(new).withColumn("last_batch", _batch_of()), f"{path}/quarantine", "last_batch")
        records = T.traffic_records(new, keep=("file_name",)).withColumn("last_batch", _batch_of())
        sums = T.totals(records, "phone", "last_batch").select("phone", "up_flow", "down_flow", "last_batch")
        write_batches(sums, f"{path}/totals", "last_batch")
    return _merge_totals(stored()).select("phone", "up_flow", "down_flow", checked_add("up_flow", "down_flow").alias("sum_flow"), "last_batch")


def subscriber_usage_clusters(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """Subscribers grouped into ``k`` usage segments by volume and time of day."""
    return T.subscriber_usage_clusters(T.traffic_records(_log(spark, root), with_time=True, keep=()), k)

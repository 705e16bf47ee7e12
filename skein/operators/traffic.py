"""Mobile traffic totals from raw gateway log lines.

A log line is tab-separated and ragged: the record time (epoch
milliseconds) is field 0, the phone number field 1, and the upload and
download byte counters are the third and second fields counted from the
end, whatever optional fields sit between.  Lines that cannot be read are
set aside with a reason instead of stopping the job, unless strict mode is
asked for.

Per-phone totals are plain ``groupBy`` sums: Spark adds up each task's rows
before the shuffle, so a test number that carries a large share of all lines
costs one partial row per task.  Sums raise on 64-bit overflow instead of
wrapping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.functions.fields import (
    checked_add,
    checked_sum,
    date_folder,
    epoch_day,
    evaluate_once,
    field,
    floor_div,
    split_fields,
    strict_long,
)
from skein.operators.sketches import distinct_counts
from skein.operators.words import top_k

TOO_FEW_FIELDS = "too_few_fields"
BAD_COUNTER = "bad_counter"

#: Epoch milliseconds of 2000-01-01 and of the last moment of 2099: the span of plausible record times.
FIRST_PLAUSIBLE_MS = 946684800000
LAST_PLAUSIBLE_MS = 4102444799999


def parse_flow(lines: DataFrame, keep: tuple[str, ...] = ("file_name", "offset", "line"), host: bool = False) -> DataFrame:
    """``keep`` columns plus ``phone, up_flow, down_flow, record_ms`` and ``reason`` (null when well-formed).

    With ``host`` also the first optional field that holds a dot, null without one.
    Each line is parsed once (:func:`evaluate_once`); only the ``keep``
    columns travel with the parsed fields, so the scan reads no more.
    """
    f = split_fields("line", "\t")
    parsed = lines.select(*keep, f.alias("_f"))
    up = strict_long(field("_f", -3))
    down = strict_long(field("_f", -2))
    reason = (
        F.when(F.size("_f") < 3, F.lit(TOO_FEW_FIELDS))
        .when(up.isNull() | down.isNull(), F.lit(BAD_COUNTER))
    )
    return evaluate_once(parsed.select(
        *keep,
        field("_f", 1).alias("phone"),
        up.alias("up_flow"),
        down.alias("down_flow"),
        strict_long(field("_f", 0)).alias("record_ms"),
        reason.alias("reason"),
        *([_host("_f").alias("host")] if host else []),
    ))


def _host(fields: str) -> Column:
    # The optional fields stand between the client address and the upload counter.
    optional = F.slice(fields, 4, F.greatest(F.size(fields) - 6, F.lit(0)))
    return F.get(F.filter(optional, lambda f: F.contains(f, F.lit("."))), 0)


def _fail_on_malformed(parsed: DataFrame) -> DataFrame:
    # The check sits in a filter, so column pruning can never drop it.
    return parsed.where(
        F.when(F.col("reason").isNull(), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("malformed traffic line at "), F.col("file_name"), F.lit(":"), F.col("offset").cast("string")))
        )
    )


def traffic_records(lines: DataFrame, strict: bool = False, with_time: bool = False,
                    keep: tuple[str, ...] = ("file_name", "offset")) -> DataFrame:
    """Well-formed records: ``keep`` columns, then ``phone, up_flow, down_flow, sum_flow``.

    ``strict`` makes the job fail on the first malformed line instead of
    skipping it.  ``with_time`` keeps the parsed record time ``record_ms``.
    """
    needed = tuple(dict.fromkeys((*keep, "file_name", "offset") if strict else keep))
    parsed = parse_flow(lines, needed)
    parsed = _fail_on_malformed(parsed) if strict else parsed.where(F.col("reason").isNull())
    cols = [*keep, "phone", "up_flow", "down_flow", checked_add("up_flow", "down_flow").alias("sum_flow")]
    if with_time:
        cols.append("record_ms")
    return parsed.select(*cols)


def traffic_quarantine(lines: DataFrame) -> DataFrame:
    """Malformed lines: ``file_name, offset, line, reason``."""
    return parse_flow(lines).where(F.col("reason").isNotNull()).select("file_name", "offset", "line", "reason")


def totals(records: DataFrame, *keys: Column | str) -> DataFrame:
    """Checked sums of ``up_flow`` and ``down_flow`` per key, plus their total ``sum_flow``."""
    return records.groupBy(*keys).agg(
        checked_sum("up_flow").alias("up_flow"), checked_sum("down_flow").alias("down_flow")
    ).withColumn("sum_flow", checked_add("up_flow", "down_flow"))


def traffic_totals(records: DataFrame) -> DataFrame:
    """``phone, up_flow, down_flow, sum_flow`` over all records."""
    return totals(records, "phone")


def traffic_host_totals(lines: DataFrame) -> DataFrame:
    """``host, up_flow, down_flow, sum_flow`` over the well-formed lines that name a host, compared as written."""
    return totals(parse_flow(lines, (), host=True).where("reason is null and host is not null"), "host")


def subscriber_statements(lines: DataFrame) -> DataFrame:
    """Monthly use of each subscriber: ``phone, month, n_records, up_flow, down_flow, sum_flow``.

    Equal lines are one record that was delivered again, so each counts once
    whatever files hold it.  A number loses one leading ``+86``; ``month`` is the
    first day of the record time's UTC month.  Malformed lines and records
    without a time from 2000 to 2099 are left out.
    """
    records = parse_flow(lines.select("line").distinct(), ()).where("reason is null").where(
        F.col("record_ms").between(FIRST_PLAUSIBLE_MS, LAST_PLAUSIBLE_MS)
    )
    keyed = records.withColumn("phone", F.regexp_replace("phone", r"\A\+86", "")).withColumn("month", F.trunc(record_day(), "month").cast("date"))
    return keyed.groupBy("phone", "month").agg(
        F.count(F.lit(1)).alias("n_records"), checked_sum("up_flow").alias("up_flow"), checked_sum("down_flow").alias("down_flow")
    ).withColumn("sum_flow", checked_add("up_flow", "down_flow"))


def _timed(records: DataFrame) -> DataFrame:
    return records.where(F.col("record_ms").isNotNull())


def record_day(ms: Column | str = "record_ms") -> Column:
    """UTC date of an epoch-milliseconds value."""
    return epoch_day(floor_div(ms, 1000))


def traffic_daily_totals(records: DataFrame) -> DataFrame:
    """``phone, day, up_flow, down_flow, sum_flow`` by the UTC day of the record time."""
    return totals(_timed(records).withColumn("day", record_day()), "phone", "day")


def traffic_hourly_profile(records: DataFrame) -> DataFrame:
    """``hour, n_records, up_flow, down_flow, sum_flow`` by UTC hour of day (0-23)."""
    hourly = _timed(records).withColumn("hour", F.pmod(floor_div("record_ms", 3_600_000), F.lit(24)).cast("int"))
    return hourly.groupBy("hour").agg(
        F.count(F.lit(1)).alias("n_records"),
        checked_sum("up_flow").alias("up_flow"),
        checked_sum("down_flow").alias("down_flow"),
    ).withColumn("sum_flow", checked_add("up_flow", "down_flow"))


def late_traffic_records(records: DataFrame) -> DataFrame:
    """Records delivered in a file of a later day than their own, with the delay in days."""
    dated = _timed(records).select(
        "file_name",
        "offset",
        "phone",
        record_day().alias("record_day"),
        date_folder("file_name").try_cast("date").alias("file_day"),
    )
    return dated.withColumn("days_late", F.datediff("file_day", "record_day")).where(F.col("days_late") >= 1)


def top_traffic_phones(phone_totals: DataFrame, k: int = 10) -> DataFrame:
    """``rank, phone, up_flow, down_flow, sum_flow`` for the ``k`` heaviest phones."""
    return top_k(phone_totals, k, "sum_flow", "phone")


def approx_traffic_quantiles(phone_totals: DataFrame, qs: tuple[float, ...] = (0.5, 0.9, 0.99),
                             accuracy: int = 10_000) -> DataFrame:
    """``q, value``: approximate percentiles of per-phone ``sum_flow``.

    Uses Spark's mergeable quantile summaries: rank error at most
    ``1 / accuracy`` of the phone count, and each value is an actual total.
    """
    probs = F.array(*[F.lit(q) for q in qs])
    summary = phone_totals.agg(F.percentile_approx("sum_flow", probs, accuracy).alias("v"))
    return summary.select(
        F.explode(F.arrays_zip(probs.alias("q"), F.col("v").alias("value"))).alias("z")
    ).select(F.col("z.q").cast("double").alias("q"), F.col("z.value").cast("bigint").alias("value"))


def approx_daily_phones(records: DataFrame) -> DataFrame:
    """``day, n_phones_est``: a HyperLogLog estimate of the distinct phones per UTC day."""
    return distinct_counts(_timed(records).withColumn("day", record_day()), ["day"], "phone", "n_phones_est")


def usage_profiles(records: DataFrame) -> DataFrame:
    """Per phone: totals and the share of bytes in each six-hour band of the UTC day.

    Output ``phone, n_records, up_flow, down_flow, sum_flow, share_0_6,
    share_6_12, share_12_18, share_18_24``.
    """
    band = F.floor(F.pmod(floor_div("record_ms", 3_600_000), F.lit(24)) / F.lit(6)).cast("int")
    timed = _timed(records).withColumn("_band", band)
    sums = [F.sum(F.when(F.col("_band") == i, F.col("sum_flow")).otherwise(F.lit(0))).alias(f"_b{i}") for i in range(4)]
    per_phone = timed.groupBy("phone").agg(
        F.count(F.lit(1)).alias("n_records"),
        checked_sum("up_flow").alias("up_flow"),
        checked_sum("down_flow").alias("down_flow"),
        *sums,
    ).withColumn("sum_flow", checked_add("up_flow", "down_flow"))
    total = F.greatest(F.col("sum_flow").cast("double"), F.lit(1.0))
    names = ["share_0_6", "share_6_12", "share_12_18", "share_18_24"]
    return per_phone.select(
        "phone", "n_records", "up_flow", "down_flow", "sum_flow",
        *[(F.col(f"_b{i}") / total).alias(n) for i, n in enumerate(names)],
    )


def subscriber_usage_clusters(records: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Usage segments of subscribers by k-means over their traffic profiles.

    Features are the log volumes of upload and download and the four
    time-of-day shares, standardized; Spark ML's k-means runs distributed and
    keeps only the ``k`` centres on the driver.  Output ``phone, segment`` and
    the profile columns.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    from skein.session import materialize

    # Fitting makes several passes; the per-phone profiles are computed from the log once.
    profiles = materialize(
        usage_profiles(records)
        .withColumn("_log_up", F.log1p(F.greatest(F.col("up_flow"), F.lit(0)).cast("double")))
        .withColumn("_log_down", F.log1p(F.greatest(F.col("down_flow"), F.lit(0)).cast("double"))),
        "usage_profiles",
    )
    features = ["_log_up", "_log_down", "share_0_6", "share_6_12", "share_12_18", "share_18_24"]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="segment"),
    ])
    model = pipeline.fit(profiles)
    return model.transform(profiles).select(
        "phone", F.col("segment").cast("int").alias("segment"), "n_records", "up_flow", "down_flow", "sum_flow",
        "share_0_6", "share_6_12", "share_12_18", "share_18_24",
    )


# Reference SQL for DuckDB over the raw log table ``flow_log``.
FLOW_FIELDS_SQL = """
    SELECT file_name, "offset", line,
           CASE WHEN line = '' THEN ['']
                WHEN rtrim(line, chr(9)) = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f
    FROM flow_log
"""

FLOW_PARSED_SQL = f"""
    SELECT file_name, "offset", line, f,
           f[2] AS phone,
           CASE WHEN len(f) >= 3 AND regexp_full_match(f[len(f) - 2], '[+-]?[0-9]+')
                THEN TRY_CAST(f[len(f) - 2] AS BIGINT) END AS up_flow,
           CASE WHEN len(f) >= 3 AND regexp_full_match(f[len(f) - 1], '[+-]?[0-9]+')
                THEN TRY_CAST(f[len(f) - 1] AS BIGINT) END AS down_flow,
           CASE WHEN len(f) >= 1 AND regexp_full_match(f[1], '[+-]?[0-9]+')
                THEN TRY_CAST(f[1] AS BIGINT) END AS record_ms
    FROM ({FLOW_FIELDS_SQL})
"""

TRAFFIC_RECORDS_SQL = f"""
    SELECT file_name, "offset", phone, up_flow, down_flow, up_flow + down_flow AS sum_flow
    FROM ({FLOW_PARSED_SQL})
    WHERE len(f) >= 3 AND up_flow IS NOT NULL AND down_flow IS NOT NULL
"""

TRAFFIC_QUARANTINE_SQL = f"""
    SELECT file_name, "offset", line,
           CASE WHEN len(f) < 3 THEN 'too_few_fields' ELSE 'bad_counter' END AS reason
    FROM ({FLOW_PARSED_SQL})
    WHERE len(f) < 3 OR up_flow IS NULL OR down_flow IS NULL
"""

TRAFFIC_TOTALS_SQL = f"""
    SELECT phone, CAST(sum(up_flow) AS BIGINT) AS up_flow, CAST(sum(down_flow) AS BIGINT) AS down_flow,
           CAST(sum(up_flow) + sum(down_flow) AS BIGINT) AS sum_flow
    FROM ({TRAFFIC_RECORDS_SQL})
    GROUP BY phone
"""

TRAFFIC_DAILY_TOTALS_SQL = f"""
    SELECT phone, CAST(to_timestamp(floor(record_ms / 1000)) AT TIME ZONE 'UTC' AS DATE) AS day,
           CAST(sum(up_flow) AS BIGINT) AS up_flow, CAST(sum(down_flow) AS BIGINT) AS down_flow,
           CAST(sum(up_flow) + sum(down_flow) AS BIGINT) AS sum_flow
    FROM ({FLOW_PARSED_SQL})
    WHERE len(f) >= 3 AND up_flow IS NOT NULL AND down_flow IS NOT NULL AND record_ms IS NOT NULL
    GROUP BY 1, 2
"""

TOP_TRAFFIC_PHONES_SQL = f"""
    SELECT CAST(row_number() OVER (ORDER BY sum_flow DESC, phone) AS INTEGER) AS rank,
           phone, up_flow, down_flow, sum_flow
    FROM ({TRAFFIC_TOTALS_SQL})
    ORDER BY sum_flow DESC, phone
    LIMIT 10
"""

TRAFFIC_HOURLY_PROFILE_SQL = f"""
    SELECT CAST((record_ms // 3600000) % 24 + CASE WHEN (record_ms // 3600000) % 24 < 0 THEN 24 ELSE 0 END AS INTEGER) AS hour,
           CAST(count(*) AS BIGINT) AS n_records,
           CAST(sum(up_flow) AS BIGINT) AS up_flow, CAST(sum(down_flow) AS BIGINT) AS down_flow,
           CAST(sum(up_flow) + sum(down_flow) AS BIGINT) AS sum_flow
    FROM ({FLOW_PARSED_SQL})
    WHERE len(f) >= 3 AND up_flow IS NOT NULL AND down_flow IS NOT NULL AND record_ms IS NOT NULL
    GROUP BY 1
"""

_FILE_DAY_SQL = "CAST(regexp_extract(file_name, '(^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})(/|$)', 2) AS DATE)"

LATE_TRAFFIC_RECORDS_SQL = f"""
    SELECT * FROM (
        SELECT file_name, "offset", phone, CAST(to_timestamp(floor(record_ms / 1000)) AT TIME ZONE 'UTC' AS DATE) AS record_day,
               {_FILE_DAY_SQL} AS file_day,
               CAST(date_diff('day', CAST(to_timestamp(floor(record_ms / 1000)) AT TIME ZONE 'UTC' AS DATE), {_FILE_DAY_SQL}) AS INTEGER) AS days_late
        FROM ({FLOW_PARSED_SQL})
        WHERE len(f) >= 3 AND up_flow IS NOT NULL AND down_flow IS NOT NULL AND record_ms IS NOT NULL
    ) WHERE days_late >= 1
"""

TRAFFIC_TOTALS_UPSERT_SQL = f"""
    SELECT phone, CAST(sum(up_flow) AS BIGINT) AS up_flow, CAST(sum(down_flow) AS BIGINT) AS down_flow,
           CAST(sum(up_flow) + sum(down_flow) AS BIGINT) AS sum_flow,
           max(regexp_extract(file_name, '(^|/)([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})(/|$)', 2)) AS last_batch
    FROM ({TRAFFIC_RECORDS_SQL})
    GROUP BY phone
"""

TRAFFIC_HOST_TOTALS_SQL = f"""
    SELECT host, CAST(sum(up_flow) AS BIGINT) AS up_flow, CAST(sum(down_flow) AS BIGINT) AS down_flow,
           CAST(sum(up_flow) + sum(down_flow) AS BIGINT) AS sum_flow
    FROM (SELECT up_flow, down_flow, list_filter(f[4 : len(f) - 3], lambda x: contains(x, '.'))[1] AS host
          FROM ({FLOW_PARSED_SQL}) WHERE len(f) >= 3 AND up_flow IS NOT NULL AND down_flow IS NOT NULL)
    WHERE host IS NOT NULL
    GROUP BY host
"""

SUBSCRIBER_STATEMENTS_SQL = f"""
    SELECT phone, month, CAST(count(*) AS BIGINT) AS n_records, CAST(sum(up_flow) AS BIGINT) AS up_flow,
           CAST(sum(down_flow) AS BIGINT) AS down_flow, CAST(sum(up_flow) + sum(down_flow) AS BIGINT) AS sum_flow
    FROM (SELECT DISTINCT line, CASE WHEN starts_with(phone, '+86') THEN substr(phone, 4) ELSE phone END AS phone,
                 CAST(date_trunc('month', make_timestamp(record_ms * 1000)) AS DATE) AS month, up_flow, down_flow
          FROM ({FLOW_PARSED_SQL})
          WHERE len(f) >= 3 AND up_flow IS NOT NULL AND down_flow IS NOT NULL AND record_ms BETWEEN 946684800000 AND 4102444799999)
    GROUP BY phone, month
"""

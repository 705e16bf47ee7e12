import random

from pyspark.sql import functions as F

from skein.plans.tracks import companion_devices
from skein.sources.tables import read_table
from skein.streaming.companions import companion_batch, companion_devices_stream, read_companions, start_companion_search
from skein.streaming.sources import table_stream


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_stream_finds_what_the_whole_search_finds(spark, sf01):
    expected = rows(companion_devices(spark, sf01))
    assert expected
    assert rows(companion_devices_stream(spark, sf01)) == expected


def test_any_file_order_and_a_restart_give_the_same_companions(spark, odd, tmp):
    log, cases = read_table(spark, odd, "gps_log"), read_table(spark, odd, "watch_cases")
    expected = rows(companion_devices(spark, odd))
    # Upload files are dealt at random to three landed files, so each brings late points for most days.
    parts = list(range(3))
    random.Random(5).shuffle(parts)
    for n, part in enumerate(parts):
        log.where(F.pmod(F.xxhash64("file_name"), F.lit(3)) == part).coalesce(1).write.mode("append").parquet(f"{tmp}/landing")
        if n == 1:
            continue
        lines = table_stream(spark, f"{tmp}/landing", log.schema, max_files_per_trigger=1)
        start_companion_search(lines, cases, f"{tmp}/out", f"{tmp}/checkpoint", available_now=True).awaitTermination()
    assert rows(read_companions(spark, f"{tmp}/out")) == expected


def line(imei, time, lat=500, lon=500):
    return ("f", time, f"{imei}\t{time}\t{lat}\t{lon}")


def test_late_points_join_segments_and_can_take_companions_away(spark, tmp):
    start = 1772582400  # midnight UTC
    cases = spark.sql(f"select 1L as case_id, 'T' as imei, timestamp_seconds({start}) as opened, cast(null as timestamp) as closed")
    run = companion_batch(cases, f"{tmp}/out")

    def land(batch_id, lines):
        run(spark.createDataFrame(lines, "file_name string, offset long, line string"), batch_id)
        return rows(read_companions(spark, f"{tmp}/out"))

    times = [start + 10 * i for i in [*range(5), *range(15, 20)]]
    both = [line(d, t) for d in ("T", "C") for t in times]
    assert land(0, both) == [(1, "C", 2, 80, start, start + 190)]
    # The same batch again changes nothing.
    assert land(0, both) == [(1, "C", 2, 80, start, start + 190)]
    late = [line(d, start + 10 * i) for d in ("T", "C") for i in range(5, 15)]
    assert land(1, late) == [(1, "C", 1, 190, start, start + 190)]
    # Corrected positions of the target, which sort before the old ones, are far away.
    assert land(2, [line("T", start + 10 * i, lat=-9000) for i in range(20)] + [("f", 0, "broken")]) == []
    assert spark.read.parquet(f"{tmp}/out/quarantine").where("batch_id = 2").count() == 1

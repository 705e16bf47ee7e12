import os

import pytest
from pyspark.sql import functions as F

from sqlcheck import duck, normalize
from skein.operators import traffic as T
from skein.plans import traffic


def log_df(spark, lines, file_name="flow/2026-03-05/p00-gw0.log"):
    return spark.createDataFrame([(file_name, i, l) for i, l in enumerate(lines)], "file_name string, offset bigint, line string")


HAND_LOG = [
    "1\t13800000001\thost-a\t10\t20\t200",
    "2\t13800000001\t5\t7\t200",
    "3\t13800000002\t\t\t1\t2\t200",
    "4\t13800000002\t9\t3\t4\t",
]


def test_ragged_lines_and_shifted_counters(spark):
    got = {r.phone: (r.up_flow, r.down_flow, r.sum_flow) for r in T.traffic_totals(T.traffic_records(log_df(spark, HAND_LOG))).collect()}
    assert got == {"13800000001": (15, 27, 42), "13800000002": (10, 5, 15)}


def test_quarantine_reasons_partition_the_log(spark):
    bad = ["", "1\t2", "1\t13800000003\t1.5\t2\t200", "1\t13800000003\t 12\t2\t200", "1\t13800000003\t\t2\t200",
           "1\t13800000003\t9223372036854775808\t2\t200", "1\t13800000003\t-\t2\t200"]
    df = log_df(spark, HAND_LOG + bad)
    q = {r.offset: r.reason for r in T.traffic_quarantine(df).collect()}
    assert q == {4: "too_few_fields", 5: "too_few_fields", 6: "bad_counter", 7: "bad_counter", 8: "bad_counter",
                 9: "bad_counter", 10: "bad_counter"}
    assert T.traffic_records(df).count() + len(q) == df.count()


def test_strict_mode_fails_on_malformed(spark):
    with pytest.raises(Exception):
        T.traffic_records(log_df(spark, HAND_LOG + ["x"]), strict=True).collect()


def test_overflowing_total_raises(spark):
    big = ["1\t13800000009\t9223372036854775807\t1\t200", "2\t13800000009\t1\t1\t200"]
    with pytest.raises(Exception):
        T.traffic_totals(T.traffic_records(log_df(spark, big))).collect()


def test_sink_writes_sorted_tab_lines(spark, tmp):
    root = f"{tmp}/tables"
    log_df(spark, HAND_LOG).write.parquet(f"{root}/flow_log.parquet")
    traffic.run_traffic_totals(spark, root, f"{tmp}/out", quarantine=f"{tmp}/bad")
    text = "".join(open(os.path.join(f"{tmp}/out", f)).read() for f in sorted(os.listdir(f"{tmp}/out")) if f.startswith("part-"))
    assert text == "13800000001\t15\t27\t42\n13800000002\t10\t5\t15\n"


def test_quantiles_are_within_rank_bound(spark, sf01):
    totals = traffic.traffic_totals(spark, sf01)
    values = sorted(r.sum_flow for r in totals.collect())
    n = len(values)
    for r in traffic.approx_traffic_quantiles(spark, sf01).collect():
        rank = sum(1 for v in values if v < r.value) + 1
        assert abs(rank - r.q * n) <= 0.01 * n + 1
        assert r.value in values


def test_daily_phone_estimates(spark, sf01):
    records = T.traffic_records(spark.read.parquet(f"{sf01}/flow_log.parquet"), with_time=True)
    exact = {r.day: r.n for r in records.where(F.col("record_ms").isNotNull()).withColumn("day", T.record_day())
             .groupBy("day").agg(F.countDistinct("phone").alias("n")).collect()}
    est = {r.day: r.n_phones_est for r in T.approx_daily_phones(records).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= 0.02 * exact[d] for d in exact)


def test_upsert_matches_totals_and_repeats_are_no_ops(spark, sf01, tmp):
    store = f"{tmp}/store"
    first = traffic.traffic_totals_upsert(spark, sf01, store)
    again = traffic.traffic_totals_upsert(spark, sf01, store)
    expected = normalize(traffic.traffic_totals(spark, sf01).collect())
    assert normalize(first.drop("last_batch").collect()) == expected
    assert normalize(again.collect()) == normalize(first.collect())


def test_usage_segments_cover_every_phone(spark, sf01):
    seg = traffic.subscriber_usage_clusters(spark, sf01, k=4)
    assert seg.count() == traffic.traffic_totals(spark, sf01).count()
    assert {r.segment for r in seg.select("segment").distinct().collect()} <= {0, 1, 2, 3}


QUERIES_WITH_SQL = [
    (traffic.traffic_records, T.TRAFFIC_RECORDS_SQL),
    (traffic.traffic_quarantine, T.TRAFFIC_QUARANTINE_SQL),
    (traffic.traffic_totals, T.TRAFFIC_TOTALS_SQL),
    (traffic.traffic_daily_totals, T.TRAFFIC_DAILY_TOTALS_SQL),
    (traffic.top_traffic_phones, T.TOP_TRAFFIC_PHONES_SQL),
    (traffic.traffic_hourly_profile, T.TRAFFIC_HOURLY_PROFILE_SQL),
    (traffic.late_traffic_records, T.LATE_TRAFFIC_RECORDS_SQL),
    (traffic.traffic_host_totals, T.TRAFFIC_HOST_TOTALS_SQL),
    (traffic.subscriber_statements, T.SUBSCRIBER_STATEMENTS_SQL),
]


@pytest.mark.parametrize("query,sql", QUERIES_WITH_SQL, ids=[q.__name__ for q, _ in QUERIES_WITH_SQL])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, query, sql, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert normalize(query(spark, root).collect()) == normalize(duck(root).execute(sql).fetchall())


def test_command_line_writes_records_and_quarantine(spark, tmp):
    from skein.__main__ import main

    root = f"{tmp}/tables"
    log_df(spark, HAND_LOG + ["x"]).write.parquet(f"{root}/flow_log.parquet")
    main(["traffic-records", "--tables", root, "--out", f"{tmp}/records", "--quarantine", f"{tmp}/bad"])
    assert spark.read.parquet(f"{tmp}/records").count() == 4
    assert [r.reason for r in spark.read.parquet(f"{tmp}/bad").collect()] == ["too_few_fields"]
    with pytest.raises(Exception):
        traffic.run_traffic_records(spark, root, f"{tmp}/records2", f"{tmp}/bad2", strict=True)


def test_phone_forms_stay_distinct_and_long_lines_count_from_the_end(spark):
    lines = [
        "1\t13800000001\t10.0.0.1\t5\t6\t200",
        "2\t+8613800000001\t10.0.0.1\t7\t8\t200",
        # Made-up nine-field line: host, category and a junk field before the counters.
        "3\t13800000001\t10.0.0.1\thost\tcat\tjunkjunk\t1\t2\t200",
    ]
    got = {r.phone: (r.up_flow, r.down_flow) for r in T.traffic_totals(T.traffic_records(log_df(spark, lines))).collect()}
    assert got == {"13800000001": (6, 8), "+8613800000001": (7, 8)}


def test_records_and_quarantine_partition_the_log(spark, sf01):
    log = spark.read.parquet(f"{sf01}/flow_log.parquet")
    good = {(r.file_name, r.offset) for r in T.traffic_records(log).collect()}
    bad = {(r.file_name, r.offset) for r in T.traffic_quarantine(log).collect()}
    assert not good & bad and good | bad == {(r.file_name, r.offset) for r in log.collect()}


def test_host_is_the_first_optional_field_with_a_dot(spark):
    # Made-up lines: no optional field, a category alone, a category before the host, two hosts, a malformed line.
    lines = ["1\t138\t10.0.0.1\t5\t6\t200", "1\t138\t10.0.0.1\tvideo\t5\t6\t200", "1\t138\t10.0.0.1\tvideo\ta.example\t1\t2\t200",
             "1\t138\t10.0.0.1\ta.example\tb.example\t3\t4\t200", "1\t138\t10.0.0.1\ta.example\tx\t4\t200", "5.5\t6\t7.7\t1"]
    got = [tuple(r) for r in T.traffic_host_totals(log_df(spark, lines)).collect()]
    assert got == [("a.example", 4, 6, 10)]


def test_a_record_delivered_again_is_billed_once(spark, tmp):
    # Made-up records at the last moment of March and the first of April 2026, one without a plausible time.
    lines = ["1775001599999\t13800000001\tip\t1\t2\t200", "1775001600000\t+8613800000001\tip\t3\t4\t200",
             "1775001600000\t13800000001\tip\t3\t4\t200", "5\t13800000001\tip\t3\t4\t200", "x"]
    once, twice = log_df(spark, lines), log_df(spark, lines).unionByName(log_df(spark, lines, "flow/2026-04-09/p00-gw1.log"))
    want = [("13800000001", "2026-03-01", 1, 1, 2, 3), ("13800000001", "2026-04-01", 2, 6, 8, 14)]
    for log in (once, twice):
        assert sorted((r.phone, str(r.month), *r[2:]) for r in T.subscriber_statements(log).collect()) == want
    twice.write.parquet(f"{tmp}/tables/flow_log.parquet")
    traffic.run_subscriber_statements(spark, f"{tmp}/tables", f"{tmp}/statements", f"{tmp}/bad")
    assert spark.read.parquet(f"{tmp}/statements").count() == 2 and spark.read.parquet(f"{tmp}/bad").count() == 2

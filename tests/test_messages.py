import datetime as dt
import os

import pytest

from sqlcheck import duck, normalize
from skein.operators import messages as M
from skein.plans import topics

UTC = dt.timezone.utc


def records(spark, rows):
    """rows: (topic, partition, offset, key, value, epoch seconds)."""
    data = [(t, p, o, k, v, dt.datetime.fromtimestamp(s, UTC)) for t, p, o, k, v, s in rows]
    return spark.createDataFrame(data, "topic string, partition int, offset bigint, key string, value string, timestamp timestamp")


STREAM = [("t", 0, i, None, v, s) for i, (s, v) in enumerate([(0, "a"), (5, "a"), (9, "b c"), (10, "a"), (25, "d"), (30, "d")])]


def as_table(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_batch_sliding_and_running_counts(spark):
    df = records(spark, STREAM)
    batch = {(int(r.window_end.timestamp()), r.value): r.n for r in M.batch_counts(df).collect()}
    assert batch == {(10, "a"): 2, (10, "b c"): 1, (20, "a"): 1, (30, "d"): 1, (40, "d"): 1}
    sliding = {(int(r.window_end.timestamp()), r.value): r.n for r in M.sliding_counts(df).collect()}
    assert sliding[(40, "a")] == 1 and sliding[(40, "d")] == 2 and sliding[(60, "d")] == 1
    assert sum(sliding.values()) == 3 * df.count()
    assert {r.value: r.n for r in M.running_counts(df).collect()} == {"a": 3, "b c": 1, "d": 2}


def test_null_value_is_its_own_key(spark):
    df = records(spark, [("t", 0, 0, None, None, 0), ("t", 0, 1, None, None, 1), ("t", 0, 2, None, "", 2)])
    assert {r.value: r.n for r in M.running_counts(df).collect()} == {None: 2, "": 1}


def test_subscription_matches_names_exactly(spark):
    df = records(spark, [("a", 0, 0, "k", "v", 0), ("b", 0, 0, None, None, 0), (" a", 0, 1, "k", "v", 0), ("A", 0, 1, "k", "v", 0)])
    assert as_table(M.subscribe(df, "a,b"), "topic", "offset") == [("a", 0), ("b", 0)]


def test_late_records_across_offset_blocks(spark):
    rows = [("t", 0, 0, "k", "x", 100), ("t", 0, 1, "k", "x", 200), ("t", 0, 2, "k", "x", 139), ("t", 0, 3, "k", "x", 141),
            ("t", 0, 3, "k", "x", 141), ("t", 1, 0, "k", "x", 50), ("t", 0, 7, "k", "x", 60)]
    got = as_table(M.late_messages(records(spark, rows), block=2), "topic", "partition", "offset", "behind_ms")
    assert got == [("t", 0, 2, 61000), ("t", 0, 7, 140000)]


def test_sender_sessions_count_replays_once(spark):
    rows = [("t", 0, 0, "u1", "a", 0), ("t", 0, 0, "u1", "a", 0), ("t", 0, 1, "u1", "b", 300), ("t", 0, 2, "u1", "c", 601),
            ("t", 1, 0, "u1", "d", 601), ("t", 0, 3, None, "e", 5)]
    got = [(r.key, int(r.session_start.timestamp()), int(r.session_end.timestamp()), r.n_messages)
           for r in M.sender_sessions(records(spark, rows)).collect()]
    assert sorted(got) == [("u1", 0, 300, 2), ("u1", 601, 601, 2)]


def test_heavy_hitters_bounds(spark, sf01):
    recs = spark.read.parquet(f"{sf01}/topic_messages.parquet")
    distinct = M.distinct_records(recs).where("value is not null")
    total = distinct.count()
    exact = {r.value: r["count"] for r in distinct.groupBy("value").count().collect()}
    got = {r.value: r.n_est for r in M.message_heavy_hitters(recs).collect()}
    for v, n in exact.items():
        if n >= 0.01 * total:
            assert abs(got[v] - n) <= 0.02 * n
        if n < 0.009 * total:
            assert v not in got


QUERIES_WITH_SQL = [
    (topics.topic_subscription, M.TOPIC_SUBSCRIPTION_SQL),
    (topics.partition_offset_audit, M.PARTITION_OFFSET_AUDIT_SQL),
    (topics.sender_sessions, M.SENDER_SESSIONS_SQL),
    (topics.late_messages, M.LATE_MESSAGES_SQL),
    (topics.hourly_top_messages, M.HOURLY_TOP_MESSAGES_SQL),
]


@pytest.mark.parametrize("query,sql", QUERIES_WITH_SQL, ids=[q.__name__ for q, _ in QUERIES_WITH_SQL])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, query, sql, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert normalize(query(spark, root).collect()) == normalize(duck(root).execute(sql).fetchall())


def test_hourly_sender_estimates(spark, sf01):
    from pyspark.sql import functions as F

    recs = spark.read.parquet(f"{sf01}/topic_messages.parquet").where(F.col("key").isNotNull())
    exact = {r.h: r.n for r in recs.groupBy(M.hour_start().alias("h")).agg(F.countDistinct("key").alias("n")).collect()}
    est = {r.hour_start: r.n_senders_est for r in M.approx_hourly_senders(recs).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[h] - exact[h]) <= 0.02 * exact[h] for h in exact)


def test_hourly_top_breaks_ties_by_bytes_and_skips_nulls(spark):
    rows = [("t", 0, i, "k", v, 10 + i) for i, v in enumerate(["b", "a", "B", "b", "a", None, None, None])]
    rows += [("t", 0, 100, "k", "solo", 3700), ("t", 0, 100, "k", "solo", 3700)]
    got = [(int(r.hour_start.timestamp()), r.rank, r.value, r.n) for r in M.hourly_top_messages(records(spark, rows)).collect()]
    assert sorted(got) == [(0, 1, "a", 2), (0, 2, "b", 2), (0, 3, "B", 1), (3600, 1, "solo", 1)]

import math
import os
import random
from collections import defaultdict, deque

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sqlcheck import duck, normalize
from skein.operators import comovement as C
from skein.operators import encounters as E
from skein.operators import graph as G
from skein.operators import tracks as K
from skein.operators.sessions import sessionize
from skein.plans import tracks


def gps_df(spark, lines, file_name="gps/2026-03-05/p00-up0.log"):
    return spark.createDataFrame([(file_name, i, l) for i, l in enumerate(lines)], "file_name string, offset bigint, line string")


def points_df(spark, rows):
    return spark.createDataFrame(rows, "imei string, time bigint, lat bigint, lon bigint")


HAND = [
    "A\t1555400000\t10\t10",
    "A\t1555400010\t10\t11",
    "B\t1555400000\t-5000\t7000",
    "B\t1555400020\t0\t999999\tA\t1\t2\t3",
    "C\t1555400000\t101\t1",
    "D\t12345678\t1\t1",
    "E\t1555400000\t39.9\t116.4",
    "F\t1555400000\t1",
    "",
]


def test_proximity_job_as_it_stands(spark):
    pts = K.gps_points(gps_df(spark, HAND))
    got = sorted(tuple(r) for r in K.proximity_points(pts).collect())
    assert got == [("A", 100, 1555400000, 1555400100), ("B", -35000000, 1555400000, 1520400000), ("B", 0, 1555400020, 1555400020)]
    assert sorted(r.imei for r in K.proximity_devices(K.proximity_points(pts)).collect()) == ["A", "B"]


def test_malformed_reasons_and_period_key(spark):
    df = gps_df(spark, HAND)
    bad = {r.offset: r.reason for r in K.gps_malformed_lines(df).collect()}
    assert bad == {5: "short_time", 6: "bad_number", 7: "too_few_fields", 8: "too_few_fields"}
    keys = {r.offset: r.period_key for r in K.gps_points(df).collect()}
    assert keys[1] == "155540001"
    assert len(keys) + len(bad) == len(HAND)
    with pytest.raises(Exception):
        K.gps_points(df, strict=True).collect()


def brute_sessions(times, gap):
    out, start, prev, n = [], None, None, 0
    for t in sorted(times):
        if prev is None or t - prev > gap:
            if prev is not None:
                out.append((start, prev, n))
            start, n = t, 0
        prev, n = t, n + 1
    if prev is not None:
        out.append((start, prev, n))
    return out


def test_sessionize_matches_brute_force_across_buckets(spark):
    rng = random.Random(3)
    rows, expected = [], set()
    for key in ["k1", "k2", "hot"]:
        times = set()
        t = rng.randint(-5000, 5000)
        for _ in range(400 if key == "hot" else 60):
            t += rng.choice([1, 10, 59, 60, 61, 120, 3599, 3600])
            times.add(t)
        rows += [(key, x) for x in times]
        expected |= {(key, s, e, n) for s, e, n in brute_sessions(times, 60)}
    df = spark.createDataFrame(rows, "k string, t bigint")
    got = {tuple(r) for r in sessionize(df, ["k"], "t", 60, bucket=100).collect()}
    assert got == expected


def test_trip_path_length(spark):
    rows = [("X", 0, 0, 0), ("X", 10, 3, 4), ("X", 10, 5, 5), ("X", 40, 6, 8), ("X", 200, 0, 0), ("X", 205, 0, 1)]
    got = [tuple(r) for r in K.device_trips(points_df(spark, rows), bucket=15).collect()]
    assert len(got) == 1
    imei, start, end, n, path = got[0]
    assert (imei, start, end, n) == ("X", 0, 40, 3)
    assert math.isclose(path, 5 + math.hypot(3, 4))


def brute_pairs(rows, max_dist=100, min_shared=3):
    pos = {}
    for imei, t, lat, lon in rows:
        pos[(imei, t)] = min(pos.get((imei, t), (lat, lon)), (lat, lon))
    by_time = defaultdict(list)
    for (imei, t), p in pos.items():
        by_time[t].append((imei, p))
    shared = defaultdict(list)
    for t, items in by_time.items():
        for a, pa in items:
            for b, pb in items:
                if a < b and (pa[0] - pb[0]) ** 2 + (pa[1] - pb[1]) ** 2 <= max_dist ** 2:
                    shared[(a, b)].append(t)
    return {(a, b, len(ts), min(ts), max(ts)) for (a, b), ts in shared.items() if len(ts) >= min_shared}


def random_tracks(seed=5, devices=12, seconds=30):
    rng = random.Random(seed)
    rows = []
    for d in range(devices):
        lat, lon = rng.randint(-300, 300), rng.randint(-300, 300)
        for t in range(seconds):
            if rng.random() < 0.8:
                rows.append((f"d{d:02d}", t, lat + rng.randint(-60, 60), lon + rng.randint(-60, 60)))
    return rows + rows[:10]


def test_co_travel_pairs_match_brute_force(spark):
    rows = random_tracks()
    got = {tuple(r) for r in G.co_travel_pairs(points_df(spark, rows)).collect()}
    assert got == brute_pairs(rows)
    assert got


def components(edges):
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)
    out = {}
    for v in adj:
        if v in out:
            continue
        seen, todo = {v}, [v]
        while todo:
            for w in adj[todo.pop()]:
                if w not in seen:
                    seen.add(w)
                    todo.append(w)
        for w in seen:
            out[w] = (min(seen), len(seen))
    return adj, out


def test_convoys_and_hops_match_graph_search(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "d"), ("x", "y"), ("e", "d"), ("p", "q"), ("q", "r"), ("r", "p")]
    pairs = spark.createDataFrame([(min(a, b), max(a, b), 3, 0, 1) for a, b in edges],
                                  "imei_a string, imei_b string, n_shared bigint, first_time bigint, last_time bigint")
    adj, comp = components(edges)
    got = {r.imei: (r.group_id, r.group_size) for r in G.convoy_groups(pairs).collect()}
    assert got == comp
    cases = spark.createDataFrame([(1, "a"), (2, "y"), (3, "zzz")], "case_id bigint, imei string")
    hops = {}
    for case, start in [(1, "a"), (2, "y")]:
        dist, todo = {start: 0}, deque([start])
        while todo:
            v = todo.popleft()
            for w in adj[v]:
                if w not in dist:
                    dist[w] = dist[v] + 1
                    todo.append(w)
        hops.update({(case, v): d for v, d in dist.items() if d > 0})
    got_hops = {(r.case_id, r.imei): r.hops for r in G.multi_hop_companions(pairs, cases).collect()}
    assert got_hops == hops


QUERIES_WITH_SQL = [
    (tracks.gps_points, K.GPS_POINTS_SQL),
    (tracks.gps_malformed_lines, K.GPS_MALFORMED_LINES_SQL),
    (tracks.proximity_points, K.PROXIMITY_POINTS_SQL),
    (tracks.device_daily_summary, K.DEVICE_DAILY_SUMMARY_SQL),
    (tracks.conflicting_fixes, K.CONFLICTING_FIXES_SQL),
    (tracks.device_tracks, K.DEVICE_TRACKS_SQL),
    (tracks.target_encounters, E.TARGET_ENCOUNTERS_SQL),
    (tracks.grid_density, K.GRID_DENSITY_SQL),
    (tracks.late_gps_points, K.LATE_GPS_POINTS_SQL),
    (tracks.device_trips, K.DEVICE_TRIPS_SQL),
    (tracks.trip_flows, K.TRIP_FLOWS_SQL),
    (tracks.device_stops, K.DEVICE_STOPS_SQL),
    (tracks.target_ride_periods, C.TARGET_RIDE_PERIODS_SQL),
    (tracks.points_in_target_rides, C.POINTS_IN_TARGET_RIDES_SQL),
    (tracks.points_near_target, C.POINTS_NEAR_TARGET_SQL),
    (tracks.co_travel_segments, C.CO_TRAVEL_SEGMENTS_SQL),
    (tracks.companion_devices, C.COMPANION_DEVICES_SQL),
    (tracks.co_travel_pairs, G.CO_TRAVEL_PAIRS_SQL),
]


@pytest.mark.parametrize("query,sql", QUERIES_WITH_SQL, ids=[q.__name__ for q, _ in QUERIES_WITH_SQL])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, query, sql, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert normalize(query(spark, root).collect()) == normalize(duck(root).execute(sql).fetchall())


def test_companion_job_writes_its_tables(spark, sf01, tmp):
    out = f"{tmp}/companions"
    got = tracks.run_companion_devices(spark, sf01, out)
    assert normalize(got.collect()) == normalize(tracks.companion_devices(spark, sf01).collect())
    parts = sorted(f for f in os.listdir(f"{out}/segments") if f.startswith("part-"))
    keys = [(r.case_id, r.imei, r.start_time) for f in parts
            for r in spark.read.parquet(f"{out}/segments/{f}").collect()]
    assert keys == sorted(keys)
    assert spark.read.parquet(f"{out}/quarantine").count() == tracks.gps_malformed_lines(spark, sf01).count()


def test_stops_between_trips(spark):
    rows = [("X", 0, 0, 0), ("X", 10, 3, 4), ("X", 100, 6, 8), ("X", 110, 6, 9), ("X", 500, 9, 12), ("Y", 5, 1, 1)]
    got = sorted(tuple(r) for r in K.device_stops(points_df(spark, rows), bucket=50).collect())
    assert got == [("X", 10, 100, 90, 3, 4, 5.0), ("X", 110, 500, 390, 6, 9, math.hypot(3, 3))]


def test_proximity_sink_orders_by_device(spark, tmp):
    root = f"{tmp}/tables"
    gps_df(spark, HAND).write.parquet(f"{root}/gps_log.parquet")
    tracks.run_proximity_points(spark, root, f"{tmp}/out", quarantine=f"{tmp}/bad")
    text = "".join(open(f"{tmp}/out/{f}").read() for f in sorted(os.listdir(f"{tmp}/out")) if f.startswith("part-"))
    assert text == "A\t100\t1555400000\t1555400100\nB\t-35000000\t1555400000\t1520400000\nB\t0\t1555400020\t1555400020\n"
    assert spark.read.parquet(f"{tmp}/bad").count() == 4


def test_daily_device_estimates(spark, sf01):
    from pyspark.sql import functions as F

    pts = K.gps_points(spark.read.parquet(f"{sf01}/gps_log.parquet"), keep=())
    exact = {r.day: r.n for r in pts.where(F.col("time").between(K.FIRST_PLAUSIBLE_TIME, K.LAST_PLAUSIBLE_TIME))
             .groupBy(F.to_date(F.timestamp_seconds("time")).alias("day")).agg(F.countDistinct("imei").alias("n")).collect()}
    est = {r.day: r.n_devices_est for r in K.approx_daily_devices(pts).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= 0.02 * exact[d] for d in exact)


def test_convoys_and_hops_on_real_tracks(spark, sf01):
    pairs = tracks.co_travel_pairs(spark, sf01)
    edges = [(r.imei_a, r.imei_b) for r in pairs.collect()]
    adj, comp = components(edges)
    got = {r.imei: (r.group_id, r.group_size) for r in tracks.convoy_groups(spark, sf01).collect()}
    assert got == comp
    expected = {}
    for case in spark.read.parquet(f"{sf01}/watch_cases.parquet").collect():
        if case.imei not in adj:
            continue
        dist, todo = {case.imei: 0}, deque([case.imei])
        while todo:
            v = todo.popleft()
            for w in adj[v]:
                if w not in dist:
                    dist[w] = dist[v] + 1
                    todo.append(w)
        expected.update({(case.case_id, v): d for v, d in dist.items() if d > 0})
    got_hops = {(r.case_id, r.imei): r.hops for r in tracks.multi_hop_companions(spark, sf01).collect()}
    assert got_hops == expected


@settings(max_examples=15, deadline=None)
@given(
    rows=st.lists(st.tuples(st.sampled_from(["k1", "k2", "k3"]), st.integers(-400, 400)), min_size=1, max_size=60),
    gap=st.integers(1, 90),
    bucket=st.integers(1, 200),
)
def test_sessionize_property(spark, rows, gap, bucket):
    rows = sorted(set(rows))
    by_key = defaultdict(list)
    for k, t in rows:
        by_key[k].append(t)
    expected = {(k, s, e, n) for k, ts in by_key.items() for s, e, n in brute_sessions(ts, gap)}
    df = spark.createDataFrame(rows, "k string, t bigint")
    assert {tuple(r) for r in sessionize(df, ["k"], "t", gap, bucket=bucket).collect()} == expected


def test_millisecond_devices_are_split_as_given(spark):
    # Made-up device reporting epoch milliseconds every 10 s: each gap is 10000 units, over the 60-unit limit.
    ms = [("M", 1555400000000 + 10000 * i, 5, 5) for i in range(5)]
    secs = [("S", 1555400000 + 10 * i, 5, 5 + i) for i in range(5)]
    got = {r.imei: (r.start_time, r.end_time, r.n_points) for r in K.device_trips(points_df(spark, ms + secs)).collect()}
    assert got == {"S": (1555400000, 1555400040, 5)}
    daily = {r.imei for r in K.device_daily_summary(points_df(spark, ms + secs)).collect()}
    assert daily == {"S"}


def test_points_and_quarantine_partition_the_log(spark, sf01):
    log = spark.read.parquet(f"{sf01}/gps_log.parquet")
    good = {(r.file_name, r.offset) for r in K.gps_points(log).collect()}
    bad = {(r.file_name, r.offset) for r in K.gps_malformed_lines(log).collect()}
    assert not good & bad and good | bad == {(r.file_name, r.offset) for r in log.collect()}


def test_extreme_coordinates_are_no_companions(spark):
    from skein.operators import comovement

    candidates = spark.createDataFrame([(1, "f", 0, "a", 5, -(2**63), 0), (1, "f", 1, "b", 5, 60, 80)], "case_id long, file_name string, offset long, imei string, time long, lat long, lon long")
    targets = spark.createDataFrame([(1, "t", 5, 0, 0)], "case_id long, target_imei string, time long, lat long, lon long")
    assert [(r.imei, r.dist2) for r in comovement.near_target(candidates, targets).collect()] == [("b", 10000)]


def test_points_of_impossible_date_folders_are_not_late(spark):
    points = spark.createDataFrame([("gps/2026-02-30/a.log", 0, "a", 1772500000), ("gps/2026-03-20/a.log", 1, "a", 1772500000)], "file_name string, offset long, imei string, time long")
    assert [r.offset for r in K.late_gps_points(points).collect()] == [1]


def test_tracks_keep_one_whole_fix_per_second(spark):
    lines = [
        "A\t1555400000\t5\t5", "A\t1555400000123\t5\t5\tA\t9\tx\t3", "A\t1555400000\t5\t5\tA\t9\t4",
        "A\t1555400001\t7\t7\tV", "A\t1555400002\t0\t0", "B\t123456789\t1\t1", "B\t1555400000\t-1\t0\tA\t1\t2\t3\tjunk",
    ]
    assert sorted(map(tuple, K.device_tracks(gps_df(spark, lines)).collect())) == [
        ("A", 1555400000, 5, 5, 9, 4, None), ("B", 1555400000, -1, 0, 1, 2, 3),
    ]


def test_each_second_belongs_to_the_nearest_fix(spark):
    times = [100, 107, 109, 200, 300]
    targets = spark.createDataFrame([(1, "T", t, t, 0) for t in times], "case_id long, target_imei string, time long, lat long, lon long")
    got = {r.time: r.target_lat for r in E.nearest_fixes(targets).collect()}
    assert got == {s: best for s in range(0, 400) for best in [min(times, key=lambda t: (abs(t - s), t))] if abs(best - s) <= 30}


def test_trip_flows_add_up_to_the_trips(spark, sf01):
    flows = tracks.trip_flows(spark, sf01).selectExpr("sum(n_trips)").first()[0]
    assert flows == tracks.device_trips(spark, sf01).count()

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sqlcheck import duck, normalize
from skein.operators import messages as M
from skein.operators import tracks as K
from skein.operators import traffic as T
from skein.operators import words as W
from skein.sources.batches import newest_rows, read_batches, read_latest_batch, write_batch
from skein.streaming import event_time, files as streams, messages as S
from skein.streaming.sources import table_stream, topic_options

UTC = dt.timezone.utc
REC_SCHEMA = "topic string, partition int, offset bigint, key string, value string, timestamp timestamp"


def add_file(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def rec(offset, value, second):
    return ("t", 0, offset, None, value, dt.datetime.fromtimestamp(second, UTC))


def run_counts(spark, watch, out):
    schema = spark.read.parquet(watch).schema
    S.start_message_counts(table_stream(spark, watch, schema, max_files_per_trigger=1), f"{out}/results",
                           f"{out}/ckpt", available_now=True, show_rows=0).awaitTermination()


def test_three_counts_survive_a_restart(spark, tmp):
    watch, out = f"{tmp}/watch", f"{tmp}/out"
    for rows in ([rec(0, "a", 0)], [rec(1, "a", 5), rec(2, "b c", 9)], [rec(3, "a", 10)]):
        add_file(spark, watch, rows, REC_SCHEMA)
    run_counts(spark, watch, out)
    first = {r.value: r.n for r in S.read_running_counts(spark, f"{out}/results/running_counts").collect()}
    assert first == {"a": 3, "b c": 1}
    for rows in ([rec(4, "d", 25)], [rec(5, "d", 30)], [rec(6, "a", 31)]):
        add_file(spark, watch, rows, REC_SCHEMA)
    run_counts(spark, watch, out)
    final = {r.value: r.n for r in S.read_running_counts(spark, f"{out}/results/running_counts").collect()}
    assert final == {"a": 4, "b c": 1, "d": 2}
    batch = {(int(r.window_end.timestamp()), r.value): r.n
             for r in S.read_window_counts(spark, f"{out}/results/batch_counts").collect()}
    assert batch == {(10, "a"): 2, (10, "b c"): 1, (20, "a"): 1, (30, "d"): 1, (40, "d"): 1, (40, "a"): 1}
    sliding = S.read_window_counts(spark, f"{out}/results/sliding_counts")
    assert sliding.agg(F.sum("n")).first()[0] == 3 * 7
    # The running count of a value is the sum of its per-window counts.
    per_value = {}
    for (_, value), n in batch.items():
        per_value[value] = per_value.get(value, 0) + n
    assert per_value == final


def test_landing_drops_replays_across_restarts(spark, tmp):
    watch, out = f"{tmp}/watch", f"{tmp}/out"
    add_file(spark, watch, [rec(0, "a", 0), rec(1, "b", 1), rec(1, "b", 1)], REC_SCHEMA)

    def land():
        schema = spark.read.parquet(watch).schema
        S.start_landing(table_stream(spark, watch, schema), f"{out}/landed", f"{out}/ckpt",
                        available_now=True).awaitTermination()

    land()
    add_file(spark, watch, [rec(1, "b", 1), rec(2, "c", 2), rec(0, "a", 0)], REC_SCHEMA)
    land()
    got = sorted((r.offset, r.value) for r in S.read_landed(spark, f"{out}/landed").collect())
    assert got == [(0, "a"), (1, "b"), (2, "c")]


def test_word_counts_resume_from_checkpoint(spark, tmp):
    watch, out = f"{tmp}/watch", f"{tmp}/out"
    schema = "file_name string, offset bigint, line string"
    add_file(spark, watch, [("f1", 0, "a b a"), ("f1", 6, "")], schema)

    def run():
        streams.start_word_count(table_stream(spark, watch, spark.read.parquet(watch).schema, max_files_per_trigger=1),
                                 f"{out}/words", f"{out}/ckpt", available_now=True).awaitTermination()

    run()
    add_file(spark, watch, [("f2", 0, " b")], schema)
    run()
    got = {r.word: r.n for r in streams.read_table(spark, f"{out}/words", streams.WORDS_SCHEMA, ["word"]).collect()}
    assert got == {"a": 2, "b": 2, "": 2}


def test_latest_position_ignores_late_files(spark, tmp):
    watch, out = f"{tmp}/watch", f"{tmp}/out"
    schema = "file_name string, offset bigint, line string"
    add_file(spark, watch, [("g1", 0, "X\t1555400100\t5\t5"), ("g1", 1, "X\t1555400100\t4\t9")], schema)

    def run():
        streams.start_latest_positions(table_stream(spark, watch, spark.read.parquet(watch).schema, max_files_per_trigger=1),
                                       f"{out}/pos", f"{out}/ckpt", available_now=True).awaitTermination()

    run()
    add_file(spark, watch, [("g0", 0, "X\t1555400000\t1\t1"), ("g0", 1, "Y\t1555400000\t-1\t-2")], schema)
    run()
    got = {r.imei: (r.time, r.lat, r.lon) for r in streams.read_table(spark, f"{out}/pos", streams.POSITIONS_SCHEMA, ["imei"]).collect()}
    assert got == {"X": (1555400100, 4, 9), "Y": (1555400000, -1, -2)}


def test_event_time_counts_drop_too_late_records(spark, tmp):
    watch, out = f"{tmp}/watch", f"{tmp}/out"
    add_file(spark, watch, [rec(0, "a", 0), rec(1, "a", 30), rec(2, "b", 1000)], REC_SCHEMA)
    add_file(spark, watch, [rec(4, "c", 1010)], REC_SCHEMA)
    # Arrives after the watermark has passed its minute, so it is dropped.
    add_file(spark, watch, [rec(3, "a", 10)], REC_SCHEMA)
    schema = spark.read.parquet(watch).schema
    event_time.start_event_time_counts(table_stream(spark, watch, schema, max_files_per_trigger=1), f"{out}/counts",
                                       f"{out}/ckpt", lateness="5 minutes", available_now=True).awaitTermination()
    got = {(int(r.window_start.timestamp()), r.value): r.n for r in spark.read.parquet(f"{out}/counts").collect()}
    assert got[(0, "a")] == 2


def test_topic_options():
    opts = topic_options("h1:9092,h2:9092", "chat.lobby,chat.support", max_offsets_per_trigger=500)
    assert opts == {"kafka.bootstrap.servers": "h1:9092,h2:9092", "subscribe": "chat.lobby,chat.support",
                    "startingOffsets": "latest", "maxOffsetsPerTrigger": "500"}


@pytest.mark.parametrize("query,sql", [
    (S.message_batch_counts, M.MESSAGE_BATCH_COUNTS_SQL),
    (S.message_sliding_counts, M.MESSAGE_SLIDING_COUNTS_SQL),
    (S.message_running_counts, M.MESSAGE_RUNNING_COUNTS_SQL),
    (S.message_landing, M.MESSAGE_LANDING_SQL),
    (streams.word_count_stream, W.WORD_COUNT_SQL),
    (streams.traffic_totals_stream, T.TRAFFIC_TOTALS_SQL),
    (streams.latest_device_positions, K.LATEST_DEVICE_POSITIONS_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_streamed_tables_match_reference_sql(spark, sf01, query, sql):
    assert normalize(query(spark, sf01).collect()) == normalize(duck(sf01).execute(sql).fetchall())


def test_newest_rows_count_and_a_repeated_batch_replaces_itself(spark, tmp):
    schema = "k string, v bigint"
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 5)], [("b", 7)], [("a", 9)]]
    for i, rows in enumerate(batches):
        write_batch(spark.createDataFrame(rows, schema), f"{tmp}/t", i)

    def table():
        return {r.k: r.v for r in newest_rows(read_batches(spark, f"{tmp}/t", f"{schema}, batch_id bigint"), "k").collect()}

    assert table() == {"a": 9, "b": 7, "c": 5}
    # The newest batch runs again after a failure, this time with other rows.
    write_batch(spark.createDataFrame([("a", 10)], schema), f"{tmp}/t", 4)
    assert table() == {"a": 10, "b": 7, "c": 5}
    assert read_batches(spark, f"{tmp}/none", schema).isEmpty()


def test_running_counts_live_in_the_checkpoint(spark, tmp):
    watch = f"{tmp}/watch"

    def run(reports):
        records = table_stream(spark, watch, spark.read.parquet(watch).schema, max_files_per_trigger=1)
        S.start_running_counts(records, reports, f"{tmp}/ckpt", available_now=True).awaitTermination()
        return {r.value: r.n for r in read_latest_batch(spark, reports, S.RUNNING_SCHEMA).collect()}

    add_file(spark, watch, [rec(0, "idle", 0), rec(1, None, 1), rec(1, None, 1)], REC_SCHEMA)
    assert run(f"{tmp}/first") == {"idle": 1, None: 2}
    # The restart has no earlier reports: what they held comes from the state store.
    add_file(spark, watch, [rec(2, "busy", 10)], REC_SCHEMA)
    assert run(f"{tmp}/second") == {"idle": 1, None: 2, "busy": 1}
    # The session's own choice of a state store is left as it was.
    assert spark.conf.get(S.STATE_PROVIDER, "none") == "none"


def test_processing_time_counts_stop_gracefully(spark, tmp):
    watch, out = f"{tmp}/watch", f"{tmp}/out"
    add_file(spark, watch, [rec(0, "a", 0), rec(1, "b", 3)], REC_SCHEMA)
    schema = spark.read.parquet(watch).schema
    query = S.start_message_counts(table_stream(spark, watch, schema), f"{out}/results", f"{out}/ckpt",
                                   trigger="1 second", show_rows=0)
    S.stop_gracefully(query)
    assert not query.isActive
    got = {r.value: r.n for r in S.read_running_counts(spark, f"{out}/results/running_counts").collect()}
    assert got == {"a": 1, "b": 1}


def test_tables_stored_as_folders_stream_like_single_files(spark, sf01, tmp):
    from skein.streaming import files as watched

    for name in ("corpus_lines", "gps_log"):
        spark.read.parquet(f"{sf01}/{name}.parquet").repartition(3).write.parquet(f"{tmp}/{name}.parquet")
    for job in (watched.word_count_stream, watched.latest_device_positions):
        one, many = job(spark, sf01), job(spark, tmp)
        assert one.count() > 0 and one.exceptAll(many).isEmpty() and many.exceptAll(one).isEmpty()


def test_console_report_covers_idle_values(spark, tmp, capsys):
    report = S.message_counts_batch(f"{tmp}/out", show_rows=10)
    for batch_id, row in enumerate([rec(0, "idle", 0), rec(1, "busy", 10)]):
        capsys.readouterr()
        report(spark.createDataFrame([row], REC_SCHEMA), batch_id)
    running = capsys.readouterr().out.rsplit("|value", 1)[1]
    assert "idle" in running and "busy" in running

import datetime as dt
import os

import pytest

from sqlcheck import normalize
from skein.plans import text

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)

ENTRIES = [
    ("root", 0, True), ("root/a.txt", 6, False), ("root/btxt", 2, False), ("root/c.TXT", 2, False),
    ("root/d.csv", 2, False), ("root/sub", 0, True), ("root/sub/e.txt", 2, False), ("root/empty.txt", 0, False),
    ("root/_h.txt", 2, False), ("root/.h.txt", 2, False), ("root/copy.txt", 6, False), ("other", 0, True),
]
# Made-up file contents for the test, including a byte-order mark, blank and repeated lines.
LINES = [
    ("root/a.txt", 0, "﻿x y"), ("root/a.txt", 7, ""), ("root/a.txt", 8, "  "),
    ("root/btxt", 0, "b"), ("root/c.TXT", 0, "c"), ("root/d.csv", 0, "d"), ("root/sub/e.txt", 0, "e"),
    ("root/_h.txt", 0, "h"), ("root/.h.txt", 0, "h"),
    ("root/copy.txt", 0, "﻿x y"), ("root/copy.txt", 7, ""), ("root/copy.txt", 8, "  "),
]


@pytest.fixture()
def tables(spark, tmp):
    root = f"{tmp}/tables"
    spark.createDataFrame([(p, n, T0 + dt.timedelta(hours=i), d) for i, (p, n, d) in enumerate(ENTRIES)],
                          "path string, length bigint, modified timestamp, is_dir boolean").write.parquet(f"{root}/file_entries.parquet")
    spark.createDataFrame(LINES, "file_name string, offset bigint, line string").write.parquet(f"{root}/corpus_lines.parquet")
    return root


def test_selection_is_a_full_case_sensitive_match(spark, tables):
    chosen = {r.path for r in text.file_selection(spark, tables).collect()}
    assert chosen == {"root/a.txt", "root/btxt", "root/sub/e.txt", "root/empty.txt", "root/_h.txt", "root/.h.txt", "root/copy.txt"}
    rest = {r.path for r in text.file_selection(spark, tables, negate=True).collect()}
    assert rest == {"root/c.TXT", "root/d.csv"}


def test_folder_scan_skips_hidden_and_deeper_files(spark, tables):
    got = {r.file_name for r in text.text_scan(spark, tables, "root").collect()}
    assert got == {"root/a.txt", "root/btxt", "root/c.TXT", "root/d.csv", "root/copy.txt"}


def test_manifest_and_usage(spark, tables):
    m = {r.path: (r.base_name, r.parent) for r in text.file_manifest(spark, tables).collect()}
    assert m["root/sub/e.txt"] == ("e.txt", "root/sub") and m["root"] == ("root", "")
    u = {r.path: (r.n_files, r.total_bytes) for r in text.directory_usage(spark, tables).collect()}
    assert u == {"root": (9, 24), "root/sub": (1, 2), "other": (0, 0)}


def test_duplicates_compare_whole_content(spark, tables):
    got = {(r.path, r.first_path, r.n_files) for r in text.duplicate_files(spark, tables).collect()}
    assert got == {("root/a.txt", "root/a.txt", 2), ("root/copy.txt", "root/a.txt", 2),
                   ("root/_h.txt", "root/.h.txt", 2), ("root/.h.txt", "root/.h.txt", 2)}


def test_export_round_trip_keeps_every_line_in_order(spark, tables, tmp):
    dest = f"{tmp}/export"
    got = text.dataset_export(spark, tables, dest)
    expected = [(p, l) for p, _, l in LINES if p in {"root/a.txt", "root/btxt", "root/sub/e.txt", "root/_h.txt", "root/.h.txt", "root/copy.txt"}]
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected)
    folder = [d for d in os.listdir(dest) if d.startswith("source=") and "a.txt" in d and "_h" not in d][0]
    parts = sorted(f for f in os.listdir(f"{dest}/{folder}") if f.startswith("part-"))
    assert "".join(open(f"{dest}/{folder}/{p}", encoding="utf-8").read() for p in parts) == "﻿x y\n\n  \n"
    with pytest.raises(Exception):
        text.dataset_export(spark, tables, dest)


def test_ingest_creates_destination(spark, tables, tmp):
    got = text.file_ingest(spark, tables, f"{tmp}/new/deeper/lines")
    assert got.count() == 10


def test_negate_partitions_the_files(spark, sf01):
    chosen = {r.path for r in text.file_selection(spark, sf01).collect()}
    rest = {r.path for r in text.file_selection(spark, sf01, negate=True).collect()}
    files = {r.path for r in spark.read.parquet(f"{sf01}/file_entries.parquet").where("not is_dir").collect()}
    assert chosen | rest == files and not chosen & rest
    assert {r.path for r in text.file_selection(spark, sf01, pattern=r".*\.csv").collect()} <= rest

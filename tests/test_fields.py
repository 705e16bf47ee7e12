
from skein.functions.fields import base_name, date_folder, floor_div, parent_dir, split_fields, strict_long


def test_split_follows_jvm_rules(spark):
    cases = {
        "": [""],
        "   ": [],
        " a": ["", "a"],
        "a  b ": ["a", "", "b"],
        "a\tb": ["a\tb"],
        "river river stone": ["river", "river", "stone"],
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r.v: r.s for r in df.select("v", split_fields("v", " ").alias("s")).collect()}
    assert got == cases


def test_split_on_tab_keeps_interior_empties(spark):
    df = spark.createDataFrame([("3\t13800000002\t\t\t1\t2\t200",), ("4\t13800000002\t9\t3\t4\t",), ("\t\t",)], "v string")
    got = [r.s for r in df.select(split_fields("v", "\t").alias("s")).collect()]
    assert got == [["3", "13800000002", "", "", "1", "2", "200"], ["4", "13800000002", "9", "3", "4"], []]


def test_strict_long(spark):
    cases = {"+5": 5, "007": 7, "-12": -12, " 12": None, "1.5": None, "-": None, "": None,
             "9223372036854775807": 9223372036854775807, "9223372036854775808": None, "１２": None}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r.v: r.n for r in df.select("v", strict_long("v").alias("n")).collect()}
    assert got == cases


def test_floor_div_rounds_toward_minus_infinity(spark):
    values = [0, 999, 1000, -1, -1000, -1001, 9223372036854775807, -9223372036854775808]
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    got = {r.v: r.d for r in df.select("v", floor_div("v", 1000).alias("d")).collect()}
    assert got == {v: v // 1000 for v in values}


def test_path_parts(spark):
    df = spark.createDataFrame([("a/b/c.txt",), ("x",), ("docs/p00/2026-03-02/n.txt",)], "p string")
    got = df.select(parent_dir("p"), base_name("p"), date_folder("p")).collect()
    assert [tuple(r) for r in got] == [("a/b", "c.txt", None), ("", "x", None), ("docs/p00/2026-03-02", "n.txt", "2026-03-02")]


def jvm_split(s: str, sep: str) -> list[str]:
    """String.split with a one-character separator: trailing empty pieces removed, "" stays [""]."""
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_split_matches_jvm_rule_on_every_short_string(spark):
    from itertools import product

    strings = ["".join(p) for n in range(6) for p in product("a \t", repeat=n)]
    assert len(strings) == 364
    df = spark.createDataFrame([(s,) for s in strings], "v string")
    got = df.select("v", split_fields("v", " ").alias("sp"), split_fields("v", "\t").alias("tab")).collect()
    for r in got:
        assert r.sp == jvm_split(r.v, " "), repr(r.v)
        assert r.tab == jvm_split(r.v, "\t"), repr(r.v)


def test_totals_do_not_depend_on_partitioning(spark, sf01):
    from skein.operators import traffic as T

    log = spark.read.parquet(f"{sf01}/flow_log.parquet")
    one = {tuple(r) for r in T.traffic_totals(T.traffic_records(log, keep=())).collect()}
    many = {tuple(r) for r in T.traffic_totals(T.traffic_records(log.repartition(11), keep=())).collect()}
    assert one == many


def test_totals_fail_only_beyond_64_bits_in_any_order(spark):
    import itertools

    import pytest
    from pyspark.sql import functions as F
    from skein.functions.fields import checked_sum

    for values in itertools.permutations([2**63 - 1, 1, -1]):
        rows = spark.createDataFrame([(v,) for v in values], "v long").coalesce(1)
        assert rows.agg(checked_sum("v")).first()[0] == 2**63 - 1
    with pytest.raises(Exception, match="beyond signed 64 bits"):
        spark.range(2).select(F.lit(2**63 - 1).alias("v")).agg(checked_sum("v")).collect()

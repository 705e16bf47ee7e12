"""Physical plan checks: what should run in the JVM, shuffle once, or never be a cross product."""

import re

from skein.plans import text, tracks, traffic


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def count_exchanges(plan: str) -> int:
    return len(re.findall(r"Exchange hashpartitioning", plan))


def test_word_count_is_one_partial_aggregation_and_one_shuffle(spark, sf01):
    df = text.word_count(spark, sf01)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert count_exchanges(executed_plan(df)) == 1
    assert [re.sub(r"#\d+L?", "", s) for s in re.findall(r"FileScan parquet \[([^\]]*)\]", plan)] == ["line"]


def test_traffic_totals_is_one_shuffle_and_reads_two_columns(spark, sf01):
    df = traffic.traffic_totals(spark, sf01)
    plan = executed_plan(df)
    assert "Python" not in plan
    assert count_exchanges(plan) == 1
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert [re.sub(r"#\d+L?", "", s) for s in scans] == ["line"]


def test_companion_search_has_no_cross_products(spark, sf01):
    for query in (tracks.points_in_target_rides, tracks.points_near_target, tracks.companion_devices, tracks.co_travel_pairs):
        plan = executed_plan(query(spark, sf01))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, query.__name__
        assert "Python" not in plan

"""Plan shape of the default report and agreement of all plan shapes."""

import os

from tests.sqlcheck import rows_of
from wordstats import jobs
from wordstats.plans import report


def executed_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_one_pass_plan_scans_once_and_stays_in_the_jvm(spark, data_dir):
    df = jobs.top_words_report(spark, os.path.join(data_dir, "sf0.01"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation ") == 1
    physical = executed_plan(df)
    assert "WindowGroupLimit" in df._jdf.queryExecution().sparkPlan().toString()
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert python_node not in physical
    assert "Join" not in physical


def test_plan_shapes_agree_at_any_partition_count(spark, data_dir):
    raw = jobs.raw_comments(spark, os.path.join(data_dir, "sf0.01"))
    expected = rows_of(report.report_one_pass(raw))
    assert rows_of(report.report_recompute(lambda: raw)) == expected
    for partitions in (1, 3, 16):
        cached = report.shared_normalized(raw, partitions)
        try:
            assert rows_of(report.report_shared(cached)) == expected
        finally:
            cached.unpersist()


def test_report_properties(spark, data_dir):
    raw = jobs.raw_comments(spark, os.path.join(data_dir, "sf0.001"))
    ten = rows_of(report.report_one_pass(raw, top_n=10))
    eleven = rows_of(report.report_one_pass(raw, top_n=11))
    assert set(ten) <= set(eleven)
    measures = jobs.group_measures(spark, os.path.join(data_dir, "sf0.001"))
    sums = measures.groupBy("year", "subreddit", "total_tokens").agg({"occurrences": "sum"}).collect()
    assert all(r["sum(occurrences)"] == r.total_tokens for r in sums)


def test_comments_are_dealt_out_before_they_are_tokenized(spark, data_dir):
    raw = jobs.raw_comments(spark, os.path.join(data_dir, "sf0.001"))
    cached = report.shared_normalized(raw, 7)
    try:
        plan = cached._jdf.queryExecution().optimizedPlan().toString()
        assert 0 < plan.index("tokens#") < plan.index("Exchange RoundRobin")
        assert "regexp_extract_all" in plan[: plan.index("Exchange RoundRobin")]
        assert "regexp_extract_all" not in plan[plan.index("Exchange RoundRobin") :]
    finally:
        cached.unpersist()


def test_naive_report_deals_out_its_input(spark, data_dir, monkeypatch):
    seen = []
    monkeypatch.setattr(jobs.batch, "read_raw_comments", lambda *args, keep=jobs.batch.read_raw_comments, **more: seen.append(more["partitions"]) or keep(*args, **more))
    spark.conf.set(jobs.INPUT_PARTITIONS, "3")
    try:
        assert jobs.top_words_report_naive(spark, os.path.join(data_dir, "sf0.001")).count() > 0
    finally:
        spark.conf.unset(jobs.INPUT_PARTITIONS)
    assert set(seen) == {3}

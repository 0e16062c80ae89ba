"""Rare inputs: values at the edge of their range, partial writes, and plans that must keep their shape."""

import os

import pytest

from wordstats import jobs
from wordstats.operators import analytics, approx, clean, compare, ranking, similarity, validate
from wordstats.plans import incremental
from wordstats.sources.reports import REPORT_COLUMNS, in_one_sorted_partition

NORMALIZED = "comment_id string, year int, subreddit string, score double, tokens array<string>"


def plan_of(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def stored_report(spark, **changes):
    row = dict(year="2014", subreddit="a", comments="1", avg_score="0.0", word="hello", occurrences="1",
               total_tokens="1", relative_frequency="1.0", rank="1") | changes
    return spark.createDataFrame([tuple(row[c] for c in REPORT_COLUMNS)], ", ".join(f"{c} string" for c in REPORT_COLUMNS))


def test_zero_total_tokens_is_a_bad_frequency(spark):
    broken = validate.validate_stored_report(stored_report(spark, total_tokens="0")).collect()
    assert ("bad_frequency", 1) in [(r.rule, r.rows) for r in broken]


def test_negative_zero_equals_zero(spark):
    result = compare.compare_reports_by_value(stored_report(spark), stored_report(spark, avg_score="-0.0")).first()
    assert result.identical


def test_last_possible_year(spark):
    rows = spark.createDataFrame([("x", 2147483647, "a", 1.0, ["hello"])], NORMALIZED)
    assert analytics.word_trend_by_year(rows).count() == 1


def test_yearly_merge_of_nothing(spark, scratch):
    assert incremental.merge_all(spark, spark.createDataFrame([], NORMALIZED), scratch).count() == 0


def test_merged_years_are_not_counted_again(spark, scratch):
    rows = spark.createDataFrame([("x", 2013, "a", 1.0, ["hello"]), ("y", 2014, "a", 1.0, ["hello"])], NORMALIZED)
    incremental.merge_all(spark, rows.where("year = 2013"), scratch)
    assert incremental.merge_all(spark, rows, scratch).first().occurrences == 2
    staged = spark.read.parquet(f"{scratch}/batches").select("year").distinct().collect()
    assert [r.year for r in staged] == [2014]


def test_counts_beyond_the_root_of_the_largest_integer(spark, monkeypatch):
    counts = spark.createDataFrame([(2014, "a", "hello", 4_000_000_000)], "year int, subreddit string, word string, occurrences bigint")
    monkeypatch.setattr(similarity, "word_counts", lambda normalized: normalized)
    assert similarity.unit_vectors(counts).first().w == pytest.approx(1.0)


def test_report_file_is_sorted_after_it_is_one_partition(spark):
    plan = plan_of(in_one_sorted_partition(stored_report(spark))).splitlines()
    assert plan[0].startswith("Sort [year") and "Repartition 1, true" in plan[1]


def test_sample_does_not_depend_on_partitions(spark, data_dir):
    raw = jobs.raw_comments(spark, os.path.join(data_dir, "sf0.001"))
    ids = lambda n: sorted(r.comment_id for r in approx.sample_comments(raw.repartition(n)).collect())
    assert ids(2) == ids(7) and 0 < len(ids(2)) < raw.count() / 4


@pytest.mark.parametrize("step", [clean.normalize_comments, clean.drop_tokenless_comments])
def test_tokens_are_computed_once(spark, data_dir, step):
    raw = jobs.raw_comments(spark, os.path.join(data_dir, "sf0.001"))
    assert plan_of(step(raw)).count("regexp_extract_all") == 1


def test_long_top_lists_are_cut_in_parts_first(spark, monkeypatch):
    rows = spark.range(500).selectExpr("id % 2 as k", "id")
    want = sorted(map(tuple, ranking.top_n_per_group(rows, ["k"], [rows["id"].desc()], 100).collect()))
    monkeypatch.setattr(ranking, "PARTIAL_LIMIT", 10)
    assert sorted(map(tuple, ranking.top_n_per_group(rows, ["k"], [rows["id"].desc()], 100).collect())) == want

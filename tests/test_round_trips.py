"""Queries without a SQL statement, checked by exact round trips and brute force."""

import math
import os

from tests.sqlcheck import rows_of
from wordstats import jobs
from wordstats.operators import approx
from wordstats.plans.report import report_one_pass
from wordstats.sources.reports import read_report_csv, write_report_csv


def test_sampling_everything_gives_the_full_report(spark, data_dir):
    raw = jobs.raw_comments(spark, os.path.join(data_dir, "sf0.001"))
    assert rows_of(report_one_pass(approx.sample_comments(raw, fraction=1.0))) == rows_of(report_one_pass(raw))


def test_sampled_report_is_drawn_from_the_sample(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    sampled = jobs.sampled_top_words_report(spark, tables, fraction=0.3, seed=7)
    full_groups = {(r.year, r.subreddit) for r in jobs.comment_stats(spark, tables).collect()}
    rows = sampled.collect()
    assert rows and all((r.year, r.subreddit) in full_groups and r.sample_fraction == 0.3 for r in rows)
    assert rows_of(sampled) == rows_of(jobs.sampled_top_words_report(spark, tables, fraction=0.3, seed=7))


def test_written_csv_parses_back_to_the_report(spark, data_dir, scratch):
    report = report_one_pass(jobs.raw_comments(spark, os.path.join(data_dir, "sf0.01")))
    out = os.path.join(scratch, "report")
    write_report_csv(report, out)
    assert len([n for n in os.listdir(out) if n.startswith("part-")]) == 1
    text = read_report_csv(spark, out).collect()
    want = {(r.year, r.subreddit, r.word): r for r in report.collect()}
    assert len(text) == len(want)
    for t in text:
        r = want[(int(t.year), t.subreddit, t.word)]
        assert (int(t.comments), int(t.occurrences), int(t.total_tokens), int(t.rank)) == (
            r.comments, r.occurrences, r.total_tokens, r.rank)
        for printed, value in ((t.avg_score, r.avg_score), (t.relative_frequency, r.relative_frequency)):
            parsed = float(printed)
            assert (math.isnan(parsed) and math.isnan(value)) or parsed == value
    ordered = [(int(t.year), t.subreddit, int(t.rank), t.word) for t in text]
    assert ordered == sorted(ordered)


def test_both_report_jobs_agree_on_their_written_files(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    verdict = jobs.plans_agree_check(spark, tables).first()
    assert verdict.report_rows == jobs.top_words_report(spark, tables).count() > 0
    assert (verdict.only_left, verdict.only_right, verdict.identical) == (0, 0, True)


def test_topic_words_list_each_topic_by_weight(spark, data_dir):
    rows = jobs.topic_words(spark, os.path.join(data_dir, "sf0.001"), top_words=5).collect()
    by_topic = {}
    for r in rows:
        by_topic.setdefault(r.topic, []).append(r)
    assert len(by_topic) == 10
    for words in by_topic.values():
        words.sort(key=lambda r: r.rank)
        assert [r.rank for r in words] == [1, 2, 3, 4, 5]
        assert all(a.weight >= b.weight for a, b in zip(words, words[1:]))


def test_storing_normalized_comments_twice_replaces_the_table(spark, data_dir, scratch):
    from wordstats.sources.tables import store_table

    normalized = jobs.normalized(spark, os.path.join(data_dir, "sf0.001"))
    path = os.path.join(scratch, "normalized")
    store_table(normalized, path)
    stored = store_table(normalized, path)
    assert rows_of(stored) == rows_of(normalized)

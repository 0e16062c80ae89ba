from wordstats.operators.validate import validate_stored_report
from wordstats.sources.reports import REPORT_COLUMNS

SCHEMA = ", ".join(f"{c} string" for c in REPORT_COLUMNS)


def row(word, occ, rank, total="9", rf=None, comments="3", avg="3.5", year="2020", sub="science"):
    rf = rf if rf is not None else repr(int(occ) / int(total))
    return (year, sub, comments, avg, word, occ, total, rf, rank)


def rules(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return {(r.subreddit, r.rule): r.rows for r in validate_stored_report(df).collect()}


def test_a_correct_report_breaks_nothing(spark):
    good = [row("computing", "2", "1"), row("physics", "2", "2"), row("matter", "1", "3")]
    assert rules(spark, good) == {}


def test_each_rule(spark):
    rows = [
        row("computing", "2", "1"), row("computing", "2", "1"),  # duplicate
        row("physics", "2", "2", rf="0.5"),  # bad_frequency
        row("matter", "1", "4"),  # ranks are 1, 2, 4: bad_ranks for all three distinct rows
        row("quantum", "x", "1", sub="other", rf="0.5"),  # unparsable
        row("alpha", "1", "1", sub="mixed", comments="2"), row("bravo", "1", "2", sub="mixed"),
        row("gamma", "1", "3", sub="mixed"),  # mixed_group: one row outside the common triple
        row("zulu", "1", "1", sub="order"), row("yankee", "3", "2", sub="order"),  # bad_order twice
        row("xray", "3", "3", sub="order"),
    ]
    got = rules(spark, rows)
    assert got[("science", "duplicate")] == 1
    assert got[("science", "bad_frequency")] == 1
    assert got[("science", "bad_ranks")] == 3
    assert got[("other", "unparsable")] == 1
    assert got[("mixed", "mixed_group")] == 1
    assert got[("order", "bad_order")] == 2

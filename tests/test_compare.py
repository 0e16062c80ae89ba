import pytest
from pyspark.errors import AnalysisException

from wordstats.operators.compare import compare_reports_by_value, compare_tables, report_diff_groups, rows_only_in
from wordstats.sources.reports import REPORT_COLUMNS, align_report

SCHEMA = ", ".join(f"{c} string" for c in REPORT_COLUMNS)
R1 = ("2020", "science", "3", "3.5", "quantum", "2", "9", "0.2222222222222222", "1")
R2 = ("2020", "science", "3", "3.5", "physics", "2", "9", "0.2222222222222222", "2")


def table(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def verdict(df):
    r = df.first()
    return r.only_left, r.only_right, r.identical


def test_order_does_not_matter(spark):
    assert verdict(compare_tables(table(spark, [R1, R2]), table(spark, [R2, R1]))) == (0, 0, True)


def test_duplicates_count(spark):
    assert verdict(compare_tables(table(spark, [R1, R1, R2]), table(spark, [R1, R2]))) == (1, 0, False)


def test_extra_and_reordered_columns_are_ignored(spark):
    right = spark.createDataFrame([(R1[::-1] + ("note",))], ", ".join(f"{c} string" for c in REPORT_COLUMNS[::-1]) + ", run_note string")
    assert verdict(compare_tables(table(spark, [R1]), align_report(right))) == (0, 0, True)


def test_null_equals_null(spark):
    with_null = R1[:4] + (None,) + R1[5:]
    assert verdict(compare_tables(table(spark, [with_null]), table(spark, [with_null]))) == (0, 0, True)


def test_text_comparison(spark):
    padded = R1[:3] + ("3.50",) + R1[4:]
    assert verdict(compare_tables(table(spark, [R1]), table(spark, [padded]))) == (1, 1, False)
    assert verdict(compare_reports_by_value(table(spark, [R1]), table(spark, [padded]))) == (0, 0, True)


def test_by_value_ignores_last_digit_noise_but_not_real_changes(spark):
    noisy = R1[:7] + ("0.2222222222222223",) + R1[8:]
    other = R1[:7] + ("0.2222",) + R1[8:]
    assert verdict(compare_reports_by_value(table(spark, [R1]), table(spark, [noisy]))) == (0, 0, True)
    assert verdict(compare_reports_by_value(table(spark, [R1]), table(spark, [other]))) == (1, 1, False)


def test_missing_column_is_an_error(spark):
    without_rank = spark.createDataFrame([R1[:8]], ", ".join(f"{c} string" for c in REPORT_COLUMNS[:8]))
    with pytest.raises(AnalysisException):
        align_report(without_rank).collect()


def test_rows_only_in_and_groups(spark):
    a = table(spark, [R1, R1, R1, R2])
    b = table(spark, [R1, R2, R2])
    rows = {(r.side, r.word, r.copies) for r in rows_only_in(a, b).collect()}
    assert rows == {("left", "quantum", 2), ("right", "physics", 1)}
    groups = [(r.only_left, r.only_right) for r in report_diff_groups(a, b).collect()]
    assert groups == [(2, 1)]


def test_empty_tables_are_identical(spark):
    assert verdict(compare_tables(table(spark, []), table(spark, []))) == (0, 0, True)

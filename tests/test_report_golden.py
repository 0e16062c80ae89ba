import os

from wordstats.plans.batch import run_naive_report, run_optimized_report
from wordstats.plans.report import report_one_pass
from wordstats.sources.comments import read_raw_comments
from wordstats.sources.reports import write_report_csv

# A hand-made dump: only data rows 1-3, 14 and 15 are valid comments.
GOLDEN_INPUT = """year,subreddit,score,body
2020,science,10,Quantum physics and QUANTUM computing
2020," science ",-2,Physics rocks! See https://example.org/quantum
2020,science,2.5,"Computing, because these theories matter"
2020,science,100,it is so ok
2020,science,7,[deleted]
2020,science,7," [removed] "
2020,science,abc,quantum quantum
2020,science,,quantum quantum
" 2020",science,1,quantum quantum
2020.0,science,1,quantum
,science,1,quantum
2020,,1,quantum
2020,science,1,
2020,Science,1,quantum
2021,science,1e1,alpha123bravo alpha
"""

# Expected file for top_n = 4: alphabetical tie-breaks, a cut through a tie,
# the denominator taken before the cut, case-sensitive keys, short groups.
GOLDEN_OUTPUT = """year,subreddit,comments,avg_score,word,occurrences,total_tokens,relative_frequency,rank
2020,Science,1,1.0,quantum,1,1,1.0,1
2020,science,3,3.5,computing,2,9,0.2222222222222222,1
2020,science,3,3.5,physics,2,9,0.2222222222222222,2
2020,science,3,3.5,quantum,2,9,0.2222222222222222,3
2020,science,3,3.5,matter,1,9,0.1111111111111111,4
2021,science,1,10.0,alpha,2,3,0.6666666666666666,1
2021,science,1,10.0,bravo,1,3,0.3333333333333333,2
"""

HEADER_ONLY = GOLDEN_OUTPUT.splitlines(keepends=True)[0]


def _write_input(folder):
    path = os.path.join(folder, "comments.csv")
    with open(path, "w") as f:
        f.write(GOLDEN_INPUT)
    return path


def _data_files(folder):
    return [n for n in os.listdir(folder) if n.startswith("part-")]


def _read_single(folder):
    files = _data_files(folder)
    assert len(files) == 1, files
    with open(os.path.join(folder, files[0])) as f:
        return f.read()


def test_naive_job_golden(spark, scratch):
    src = _write_input(scratch)
    out = os.path.join(scratch, "naive")
    run_naive_report(spark, src, out, top_n=4)
    assert _read_single(out) == GOLDEN_OUTPUT


def test_optimized_job_golden_and_rerun_replaces(spark, scratch):
    src = _write_input(scratch)
    out = os.path.join(scratch, "optimized")
    persisted_before = spark.sparkContext._jsc.sc().getPersistentRDDs().size()
    run_optimized_report(spark, src, out, top_n=4, partitions=3)
    run_optimized_report(spark, src, out, top_n=4, partitions=7)
    assert _read_single(out) == GOLDEN_OUTPUT
    # The shared table is released after the write.
    assert spark.sparkContext._jsc.sc().getPersistentRDDs().size() == persisted_before


def test_one_pass_golden(spark, scratch):
    src = _write_input(scratch)
    out = os.path.join(scratch, "one_pass")
    write_report_csv(report_one_pass(read_raw_comments(spark, src), top_n=4), out)
    assert _read_single(out) == GOLDEN_OUTPUT


def test_non_positive_top_n_gives_header_only(spark, scratch):
    src = _write_input(scratch)
    for top_n in (0, -3):
        out = os.path.join(scratch, f"empty{abs(top_n)}")
        run_naive_report(spark, src, out, top_n=top_n)
        assert _read_single(out) == HEADER_ONLY


def test_command_line_report_and_compare(spark, scratch):
    from wordstats.cli import main

    src = _write_input(scratch)
    first, second = os.path.join(scratch, "first"), os.path.join(scratch, "second")
    assert main(["report", src, first, "--top-n", "4"]) == 0
    assert main(["report", src, second, "--plan", "naive", "--top-n", "4"]) == 0
    assert main(["compare", first, second]) == 0
    # A copy of the report missing its last row differs.
    trimmed = os.path.join(scratch, "trimmed")
    os.makedirs(trimmed)
    with open(os.path.join(trimmed, "part-00000.csv"), "w") as f:
        f.write("".join(GOLDEN_OUTPUT.splitlines(keepends=True)[:-1]))
    assert main(["compare", first, trimmed]) == 1

"""Command-line entry points for spark-submit.

    spark-submit --py-files wordstats.zip wordstats/cli.py report INPUT OUTPUT
                 [--plan optimized|naive] [--top-n 10] [--partitions 200] [--format csv]
    spark-submit --py-files wordstats.zip wordstats/cli.py compare REPORT_A REPORT_B

``report`` writes the top-words report as one sorted, headed CSV file.
``compare`` prints both surplus counts and the verdict, and exits with
status 1 when the two stored reports differ.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from wordstats.operators.compare import compare_tables
from wordstats.plans.batch import run_naive_report, run_optimized_report
from wordstats.plans.report import DEFAULT_PARTITIONS, DEFAULT_TOP_N
from wordstats.sources.reports import read_stored_report


def compare_report_folders(spark: SparkSession, path_a: str, path_b: str) -> tuple[int, int, bool]:
    """(only_left, only_right, identical) for two stored report folders, compared as text."""
    verdict = compare_tables(read_stored_report(spark, path_a), read_stored_report(spark, path_b)).first()
    return verdict.only_left, verdict.only_right, verdict.identical


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="wordstats")
    commands = parser.add_subparsers(dest="command", required=True)
    report = commands.add_parser("report", help="write the top-words report as one CSV file")
    report.add_argument("input")
    report.add_argument("output")
    report.add_argument("--plan", choices=("optimized", "naive"), default="optimized")
    report.add_argument("--top-n", type=int, default=DEFAULT_TOP_N)
    report.add_argument("--partitions", type=int, default=DEFAULT_PARTITIONS)
    report.add_argument("--format", default="csv")
    compare = commands.add_parser("compare", help="check that two stored reports hold the same rows")
    compare.add_argument("report_a")
    compare.add_argument("report_b")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"wordstats-{args.command}").getOrCreate()
    if args.command == "report":
        if args.plan == "naive":
            run_naive_report(spark, args.input, args.output, args.top_n, fmt=args.format)
        else:
            run_optimized_report(spark, args.input, args.output, args.top_n, args.partitions, fmt=args.format)
        return 0
    only_left, only_right, identical = compare_report_folders(spark, args.report_a, args.report_b)
    print(f"rows only in {args.report_a}: {only_left}")
    print(f"rows only in {args.report_b}: {only_right}")
    print("reports are identical" if identical else "reports differ")
    return 0 if identical else 1


if __name__ == "__main__":
    sys.exit(main())

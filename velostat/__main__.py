"""Command line: run the nine studies over a period's monthly files.

    spark-submit --py-files velostat.zip velostat/__main__.py \\
        --years 2017 --months 4 5 6 7 8 9 10 11 12 \\
        --input hdfs:///data/bikes --output hdfs:///reports/2017 [--strict]

or, on one machine, ``python -m velostat`` with the same arguments.

Months are read from ``{input}/{year}{month:02}_movements.json`` (a file or a
folder of parts). Each run writes a new folder ``{output}/run-<time>-<id>``
holding ``<study>`` (Parquet) and ``<study>.txt`` (text) per study; the
newest completed run is the current report set. The run prints one line per
study with its row count. ``--exclude-years 2017 --exclude-months 5`` reproduces the
legacy period exclusion.
"""

from __future__ import annotations

import argparse
import sys

from velostat.period import StudyPeriod
from velostat.plans.jobs import run_studies
from velostat.session import create_session
from velostat.sources.lines import read_monthly_files


def parse_args(argv: list[str]) -> argparse.Namespace:
    ap = argparse.ArgumentParser(prog="velostat", description=__doc__.split("\n")[0])
    ap.add_argument("--years", type=int, nargs="+", required=True,
                    help="years of the period; rates count four weeks per year and month")
    ap.add_argument("--months", type=int, nargs="+", required=True,
                    help="months (1-12) of every listed year")
    ap.add_argument("--input", required=True, help="folder of monthly JSON Lines files")
    ap.add_argument("--output", required=True, help="folder for the reports")
    ap.add_argument("--strict", action="store_true",
                    help="abort on an absent month or an undecodable line")
    ap.add_argument("--exclude-years", type=int, nargs="*", default=[],
                    help="years whose files are not read (divisors unchanged)")
    ap.add_argument("--exclude-months", type=int, nargs="*", default=[],
                    help="months whose files are not read (divisors unchanged)")
    return ap.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    period = StudyPeriod(tuple(args.years), tuple(args.months),
                         tuple(args.exclude_years), tuple(args.exclude_months))
    spark = create_session("velostat-studies")
    lines = read_monthly_files(spark, args.input, period,
                               on_missing="error" if args.strict else "skip")
    # A strict read has found every requested file, the empty ones included.
    arrived = period.distinct_loaded_files() if args.strict else ()
    for row in run_studies(spark, lines, period, args.output, args.strict, arrived).collect():
        print(f"{row.study}\t{row.row_count}")
    return 0


if __name__ == "__main__":
    sys.exit(main())

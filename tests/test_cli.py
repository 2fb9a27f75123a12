"""The command line runs a full study over monthly files."""

import os

from tests.fixtures import write_golden_files
from velostat.__main__ import main
from velostat.plans.jobs import latest_studies


def test_cli_runs_golden_files(spark, scratch, capsys):
    folder = os.path.join(scratch, "in")
    os.makedirs(folder)
    write_golden_files(folder)
    out = os.path.join(scratch, "out")
    assert main(["--years", "2017", "2018", "--months", "4", "5", "--input", folder,
                 "--output", out, "--strict"]) == 0
    printed = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert printed["round_trips_by_station"] == "3"
    assert os.path.isdir(os.path.join(latest_studies(spark, out), "departure_ranking.txt"))

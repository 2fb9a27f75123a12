"""Building blocks: size-checked joins and the file inventory."""
from velostat.period import StudyPeriod
from velostat.plans.ingest import file_inventory
from velostat.sources.tables import read_table


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_inventory_lists_a_repeated_month_once(spark, sf001):
    lines = read_table(spark, sf001, "movement_lines")
    inv = file_inventory(spark, lines, StudyPeriod((2017,), (4, 4, 11))).collect()
    assert [(r.source_file, r.present) for r in inv] == [
        ("201704_movements.json", True), ("201711_movements.json", False)]

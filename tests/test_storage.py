"""Work folders and snapshot versions."""

import os

from velostat.session import shared_dir, work_dir


def test_work_dirs_are_fresh_and_under_the_shared_folder(spark):
    a, b = work_dir(spark, "x"), work_dir(spark, "x")
    assert a != b
    assert a.startswith(shared_dir(spark))

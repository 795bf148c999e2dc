"""A study stage that was stopped is written again in full."""

from __future__ import annotations

import pytest

from panelforge.plans.reports import finished
from panelforge.session import scratch_path


def test_stopped_stages_are_written_again(spark):
    out, paths = scratch_path(spark, "test_restart"), []

    def write(path, stop):
        paths.append(path)
        spark.range(25 if stop else 100).write.parquet(path)
        if stop:
            raise RuntimeError("stopped halfway")

    for _ in range(2):
        with pytest.raises(RuntimeError):
            finished(spark, out, "totals", lambda path: write(path, True))
    done = finished(spark, out, "totals", lambda path: write(path, False))
    assert spark.read.parquet(done).count() == 100 and len(set(paths)) == 3
    assert finished(spark, out, "totals", lambda path: write(path, True)) == done

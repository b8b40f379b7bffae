"""Each job against its brute-force reference SQL, on the smallest data set and on the copy
with nulls, repeated rows and repeated keys."""

import importlib
import os

import pytest

from compare import compare, duck


def _run(spark, module, job, data_dir):
    mod = importlib.import_module(f"gapwise.jobs.{module}")
    sql = getattr(mod, f"{job.upper()}_SQL")
    return compare(getattr(mod, job)(spark, data_dir), sql, data_dir)


def test_duck_views(data_root):
    con = duck(os.path.join(data_root, "sf0.001"))
    assert con.sql("SELECT count(*) FROM subject_lines").fetchall()[0][0] > 0

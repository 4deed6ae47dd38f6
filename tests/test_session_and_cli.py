"""The work folder comes from the session; the command line lists and runs jobs."""

from __future__ import annotations

import contextlib
import io

from helpers import tables_dir
from reviewlens.__main__ import main
from reviewlens.catalog import JOBS
from reviewlens.session import CHECKPOINT_CONF, checkpoint_root, new_work_dir


def test_work_dirs_live_under_the_session_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get(CHECKPOINT_CONF).rstrip("/")
    a, b = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert a != b and a.startswith(root + "/job/") and b.startswith(root + "/job/")
    assert spark.sparkContext.getCheckpointDir() is not None


def test_catalog_functions_take_session_and_folder():
    assert len(JOBS) >= 60
    for name, fn in JOBS.items():
        assert fn.__code__.co_argcount >= 2, name
        assert (fn.__doc__ or "").strip(), name


def test_command_line_lists_and_runs(spark):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        assert main(["list"]) == 0
    assert "daily_brand_ranking" in out.getvalue()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        assert main(["run", "collection_brand_totals", tables_dir("sf0.001"), "--show", "3"]) == 0
    assert "rnk" in out.getvalue()

"""Feed and stream jobs against their reference SQL, on the smallest tables and the odd-rows copy."""

from __future__ import annotations

import contextlib
import io

import pytest

from helpers import as_multiset, duckdb_rows, tables_dir
from reviewlens.catalog import JOBS
from reviewlens.plans.feed_sql import REFERENCE_SQL

NAMES = sorted(n for n in REFERENCE_SQL if n in JOBS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_feed_job_matches_reference_sql(spark, name, folder):
    d = tables_dir(folder)
    with contextlib.redirect_stdout(io.StringIO()):
        df = JOBS[name](spark, d)
        got = df.collect()
    cols, expected = duckdb_rows(d, REFERENCE_SQL[name])
    assert list(df.columns) == cols
    assert as_multiset(got) == as_multiset(expected)

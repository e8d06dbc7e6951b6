"""Every exact job equals its DuckDB statement on the test tables."""

import os

import pytest
from sql_compare import compare

from verdictlab import jobs
from verdictlab.operators import sql as statements

NAMES = statements.names()


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_statement(spark, data_root, name, scale):
    data_dir = f"{data_root}/{scale}"
    if not os.path.isdir(data_dir):
        pytest.skip(f"no tables at {data_dir}")
    extra, missing = compare(getattr(jobs, name)(spark, data_dir), data_dir, statements.statement(name))
    assert not extra and not missing, (list(extra)[:3], list(missing)[:3])

"""Test that every job with a reference SQL statement returns exactly the same rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from gameshelf import statements
from gameshelf.jobs import JOBS
from tests.helpers import assert_matches_statement

JOBS_WITH_SQL = [name for name in JOBS if name in statements.list_statement_names()]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, name, sample_dir, awkward_dir, empty_dir):
    def check_dataset(data_dir):
        assert_matches_statement(JOBS[name](spark, data_dir), name, data_dir)

    # Jobs this small spend most of their time waiting, so check the datasets concurrently.
    with ThreadPoolExecutor() as pool:
        list(pool.map(check_dataset, [sample_dir, awkward_dir, empty_dir]))

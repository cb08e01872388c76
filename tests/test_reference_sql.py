"""Every report with reference SQL returns the same rows as that SQL."""

import pytest

from lendwise.operators.reference_sql import reference_sql, reference_sql_names
from lendwise.plans.catalog import jobs
from tests.compare import assert_matches_sql, duck

NAMES = reference_sql_names()


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_reference_sql(spark, medium_dir, name):
    job = jobs()[name]
    n = assert_matches_sql(job(spark, medium_dir), duck(medium_dir), reference_sql(name))
    assert n > 0


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    job = jobs()[name]
    assert_matches_sql(job(spark, odd_dir), duck(odd_dir), reference_sql(name))

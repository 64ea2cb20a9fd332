"""Every report with reference SQL gives the same rows as that SQL."""

import pytest

from subsight.plans import reports
from subsight.plans.oracles import report_sql
from tests.compare import assert_same
from tests.conftest import data_dir

SQL = report_sql()
NAMES = sorted(n for n in SQL if hasattr(reports, n))


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_report_matches_sql(spark, name, data):
    root = data_dir(data)
    df = getattr(reports, name)(spark, root)
    assert_same(df, root, SQL[name])

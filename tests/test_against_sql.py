"""Check each report that has a SQL equivalent against the reference query in its package's ``crosscheck_sql``."""

import re

import pytest

from tests.compare import assert_matches_sql, get_physical_plan
from tripstrata.analysis import crosscheck_sql as analysis_sql
from tripstrata.catalog import REPORTS
from tripstrata.explore import crosscheck_sql as explore_sql
from tripstrata.models import crosscheck_sql as models_sql
from tripstrata.plans import crosscheck_sql as plans_sql
from tripstrata.quality import crosscheck_sql as quality_sql
from tripstrata.session import run_concurrently

SQL_BY_REPORT = {
    name: getattr(module, name.upper())
    for name in REPORTS
    for module in (analysis_sql, explore_sql, models_sql, plans_sql, quality_sql)
    if hasattr(module, name.upper())
}


@pytest.mark.parametrize("name", SQL_BY_REPORT)
def test_report_matches_reference_sql(spark, medium_dir, dirty_dir, empty_dir, name):
    def run_and_check_report(data_dir):
        report_df = REPORTS[name](spark, data_dir)
        assert_matches_sql(report_df, data_dir, SQL_BY_REPORT[name])
        return report_df

    # These small jobs spend most of their time waiting, so process the three snapshots concurrently.
    for report_df in run_concurrently(
        spark, run_and_check_report, [medium_dir, dirty_dir, empty_dir]
    ):
        assert not re.findall(
            "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(report_df)
        )

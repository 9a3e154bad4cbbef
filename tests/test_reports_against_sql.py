"""Compare each report with its reference SQL, where one exists, on realistic, edge-case and empty tables."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from tests.support import assert_matches_sql, settings
from watchtally.plans.registry import REPORTS


def get_reference_sql(report):
    module = f"{report.__module__}_sql"
    return find_spec(module) and getattr(
        import_module(module), f"{report.__name__.upper()}_SQL", None
    )


REPORTS_WITH_SQL = [report for report in REPORTS.values() if get_reference_sql(report)]


@pytest.fixture
def contrary_session(spark):
    """Yield a session with non-default settings to expose hidden configuration assumptions."""
    conf_overrides = {
        "spark.sql.session.timeZone": "Asia/Kolkata",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.caseSensitive": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.shuffle.partitions": "3",
    }
    with settings(spark, conf_overrides):
        yield spark


@pytest.mark.parametrize("report", REPORTS_WITH_SQL)
def test_report_matches_reference_sql(spark, data_dir, report):
    assert_matches_sql(report(spark, data_dir), data_dir, get_reference_sql(report))


@pytest.mark.parametrize("report", REPORTS_WITH_SQL)
def test_report_matches_sql_with_extreme_values_and_non_default_settings(
    contrary_session, extreme_dir, report
):
    assert_matches_sql(
        report(contrary_session, extreme_dir), extreme_dir, get_reference_sql(report)
    )

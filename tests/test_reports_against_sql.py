"""Tests that each report with a reference SQL query returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from tests.building import write_tables
from tests.comparing import assert_same_rows, run_sql
from tickerloom.queries.catalog import reports


def _find_report_sql(name):
    module_name = f"{reports()[name].__module__}_sql"
    return (
        getattr(import_module(module_name), name.upper(), None)
        if find_spec(module_name)
        else None
    )


REPORTS_WITH_SQL = [name for name in reports() if _find_report_sql(name)]
# Ties can go either way when rounding to three decimal places.
TOLERANCES = {"indicator_chart_series": 0.001001}


@pytest.fixture(scope="module")
def settings(spark, cluster_like, sample_dir, odd_dir, tmp_path_factory):
    """Map each test dataset to its Spark session and input directory."""
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"))
    return {
        "sample": (spark, sample_dir),
        "odd": (cluster_like, odd_dir),
        "empty": (spark, empty_dir),
    }


@pytest.fixture(scope="module")
def results(request, settings):
    """Run the selected reports concurrently, since a single small job leaves most cores idle."""

    def run_report(name, tables):
        return reports()[name](*settings[tables]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_report, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_report_matches_reference_sql(settings, results, name, tables):
    expected = run_sql(_find_report_sql(name), settings[tables][1])
    assert_same_rows(
        results[name, tables].result(), expected, TOLERANCES.get(name, 1e-9)
    )
    assert tables != "odd" or expected.num_rows > 0


@pytest.mark.parametrize("name", sorted(reports().keys() - REPORTS_WITH_SQL))
@pytest.mark.parametrize("tables", ["empty"])
def test_reports_without_sql_return_no_rows_for_empty_input(results, name, tables):
    assert results[name, tables].result().num_rows == 0

"""Test that each exact report matches the reference SQL statement of the same name."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor
from itertools import product
from operator import itemgetter

import pytest

from prepkit import plans, streaming
from prepkit.operators.joins import HOT_KEY_ROWS_CONF
from prepkit.statements import load_statements
from prepkit.workspace import settings
from tests.support import assert_same_table, run_sql

STATEMENTS = load_statements()
REPORTS = {
    name: report
    for package in (plans, streaming)
    for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    for name, report in vars(importlib.import_module(module.name)).items()
    if name in STATEMENTS
}
# Reports that return rows or run a fit step even on empty input.
EMPTY_INPUT_SENSITIVE_REPORTS = [
    "acquisition_funnel",
    "anova_error_by_factor",
    "audit_acquired_properties",
    "error_trend_by_feature",
    "explore_valuation_error",
    "flower_pair_density",
    "iqr_fences",
    "measure_correlations",
    "missing_threshold_sweep",
    "nulls_by_column",
    "one_hot_customers",
    "stream_outlier_alerts",
    "stream_running_profile",
    "summarize_customers",
    "upper_outlier_report",
]


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected reports concurrently, since each mostly waits on small Spark jobs.

    The low hot-key threshold exercises the skew handling that large tables would trigger.
    """

    def run_report(name, data_dir):
        return REPORTS[name](spark, data_dir).toArrow()

    cases = [
        t.callspec.params for t in request.session.items if t.module is request.module
    ]
    with settings(spark, {HOT_KEY_ROWS_CONF: 20}), ThreadPoolExecutor(4) as pool:
        return {
            (name, folder): pool.submit(
                run_report, name, request.getfixturevalue(folder)
            )
            for name, folder in map(itemgetter("name", "folder"), cases)
        }


@pytest.mark.parametrize(
    ("name", "folder"),
    [
        *product(sorted(REPORTS), ["awkward_dir"]),
        *product(EMPTY_INPUT_SENSITIVE_REPORTS, ["empty_dir"]),
    ],
)
def test_report_matches_reference_sql(request, results, name, folder):
    expected = run_sql(request.getfixturevalue(folder), STATEMENTS[name])
    assert expected.num_rows or folder == "empty_dir"
    assert_same_table(results[name, folder].result(), expected)

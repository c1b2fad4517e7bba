"""Order attribution, paths, products, cohorts and sessions against their reference SQL."""

import pytest
from pyspark.sql import functions as F

from touchcredit.jobs import acquisition, marts, orders
from touchcredit.jobs.common import staged_from_raw
from touchcredit.operators.orders import order_paths
from tests.conftest import assert_same_rows, rows_of

CASES = [
    (orders.order_attribution_mart, orders.ORDER_ATTRIBUTION_SQL),
    (orders.product_channel_sales, orders.PRODUCT_SALES_SQL),
    (orders.top_conversion_paths_weighted, orders.WEIGHTED_PATHS_SQL),
    (acquisition.acquisition_cohort_value, acquisition.COHORT_VALUE_SQL),
    (acquisition.session_acquisition_report, acquisition.SESSION_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def test_sessions_add_up(spark, odd_dir):
    total = acquisition.session_acquisition_report(spark, odd_dir).agg(F.sum("sessions")).first()[0]
    assert total == marts.gap_sessions(spark, odd_dir).count()


def test_paths_do_not_depend_on_stretch_length(spark, odd_dir):
    staged = staged_from_raw(spark, odd_dir)
    assert rows_of(order_paths(staged, bucket=2)) == rows_of(order_paths(staged))


def test_purchase_chances_read_the_raw_events_once(spark, odd_dir):
    files = acquisition.purchase_propensity(spark, odd_dir).inputFiles()
    assert files and not any("ga_events" in f for f in files)

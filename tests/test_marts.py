"""Attribution jobs against their reference SQL, on the sample and the odd tables."""

import pytest

from touchcredit.jobs import marts
from tests.conftest import assert_same_rows

CASES = [
    (marts.purchasing_users, marts.PURCHASING_USERS_SQL),
    (marts.purchaser_touch_journeys, marts.PURCHASER_JOURNEYS_SQL),
    (marts.first_click_mart, marts.FIRST_CLICK_SQL),
    (marts.last_click_mart, marts.LAST_CLICK_SQL),
    (marts.touch_order_ranks, marts.TOUCH_RANKS_SQL),
    (marts.first_click_lookback, marts.FIRST_CLICK_LOOKBACK_SQL),
    (marts.last_click_lookback, marts.LAST_CLICK_LOOKBACK_SQL),
    (marts.last_touch_before_purchase, marts.LAST_TOUCH_BEFORE_PURCHASE_SQL),
    (marts.unattributable_purchases, marts.UNATTRIBUTABLE_PURCHASES_SQL),
    (marts.build_event_sequence, marts.EVENT_SEQUENCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), sql, data_dir)

"""Dashboard report jobs against their reference SQL."""

import pytest

from touchcredit.jobs import reports
from tests.conftest import assert_same_rows

CASES = [
    (reports.daily_first_last_series, reports.DAILY_SERIES_SQL),
    (reports.first_last_totals, reports.TOTALS_SQL),
    (reports.channel_first_last_counts, reports.CHANNEL_COUNTS_SQL),
    (reports.top_channels_report, reports.TOP_CHANNELS_SQL),
    (reports.trailing_window_series, reports.TRAILING_SERIES_SQL),
    (reports.lookback_daily_series, reports.LOOKBACK_SERIES_SQL),
    (reports.first_last_channel_matrix, reports.CHANNEL_MATRIX_SQL),
    (reports.campaign_first_last_counts, reports.CAMPAIGN_COUNTS_SQL),
    (reports.recent_events_panel, reports.RECENT_EVENTS_SQL),
    (reports.live_panel_stats, reports.LIVE_PANEL_STATS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_report_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def test_series_has_exactly_days_rows(spark, small_dir):
    rows = reports.daily_first_last_series(spark, small_dir).collect()
    assert len(rows) == reports.REPORT_DAYS
    assert [r.day for r in rows] == sorted(r.day for r in rows)


def test_top_channels_sorted_by_total(spark, small_dir):
    rows = reports.top_channels_report(spark, small_dir).collect()
    keys = [(-(r.first_count + r.last_count), r.source, r.medium) for r in rows]
    assert keys == sorted(keys)

"""Analysis jobs against their reference SQL, and the approximate reports against exact counts."""

import pytest
from pyspark.sql import functions as F

from touchcredit.jobs import analysis as A
from touchcredit.jobs.common import staged_from_raw
from touchcredit.operators import analysis as an
from touchcredit.operators.sequence import event_sequence
from tests.conftest import assert_same_rows

CASES = [
    (A.linear_attribution, A.LINEAR_SQL),
    (A.position_based_attribution, A.POSITION_SQL),
    (A.time_decay_attribution, A.TIME_DECAY_SQL),
    (A.assisted_conversions, A.ASSISTED_SQL),
    (A.top_conversion_paths, A.TOP_PATHS_SQL),
    (A.time_to_conversion, A.TIME_TO_CONVERSION_SQL),
    (A.purchaser_journey_summary, A.JOURNEY_SUMMARY_SQL),
    (A.channel_overlap_matrix, A.CHANNEL_OVERLAP_SQL),
    (A.conversion_funnel, A.FUNNEL_SQL),
    (A.revenue_by_last_click_channel, A.REVENUE_SQL),
    (A.daily_active_identities, A.DAILY_ACTIVE_SQL),
    (A.channel_conversion_rates, A.CONVERSION_RATES_SQL),
    (A.approx_channel_heavy_hitters, A.HEAVY_HITTERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_analysis_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_credit_sums_to_purchasers(spark, request, which):
    data_dir = request.getfixturevalue(which)
    buyers = staged_from_raw(spark, data_dir).where(
        (F.col("event_name") == "purchase") & F.coalesce("user_id", "user_pseudo_id").isNotNull()) \
        .select(F.coalesce("user_id", "user_pseudo_id")).distinct().count()
    for job in (A.linear_attribution, A.position_based_attribution, A.time_decay_attribution):
        total = job(spark, data_dir).agg(F.sum("credit")).first()[0]
        assert abs(total - buyers) < 1e-6 * max(buyers, 1)


def test_reach_and_visitors_within_error(spark, small_dir):
    staged = staged_from_raw(spark, small_dir)
    exact = {(r.source, r.medium): r.n for r in staged.groupBy(
        F.coalesce("traffic_source", F.lit("(unknown)")).alias("source"),
        F.coalesce("traffic_medium", F.lit("")).alias("medium")).agg(
        F.count_distinct("user_pseudo_id").alias("n")).collect()}
    got = {(r.source, r.medium): r.approx_devices for r in A.approx_channel_reach(spark, small_dir).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= max(0.05 * n, 2 if n < 40 else 0)
    day = F.to_date(F.timestamp_micros("event_timestamp"))
    exact_days = {r.day: r.n for r in staged.groupBy(day.alias("day")).agg(
        F.count_distinct(F.coalesce("user_id", "user_pseudo_id")).alias("n")).collect()}
    got_days = {r.day: r.approx_users for r in A.approx_daily_visitors(spark, small_dir).collect()}
    assert set(got_days) == set(exact_days)
    for d, n in exact_days.items():
        assert abs(got_days[d] - n) <= 0.1 * n


def test_gap_quantiles_rank_error(spark, small_dir):
    seq = event_sequence(staged_from_raw(spark, small_dir))
    values = sorted(r[0] for r in seq.where(F.col("diff_minutes").isNotNull()).select("diff_minutes").collect())
    n = len(values)
    row = an.gap_quantiles(seq).first()
    for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        lo = next(i for i, x in enumerate(values) if x == v)
        hi = max(i for i, x in enumerate(values) if x == v) + 1
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
    assert row.p50 <= row.p90 <= row.p99


def test_gap_quantiles_empty_gives_nulls(spark):
    empty = spark.createDataFrame([], "diff_minutes bigint")
    row = an.gap_quantiles(empty).first()
    assert (row.p50, row.p90, row.p99) == (None, None, None)


def test_funnel_needs_ordered_steps(spark):
    # Invented identities: "a" views an item before any page view, so it stops at step 1;
    # "b" does every step at one instant, which counts as ordered.
    rows = [("a", 5, "page_view"), ("a", 1, "view_item"), ("b", 3, "page_view"), ("b", 3, "view_item"),
            ("b", 3, "add_to_cart"), ("b", 3, "begin_checkout"), ("b", 3, "purchase"), (None, 1, "page_view")]
    df = spark.createDataFrame(rows, "user_id string, event_timestamp long, event_name string") \
        .withColumn("user_pseudo_id", F.lit(None).cast("string"))
    got = [(r.step, r.users) for r in an.conversion_funnel(df).orderBy("step").collect()]
    assert got == [(1, 2), (2, 1), (3, 1), (4, 1), (5, 1)]


def test_paths_spelled_from_many_segments(spark, odd_dir):
    from tests.conftest import assert_same_rows as same
    small = an.top_paths(an.conversion_paths(staged_from_raw(spark, odd_dir), 30, bucket=2), 20)
    same(small, A.TOP_PATHS_SQL, odd_dir)

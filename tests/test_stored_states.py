"""Jobs that go on from what earlier loads stored, against their reference SQL and the laws of each."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from touchcredit import schemas
from touchcredit.jobs import acquisition, analysis, identity, loads
from touchcredit.jobs.common import raw_events, staged_from_raw
from touchcredit.operators import models
from touchcredit.operators.attribution import both_marts, click_attribution
from touchcredit.operators.privacy import erased_ids, without_erased
from touchcredit.operators.staging import encode_event_time, stage_events
from touchcredit.plans import tables
from touchcredit.plans.build import joined_marts, load_into_marts
from touchcredit.streaming.settings import session_settings
from tests.conftest import rows_of, sql_rows


def test_marts_do_not_depend_on_the_order_of_loads(spark, odd_dir, tmp_path):
    raw = raw_events(spark, odd_dir)
    dates = [r[0] for r in raw.select("event_date").distinct().orderBy(F.desc("event_date")).collect()][:6]
    for date in [*dates, dates[2]]:
        marts = load_into_marts(stage_events(raw.where(F.col("event_date") == date)), str(tmp_path))
    whole = both_marts(click_attribution(stage_events(raw.where(F.col("event_date").isin(dates)))))
    assert rows_of(joined_marts(*marts)) == rows_of(whole)


def test_a_second_repair_changes_nothing(spark, odd_dir, tmp_path):
    changes = loads.sequence_repair(spark, odd_dir, str(tmp_path))
    assert {r[0] for r in changes.select("change").distinct().collect()} == {"add", "remove"}
    staged = staged_from_raw(spark, odd_dir)
    assert tables.repair_sequence(spark, f"{tmp_path}/event_sequence", staged).count() == 0


def test_upsert_writes_only_the_dates_it_changes(spark, tmp_path):
    def rows(*found):
        return spark.createDataFrame([(date, n, None, "d", "e", None, None, None, None, None, None, key)
                                      for date, n, key in found], schemas.STAGED_EVENT)

    path = str(tmp_path)
    tables.write_staged(rows(("1", 1, "a"), ("2", 2, "b"), ("3", 3, "c"), ("3", 4, None), ("4", 5, "e")), path)
    files = lambda date: {f for f in spark.read.parquet(path).inputFiles() if f"event_date={date}/" in f}
    untouched = files("1") | files("4")
    after = tables.upsert_partitions(spark, path, rows(("5", 6, "b"), ("5", 7, "c"), ("5", 8, None)))
    got = sorted((r.event_date, r.event_timestamp) for r in after.collect())
    assert got == [("1", 1), ("3", 4), ("4", 5), ("5", 6), ("5", 7), ("5", 8)]
    assert files("1") | files("4") == untouched and len(untouched) == 2


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_reach_is_near_the_exact_figures(spark, request, which):
    data_dir = request.getfixturevalue(which)
    exact = {r[:2]: r[2] for r in sql_rows(analysis.EXACT_REACH_SQL, data_dir)}
    got = {(r.day, r.window_days): r.approx_devices for r in analysis.rolling_device_reach(spark, data_dir).collect()}
    assert got.keys() == exact.keys() and all(abs(got[k] - n) <= 0.05 * n for k, n in exact.items())


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_encoded_times_give_the_time_back(spark, zone):
    # Invented times, some of them skipped or repeated by clock changes in some zones.
    times = ["2026-03-08 02:30:00.000001", "2025-11-02 01:30:00", "1969-12-31 23:59:59.999999", "2026-01-01 00:00:00", None]
    want = {t: None if t is None else dt.datetime.fromisoformat(t).replace(tzinfo=dt.timezone.utc) for t in times}
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        rows = spark.createDataFrame([(t,) for t in times], "written string")
        for kind in (F.col("written").cast("timestamp_ntz"), F.to_timestamp(F.concat("written", F.lit("Z")))):
            for r in encode_event_time(rows.withColumn("ts", kind)).collect():
                t = want[r.written]
                assert r.event_date == (t and t.strftime("%Y%m%d"))
                assert r.event_timestamp == (t and (t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1))


def test_every_model_gives_each_purchaser_one_credit(spark, odd_dir):
    rows = identity.attribution_model_comparison(spark, odd_dir).collect()
    staged = staged_from_raw(spark, odd_dir)
    buyers = staged.where("event_name = 'purchase' AND coalesce(user_id, user_pseudo_id) IS NOT NULL") \
        .selectExpr("coalesce(user_id, user_pseudo_id)").distinct().count()
    for name in ("first_click", "last_click", "linear", "position", "time_decay", "markov"):
        assert sum(r[name] for r in rows) == pytest.approx(buyers), name
    markov = {(r.source, r.medium): r.credit for r in models.markov_removal_effects(staged).collect()}
    assert {(r.source, r.medium): r.markov for r in rows if r.markov} == pytest.approx({k: v for k, v in markov.items() if v})


def test_likely_buyers_are_ranked_first(spark, small_dir):
    got = {r.user_key: r.probability for r in acquisition.purchase_propensity(spark, small_dir).collect()}
    cut = int(acquisition.PROPENSITY_CUT.timestamp()) * 1_000_000
    week = staged_from_raw(spark, small_dir).where(
        f"event_name = 'purchase' AND event_timestamp >= {cut} AND event_timestamp < {cut + 7 * 86_400_000_000}")
    buyers = {r[0] for r in week.selectExpr("coalesce(user_id, user_pseudo_id)").distinct().collect()} & got.keys()
    ranked = sorted(got, key=got.get)
    ranks = [i for i, key in enumerate(ranked) if key in buyers]
    n, m = len(buyers), len(got) - len(buyers)
    won = (sum(ranks) - n * (n - 1) / 2) / (n * m)
    print("pairs in order", won, "expected buyers", sum(got.values()), "buyers", n)
    assert won >= 0.65 and 0.5 * n <= sum(got.values()) <= 2 * n


def test_erased_people_stay_out(spark):
    # Made-up people: u1 asked to be erased; d1 is u1's own device, d2 is shared with u2.
    events = spark.createDataFrame([("u1", "d1"), (None, "d1"), ("u1", "d2"), ("u2", "d2"), (None, "d2"), ("u1", None),
                                    (None, None), (None, "d3")], "user_id string, user_pseudo_id string")
    erased = erased_ids(events, spark.createDataFrame([("u1",), (None,)], "user_id string"))
    left = without_erased(events, erased)
    assert sorted(map(str, map(tuple, left.collect()))) == sorted(map(str, [("u2", "d2"), (None, "d2"), (None, None), (None, "d3")]))
    assert rows_of(without_erased(left, erased)) == rows_of(left)

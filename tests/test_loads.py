"""Loading jobs against their reference SQL, and the rerun laws of each load."""

import pytest
from pyspark.sql import functions as F

from touchcredit import schemas
from touchcredit.jobs import loads, marts
from touchcredit.jobs.common import stored_staged
from touchcredit.plans import tables
from touchcredit.plans.build import batch_build
from touchcredit.session import new_run_dir
from touchcredit.sources import read_raw_events, table_path
from touchcredit.operators.sequence import event_sequence
from touchcredit.streaming.settings import session_settings
from tests.conftest import assert_same_rows, rows_of

CASES = [
    (loads.incremental_stage_load, loads.INCREMENTAL_STAGE_SQL),
    (loads.backfill_stage_partitions, loads.BACKFILL_SQL),
    (loads.upsert_staged_by_event_id, loads.UPSERT_SQL),
    (loads.incremental_sequence_load, loads.INCREMENTAL_SEQUENCE_SQL),
    (loads.attribution_batch_build, loads.BATCH_BUILD_SQL),
    (marts.gap_sessions, marts.GAP_SESSIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_load_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def _month(spark, data_dir):
    return read_raw_events(spark, table_path(data_dir, "ga_events")).where(
        F.col("event_date").between(loads.LOAD_START, loads.LOAD_END))


def test_incremental_stage_rerun_appends_nothing(spark, odd_dir):
    run = new_run_dir(spark, "test-stage-rerun")
    path = f"{run}/staged"
    first = rows_of(tables.incremental_stage(spark, path, _month(spark, odd_dir)))
    again = rows_of(tables.incremental_stage(spark, path, _month(spark, odd_dir)))
    assert first == again and sum(first.values()) > 0


def test_empty_target_counts_as_first_run(spark, odd_dir):
    run = new_run_dir(spark, "test-stage-empty")
    path = f"{run}/staged"
    empty = spark.createDataFrame([], schemas.STAGED_EVENT)
    tables.write_staged(empty, path)
    loaded = tables.incremental_stage(spark, path, _month(spark, odd_dir))
    assert loaded.count() == _month(spark, odd_dir).count()


def test_backfill_twice_gives_same_table(spark, odd_dir):
    run = new_run_dir(spark, "test-backfill")
    path = f"{run}/staged"
    tables.write_staged(stored_staged(spark, odd_dir), path)
    raw = read_raw_events(spark, table_path(odd_dir, "ga_events"))
    once = rows_of(tables.backfill_partitions(spark, path, raw, "20260301", "20260303"))
    twice = rows_of(tables.backfill_partitions(spark, path, raw, "20260301", "20260303"))
    assert once == twice


def test_upsert_null_keys_never_match(spark):
    # Invented rows: id "a" twice in the target, once in the delta; NULL ids on both sides.
    t = spark.createDataFrame([("a", 1), ("a", 2), (None, 3), ("b", 4)], "event_id string, v int")
    d = spark.createDataFrame([("a", 10), (None, 11), ("c", 12), ("c", 13)], "event_id string, v int")
    got = sorted(tuple(r)[::-1] for r in tables.upsert_by_key(t, d, "event_id").collect())
    assert got == [(3, None), (4, "b"), (10, "a"), (11, None), (12, "c"), (13, "c")]


def test_batch_build_rerun_changes_nothing(spark, odd_dir):
    run = new_run_dir(spark, "test-build")
    staged_path = f"{run}/staged_events"
    tables.write_staged(stored_staged(spark, odd_dir), staged_path)
    first = batch_build(spark, _month(spark, odd_dir), staged_path, run)
    before = (rows_of(first.staged), rows_of(first.both_marts()))
    second = batch_build(spark, _month(spark, odd_dir), staged_path, run)
    after = (rows_of(second.staged), rows_of(second.both_marts()))
    assert before == after
    for r in second.both_marts().collect():
        assert r.first_click_ts <= r.last_click_ts


def test_sessions_never_touch_within_gap(spark, small_dir):
    rows = marts.gap_sessions(spark, small_dir).orderBy("user_key", "session_start").collect()
    prev = None
    for r in rows:
        assert r.session_start <= r.session_end and r.n_events >= 1
        if prev is not None and prev.user_key == r.user_key:
            assert (r.session_start - prev.session_end).total_seconds() > 30 * 60
        prev = r


def test_gap_of_exactly_limit_does_not_split(spark):
    from touchcredit.operators.sequence import gap_sessions
    minute = 60_000_000
    # Invented identities: "a" has gaps of exactly 30 and then 31 minutes; "b" has copies.
    rows = [("a", 0), ("a", 30 * minute), ("a", 61 * minute), ("b", 5), ("b", 5), (None, 1)]
    df = spark.createDataFrame(rows, "user_key string, event_timestamp long")
    got = sorted((r.user_key, r.n_events) for r in gap_sessions(df, 30).collect())
    assert got == [("a", 1), ("a", 2), ("b", 2)]


def test_replacing_writes_leave_no_old_partitions(spark, small_dir, tmp_path):
    from pyspark.sql import functions as F

    from touchcredit.jobs.common import raw_events, stored_staged
    from touchcredit.plans import tables

    path = str(tmp_path / "staged")
    staged = stored_staged(spark, small_dir)
    dates = [r[0] for r in staged.select("event_date").distinct().orderBy("event_date").collect()]
    tables.write_staged(staged, path)
    # No raw rows are this old: the backfill leaves the two dates empty and the others alone.
    raw = raw_events(spark, small_dir).where(F.col("event_date") > dates[-1])
    after = tables.backfill_partitions(spark, path, raw, dates[0], dates[1])
    assert after.count() == staged.where(~F.col("event_date").isin(dates[:2])).count()
    tables.write_staged(staged.where(F.col("event_date") == dates[2]), path)
    assert [r[0] for r in tables.read_staged_table(spark, path).select("event_date").distinct().collect()] == [dates[2]]


def _visits(spark):
    """Invented staged rows: an identity with 40 events, one with 3, and rows without any; some times repeat."""
    rows = [("202603%02d" % (i % 28 + 1), 1_774_000_000_000_000 + i // 2 * 86_400_000_000, user, None, f"event{i % 3}", None, None,
             None, None, 1, None, f"{user}_{i}") for user, n in (("often", 40), ("rarely", 3), (None, 12)) for i in range(n)]
    return spark.createDataFrame(rows, schemas.STAGED_EVENT)


def test_sequence_is_the_same_whichever_groups_are_cut_into_pieces(spark):
    staged = _visits(spark)
    after = staged.select(F.timestamp_micros(F.min("event_timestamp") + 3 * 86_400_000_000)).first()[0]
    for since in (None, after):
        whole = event_sequence(staged, since)
        want = rows_of(whole)
        assert want and all(rows_of(event_sequence(staged, since, large)) == want for large in (0, 10, 20))
    # Groups that are not cut move their rows once.
    plan = event_sequence(staged)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_staged_rows_take_less_room(spark, tmp_path):
    import pyarrow.parquet as pq

    tables.write_staged(_visits(spark), str(tmp_path / "staged"))
    files = list((tmp_path / "staged").rglob("*.parquet"))
    assert {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in files} == {"ZSTD"}


def test_daily_loads_leave_the_staged_rows_where_they_are(spark, odd_dir, tmp_path):
    tables.write_staged(_visits(spark), str(tmp_path))
    # No table counts as small by itself, as with a large export.
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        skipped = tables.load_daily_shards(spark, str(tmp_path), _month(spark, odd_dir))
        assert "SortMergeJoin" not in skipped._jdf.queryExecution().executedPlan().toString()


def test_sequence_repair_flattens_the_raw_events_once(spark, monkeypatch):
    staged, seen = _visits(spark), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(loads, "staged_from_raw", lambda *_: staged.mapInArrow(counted, staged.schema))
    assert loads.sequence_repair(spark, "").count() > 0
    assert seen.value == staged.count()

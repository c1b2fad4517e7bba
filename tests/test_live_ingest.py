"""The deduplicating live ingest and its late-row side output on deliveries built here."""

import json
import os
import tempfile
import time

from pyspark.sql import functions as F

from touchcredit import schemas
from touchcredit.plans.running import RunningTable
from touchcredit.streaming import ingest, live
from touchcredit.streaming.settings import session_settings, state_partitions

HOUR = 3_600_000_000
T0 = 1_774_829_000_000_000


def _line(t, name, pseudo="1.1", event_id=None):
    d = {"event_timestamp": t, "user_pseudo_id": pseudo, "event_name": name}
    if event_id is not None:
        d["event_id"] = event_id
    return json.dumps(d)


def _deliver(landing, batches):
    """Write one Parquet file per delivery, rows in feed order, file times increasing."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    base = time.time() - 10_000
    offset = 0
    for b, lines in enumerate(batches, start=1):
        n = len(lines)
        table = pa.table({
            "feed_offset": pa.array(range(offset, offset + n), pa.int64()),
            "arrival_ts": pa.array([None] * n, pa.timestamp("us", tz="UTC")),
            "batch_no": pa.array([b] * n, pa.int64()),
            "line": pa.array(lines, pa.string()),
        })
        offset += n
        path = os.path.join(landing, f"delivery-{b:04d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (base + b, base + b))


def test_dedup_keeps_first_line_and_drops_late_and_resent(spark):
    # Invented feed: a page view and a session start sharing one id in the first delivery,
    # a resend of the page view, a row without id far in the past, and a late row with an id.
    work = tempfile.mkdtemp(prefix="live-test-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    first = [_line(T0, "page_view", event_id="1.1_x"), _line(T0, "session_start", event_id="1.1_x"),
             "not json"]
    second = [_line(T0, "page_view", event_id="1.1_x"), _line(T0 + 3 * HOUR, "scroll")]
    third = [_line(T0 + HOUR, "click"), _line(T0 - 5 * HOUR, "page_view", pseudo=None)]
    _deliver(landing, [first, second, third])
    run = ingest.start_ingest(spark, landing, os.path.join(work, "out"), dedup=True)
    run.await_end()
    rows = spark.read.schema(schemas.STAGED_EVENT).parquet(run.rows_path).collect()
    got = sorted(((r.event_name, r.event_id) for r in rows), key=lambda x: (x[0], x[1] or ""))
    # click is 2 hours behind the scroll of the delivery before: late, dropped.
    assert got == [("page_view", None), ("page_view", "1.1_x"), ("scroll", f"1.1_{(T0 + 3 * HOUR) // 1000}")]
    rejects = spark.read.parquet(run.rejects_path).collect()
    assert [r.line for r in rejects] == ["not json"]
    late = ingest.start_late_rows(spark, landing, os.path.join(work, "late"), os.path.join(work, "late_state"))
    late.awaitTermination()
    lr = spark.read.parquet(os.path.join(work, "late")).collect()
    assert [(r.event_id, r.lateness_seconds) for r in lr] == [(f"1.1_{(T0 + HOUR) // 1000}", 7200)]


def _landing(batches):
    work = tempfile.mkdtemp(prefix="live-test-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    _deliver(landing, batches)
    return work, landing


def test_an_id_that_returns_is_kept_once(spark):
    # Invented feed: one id comes again with an event time five hours later.
    work, landing = _landing([[_line(T0, "page_view", event_id="x")], [_line(T0 + 4 * HOUR, "scroll")],
                              [_line(T0 + 4 * HOUR, "click")], [_line(T0 + 5 * HOUR, "page_view", event_id="x")]])
    run = ingest.start_ingest(spark, landing, os.path.join(work, "out"), with_rejects=False)
    run.await_end()
    kept = spark.read.schema(schemas.STAGED_EVENT).parquet(run.rows_path).where("event_id = 'x'").collect()
    assert [r.event_timestamp for r in kept] == [T0]


def test_one_delivery_has_no_late_rows(spark):
    work, landing = _landing([[_line(T0, "page_view")]])
    late = os.path.join(work, "late")
    ingest.start_late_rows(spark, landing, late, os.path.join(work, "state")).awaitTermination()
    assert spark.read.schema("event_id string").parquet(late).count() == 0


def test_windowed_reports_count_late_rows_at_any_trigger_size(spark):
    # Invented kept rows, one file each: the last one has no id and comes five hours late.
    times = [0, 20, 50, 300, 331, 362, 10]
    rows_path = tempfile.mkdtemp(prefix="live-test-")
    for i, minute in enumerate(times):
        row = ("20260330", T0 + minute * 60_000_000, "u", f"d{i % 2}", "page_view", None, None, None, None, None, None, None)
        spark.createDataFrame([row], schemas.STAGED_EVENT).coalesce(1).write.mode("append").parquet(rows_path)
    found = {}
    for files in (1, 64):
        for report in (live.HOURLY_CHANNEL_COUNTS, live.ACTIVE_DEVICE_WINDOWS, live.LIVE_SESSIONS):
            work = tempfile.mkdtemp(prefix="live-test-")
            out = os.path.join(work, "report")
            live.start_report(live.read_kept_rows(spark, rows_path, files), report, out,
                                       os.path.join(work, "checkpoint")).awaitTermination()
            found.setdefault(files, []).append(sorted(map(tuple, live.current_report(spark, report, out).collect())))
    assert found[1] == found[64]
    hourly, sliding, sessions = found[1]
    assert sum(r[4] for r in hourly) == 7 and sum(r[2] for r in sliding) == 4 * 7
    assert [r[3] for r in sessions] == [4, 1, 1, 1]


def test_attribution_state_and_panel_follow_the_rows(spark):
    # Invented kept rows, one file each, so that each is a micro-batch of its own.
    rows_path = tempfile.mkdtemp(prefix="live-test-")
    events = [(5, "page_view", "b"), (9, "purchase", "c"), (1, "page_view", "a")]
    for minute, name, source in events:
        row = ("20260330", T0 + minute * 60_000_000, "u", "d", name, source, None, None, None, None, None, None)
        spark.createDataFrame([row], schemas.STAGED_EVENT).coalesce(1).write.mode("append").parquet(rows_path)
    work = tempfile.mkdtemp(prefix="live-test-")
    state, panel = os.path.join(work, "state"), os.path.join(work, "panel")
    rows = live.read_kept_rows(spark, rows_path, 1)
    live.start_report(rows, live.LIVE_ATTRIBUTION, state, os.path.join(work, "checkpoint-1")).awaitTermination()
    live.start_report(rows, live.live_panel(2), panel, os.path.join(work, "checkpoint-2")).awaitTermination()
    credit = live.current_report(spark, live.LIVE_ATTRIBUTION, state).collect()
    assert [(r.user_key, r.first_click_source, r.last_click_source) for r in credit] == [("u", "a", "c")]
    assert [r.traffic_source for r in live.current_report(spark, live.live_panel(2), panel).collect()] == ["c", "b"]
    assert live.current_panel_stats(spark, panel, 2).first().active_devices == 1


def test_first_line_is_kept_however_a_delivery_is_split(spark):
    # Invented feed: each id comes twice.  The later lines are longer, so their splits are read first.
    import pyarrow.parquet as pq

    lines = [_line(T0 + i, "first", event_id=f"id{i}") for i in range(300)] + \
        [_line(T0 + i, "second" + str(i) * 300, event_id=f"id{i}") for i in range(300)]
    kept = {}
    for rows_in_group in (600, 60):
        work, landing = _landing([lines])
        path = os.path.join(landing, "delivery-0001.parquet")
        pq.write_table(pq.read_table(path), path, row_group_size=rows_in_group, compression="none", use_dictionary=False)
        small = {"spark.sql.files.maxPartitionBytes": "20000", "spark.sql.files.openCostInBytes": "0"}
        with session_settings(spark, small if rows_in_group < 600 else {}):
            assert (spark.read.parquet(landing).rdd.getNumPartitions() > 5) == (rows_in_group < 600)
            run = ingest.start_ingest(spark, landing, os.path.join(work, "out"), with_rejects=False)
            run.await_end()
        kept[rows_in_group] = sorted(map(tuple, spark.read.schema(schemas.STAGED_EVENT).parquet(run.rows_path).collect()))
    assert kept[600] == kept[60] and {r[4] for r in kept[60]} == {"first"} and len(kept[60]) == 300


def _folders(path):
    return sum(len(folders) for _, folders, _ in os.walk(path))


def test_running_tables_stay_small_and_survive_restarts(spark):
    work = tempfile.mkdtemp(prefix="live-test-")
    schema = spark.createDataFrame([], "k long, n long").schema
    table = RunningTable(work, schema, lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n")), every=4)
    want, folders = {}, []
    for i in range(30):
        part = spark.createDataFrame([(k, i) for k in range(i % 3)], schema)
        table.add(part, i)
        if i % 7 == 3:
            table.add(part, i)  # the same part again, as after a restart
        for k in range(i % 3):
            want[k] = want.get(k, 0) + i
        assert {r.k: r.n for r in table.current(spark).collect()} == want
        folders.append(_folders(work))
    assert folders[-1] == folders[-6] == 2 + 2 + 6 and table.next_number(spark) == 30


def test_closed_sessions_are_readable_while_the_feed_goes_on(spark):
    # Invented kept rows: one session ends long before the newest event, one is still open.
    rows_path, work = tempfile.mkdtemp(prefix="live-test-"), tempfile.mkdtemp(prefix="live-test-")
    sessions = {}
    for minutes in ([0, 10, 200], [20]):
        for minute in minutes:
            row = ("20260330", T0 + minute * 60_000_000, "u", "d", "page_view", None, None, None, None, None, None, None)
            spark.createDataFrame([row], schemas.STAGED_EVENT).coalesce(1).write.mode("append").parquet(rows_path)
        live.start_report(live.read_kept_rows(spark, rows_path, 1), live.LIVE_SESSIONS, f"{work}/out", f"{work}/state",
                          merge_every=2).awaitTermination()
        sessions[len(minutes)] = [r.n_events for r in live.closed_sessions(spark, f"{work}/out").collect()]
    assert sessions == {3: [2], 1: [3]}  # the late row still counts


def test_file_logs_stay_short_over_many_deliveries_and_a_restart_goes_on(spark):
    # Invented feed: one click per delivery.
    work = tempfile.mkdtemp(prefix="logs-test-")
    landing, out, state = f"{work}/landing", f"{work}/out", f"{work}/state"
    os.makedirs(landing)
    lines = [[_line(T0 + i, "click")] for i in range(48)]
    _deliver(landing, lines[:45])
    ingest.start_parse(spark, landing, out, state).awaitTermination()
    for log in (f"{state}/sources/0", f"{out}/_spark_metadata"):
        assert len([f for f in os.listdir(log) if not f.startswith(".")]) < 40
    _deliver(landing, lines)
    ingest.start_parse(spark, landing, out, state).awaitTermination()
    assert sorted(r.event_timestamp for r in spark.read.parquet(out).collect()) == [T0 + i for i in range(48)]


def test_one_state_partition_needs_no_shuffle_and_one_checksum(spark, capsys):
    # Invented feed: the second delivery sends an id again.
    work, landing = _landing([[_line(T0, "page_view", event_id="x")], [_line(T0, "click", event_id="x")]])
    with state_partitions(spark, 1):
        run = ingest.start_ingest(spark, landing, f"{work}/out", with_rejects=False)
    run.await_end()
    run.rows.explain()
    plan = capsys.readouterr().out
    assert "StreamingDeduplicate" in plan and "Exchange" not in plan
    files = os.listdir(f"{work}/out/_checkpoints/rows/state/0/0")
    assert "2.changelog" in files and ".2.changelog.crc" in files and "2.changelog.crc" not in files
    assert spark.read.schema(schemas.STAGED_EVENT).parquet(run.rows_path).count() == 1


def test_ingest_goes_on_with_other_state_partitions(spark):
    # Invented feed: each id comes twice in a delivery, and again in the next one.
    batches = [[_line(T0 + i, name, event_id=f"{b}-{i}") for b in range(n + 1) for name in ("first", "second") for i in range(40)]
               for n in range(4)]
    for before, after in ((3, 1), (1, 3)):
        work, landing = _landing(batches[:2])
        for parts in (before, after):
            with state_partitions(spark, parts):
                run = ingest.start_ingest(spark, landing, f"{work}/out", with_rejects=False)
            run.await_end()
            _deliver(landing, batches)
        kept = spark.read.schema(schemas.STAGED_EVENT).parquet(run.rows_path).collect()
        assert {r.event_name for r in kept} == {"first"} and len({r.event_id for r in kept}) == len(kept) == 160

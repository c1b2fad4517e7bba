"""Builds with live events, recovery of skipped rows, address tags and channel clean-up."""

from urllib.parse import unquote_plus

import pytest
from pyspark.sql import functions as F

from touchcredit import schemas
from touchcredit.jobs import loads
from touchcredit.jobs.common import staged_from_raw
from touchcredit.operators.attribution import both_marts, click_attribution
from touchcredit.operators.quality import canonical_text
from touchcredit.operators.staging import page_address_tag
from tests.conftest import assert_same_rows, rows_of

CASES = [
    (loads.live_batch_build, loads.LIVE_BUILD_SQL),
    (loads.dashboard_refresh, loads.DASHBOARD_SQL),
    (loads.skipped_event_recovery, loads.RECOVERY_SQL),
    (loads.utm_channel_fill, loads.CHANNEL_FILL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def test_address_tags(spark):
    # Invented addresses: repeated, empty, missing, encoded and broken values.
    cases = {
        "https://shop.example/?utm_source=a&utm_source=b": "a",
        "https://shop.example/?x=1&utm_source=c+d%21#utm_source=e": unquote_plus("c+d%21"),
        "https://shop.example/#?utm_source=a": None,
        "https://shop.example/?utm_source&utm_source=b": None,
        "https://shop.example/?utm_source=&utm_source=b": None,
        "https://shop.example/?my_utm_source=a&UTM_SOURCE=b": None,
        "https://shop.example/?a?utm_source=a&utm_source=x=y?z": "x=y?z",
        "https://shop.example/?utm_source=%E6%98%A5": "春",
        "https://shop.example/?utm_source=%E6%98": "%E6%98",
        "https://shop.example/?utm_source=100%+sure": "100%+sure",
        "https://shop.example/?utm_source=%EF%BF%BD": "�",
        "https://shop.example/": None,
        None: None,
    }
    rows = spark.createDataFrame([(a,) for a in cases], "address string")
    got = rows.select("address", page_address_tag(F.col("address"), "utm_source").alias("tag")).collect()
    assert {r.address: r.tag for r in got} == cases


def test_marts_on_cleaned_channels(spark, odd_dir):
    rows = [r.asDict() for r in staged_from_raw(spark, odd_dir).collect()]
    for r in rows:
        r["traffic_source"], r["traffic_medium"] = map(canonical_text, (r["traffic_source"], r["traffic_medium"]))
    cleaned = spark.createDataFrame([tuple(r[c] for c in schemas.STAGED_COLUMNS) for r in rows], schemas.STAGED_EVENT)
    assert rows_of(loads.channel_cleanup_apply(spark, odd_dir)) == rows_of(both_marts(click_attribution(cleaned)))


@pytest.mark.parametrize("text", ["  Searchly ", "ẞ́", "ΐ", "ᾷ   X", "", " \t", "ﬃ"])
def test_canonical_text_is_stable(text):
    once = canonical_text(text)
    assert canonical_text(once) == once and canonical_text(f" {text.upper()} ") == canonical_text(text.upper())

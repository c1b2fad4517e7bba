"""Staging of raw parameters and validation of live feed lines, on rows built here."""

import pytest
from pyspark.sql import functions as F

from touchcredit import schemas
from touchcredit.operators.staging import stage_events
from touchcredit.streaming.feed import parse_lines, parsed_events, rejected_lines


def _raw(spark, params):
    row = ("20260301", 1_000_000, "page_view", params, None, 1, None, "1.2", "WEB", None, None, [])
    return spark.createDataFrame([row], schemas.RAW_EVENT)


def _p(key, s=None, i=None, d=None):
    return (key, (s, i, None, d))


def test_lookups_read_only_their_field(spark):
    # Invented parameters: value only as a double, source and medium present, page_location twice.
    params = [_p("source", s="Searchly "), _p("medium", s="cpc"), _p("value", d=12.5),
              _p("page_location", s="a"), _p("page_location", s="b")]
    r = stage_events(_raw(spark, params)).first()
    assert (r.traffic_source, r.traffic_medium, r.campaign, r.event_value) == ("Searchly ", "cpc", None, None)
    assert r.event_id == "1.2_1000000_page_view"


@pytest.mark.parametrize("params", [None, []])
def test_missing_params_give_nulls(spark, params):
    r = stage_events(_raw(spark, params)).first()
    assert (r.traffic_source, r.traffic_medium, r.campaign, r.event_value) == (None, None, None, None)


def test_repeated_lookup_key_fails(spark):
    with pytest.raises(Exception, match="more than once"):
        stage_events(_raw(spark, [_p("source", s="a"), _p("source", s="b")])).collect()


# Invented feed lines: valid, cut off, not an object, wrong types, unknown fields and escapes.
LINES = [
    (0, '{"event_timestamp": 1774829198398005, "user_pseudo_id": "9.9", "event_name": "page_view"}'),
    (1, '{"event_timestamp": 1774829198398005, "user_pseudo_id": "9.9", "event_na'),
    (2, '[1, 2]'),
    (3, '{"event_timestamp": "n/a", "user_pseudo_id": "9.9"}'),
    (4, '{"event_timestamp": 17.5}'),
    (5, '{"event_timestamp": 5, "event_value": "12"}'),
    (6, '{"event_timestamp": 5, "user_id": 42}'),
    (7, '{"event_timestamp": 5, "extra": [1], "traffic_source": "r\\u00e9", "event_id": null}'),
    (8, 'not json'),
    (9, '{"event_timestamp": 5} trailing'),
    (10, '{"user_pseudo_id": "9.9"}'),
    (11, '{"event_timestamp": 5}{"event_timestamp": 6}'),
    (12, '{"event_timestamp": 5}, {"event_timestamp": 6}'),
    (13, '\t{"event_timestamp": 5}\r'),
    (14, ''),
]


def test_every_line_is_parsed_or_rejected(spark):
    df = spark.createDataFrame([(o, None, 1, line) for o, line in LINES], schemas.FEED_LINE)
    parsed = {r.feed_offset: r for r in parsed_events(df).collect()}
    rejected = {r.feed_offset for r in rejected_lines(df).collect()}
    assert set(parsed) == {0, 7, 13}
    assert rejected == {1, 2, 3, 4, 5, 6, 8, 9, 10, 11, 12, 14}
    assert parsed[0].event_id == "9.9_1774829198398"
    assert parsed[7].traffic_source == "ré" and parsed[7].event_id is None
    assert parse_lines(df).where(F.col("_valid").isNull()).count() == 0


def test_a_line_is_parsed_in_one_place_of_the_plan(spark):
    lines = spark.createDataFrame([], schemas.FEED_LINE)
    for rows in (parsed_events(lines), rejected_lines(lines)):
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        # Once in a list and once in an object.
        assert plan.count("try_parse_json(") <= 2

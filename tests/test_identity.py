"""Identity, mart-change and model jobs: reference SQL, brute-force checks and small graphs."""

import os
from collections import defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from touchcredit.jobs import identity as J
from touchcredit.jobs.common import FLATTEN_SELECT
from touchcredit.operators import identity as ident
from touchcredit.operators import models
from tests.conftest import assert_same_rows

CASES = [
    (J.identity_stitch_components, J.COMPONENTS_SQL),
    (J.stitched_first_click, J.STITCHED_FIRST_CLICK_SQL),
    (J.shared_device_report, J.SHARED_DEVICE_SQL),
    (J.attribution_mart_changes, J.MART_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_identity_jobs_match_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def test_components_of_a_chain_and_a_loner(spark):
    # Invented ids: device d1 links logins A and B, device d2 links B; device d3 is never logged in.
    rows = spark.createDataFrame([("d1", "A"), ("d1", "B"), ("d2", "B"), ("d3", None), ("d1", "A")],
                                 "user_pseudo_id string, user_id string")
    members, edges = ident.identity_links(rows)
    got = {r.member: r.person_id for r in ident.connected_components(members, edges).collect()}
    assert got == {"d:d1": "d:d1", "d:d2": "d:d1", "u:A": "d:d1", "u:B": "d:d1", "d:d3": "d:d3"}


def _markov_brute_force(data_dir):
    """Paths, transition probabilities and removal effects computed row by row in Python."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW ga_events AS SELECT * FROM read_parquet('{data_dir}/ga_events.parquet')")
    rows = con.execute(f"""SELECT coalesce(user_id, user_pseudo_id) k, event_name, event_timestamp, user_pseudo_id,
        traffic_source, traffic_medium, campaign, user_id FROM ({FLATTEN_SELECT})
        WHERE coalesce(user_id, user_pseudo_id) IS NOT NULL""").fetchall()
    by_key = defaultdict(list)
    for r in rows:
        by_key[r[0]].append(r)
    none_first = lambda v: (v is not None, v or "")
    paths, buyers = [], 0
    for k, rs in by_key.items():
        buys = [r[2] for r in rs if r[1] == "purchase"]
        anchor = max(buys) if buys else None
        views = sorted((r for r in rs if r[1] == "page_view" and (anchor is None or r[2] <= anchor)),
                       key=lambda r: (r[2], none_first(r[1]), none_first(r[3]), none_first(r[4]),
                                      none_first(r[5]), none_first(r[6]), none_first(r[7])))
        chans = [(r[4] if r[4] is not None else "(unknown)", r[5] if r[5] is not None else "") for r in views]
        paths.append(["S"] + chans + (["C"] if anchor is not None else ["N"]))
        buyers += anchor is not None
    counts = defaultdict(int)
    for p in paths:
        for a, b in zip(p, p[1:]):
            counts[(a, b)] += 1
    states = sorted({a for a, _ in counts}, key=str)

    def prob(removed):
        idx = {s: i for i, s in enumerate(states)}
        out = defaultdict(int)
        for (a, _), n in counts.items():
            out[a] += n
        q, r = np.zeros((len(states),) * 2), np.zeros(len(states))
        for (a, b), n in counts.items():
            if a == removed or b == removed or b == "N":
                continue
            if b == "C":
                r[idx[a]] += n / out[a]
            else:
                q[idx[a], idx[b]] += n / out[a]
        return np.linalg.lstsq(np.eye(len(states)) - q, r, rcond=None)[0][idx["S"]]

    p = prob(None)
    return {c: 1 - prob(c) / p for c in states if c != "S"}, buyers


def test_markov_matches_brute_force(spark, odd_dir):
    want, buyers = _markov_brute_force(odd_dir)
    got = {(r.source, r.medium): (r.removal_effect, r.credit) for r in J.markov_chain_attribution(spark, odd_dir).collect()}
    assert set(got) == set(want)
    for c, e in want.items():
        assert abs(got[c][0] - e) < 1e-9
    assert abs(sum(v[1] for v in got.values()) - buyers) < 1e-6


def test_shapley_sums_to_conversions(spark, small_dir):
    out = J.shapley_channel_attribution(spark, small_dir)
    total = out.agg(F.sum("shapley_value")).first()[0]
    views, outcomes = models.journey_views(J.staged_from_raw(spark, small_dir))
    with_views = outcomes.where("converted").join(views.select("user_key").distinct(), "user_key").count()
    assert abs(total - with_views) < 1e-6


def test_fitted_credit_splits_each_conversion(spark, small_dir):
    out = J.data_driven_attribution(spark, small_dir)
    total = out.agg(F.sum("credit")).first()[0]
    views, outcomes = models.journey_views(J.staged_from_raw(spark, small_dir))
    with_views = outcomes.where("converted").join(views.select("user_key").distinct(), "user_key").count()
    assert abs(total - with_views) < 1e-6
    assert out.where(F.col("coefficient") < 0).count() == 0


def test_credit_from_another_device_is_no_change(spark):
    from touchcredit.jobs.identity import mart_changes

    # Made-up rows: one login buys on two devices at the same moment, with the same channel.
    kinds = ("user_id string, user_pseudo_id string, event_name string, event_timestamp long, traffic_source string, "
             "traffic_medium string, campaign string")
    old = spark.createDataFrame([("C1", "2.2", "purchase", 5, "a", "b", "c")], kinds)
    new = old.unionByName(spark.createDataFrame([("C1", "1.1", "purchase", 5, "a", "b", "c"),
                                                 ("C1", "3.3", "purchase", 5, "a", "b", "c")], kinds))
    assert mart_changes(old, new).count() == 0
    assert {r.change for r in mart_changes(old.limit(0), new).collect()} == {"new"}

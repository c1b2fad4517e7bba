"""Data-driven channel credit: Markov removal effects, Shapley values and a fitted model.

Every model starts from the journeys of all identities: the channels of their
page views in touch order (for purchasers only up to the latest purchase) and
whether they converted.  The heavy work is distributed: transition counts,
channel-set counts and feature vectors are Spark aggregates.  Only results
whose size is bounded by the number of channels reach the driver: the
transition matrix for the absorbing-chain solve and the fitted coefficients.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.functions import channel_medium, channel_source
from touchcredit.operators.attribution import first_click_lookback, last_click_lookback, purchase_anchors, touch_rows
from touchcredit.operators.multitouch import linear_credit, position_credit, time_decay_credit
from touchcredit.operators.sequence import ordered_within
from touchcredit.session import stored

START, CONV, NULL = "(start)", "(conversion)", "(null)"
# Channels are the states of the chain and the features of the model; both are
# brought to the driver or broadcast, so their number is checked, never assumed.
MAX_CHANNELS = 5_000
ORDER = ["event_ts", "event_name", "user_pseudo_id", "traffic_source", "traffic_medium", "campaign", "user_id"]


def journey_views(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(views, outcomes): channel page views per identity and each identity's conversion flag.

    ``views`` holds the page views that count (a purchaser's up to its anchor);
    ``outcomes`` has one row per non-null identity with ``converted``.
    """
    r = touch_rows(rows).where(F.col("user_key").isNotNull())
    anchors = purchase_anchors(r)
    outcomes = r.select("user_key").distinct().join(anchors, "user_key", "left") \
        .select("user_key", F.col("anchor").isNotNull().alias("converted"), "anchor")
    views = (r.where(F.col("event_name") == "page_view").join(anchors, "user_key", "left")
             .where(F.col("anchor").isNull() | (F.col("t") <= F.col("anchor")))
             .select(*[c for c in r.columns], channel_source().alias("source"), channel_medium().alias("medium")))
    return views, outcomes.select("user_key", "converted")


def _check_channels(views: DataFrame, limit: int = MAX_CHANNELS) -> None:
    n = views.select("source", "medium").distinct().limit(limit + 1).count()
    if n > limit:
        raise ValueError(f"more than {limit} channels: clean the channel values before fitting a channel model")


def transition_counts(views: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Counts of (from_state, to_state) over all journeys; channels are (source, medium) structs."""
    ch = F.struct("source", "medium")
    seq = ordered_within(views.withColumn("ch", ch), "user_key", ORDER, number="pos", lead=["ch"])
    inner = seq.where(F.col("lead_ch").isNotNull()).select(F.col("ch").alias("a"), F.col("lead_ch").alias("b"))
    ends = views.withColumn("ch", ch).groupBy("user_key").agg(
        F.min(F.struct(*[F.col(c) for c in ORDER], F.col("ch"))).alias("f"),
        F.max(F.struct(*[F.col(c) for c in ORDER], F.col("ch"))).alias("l"))
    j = outcomes.join(ends, "user_key", "left")
    state = lambda name: F.struct(F.lit(name).alias("source"), F.lit(None).cast("string").alias("medium"))
    end = F.when(F.col("converted"), state(CONV)).otherwise(state(NULL))
    first = j.select(state(START).alias("a"), F.coalesce(F.col("f.ch"), end).alias("b"))
    last = j.where(F.col("l").isNotNull()).select(F.col("l.ch").alias("a"), end.alias("b"))
    return inner.unionByName(first).unionByName(last).groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))


def _removal_effects(counts: dict) -> dict:
    """Per channel, the share of conversions lost when every step into it ends the journey.

    Those are the conversions that pass through the channel: the chance to reach it
    from the start, times the chance to convert from there.  All channels need the
    expected visits between states, one matrix inverse.  It exists, as every
    journey ends.
    """
    states = sorted({a for a, _ in counts}, key=lambda s: (s[0], s[1] or ""))
    at = {s: i for i, s in enumerate(states)}
    steps, converts, leaves = np.zeros((len(states), len(states))), np.zeros(len(states)), np.zeros(len(states))
    for (a, b), n in counts.items():
        leaves[at[a]] += n
        if b == (CONV, None):
            converts[at[a]] += n
        elif b != (NULL, None):
            steps[at[a], at[b]] += n
    visits = np.linalg.inv(np.eye(len(states)) - steps / leaves[:, None])
    chance, start = visits @ (converts / leaves), at[START, None]
    lost = visits[start] / visits.diagonal() * chance / (chance[start] or 1.0)
    return {s: float(lost[i]) for s, i in at.items() if i != start}


def markov_removal_effects(rows: DataFrame) -> DataFrame:
    """Per channel: removal effect ``1 - p_without / p`` and credit scaled to the purchaser count."""
    views, outcomes = journey_views(rows)
    _check_channels(views)
    counts = {(tuple(r.a), tuple(r.b)): r.n for r in transition_counts(views, outcomes).collect()}
    buyers = outcomes.where("converted").count()
    effects = _removal_effects(counts) if counts else {}
    total = sum(effects.values())
    data = [(c[0], c[1], float(e), float(e / total * buyers) if total > 0 else 0.0) for c, e in effects.items()]
    spark = rows.sparkSession
    return spark.createDataFrame(data, "source string, medium string, removal_effect double, credit double")


def shapley_credit(rows: DataFrame) -> DataFrame:
    """Shapley value of each channel for conversions, over the channel sets of journeys.

    The coalition value of a set T is the number of conversions whose journey
    channel set lies within T, a sum of unanimity games, so a channel's Shapley
    value is the sum over converting journeys containing it of 1 / set size.
    Journeys are counted per distinct channel set before that sum, and
    non-converting journeys give each channel its conversion rate.
    """
    views, outcomes = journey_views(rows)
    ch = F.struct("source", "medium")
    sets = views.groupBy("user_key").agg(F.array_sort(F.collect_set(ch)).alias("s"))
    per = outcomes.join(sets, "user_key").groupBy("s").agg(
        F.count(F.lit(1)).alias("journeys"), F.sum(F.col("converted").cast("int")).alias("conversions"))
    ex = per.select(F.explode("s").alias("c"), "journeys", "conversions", F.size("s").alias("k"))
    return (ex.groupBy(F.col("c.source").alias("source"), F.col("c.medium").alias("medium"))
            .agg(F.sum(F.col("conversions") / F.col("k")).alias("shapley_value"),
                 F.sum("journeys").cast("bigint").alias("journeys"),
                 F.sum("conversions").cast("bigint").alias("conversions"))
            .withColumn("conversion_rate", F.col("conversions") / F.col("journeys")))


def fitted_channel_credit(rows: DataFrame, reg: float = 0.01, max_iter: int = 100) -> DataFrame:
    """Logistic model of conversion on per-channel page-view counts, credit by fitted contribution.

    Each converting journey's unit of credit is split over its channels in
    proportion to ``max(coef, 0) * count`` (equally over its channels when no
    coefficient is positive).  Fitting runs distributed in Spark ML.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector

    views, outcomes = journey_views(rows)
    _check_channels(views)
    spark = rows.sparkSession
    names = (views.select("source", "medium").distinct()
             .orderBy("source", "medium").collect())
    index = spark.createDataFrame([(r.source, r.medium, i) for i, r in enumerate(names)],
                                  "source string, medium string, idx int")
    k = len(names)
    counts = views.groupBy("user_key", "source", "medium").agg(F.count(F.lit(1)).alias("c")) \
        .join(F.broadcast(index), ["source", "medium"])
    per_key = counts.groupBy("user_key").agg(F.map_from_entries(F.collect_list(F.struct("idx", "c"))).alias("m"))
    dense = F.transform(F.sequence(F.lit(0), F.lit(max(k - 1, 0))),
                        lambda i: F.coalesce(F.col("m")[i], F.lit(0)).cast("double"))
    data = outcomes.join(per_key, "user_key", "left").select(
        "user_key", F.col("converted").cast("double").alias("label"),
        array_to_vector(F.when(F.col("m").isNull(), F.array_repeat(F.lit(0.0), k)).otherwise(dense))
        .alias("features"))
    model = LogisticRegression(regParam=reg, maxIter=max_iter).fit(data)
    coef = [max(float(c), 0.0) for c in model.coefficients.toArray()]
    weights = spark.createDataFrame([(i, c) for i, c in enumerate(coef)], "idx int, w double")
    conv = counts.join(outcomes.where("converted").select("user_key"), "user_key") \
        .join(F.broadcast(weights), "idx")
    per_user = conv.groupBy("user_key").agg(F.sum(F.col("w") * F.col("c")).alias("tot"),
                                            F.count(F.lit(1)).alias("nch"))
    share = F.when(F.col("tot") > 0, F.col("w") * F.col("c") / F.col("tot")).otherwise(1.0 / F.col("nch"))
    credit = conv.join(per_user, "user_key").groupBy("source", "medium").agg(F.sum(share).alias("credit"))
    return (index.join(weights, "idx").join(credit, ["source", "medium"], "left")
            .select("source", "medium", F.col("w").alias("coefficient"),
                    F.coalesce(F.col("credit"), F.lit(0.0)).alias("credit")))




def compared_models(staged: DataFrame, lookback_days: int = 30) -> DataFrame:
    """The credit that every channel earns under each attribution model, side by side.

    Every model gives each purchaser one credit, so all columns have the same sum.
    """
    rows = stored(staged.select("user_id", "user_pseudo_id", "event_name", "traffic_source", "traffic_medium", "campaign",
                                "event_timestamp"), "journey-events")

    def clicks(mart: DataFrame, end: str) -> DataFrame:
        return mart.groupBy(channel_source(f"{end}_click_source").alias("source"),
                            channel_medium(f"{end}_click_medium").alias("medium")).agg(F.count(F.lit(1)).alias("credit"))

    credit = {
        "first_click": clicks(first_click_lookback(rows, lookback_days), "first"),
        "last_click": clicks(last_click_lookback(rows, lookback_days), "last"),
        "linear": linear_credit(rows, lookback_days), "position": position_credit(rows, lookback_days),
        "time_decay": time_decay_credit(rows, lookback_days), "markov": markov_removal_effects(rows),
    }
    every = None
    for name, found in credit.items():
        found = found.select("source", "medium", F.lit(name).alias("model"), F.col("credit").cast("double"))
        every = found if every is None else every.unionByName(found)
    return every.groupBy("source", "medium").agg(
        *[F.coalesce(F.sum(F.when(F.col("model") == name, F.col("credit"))), F.lit(0.0)).alias(name) for name in credit])

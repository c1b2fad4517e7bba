"""Identity graph: devices and logins that occur together, stitched into persons.

Members are ``d:<device id>`` and ``u:<login id>``; every event carrying both
links them.  Persons are the connected components, labelled by their smallest
member.  They are found by contraction: in each round every member joins the
first of its neighbours and itself, and links between members that have come
together go.  So each round works on what the one before left open, and finished
components cost nothing more.  Every step is written to the shared checkpoint
folder, so lineage stays short and a lost executor only repeats one step.  A
shared device is one hot key in the links; adaptive execution splits it in the
joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchcredit.session import stored


def identity_links(*frames: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Members and distinct undirected links (both directions) from event frames."""
    members, links = None, None
    for df in frames:
        d = F.concat(F.lit("d:"), F.col("user_pseudo_id"))
        u = F.concat(F.lit("u:"), F.col("user_id"))
        m = df.select(d.alias("member")).unionByName(df.select(u.alias("member"))).where(F.col("member").isNotNull())
        pairs = df.where(F.col("user_pseudo_id").isNotNull() & F.col("user_id").isNotNull()) \
            .select(d.alias("a"), u.alias("b"))
        members = m if members is None else members.unionByName(m)
        links = pairs if links is None else links.unionByName(pairs)
    members = members.distinct()
    links = links.distinct()
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return members, both


def connected_components(members: DataFrame, edges: DataFrame) -> DataFrame:
    """(member, person_id): the smallest member of each member's component.

    ``edges`` has links as (a, b), in one direction or both.  Which neighbour is
    the first is decided by name in the first round, which settles stars around
    their smallest member, and by a fresh hash in later ones, so that long chains
    shrink by a constant share a round as well.
    """
    edges = stored(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a <> b").distinct(),
                   "component-edges")
    rounds: list[DataFrame] = []
    while not edges.isEmpty():
        seed = len(rounds)

        def ranked(name: str) -> Column:
            return F.struct((F.xxhash64(name, F.lit(seed)) if seed else F.col(name)).alias("rank"), F.col(name).alias("at"))

        ends = edges.select(F.col("a").alias("member"), ranked("b").alias("near")) \
            .unionByName(edges.select(F.col("b").alias("member"), ranked("a").alias("near")))
        joined = stored(ends.groupBy("member").agg(F.min("near").alias("near"))
                        .select("member", F.least("near", ranked("member"))["at"].alias("label")), "component-labels")
        rounds.append(joined)
        for end in ("a", "b"):
            edges = edges.join(joined.select(F.col("member").alias(end), F.col("label").alias(f"to_{end}")), end)
        edges = stored(edges.where("to_a <> to_b").select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
                       .distinct(), "component-edges")
    if not rounds:
        return members.select("member", F.col("member").alias("person_id"))
    labels = rounds.pop()
    while rounds:  # what a member joined may have joined another later
        later = labels.select(F.col("member").alias("label"), F.col("label").alias("then"))
        labels = rounds.pop().join(later, "label", "left").select("member", F.coalesce("then", "label").alias("label"))
        if len(rounds) % 4 == 0:
            labels = stored(labels, "component-labels")
    persons = labels.groupBy("label").agg(F.min("member").alias("person_id"))
    return members.join(labels.join(persons, "label").select("member", "person_id"), "member", "left") \
        .select("member", F.coalesce("person_id", "member").alias("person_id"))


def person_of_rows(rows: DataFrame, persons: DataFrame) -> DataFrame:
    """Add ``person_id`` to event rows: that of the login when present, else of the device."""
    m = F.when(F.col("user_id").isNotNull(), F.concat(F.lit("u:"), F.col("user_id"))) \
        .otherwise(F.concat(F.lit("d:"), F.col("user_pseudo_id")))
    return rows.withColumn("_member", m).where(F.col("_member").isNotNull()) \
        .join(persons.withColumnRenamed("member", "_member"), "_member").drop("_member")


def shared_devices(rows: DataFrame, min_logins: int = 2) -> DataFrame:
    """Devices seen with several distinct login ids, with their activity."""
    return (rows.where(F.col("user_pseudo_id").isNotNull()).groupBy("user_pseudo_id")
            .agg(F.count_distinct("user_id").alias("logins"), F.count(F.lit(1)).alias("events"),
                 F.count(F.when(F.col("user_id").isNull(), 1)).alias("anonymous_events"),
                 F.timestamp_micros(F.min("event_timestamp")).alias("first_ts"),
                 F.timestamp_micros(F.max("event_timestamp")).alias("last_ts"))
            .where(F.col("logins") >= min_logins))

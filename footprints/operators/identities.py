"""Visitor ids that belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footprints.functions.weblog import visitor_id
from footprints.operators.components import connected_components
from footprints.operators.skew import join_splitting_hot_keys
from footprints.session import store_table

NOT_LOGGED_IN = "-"


def visitor_identities(log: DataFrame, hot_rows: int = 1_000_000) -> DataFrame:
    """``visitor_id, person_id, member_names`` for every visitor id of a parsed log.

    Visitor ids that logged in with the same member name are one person's, and so are those
    that a chain of such names links. The person is named by the smallest of the ids.

    All visitors of a name are linked with its smallest one only, so a name that everybody
    shares brings no more links than it has visitors, and names with more than ``hot_rows``
    visitors are joined by many tasks.
    """
    known = log.where("ip1 is not null and agent is not null").select(visitor_id(F.col("ip1"), F.col("agent")).alias("visitor_id"), "userid")
    logins = store_table(known.distinct(), "visitor-logins")
    named = logins.where(F.col("userid") != NOT_LOGGED_IN)
    first = named.groupBy("userid").agg(F.min("visitor_id").alias("first"))
    links = join_splitting_hot_keys(named, first, "userid", hot_rows).select(F.col("visitor_id").alias("a"), F.col("first").alias("b"))
    persons = connected_components(links).select(F.col("node").alias("visitor_id"), F.col("root").alias("person"))
    visitors = logins.select("visitor_id").distinct().join(persons, "visitor_id", "left")
    visitors = visitors.select("visitor_id", F.coalesce("person", "visitor_id").alias("person_id"))
    # all visitors of a name are one person's, so its first one tells whose name it is
    owners = first.join(visitors, F.col("first") == F.col("visitor_id")).groupBy("person_id").agg(F.count(F.lit(1)).alias("member_names"))
    return join_splitting_hot_keys(visitors, owners, "person_id", hot_rows, "left").select(
        "visitor_id", "person_id", F.coalesce("member_names", F.lit(0)).alias("member_names")
    )

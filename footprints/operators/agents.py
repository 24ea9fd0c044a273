"""Label user-agent strings with browser and operating-system families.

The labels come from a replaceable rule table ``(rule_id, kind, priority, token,
family)``: for each kind the rule with the smallest priority whose token occurs in
the agent (case-sensitive substring) wins, and no match gives ``Other``. Order
matters because tokens overlap (Edge and Opera agents contain ``Chrome/``, Chrome
agents contain ``Safari/``, Android agents contain ``Linux``).

The rules of a kind are one sorted array value, read by a scalar subquery when the
query runs, so a replaced rule table takes effect at once. The labels are column
expressions over it: no join, no shuffle of the agents and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OTHER = "Other"


def ordered_rules(rules: DataFrame, kind: str) -> Column:
    """The usable rules of a kind as one array, in the order in which they are tried."""
    usable = rules.where((F.col("kind") == kind) & F.col("token").isNotNull() & F.col("family").isNotNull())
    return usable.agg(F.sort_array(F.collect_list(F.struct("priority", "rule_id", "token", "family")))).scalar()


def family_column(agent: Column, rules: Column) -> Column:
    """The family of the first of ``ordered_rules`` whose token occurs in ``agent``, else 'Other'."""
    first = F.get(F.filter(rules, lambda rule: agent.contains(rule["token"])), 0)
    return F.coalesce(F.when(~agent.isin("", "-"), first["family"]), F.lit(OTHER))


def add_families(df: DataFrame, agent: Column, rules: DataFrame) -> DataFrame:
    """Add ``browser_family`` and ``os_family`` columns labelling ``agent``."""
    kinds = ("browser", "os")
    # higher-order functions take no subquery, so the rules become columns first
    ruled = df.withColumns({f"_{kind}_rules": ordered_rules(rules, kind) for kind in kinds})
    labelled = ruled.withColumns({f"{kind}_family": family_column(agent, F.col(f"_{kind}_rules")) for kind in kinds})
    return labelled.drop(*(f"_{kind}_rules" for kind in kinds))

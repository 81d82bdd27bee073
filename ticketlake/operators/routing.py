"""Workload-based agent assignment as a set computation.

Repeatedly giving the next ticket to the least-loaded agent equals pairing
tickets with "slots": agent a with load l offers slots at levels l+1, l+2, ...
up to the team ceiling C = ceil((team load + new tickets) / active agents).
Taking slots in (level, agent) order is the least-loaded sequence, so the
n-th ticket of a team gets the team's n-th slot. Ticket and slot ranks are
consecutive numbers assigned without a per-team window, so one huge team is
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.operators.dimensions import assign_keys

DEFAULT_TEAM = "Service Desk"


def _team_ranks(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """Rank rows 1..n within each team, via global numbering minus team offsets."""
    numbered = assign_keys(df, ["team"] + order, "_g")
    starts = numbered.groupBy("team").agg(F.min("_g").alias("_start"))
    return numbered.join(starts, "team").withColumn(name, F.col("_g") - F.col("_start") + 1).drop("_g", "_start")


def assign_by_workload(open_state: DataFrame, routed: DataFrame, agents: DataFrame) -> DataFrame:
    """(ticket_id, team, agent_code) for every open ticket without an agent.

    ``open_state`` holds open tickets with agent_code; ``routed`` maps
    ticket_id to queue_name; the team is the agents' team of that name, else
    the default team. agent_code is NULL only when the team has no active agent.
    """
    teams = agents.select("team").distinct().withColumn("_known", F.lit(True))
    unassigned = (
        open_state.filter(F.col("agent_code").isNull()).select("ticket_id")
        .join(routed, "ticket_id", "left")
        .join(teams, F.col("queue_name") == teams["team"], "left")
        .select("ticket_id", F.when(F.col("_known"), F.col("team")).otherwise(F.lit(DEFAULT_TEAM)).alias("team"))
    )
    active = agents.filter(F.col("is_active")).select("agent_code", "team")
    loads = (
        open_state.filter(F.col("agent_code").isNotNull())
        .groupBy("agent_code").agg(F.count("*").alias("load"))
    )
    members = active.join(loads, "agent_code", "left").withColumn("load", F.coalesce(F.col("load"), F.lit(0)))
    demand = unassigned.groupBy("team").agg(F.count("*").alias("new_tickets"))
    sizing = members.groupBy("team").agg(F.sum("load").alias("team_load"), F.count("*").alias("agents"))
    ceiling = demand.join(sizing, "team").withColumn(
        "ceiling", F.ceil((F.col("team_load") + F.col("new_tickets")) / F.col("agents")).cast("bigint")
    )
    slots = (
        members.join(ceiling.select("team", "ceiling"), "team")
        .filter(F.col("load") < F.col("ceiling"))
        .select("team", "agent_code",
                F.explode(F.sequence(F.col("load") + 1, F.col("ceiling"))).alias("level"))
    )
    ranked_tickets = _team_ranks(unassigned, ["ticket_id"], "rank")
    ranked_slots = _team_ranks(slots, ["level", "agent_code"], "rank")
    return ranked_tickets.join(
        ranked_slots.select("team", "rank", "agent_code"), ["team", "rank"], "left"
    ).select("ticket_id", "team", "agent_code")

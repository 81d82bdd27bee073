"""Ticket lifecycle: status events, current state, history, durations and SLA.

Status pushes arrive late, replayed and out of order. Every operator here is a
set computation over all events of a ticket (ordered by ``changed_at``, then
``update_id``), so the result does not depend on arrival order or batching.
All per-ticket work is partitioned by ``ticket_id``; the window and the
aggregate that follows it share one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions.text import blank, key_text
from ticketlake.functions.timefmt import (
    add_hours,
    exact_hours_between,
    hours_between,
    minutes_between,
)
from ticketlake.operators.vocab import alias_map
from ticketlake.schemas import FINAL_STATUSES, OPEN_STATUSES

DEFAULT_SEGMENT = "Standard"
EVENT_ORDER = ["changed_at", "update_id"]


def _map_status_spellings(updates: DataFrame, lexicon: DataFrame) -> DataFrame:
    aliases = F.broadcast(
        alias_map(lexicon, "status_alias").select(
            F.col("term").alias("_sterm"), F.col("label").alias("_slabel")
        )
    )
    keyed = updates.withColumnRenamed("status", "raw_status").withColumn(
        "_skey", key_text(F.col("raw_status"))
    )
    return (
        keyed.join(aliases, keyed["_skey"] == aliases["_sterm"], "left")
        .withColumnRenamed("_slabel", "status")
        .drop("_skey", "_sterm")
    )


def dedupe_per_ticket(df: DataFrame, key: str) -> DataFrame:
    """Drop replayed copies (equal ``key``) inside one hash partitioning by ticket.

    Copies share their ticket, so hashing by ``ticket_id`` first lets the
    de-duplication, the per-ticket window and the per-ticket aggregate that
    follow all reuse a single shuffle.
    """
    return df.repartition("ticket_id").dropDuplicates(["ticket_id", key])


def map_status(updates: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Deduplicate status pushes by update_id and map status spellings.

    Unknown spellings keep the row with a NULL ``status``; ``raw_status``
    keeps the pushed text.
    """
    return _map_status_spellings(dedupe_per_ticket(updates, "update_id"), lexicon)


def _event_window() -> Window:
    return Window.partitionBy("ticket_id").orderBy(*EVENT_ORDER)


def status_history(updates: DataFrame, lexicon: DataFrame) -> DataFrame:
    """History fact: one row per update with previous status and minutes spent."""
    mapped = map_status(updates, lexicon)
    w = _event_window()
    return mapped.select(
        "update_id",
        "ticket_id",
        "status",
        F.lag("status").over(w).alias("previous_status"),
        "changed_by",
        "changed_at",
        minutes_between(F.col("changed_at"), F.lead("changed_at").over(w)).alias("duration_minutes"),
        "reason",
    )


def state_events(updates: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Mapped status events with the previous mapped status of the same ticket.

    Replayed copies are not removed here: a copy has the same (changed_at,
    update_id) as its original, so it sits next to it in event order and can
    change neither first/last values nor the count of moves from a final to
    an open status. Skipping the de-duplication saves a shuffle of the
    largest table.
    """
    mapped = _map_status_spellings(updates, lexicon).filter(F.col("status").isNotNull())
    return mapped.withColumn("previous_status", F.lag("status").over(_event_window()))


def _is_reopen(status: F.Column, previous: F.Column) -> F.Column:
    return status.isin(*OPEN_STATUSES) & previous.isin(*FINAL_STATUSES)


def event_summary(updates: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per-ticket summary of mapped status events (one row per ticket with events)."""
    events = state_events(updates, lexicon)
    order = F.struct(*EVENT_ORDER)
    status = F.col("status")
    return events.groupBy("ticket_id").agg(
        F.min(F.when(status == "New", F.col("changed_at"))).alias("first_new_at"),
        F.max_by(status, order).alias("last_status"),
        F.max(F.when(status == "Resolved", F.col("changed_at"))).alias("last_resolved_at"),
        F.max(F.when(status == "Closed", F.col("changed_at"))).alias("last_closed_at"),
        F.min_by(
            F.col("changed_by"),
            F.when((status == "In Progress") & F.col("changed_by").isNotNull(), order),
        ).alias("agent_code"),
        F.count_if(_is_reopen(status, F.col("previous_status"))).cast("int").alias("reopened_count"),
        F.max("changed_at").alias("max_changed_at"),
    )


def state_columns(summary_created: F.Column) -> list[F.Column]:
    """State columns of an event summary, given the creation-time expression."""
    status = F.coalesce(F.col("last_status"), F.lit("New"))
    return [
        F.col("ticket_id"),
        summary_created.alias("created_at"),
        status.alias("status"),
        F.when(status.isin("Resolved", "Closed"), F.col("last_resolved_at")).alias("resolved_at"),
        F.when(status == "Closed", F.col("last_closed_at")).alias("closed_at"),
        F.col("agent_code"),
        F.coalesce(F.col("reopened_count"), F.lit(0)).cast("int").alias("reopened_count"),
        F.coalesce(F.col("max_changed_at"), summary_created).alias("last_changed_at"),
    ]


def current_state(feed: DataFrame, updates: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Current status, times, agent and reopen count of every delivered ticket.

    Tickets come from the feed (earliest ``received_at`` stands in for a
    missing New event); updates of tickets never delivered are dropped.
    """
    tickets = feed.groupBy("ticket_id").agg(F.min("received_at").alias("first_received_at"))
    summary = event_summary(updates, lexicon)
    joined = tickets.join(summary, "ticket_id", "left")
    created = F.coalesce(F.col("first_new_at"), F.col("first_received_at"))
    return joined.select(*state_columns(created))


def state_from_events(updates: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Current state from status events alone, for every ticket with an update.

    ``created_at`` is the earliest New event, NULL without one. Tickets with
    unknown status spellings only are New.
    """
    tickets = updates.select("ticket_id").distinct()
    summary = tickets.join(event_summary(updates, lexicon), "ticket_id", "left")
    return summary.select(*state_columns(F.col("first_new_at")))


def reopen_counts(updates: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Reopenings per ticket and those from statuses that forbid reopening."""
    events = state_events(updates, lexicon)
    reopen = _is_reopen(F.col("status"), F.col("previous_status"))
    forbidden = reopen & F.col("previous_status").isin("Closed", "Cancelled")
    return events.groupBy("ticket_id").agg(
        F.count_if(reopen).alias("reopen_count"),
        F.count_if(forbidden).alias("forbidden_reopens"),
        F.max(F.when(reopen, F.col("changed_at"))).alias("last_reopened_at"),
    )


def ticket_csat(updates: DataFrame) -> DataFrame:
    """Satisfaction of each ticket: the last valid (1 to 5) answer it received."""
    # Copies cannot change which answer is the last, so no de-duplication.
    valid = updates.filter(F.col("csat").between(1, 5))
    return valid.groupBy("ticket_id").agg(
        F.max_by(F.col("csat"), F.struct(*EVENT_ORDER)).alias("csat")
    )


def clean_interactions(interactions: DataFrame) -> DataFrame:
    """Interactions with replays removed and a case-folded, trimmed type."""
    return dedupe_per_ticket(interactions, "interaction_id").withColumn(
        "type_key", key_text(F.col("interaction_type"))
    )


def _answers_customer() -> F.Column:
    return (F.col("type_key") == "reply") & F.col("agent_code").isNotNull() & F.col("customer_facing")


def first_responses(interactions: DataFrame) -> DataFrame:
    """Earliest customer-facing agent reply of each ticket (copies cannot change a minimum)."""
    cleaned = interactions.withColumn("type_key", key_text(F.col("interaction_type")))
    replies = cleaned.filter(_answers_customer())
    return replies.groupBy("ticket_id").agg(F.min("occurred_at").alias("first_response_at"))


def with_durations(tickets: DataFrame) -> DataFrame:
    """Add minutes to the first response and to the resolution."""
    return tickets.withColumns({
        "first_response_minutes": minutes_between(F.col("created_at"), F.col("first_response_at")),
        "resolution_minutes": minutes_between(F.col("created_at"), F.col("resolved_at")),
    })


def ticket_durations(state: DataFrame, interactions: DataFrame) -> DataFrame:
    """First-response and resolution spans of each ticket in minutes and hours."""
    joined = with_durations(state.join(first_responses(interactions), "ticket_id", "left"))
    created, first, resolved = F.col("created_at"), F.col("first_response_at"), F.col("resolved_at")
    return joined.select(
        "ticket_id",
        "first_response_at",
        "first_response_minutes",
        "resolution_minutes",
        hours_between(created, first).alias("first_response_hours"),
        hours_between(created, resolved).alias("resolution_hours"),
    )


def interaction_metrics(interactions: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Per-ticket replies, customer messages, escalation, notes and time spent.

    ``deduplicated`` marks input already free of replays (e.g. the stored
    interaction fact), which skips the de-duplication.
    """
    if deduplicated:
        cleaned = interactions.withColumn("type_key", key_text(F.col("interaction_type")))
    else:
        cleaned = clean_interactions(interactions)
    return interaction_summary(cleaned).drop("first_response_at")


def interaction_summary(cleaned: DataFrame) -> DataFrame:
    """Metrics of cleaned interactions and the earliest customer-facing agent reply, per ticket."""
    t = F.col("type_key")
    return cleaned.groupBy("ticket_id").agg(
        F.count_if((t == "reply") & F.col("agent_code").isNotNull()).alias("response_count"),
        F.count_if((t == "reply") & F.col("agent_code").isNull()).alias("customer_messages"),
        F.bool_or(t == "escalation").alias("escalated_flag"),
        F.count_if(t == "note").alias("notes"),
        F.coalesce(
            F.sum(F.when(F.col("duration_seconds") >= 0, F.col("duration_seconds"))), F.lit(0)
        ).cast("bigint").alias("total_seconds"),
        F.min("occurred_at").alias("first_interaction_at"),
        F.min(F.when(_answers_customer(), F.col("occurred_at"))).alias("first_response_at"),
    )


def interaction_fact(interactions: DataFrame) -> DataFrame:
    """Interaction fact rows with date and time keys and the cleaned type."""
    cleaned = clean_interactions(interactions)
    return cleaned.select(
        "interaction_id",
        "ticket_id",
        "agent_code",
        F.initcap(F.col("type_key")).alias("interaction_type"),
        "channel",
        F.date_format("occurred_at", "yyyyMMdd").cast("int").alias("date_key"),
        F.date_format("occurred_at", "HHmmss").cast("int").alias("time_key"),
        "occurred_at",
        "duration_seconds",
        "customer_facing",
        F.to_date("occurred_at").alias("occurred_date"),
    )


def sla_policy_lookup(sla_policies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Policies keyed by (priority, segment) and the per-priority fallbacks."""
    specific = sla_policies.filter(F.col("segment_name").isNotNull()).groupBy(
        "priority_name", "segment_name"
    ).agg(F.min_by(F.struct("policy_id", "resolution_hours", "response_hours"), F.col("policy_id")).alias("_sp"))
    fallback = sla_policies.filter(F.col("segment_name").isNull()).groupBy("priority_name").agg(
        F.min_by(F.struct("policy_id", "resolution_hours", "response_hours"), F.col("policy_id")).alias("_fp")
    )
    return F.broadcast(specific), F.broadcast(fallback)


def ticket_sla(
    state: DataFrame,
    priorities: DataFrame,
    segments: DataFrame,
    sla_policies: DataFrame,
    as_of: str,
) -> DataFrame:
    """Attach the SLA policy, deadline and breach flag at ``as_of``.

    ``priorities`` holds (ticket_id, priority_name); ``segments`` holds
    (ticket_id, segment_name), NULL when unknown (defaults to Standard).
    """
    base = (
        state.select("ticket_id", "created_at", "resolved_at", "status")
        .join(priorities.select("ticket_id", "priority_name"), "ticket_id", "left")
        .join(segments.select("ticket_id", "segment_name"), "ticket_id", "left")
    )
    return with_sla(base, sla_policies, as_of).select(
        "ticket_id", "priority_name", "segment_name", "policy_id", "resolution_hours", "response_hours", "deadline", "breached"
    )


def with_sla(tickets: DataFrame, sla_policies: DataFrame, as_of: str) -> DataFrame:
    """Add the SLA policy, its hours, the deadline and the breach flag to tickets with state, priority and segment."""
    specific, fallback = sla_policy_lookup(sla_policies)
    base = tickets.withColumn("segment_name", F.coalesce(F.col("segment_name"), F.lit(DEFAULT_SEGMENT)))
    joined = base.join(specific, ["priority_name", "segment_name"], "left").join(
        fallback, ["priority_name"], "left"
    )
    policy = F.coalesce(F.col("_sp"), F.col("_fp"))
    deadline = add_hours(F.col("created_at"), policy["resolution_hours"])
    effective_end = F.coalesce(F.col("resolved_at"), F.to_timestamp(F.lit(as_of)))
    breached = F.when(F.col("status") == "Cancelled", F.lit(None).cast("boolean")).otherwise(
        effective_end > deadline
    )
    return joined.withColumns({
        "policy_id": policy["policy_id"],
        "resolution_hours": policy["resolution_hours"],
        "response_hours": policy["response_hours"],
        "deadline": deadline,
        "breached": breached,
    }).drop("_sp", "_fp")


def escalations_due(
    state: DataFrame, durations: DataFrame, sla: DataFrame, as_of: str
) -> DataFrame:
    """Open tickets without a first response past their policy's response time."""
    as_of_ts = F.to_timestamp(F.lit(as_of))
    open_ = state.filter(F.col("status").isin(*OPEN_STATUSES)).select("ticket_id", "created_at")
    joined = open_.join(durations.select("ticket_id", "first_response_at"), "ticket_id", "left").join(
        sla.select("ticket_id", "priority_name", "segment_name", "response_hours"), "ticket_id", "left"
    )
    waiting = F.col("first_response_at").isNull() | (F.col("first_response_at") > as_of_ts)
    due = add_hours(F.col("created_at"), F.col("response_hours"))
    return (
        joined.filter(waiting)
        .withColumn("due_at", due)
        .filter(F.col("due_at") < as_of_ts)
        .select(
            "ticket_id",
            "priority_name",
            "segment_name",
            "due_at",
            exact_hours_between(F.col("due_at"), as_of_ts).alias("hours_overdue"),
        )
    )


def missed_responses(
    state: DataFrame, durations: DataFrame, sla: DataFrame, updates: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Response deadline of each ticket, and whether it passed open and unanswered.

    ``missed`` looks at the status and the answers up to the deadline only, so
    later events never change it. Tickets without a policy have no deadline.
    """
    due = state.select("ticket_id", "created_at").join(
        sla.select("ticket_id", "priority_name", "segment_name", "response_hours"), "ticket_id"
    ).withColumn("due_at", add_hours(F.col("created_at"), F.col("response_hours")))
    events = _map_status_spellings(updates, lexicon).filter(F.col("status").isNotNull())
    then = (
        events.select("ticket_id", "status", *EVENT_ORDER)
        .join(due.select("ticket_id", "due_at"), "ticket_id")
        .filter(F.col("changed_at") <= F.col("due_at"))
        .groupBy("ticket_id").agg(F.max_by("status", F.struct(*EVENT_ORDER)).alias("status"))
    )
    open_then = F.coalesce(F.col("status").isin(*OPEN_STATUSES), F.lit(True))
    answered = F.coalesce(F.col("first_response_at") <= F.col("due_at"), F.lit(False))
    return (
        due.join(then, "ticket_id", "left")
        .join(durations.select("ticket_id", "first_response_at"), "ticket_id", "left")
        .select("ticket_id", "priority_name", "segment_name", "due_at", (open_then & ~answered).alias("missed"))
        .filter(F.col("due_at").isNotNull())
    )


def complete_text(latest: DataFrame, interactions: DataFrame, updates: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Subject and body of each ticket with its last answer, its notes in order and the reason of its resolution.

    Messages stay as written and blank ones are left out. A ticket that was reopened has no resolution.
    """
    said = clean_interactions(interactions).filter(~blank(F.col("message")))
    order = F.struct("occurred_at", "interaction_id")
    answers = (F.col("type_key") == "reply") & F.col("agent_code").isNotNull() & F.col("customer_facing")
    notes = F.sort_array(F.collect_list(F.when(F.col("type_key") == "note", F.struct("occurred_at", "interaction_id", "message"))))
    talk = said.groupBy("ticket_id").agg(F.max_by("message", F.when(answers, order)).alias("answer"), notes.alias("_notes"))
    events = _map_status_spellings(updates, lexicon).filter(F.col("status").isNotNull())
    last = events.groupBy("ticket_id").agg(
        F.max_by("status", F.struct(*EVENT_ORDER)).alias("_status"),
        F.max_by("reason", F.when(F.col("status") == "Resolved", F.struct(*EVENT_ORDER))).alias("_reason"),
    )
    resolved = F.col("_status").isin("Resolved", "Closed") & ~blank(F.col("_reason"))
    return latest.select("ticket_id", "subject", "body").join(talk, "ticket_id", "left").join(last, "ticket_id", "left").select(
        "ticket_id", "subject", "body", "answer",
        F.when(F.size("_notes") > 0, F.array_join("_notes.message", "\n")).alias("internal_notes"),
        F.when(resolved, F.col("_reason")).alias("resolution_summary"),
    )

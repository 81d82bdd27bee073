"""Reports over the ticket fact: volume, workload, resolution and SLA.

Each job takes ``(spark, raw_dir)`` plus keyword parameters and aggregates the
published tickets, of which it reads only its own columns. Windows of creation
dates prune the table's month partitions; other windows reach the scan as
constant filters.
Aggregations run partial-then-final, so a hot submitter or agent never sends
all its rows to one task. Top-k reports end in ``orderBy().limit()``, which
Spark plans as a per-partition top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlake.operators.dimensions import flatten_hierarchy, tag_bridge, register_tags
from ticketlake.operators.fact import DEFAULT_AS_OF
from ticketlake.operators.intake import latest_delivery
from ticketlake.operators.lifecycle import interaction_metrics, reopen_counts as reopen_op, status_history
from ticketlake.operators.submitters import current_users
from ticketlake.operators.vocab import priority_level
from ticketlake.schemas import STATUSES
from ticketlake.functions.timefmt import exact_hours_between, strip_ws
from ticketlake.operators.worktime import MICROS_PER_HOUR, working_micros
from ticketlake.plans.common import (
    as_of_ts,
    avg_double,
    breaches,
    compliance,
    days_before,
    hours_of,
    is_open,
    months_before,
)
from ticketlake.plans.published import created_in, published


def volume_by_category_year(spark: SparkSession, raw_dir: str, year: int = 2025,
                            as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Tickets per category created in one UTC year, largest first."""
    f = published(spark, raw_dir, as_of).fact(["created_at", "category_name"])
    lo = F.to_timestamp(F.lit(f"{year}-01-01 00:00:00"))
    hi = F.to_timestamp(F.lit(f"{year + 1}-01-01 00:00:00"))
    return (
        f.filter(created_in(lo, hi) & F.col("category_name").isNotNull())
        .groupBy("category_name")
        .agg(F.count("*").alias("total"))
        .orderBy(F.col("total").desc(), F.col("category_name"))
    )


def monthly_volume(spark: SparkSession, raw_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Tickets, closed tickets and mean resolution hours per creation month."""
    f = published(spark, raw_dir, as_of).fact(["created_at", "status", "resolution_minutes"])
    return (
        f.groupBy(
            F.year("created_at").alias("year"),
            F.month("created_at").alias("month"),
            F.date_format("created_at", "MMMM").alias("month_name"),
        )
        .agg(
            F.count("*").alias("total_tickets"),
            F.count_if(F.col("status") == "Closed").alias("closed_tickets"),
            avg_double(hours_of(F.col("resolution_minutes"))).alias("avg_resolution_hours"),
        )
        .orderBy(F.col("year").desc(), F.col("month").desc())
    )


def open_tickets_list(spark: SparkSession, raw_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Open tickets with an assigned agent, most urgent and oldest first."""
    m = published(spark, raw_dir, as_of)
    f = m.fact(["status", "created_at", "agent_code", "submitter_name", "priority_name",
                "priority_level", "subject"])
    agents = m.tables.agents.select("agent_code", "agent_name")
    return (
        f.filter(is_open(F.col("status")))
        .join(agents, "agent_code")
        .orderBy("priority_level", "created_at", "ticket_id")
        .select("ticket_id", "submitter_name", "agent_name", "priority_name", "status",
                "created_at", "subject")
    )


def resolution_by_priority(spark: SparkSession, raw_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Count, mean, minimum and maximum resolution hours per priority."""
    f = published(spark, raw_dir, as_of).fact(["resolved_at", "priority_name", "resolution_minutes"])
    h = hours_of(F.col("resolution_minutes"))
    out = (
        f.filter(F.col("resolved_at").isNotNull())
        .groupBy("priority_name")
        .agg(
            F.count("*").alias("ticket_count"),
            avg_double(h).alias("avg_resolution_hours"),
            F.min(h).alias("min_resolution_hours"),
            F.max(h).alias("max_resolution_hours"),
        )
    )
    return out.orderBy(priority_level(F.col("priority_name"))).select(
        "priority_name", "ticket_count", "avg_resolution_hours", "min_resolution_hours",
        "max_resolution_hours",
    )


def agent_performance(spark: SparkSession, raw_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Agents rated on tickets resolved in the last 30 days."""
    m = published(spark, raw_dir, as_of)
    f = m.fact(["resolved_at", "agent_code", "resolution_minutes", "first_response_minutes",
                "csat", "breached"])
    agents = m.tables.agents.select("agent_code", "agent_name", "team")
    return (
        f.filter(F.col("resolved_at") >= days_before(as_of, 30))
        .join(agents, "agent_code")
        .groupBy("agent_code", "agent_name", "team")
        .agg(
            F.count("*").alias("tickets_handled"),
            avg_double(hours_of(F.col("resolution_minutes"))).alias("avg_resolution_hours"),
            avg_double(F.col("first_response_minutes")).alias("avg_first_response_minutes"),
            avg_double(F.col("csat")).alias("avg_satisfaction"),
            breaches(F.col("breached")).alias("sla_breaches"),
        )
        .orderBy(F.col("tickets_handled").desc(), F.col("agent_code"))
    )


def top_submitters_recent(spark: SparkSession, raw_dir: str, as_of: str = DEFAULT_AS_OF,
                          k: int = 20) -> DataFrame:
    """Top submitters of the last 30 days by ticket count."""
    f = published(spark, raw_dir, as_of).fact(["created_at", "submitter_email", "submitter_name",
                                           "resolution_minutes", "breached"])
    return (
        f.filter(created_in(days_before(as_of, 30)))
        .groupBy("submitter_email", "submitter_name")
        .agg(
            F.count("*").alias("total_tickets"),
            avg_double(hours_of(F.col("resolution_minutes"))).alias("avg_resolution_hours"),
            breaches(F.col("breached")).alias("sla_breaches"),
        )
        .orderBy(F.col("total_tickets").desc(), F.col("submitter_email"), F.col("submitter_name"))
        .limit(k)
    )


def frequent_submitters(spark: SparkSession, raw_dir: str, as_of: str = DEFAULT_AS_OF,
                        k: int = 20, min_tickets: int = 5) -> DataFrame:
    """Submitters with more than five tickets in the last 90 days; top 20."""
    f = published(spark, raw_dir, as_of).fact(["created_at", "status", "submitter_email",
                                           "submitter_name", "resolution_minutes"])
    return (
        f.filter(created_in(days_before(as_of, 90)))
        .groupBy("submitter_email", "submitter_name")
        .agg(
            F.count("*").alias("total_tickets"),
            F.count_if(is_open(F.col("status"))).alias("open_tickets"),
            avg_double(hours_of(F.col("resolution_minutes"))).alias("avg_resolution_hours"),
        )
        .filter(F.col("total_tickets") > min_tickets)
        .orderBy(F.col("total_tickets").desc(), F.col("submitter_email"), F.col("submitter_name"))
        .limit(k)
    )


def resolution_stats(spark: SparkSession, raw_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Mean, shortest and longest resolution hours over all resolved tickets."""
    f = published(spark, raw_dir, as_of).fact(["resolved_at", "resolution_minutes"])
    h = hours_of(F.col("resolution_minutes"))
    return f.filter(F.col("resolved_at").isNotNull()).agg(
        F.avg(h).alias("avg_hours"), F.min(h).alias("min_hours"), F.max(h).alias("max_hours")
    )


def top_customers(spark: SparkSession, raw_dir: str, as_of: str = DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """Customers with most tickets of the last 90 days, with their company and mean resolution hours.

    Tickets are counted per submitter before the directory is joined, so a busy submitter is one row there.
    """
    m = published(spark, raw_dir, as_of)
    f = m.fact(["created_at", "submitter_user_id", "submitter_email", "submitter_name", "resolution_minutes"])
    h = hours_of(F.col("resolution_minutes"))
    counted = f.filter(created_in(days_before(as_of, 90))).groupBy(
        "submitter_user_id", F.col("submitter_name").alias("customer_name"), F.col("submitter_email").alias("email")
    ).agg(F.count("*").alias("n"), F.sum(h).alias("hours"), F.count(h).alias("timed"))
    users = current_users(m.tables.portal_users).select(F.col("user_id").alias("submitter_user_id"), "company")
    return (
        counted.join(users, "submitter_user_id", "left")
        .groupBy("customer_name", "company", "email")
        .agg(F.sum("n").alias("total_tickets"), F.try_divide(F.sum("hours"), F.sum("timed")).alias("avg_resolution"))
        .orderBy(F.col("total_tickets").desc(), "email", "customer_name", "company")
        .limit(k)
    )


def location_rollup(spark: SparkSession, raw_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Tickets, resolution hours and breaches from continent down to city, with a row over all.

    Tickets are counted per written location first; the few resulting rows are matched with the list of places and
    rolled up. A location that several places share by name tells no place. Tickets without a place have NULL names,
    which ``grain`` keeps apart from subtotals.
    """
    m = published(spark, raw_dir, as_of)
    f = m.fact(["submitter_location", "resolution_minutes", "breached"])
    h = hours_of(F.col("resolution_minutes"))
    counted = f.groupBy(F.lower(strip_ws(F.col("submitter_location"))).alias("_place")).agg(
        F.count("*").alias("n"), F.sum(h).alias("hours"), F.count(h).alias("timed"), breaches(F.col("breached")).alias("late")
    )
    names = ["continent", "country", "region", "city"]
    places = m.tables.locations.groupBy(F.lower(strip_ws(F.col("city"))).alias("_place")).agg(
        F.count("*").alias("_n"), F.first(F.struct(*names)).alias("p")
    ).filter("_n = 1")
    placed = counted.join(places, "_place", "left").select("n", "hours", "timed", "late", "p.*")
    level = F.grouping_id(*names)
    grain = F.element_at(F.array(*map(F.lit, ["city", "region", "country", "continent", "all"])), F.bit_count(level) + 1)
    return placed.rollup(*names).agg(
        grain.alias("grain"), F.sum("n").alias("tickets"),
        F.try_divide(F.sum("hours"), F.sum("timed")).alias("avg_resolution_hours"), F.sum("late").alias("breaches"),
    ).select("grain", *names, "tickets", "avg_resolution_hours", "breaches")


def kpi_business_time_sla(spark: SparkSession, raw_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Compliance with each policy that counts working hours only; open tickets are judged at the reporting clock."""
    m = published(spark, raw_dir, as_of)
    policies = m.tables.sla_policies.filter("business_hours_only").select("policy_id", "priority_name", "segment_name", "resolution_hours")
    f = m.fact(["policy_id", "created_at", "resolved_at", "status"]).join(policies.select("policy_id", "resolution_hours"), "policy_id")
    spans = f.withColumn("resolved_at", F.coalesce("resolved_at", as_of_ts(as_of)))
    late = F.col("working_micros") > F.col("resolution_hours").cast("decimal(20,6)") * MICROS_PER_HOUR
    judged = working_micros(spans, m.tables.holidays).withColumn("late", F.when(F.col("status") != "Cancelled", late))
    counts = judged.groupBy("policy_id").agg(
        F.count("*").alias("tickets"), breaches(F.col("late")).alias("breaches"), compliance(F.col("late")).alias("compliance")
    )
    none = F.lit(0).cast("bigint")
    return policies.join(counts, "policy_id", "left").select(
        "policy_id", "priority_name", "segment_name", F.coalesce("tickets", none).alias("tickets"),
        F.coalesce("breaches", none).alias("breaches"), "compliance",
    )


def tickets_by_status(spark: SparkSession, raw_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Tickets per current status."""
    f = published(spark, raw_dir, as_of).fact(["status"])
    return f.groupBy("status").agg(F.count("*").alias("total"))


def last_week_by_day(spark: SparkSession, raw_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Daily ticket counts of the last seven days with weekday names."""
    f = published(spark, raw_dir, as_of).fact(["created_at"])
    return (
        f.filter(created_in(days_before(as_of, 7)))
        .groupBy(F.to_date("created_at").alias("created_date"))
        .agg(F.count("*").alias("tickets"))
        .select("created_date", F.date_format("created_date", "EEEE").alias("day_name"), "tickets")
        .orderBy("created_date")
    )


def agent_workload(spark: SparkSession, raw_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Tickets assigned and still open per agent name (namesakes merge)."""
    m = published(spark, raw_dir, as_of)
    f = m.fact(["agent_code", "status"])
    agents = m.tables.agents.select("agent_code", "agent_name")
    return (
        f.join(agents, "agent_code")
        .groupBy("agent_name")
        .agg(
            F.count("*").alias("tickets_assigned"),
            F.count_if(is_open(F.col("status"))).alias("open_tickets"),
        )
        .orderBy(F.col("open_tickets").desc(), F.col("agent_name"))
    )


def executive_kpis(spark: SparkSession, raw_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One-row summary of the last 30 days (also one row when empty)."""
    f = published(spark, raw_dir, as_of).fact(["created_at", "status", "resolution_minutes", "breached"])
    return f.filter(created_in(days_before(as_of, 30))).agg(
        F.count("*").alias("total_tickets"),
        F.count_if(is_open(F.col("status"))).alias("open_tickets"),
        F.count_if(F.col("status") == "Closed").alias("closed_tickets"),
        avg_double(hours_of(F.col("resolution_minutes"))).alias("avg_resolution_hours"),
        breaches(F.col("breached")).alias("sla_breaches"),
        compliance(F.col("breached")).alias("compliance"),
    )


def category_product_matrix(spark: SparkSession, raw_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Tickets of the last 90 days per category and detected product."""
    f = published(spark, raw_dir, as_of).fact(["created_at", "category_name", "product_name",
                                           "resolution_minutes", "breached"])
    return (
        f.filter(
            created_in(days_before(as_of, 90))
            & F.col("category_name").isNotNull()
            & F.col("product_name").isNotNull()
        )
        .groupBy("category_name", "product_name")
        .agg(
            F.count("*").alias("total_tickets"),
            avg_double(hours_of(F.col("resolution_minutes"))).alias("avg_resolution_hours"),
            breaches(F.col("breached")).alias("sla_breaches"),
        )
        .orderBy(F.col("total_tickets").desc(), "category_name", "product_name")
    )


def team_performance(spark: SparkSession, raw_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per team, tickets resolved in the last 30 days."""
    m = published(spark, raw_dir, as_of)
    f = m.fact(["resolved_at", "agent_code", "resolution_minutes", "first_response_minutes", "breached"])
    agents = m.tables.agents.select("agent_code", "team")
    return (
        f.filter(F.col("resolved_at") >= days_before(as_of, 30))
        .join(agents, "agent_code")
        .groupBy("team")
        .agg(
            F.count_distinct("agent_code").alias("num_agents"),
            F.count("*").alias("tickets_resolved"),
            avg_double(hours_of(F.col("resolution_minutes"))).alias("avg_resolution_hours"),
            avg_double(F.col("first_response_minutes")).alias("avg_first_response_minutes"),
            breaches(F.col("breached")).alias("sla_breaches"),
        )
        .orderBy(F.col("tickets_resolved").desc(), "team")
    )


def segment_sla(spark: SparkSession, raw_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """SLA compliance per customer segment over the last 60 days."""
    f = published(spark, raw_dir, as_of).fact(["created_at", "segment_name", "resolution_minutes", "breached"])
    return (
        f.filter(created_in(days_before(as_of, 60)))
        .groupBy("segment_name")
        .agg(
            F.count("*").alias("total_tickets"),
            avg_double(hours_of(F.col("resolution_minutes"))).alias("avg_resolution_hours"),
            breaches(F.col("breached")).alias("breaches"),
            compliance(F.col("breached")).alias("compliance"),
        )
        .orderBy(F.col("total_tickets").desc(), "segment_name")
    )


def source_language_mix(spark: SparkSession, raw_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Tickets of the last 30 days per intake source and detected language."""
    f = published(spark, raw_dir, as_of).fact(["created_at", "language_code", "first_response_minutes",
                                           "resolution_minutes"])
    return (
        f.filter(created_in(days_before(as_of, 30)))
        .groupBy("source", "language_code")
        .agg(
            F.count("*").alias("total_tickets"),
            avg_double(F.col("first_response_minutes")).alias("avg_first_response_minutes"),
            avg_double(hours_of(F.col("resolution_minutes"))).alias("avg_resolution_hours"),
        )
        .orderBy(F.col("total_tickets").desc(), "source", "language_code")
    )


def ticket_history(spark: SparkSession, raw_dir: str, ticket_id: int | None = None,
                   as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One ticket's status history; by default the first reopened ticket."""
    m = published(spark, raw_dir, as_of)
    t = m.tables
    if ticket_id is None:
        chosen = (
            reopen_op(t.status_updates, t.lexicon)
            .filter(F.col("reopen_count") >= 1)
            .agg(F.min("ticket_id").alias("ticket_id"))
        )
    else:
        chosen = spark.range(1).select(F.lit(ticket_id).cast("bigint").alias("ticket_id"))
    # One row tells the ticket, so its rows are picked before any window or de-duplication runs.
    chosen = F.broadcast(chosen)
    hist = status_history(t.status_updates.join(chosen, "ticket_id", "left_semi"), t.lexicon)
    agents = t.agents.select(F.col("agent_code").alias("changed_by"), "agent_name")
    subjects = latest_delivery(t.ticket_feed.join(chosen, "ticket_id", "left_semi")).select("ticket_id", "subject")
    return (
        hist.join(subjects, "ticket_id", "left")
        .join(agents, "changed_by", "left")
        .orderBy("changed_at", "update_id")
        .select("update_id", "ticket_id", "subject", "status", "agent_name", "changed_at",
                "duration_minutes")
    )


def queue_status(spark: SparkSession, raw_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Ticket counts and mean resolution minutes per routed queue and status."""
    f = published(spark, raw_dir, as_of).fact(["queue_name", "status", "resolution_minutes"])
    return (
        f.groupBy("queue_name", "status")
        .agg(
            F.count("*").alias("ticket_count"),
            avg_double(F.col("resolution_minutes")).alias("avg_resolution_minutes"),
        )
        .orderBy(F.col("ticket_count").desc(), "queue_name", "status")
    )


def language_trend(spark: SparkSession, raw_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Monthly ticket counts and mean sentiment per detected language."""
    f = published(spark, raw_dir, as_of).fact(["created_at", "language_code", "sentiment_score"])
    return (
        f.groupBy(
            F.year("created_at").alias("year"),
            F.month("created_at").alias("month"),
            F.date_format("created_at", "MMMM").alias("month_name"),
            "language_code",
        )
        .agg(
            F.count("*").alias("ticket_count"),
            avg_double(F.col("sentiment_score")).alias("avg_sentiment"),
        )
        .orderBy(F.col("year").desc(), F.col("month").desc(), "language_code")
    )


def product_categories(spark: SparkSession, raw_dir: str, as_of: str = DEFAULT_AS_OF,
                       min_tickets: int = 5) -> DataFrame:
    """Product and category pairs with more than five tickets in three months."""
    f = published(spark, raw_dir, as_of).fact(["created_at", "category_name", "product_name",
                                           "resolution_minutes"])
    return (
        f.filter(
            created_in(months_before(as_of, 3))
            & F.col("category_name").isNotNull()
            & F.col("product_name").isNotNull()
        )
        .groupBy("product_name", "category_name")
        .agg(
            F.count("*").alias("ticket_count"),
            avg_double(hours_of(F.col("resolution_minutes"))).alias("avg_resolution_hours"),
        )
        .filter(F.col("ticket_count") > min_tickets)
        .orderBy(F.col("ticket_count").desc(), "product_name", "category_name")
    )


def tag_analysis(spark: SparkSession, raw_dir: str, as_of: str = DEFAULT_AS_OF,
                 min_tickets: int = 10) -> DataFrame:
    """Tags on more than ten tickets created in the last month."""
    m = published(spark, raw_dir, as_of)
    f = m.fact(["created_at", "resolution_minutes", "csat"]).filter(
        created_in(months_before(as_of, 1))
    )
    tags = register_tags(m.latest, m.tables.lexicon)
    bridge = tag_bridge(m.latest, tags)
    return (
        bridge.join(f, "ticket_id")
        .groupBy("tag_name")
        .agg(
            F.count_distinct("ticket_id").alias("ticket_count"),
            avg_double(hours_of(F.col("resolution_minutes"))).alias("avg_resolution_hours"),
            avg_double(F.col("csat")).alias("avg_satisfaction"),
        )
        .filter(F.col("ticket_count") > min_tickets)
        .orderBy(F.col("ticket_count").desc(), "tag_name")
    )


def company_location(spark: SparkSession, raw_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Tickets and satisfaction of the last 90 days per company, city and segment."""
    m = published(spark, raw_dir, as_of)
    f = m.fact(["created_at", "submitter_user_id", "csat"]).filter(
        created_in(days_before(as_of, 90))
    )
    users = current_users(m.tables.portal_users).select(
        F.col("user_id").alias("submitter_user_id"), "company", "city", "segment"
    )
    return (
        f.join(users, "submitter_user_id")
        .groupBy("company", "city", "segment")
        .agg(F.count("*").alias("tickets"), avg_double(F.col("csat")).alias("avg_satisfaction"))
        .orderBy(F.col("tickets").desc(), "company", "city", "segment")
    )


def submitter_history(spark: SparkSession, raw_dir: str,
                      email: str = "alerts@monitor.example.net",
                      as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """All categorised tickets of one submitter email, newest first."""
    f = published(spark, raw_dir, as_of).fact(
        ["submitter_email", "submitter_name", "created_at", "resolved_at", "status",
         "priority_name", "category_name", "subject", "csat"]
    )
    return (
        f.filter((F.col("submitter_email") == email.strip().lower()) & F.col("category_name").isNotNull())
        .orderBy(F.col("created_at").desc(), "ticket_id")
        .select("ticket_id", "submitter_email", "submitter_name", "created_at", "resolved_at",
                "status", "priority_name", "category_name", "subject",
                F.col("csat").cast("int").alias("satisfaction"))
    )


def open_backlog(spark: SparkSession, raw_dir: str, as_of: str = DEFAULT_AS_OF,
                 min_open: int = 3) -> DataFrame:
    """Submitters with more than three open tickets."""
    f = published(spark, raw_dir, as_of).fact(["status", "created_at", "submitter_email", "submitter_name"])
    return (
        f.filter(is_open(F.col("status")))
        .groupBy("submitter_email", "submitter_name")
        .agg(
            F.count("*").alias("open_tickets"),
            F.min("created_at").alias("oldest_ticket"),
            F.avg(exact_hours_between(F.col("created_at"), as_of_ts(as_of))).alias("avg_hours_open"),
        )
        .filter(F.col("open_tickets") > min_open)
        .orderBy(F.col("open_tickets").desc(), F.col("oldest_ticket"), "submitter_email")
    )


def _grain_buckets(pairs: list[tuple[str, F.Column]]) -> F.Column:
    """Array of (grain, bucket text) structs, one per reporting grain."""
    return F.array(*[
        F.struct(F.lit(g).alias("grain"), b.cast("string").alias("bucket")) for g, b in pairs
    ])


def _by_grains(df: DataFrame, pairs: list[tuple[str, F.Column]], *aggs: F.Column) -> DataFrame:
    """One aggregate per (grain, bucket): each row fans out once per grain.

    The fan-out is a fixed, small factor (the number of grains) and feeds a
    partial aggregation, like the expand step of grouping sets.
    """
    exploded = df.withColumn("_g", F.explode(_grain_buckets(pairs))).select("*", "_g.grain", "_g.bucket")
    return exploded.groupBy("grain", "bucket").agg(*aggs)


def kpi_volume(spark: SparkSession, raw_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Ticket volume by day, ISO week, month, category, product and source."""
    f = published(spark, raw_dir, as_of).fact(["created_at", "category_name", "product_name"])
    day = F.to_date("created_at")
    pairs = [
        ("day", F.date_format(day, "yyyy-MM-dd")),
        ("week", F.date_format(F.date_trunc("week", "created_at"), "yyyy-MM-dd")),
        ("month", F.date_format(F.trunc(day, "month"), "yyyy-MM-dd")),
        ("category", F.col("category_name")),
        ("product", F.col("product_name")),
        ("source", F.col("source")),
    ]
    return _by_grains(f, pairs, F.count("*").alias("tickets"))


def kpi_response_times(spark: SparkSession, raw_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Mean first response and resolution overall, by priority and by team."""
    m = published(spark, raw_dir, as_of)
    f = m.fact(["agent_code", "priority_name", "first_response_minutes", "resolution_minutes"])
    teams = m.tables.agents.select("agent_code", "team")
    f = f.join(teams, "agent_code", "left")
    pairs = [("all", F.lit(None)), ("priority", F.col("priority_name")), ("team", F.col("team"))]
    return _by_grains(
        f, pairs,
        F.count("*").alias("tickets"),
        avg_double(F.col("first_response_minutes")).alias("avg_first_response_minutes"),
        avg_double(hours_of(F.col("resolution_minutes"))).alias("avg_resolution_hours"),
    )


def kpi_sla_compliance(spark: SparkSession, raw_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """SLA compliance overall, by segment, by team and by creation month."""
    m = published(spark, raw_dir, as_of)
    f = m.fact(["agent_code", "segment_name", "created_at", "breached"])
    teams = m.tables.agents.select("agent_code", "team")
    f = f.join(teams, "agent_code", "left")
    pairs = [
        ("all", F.lit(None)),
        ("segment", F.col("segment_name")),
        ("team", F.col("team")),
        ("month", F.date_format("created_at", "yyyy-MM")),
    ]
    return _by_grains(
        f, pairs,
        F.count("*").alias("tickets"),
        breaches(F.col("breached")).alias("breaches"),
        compliance(F.col("breached")).alias("compliance"),
    )


def kpi_distribution(spark: SparkSession, raw_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Ticket distribution by agent, team, category and language."""
    m = published(spark, raw_dir, as_of)
    f = m.fact(["agent_code", "category_name", "language_code"])
    teams = m.tables.agents.select("agent_code", "team")
    f = f.join(teams, "agent_code", "left")
    pairs = [
        ("agent", F.col("agent_code")),
        ("team", F.col("team")),
        ("category", F.col("category_name")),
        ("language", F.col("language_code")),
    ]
    return _by_grains(f, pairs, F.count("*").alias("tickets"))


def kpi_quality(spark: SparkSession, raw_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Reopened and escalated tickets and mean minutes spent per status."""
    m = published(spark, raw_dir, as_of)
    t = m.tables
    reopened = reopen_op(t.status_updates, t.lexicon).agg(
        F.lit("reopened_tickets").alias("metric"),
        F.count_if(F.col("reopen_count") >= 1).cast("double").alias("value"),
    )
    escalated = interaction_metrics(t.interactions).agg(
        F.lit("escalated_tickets").alias("metric"),
        F.count_if(F.col("escalated_flag")).cast("double").alias("value"),
    )
    timed = (
        m.history.filter(F.col("status").isNotNull() & F.col("duration_minutes").isNotNull())
        .groupBy("status")
        .agg(avg_double(F.col("duration_minutes")).alias("value"))
    )
    statuses = spark.createDataFrame([(s,) for s in STATUSES], "status string")
    per_status = statuses.join(timed, "status", "left").select(
        F.concat(F.lit("avg_minutes_"), F.regexp_replace(F.lower("status"), " ", "_")).alias("metric"),
        "value",
    )
    return reopened.unionByName(escalated).unionByName(per_status)


def hierarchy_rollup(spark: SparkSession, raw_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Ticket counts rolled up the category tree (own plus descendants)."""
    m = published(spark, raw_dir, as_of)
    tree = flatten_hierarchy(m.tables.category_tree)
    own = m.fact(["category_key"]).filter(F.col("category_key").isNotNull()).groupBy("category_key").agg(
        F.count("*").alias("own_tickets")
    )
    nodes = tree.join(own, "category_key", "left").withColumn(
        "own_tickets", F.coalesce(F.col("own_tickets"), F.lit(0)).cast("bigint")
    )
    lineage = nodes.select(
        "category_key", "own_tickets",
        F.explode(
            F.concat(
                F.array(F.col("category_key")),
                F.when(F.col("is_broken"), F.array().cast("array<int>")).otherwise(F.col("ancestor_keys")),
            )
        ).alias("ancestor"),
    )
    rolled = lineage.groupBy("ancestor").agg(F.sum("own_tickets").alias("rollup_tickets"))
    return nodes.join(rolled, nodes["category_key"] == rolled["ancestor"], "left").select(
        "category_key", "category_name", "level", "own_tickets",
        F.coalesce(F.col("rollup_tickets"), F.lit(0)).cast("bigint").alias("rollup_tickets"),
    )


def hourly_patterns(spark: SparkSession, raw_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Ticket creation by hour of day with day period and business flag."""
    from ticketlake.operators.dimensions import build_dim_time

    f = published(spark, raw_dir, as_of).fact(["created_at"])
    counts = f.groupBy(F.hour("created_at").alias("hour")).agg(F.count("*").alias("tickets"))
    hours = build_dim_time(spark).filter((F.col("minute") == 0) & (F.col("second") == 0)).select(
        "hour", "time_of_day", "business_hours"
    )
    return (
        hours.join(counts, "hour", "left")
        .select("hour", "time_of_day", "business_hours",
                F.coalesce(F.col("tickets"), F.lit(0)).cast("bigint").alias("tickets"))
        .orderBy("hour")
    )


def satisfaction_trend(spark: SparkSession, raw_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Monthly mean satisfaction of closed tickets and its change."""
    f = published(spark, raw_dir, as_of).fact(["status", "closed_at", "csat"])
    monthly = (
        f.filter((F.col("status") == "Closed") & F.col("csat").isNotNull())
        .groupBy(F.date_format("closed_at", "yyyy-MM").alias("month"))
        .agg(F.count("*").alias("responses"), avg_double(F.col("csat")).alias("avg_satisfaction"))
    )
    # The window runs over the aggregated months only (a few dozen rows).
    w = Window.orderBy("month")
    return monthly.withColumn(
        "change", F.col("avg_satisfaction") - F.lag("avg_satisfaction").over(w)
    ).orderBy("month")


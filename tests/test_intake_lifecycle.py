"""Intake and lifecycle operators on small hand-built tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ticketlake.operators import intake, lifecycle
from ticketlake.operators.submitters import ticket_submitter

T = dt.datetime
LEXICON_SCHEMA = "term string, kind string, lang string, label string, weight double"


def lexicon(spark):
    rows = [
        ("new", "status_alias", None, "New", 1.0), ("open", "status_alias", None, "New", 1.0),
        ("in progress", "status_alias", None, "In Progress", 1.0),
        ("resolved", "status_alias", None, "Resolved", 1.0), ("closed", "status_alias", None, "Closed", 1.0),
        ("cancelled", "status_alias", None, "Cancelled", 1.0),
        ("alta", "priority_alias", None, "High", 1.0), ("p1", "priority_alias", None, "Critical", 1.0),
        ("very low", "priority_alias", None, "Very Low", 1.0),
    ]
    return spark.createDataFrame(rows, LEXICON_SCHEMA)


def test_latest_delivery_prefers_received_then_delivery_id(spark):
    feed = spark.createDataFrame(
        [(1, 10, T(2025, 1, 1)), (1, 10, T(2025, 1, 1)), (2, 10, T(2025, 1, 2)), (3, 10, T(2025, 1, 2)),
         (4, 11, T(2025, 1, 5))],
        "delivery_id long, ticket_id long, received_at timestamp",
    )
    got = {r.ticket_id: r.delivery_id for r in intake.latest_delivery(feed).collect()}
    assert got == {10: 3, 11: 4}


def test_quarantine_reasons_in_order(spark):
    feed = spark.createDataFrame(
        [(1, "api", " ", None, '{"a": 1'), (2, "api", "s", None, '{"a": 1'), (3, "api", "s", None, "  "),
         (4, "email", None, " ", None), (5, "api", "s", "b", '{"title": "x"}'), (6, "api", "s", "b", "[1,2]")],
        "delivery_id long, source string, subject string, body string, payload string",
    )
    got = {r.delivery_id: r.reason for r in intake.quarantine_reason(feed).collect()}
    assert got == {1: "missing_subject_and_body", 2: "unparseable_payload", 3: None,
                   4: "missing_subject_and_body", 5: None, 6: "unparseable_payload"}


def test_canonical_priority_defaults_to_medium(spark):
    df = spark.createDataFrame([(1, " ALTA\t"), (2, "very  low"), (3, ""), (4, None), (5, "zzz")],
                               "ticket_id long, priority_text string")
    got = {r.ticket_id: (r.priority_name, r.priority_level, r.defaulted)
           for r in intake.canonical_priority(df, lexicon(spark)).collect()}
    assert got == {1: ("High", 2, False), 2: ("Very Low", 5, False), 3: ("Medium", 3, True),
                   4: ("Medium", 3, True), 5: ("Medium", 3, True)}


def test_resolve_category_smallest_key_and_inactive_ignored(spark):
    tree = spark.createDataFrame(
        [(23, "Outage", 2, "Bridge", True), (52, "Outage", 5, "Bridge", True), (81, "Legacy", None, "Desk", False)],
        "category_key int, category_name string, parent_key int, queue_name string, active_flag boolean",
    )
    df = spark.createDataFrame([(1, "  outage "), (2, "legacy"), (3, None)], "ticket_id long, category_text string")
    resolved = intake.resolve_category(df, tree)
    got = {r.ticket_id: (r.category_key, r.category_name) for r in resolved.collect()}
    assert got == {1: (23, "Outage"), 2: (None, None), 3: (None, None)}
    routed = {r.ticket_id: (r.queue_name, r.routed_by) for r in intake.route_to_queue(resolved, tree).collect()}
    assert routed == {1: ("Bridge", "category"), 2: ("Service Desk", "default"), 3: ("Service Desk", "default")}


def _updates(spark, rows):
    return spark.createDataFrame(
        rows, "update_id long, ticket_id long, status string, changed_by string, changed_at timestamp, "
              "received_at timestamp, reason string, csat int",
    )


def test_current_state_rules(spark):
    ups = _updates(spark, [
        (1, 7, "NEW ", None, T(2025, 1, 1, 9), T(2025, 1, 1, 9), None, None),
        (2, 7, "in progress", None, T(2025, 1, 1, 10), T(2025, 1, 1, 10), None, None),
        (3, 7, "in progress", "AG2", T(2025, 1, 1, 11), T(2025, 1, 5), None, None),
        (4, 7, "resolved", "AG2", T(2025, 1, 2), T(2025, 1, 2), None, None),
        (5, 7, "gibberish", "AG9", T(2025, 1, 2, 12), T(2025, 1, 2), None, None),
        (6, 7, "open", None, T(2025, 1, 3), T(2025, 1, 3), None, None),
        (7, 7, "resolved", "AG2", T(2025, 1, 4), T(2025, 1, 4), None, 4),
        (7, 7, "resolved", "AG2", T(2025, 1, 4), T(2025, 1, 4), None, 4),
        (8, 7, "closed", None, T(2025, 1, 5), T(2025, 1, 5), None, None),
        (9, 99, "new", None, T(2025, 1, 1), T(2025, 1, 1), None, None),
    ])
    feed = spark.createDataFrame([(7, T(2025, 1, 1, 9, 30)), (8, T(2025, 2, 1))], "ticket_id long, received_at timestamp")
    got = {r.ticket_id: r for r in lifecycle.current_state(feed, ups, lexicon(spark)).collect()}
    assert set(got) == {7, 8}
    a = got[7]
    assert (a.created_at, a.status, a.resolved_at, a.closed_at) == (T(2025, 1, 1, 9), "Closed", T(2025, 1, 4), T(2025, 1, 5))
    assert (a.agent_code, a.reopened_count, a.last_changed_at) == ("AG2", 1, T(2025, 1, 5))
    b = got[8]
    assert (b.created_at, b.status, b.resolved_at, b.reopened_count, b.last_changed_at) == (
        T(2025, 2, 1), "New", None, 0, T(2025, 2, 1))


def test_status_history_previous_and_minutes(spark):
    ups = _updates(spark, [
        (2, 1, "in progress", "A", T(2025, 1, 1, 10, 0, 30), T(2025, 1, 1), None, None),
        (1, 1, "new", None, T(2025, 1, 1, 10), T(2025, 1, 1), None, None),
        (3, 1, "what", None, T(2025, 1, 1, 10, 0, 30), T(2025, 1, 1), None, None),
    ])
    rows = {r.update_id: r for r in lifecycle.status_history(ups, lexicon(spark)).collect()}
    assert (rows[1].previous_status, rows[1].duration_minutes) == (None, Decimal("0.50"))
    assert (rows[2].previous_status, rows[2].duration_minutes) == ("New", Decimal("0.00"))
    assert (rows[3].status, rows[3].previous_status, rows[3].duration_minutes) == (None, "In Progress", None)


def test_sla_breach_on_deadline_is_not_a_breach(spark):
    state = spark.createDataFrame(
        [(1, T(2025, 1, 1), T(2025, 1, 1, 4), "Resolved"), (2, T(2025, 1, 1), T(2025, 1, 1, 4, 0, 1), "Closed"),
         (3, T(2025, 1, 1), None, "Cancelled"), (4, T(2025, 1, 1), None, "New")],
        "ticket_id long, created_at timestamp, resolved_at timestamp, status string",
    )
    prio = spark.createDataFrame([(i, "High") for i in (1, 2, 3, 4)], "ticket_id long, priority_name string")
    seg = spark.createDataFrame([(1, "Premium"), (2, None), (3, None), (4, "Gold")], "ticket_id long, segment_name string")
    policies = spark.createDataFrame(
        [(1, "High", None, Decimal("1.00"), Decimal("4.00"), False),
         (2, "High", "Premium", Decimal("1.00"), Decimal("4.00"), False),
         (3, "High", None, Decimal("1.00"), Decimal("9.00"), False)],
        "policy_id int, priority_name string, segment_name string, response_hours decimal(5,2), "
        "resolution_hours decimal(5,2), business_hours_only boolean",
    )
    got = {r.ticket_id: r for r in lifecycle.ticket_sla(state, prio, seg, policies, "2025-01-02 00:00:00").collect()}
    assert (got[1].policy_id, got[1].breached) == (2, False)
    assert (got[2].segment_name, got[2].policy_id, got[2].breached) == ("Standard", 1, True)
    assert got[3].breached is None
    assert (got[4].policy_id, got[4].deadline, got[4].breached) == (1, T(2025, 1, 1, 4), True)


def test_ticket_submitter_by_source(spark):
    latest = spark.createDataFrame(
        [(1, "email", " Bob@X.org ", " Bob ", None, None, None, None, None, None),
         (2, "web_portal", None, None, "U1", None, None, None, None, None),
         (3, "web_portal", None, None, "U404", None, None, None, None, None),
         (4, "api", None, None, None, "svc", " A@B.c", "Svc", None, "Oslo"),
         (5, "chat", "c@d.e", None, None, None, None, None, None, None),
         (6, "email", "nobody@x.org", None, None, None, None, None, None, None)],
        "ticket_id long, source string, from_email string, from_name string, portal_user_id string, "
        "api_user_id string, api_user_email string, api_user_name string, department string, location string",
    )
    users = spark.createDataFrame(
        [("U1", "bob@x.org", "Bob", "Old", "IT", "Rome", T(2025, 1, 1)),
         ("U1", "bob@x.org", "Bob", "Stone", "IT", "Oslo", T(2025, 2, 1)),
         ("U0", "BOB@x.org ", "Robert", "S", "HR", "Lima", T(2025, 1, 1))],
        "user_id string, email string, first_name string, last_name string, department string, city string, "
        "updated_at timestamp",
    )
    got = {r.ticket_id: (r.user_id, r.email, r.name, r.department, r.location)
           for r in ticket_submitter(latest, users).collect()}
    assert got[1] == ("U0", "bob@x.org", "Bob", "HR", "Lima")
    assert got[2] == ("U1", "bob@x.org", "Bob Stone", "IT", "Oslo")
    assert got[3] == ("UNKNOWN", "unknown@system.com", "Unknown User", "Unknown", "Unknown")
    assert got[4] == ("svc", "a@b.c", "Svc", "Unknown", "Oslo")
    assert got[5] == ("UNKNOWN", "unknown@system.com", "Unknown User", "Unknown", "Unknown")
    assert got[6] == (None, "nobody@x.org", None, "Unknown", "Unknown")

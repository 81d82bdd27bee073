"""Partial updates, mail messages, locations and unmapped statuses on small hand-built rows."""

from __future__ import annotations

import datetime as dt

from ticketlake.operators import lifecycle, patches
from ticketlake.operators.dimensions import enrich_location
from ticketlake.schemas import RAW_SCHEMAS

T = dt.datetime


def values(rows):
    return {r.ticket_id: (r.title, r.description, r.priority, r.status) for r in rows.collect()}


def test_patches_in_any_order_and_batching(spark):
    tickets = patches.patchable(spark.createDataFrame(
        [(1, "a", "b", "P1", "New"), (2, "c", None, None, "New")], "ticket_id long, title string, description string, priority string, status string"))
    rows = [
        (1, 1, T(2025, 1, 1), ["title", "priority"], "first", "ignored", None, "x"),
        (2, 1, T(2025, 1, 2), ["title", "title", "assignee"], None, None, "ignored", None),
        (3, 1, T(2025, 1, 2), ["status"], None, None, None, " open "),
        (4, 1, T(2025, 1, 2), ["status"], None, None, None, "later id"),
        (5, 2, T(2025, 1, 3), None, "ignored", None, None, None),
        (6, 2, T(2025, 1, 3), [], "ignored", None, None, None),
        (7, 9, T(2025, 1, 3), ["title"], "unknown ticket", None, None, None),
    ]
    batch = lambda *ids: spark.createDataFrame([r for r in rows if r[0] in ids], RAW_SCHEMAS["ticket_patches"])
    expected = {1: (None, "b", None, "later id"), 2: ("c", None, None, "New")}
    once = patches.apply_patches(tickets, batch(*range(1, 8)))
    assert values(once) == expected
    assert values(patches.apply_patches(once, batch(1, 3))) == expected
    assert values(patches.apply_patches(patches.apply_patches(tickets, batch(2, 4, 7)), batch(1, 3, 5, 6))) == expected


def test_patches_change_the_stored_table(spark, tmp_path):
    table = patches.ticket_table(spark, str(tmp_path / "tickets"))
    ticket = "ticket_id long, title string, description string, priority string, status string"
    patches.add_tickets(table, spark.createDataFrame([(n, f"t{n}", None, "P1", "New") for n in range(5)], ticket))
    first = spark.createDataFrame([(1, 3, T(2025, 1, 2), ["title"], "new", None, None, None), (2, 9, T(2025, 1, 2), ["title"], "lost", None, None, None)], RAW_SCHEMAS["ticket_patches"])
    late = spark.createDataFrame([(3, 3, T(2025, 1, 1), ["title", "priority"], "old", None, None, None)], RAW_SCHEMAS["ticket_patches"])
    for batch in (first, late, first):
        patches.patch_table(table, batch)
    patches.add_tickets(table, spark.createDataFrame([(n, "again", None, None, "New") for n in (3, 4, 5)], ticket))
    stored = values(patches.ticket_table(spark, table.path).read())
    assert {n: stored[n] for n in (3, 4, 5)} == {3: ("new", None, None, "New"), 4: ("t4", None, "P1", "New"), 5: ("again", None, None, "New")}
    assert sorted(stored) == list(range(6))


def test_shared_city_names_fill_only_agreed_fields(spark):
    locations = spark.createDataFrame(
        [(1, "Springs", "North", "A", "AA", "Europe", "+1"), (2, "springs ", "South", "B", "BB", "Europe", "+1"), (3, "Hill", None, "A", "AA", "Europe", None)],
        RAW_SCHEMAS["locations"])
    people = spark.createDataFrame([("p", " SPRINGS"), ("q", "hill"), ("r", "elsewhere"), ("s", None)], "member string, city string")
    got = {r[0]: tuple(r)[2:] for r in enrich_location(people, locations).collect()}
    assert got == {"p": (None, None, "+1", "Europe", 2), "q": ("A", None, None, "Europe", 1), "r": (None,) * 4 + (0,), "s": (None,) * 4 + (0,)}


def test_tickets_with_unknown_statuses_only_are_new(spark):
    lexicon = spark.createDataFrame([("open", "status_alias", None, "New", 1.0)], RAW_SCHEMAS["lexicon"])
    updates = spark.createDataFrame([(1, 5, "???", "a", T(2025, 1, 1), T(2025, 1, 1), None, None)], RAW_SCHEMAS["status_updates"])
    rows = lifecycle.state_from_events(updates, lexicon).collect()
    assert [(r.ticket_id, r.status, r.created_at, r.reopened_count) for r in rows] == [(5, "New", None, 0)]

"""Text enrichment, dimensions and quality checks on hand-built rows."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from ticketlake.operators import dimensions as dims
from ticketlake.operators import quality, text

T = dt.datetime
LEXICON_SCHEMA = "term string, kind string, lang string, label string, weight double"


def lex(spark, rows):
    return spark.createDataFrame(rows, LEXICON_SCHEMA)


def test_detect_language_ties_go_to_first_code(spark):
    lexicon = lex(spark, [("the", "stopword", "en", "en", 1.0), ("der", "stopword", "de", "de", 1.0),
                          ("la", "stopword", "es", "es", 1.0), ("la", "stopword", "fr", "fr", 1.0)])
    df = spark.createDataFrame([(1, "the the der"), (2, "la casa"), (3, None), (4, "nothing here")],
                               "ticket_id long, body string")
    got = {r.ticket_id: (r.language_code, r.hits) for r in text.detect_language(df, lexicon).collect()}
    assert got == {1: ("en", 2), 2: ("es", 1), 3: ("und", 0), 4: ("und", 0)}


def test_sentiment_rounds_half_up(spark):
    lexicon = lex(spark, [("great", "sentiment", None, "positive", 1.0), ("bad", "sentiment", None, "negative", -1.0)])
    df = spark.createDataFrame([(1, "great great bad"), (2, "bad"), (3, None), (4, "great bad bad bad bad bad bad bad")],
                               "ticket_id long, body string")
    got = {r.ticket_id: (r.positive_hits, r.negative_hits, r.sentiment_score)
           for r in text.score_sentiment(df, lexicon).collect()}
    assert got == {1: (2, 1, Decimal("0.33")), 2: (0, 1, Decimal("-1.00")), 3: (0, 0, Decimal("0.00")),
                   4: (1, 7, Decimal("-0.75"))}


def test_keyword_category_counts_bigrams_and_ties(spark):
    lexicon = lex(spark, [("system down", "category", None, "Outage", 1.0), ("down", "category", None, "Outage", 1.0),
                          ("vpn", "category", None, "Tunnel", 2.0), ("login", "category", None, "Access", 2.0)])
    df = spark.createDataFrame([(1, "System DOWN again"), (2, "vpn login"), (3, None), (4, "nothing")],
                               "ticket_id long, subject string")
    got = {r.ticket_id: (r.suggested_category, r.top_score) for r in text.classify_by_keywords(df, lexicon).collect()}
    assert got == {1: ("Outage", 2.0), 2: ("Access", 2.0), 3: (None, 0.0), 4: (None, 0.0)}


def test_auto_tag_orders_by_first_position_and_matches_whole_tokens(spark):
    lexicon = lex(spark, [("it", "tag", None, "IT", 1.0), ("vpn", "tag", None, "Tunnel", 1.0),
                          ("wifi", "tag", None, "Wireless", 1.0)])
    df = spark.createDataFrame([(1, "Edit wifi", "IT broke the vpn, wifi too"), (2, None, None), (3, "vpn", None)],
                               "ticket_id long, subject string, body string")
    got = {r.ticket_id: r.tags for r in text.auto_tag(df, lexicon).collect()}
    assert got == {1: ["Wireless", "IT", "Tunnel"], 2: [], 3: ["Tunnel"]}


def test_detect_product_prefers_longest_then_smallest_key(spark):
    catalog = spark.createDataFrame([(1, "Orbit"), (2, "Orbit Phone"), (3, "Orbit Phone"), (4, "Quill Desk")],
                                    "product_key int, product_name string")
    df = spark.createDataFrame([(1, "my orbit phone broke"), (2, "orbit"), (3, "quill"), (4, None)],
                               "ticket_id long, subject string")
    got = {r.ticket_id: r.product_key for r in text.detect_product(df, catalog).collect()}
    assert got == {1: 2, 2: 1, 3: None, 4: None}


def _tokens(s):
    return [t.lower() for t in re.findall(r"[^\W\d_]+", s or "")]


def test_extract_keywords_matches_brute_force(spark):
    lexicon = lex(spark, [("the", "stopword", "en", "en", 1.0)])
    bodies = {1: "vpn vpn down the", 2: "vpn printer", 3: "printer toner toner toner", 4: None, 5: "the"}
    df = spark.createDataFrame(list(bodies.items()), "ticket_id long, body string")
    got = {(r.ticket_id, r.rank): (r.term, round(r.score, 12)) for r in text.extract_keywords(df, lexicon, 2).collect()}
    docs = {k: [t for t in _tokens(v) if t != "the"] for k, v in bodies.items() if v is not None}
    n = len(docs)
    dfreq = Counter(t for toks in docs.values() for t in set(toks))
    expected = {}
    for k, toks in docs.items():
        if not toks:
            continue
        c = Counter(toks)
        scored = sorted(((c[t] / len(toks)) * math.log(n / dfreq[t]), t) for t in c)
        scored = sorted(scored, key=lambda x: (-x[0], x[1]))[:2]
        for rank, (score, term) in enumerate(scored, start=1):
            expected[(k, rank)] = (term, round(score, 12))
    assert got == expected


def test_keywords_of_many_tickets_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(text, "TICKETS_PER_TASK", 10)
    df = spark.range(300).select(F.col("id").alias("ticket_id"), F.concat(F.lit("vpn "), F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")).alias("body"))
    found = text.extract_keywords(df, lex(spark, [("the", "stopword", "en", "en", 1.0)]))
    assert text.dealt(df, 300).rdd.getNumPartitions() == 30
    assert "hashpartitioning(ticket_id#" in (plan := found._jdf.queryExecution().executedPlan().toString()) and ", 30)" in plan


def test_search_text_matches_brute_force(spark):
    docs = {1: ("VPN down", "vpn again"), 2: ("outage", None), 3: (None, "nothing"), 4: ("vpn", "outage outage")}
    df = spark.createDataFrame([(k, s, b) for k, (s, b) in docs.items()], "ticket_id long, subject string, body string")
    got = [(r.rank, r.ticket_id, round(r.score, 12)) for r in text.search_text(df, ["vpn", "outage"], 10).collect()]
    toks = {k: _tokens(f"{s or ''} {b or ''}") for k, (s, b) in docs.items()}
    n = len(toks)
    scores = {}
    for term in ("vpn", "outage"):
        dfreq = sum(1 for t in toks.values() if term in t)
        for k, t in toks.items():
            if t and term in t:
                scores[k] = scores.get(k, 0.0) + (t.count(term) / len(t)) * math.log((n + 1) / (dfreq + 1))
    ranked = sorted(((k, s) for k, s in scores.items() if s > 0), key=lambda x: (-x[1], x[0]))
    assert got == [(i + 1, k, round(s, 12)) for i, (k, s) in enumerate(ranked)]


def test_assign_keys_is_consecutive_in_order(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("v"))
    keyed = dims.assign_keys(df, ["v"], "k", start=11).collect()
    assert sorted((r.v, r.k) for r in keyed) == [(v, v + 11) for v in range(1000)]


def test_flatten_hierarchy_marks_cycles_and_missing_parents(spark):
    tree = spark.createDataFrame(
        [(1, "Root", None), (2, "Child", 1), (3, "Leaf", 2), (8, "A", 9), (9, "B", 8), (5, "Orphan", 77)],
        "category_key int, category_name string, parent_key int",
    )
    got = {r.category_key: r for r in dims.flatten_hierarchy(tree).collect()}
    assert (got[3].level, got[3].root_key, got[3].path, got[3].ancestor_keys, got[3].is_broken) == (
        3, 1, "Root > Child > Leaf", [2, 1], False)
    assert (got[1].level, got[1].ancestor_keys) == (1, [])
    for k in (8, 9, 5):
        assert got[k].is_broken and got[k].level is None and got[k].path is None


def _users(spark, rows):
    return spark.createDataFrame(rows, "user_id string, email string, segment string, city string, company string, "
                                       "first_name string, last_name string, updated_at timestamp")


def test_scd2_versions_and_incremental_equals_full(spark):
    rows = [
        ("U1", "a@x", "Free", "Rome", "Co", "A", "B", T(2025, 1, 1)),
        ("U1", "a@x", "Free", "Rome", "Co", "A2", "B", T(2025, 1, 2)),
        ("U1", "a@x", "Premium", "Rome", "Co", "A", "B", T(2025, 1, 3)),
        ("U1", "a@x", "Free", "Rome", "Co", "A", "B", T(2025, 1, 4)),
        ("U1", "a@x", "Free", "Rome", "Co", "A", "B", T(2025, 1, 4)),
        ("U2", "b@x", "Free", None, None, "C", "D", T(2025, 1, 1)),
        ("U2", "b@x", "Free", None, None, "C", "D", T(2025, 1, 5)),
    ]
    tracked = ["email", "segment", "city", "company"]
    full = dims.apply_scd2(None, _users(spark, rows), "user_id", tracked, "updated_at")
    got = sorted((r.user_id, r.version, r.segment, r.valid_from, r.valid_to, r.is_current) for r in full.collect())
    assert got == [
        ("U1", 1, "Free", T(2025, 1, 1), T(2025, 1, 3), False),
        ("U1", 2, "Premium", T(2025, 1, 3), T(2025, 1, 4), False),
        ("U1", 3, "Free", T(2025, 1, 4), None, True),
        ("U2", 1, "Free", T(2025, 1, 1), None, True),
    ]
    first = dims.apply_scd2(None, _users(spark, rows[:2]), "user_id", tracked, "updated_at").checkpoint()
    merged = dims.apply_scd2(first, _users(spark, rows[2:]), "user_id", tracked, "updated_at")
    got2 = sorted((r.user_id, r.version, r.segment, r.valid_from, r.valid_to, r.is_current) for r in merged.collect())
    assert got2 == got
    keys = [r.customer_key for r in merged.collect()]
    assert len(set(keys)) == len(keys) and min(keys) > 0


def test_scd2_late_changes_take_their_place(spark):
    rows = [("U1", "a@x", segment, "Rome", "Co", "A", "B", T(2025, 1, day))
            for segment, day in [("Free", 1), ("Gold", 5), ("Free", 8), ("Premium", 3), ("Free", 7), ("Gold", 5)]]
    other = [("U2", "b@x", "Free", None, None, "C", "D", T(2025, 1, 1))]
    tracked = ["email", "segment", "city", "company"]
    first = dims.apply_scd2(None, _users(spark, rows[:3] + other), "user_id", tracked, "updated_at").checkpoint()
    merged = dims.apply_scd2(first, _users(spark, rows[3:]), "user_id", tracked, "updated_at").collect()
    assert sorted((r.user_id, r.version, r.segment, r.valid_from, r.valid_to, r.is_current) for r in merged) == [
        ("U1", 1, "Free", T(2025, 1, 1), T(2025, 1, 3), False),
        ("U1", 2, "Premium", T(2025, 1, 3), T(2025, 1, 5), False),
        ("U1", 3, "Gold", T(2025, 1, 5), T(2025, 1, 7), False),
        ("U1", 4, "Free", T(2025, 1, 7), None, True),
        ("U2", 1, "Free", T(2025, 1, 1), None, True),
    ]
    before = {(r.user_id, r.segment, r.is_current): r.customer_key for r in first.collect()}
    after = {(r.user_id, r.segment, r.is_current): r.customer_key for r in merged}
    assert len(set(after.values())) == 5 and before.items() <= after.items()


def test_join_as_of_boundary_belongs_to_next_version(spark):
    versions = spark.createDataFrame(
        [("U1", 1, T(2025, 1, 1), T(2025, 1, 3)), ("U1", 2, T(2025, 1, 3), None)],
        "user_id string, version int, valid_from timestamp, valid_to timestamp",
    )
    facts = spark.createDataFrame([(1, "U1", T(2025, 1, 3)), (2, "U1", T(2024, 12, 1)), (3, "U1", T(2025, 1, 2))],
                                  "ticket_id long, user_id string, created_at timestamp")
    got = {r.ticket_id: r.v_version for r in dims.join_as_of(facts, versions, "user_id", "created_at", "v_").collect()}
    assert got == {1: 2, 2: None, 3: 1}


def test_upsert_customers_keeps_keys_across_loads(spark):
    schema = "ticket_id long, email string, user_id string, name string, location string, created_at timestamp"
    rows = [(1, "a@x", "U1", "Ann", "Rome", T(2025, 1, 1)), (2, "a@x", "U9", "Anna", "Oslo", T(2025, 1, 5)),
            (3, "b@x", None, "Bo", "Lima", T(2025, 1, 2)), (4, "unknown@system.com", "UNKNOWN", "U", "U", T(2025, 1, 1)),
            (5, None, None, None, None, T(2025, 1, 1))]
    one_shot = {r.email: r for r in dims.upsert_customers(None, spark.createDataFrame(rows, schema)).collect()}
    assert set(one_shot) == {"a@x", "b@x"}
    a = one_shot["a@x"]
    assert (a.customer_id, a.customer_name, a.location, a.registration_date, a.segment, a.vip_flag) == (
        "U9", "Anna", "Rome", dt.date(2025, 1, 1), "Standard", False)
    first = dims.upsert_customers(None, spark.createDataFrame(rows[:1], schema)).checkpoint()
    key_a = first.collect()[0].customer_key
    second = {r.email: r for r in dims.upsert_customers(first, spark.createDataFrame(rows[1:], schema)).collect()}
    assert second["a@x"].customer_key == key_a and second["a@x"].customer_name == "Anna"
    assert second["a@x"].location == "Rome"
    assert second["b@x"].customer_key != key_a


def test_reconcile_balances_every_row(spark):
    feed = spark.createDataFrame([(1, 10), (1, 10), (2, 10), (3, 11), (4, 12)], "delivery_id long, ticket_id long")
    flagged = feed.withColumn("quarantined", F.col("delivery_id") == 4)
    latest = spark.createDataFrame([(2,), (3,), (4,)], "delivery_id long")
    r = quality.reconcile(feed, flagged, latest).collect()[0]
    assert (r.source_rows, r.replayed, r.quarantined, r.superseded, r.loaded, r.balanced) == (5, 1, 1, 1, 2, True)


def test_orphans_count_rows_and_skip_nulls(spark):
    child = spark.createDataFrame([(1,), (5,), (5,), (None,)], "ticket_id long")
    parent = spark.createDataFrame([(1,)], "ticket_id long")
    got = [(r.value, r.rows) for r in quality.orphans(child, "ticket_id", parent, "ticket_id", "c.ticket_id").collect()]
    assert got == [("5", 2)]


def test_upsert_takes_null_values_of_the_last_row(spark):
    schema = "ticket_id long, email string, user_id string, name string, location string, created_at timestamp"
    first = dims.upsert_customers(None, spark.createDataFrame([(1, "a@x", "U1", "Ann", "Rome", T(2025, 1, 1))], schema))
    later = spark.createDataFrame([(2, "a@x", None, None, "Oslo", T(2025, 2, 1))], schema)
    row = dims.upsert_customers(first.checkpoint(), later).collect()[0]
    assert (row.customer_id, row.customer_name, row.location) == (None, None, "Rome")

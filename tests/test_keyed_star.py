"""Published tickets and keyed facts: keys last, later raw changes wait for a publication, deadlines follow working hours."""

from __future__ import annotations

import datetime as dt
import os
import shutil

from pyspark.sql import functions as F

from ticketlake.operators import dimensions, loading, worktime
from ticketlake.operators.fact import PART_OF_COLUMN, TicketModel
from ticketlake.plans import reports, star_jobs
from ticketlake.plans.published import created_in, published
from ticketlake.session import new_run_dir
from ticketlake.sources.raw import RawTables


def rows_of(df):
    return sorted(map(repr, df.collect()))


def test_a_second_load_keeps_all_keys(spark, small_dir):
    root = new_run_dir(spark, "keys")
    first = rows_of(star_jobs.build_pro_fact(spark, small_dir, warehouse_root=root))
    wh = loading.Warehouse(spark, root)
    members = rows_of(wh.read(star_jobs.REGISTRY))
    assert rows_of(star_jobs.build_pro_fact(spark, small_dir, warehouse_root=root)) == first
    assert rows_of(wh.read(star_jobs.REGISTRY)) == members


def test_new_members_get_new_keys(spark):
    rows = [("type", "Incident"), ("type", "Request"), ("type", "Incident"), ("status", "New"), ("status", None)]
    known = dimensions.register_members(None, spark.createDataFrame(rows, "dimension string, member string")).checkpoint()
    more = spark.createDataFrame([("type", "Change"), ("status", "New"), ("type", "New")], "dimension string, member string")
    before = {(r.dimension, r.member): r.member_key for r in known.collect()}
    after = {(r.dimension, r.member): r.member_key for r in dimensions.register_members(known, more).collect()}
    assert len(before) == 3 and len(after) == 5
    assert before.items() <= after.items() and len(set(after.values())) == 5


def test_fact_members_equal_the_derived_ones(spark, small_dir):
    got = star_jobs.build_pro_fact(spark, small_dir, warehouse_root=new_run_dir(spark, "members"))
    m = TicketModel(RawTables(spark, small_dir))
    names = ["type_name", "priority_name", "queue_name", "language_code", "category_name", "product_name", "word_count_body", "submitter_email"]
    known = m.fact(names).withColumn("submitter_email", F.when(F.col("submitter_email") != "unknown@system.com", F.col("submitter_email")))
    assert rows_of(got.withColumnRenamed("customer_email", "submitter_email").select("ticket_id", *names)) == rows_of(known.select("ticket_id", *names))


def test_answers_wait_for_the_next_publication(spark, small_dir):
    raw = os.path.join(new_run_dir(spark, "raw").removeprefix("file:"), "tables")
    shutil.copytree(small_dir, raw, copy_function=shutil.copyfile)  # the copies can be changed even if the originals cannot
    root = new_run_dir(spark, "star")
    wh = star_jobs.publish_star(spark, raw, warehouse_root=root)
    first = rows_of(star_jobs.answer_star_queries(wh))
    feed = spark.read.parquet(os.path.join(small_dir, "ticket_feed.parquet"))
    half = feed.filter("ticket_id % 2 = 0").toPandas()
    half.to_parquet(os.path.join(raw, "ticket_feed.parquet"), coerce_timestamps="us")
    assert rows_of(star_jobs.answer_star_queries(loading.Warehouse(spark, root))) == first
    assert rows_of(star_jobs.query_published_star(spark, raw, warehouse_root=root)) != first


def test_reports_read_only_the_months_they_need(spark, small_dir):
    m = published(spark, small_dir)
    since = F.to_timestamp(F.lit("2025-12-25 00:00:00"))
    recent = m.fact(["created_at"]).filter(created_in(since))
    assert "PartitionFilters: [isnotnull(created_month" in recent._jdf.queryExecution().toString()
    assert recent.count() == TicketModel(m.tables).fact(["created_at"]).filter(F.col("created_at") >= since).count()
    plan = reports.segment_sla(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1


def test_working_deadlines_walk_the_calendar(spark):
    """Friday evening, weekends, a holiday and hours that end exactly at closing time."""
    start = dt.datetime(2026, 1, 2, 16, 0)  # a Friday
    cases = [
        (start, 0, start), (start, 1, dt.datetime(2026, 1, 2, 17, 0)), (start, 2, dt.datetime(2026, 1, 5, 10, 0)),
        (start, 9, dt.datetime(2026, 1, 5, 17, 0)), (start, 10, dt.datetime(2026, 1, 7, 10, 0)),
        (dt.datetime(2026, 1, 3, 3, 0), 8, dt.datetime(2026, 1, 5, 17, 0)), (dt.datetime(2026, 1, 5, 8, 59, 59, 5), 0.5, dt.datetime(2026, 1, 5, 9, 30)),
        (dt.datetime(2026, 1, 5, 17, 0), 120, dt.datetime(2026, 1, 27, 17, 0)), (start, None, None),
    ]
    starts = spark.createDataFrame([(n, at, hours if hours is None else float(hours)) for n, (at, hours, _) in enumerate(cases)], "n int, created_at timestamp, hours double")
    free = spark.createDataFrame([(dt.date(2026, 1, 6), "XA"), (dt.date(2026, 1, 7), "XB")], "holiday_date date, calendar_code string")
    got = worktime.working_deadlines(starts, free, {"due": "hours"}).orderBy("n").collect()
    assert [row.due for row in got] == [due for _, _, due in cases]


def test_tickets_are_joined_from_parts_that_were_computed_before(spark, small_dir):
    m, columns, kept = TicketModel(RawTables(spark, small_dir)), list(PART_OF_COLUMN), []
    plain = m.fact(columns)
    expected = {row.ticket_id: row for row in plain.collect()}
    kept.append(m.latest.persist())
    tickets = m.fact(columns, kept)
    # Only small reference tables are read while the parts are joined, so a task holds few sorts and aggregates at once.
    assert {path.rsplit("/", 1)[1] for path in tickets.inputFiles()} == {"category_tree.parquet", "lexicon.parquet", "sla_policies.parquet"}
    assert {row.ticket_id: row for row in tickets.collect()} == expected
    for part in reversed(kept):
        part.unpersist()

"""Alerts on missed deadlines: any order of arrival and any restart give the alerts that SQL finds at once."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from reference_compare import compare
from ticketlake.operators.fact import DEFAULT_AS_OF
from ticketlake.plans.reference_sql import reference_sql
from ticketlake.session import new_run_dir
from ticketlake.sources.raw import RawTables
from ticketlake.streaming import alerts


def stream_in_parts(spark, raw_dir, parts, as_of=DEFAULT_AS_OF):
    """Let rows land by `parts`, a list of conditions, restarting the stream after each; returns the kept tables."""
    root = new_run_dir(spark, "alerts-test")
    tables = RawTables(spark, raw_dir)
    for n, part in enumerate(parts):
        for table in alerts.STREAMED:
            tables.table(table).filter(part).coalesce(1).write.parquet(os.path.join(root, "landing", table, f"drop{n}"))
        events = alerts.read_events(spark, os.path.join(root, "landing"))
        alerts.start_alerts(events, tables, os.path.join(root, "kept"), os.path.join(root, "checkpoint"), as_of).awaitTermination()
    return alerts.AlertTables(spark, os.path.join(root, "kept"))


def test_alerts_do_not_depend_on_the_order_of_arrival(spark, small_dir):
    shuffled = F.xxhash64(F.struct("*")) % 2 == 0
    kept = stream_in_parts(spark, small_dir, [shuffled, ~shuffled])
    ok, detail = compare(kept.alerts(), reference_sql("stream_escalation_alerts"), small_dir)
    assert ok, detail
    # The log tells the same: what was raised and not withdrawn later stands.
    signs = F.when(F.col("action") == "raised", 1).when(F.col("action") == "withdrawn", -1).otherwise(0)
    standing = kept.log().groupBy("ticket_id").agg(F.sum(signs).alias("n"))
    assert {row.n for row in standing.collect()} <= {0, 1}
    assert {r.ticket_id for r in standing.filter("n = 1").collect()} == {r.ticket_id for r in kept.alerts().collect()}


def test_the_clock_raises_alerts_without_new_events(spark, small_dir):
    kept = stream_in_parts(spark, small_dir, [F.lit(True)], as_of="2025-10-01 00:00:00")
    early = kept.alerts().count()
    for _ in range(2):
        alerts.ring_deadlines(spark, kept.root, DEFAULT_AS_OF)
    ok, detail = compare(kept.alerts(), reference_sql("stream_escalation_alerts"), small_dir)
    assert ok, detail
    assert early < kept.alerts().count() == kept.log().filter("action = 'raised'").count()

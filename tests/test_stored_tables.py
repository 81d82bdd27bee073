"""Stored tables, exports and times on rows made up here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ticketlake.functions.timefmt import parse_created_text
from ticketlake.operators.intake import valid_json_object
from ticketlake.operators.loading import Warehouse, live_rows, rewrite_partitions
from ticketlake.plans import warehouse_jobs
from ticketlake.streaming.sinks import BucketedTable, LatestTable


def test_tables_under_a_uri_are_found_again(spark, tmp_path):
    rows = lambda ids: spark.createDataFrame([(n, n) for n in ids], "ticket_id long, version long")
    table = BucketedTable(spark, f"file:{tmp_path}/tickets", "ticket_id")
    assert not table.exists()
    table.replace(rows(range(50)))
    table.replace(rows(range(40, 90)))
    assert table.read().count() == 90
    warehouse = Warehouse(spark, f"file:{tmp_path}/warehouse")
    run = warehouse.new_run_id()
    warehouse.publish(run, {"tickets": warehouse.write("tickets", rows(range(5)), run)})
    assert warehouse.read("tickets").count() == 5


def test_rewritten_rows_are_computed_once(spark, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    def seen(n: int) -> int:
        computed.add(1)
        return n % 4

    rows = spark.range(40).select("id", F.udf(seen, "int")("id").alias("part"))
    rewrite_partitions(str(tmp_path / "table"), rows, "part", touched=[0, 1, 2, 3, 4], marker_col="id")
    assert computed.value == 40
    stored = spark.read.parquet(str(tmp_path / "table"))
    assert (stored.count(), live_rows(stored, "id").count()) == (41, 40)


def test_epoch_seconds_of_any_length(spark):
    rows = spark.createDataFrame([("0001767225600",), ("9" * 30,), ("253402300800000",)], "created_text string")
    found = [row[0] for row in rows.select(parse_created_text(F.col("created_text")).cast("string")).collect()]
    assert found == [str(dt.datetime(2026, 1, 1)), None, None]


def test_json_objects_are_judged_whole(spark):
    # Broken payloads made up for the test.
    good = ['{"a":1}', ' {"a":{"b":[1,"}"]}} ', "{}"]
    bad = ['{"a":1} junk}', '{"a":1}}', "{'a':1}", '{"a":1}]}', '{"a":1},{"b":2}', "[1]", '{"a":', "", None]
    rows = spark.createDataFrame([(text,) for text in good + bad], "payload string")
    assert [row[0] for row in rows.select(valid_json_object(F.col("payload"))).collect()] == [True] * len(good) + [False] * len(bad)


def test_latest_rows_stay_whatever_the_order_of_batches(spark, tmp_path):
    table = LatestTable(spark, f"file:{tmp_path}/latest", "ticket_id", ["version", "tie"])
    batches = [[(n % 7 + 3 * b, (b * 5 + n) % 11, n, f"{b} {n}") for n in range(20)] for b in (3, 0, 4, 1, 2, 2)]
    best: dict[int, tuple] = {}
    for n, batch in enumerate(batches):
        table.upsert(spark.createDataFrame([*batch, (None, 99, 0, "no key")], "ticket_id long, version long, tie long, note string"))
        for row in batch:
            best[row[0]] = max(best.get(row[0], row), row, key=lambda r: r[1:3])
        assert sorted(map(tuple, table.read().collect())) == sorted(best.values())
        assert len(table.segments()) <= n.bit_length() + 1


def test_unfinished_segments_do_not_count(spark, tmp_path):
    table = LatestTable(spark, str(tmp_path / "latest"), "ticket_id", ["version"])
    rows = lambda version: spark.createDataFrame([(n, version) for n in range(1000)], "ticket_id long, version long")
    table.upsert(rows(1))
    lost = tmp_path / "latest" / "1-1"
    rows(7).write.parquet(str(lost))
    (lost / "_SUCCESS").unlink()
    assert {row.version for row in table.read().collect()} == {1}
    table.upsert(rows(2))
    assert {row.version for row in table.read().collect()} == {2} and table.read().count() == 1000


def test_higher_tiers_come_from_the_stored_lower_ones(spark, small_dir, tmp_path):
    root = str(tmp_path / "tiers")
    first = warehouse_jobs.migrate_tier(spark, small_dir, root)
    warehouse = Warehouse(spark, root)
    assert {"basic_tickets", "medium_tickets", "pro_tickets"} <= set(warehouse.current())
    run = warehouse.new_run_id()
    kept = warehouse.read("basic_tickets").where("ticket_id % 2 = 0")
    warehouse.publish(run, {"basic_tickets": warehouse.write("basic_tickets", kept, run)})
    again = warehouse_jobs.migrate_tier(spark, small_dir, root)
    assert sorted(map(str, again.collect())) == sorted(map(str, first.where("ticket_id % 2 = 0").collect()))

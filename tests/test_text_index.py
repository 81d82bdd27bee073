"""The text index follows new deliveries, and phrases are found where they stand; texts are made up here."""

from __future__ import annotations

import datetime as dt
import itertools

from ticketlake.operators import text
from ticketlake.operators.text_index import TextIndex, search_phrases
from ticketlake.operators.loading import Warehouse
from ticketlake.plans.common import model
from ticketlake.session import new_run_dir

DAY = dt.datetime(2026, 1, 1)
DELIVERIES = [
    (1, 1, DAY, "Outage on", "node seven"), (2, 1, DAY + dt.timedelta(1), "Outage", "ON node: outage\non 3 node"), (2, 1, DAY + dt.timedelta(1), "Outage", "ON node: outage\non 3 node"),
    (3, 2, DAY, None, "vpn vpn"), (4, 2, DAY + dt.timedelta(2), "", None), (5, 3, DAY, "vpn", "vpn outage ón node"), (6, 4, DAY, "a b a b a", None),
]


def built(spark, batches):
    index = TextIndex(spark, new_run_dir(spark, "index-test"), buckets=3)
    for batch in batches:
        index.update(spark.createDataFrame([DELIVERIES[n] for n in batch], "delivery_id long, ticket_id long, received_at timestamp, subject string, body string"))
    return index


def test_any_batches_in_any_order_give_one_index(spark):
    wanted = {}
    for ticket, subject, body in ((1, "outage", "on node outage on node"), (3, "vpn", "vpn outage ón node"), (4, "a b a b a", "")):
        for field, words in (("subject", subject.split()), ("body", body.split())):
            for word, places in itertools.groupby(sorted((w, n) for n, w in enumerate(words, 1)), lambda x: x[0]):
                wanted[ticket, field, word] = [n for _, n in places]
    for batches in ([range(7)], [[1, 4, 5], [0, 2, 3, 6], [1]]):
        got = {(r.ticket_id, r.field, r.term): r.positions for r in built(spark, batches).terms.read().collect()}
        assert got == wanted


def test_phrases_never_cross_fields(spark):
    index = built(spark, [range(7)])
    assert [r.ticket_id for r in search_phrases(index, ["outage on node"]).collect()] == [1]
    assert [r.ticket_id for r in search_phrases(index, ["A, b a"]).collect()] == [4]
    assert search_phrases(index, ["outage vpn", "...", "missing"]).collect() == []

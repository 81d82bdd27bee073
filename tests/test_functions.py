"""Column expressions on hand-built rows, including odd ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ticketlake.functions.text import blank, collapse_ws, key_text, letter_tokens, nullif_blank, word_count
from ticketlake.functions.timefmt import hours_between, minutes_between, parse_created_text


def _col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_white_space_helpers(spark):
    rows = _col(spark, ["  A\tb  c ", " \t", None, "x"]).select(
        collapse_ws(F.col("v")).alias("c"), key_text(F.col("v")).alias("k"),
        blank(F.col("v")).alias("b"), nullif_blank(F.col("v")).alias("n"),
    ).collect()
    assert [r.c for r in rows] == ["A b c", "", None, "x"]
    assert [r.k for r in rows] == ["a b c", "", None, "x"]
    assert [r.b for r in rows] == [False, True, True, False]
    assert [r.n for r in rows] == ["A b c", None, None, "x"]


def test_letter_tokens_keep_accents_and_split_on_digits(spark):
    rows = _col(spark, ["Crème BRÛLÉE-it4you", None, "vpn2vpn"]).select(letter_tokens(F.col("v")).alias("t")).collect()
    assert rows[0].t == ["crème", "brûlée", "it", "you"]
    assert rows[1].t == []
    assert rows[2].t == ["vpn", "vpn"]


def test_word_count(spark):
    rows = _col(spark, ["a  b\tc d", "", None, "   "]).select(word_count(F.col("v")).alias("n")).collect()
    assert [r.n for r in rows] == [4, 0, 0, 0]


def test_parse_created_text_forms(spark):
    values = ["2025-12-28 15:49:15", " 10/11/2025 16:04 ", "2025-12-23T09:31:27Z", "1766425389",
              "", None, "2025-13-45 10:00:00", "12/10/2025", "nonsense"]
    rows = _col(spark, values).select(parse_created_text(F.col("v")).alias("t")).collect()
    got = [r.t for r in rows]
    assert got[0] == dt.datetime(2025, 12, 28, 15, 49, 15)
    assert got[1] == dt.datetime(2025, 11, 10, 16, 4)
    assert got[2] == dt.datetime(2025, 12, 23, 9, 31, 27)
    assert got[3] == dt.datetime(2025, 12, 22, 17, 43, 9)
    assert got[4:] == [None] * 5


def test_spans_count_whole_seconds_and_round_half_up(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2025, 1, 1, 10, 0, 0), dt.datetime(2025, 1, 1, 10, 0, 30, 999999)),
         (dt.datetime(2025, 1, 1, 10, 0, 0), dt.datetime(2025, 1, 1, 11, 0, 18)),
         (dt.datetime(2025, 1, 1, 10, 0, 30), dt.datetime(2025, 1, 1, 10, 0, 0)),
         (dt.datetime(2025, 1, 1, 10, 0, 0), None)],
        "a timestamp, b timestamp",
    )
    rows = df.select(minutes_between(F.col("a"), F.col("b")).alias("m"),
                     hours_between(F.col("a"), F.col("b")).alias("h")).collect()
    assert [r.m for r in rows] == [Decimal("0.50"), Decimal("60.30"), Decimal("-0.50"), None]
    assert [r.h for r in rows] == [Decimal("0.01"), Decimal("1.01"), Decimal("-0.01"), None]

"""A stored full-text index of term positions, kept current as tickets are delivered again, and phrase search on it.

The index has one row per ticket, field and term with the places of all occurrences. A second table holds the delivery
that each ticket was indexed from and its number of tokens. A batch of deliveries replaces the rows of those tickets
for which it is newer; everything else stays, so batches may come in any order and repeat.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlake.functions.text import letter_tokens
from ticketlake.operators.intake import latest_delivery
from ticketlake.operators.text import dealt
from ticketlake.streaming.sinks import BucketedTable

FIELDS = ("subject", "body")
ORDER = ("received_at", "delivery_id")


def term_positions(texts: DataFrame) -> DataFrame:
    """(ticket_id, field, term, positions) of each distinct term; tokens of a field are numbered from 1."""
    fields = F.array(*[F.struct(F.lit(name).alias("field"), letter_tokens(F.col(name)).alias("tokens")) for name in FIELDS])
    tokens = texts.select("ticket_id", F.explode(fields).alias("f")).select("ticket_id", "f.field", F.posexplode("f.tokens").alias("at", "term"))
    return tokens.groupBy("ticket_id", "field", "term").agg(F.sort_array(F.collect_list(F.col("at") + 1)).alias("positions"))


class TextIndex:
    """Index tables under one folder, both bucketed by ticket."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 16):
        self.terms = BucketedTable(spark, os.path.join(root, "terms"), "ticket_id", buckets)
        self.tickets = BucketedTable(spark, os.path.join(root, "tickets"), "ticket_id", buckets)

    def update(self, deliveries: DataFrame) -> None:
        """Take in deliveries; a ticket is indexed anew if one of them is newer than its indexed one."""
        newest = latest_delivery(deliveries)
        if self.tickets.exists():
            known = self.tickets.read().select("ticket_id", F.struct(*ORDER).alias("known"))
            newest = newest.join(known, "ticket_id", "left").filter(F.col("known").isNull() | (F.struct(*ORDER) > F.col("known")))
        newest = newest.select("ticket_id", *ORDER, *FIELDS).checkpoint(eager=True)
        self.terms.replace(term_positions(dealt(newest, newest.count())), newest)
        # Written last: after a failure in between, the batch is simply indexed again.
        size = sum((F.size(letter_tokens(F.col(name))) for name in FIELDS), F.lit(0))
        self.tickets.replace(newest.select("ticket_id", *ORDER, size.alias("tokens")))


def search_phrases(index: TextIndex, phrases: list[str], k: int = 10) -> DataFrame:
    """Top-k tickets for some phrases by summed TF-IDF, each phrase counting as one term.

    A phrase stands where its n-th token stands n - 1 places after its first one, in one field. Only positions of the
    phrases' own terms are read.
    """
    spark = index.terms.spark
    query = spark.createDataFrame([(phrase,) for phrase in dict.fromkeys(phrases)], "phrase string")
    words = query.select("phrase", letter_tokens(F.col("phrase")).alias("_t")).select(
        "phrase", F.size("_t").alias("length"), F.posexplode("_t").alias("offset", "term")
    ).collect()
    if not words:
        return spark.createDataFrame([], "rank int, ticket_id bigint, score double")
    wanted = F.broadcast(spark.createDataFrame(words, "phrase string, length int, offset int, term string"))
    found = index.terms.read().filter(F.col("term").isin(*{word.term for word in words})).join(wanted, "term")
    starts = found.select("phrase", "length", "ticket_id", "field", F.explode("positions").alias("at"), "offset")
    places = starts.groupBy("phrase", "length", "ticket_id", "field", (F.col("at") - F.col("offset")).alias("start")).count()
    hits = places.filter(F.col("count") == F.col("length")).groupBy("phrase", "ticket_id").agg(F.count("*").alias("n"))
    tickets = index.tickets.read().select("ticket_id", "tokens")
    holders = hits.groupBy("phrase").agg(F.count("*").alias("df"))
    weight = F.col("n") / F.col("tokens") * F.log(F.lit(float(tickets.count() + 1)) / (F.col("df") + 1))
    scores = hits.join(F.broadcast(holders), "phrase").join(tickets, "ticket_id").groupBy("ticket_id").agg(F.sum(weight).alias("score"))
    top = scores.filter("score > 0").orderBy(F.col("score").desc(), "ticket_id").limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.col("score").desc(), "ticket_id")).cast("int").alias("rank"), "ticket_id", "score")

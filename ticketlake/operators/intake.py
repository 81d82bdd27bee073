"""Intake operators: choosing deliveries, quarantine and field standardisation.

Every operator keeps the ticket grain it receives. The latest-delivery step
hash-partitions by ``ticket_id``; later joins on that key reuse the
partitioning instead of shuffling again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions.text import blank, collapse_ws, key_text, nullif_blank
from ticketlake.functions.timefmt import parse_created_text
from ticketlake.operators.vocab import alias_map, priority_level

PAYLOAD_SCHEMA = (
    "title string, priority string, custom struct<order_ref string, device string>"
)
DEFAULT_PRIORITY = "Medium"
DEFAULT_QUEUE = "Service Desk"


def latest_delivery(feed: DataFrame) -> DataFrame:
    """Keep the newest delivery of each ticket (latest received_at, then delivery_id).

    Identical replays collapse because only one row per ticket survives. The
    ``row_number() = 1`` filter lets Spark insert a partial per-key limit
    before the shuffle, so hot tickets do not move every copy.
    """
    w = Window.partitionBy("ticket_id").orderBy(
        F.col("received_at").desc(), F.col("delivery_id").desc()
    )
    return (
        feed.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .drop("_rn")
    )


def valid_json_object(c) -> F.Column:
    """True when the text is one complete JSON object.

    Parsers stop at the end of the first value. Inside both kinds of brackets, anything behind the object is an error.
    """
    in_list, in_object = F.concat(F.lit("["), c, F.lit("]")), F.concat(F.lit('{"x":'), c, F.lit("}"))
    whole = F.try_parse_json(in_list).isNotNull() & F.try_parse_json(in_object).isNotNull()
    return F.json_object_keys(c).isNotNull() & whole & (F.json_array_length(in_list) == 1)


def quarantine_reason(df: DataFrame) -> DataFrame:
    """Add ``reason`` and ``quarantined`` to deliveries, judging text as delivered."""
    reason = (
        F.when(blank(F.col("subject")) & blank(F.col("body")), F.lit("missing_subject_and_body"))
        .when(
            (F.col("source") == "api")
            & ~blank(F.col("payload"))
            & ~valid_json_object(F.col("payload")),
            F.lit("unparseable_payload"),
        )
    )
    return df.withColumn("reason", reason).withColumn("quarantined", F.col("reason").isNotNull())


def parse_created(df: DataFrame) -> DataFrame:
    """Add ``created_at`` parsed from ``created_text`` and ``created_parsed``."""
    return df.withColumn("created_at", parse_created_text(F.col("created_text"))).withColumn(
        "created_parsed", F.col("created_at").isNotNull()
    )


def normalize_text(df: DataFrame) -> DataFrame:
    """Clean subject and body white space and add lower-case matching forms."""
    return (
        df.withColumn("subject_clean", nullif_blank(F.col("subject")))
        .withColumn("body_clean", nullif_blank(F.col("body")))
        .withColumn("subject_lower", F.lower(F.col("subject_clean")))
        .withColumn("body_lower", F.lower(F.col("body_clean")))
    )


def parse_payloads(df: DataFrame) -> DataFrame:
    """Typed fields of the API payload; all NULL when the payload is not an object."""
    valid = ~blank(F.col("payload")) & valid_json_object(F.col("payload"))
    parsed = F.from_json(F.col("payload"), PAYLOAD_SCHEMA)
    return (
        df.withColumn("payload_valid", F.coalesce(valid, F.lit(False)))
        .withColumn("_p", F.when(F.col("payload_valid"), parsed))
        .withColumn("title", F.col("_p.title"))
        .withColumn("priority", F.col("_p.priority"))
        .withColumn("order_ref", F.col("_p.custom.order_ref"))
        .withColumn("device", F.col("_p.custom.device"))
        .drop("_p")
    )


def canonical_priority(df: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Map ``priority_text`` to a canonical priority; unknown or blank is Medium."""
    aliases = F.broadcast(
        alias_map(lexicon, "priority_alias").select(
            F.col("term").alias("_pterm"), F.col("label").alias("_plabel")
        )
    )
    keyed = df.withColumn("_pkey", key_text(F.col("priority_text")))
    out = keyed.join(aliases, keyed["_pkey"] == aliases["_pterm"], "left")
    return (
        out.withColumn("defaulted", F.col("_plabel").isNull())
        .withColumn("priority_name", F.coalesce(F.col("_plabel"), F.lit(DEFAULT_PRIORITY)))
        .withColumn("priority_level", priority_level(F.col("priority_name")))
        .drop("_pkey", "_pterm", "_plabel")
    )


def category_lookup(category_tree: DataFrame) -> DataFrame:
    """Active categories keyed by lower-case name; a repeated name keeps its smallest key."""
    active = category_tree.filter(F.col("active_flag"))
    return F.broadcast(
        active.groupBy(F.lower(F.col("category_name")).alias("_cname"))
        .agg(F.min_by(F.struct("category_key", "category_name"), F.col("category_key")).alias("_c"))
        .select("_cname", F.col("_c.category_key").alias("category_key"),
                F.col("_c.category_name").alias("category_name"))
    )


def resolve_category(df: DataFrame, category_tree: DataFrame, text_col: str = "category_text") -> DataFrame:
    """Resolve filed category text to a key of the active tree; no match gives NULL."""
    lookup = category_lookup(category_tree)
    keyed = df.withColumn("_ckey", F.lower(collapse_ws(F.col(text_col))))
    return keyed.join(lookup, keyed["_ckey"] == lookup["_cname"], "left").drop("_ckey", "_cname")


def route_to_queue(resolved: DataFrame, category_tree: DataFrame) -> DataFrame:
    """Queue of the ticket's category, else the default service desk queue."""
    queues = F.broadcast(
        category_tree.select(F.col("category_key").alias("_qkey"), F.col("queue_name").alias("_queue"))
    )
    out = resolved.join(queues, resolved["category_key"] == queues["_qkey"], "left")
    return (
        out.withColumn(
            "queue_name",
            F.when(F.col("category_key").isNull(), F.lit(DEFAULT_QUEUE)).otherwise(F.col("_queue")),
        )
        .withColumn(
            "routed_by",
            F.when(F.col("category_key").isNull(), F.lit("default")).otherwise(F.lit("category")),
        )
        .drop("_qkey", "_queue")
    )


def ticket_text(latest: DataFrame) -> DataFrame:
    """Side table of long ticket text, keyed by ticket, with code-point lengths."""
    return latest.select(
        "ticket_id",
        "subject",
        "body",
        F.char_length("subject").cast("int").alias("subject_chars"),
        F.char_length("body").cast("int").alias("body_chars"),
    )

"""The ticket model: ticket-grain tables derived from the raw intake tables.

``TicketModel`` wires the intake, lifecycle, submitter and text operators
together lazily. ``fact(columns)`` assembles the ticket fact with only the
parts the caller needs, so a report that never looks at language does not
tokenise a single body. Every part is keyed and partitioned by ``ticket_id``;
Spark reuses identical shuffles across parts (exchange reuse), so the latest
delivery and the status events are each shuffled once per query.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.operators import intake, lifecycle, submitters, text
from ticketlake.sources.raw import RawTables

# The reporting clock of the shipped snapshot; callers pass their own.
DEFAULT_AS_OF = "2026-01-24 12:00:00"

# Fact columns and the part that provides each one.
PART_OF_COLUMN = {
    "created_at": "state",
    "status": "state",
    "resolved_at": "state",
    "closed_at": "state",
    "agent_code": "state",
    "reopened_count": "state",
    "last_changed_at": "state",
    "submitter_user_id": "submitter",
    "submitter_email": "submitter",
    "submitter_name": "submitter",
    "submitter_location": "submitter",
    "priority_name": "priority",
    "priority_level": "priority",
    "category_key": "category",
    "category_name": "category",
    "language_code": "language",
    "resolution_minutes": "durations",
    "first_response_minutes": "durations",
    "first_response_at": "durations",
    "breached": "sla",
    "segment_name": "sla",
    "policy_id": "sla",
    "csat": "csat",
    "product_key": "product",
    "product_name": "product",
    "queue_name": "queue",
    "sentiment_score": "sentiment",
    "type_name": "type",
    "word_count_subject": "words",
    "word_count_body": "words",
    "response_count": "responses",
    "escalated_flag": "responses",
    "subject": "delivery",
}

INGEST_COLUMNS = [
    "ticket_id", "source", "created_at", "status", "resolved_at", "closed_at",
    "agent_code", "reopened_count", "submitter_user_id", "submitter_email",
    "submitter_name", "priority_name", "category_name", "language_code",
    "resolution_minutes", "breached",
]


class TicketModel:
    """Lazily derived ticket tables over one set of raw tables."""

    def __init__(self, tables: RawTables, as_of: str = DEFAULT_AS_OF):
        self.tables = tables
        self.spark = tables.spark
        self.as_of = as_of

    @cached_property
    def latest(self) -> DataFrame:
        return intake.latest_delivery(self.tables.ticket_feed)

    @cached_property
    def quarantine(self) -> DataFrame:
        return intake.quarantine_reason(self.tables.ticket_feed)

    @cached_property
    def loadable(self) -> DataFrame:
        """Latest deliveries that pass quarantine: the tickets of the fact."""
        return intake.quarantine_reason(self.latest).filter(~F.col("quarantined"))

    @cached_property
    def state(self) -> DataFrame:
        t = self.tables
        return lifecycle.current_state(t.ticket_feed, t.status_updates, t.lexicon)

    @cached_property
    def history(self) -> DataFrame:
        return lifecycle.status_history(self.tables.status_updates, self.tables.lexicon)

    @cached_property
    def submitters(self) -> DataFrame:
        return submitters.ticket_submitter(self.latest, self.tables.portal_users)

    @cached_property
    def priorities(self) -> DataFrame:
        return intake.canonical_priority(
            self.latest.select("ticket_id", "priority_text"), self.tables.lexicon
        )

    @cached_property
    def categories(self) -> DataFrame:
        return intake.resolve_category(
            self.latest.select("ticket_id", "category_text"), self.tables.category_tree
        )

    @cached_property
    def queues(self) -> DataFrame:
        return intake.route_to_queue(self.categories, self.tables.category_tree)

    @cached_property
    def languages(self) -> DataFrame:
        return text.detect_language(self.latest.select("ticket_id", "body"), self.tables.lexicon)

    @cached_property
    def sentiments(self) -> DataFrame:
        return text.score_sentiment(self.latest.select("ticket_id", "body"), self.tables.lexicon)

    @cached_property
    def products(self) -> DataFrame:
        return text.detect_product(
            self.latest.select("ticket_id", "subject"), self.tables.product_catalog
        )

    @cached_property
    def durations(self) -> DataFrame:
        return lifecycle.ticket_durations(self.state, self.tables.interactions)

    @cached_property
    def segments(self) -> DataFrame:
        return submitters.submitter_segments(self.submitters, self.tables.portal_users)

    @cached_property
    def sla(self) -> DataFrame:
        return lifecycle.ticket_sla(
            self.state, self.priorities, self.segments, self.tables.sla_policies, self.as_of
        )

    @cached_property
    def csat(self) -> DataFrame:
        return lifecycle.ticket_csat(self.tables.status_updates)

    def _own_columns(self, parts: set[str]) -> DataFrame:
        """Loadable deliveries with the columns that follow from a delivery's own row."""
        df = self.loadable
        if parts & {"priority", "sla"}:
            df = intake.canonical_priority(df, self.tables.lexicon)
        if parts & {"category", "queue"}:
            df = intake.resolve_category(df, self.tables.category_tree)
        if "queue" in parts:
            df = intake.route_to_queue(df, self.tables.category_tree)
        if "words" in parts:
            df = text.with_word_counts(df)
        return df.drop(*[c for c in self.latest.columns if c not in ("ticket_id", "source", "subject")])

    def _joined_parts(self, parts: set[str]) -> Iterator[DataFrame]:
        """What other rows and the words of the texts tell, by ticket."""
        if parts & {"state", "durations", "sla"}:
            yield self.state
        if parts & {"submitter", "sla"}:
            sent = self.submitters
            if "sla" in parts:
                sent = submitters.with_segments(sent, self.tables.portal_users)
            yield sent.withColumnsRenamed({c: f"submitter_{c}" for c in ("email", "name", "location")} | {"user_id": "submitter_user_id"}).drop("source", "department")
        kinds = {"language": "stopword", "sentiment": "sentiment", "type": "type"}
        if parts & set(kinds):
            yield text.text_marks(self.latest, self.tables.lexicon, tuple(kinds[part] for part in kinds if part in parts))
        if "product" in parts:
            yield text.named_products(self.latest, self.tables.product_catalog)
        if "csat" in parts:
            yield self.csat
        if "responses" in parts:
            yield lifecycle.interaction_summary(lifecycle.clean_interactions(self.tables.interactions))
        elif "durations" in parts:
            yield lifecycle.first_responses(self.tables.interactions)

    def fact(self, columns: list[str] | None = None, kept: list[DataFrame] | None = None) -> DataFrame:
        """The ticket fact with the requested columns (default: the stored fact).

        Rows are the latest deliveries that pass quarantine, one per ticket. With `kept`, every part is computed by
        tasks of its own, which saves memory when many are joined, and added to the list for the caller to unpersist.
        """
        columns = list(columns or INGEST_COLUMNS)
        parts = {PART_OF_COLUMN[c] for c in columns if c in PART_OF_COLUMN}
        df = self._own_columns(parts)
        for part in self._joined_parts(parts):
            if kept is not None:
                kept.append(part.persist())
            df = df.join(part, "ticket_id", "left")
        if "durations" in parts:
            df = lifecycle.with_durations(df)
        if "sla" in parts:
            df = lifecycle.with_sla(df, self.tables.sla_policies, self.as_of)
        judged = {"language_code": text.language_code, "sentiment_score": text.sentiment_score, "type_name": text.type_name}
        keep = ["ticket_id"] + [c for c in columns if c != "ticket_id"]
        if "source" not in keep:
            keep.insert(1, "source")

        def value(name: str) -> Column:
            column = judged[name]() if name in judged else F.col(name)
            # Only a delivery's own fields are known without its ticket number.
            delivered = PART_OF_COLUMN.get(name, "delivery") == "delivery"
            return column if delivered else F.when(F.col("ticket_id").isNotNull(), column).alias(name)

        return df.select(*[value(name) for name in keep])

"""Declared schemas of the raw intake tables.

Reading with a declared schema skips inference, fails fast on drift and lets
the Parquet reader prune columns and push filters from the first stage.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, B, TS = StringType(), LongType(), IntegerType(), BooleanType(), TimestampType()

RAW_SCHEMAS: dict[str, StructType] = {
    "ticket_feed": _schema(
        ("delivery_id", L), ("ticket_id", L), ("source", S), ("received_at", TS),
        ("created_text", S), ("subject", S), ("body", S), ("priority_text", S),
        ("category_text", S), ("product_text", S), ("from_email", S), ("from_name", S),
        ("portal_user_id", S), ("api_user_id", S), ("api_user_email", S),
        ("api_user_name", S), ("department", S), ("location", S),
        ("tags", ArrayType(S)), ("payload", S),
    ),
    "status_updates": _schema(
        ("update_id", L), ("ticket_id", L), ("status", S), ("changed_by", S),
        ("changed_at", TS), ("received_at", TS), ("reason", S), ("csat", I),
    ),
    "interactions": _schema(
        ("interaction_id", L), ("ticket_id", L), ("agent_code", S),
        ("interaction_type", S), ("channel", S), ("message", S), ("occurred_at", TS),
        ("duration_seconds", I), ("customer_facing", B),
    ),
    "mail_messages": _schema(
        ("message_id", S), ("mailbox", S), ("received_at", TS), ("raw_message", S),
    ),
    "portal_users": _schema(
        ("user_id", S), ("email", S), ("first_name", S), ("last_name", S),
        ("department", S), ("city", S), ("company", S), ("segment", S),
        ("industry", S), ("phone", S), ("updated_at", TS),
    ),
    "agents": _schema(
        ("agent_code", S), ("agent_name", S), ("email", S), ("team", S),
        ("skill_level", S), ("hire_date", DateType()), ("is_active", B), ("city", S),
    ),
    "signup_requests": _schema(
        ("request_id", L), ("username", S), ("email", S), ("requested_at", TS),
    ),
    "category_tree": _schema(
        ("category_key", I), ("category_name", S), ("parent_key", I),
        ("queue_name", S), ("active_flag", B),
    ),
    "product_catalog": _schema(
        ("product_key", I), ("product_code", S), ("product_name", S),
        ("product_version", S), ("product_category", S), ("product_status", S),
        ("release_date", DateType()), ("end_of_life_date", DateType()),
    ),
    "sla_policies": _schema(
        ("policy_id", I), ("priority_name", S), ("segment_name", S),
        ("response_hours", DecimalType(5, 2)), ("resolution_hours", DecimalType(5, 2)),
        ("business_hours_only", B),
    ),
    "lexicon": _schema(
        ("term", S), ("kind", S), ("lang", S), ("label", S), ("weight", DoubleType()),
    ),
    "ticket_patches": _schema(
        ("patch_id", L), ("ticket_id", L), ("received_at", TS), ("set_fields", ArrayType(S)),
        ("title", S), ("description", S), ("priority", S), ("status", S),
    ),
    "locations": _schema(
        ("location_key", L), ("city", S), ("region", S), ("country", S),
        ("country_code", S), ("continent", S), ("time_zone", S),
    ),
    "holidays": _schema(
        ("holiday_date", DateType()), ("holiday_name", S), ("calendar_code", S),
    ),
}

# Reference tables whose size is fixed by their meaning (vocabularies,
# policies, calendars, catalogues): safe to broadcast at any data volume.
REFERENCE_TABLES = frozenset(
    {"category_tree", "product_catalog", "sla_policies", "lexicon", "holidays", "locations"}
)

# Canonical priorities, most urgent first, with their levels.
PRIORITY_LEVELS = [("Critical", 1), ("High", 2), ("Medium", 3), ("Low", 4), ("Very Low", 5)]

# Canonical ticket statuses of the lifecycle.
STATUSES = ["New", "In Progress", "Resolved", "Closed", "Cancelled"]
OPEN_STATUSES = ["New", "In Progress"]
FINAL_STATUSES = ["Resolved", "Closed", "Cancelled"]

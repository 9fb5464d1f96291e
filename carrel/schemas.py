"""Declared schemas of the domain tables.

Every table is read with its declared schema, never inferred.  Timestamps are
UTC instants (Spark ``TIMESTAMP``); ids are ``BIGINT``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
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


USERS = _schema(
    ("id", LongType()),
    ("username", StringType()),
    ("email", StringType()),
    ("display_name", StringType()),
    ("role", StringType()),
    ("pending_approval", BooleanType()),
    ("restricted", BooleanType()),
    ("rejected", BooleanType()),
    ("created_at", TimestampType()),
    ("updated_at", TimestampType()),
)

REGISTRATIONS = _schema(
    ("seq", LongType()),
    ("username", StringType()),
    ("email", StringType()),
    ("role", StringType()),
    ("status_code", IntegerType()),
    ("requested_at", TimestampType()),
)

RESOURCES = _schema(
    ("id", LongType()),
    ("name", StringType()),
    ("type", StringType()),
    ("capacity", IntegerType()),
    ("floor", IntegerType()),
    ("location_x", DoubleType()),
    ("location_y", DoubleType()),
    ("status", StringType()),
    ("created_at", TimestampType()),
    ("updated_at", TimestampType()),
)

RESOURCE_AMENITIES = _schema(
    ("resource_id", LongType()),
    ("amenity", StringType()),
)

BOOKING_POLICIES = _schema(
    ("id", LongType()),
    ("name", StringType()),
    ("max_duration_minutes", IntegerType()),
    ("max_advance_days", IntegerType()),
    ("max_concurrent_bookings", IntegerType()),
    ("grace_period_minutes", IntegerType()),
    ("is_active", BooleanType()),
    ("applies_to", StringType()),
    ("created_at", TimestampType()),
    ("updated_at", TimestampType()),
)

BOOKINGS = _schema(
    ("id", LongType()),
    ("user_id", LongType()),
    ("resource_id", LongType()),
    ("created_at", TimestampType()),
    ("start_time", TimestampType()),
    ("end_time", TimestampType()),
    ("checked_in_at", TimestampType()),
    ("cancelled_at", TimestampType()),
    ("purpose", StringType()),
    ("attendees", IntegerType()),
    ("updated_at", TimestampType()),
)

BOOKING_EVENTS = _schema(
    ("event_id", LongType()),
    ("booking_id", LongType()),
    ("kind", StringType()),
    ("event_time", TimestampType()),
    ("ingested_at", TimestampType()),
    ("user_id", LongType()),
    ("resource_id", LongType()),
    ("start_time", TimestampType()),
    ("end_time", TimestampType()),
    ("channel", StringType()),
)

AUDIT_LOGS = _schema(
    ("id", LongType()),
    ("username", StringType()),
    ("action_type", StringType()),
    ("resource_type", StringType()),
    ("description", StringType()),
    ("success", BooleanType()),
    ("timestamp", TimestampType()),
    ("client_ip", StringType()),
)

AUDIT_QUEUE = _schema(
    ("delivery_tag", LongType()),
    ("routing_key", StringType()),
    ("redelivered", BooleanType()),
    ("received_at", TimestampType()),
    ("body", StringType()),
)

SERVICE_LOGS = _schema(
    ("run_id", LongType()),
    ("service", StringType()),
    ("line_no", LongType()),
    ("logged_at", TimestampType()),
    ("line", StringType()),
)

SERVICE_STATUS = _schema(
    ("snapshot_id", LongType()),
    ("run_id", LongType()),
    ("taken_at", TimestampType()),
    ("payload", StringType()),
)

STEP_RESULTS = _schema(
    ("run_id", LongType()),
    ("seq", LongType()),
    ("step", StringType()),
    ("status", StringType()),
    ("recorded_at", TimestampType()),
    ("message", StringType()),
)

# Parsed container-status element: {"Name": ..., "State": ...}.
STATUS_ELEMENT = _schema(("Name", StringType()), ("State", StringType()))
STATUS_PAYLOAD = ArrayType(STATUS_ELEMENT)

# Audit message body as the broker carries it.
AUDIT_MESSAGE = _schema(
    ("id", LongType()),
    ("username", StringType()),
    ("actionType", StringType()),
    ("resourceType", StringType()),
    ("description", StringType()),
    ("success", BooleanType()),
    ("timestamp", StringType()),
)

TABLES: dict[str, StructType] = {
    "users": USERS,
    "registrations": REGISTRATIONS,
    "resources": RESOURCES,
    "resource_amenities": RESOURCE_AMENITIES,
    "booking_policies": BOOKING_POLICIES,
    "bookings": BOOKINGS,
    "booking_events": BOOKING_EVENTS,
    "audit_logs": AUDIT_LOGS,
    "audit_queue": AUDIT_QUEUE,
    "service_logs": SERVICE_LOGS,
    "service_status": SERVICE_STATUS,
    "step_results": STEP_RESULTS,
}

# The domain tables in the order reports list them.
DOMAIN_TABLES = list(TABLES)

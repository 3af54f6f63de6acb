"""Declared schemas of the raw inputs and of the clean tables.

Reading with a declared schema keeps a malformed or drifting export from
silently changing column types, and lets the Parquet reader prune columns.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES: dict[str, DataType] = {
    "BIGINT": LongType(), "STRING": StringType(), "DOUBLE": DoubleType(), "DATE": DateType(),
    "BOOLEAN": BooleanType(), "TIMESTAMP_NTZ": TimestampNTZType(),
    "ARRAY<STRING>": ArrayType(StringType()),
}


def schema(ddl: str) -> StructType:
    """A StructType from 'name TYPE, ...' with the simple types used here (no session needed)."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.strip().split(None, 1)
        fields.append(StructField(name, _TYPES[type_name.strip().upper()], True))
    return StructType(fields)


SALES_EXPORT = schema(
    "row_id BIGINT, source_file STRING, loaded_at TIMESTAMP_NTZ, event_date STRING, "
    "city STRING, channel STRING, region STRING, coordinator STRING, seller STRING, "
    "revenue DOUBLE, volume STRING")

CANCELLATION_EXPORT = schema(
    "row_id BIGINT, source_file STRING, loaded_at TIMESTAMP_NTZ, event_date STRING, "
    "city STRING, region STRING, coordinator STRING, volume DOUBLE")

TARGET_SHEET = schema(
    "row_id BIGINT, city STRING, channel STRING, region STRING, coordinator STRING, target DOUBLE")

CEILING_SHEET = schema(
    "row_id BIGINT, city STRING, region STRING, coordinator STRING, target DOUBLE")

CALENDARS = schema(
    "calendar_id BIGINT, saved_at TIMESTAMP_NTZ, start_date DATE, end_date DATE, "
    "skip_sundays BOOLEAN, holiday_flag BOOLEAN, holidays STRING")

CALENDAR_PREVIEWS = schema(
    "preview_id BIGINT, requested_at TIMESTAMP_NTZ, start_text STRING, end_text STRING, "
    "skip_sundays_text STRING, holiday_flag_text STRING, holidays STRING")

REPORT_REQUESTS = schema(
    "request_id BIGINT, as_of DATE, start_date DATE, end_date DATE, "
    "regions ARRAY<STRING>, coordinators ARRAY<STRING>, channels ARRAY<STRING>")

RAW_SCHEMAS = {
    "signups": SALES_EXPORT,
    "activations": SALES_EXPORT,
    "cancellations": CANCELLATION_EXPORT,
    "signup_targets": TARGET_SHEET,
    "activation_targets": TARGET_SHEET,
    "cancel_limits": CEILING_SHEET,
    "calendars": CALENDARS,
    "calendar_previews": CALENDAR_PREVIEWS,
    "report_requests": REPORT_REQUESTS,
}

#: Columns of the clean sign-up and activation tables.
CLEAN_SALES_COLUMNS = [
    "row_id", "source_file", "loaded_at", "event_ts", "cycle_start", "city", "channel",
    "region", "coordinator", "seller", "revenue", "volume", "volume_num",
]

#: Columns of the clean cancellation table.
CLEAN_CANCELLATION_COLUMNS = [
    "row_id", "source_file", "loaded_at", "event_ts", "cycle_start", "city", "region",
    "coordinator", "volume",
]

#: Raw columns that identify a sale apart from its delivery (row id, file, load time).
SALES_CONTENT_COLUMNS = ["event_date", "city", "channel", "region", "coordinator",
                         "seller", "revenue", "volume"]
CANCELLATION_CONTENT_COLUMNS = ["event_date", "city", "region", "coordinator", "volume"]

KEY_COLUMNS = ["city", "channel", "region", "coordinator"]

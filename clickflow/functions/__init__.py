"""Column-level helpers: time parsing, calendar keys, nested access, text."""

from clickflow.functions.nested import nested_field, unpack_array
from clickflow.functions.text import normalize_nfc, strip_leading_zeros
from clickflow.functions.time import (
    batch_calendar,
    day_key,
    local_time,
    monday_week_label,
    monday_week_start,
    month_key,
    parse_instant,
    sunday_week_label,
    sunday_week_start,
    utc_wall_time,
)

__all__ = [
    "batch_calendar",
    "day_key",
    "local_time",
    "monday_week_label",
    "monday_week_start",
    "month_key",
    "nested_field",
    "normalize_nfc",
    "parse_instant",
    "strip_leading_zeros",
    "sunday_week_label",
    "sunday_week_start",
    "unpack_array",
    "utc_wall_time",
]

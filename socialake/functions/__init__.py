"""Scalar column functions: entity UUIDs, UTC time arithmetic, text checks and exact rounding.

All of them build Spark expressions only, so they run inside whole-stage code generation.
"""

from socialake.functions.ids import ENTITY_NAMESPACE, entity_uuid, is_uuid
from socialake.functions.numeric import exact_round_ratio, money, percent
from socialake.functions.text import has_visible_text, is_well_formed_email, normalize_email
from socialake.functions.time import (
    duration_minutes,
    interval_from_micros,
    micros_between,
    unix_micros,
    utc_date,
    utc_hour,
    parse_timestamp,
    utc_timestamp,
    week_start,
)

__all__ = [
    "ENTITY_NAMESPACE",
    "entity_uuid",
    "is_uuid",
    "exact_round_ratio",
    "money",
    "percent",
    "duration_minutes",
    "parse_timestamp",
    "has_visible_text",
    "is_well_formed_email",
    "normalize_email",
    "interval_from_micros",
    "micros_between",
    "unix_micros",
    "utc_date",
    "utc_hour",
    "utc_timestamp",
    "week_start",
]

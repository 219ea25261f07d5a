"""Column expressions used across operators (all JVM-side built-ins)."""

from fleetpulse.functions.measures import measure
from fleetpulse.functions.time import (
    clock_is_set,
    event_date,
    event_date_text,
    event_hour_text,
    folder_date,
    is_valid_date_text,
    parse_instant,
    typed_id,
    utc_date_text,
)

__all__ = [
    "clock_is_set",
    "event_date",
    "event_date_text",
    "event_hour_text",
    "folder_date",
    "is_valid_date_text",
    "measure",
    "parse_instant",
    "typed_id",
    "utc_date_text",
]

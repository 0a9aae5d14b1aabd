"""Field layouts of the log formats."""

from __future__ import annotations

# Raw access line: ten tab-separated text fields, in file order.
RAW_FIELDS = [
    "app_id",
    "ip",
    "mid",
    "user_id",
    "login_type",
    "request",
    "status",
    "http_referer",
    "user_agent",
    "time",
]

# Clean access line: twelve fields, in file order (version precedes type).
CLEAN_FIELDS = [
    "app_id",
    "province",
    "city",
    "mid",
    "user_id",
    "login_type",
    "http_request",
    "status",
    "http_referer",
    "browser_version",
    "browser_type",
    "timestamp_ms",
]

CLEAN_SCHEMA = (
    "app_id string, province string, city string, mid string, user_id string, login_type int, "
    "http_request string, status int, http_referer string, browser_version string, "
    "browser_type string, timestamp_ms bigint"
)

# Clean record columns with their provenance and day, as the jobs return them.
CLEAN_RECORD_COLUMNS = ["path", "line_no", "log_date", *CLEAN_FIELDS]

# User action line (head or tail log): seven fields.
ACTION_FIELDS = ["app_id", "ip", "mid", "seid", "user_id", "param", "time"]

# Local zone of the log writers (a fixed offset, no daylight saving); days
# and hours of timestamps are taken in this zone.
LOG_ZONE = "+08:00"


def zone_offset_ms(zone: str) -> int:
    """Milliseconds east of UTC of a fixed offset written ``+HH:MM`` or ``-HH:MM``."""
    sign = -1 if zone.startswith("-") else 1
    hours, minutes = zone.lstrip("+-").split(":")
    return sign * (int(hours) * 3600 + int(minutes) * 60) * 1000

"""Default job arguments. Results never depend on the wall clock, so reruns are reproducible."""

from datetime import UTC, date, datetime

# Snapshot time of the business tables and end time of the device gateway log.
SNAPSHOT_AT = datetime(2026, 3, 20, 12, tzinfo=UTC)
GATEWAY_LOG_END = datetime(2026, 3, 20, 13, tzinfo=UTC)
TODAY = SNAPSHOT_AT.date()

# Sessions dated before this UTC day come from chargers whose clock was never set.
SESSIONS_FROM = date(2019, 1, 1)
SESSION_BATCH = "SESSIONS-V1"

# Calendar features use the time zone where load was metered; forecasts use the one where they are served.
CALENDAR_TIMEZONE = "America/New_York"
OUTPUT_TIMEZONE = "Asia/Shanghai"

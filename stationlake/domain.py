"""Domain constants and fixed business rules of the charging network."""

USER_STATUSES = ("NORMAL", "FROZEN")
STATION_STATUSES = ("NORMAL", "DISABLED")
PILE_STATUSES = ("AVAILABLE", "RESERVED", "CHARGING", "FAULT", "OFFLINE", "RESTARTING")
PILE_TYPES = ("FAST", "SLOW")
ORDER_STATUSES = ("CREATED", "CHARGING", "PENDING_PAYMENT", "COMPLETED", "CANCELLED")
COUPON_STATUSES = ("AVAILABLE", "LOCKED", "USED")
WALLET_STATUSES = ("SUCCESS", "FAILED")
PEAK_LEVELS = ("LOW", "MEDIUM", "HIGH")
DASHBOARD_TOPICS = ("summary", "pileStatus", "revenueTrend", "prediction")

# An order in one of these states blocks its user from booking again.
ACTIVE_ORDER_STATUSES = ("CREATED", "CHARGING", "PENDING_PAYMENT")
# A pile in one of these states is occupied by an order.
OCCUPIED_PILE_STATUSES = ("RESERVED", "CHARGING")
# A pile in one of these states cannot be restarted.
BUSY_PILE_STATUSES = ("RESERVED", "CHARGING", "RESTARTING")

# Forecast horizons in hours, keyed by the label used in documents and tables.
HORIZONS = {"1h": 1, "6h": 6, "24h": 24}
HORIZON_HOURS = tuple(HORIZONS.values())

# Schema version of the mapping, report, model and forecast documents.
SCHEMA_VERSION = "1.0"

# Undiscounted rate: orders use percent, memberships use basis points.
FULL_RATE_PERCENT = 100
FULL_RATE_BPS = 10_000

# Sort keys that define the processing order of requests and device frames.
MESSAGE_SORT_COLUMNS = ("received_at", "message_id")
FRAME_SORT_COLUMNS = ("logged_at", "frame_id")

"""Sample session export and station mapping files in the operator's delivery format. Addresses are fictional."""

import json
from collections.abc import Sequence
from pathlib import Path

SESSION_HEADER = (
    "start_date;charging_time_hh_mm_ss;energy_kwh;address_1;address_2;zip_postal_code"
)
SESSION_LINES = (
    '2025-06-09T02:45:00+02:00;00:54:00;9.0;Kiln Quay;"Gate ""B""; ring\ntwice";04817',
    "2025-06-08T22:00:00-05:00;00:00:20;0.7; kiln  quay;;04817",
    "2025-06-09T00:00:00Z;01:00:00;1;One Port Lane;;04817",
    "2025-06-09T00:00:00Z;01:00:00;1;One Port Lane;;04817",
    "2025-06-09T00:00:00;01:00:00;1;Kiln Quay;;04817",
    "2025-06-09T00:00:00Z;01:00:00;-1;Unlisted Way;;04817",
    "2018-01-01T00:00:00Z;01:00:00;1;Kiln Quay;;04817",
)
SITE = {
    "sourceKey": "KILN QUAY|04817",
    "stationId": 1,
    "sourcePortCount": 2,
    "projectPileCount": 7,
    "label": "Yard",
}


def write_sessions(
    output_dir: Path, header: str = SESSION_HEADER, lines: Sequence[str] = SESSION_LINES
) -> str:
    """Write a session CSV that begins with a byte order mark."""
    path = output_dir / "sessions.csv"
    path.write_text("\r\n".join([header, *lines, ""]), encoding="utf-8-sig")
    return str(path)


def write_mapping(output_dir: Path, **overrides) -> str:
    """Write a JSON mapping of two stations, with optional overrides for its top-level fields."""
    single_port_site = SITE | {
        "sourceKey": "ONE PORT LANE|04817",
        "stationId": 2,
        "sourcePortCount": 1,
    }
    document = {
        "schemaVersion": "1.0",
        "calendarTimezone": "America/New_York",
        "stations": [SITE, single_port_site],
    }
    path = output_dir / "mapping.json"
    path.write_text(json.dumps(document | overrides, indent=2))
    return str(path)
